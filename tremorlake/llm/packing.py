"""Pack many small records into few Spark rows to reduce shuffle overhead.

With one row per fingerprint, row overhead far exceeds the payload. A packed row holds all of a
task's records for one bucket in a columnar layout, which also compresses well.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tremorlake.llm.arrays import find_run_bounds

PACKED_RECORDS_SCHEMA = "bucket bigint, fields array<binary>"


def pack_records(records: np.ndarray, buckets: np.ndarray) -> list:
    """Pack a structured array into the columns of `PACKED_RECORDS_SCHEMA`, one row per bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bounds = find_run_bounds(buckets).tolist()
    columns = [records[name][order] for name in records.dtype.names]
    fields = [
        [column[start:end].tobytes() for column in columns]
        for start, end in pairwise(bounds)
    ]
    return [buckets[bounds[:-1]], fields]


def unpack_records(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize packed rows into a single structured array of `dtype`."""
    fields = packed_rows["fields"].combine_chunks().flatten().to_pylist()
    columns = [
        np.frombuffer(b"".join(fields[index :: len(dtype)]), dtype[index])
        for index in range(len(dtype))
    ]
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records
