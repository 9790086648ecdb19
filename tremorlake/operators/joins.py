"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from tremorlake.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
FILTER_KEYS = 2_000
_NUM_SALTS = 64


def lookup_join(
    df: DataFrame, table: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming `df` to a computed lookup `table` with one row per key.

    The table is materialized first so that Spark knows its actual size. Below the broadcast
    threshold, `df` is not shuffled. Above it, the AQE skew join splits a hot key across tasks,
    which it cannot do while one side is an aggregate on the join key.
    """
    return df.join(materialize(table), key, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast, regardless of size estimates.

    Spark estimates size from the compressed source files and ignores the rows added by `explode`,
    so it could otherwise broadcast gigabytes derived from a small table.
    """
    return left.join(right.hint("merge"), key, how)


def repartition_across_tasks(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to the shuffle partition count, for compute-heavy work on small inputs."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def collect_keys_if_small(df: DataFrame, key: str) -> list | None:
    """Return the distinct values of `key`, or None if `df` has more than `FILTER_KEYS` rows."""
    rows = df.select(key).take(FILTER_KEYS + 1)
    return list({row[key] for row in rows}) if len(rows) <= FILTER_KEYS else None


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose `key` appears in the materialized `keys_df`.

    A small key set is pushed down to the scan, so only the matching row groups are read from
    files sorted by key. Larger sets use an equivalent semi join.
    """
    if (key_values := collect_keys_if_small(keys_df, key)) is not None:
        return table.filter(col(key).isin(key_values))
    return table.join(keys_df, key, "left_semi").select(table.columns)


def skew_join(
    df: DataFrame, table: DataFrame, table_row_count: int, key: str, salt_by: str
) -> DataFrame:
    """Run a skew-safe inner join, independent of downstream operators and session config.

    `table` is broadcast if `table_row_count` is small. Otherwise it is replicated once per salt,
    and `df` is salted with a hash of its `salt_by` column.
    """
    if table_row_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(table), key)
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
