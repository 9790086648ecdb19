"""Helpers for controlling where and how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, monotonically_increasing_id, struct

# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
ROW_BITS = 33


def evaluate_once(*columns: Column) -> Column:
    """Project named `columns` so that each is evaluated once per row, regardless of later use.

    Spark inlines an expression into every filter that uses its result, which repeats expensive
    parsing. A single-row generator acts as a barrier to predicate pushdown.
    """
    return inline(array(struct(*columns)))


def row_index_in_task() -> Column:
    """Return the zero-based index of the current row within its task."""
    return monotonically_increasing_id() % 2**ROW_BITS
