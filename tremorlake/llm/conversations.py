"""Helpers for conversations stored as rows of `conv_id`, `turn`, `role` and `text`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit


def clean_turns(conversations: DataFrame) -> DataFrame:
    """Select the four conversation columns, replacing a null role or text with an empty string.

    Rows with a null `conv_id` belong to no conversation and are dropped.
    """
    filled_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    ]
    turns_df = conversations.select(col("conv_id").cast("bigint"), "turn", *filled_cols)
    return turns_df.toDF("conv_id", "turn", "role", "text").dropna(subset="conv_id")
