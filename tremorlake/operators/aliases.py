"""Resolution of region aliases: variants, abbreviations and former names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tremorlake.functions.fields import is_non_empty
from tremorlake.operators.graphs import resolve_roots
from tremorlake.operators.statistics import rollup_aggregates


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its `canonical_name`, with the path length in `num_hops`.

    Both are null if the chain leads into a cycle. An alias with several targets uses the
    lexicographically smallest. Rows with a missing name and self-references are ignored.
    """
    alias = col("alias_name")
    target = col("target_name")
    links = (
        aliases.filter(is_non_empty(alias) & is_non_empty(target) & (alias != target))
        .groupBy(alias.alias("node"))
        .agg(F.min(target).alias("parent"))
    )
    return links.join(resolve_roots(links), "node", "left").select(
        col("node").alias("alias_name"),
        col("root").alias("canonical_name"),
        col("steps").cast("int").alias("num_hops"),
    )


def canonical_stats(stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roll up the batch view by canonical region and year, counting names in `num_spellings`.

    Aliases are applied to the aggregated view rather than the catalog to avoid an event-level join.
    """
    alias_lookup = resolve_aliases(aliases).withColumnRenamed("alias_name", "region")
    return (
        stats.join(alias_lookup, "region", "left")
        .groupBy(coalesce("canonical_name", "region").alias("region"), "year")
        .agg(*rollup_aggregates(), count("*").alias("num_spellings"))
    )
