"""Resolve chains of links in which every node has at most one successor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import skew_join
from pitchside.workspace import materialize


def resolve_link_chains(
    links: DataFrame, source: str, target: str, max_hops: int
) -> DataFrame:
    """Replace each ``target`` with the terminal node of its chain and add ``hops``. Both are null beyond ``max_hops``.

    Uses pointer jumping: each self-join doubles the distance covered, so 20 hops take five joins. Cycles exceed
    the hop limit and resolve to null.
    """
    paths = links.select(source, target, F.lit(1).alias("hops"))
    for _ in range(max_hops.bit_length()):
        paths = materialize(paths)
        successors = paths.toDF(target, "_next", "_more")
        paths = skew_join(paths, successors, [target]).select(
            source,
            F.coalesce("_next", target).alias(target),
            (F.col("hops") + F.coalesce("_more", F.lit(0))).alias("hops"),
        )
    is_resolved = F.col("hops") <= max_hops
    return paths.withColumns(
        {name: F.when(is_resolved, F.col(name)) for name in (target, "hops")}
    )
