"""Exact nearest-neighbour search by edit distance between queries and the candidates in the same group.

Each group's candidates are collected into blocks of bounded size and joined to its queries. A query is compared with
a whole block within one row, so text pairs are never expanded into rows, and a large group becomes a grid of tiles
that can be distributed across tasks. Queries in large groups first go through a symmetric-delete lookup, which
resolves all matches within one edit regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import alias_columns, let
from pitchside.operators.dedup import dedup_first
from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.workspace import materialize, measure

TEXTS_PER_BLOCK = 512
_MAX_DISTANCE = 2**31 - 1


def _aggregate_best_matches(matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each query's minimum ``distance``, the number of ``ties`` at it and their smallest ``label``."""
    per_distance = matches.groupBy(*by, "text", "distance").agg(
        F.sum("ties").alias("ties"), F.min("label").alias("label")
    )
    return dedup_first(per_distance, [*by, "text"], ["distance"])


def _deletion_keys(text_col: str, by: Sequence[str]) -> Column:
    """Hash the text and each of its single-character deletions. Texts one edit apart share at least one hash."""
    positions = F.sequence(F.lit(1), F.length(text_col) + 1)
    return F.array_distinct(
        F.transform(
            positions,
            lambda pos: F.xxhash64(*by, F.overlay(text_col, F.lit(""), pos, 1)),
        )
    )


def _match_within_one_edit(
    queries: DataFrame, candidates: DataFrame, by: Sequence[str]
) -> DataFrame:
    query_keys = queries.select(
        *by, "text", F.explode(_deletion_keys("text", by)).alias("key")
    )
    candidate_keys = candidates.withColumn(
        "key", F.explode(_deletion_keys("candidate", by))
    )
    pairs = sort_merge_join(query_keys, candidate_keys, ["key", *by]).withColumn(
        "distance", F.levenshtein("text", "candidate", 1)
    )
    return _aggregate_best_matches(
        pairs.filter(F.col("distance") >= 0).drop("key").distinct(), by
    )


def _nearest_in_block(text: Column, block: Column) -> Column:
    """Find the best match in ``block``, skipping candidates whose length difference exceeds the best distance so far."""

    def build_match(distance: Column, ties: Column, label: Column) -> Column:
        return F.struct(
            *alias_columns({"distance": distance, "ties": ties, "label": label})
        )

    def update_best(best: Column, entry: Column) -> Column:
        def compare_distance(distance: Column) -> Column:
            tied = build_match(
                distance, best.ties + entry.ties, F.least(best.label, entry.label)
            )
            nearer = F.when(
                distance < best.distance, build_match(distance, entry.ties, entry.label)
            )
            return nearer.when(distance == best.distance, tied).otherwise(best)

        can_skip = F.abs(F.length(text) - F.length(entry.candidate)) > best.distance
        return F.when(can_skip, best).otherwise(
            let(F.levenshtein(text, entry.candidate), compare_distance)
        )

    return F.aggregate(
        block,
        build_match(
            F.lit(_MAX_DISTANCE), F.lit(0).cast("bigint"), F.lit(None).cast("string")
        ),
        update_best,
    )


def _scan(queries: DataFrame, candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the best matches by comparing every query ``batch`` with every candidate ``block`` in its group."""

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    grouped_by_block = candidates.groupBy(
        *by, "batches", F.pmod(F.xxhash64("candidate"), F.col("blocks")).alias("block")
    )
    blocks = grouped_by_block.agg(
        F.collect_list(F.struct("candidate", "ties", "label")).alias("members")
    )
    batches = queries.select(
        *by,
        "text",
        "blocks",
        F.pmod(F.xxhash64("text"), F.col("batches")).alias("batch"),
    )
    join_sides = batches.withColumn(
        "block", explode_range("blocks")
    ), blocks.withColumn("batch", explode_range("batches"))
    tiles = sort_merge_join(*join_sides, [*by, "batch", "block"])
    return _aggregate_best_matches(
        tiles.select(
            *by,
            "text",
            F.inline(F.array(_nearest_in_block(F.col("text"), F.col("members")))),
        ),
        by,
    )


def find_nearest_texts(
    queries: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    block_size: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return the ``distance`` to the nearest candidate for each group and distinct query ``text``, with no cutoff.

    Candidates have a ``text``, which is compared by code point, and a ``label``. ``ties`` counts the distinct
    candidates at that distance, and ``label`` is their smallest label. Queries without candidates are omitted, and null
    texts or group keys never match. ``block_size`` bounds the number of texts per row and does not affect the result.
    """
    queries = materialize(queries.select(*by, "text").dropna().distinct())
    batch_counts = queries.groupBy(*by).agg(
        F.ceil(F.count("*") / block_size).alias("batches")
    )
    relevant_candidates = lookup(
        candidates.select(*by, "text", "label").dropna(), batch_counts, by, "inner"
    ).distinct()
    grouped_by_text = relevant_candidates.groupBy(
        *by, "batches", F.col("text").alias("candidate")
    )
    candidates = materialize(
        grouped_by_text.agg(F.count("*").alias("ties"), F.min("label").alias("label"))
    )

    grid_sizes = candidates.groupBy(*by, "batches").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    grid_sizes, metrics = measure(
        grid_sizes, large_groups=F.count_if(is_large := F.col("blocks") > 1)
    )
    queries, candidates = (
        lookup(side, grid_sizes, by, "inner")
        for side in (queries, candidates.drop("batches"))
    )
    if not metrics["large_groups"]:
        return _scan(queries, candidates, by)
    close_matches = materialize(
        _match_within_one_edit(
            queries.filter(is_large), candidates.filter(is_large), by
        )
    )
    return close_matches.unionByName(
        _scan(
            sort_merge_join(queries, close_matches, [*by, "text"], "left_anti"),
            candidates,
            by,
        )
    )
