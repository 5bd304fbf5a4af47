"""Remove boilerplate lines that appear on many different sites.

A line repeated on every page of one site may be real content, while a line shared by many sites is typically a cookie
notice or a footer. Lines are therefore classified by distinct site count rather than total occurrences. A HyperLogLog
sketch per line estimates that count in bounded space, and only lines with an estimate near the threshold are counted
exactly. The implementation uses only DataFrame operations.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.arrays import array_size_or_zero
from pitchside.functions.columns import let
from pitchside.llm.rows import join_row_results, row_key
from pitchside.llm.texts import WHITESPACE
from pitchside.operators.joins import sort_merge_join, lookup, skew_join
from pitchside.workspace import materialize, store

# A line that appears on every page gets a partial sketch from every task. Salting spreads the first merge of those
# sketches over this many buckets to avoid skew.
_SKETCH_SALT_BUCKETS = 64
# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STANDARD_ERRORS = 5
# Thresholds on the fraction of a document's bytes that are in frequent lines. A document counts as original content
# below the first value, and as a copy of a widely duplicated document at or above the second.
OWN_TEXT_BELOW, COPY_FROM = 0.5, 0.8


def explode_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """Return one row per non-blank line.

    Columns are the document's ``key`` and ``site``, and the line's index (``place``), byte ``size`` and hash (``line``).
    """
    lines = docs.select(
        row_key(doc_id, text).alias("key"),
        F.col(site).alias("site"),
        F.col(text).alias("text"),
    )
    lines = lines.select(
        "key", "site", F.posexplode_outer(F.split("text", "\n")).alias("place", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    return lines.filter(stripped != "").withColumns(
        {"size": F.octet_length(stripped), "line": F.xxhash64(stripped)}
    )


def build_site_sketches(occurrences: DataFrame, precision: int) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites of each ``line``, using ``2 ** precision`` registers."""
    site_hash = F.xxhash64("site")
    salted = occurrences.groupBy("line", F.pmod(site_hash, F.lit(_SKETCH_SALT_BUCKETS)))
    partial_sketches = salted.agg(
        F.hll_sketch_agg(site_hash, precision).alias("sketch")
    )
    return partial_sketches.groupBy("line").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites, with ``n_sites`` and whether that count is ``exact``."""
    margin = math.ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    estimates = build_site_sketches(occurrences, precision).select(
        "line", F.hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates = materialize(estimates.filter(F.col("n_sites") >= min_sites - margin))
    is_certain = F.col("n_sites") >= min_sites + margin

    borderline = lookup(
        occurrences,
        candidates.filter(~is_certain).select("line"),
        ["line"],
        "left_semi",
    )
    exact_counts = (
        borderline.select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("n_sites"))
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(is_certain).withColumn("exact", F.lit(False))
    )


def _exclude_copied_documents(
    occurrences: DataFrame, matches: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return the frequent-line ``matches``, excluding those that are the content of a widely duplicated document."""
    doc_sizes = occurrences.groupBy("key").agg(F.sum("size").alias("whole"))
    coverage = sort_merge_join(
        matches.groupBy("key").agg(F.sum("size").alias("part")), doc_sizes, "key"
    )
    scored = store(
        skew_join(
            matches,
            coverage.select("key", (F.col("part") / F.col("whole")).alias("share")),
            ["key"],
        )
    )
    boilerplate = find_frequent_lines(
        scored.filter(F.col("share") < OWN_TEXT_BELOW), min_sites, precision
    ).select("line")
    is_copy = F.col("share") >= COPY_FROM
    return scored.filter(~is_copy).unionByName(
        lookup(scored.filter(is_copy), boilerplate, ["line"], "left_semi")
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_indices.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    precision: int = 10,
    *,
    spare_copies: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove lines shared by at least ``min_sites`` sites from ``docs`` and add ``n_removed_lines``.

    Lines are split on ``\\n`` and compared by a 64-bit hash after trimming ASCII whitespace. Every occurrence of a
    frequent line is removed; the remaining lines keep their order and exact bytes.

    By default this also empties every copy of an article syndicated across many sites. With ``spare_copies``, a
    document whose bytes are at least 80% frequent lines loses only those lines that also appear alongside original
    content on ``min_sites`` or more sites, such as footers. Choosing which copy to keep is then left to near-duplicate
    removal.

    Every row is returned, including duplicates, and empty input gives empty output. Null text stays null, blank lines
    are never removed, and a text that loses all its lines becomes an empty string. All rows with a null site count as
    one site. IDs may be null or duplicated. Other columns pass through, except that an existing ``n_removed_lines``
    column is overwritten.
    """
    occurrences = store(explode_lines(docs, doc_id, text, site))
    boilerplate = find_frequent_lines(occurrences, min_sites, precision).select("line")
    matches = lookup(occurrences, boilerplate, ["line"], "left_semi")
    if spare_copies:
        matches = _exclude_copied_documents(occurrences, matches, min_sites, precision)
    removals = matches.groupBy("key").agg(F.collect_set("place").alias("places"))

    def build_output_columns(removal: Column) -> dict[str, Column]:
        return {
            text: _remove_lines(F.col(text), removal.places),
            "n_removed_lines": array_size_or_zero(removal.places),
        }

    return join_row_results(
        docs, row_key(doc_id, text), removals, build_output_columns, sparse=True
    )
