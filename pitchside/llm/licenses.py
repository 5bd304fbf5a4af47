"""Scan texts for license notices using ordered signature rules.

A single set intersection finds the keywords in a text, and only the rules for those keywords are run. Most texts
contain none. Overlapping detections are resolved by priority and containment, so "GNU Lesser General Public License"
is not also reported as the GPL. The scan is a single column expression with no Python UDF, join or shuffle.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.arrays import numeric_array_literal
from pitchside.functions.columns import let, unique_column_name
from pitchside.llm.license_rules import CONFIDENCE_BY_PRIORITY, RULES, Rule
from pitchside.llm.texts import ascii_lower

# Digits, a to z, and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rules run on indexed text (" 0:first 1:second ..."), so each match carries its own word positions.
_INDEXED_SEPARATOR_PATTERN = r"(?: \d+:)"
_RULE_TYPE = "struct<rule int, label string, priority int, confidence double, keywords array<string>, regex string>"


def _rule_array_literal(rules: Sequence[Rule]) -> Column:
    records = [
        {
            "rule": index,
            "label": rule.label,
            "priority": rule.priority,
            "confidence": CONFIDENCE_BY_PRIORITY[rule.priority],
            "keywords": rule.keywords,
            "regex": f" (?:{rule.regex})".replace(" ", _INDEXED_SEPARATOR_PATTERN)
            + r"(?!\S)",
        }
        for index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(records)), f"array<{_RULE_TYPE}>")


def _match_rule(indexed_text: Column, rule: Column) -> Column:
    def parse_position(word: Column) -> Column:
        return F.substring_index(word, ":", 1).cast("bigint")

    def to_detection(match: Column) -> Column:
        first = parse_position(F.ltrim(match))
        last = parse_position(F.substring_index(match, " ", -1))
        rule_fields = [
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        ]
        return F.struct(
            first.alias("first_word"), last.alias("last_word"), *rule_fields
        )

    return F.transform(F.regexp_extract_all(indexed_text, rule.regex, 0), to_detection)


def _outranks(other: Column, current: Column) -> Column:
    overlaps = (other.first_word <= current.last_word) & (
        current.first_word <= other.last_word
    )
    contains = (other.first_word <= current.first_word) & (
        current.last_word <= other.last_word
    )
    longer_or_earlier = (
        other.last_word - other.first_word > current.last_word - current.first_word
    ) | (other.rule < current.rule)
    same_priority = other.priority == current.priority
    return (overlaps & (other.priority > current.priority)) | (
        same_priority & contains & longer_or_earlier
    )


def _mark_suppressed(detections: Column) -> Column:
    """Add a ``suppressed`` flag to each detection. The input must be sorted by position.

    Detections are bucketed by start position, using the longest detection as the bucket width. Only detections in the
    same or adjacent buckets can overlap, which keeps the runtime linear for texts with very many notices.
    """

    def find_bucket_starts(width: Column) -> Column:
        def get_bucket(index: Column) -> Column:
            return F.floor(F.get(detections, index).first_word / width)

        indices = F.sequence(F.lit(0), F.size(detections))
        return F.filter(
            indices, lambda index: ~get_bucket(index).eqNullSafe(get_bucket(index - 1))
        )

    def mark_buckets(starts: Column) -> Column:
        def slice_buckets(first: Column, end: Column) -> Column:
            low = starts[F.greatest(first, F.lit(0))]
            high = starts[F.least(end, F.size(starts) - 1)]
            return F.slice(detections, low + 1, high - low)

        def mark_bucket(_: Column, bucket: Column) -> Column:
            def mark_detection(current: Column) -> Column:
                neighbours = slice_buckets(bucket - 1, bucket + 2)
                return current.withField(
                    "suppressed",
                    F.exists(neighbours, lambda other: _outranks(other, current)),
                )

            return F.transform(slice_buckets(bucket, bucket + 1), mark_detection)

        return F.flatten(F.transform(starts, mark_bucket))

    max_length = F.array_max(
        F.transform(
            detections, lambda detection: detection.last_word - detection.first_word + 1
        )
    )
    return let(let(max_length, find_bucket_starts), mark_buckets)


def _detect_licenses(words: Column, rules: Sequence[Rule]) -> Column:
    def run_rules(keywords: Column) -> Column:
        candidate_rules = F.filter(
            _rule_array_literal(rules),
            lambda rule: F.arrays_overlap(rule.keywords, keywords),
        )
        indexed_words = F.transform(
            words, lambda word, index: F.concat(F.lit(" "), index, F.lit(":"), word)
        )
        detections = let(
            F.array_join(indexed_words, ""),
            lambda text: F.flatten(
                F.transform(candidate_rules, lambda rule: _match_rule(text, rule))
            ),
        )
        return F.when(
            F.size(keywords) > 0, let(F.sort_array(detections), _mark_suppressed)
        ).otherwise(F.array())

    all_keywords = numeric_array_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}), "string"
    )
    return let(F.array_intersect(words, all_keywords), run_rules)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the unsuppressed ``licenses`` and their ``license_confidence`` to ``docs``.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, the index of its ``rule`` in ``rules``,
    and that rule's ``label``, ``priority`` and ``confidence``. It is ``suppressed`` if a higher-priority detection
    overlaps it or an equal-priority one contains it; on identical spans, the earlier rule takes precedence.
    ``licenses`` holds the sorted, distinct labels of the rest, and the confidence is their maximum, or 0 if none.

    Texts are never truncated, and null is treated as empty. Rows are processed independently, so duplicates are kept
    and empty input gives empty output. Other columns pass through unless they share a name with a result column.
    """

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _detect_licenses(words, rules).alias("detections"),
        )

    # Spark does not inline expressions through a generator, so the scan runs once however many columns derive from it.
    temp_col = unique_column_name(docs, "scan")
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    scanned = docs.withColumn(
        temp_col, F.explode_outer(F.transform(F.array(words), scan))
    )
    scan_result = F.col(temp_col)
    accepted = F.filter(
        scan_result.detections,
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    result_columns = {
        "n_words": scan_result.n_words,
        "detections": scan_result.detections,
        "licenses": F.sort_array(F.array_distinct(accepted.label)),
        "license_confidence": F.coalesce(F.array_max(accepted.confidence), F.lit(0.0)),
    }
    return scanned.withColumns(result_columns).drop(temp_col)
