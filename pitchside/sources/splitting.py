"""Validate JSON files of any size and split them into records, processing each file in parallel.

A file is either one array of records or one object whose values are the records. The meaning of a comma depends on
everything before it, so parsing takes two passes over the byte ranges. The first computes how each range changes the
parser state: the in-string flag and the nesting depth. A prefix sum of those changes gives each range's start state.
The second pass finds the *delimiters* (counted in the ``marks`` column): the outermost brackets and the commas directly
inside them. It extracts the records between the delimiters of a range. The bytes before a range's first delimiter and
after its last are fragments, which are shuffled together and parsed as one additional record per range.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from pitchside.functions.text import WHITESPACE
from pitchside.operators.joins import lookup
from pitchside.operators.reshape import union_all
from pitchside.sources.ranges import ByteRanges, split_into_byte_ranges
from pitchside.sources.verdicts import EMPTY, MALFORMED, MISSING, OK, UNREADABLE
from pitchside.workspace import materialize, store

_JSON_WHITESPACE = b" \t\r\n"
_STRUCTURAL_BYTE_MASK = bytes(byte in b'"[]{},' for byte in range(256))
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_JSON_KEY_RE = re.compile(r'\s*"(?:[^"\\]|\\.)*+"\s*:')
# Valid JSON strings cannot contain raw line breaks, so a line break and the indentation after it are safe to remove.
_LINE_BREAK_RE = re.compile(r"[\r\n][ \t\r\n]*")

_RANGE_KEY = ["path", "number"]
_STATE_TRANSITION_COLUMNS = ("flips", "if_outside", "if_inside")
# Row kinds emitted per range. All but its single summary have a ``place``: the count of prior delimiters in the range.
_RECORD, _INVALID, _FRAGMENT, _SUMMARY = range(4)
_ITEM_TYPES = {
    "kind": pa.int8(),
    "place": pa.int64(),
    "league_key": pa.string(),
    "record_text": pa.string(),
}
_COUNT_COLUMNS = (
    "length",
    "has_text",
    "marks",
    "openings",
    "closings",
    "strays",
    "filled_items",
)
_MERGED_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "number": pa.int64()} | _ITEM_TYPES
)


def _find_structural_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets, byte values and running quote parity of unescaped quotes, brackets and commas."""
    data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(data.translate(_STRUCTURAL_BYTE_MASK), bool))
    tokens = np.frombuffer(data, np.uint8)[offsets]
    return offsets, tokens, np.logical_xor.accumulate(tokens == ord('"'))


def _compute_state_transitions(file_range: dict, data: bytes) -> Iterator[dict]:
    """Yield the range's change in parser state for both cases: starting outside and inside a string."""
    _, tokens, quote_parity = _find_structural_bytes(data)
    depth_deltas = _DEPTH_DELTAS[tokens]
    yield file_range | dict(
        zip(
            _STATE_TRANSITION_COLUMNS,
            (
                quote_parity[-1:].sum(),
                depth_deltas[~quote_parity].sum(),
                depth_deltas[quote_parity].sum(),
            ),
        )
    )


def _find_delimiters(
    data: bytes, in_string: bool, depth: int
) -> tuple[list[int], list[int]]:
    """Return the offsets of the delimiters in a range and the nesting depth after each."""
    offsets, tokens, quote_parity = _find_structural_bytes(data)
    offsets = offsets[quote_parity == in_string]
    tokens = tokens[quote_parity == in_string]
    depth_deltas = _DEPTH_DELTAS[tokens]
    depth_after = depth + np.cumsum(depth_deltas)
    is_delimiter = np.where(
        depth_deltas == 0,
        (tokens == ord(",")) & (depth_after == 1),
        depth_after - (depth_deltas > 0) <= 0,
    )
    return offsets[is_delimiter].tolist(), depth_after[is_delimiter].tolist()


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _to_json_line(body: bytes, keyed: bool) -> dict:
    """Return a record's key and single-line text. It is parsed only for validation, so number formats are preserved."""
    try:
        text, key = body.decode(), None
        value = json.loads(
            f"{{{text}}}" if keyed else text,
            parse_constant=_reject_json_constant,
            parse_int=len,
        )
        if keyed:
            (key,) = value
            text, key = (
                text[_JSON_KEY_RE.match(text).end() :],
                key.encode(errors="replace").decode(),
            )
    except (ValueError, RecursionError):
        return {"kind": _INVALID}
    return {
        "kind": _RECORD,
        "league_key": key,
        "record_text": _LINE_BREAK_RE.sub("", text).strip(),
    }


def _split_range(file_range: dict, data: bytes) -> Iterator[dict]:
    """Yield the range's summary row, then its records and fragments, stopping after the first invalid record."""
    has_text = bool(data.decode(errors="replace").strip(WHITESPACE))
    summary = file_range | {
        "kind": _SUMMARY,
        "length": len(data),
        "has_text": int(has_text),
    }
    if (keyed := file_range["keyed"]) is None:
        yield summary
        return

    offsets, depths = _find_delimiters(
        data, file_range["in_string"], file_range["depth"]
    )
    bodies = [
        data[left + 1 : right] for left, right in pairwise([-1, *offsets, len(data)])
    ]
    depths = np.array([file_range["depth"], *depths])
    has_content = np.array([bool(body.strip(_JSON_WHITESPACE)) for body in bodies])
    num_opening, num_closing, num_commas = map(
        bytes(data[offset] for offset in offsets).count, b"{}," if keyed else b"[],"
    )
    num_unexpected = (
        len(offsets)
        - num_opening
        - num_closing
        - num_commas
        + np.count_nonzero((depths < 0) | has_content & (depths == 0))
    )
    counts = {
        "marks": len(offsets),
        "openings": num_opening,
        "closings": num_closing,
        "strays": num_unexpected,
    }
    yield summary | counts | {
        "filled_items": np.count_nonzero(has_content & (depths > 0))
    }

    for index in np.flatnonzero(depths > 0).tolist():
        is_complete = 0 < index < len(offsets)
        item = (
            _to_json_line(bodies[index], keyed)
            if is_complete
            else {"kind": _FRAGMENT, "fragment": bodies[index]}
        )
        yield {name: file_range[name] for name in _RANGE_KEY} | item | {"place": index}
        if item["kind"] == _INVALID:
            return


def _parse_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [
            row | _to_json_line(b"".join(row["fragments"]), row["keyed"])
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(records, _MERGED_RECORD_SCHEMA)


def _extend_arrow_schema(df: DataFrame, fields: dict[str, pa.DataType]) -> pa.Schema:
    return pa.schema(
        {field.name: field.type for field in to_arrow_schema(df.schema)} | fields
    )


def _sum_over_preceding_ranges(column: Column | str) -> Column:
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("number")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))


def _with_start_state(ranges: ByteRanges) -> ByteRanges:
    """Add each range's initial parser state (``in_string`` and ``depth``) to the index."""
    if not ranges.divided:
        return replace(
            ranges,
            index=ranges.index.withColumns(
                {"in_string": F.lit(False), "depth": F.lit(0)}
            ),
        )
    transitions_df = ranges.map(
        _compute_state_transitions,
        _extend_arrow_schema(
            ranges.index, dict.fromkeys(_STATE_TRANSITION_COLUMNS, pa.int64())
        ),
    )
    state_df = transitions_df.withColumn(
        "in_string", _sum_over_preceding_ranges("flips") % 2 == 1
    )
    depth_delta = F.when(F.col("in_string"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    return replace(
        ranges,
        index=state_df.withColumn(
            "depth", _sum_over_preceding_ranges(depth_delta)
        ).drop(*_STATE_TRANSITION_COLUMNS),
    )


def _with_file_summary(df: DataFrame) -> DataFrame:
    """Add per-file totals, the delimiter count of preceding ranges (``earlier``) and any structural ``fault``."""
    totals = {
        name: F.sum(name).over(Window.partitionBy("path")) for name in _COUNT_COLUMNS
    }
    structure_error = F.when(F.col("keyed"), "not a single JSON object").otherwise(
        "not a single JSON array"
    )
    error = F.when(
        (F.col("strays") > 0) | (F.col("openings") != 1), structure_error
    ).when(F.col("closings") == 0, "cut off")
    return df.withColumns(
        {"earlier": _sum_over_preceding_ranges("marks"), **totals}
    ).withColumn("fault", error)


def _merge_spanning_records(parsed_df: DataFrame) -> DataFrame:
    """Reassemble records that span ranges, assigning them to range 0 with a file-level ``place``.

    After an unbalanced quote a fragment can be the entire rest of a file, so files with structural errors are skipped.
    """
    summaries_df = _with_file_summary(
        parsed_df.filter(F.col("kind") == _SUMMARY)
    ).filter(F.col("fault").isNull())
    fragments_df = parsed_df.filter(F.col("kind") == _FRAGMENT).select(
        *_RANGE_KEY, "place", "fragment"
    )
    joined_df = lookup(
        fragments_df,
        summaries_df.select(*_RANGE_KEY, "keyed", "earlier"),
        _RANGE_KEY,
        "inner",
    )
    by_record = joined_df.groupBy(
        "path", "keyed", (F.col("earlier") + F.col("place")).alias("place")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("number", "fragment")))[
        "fragment"
    ]
    grouped_df = by_record.agg(
        sorted_fragments.alias("fragments"), F.lit(0).alias("number")
    )
    return store(
        grouped_df.mapInArrow(
            _parse_fragments, from_arrow_schema(_MERGED_RECORD_SCHEMA)
        )
    )


def _record_position() -> Column:
    return F.col("earlier") + F.col("place") - 1


def _with_validation_results(parsed_df: DataFrame) -> DataFrame:
    """Return one row per range with the validation result for its file."""
    summaries_df = _with_file_summary(
        parsed_df.filter(F.col("kind").isin(_SUMMARY, _INVALID))
    )
    is_empty_container = (F.col("marks") == 2) & (F.col("filled_items") == 0)
    first_invalid_pos = F.when(
        ~is_empty_container, F.min(_record_position()).over(Window.partitionBy("path"))
    )
    error = F.coalesce(
        "fault",
        F.concat(F.lit("record "), first_invalid_pos, F.lit(" is not valid JSON")),
    )
    state = (
        F.when(F.col("size").isNull(), MISSING)
        .when(F.col("length") != F.col("size"), UNREADABLE)
        .when(F.col("has_text") == 0, EMPTY)
        .when(error.isNotNull(), MALFORMED)
        .otherwise(OK)
    )
    record_count = F.when(is_empty_container, 0).otherwise(F.col("marks") - 1)
    result_columns = {
        "state": state,
        "fault": F.when(state == MALFORMED, error),
        "records": F.when(state == OK, record_count),
    }
    return summaries_df.withColumns(result_columns).filter(F.col("kind") == _SUMMARY)


@dataclass(frozen=True)
class SplitResult:
    """Per-file validation results and the extracted records. Both DataFrames include the input file columns.

    ``verdicts`` has one row per file, with its ``state``, the error (``fault``) if malformed, and the number of
    ``records`` if valid. ``records`` has one row per record of the valid files, with ``record_pos``, ``league_key``
    and ``record_text``.
    """

    verdicts: DataFrame
    records: DataFrame


def split_json_files(
    files_df: DataFrame, range_bytes: int | None = None
) -> SplitResult:
    """Validate that each file is a single JSON array, and extract the records of valid files as single-line JSON.

    ``files_df`` has ``path``, ``size`` (null for a missing file) and ``keyed``: true if the file must be an object
    instead, null if it is not JSON and only needs to be non-blank. A file with an error anywhere in it yields no
    records. A task holds one range or one record in memory at a time.
    """
    ranges = _with_start_state(split_into_byte_ranges(files_df, range_bytes))
    fields = {
        "number": pa.int64(),
        **_ITEM_TYPES,
        "fragment": pa.binary(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
    parsed_df = store(ranges.map(_split_range, _extend_arrow_schema(files_df, fields)))
    if ranges.divided:
        parsed_df = union_all([parsed_df, _merge_spanning_records(parsed_df)])

    validated_df = materialize(
        _with_validation_results(parsed_df).select(
            *files_df.columns, "state", "fault", "records", "number", "earlier"
        )
    )
    records_df = parsed_df.filter(F.col("kind") == _RECORD).select(
        *_RANGE_KEY, "place", "league_key", "record_text"
    )
    valid_records_df = lookup(
        records_df, validated_df.filter(F.col("state") == OK), _RANGE_KEY, "inner"
    )
    return SplitResult(
        validated_df.filter(F.col("number") == 0).drop("number", "earlier"),
        valid_records_df.select(
            *files_df.columns,
            _record_position().cast("int").alias("record_pos"),
            "league_key",
            "record_text",
        ),
    )
