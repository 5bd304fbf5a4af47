"""Builders for small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}
# Column names that the operators use internally, added to test inputs to catch name collisions.
COLLIDING_COLUMNS = [
    *"key _key Finding findings id row site line place counts votes scan data start size pool copies".split(),
    *"segment digest path words shard mark plan vector before total".split(),
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()


def generate_prose(seed: int, n_words: int, line_words: int = 25) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, words = random.Random(seed), []
    for pos in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3, 4])))
        word = (
            word.capitalize() if pos % 9 == 0 else f"{word}." if pos % 9 == 8 else word
        )
        words.append(word + ("\n" if pos % line_words == line_words - 1 else " "))
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (9000, None, "a"),
        (9001, "", "a"),
        (9002, " \t\r\n\x0b\x0c\n", None),
        (9003, "One", "b"),
        (9004, "ÄÖ İK\u212a 😀\u00a0x\x00y \x1c z", "b"),
        (None, generate_prose(9005, 60), "a"),
        (None, generate_prose(9006, 60), None),
        (None, None, None),
        *[(9007, generate_prose(9007, 80), "c")] * 3,
        (9008, generate_prose(9008, 50), "c"),
        (9008, generate_prose(9009, 50), "é"),
        (9010, generate_prose(9010, 60_000), "a"),
    ]


def _table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    if table_name == "documents":
        rows = [
            (doc_id, text, None, source, None if text is None else len(text))
            for doc_id, text, source in rows
        ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from the rows and add ``COLLIDING_COLUMNS``, each set to its own name."""
    return spark.createDataFrame(_table(table_name, rows)).withColumns(
        {column: F.lit(column) for column in COLLIDING_COLUMNS}
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    assert result_df.select(*COLLIDING_COLUMNS).distinct().collect() == [
        tuple(COLLIDING_COLUMNS)
    ]


def write_data_dir(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables to a data directory as Parquet, and write all other tables empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(_table(name, tables.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


def read_generated_documents(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
