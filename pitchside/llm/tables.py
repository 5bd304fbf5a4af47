"""Schemas and readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.storage import get_size_bytes

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint"},
}

_SMALL_TABLE_BYTES_PER_CORE = 8 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, casting those listed in ``TABLE_SCHEMAS`` to their declared types."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    column_types = {
        column: dtype
        for column, dtype in TABLE_SCHEMAS[name].items()
        if column in table.columns
    }
    return table.withColumns(
        {column: F.col(column).cast(dtype) for column, dtype in column_types.items()}
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a small table with few files so that text processing uses every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    has_few_files = len(docs.inputFiles()) < cores
    if (
        has_few_files
        and get_size_bytes(spark, f"{data_dir}/documents.parquet")
        < cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return docs.repartition(cores)
    return docs
