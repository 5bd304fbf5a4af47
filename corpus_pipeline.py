"""Five-stage pipeline that turns raw documents into a training mix.

Each stage processes the full output of the previous one, and its result is materialized as Parquet and read back.
Every stage except the last preserves its input columns, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import queries
from pitchside.llm.decontamination import find_contamination
from pitchside.llm.line_dedup import remove_boilerplate
from pitchside.llm.mixing import apply_mix
from pitchside.llm.quality_classifier import score_quality
from pitchside.llm.simhash import drop_near_duplicates
from pitchside.llm.tables import read_corpus_table, read_documents
from pitchside.llm.texts import WORD_PATTERN
from pitchside.workspace import ScratchTable, resolve_output_dir, write_compressed


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in ``row``, so operator outputs cannot overwrite it."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the labels of these documents; if there are none, all documents are kept. Texts are
    scored without truncation, null text is treated as empty, and duplicate rows get the same result. Empty input gives
    empty output, and other columns pass through, including one named ``score``.
    """
    scored_df = score_quality(
        _wrap_input_rows(docs), queries.read_training_labels(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") >= queries.MIN_QUALITY_SCORE).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and recompute ``n_chars`` for the modified documents.

    A syndicated article is not boilerplate: its copies keep their text, and the next stage deduplicates them. A
    document is dropped if the removal leaves it with no words. All others are kept, including null and empty texts and
    duplicate rows. Texts are not truncated. Empty input gives empty output, and other columns pass through.
    """
    cleaned_df = remove_boilerplate(
        _wrap_input_rows(docs), queries.BOILERPLATE_MIN_SITES, spare_copies=True
    )
    row = F.col("row").withField("text", F.col("text"))
    changed = F.col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
        )
    return (
        cleaned_df.filter(~changed | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, sorting null ids last.

    Texts are hashed without truncation. Null texts and texts with no words form one cluster, as do duplicate rows.
    Empty input gives empty output, and other columns pass through.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Texts are searched without truncation. Null and empty texts are kept, and duplicate rows get the same result. Empty
    input gives empty output, an empty benchmark drops nothing, and other columns pass through.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _wrap_input_rows(docs),
        benchmark_df,
        queries.LEAK_EDIT_SHARE,
        queries.LEAK_RECALL,
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, numbering the copies of each from 0 in ``copy``.

    An existing ``copy`` column is overwritten. Texts are counted without truncation; null texts and texts with no words
    are excluded. Duplicate rows count as one document with their combined weight, and a null source is its own source.
    Empty input gives an empty mix, and other columns pass through.
    """
    return apply_mix(docs, queries.plan_default_mix(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives an empty mix.

    The mix is written to ``out_dir``, which must not exist yet, or by default to a new subdirectory of the shared
    directory. Each intermediate table is discarded as soon as the next stage's output has been written.
    """
    docs = read_documents(spark, sf_dir)
    previous_table = None
    *cleaning_stages, (_, mixing_stage) = STAGES
    for _, stage in cleaning_stages:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    mix_df = write_compressed(
        mixing_stage(spark, docs, sf_dir),
        resolve_output_dir(spark, out_dir, "training_mix"),
    )
    previous_table.discard()
    return mix_df
