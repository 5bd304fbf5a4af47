"""Corpus jobs. Each applies one operator, with its production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import mixing, neighbours, pii, warc
from pitchside.llm.conversation_repair import RepairResult, repair_conversations
from pitchside.llm.decontamination import find_contamination
from pitchside.llm.digests import concat_sha256
from pitchside.llm.license_rules import COMMON_PHRASES, RULES
from pitchside.llm.licenses import scan_licenses
from pitchside.llm.line_dedup import remove_boilerplate
from pitchside.llm.prefix_trie import PrefixTrie, prefix_trie
from pitchside.llm.quality_classifier import score_quality
from pitchside.llm.quality_rules import score_with_rules
from pitchside.llm.simhash import near_duplicate_groups
from pitchside.llm.substring_dedup import remove_repeated_substrings
from pitchside.llm.tables import read_corpus_table, read_documents
from pitchside.llm.texts import utf8_bytes
from pitchside.operators.joins import sort_merge_join
from pitchside.workspace import resolve_output_dir

BOILERPLATE_MIN_SITES = 10
SHINGLE_WORDS, SIMHASH_RADIUS = 4, 4
MIN_QUALITY_SCORE = 0.3
MIN_REPEAT_BYTES = 200
LEAK_EDIT_SHARE, LEAK_RECALL = 0.1, 0.97
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
QUERY_STRIDE = 50
NEIGHBOURS = 5
PRUNING_FACTOR = 2.0


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, labels_dir: str) -> DataFrame:
    """Read the training labels, excluding a 20% holdout set selected by a checksum of the document id."""
    return read_corpus_table(spark, labels_dir, "labels").filter(~_is_held_out())


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Build the mixing plan for ``docs`` using ``MIX_WEIGHTS``."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(MIX_WEIGHTS), MIX_SHARE, MAX_COPIES
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, returning each document's cleaned text and removed line count."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir), BOILERPLATE_MIN_SITES)
    return cleaned.select("doc_id", "n_removed_lines", "text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The base columns cover every match of the three common phrases, including matches suppressed by a more specific
    rule. ``labels`` adds the licenses that remain after suppression, and ``score`` is the confidence in those.
    """
    scanned = scan_licenses(read_documents(spark, data_dir))
    base_matches = F.filter(
        "detections",
        lambda match: match.rule.isin([RULES.index(rule) for rule in COMMON_PHRASES]),
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches.label).alias("base_labels"),
        format_labels(F.concat(base_matches.label, "licenses")).alias("labels"),
        F.col("license_confidence").alias("score"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label (score >= 0.3) and holdout flag."""
    scored = score_quality(
        read_documents(spark, data_dir), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def page_archives(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and return the pages read back through their indexes.

    Archives are written to ``streams/`` under ``out_dir``, and the normalised archives and sidecars to ``seekable/``.
    """
    base_dir = resolve_output_dir(spark, out_dir, "page_archives")
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{base_dir}/streams"
    )
    normalised = warc.normalise_archives(archives, f"{base_dir}/seekable")
    if corrupt_archive := normalised.dropna(subset="damage").first():
        raise OSError(
            f"{corrupt_archive.source} cannot be read back: {corrupt_archive.damage}"
        )
    return warc.extract_archived_pages(warc.read_records(warc.read_index(normalised)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, returning each document's removed byte count and a digest of the rest."""
    deduped = remove_repeated_substrings(
        read_documents(spark, data_dir), MIN_REPEAT_BYTES
    )
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped.select(
        "doc_id",
        F.length(utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans of each document, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover only unobfuscated identifiers; ``spans`` also includes obfuscated ones.
    """
    all_spans = F.col("pii_spans")
    plain_spans = F.filter(all_spans, lambda span: ~span.disguised)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pii_df = pii.detect_pii(read_documents(spark, data_dir))
    digest = F.sha2(format_spans(plain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, pii.PII_KINDS),
        digest,
        format_spans(all_spans).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document when a budget of 150% of all words is split across sources by weight."""
    mix_df = mixing.distribute_copies_to_rows(
        plan_default_mix(read_documents(spark, data_dir))
    )
    n_sampled = (F.col("copies") * F.col("size")).alias("taken")
    return mix_df.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        n_sampled,
        "source",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, or a long line from one, with at most 10% of the words edited."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination_df = find_contamination(
        read_documents(spark, data_dir), benchmark, LEAK_EDIT_SHARE, LEAK_RECALL
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the weighted quality rules.

    A text with fewer than 20 words, or with over 30% of its words in repeated passages, is always rejected.
    """
    scored = score_with_rules(read_documents(spark, data_dir))
    stats = F.col("statistics")
    base_failed = (stats.n_words < MIN_WORDS) | (
        100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words
    )
    return scored.select(
        "doc_id",
        *[
            stats[name].alias(name)
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ],
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality_probability") >= 0.5)).alias("kept"),
        "quality_probability",
        F.array_join("objecting_rules", ",").alias("objecting_rules"),
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with the SHA-256 of the comma-joined ids of the conversations that end at it."""
    keys = ["conv_id", "depth"]
    endings = trie.endings.withColumn(
        "text", F.array_join(F.col("conv_ids").cast("array<string>"), ",")
    )
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    node_cols = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return sort_merge_join(
        trie.nodes, concat_sha256(endings, keys, ","), keys, "left"
    ).select(*keys, *node_cols, digest)


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its conversation count, and the words sharing saves in its subtree."""
    return describe_trie(
        prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def describe_repairs(repairs: RepairResult) -> DataFrame:
    """Return the repair report with the SHA-256 of each repaired conversation, serialised as ``role:text`` lines."""
    lines = F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text))
    text = F.when(F.size("turns") > 0, F.array_join(lines, "\n"))
    parts = repairs.segments.withColumns(
        {"text": text, "part": F.col("segment"), "n_parts": F.col("n_segments")}
    )
    digests = concat_sha256(parts, ["conv_id"], "\n").withColumnRenamed(
        "sha256", "repaired_sha256"
    )
    return sort_merge_join(repairs.report, digests, "conv_id")


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's defects and the minimum-cost edits that make user and assistant turns alternate."""
    return describe_repairs(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    factor: float = PRUNING_FACTOR,
) -> DataFrame:
    """Find the ``k`` nearest other embeddings by cosine similarity for each embedding whose id is divisible by 50.

    The search is exact when ``factor`` is 1.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, k, factor)
