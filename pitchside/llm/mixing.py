"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

Sampling a source at a rate of 1.4 takes every document once and 40% of its words a second time. Independent sampling
would miss that target through random variation. Instead, each document has a *claim*: its fractional allocation of
one extra copy, measured in words. Claims are paired, and words are randomly transferred between them until one claim
is either a full copy or zero. This preserves each document's expected copy count and the pair's total word count.
The remaining fractional claim, the *residual*, is paired with the next one.

Rounding runs as a tree aggregation. Each block resolves all but one of its claims, and the residuals of many blocks
form a block at the next level, so a source never has to fit in one task. The implementation uses only DataFrame
operations.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.columns import alias_columns
from pitchside.llm.rows import replicate_rows, row_key
from pitchside.llm.texts import word_count
from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.operators.ordering import assign_ids
from pitchside.operators.reshape import union_all
from pitchside.workspace import materialize, store

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default_weight``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default_weight)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = assign_ids(sources, [F.asc_nulls_last("source")], "rank")
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("rank") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def allocate_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count, allocating ``share`` times the total size in proportion to ``weight``.

    Each target is capped at ``max_copies`` times the source's size. Any excess is redistributed to the uncapped
    sources by weight until no source exceeds its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_copies * size <= words_per_weight * weight
        sums = [
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ]
        total_words, capped_words, uncapped_weight = (
            total or 0 for total in sources.agg(*sums).first()
        )
        next_rate = (
            (share * total_words - max_copies * capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_rate <= words_per_weight:
            return sources.withColumn(
                "target",
                F.least(words_per_weight * weight, (max_copies * size).cast("double")),
            )
        words_per_weight = next_rate


def _pivotal_sample_block(claims: Column) -> Column:
    """Round an array of ``claims`` pairwise, returning the keys rounded up (``winners``) and the ``residual`` claim.

    Each claim has a ``key``, the document's ``size``, the number of ``words`` allocated to it, and a uniform random
    ``draw``.
    """

    def round_pair(acc: Column, claim: Column) -> Column:
        residual = acc.residual
        words = residual.words + claim.words
        upper = F.least(words, residual.size)
        lower = F.greatest(words - claim.size, F.lit(0.0))

        def transfer_words(recipient: Column, donor: Column) -> Column:
            remainder = donor.withField("words", words - recipient.size)
            rounded_up = F.struct(
                remainder.alias("residual"),
                F.array_append(acc.winners, recipient.key).alias("winners"),
            )
            fractional = F.struct(
                recipient.withField("words", words).alias("residual"),
                acc.winners.alias("winners"),
            )
            return F.when(words >= recipient.size, rounded_up).otherwise(fractional)

        # The residual ends up with ``upper`` or ``lower`` words, with probabilities that preserve its expected value.
        residual_receives = claim.draw * (upper - lower) < residual.words - lower
        return F.when(residual_receives, transfer_words(residual, claim)).otherwise(
            transfer_words(claim, residual)
        )

    initial = F.struct(
        claims[0].alias("residual"), F.array().cast("array<binary>").alias("winners")
    )
    return F.aggregate(F.slice(claims, 2, F.size(claims)), initial, round_pair)


def pivotal_sample(
    claims: DataFrame, max_claims: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``key`` of each claim that is rounded up to a full copy.

    ``claims`` has the columns ``pool``, ``key``, ``size``, ``words`` and ``n_claims``, an upper bound on the number of
    claims in the pool. ``max_claims`` is the largest such bound. Claims are hashed into blocks of about ``fan_in``.
    Each pool's final residual is rounded to the nearer of zero and one copy, so the pool's word count is off by at
    most half of that document.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("n_claims"))
    claims = claims.select("pool", bucket.alias("block"), "key", "size", "words")
    selected_keys = []
    for level in count(1):
        sort_key = F.xxhash64(F.lit(seed), F.lit(level), "key")
        draw = F.shiftrightunsigned(F.xxhash64(sort_key), 11) / 2.0**53
        claim = F.struct(
            sort_key.alias("order"), "key", "size", "words", draw.alias("draw")
        )
        blocks = claims.withColumn("block", F.floor(F.col("block") / fan_in)).groupBy(
            "pool", "block"
        )
        block_claims = blocks.agg(F.sort_array(F.collect_list(claim)).alias("claims"))
        sampled = materialize(
            block_claims.select(
                "pool", "block", _pivotal_sample_block(F.col("claims")).alias("outcome")
            )
        )
        selected_keys.append(sampled.select(F.explode("outcome.winners").alias("key")))
        claims = sampled.select("pool", "block", "outcome.residual.*")
        if fan_in**level >= max_claims:
            return union_all(
                [
                    *selected_keys,
                    claims.filter(2 * F.col("words") >= F.col("size")).select("key"),
                ]
            )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 0,
    fan_in: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute each document's copy count, splitting ``share`` times the corpus word count across sources by weight.

    Rows with the same ID, text and source are grouped into one document, with their count in ``rows``. The plan also
    has the document's ``key``, ``id``, ``source`` and ``size`` in words, its source's ``source_size`` and ``target``,
    and ``copies``, which is at most ``max_copies`` per input row. Each source's word count is within half a document
    of its target. The plan depends only on the rows and ``seed``, not on row order or partitioning.

    Texts are not truncated. A text that is null or has no words gets size 0 and no copies. A null source is treated
    like any other source, IDs may be null or duplicated, empty input gives an empty plan, and other columns are
    ignored.
    """
    if fan_in < 2:
        raise ValueError("A block must have room for two claims.")
    key = row_key(doc_id, text, source)
    columns = {
        "key": key,
        "id": F.col(doc_id),
        "source": F.col(source),
        "size": word_count(text),
    }
    documents = store(
        docs.select(*alias_columns(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("rows"))
    )

    size, row_count = F.col("size"), F.col("rows")
    totals = documents.groupBy("source").agg(
        F.sum(size * row_count).alias("source_size"), F.count("*").alias("n_claims")
    )
    sources = allocate_source_targets(weighting(materialize(totals)), share, max_copies)
    pool = F.to_json(F.struct("source")).alias("pool")
    with_targets = lookup(
        documents.select("*", pool),
        sources.select(pool, "source_size", "target", "n_claims"),
        ["pool"],
    )

    expected = F.when(
        size > 0, row_count * (F.col("target") / F.col("source_size"))
    ).otherwise(0.0)
    allocations = with_targets.withColumns(
        {"whole": F.floor(expected), "words": (expected - F.floor(expected)) * size}
    )
    max_claims = sources.agg(F.max("n_claims")).first()[0] or 0
    selected_keys = pivotal_sample(
        allocations.filter(F.col("words") > 0), max_claims, fan_in, seed
    )
    plan = sort_merge_join(
        allocations, selected_keys.withColumn("extra", F.lit(1)), "key", "left"
    )
    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return plan.select(
        *columns, "rows", "source_size", "target", copies.alias("copies")
    )


def distribute_copies_to_rows(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per input row, splitting ``copies`` as evenly as possible among duplicate rows."""
    row_count, copies = F.col("rows"), F.col("copies")
    exploded = plan.withColumn("row", F.explode(F.sequence(F.lit(0), row_count - 1)))
    return exploded.withColumn(
        "copies", F.floor((copies + F.col("row")) / row_count)
    ).drop("key", "rows", "row")


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Replicate each document in ``docs`` according to a ``plan_mix`` plan, adding a zero-based ``copy`` index.

    Other columns pass through, except that an existing ``copy`` column is overwritten.
    """
    return replicate_rows(docs, row_key(doc_id, text, source), plan, "copy")
