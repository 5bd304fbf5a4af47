"""Row-level validation. A validated DataFrame has a ``reason`` column that is null for accepted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.dedup import dedup_first
from pitchside.operators.joins import sort_merge_join


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if there is none."""
    return F.coalesce(*[F.when(condition, name) for name, condition in rules.items()])


def apply_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``reason`` column with the name of the first rule that each row fails."""
    return df.withColumn("reason", first_failed_rule(rules))


def is_accepted() -> Column:
    return F.col("reason").isNull()


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(is_accepted()).drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(~is_accepted())


def reject_duplicates(
    validated_df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    reason: str,
    exempt: Column | None = None,
) -> DataFrame:
    """Reject all but the first accepted row for each ``key``. Rows that are already rejected are ignored.

    ``order_cols`` must uniquely identify a row. The first rows are joined back on these columns rather than on the
    key, so duplicate keys cannot skew the join. Rows matching ``exempt`` are excluded from deduplication.
    """
    is_candidate = is_accepted() if exempt is None else is_accepted() & ~exempt
    first_df = dedup_first(validated_df.filter(is_candidate), [key], order_cols).select(
        *order_cols, F.lit(True).alias("_first")
    )
    flagged_df = sort_merge_join(validated_df, first_df, order_cols, "left")
    updated_reason = F.when(is_candidate & F.col("_first").isNull(), reason).otherwise(
        F.col("reason")
    )
    return flagged_df.withColumn("reason", updated_reason).select(*validated_df.columns)
