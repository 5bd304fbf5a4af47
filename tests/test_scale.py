"""Scalability tests for query plan shapes and code paths that only run on large tables."""

import contextlib
import io
import itertools
import re
import threading

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchside.operators import brackets, clustering, dedup, joins, ordering, profile
from pitchside.plans import (
    extraction,
    frontier,
    quality,
    segments,
)
from tests import handmade
from tests.compare import assert_same_rows, read_rows, collect_rows

LARGE_CLUSTER_CONF = {
    joins.BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "11",
}


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture(autouse=True)
def whole_scan_descriptions(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 100 != 1, F.col("id") % 500
    )
    return spark.range(60_000, numPartitions=12).withColumns(
        {"key": key, "_hash": F.lit("a clashing name")}
    )


def make_doubled_keys_df(spark):
    return (
        spark.range(800)
        .groupBy((F.col("id") % 400).alias("key"))
        .agg((2 * F.min("id")).alias("double"))
    )


@contextlib.contextmanager
def losing_the_executor(spark):
    """Simulate executor loss by repeatedly dropping shuffle output and cached blocks, backing off so jobs can finish."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_executor_data():
        for iteration in itertools.count():
            if stop_event.wait(0.2 + 0.05 * iteration):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_lookup_broadcasts_only_when_measured_size_is_within_threshold(
    spark, hot_rows, settings
):
    assert "Exchange hashpartitioning" not in get_query_plan(
        joins.lookup(hot_rows, make_doubled_keys_df(spark), ["key"])
    )
    settings({joins.BROADCAST_BYTES_CONF: str(400 * 24 - 1)})
    assert "Broadcast" not in get_query_plan(
        joins.lookup(hot_rows, make_doubled_keys_df(spark), ["key"])
    )


def test_broadcast_size_includes_nested_values(spark, hot_rows, settings):
    settings({joins.BROADCAST_BYTES_CONF: "100000"})
    for array_size, is_broadcast in ((1, True), (10, False)):
        nested_df = make_doubled_keys_df(spark).withColumn(
            "lists", F.struct(F.array_repeat(F.lit("x" * 50), array_size).alias("of"))
        )
        assert (
            "Broadcast" in get_query_plan(joins.lookup(hot_rows, nested_df, ["key"]))
        ) == is_broadcast


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, hot_rows, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    aggregated_df = (
        joins.skew_join(hot_rows, make_doubled_keys_df(spark), ["key"])
        .groupBy("key")
        .agg(F.sum("id"), F.max("double"))
    )
    aggregated_df.collect()
    assert "SortMergeJoin(skew=true)" in get_query_plan(aggregated_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_salts_hot_key_without_aqe(spark, hot_rows, settings, how):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    )
    joined_df = joins.skew_join(hot_rows, make_doubled_keys_df(spark), ["key"], how)
    assert sorted(collect_rows(joined_df)) == sorted(
        collect_rows(
            hot_rows.join(make_doubled_keys_df(spark), "key", how).select(
                *joined_df.columns
            )
        )
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000 / 8
    )
    assert joined_df.columns[:3] == hot_rows.columns


def test_duplicates_are_dropped_before_shuffle(hot_rows):
    for df in (hot_rows, hot_rows.withColumn("key", F.col("key").cast("string"))):
        _, pre_shuffle_plan = get_query_plan(
            dedup.dedup_first(df, ["key"], ["id"])
        ).split("Exchange")
        assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_row_numbers_use_row_index_regardless_of_file_splits(spark, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.files.maxRecordsPerFile": "1000",
        }
    )
    filler = F.concat(*[F.sha2(F.concat("id", F.lit(salt)), 512) for salt in "abcd"])
    wide_df = spark.range(50_000, numPartitions=1).withColumn("filler", filler)
    should_number = F.when(F.col("id") % 4 > 0, F.col("id") % 2 == 1)
    numbered_df, total = ordering.number_partitioned_rows(
        wide_df, [F.desc("id")], "place", should_number
    )
    projected_df = numbered_df.select("id", "place")
    assert (
        total == 25_000
        and projected_df.groupBy(F.spark_partition_id()).count().count() > 1
    )
    assert_same_rows(
        projected_df.filter("id < 9000"),
        [(n, (49_999 - n) // 2 if n % 2 else None) for n in range(9000)],
    )
    assert "row_index" in get_query_plan(
        projected_df
    ) and "filler" not in get_query_plan(projected_df)


@pytest.fixture
def large_groups(spark, monkeypatch):
    """Return values by group (two groups are large), their DataFrame, and a list recording each sort's row count."""
    rng = np.random.default_rng(1)
    original_running_total = profile.running_total
    sort_row_counts = []
    groups = {
        None: 1e9 + rng.lognormal(0, 3, 60_001),
        "tied": np.append(np.zeros(20_000), rng.normal(size=40_000).round(4)),
        "small": rng.normal(size=10),
    }
    group_names = [name for name, values in groups.items() for _ in values]
    columns = {
        "group": [*group_names, None, "void"],
        "value": [*np.concatenate([*groups.values()]), None, None],
    }

    def running_total_spy(df, *args):
        sort_row_counts.append(df.count())
        return original_running_total(df, *args)

    monkeypatch.setattr(profile, "running_total", running_total_spy)
    monkeypatch.setattr(profile, "LARGE_GROUP", 10_000)
    return (
        groups,
        spark.createDataFrame(pa.table(columns)).repartition(7),
        sort_row_counts,
    )


@pytest.mark.parametrize(
    "margin", [brackets.MARGIN, 0.0005], ids=["brackets hold", "brackets miss"]
)
def test_quantiles_are_exact_regardless_of_sketch_accuracy(
    large_groups, monkeypatch, margin
):
    (groups, df, sort_row_counts), is_default_margin = (
        large_groups,
        margin == brackets.MARGIN,
    )
    monkeypatch.setattr(brackets, "MARGIN", margin)
    if not is_default_margin:
        monkeypatch.setattr(brackets, "_SKETCHED_ITEMS", 3000)
    probabilities = {
        "most": 1.0,
        "least": 0.0,
        "q1": 0.25,
        "near": 0.251,
        "odd": 0.61803,
    }
    expected = [
        (name, len(values), *np.quantile(values, [*probabilities.values()]).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        profile.quantiles(df, ["group"], probabilities),
        [*expected, ("void", 0, *[None] * 5)],
        1e-14,
    )
    assert (len(sort_row_counts) == 1) == is_default_margin and sort_row_counts[
        0
    ] < 2000


def test_moments_and_mode_include_values_outside_brackets(large_groups):
    groups, df, sort_row_counts = large_groups
    columns = ["mean", "std", "skewness", "minimum", "median", "maximum", "mode"]
    expected = [
        (
            name,
            *series.agg(["mean", "std", "skew", "min", "median", "max"]).tolist(),
            float(series.mode()[0]),
        )
        for name, series in zip(groups, map(pd.Series, groups.values()))
    ]
    assert_same_rows(
        profile.describe_groups(df, ["group"])
        .filter("n > 0")
        .select("group", *columns),
        expected,
        1e-7,
    )
    assert len(sort_row_counts) == 1 and sort_row_counts[0] < 2000


def test_scans_prune_unused_columns_and_nested_fields(spark, small_data):
    read_schemas = re.findall(
        r"(?:teams|leagues):array<struct<(.*)",
        get_query_plan(quality.name_join_fanout(spark, small_data)),
    )
    field_names = {tuple(re.findall(r"(\w+):", schema)) for schema in read_schemas}
    assert field_names == {("team_name",), ("team_name", "players", "age")}
    assert "html" not in get_query_plan(
        frontier.season_backfill_requests(spark, small_data)
    )


def test_html_is_parsed_after_filter_pushdown_and_before_shuffle(
    spark, odd_data, tmp_path
):
    pages = read_rows(odd_data, "site_pages")
    for part in range(8):
        handmade.write_rows(
            tmp_path / "site_pages.parquet" / f"{part}.parquet",
            "site_pages",
            pages[part::8],
        )
    plan_lines = (
        get_query_plan(extraction.extract_squads(spark, str(tmp_path)))
        .split("MapInArrow")[1]
        .splitlines()
    )
    scan_index = next(
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    )
    assert (
        "EqualNullSafe(status,200)" in plan_lines[scan_index]
        and "EqualNullSafe(kind,squad)" in plan_lines[scan_index]
    )
    assert not any("Exchange" in line for line in plan_lines[:scan_index])


def test_executor_side_cluster_aggregation_matches_direct_collect(
    spark, odd_data, monkeypatch
):
    expected = collect_rows(segments.elbow_curve(spark, odd_data))
    monkeypatch.setattr(clustering, "_DIRECT_COLLECT_TASKS", 0)
    assert_same_rows(segments.elbow_curve(spark, odd_data), expected)
