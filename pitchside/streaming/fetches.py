"""Streaming jobs over page fetches. Duplicate deliveries are identified by ``fetch_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.entities.fetches import is_successful_fetch
from pitchside.functions.urls import SITE_ROOT, absolute_url
from pitchside.sources import layouts
from pitchside.sources.pages import parse_pages
from pitchside.sources.tables import stream_table
from pitchside.streaming.sinks import AppendSink, MergedTable, run_available_now
from pitchside.workspace import resolve_output_dir

_FETCH_KEY = ["fetch_id", "fetched_at"]


def stream_team_counter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    root: str = SITE_ROOT,
) -> DataFrame:
    """Append the teams of each league page to a table, and count pages and teams per URL.

    A page without teams produces one row with a null ``row_pos``, so that it is still counted.
    """
    pages_df = stream_table(spark, data_dir, "site_pages", files_per_batch).filter(
        is_successful_fetch() & (F.col("kind") == "league")
    )
    fetch_cols = ["fetch_id", "fetched_at", "url"]
    parsed_df = parse_pages(
        pages_df.select(*fetch_cols, "html"), teams=layouts.TEAM_LIST_LAYOUT
    )
    deduped_df = parsed_df.dropDuplicates(_FETCH_KEY)
    exploded_df = deduped_df.select(
        *fetch_cols, F.posexplode_outer("teams").alias("row_pos", "team")
    )
    teams_df = exploded_df.select(*fetch_cols, "row_pos", "team.*").withColumn(
        "team_url", absolute_url("team_url", root)
    )
    sink = AppendSink(
        teams_df,
        f"{resolve_output_dir(spark, out_dir, 'stream_team_counter')}/team_rows",
    )
    run_available_now(spark, sink)

    is_empty_page = F.col("row_pos").isNull()
    aggregates = [
        F.count_if(is_empty_page | (F.col("row_pos") == 0)).alias("pages"),
        F.count_if(is_empty_page).alias("empty_pages"),
        F.count("row_pos").alias("team_rows"),
        F.count_distinct("team_url").alias("teams"),
        F.max("fetched_at").alias("last_fetched_at"),
    ]
    return sink.read().groupBy("url").agg(*aggregates)


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain counts of fetches, redirects and failures per UTC hour and page kind."""
    pages_df = stream_table(spark, data_dir, "site_pages", files_per_batch)
    fetches_df = pages_df.select(*_FETCH_KEY, "kind", "status").dropDuplicates(
        _FETCH_KEY
    )
    ok_count = F.count_if(is_successful_fetch())
    redirect_count = F.count_if(F.col("status").between(300, 399))
    hourly_groups = fetches_df.fillna({"kind": "other"}).groupBy(
        F.window("fetched_at", "1 hour"), "kind"
    )
    counts_df = hourly_groups.agg(
        F.count("*").alias("fetches"),
        ok_count.alias("ok"),
        redirect_count.alias("redirects"),
        (F.count("*") - ok_count - redirect_count).alias("failures"),
    )
    updates_df = counts_df.select(
        F.col("window.start").alias("hour_start"), *counts_df.columns[1:]
    )
    table_dir = (
        f"{resolve_output_dir(spark, out_dir, 'stream_crawl_health')}/crawl_health"
    )
    sink = MergedTable.keyed(updates_df, table_dir, ["hour_start", "kind"])
    run_available_now(spark, sink)
    return sink.read()
