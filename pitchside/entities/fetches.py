"""Stored fetches: filter successful ones, select the latest per URL, and aggregate the fetch history of requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.operators.dedup import dedup_first, dedup_latest
from pitchside.operators.joins import sort_merge_join, lookup
from pitchside.operators.ordering import assign_ids
from pitchside.sources.layouts import Layout
from pitchside.sources.pages import parse_pages

OK = 200
REDIRECTS = (301, 302, 303, 307, 308)
FETCH_ORDER_COLUMNS = ("fetched_at", "fetch_id")


def is_successful_fetch() -> Column:
    """Return whether a fetch has HTTP status 200. The result is never null."""
    return F.col("status").eqNullSafe(OK)


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Keep one row per ``fetch_id``. Rows that share an id are exact duplicates."""
    return dedup_first(fetches, ["fetch_id"], ["url"])


def parse_latest_pages(
    pages: DataFrame, only_if: Mapping[str, Column] | None = None, **layouts: Layout
) -> DataFrame:
    """Return ``url``, ``fetched_at``, ``fetch_id`` and ``parse_pages`` output for each URL's latest successful fetch."""
    parsed = parse_pages(
        pages.filter(is_successful_fetch()).select("url", *FETCH_ORDER_COLUMNS, "html"),
        only_if,
        **layouts
    )
    return dedup_latest(parsed, ["url"], FETCH_ORDER_COLUMNS)


def parse_latest_pages_of_kind(
    pages: DataFrame, kind: str, layout: Layout
) -> DataFrame:
    """Return the URLs whose latest successful fetch is of ``kind``, parsed with ``layout`` into a column of that name.

    Fetches of other kinds count when determining the latest fetch, but their HTML is not read.
    """
    successful = pages.filter(is_successful_fetch())
    matches_kind = F.col("kind").eqNullSafe(kind)
    parsed = parse_pages(
        successful.filter(matches_kind).select("url", *FETCH_ORDER_COLUMNS, "html"),
        **{kind: layout}
    )
    fetches = parsed.unionByName(
        successful.filter(~matches_kind).select("url", *FETCH_ORDER_COLUMNS),
        allowMissingColumns=True,
    )
    return (
        dedup_latest(fetches, ["url"], FETCH_ORDER_COLUMNS)
        .filter(F.col(kind).isNotNull())
        .select("url", kind)
    )


def join_requests_to_pages(requests: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Join ``requests`` to ``parsed_pages`` on ``url``, giving one record per fetch with request and parsed columns.

    ``doc_id`` is assigned in fetch order, and ``saved_at`` is the fetch timestamp.
    """
    responses = deduplicate_fetches(lookup(parsed_pages, requests, ["url"], "inner"))
    data_cols = [
        *requests.drop("url").columns,
        *parsed_pages.drop("url", *FETCH_ORDER_COLUMNS).columns,
    ]
    return assign_ids(responses, FETCH_ORDER_COLUMNS, "doc_id").select(
        "doc_id", F.col("fetched_at").alias("saved_at"), *data_cols
    )


def aggregate_fetch_history(pages: DataFrame) -> DataFrame:
    """Aggregate per ``url``: the number of ``attempts``, whether any succeeded, and the latest status and timestamp."""
    fetches = pages.select("url", *FETCH_ORDER_COLUMNS, "status").distinct()
    latest_fetch = F.max(F.struct(*FETCH_ORDER_COLUMNS, "status"))
    return fetches.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.bool_or(is_successful_fetch()).alias("fetched"),
        latest_fetch["status"].alias("last_status"),
        latest_fetch["fetched_at"].alias("last_fetched_at"),
    )


def with_fetch_history(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Left-join distinct ``requests`` to ``aggregate_fetch_history`` on ``url``, keeping URLs never attempted."""
    return sort_merge_join(
        requests, aggregate_fetch_history(pages), "url", "left"
    ).fillna({"attempts": 0, "fetched": False})
