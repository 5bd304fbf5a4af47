"""Page sources for the crawl stages: raw fetched HTML, or an incremental store of previously parsed pages."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside import schemas
from pitchside.entities.fetches import (
    FETCH_ORDER_COLUMNS,
    parse_latest_pages,
    is_successful_fetch,
    deduplicate_fetches,
)
from pitchside.functions import urls
from pitchside.operators.dedup import dedup_latest
from pitchside.operators.joins import (
    join_bucketed,
    sort_merge_join,
    lookup,
    filter_by_ids,
    skew_join,
)
from pitchside.sources import layouts
from pitchside.sources.catalog import location_clause
from pitchside.sources.documents import create_empty_df
from pitchside.sources.pages import parse_pages
from pitchside.sources.versions import Version
from pitchside.workspace import measure, run_concurrently, store

# The layout for each role a page can be parsed in, and the intended role for each kind of fetch.
LAYOUTS = {
    "leagues": layouts.LEAGUE_LIST_LAYOUT,
    "teams": layouts.TEAM_LIST_LAYOUT,
    "header": layouts.TEAM_HEADER_LAYOUT,
    "squad": layouts.SQUAD_LIST_LAYOUT,
    "stats": layouts.STATS_LIST_LAYOUT,
}
ROLE_BY_KIND = {
    "country": "leagues",
    "league": "teams",
    "team": "header",
    "squad": "squad",
    "stats": "stats",
}
TEAM_ROLES = ("header", "squad", "stats")
MAX_LAYERS = 8

STORED_FETCH_SCHEMA = schemas.record(
    fetch_id=schemas.LONG,
    fetched_at=schemas.TIMESTAMP,
    url=schemas.STRING,
    kind=schemas.STRING,
    run=schemas.INT,
    **{role: layout.dtype for role, layout in LAYOUTS.items()},
)


def _is_role_candidate(role: str) -> Column:
    """Return a pre-filter for pages that could yield data when parsed in ``role``.

    A page's role is determined by the link to it, not by its ``kind``, so it is only known after a join.
    Parsing before the join shuffles the extracted fields instead of the HTML.
    """
    url, html = F.col("url"), F.col("html")
    return {
        "leagues": url.contains(urls.COUNTRY_PATH),
        "teams": url.contains(urls.SEASON_QUERY),
        "header": html.contains(layouts.HEADER_CLASS_PREFIX)
        | html.contains(layouts.TAB_BAR_CLASS),
        "squad": html.contains(layouts.NAME_CELL_CLASS),
        "stats": url.contains(urls.STATS_PATH),
    }[role]


@dataclass(frozen=True)
class RawPages:
    """Page source backed by raw fetches, whose HTML each stage parses separately."""

    pages: DataFrame

    join = staticmethod(skew_join)

    def in_role(self, role: str) -> DataFrame:
        """Parse the successful fetches that are candidates for ``role`` into a column of that name."""
        candidates = self.pages.filter(is_successful_fetch() & _is_role_candidate(role))
        return parse_pages(
            candidates.select("url", *FETCH_ORDER_COLUMNS, "html"),
            **{role: LAYOUTS[role]},
        )

    def current(self) -> DataFrame:
        """Materialize each URL's latest successful fetch, parsed in all ``TEAM_ROLES``. Readers prune unused roles."""
        role_filters = {role: _is_role_candidate(role) for role in TEAM_ROLES}
        return store(
            parse_latest_pages(
                self.pages, role_filters, **{role: LAYOUTS[role] for role in TEAM_ROLES}
            )
        )


def _get_layer_versions(metadata: dict) -> list[str]:
    """Return the versions in the bucketed table. Metadata without ``layers`` means none have been compacted."""
    return metadata.get("layers", metadata.get("versions", []))


@dataclass(frozen=True)
class PageStore:
    """Incremental store of all successful fetches added to ``folder``, each parsed once in all its candidate roles.

    Each run's latest fetch per URL is written to a table bucketed by URL, so selecting and joining to the current
    pages does not shuffle them. Earlier fetches are stored separately, so a frequently fetched URL cannot skew a
    bucket. The first run fixes the number of ``buckets``, which defaults to one per core.

    Each run appends a *layer* of files to the buckets. A run that would exceed ``max_layers`` compacts all layers into
    its own and moves superseded fetches out, so reading the current pages does not get slower with every run.
    """

    spark: SparkSession
    folder: str
    buckets: int | None = None
    max_layers: int = MAX_LAYERS

    join = staticmethod(join_bucketed)

    def runs(self) -> int:
        """Return the number of runs committed to the store."""
        return Version.latest(self.spark, self.folder).number

    def add(self, pages: DataFrame) -> None:
        """Parse and atomically append the successful fetches not yet in the store, including late-arriving ones."""
        version = Version.latest(self.spark, self.folder)
        new_version = version.new_name()
        num_buckets = (
            version.note.get("buckets")
            or self.buckets
            or self.spark.sparkContext.defaultParallelism
        )
        fetches = pages.filter(is_successful_fetch()).select(
            "url", "kind", *FETCH_ORDER_COLUMNS, "html"
        )
        role_filters = {
            role: F.col("kind").eqNullSafe(kind) | _is_role_candidate(role)
            for kind, role in ROLE_BY_KIND.items()
        }
        new_pages = parse_pages(
            self._lacking(fetches) if version.number else fetches,
            role_filters,
            **LAYOUTS,
        )
        parsed = store(
            new_pages.withColumn("run", F.lit(version.number + 1)).select(
                *STORED_FETCH_SCHEMA.names
            )
        )
        if len(layers := _get_layer_versions(version.note)) >= self.max_layers:
            parsed = parsed.unionByName(self._parts()[0])
            layers = []

        latest = dedup_latest(parsed, ["url"], FETCH_ORDER_COLUMNS)
        table = self._table(num_buckets)
        earlier = deduplicate_fetches(
            lookup(parsed, latest.select("fetch_id"), ["fetch_id"], "left_anti")
        )
        run_concurrently(
            self.spark,
            lambda: latest.repartition(num_buckets, "url")
            .withColumn("version", F.lit(new_version))
            .write.insertInto(table),
            lambda: earlier.write.parquet(
                f"{self.folder}/earlier/version={new_version}"
            ),
        )
        versions = [*version.note.get("versions", []), new_version]
        version.commit(
            {
                "buckets": num_buckets,
                "versions": versions,
                "layers": [*layers, new_version],
            }
        )

    def unused_folders(self) -> list[str]:
        """List the directories of compacted layers and aborted runs. Only readers of older snapshots may need them."""
        version = Version.latest(self.spark, self.folder)
        versions_by_subdir = {
            "latest": _get_layer_versions(version.note),
            "earlier": version.note.get("versions", []),
        }
        active_paths = [
            f"{self.folder}/{subdir}/version={name}"
            for subdir, names in versions_by_subdir.items()
            for name in names
        ]
        return version.unused("*/version=*", active_paths)

    def fetches(self) -> DataFrame:
        """Return one row per stored fetch, with the ``run`` that parsed it."""
        bucketed, earlier = self._parts()
        return bucketed.unionByName(earlier)

    def in_role(self, role: str) -> DataFrame:
        """Return the stored fetches for ``role``, like ``RawPages.in_role`` but without parsing them again."""
        return (
            self.fetches().dropna(subset=role).select("url", *FETCH_ORDER_COLUMNS, role)
        )

    def current(self) -> DataFrame:
        """Return the latest stored fetch for each URL, preserving the bucketing."""
        return dedup_latest(self._parts()[0], ["url"], FETCH_ORDER_COLUMNS)

    def _lacking(self, fetches: DataFrame) -> DataFrame:
        """Return the fetches that are not in the store yet.

        The anti-join on ids does not read the HTML. The HTML scan then skips everything before the earliest new fetch.
        """
        new_ids = sort_merge_join(
            fetches.select(*FETCH_ORDER_COLUMNS).distinct(),
            self.fetches(),
            "fetch_id",
            "left_anti",
        )
        new_ids, metrics = measure(new_ids, since=F.unix_micros(F.min("fetched_at")))
        recent = fetches.filter(
            F.col("fetched_at")
            >= F.timestamp_micros(F.lit(metrics["since"]).cast("bigint"))
        )
        return filter_by_ids(recent, new_ids, "fetch_id")

    def _table(self, num_buckets: int) -> str:
        """Register the directory under a hash-based table name, since Spark only reads bucketing from its catalog."""
        location = location_clause(self.spark, f"{self.folder}/latest")
        table_spec = f"USING parquet PARTITIONED BY (version) CLUSTERED BY (url) INTO {num_buckets} BUCKETS {location}"
        table = f"parsed_pages_{hashlib.sha256(table_spec.encode()).hexdigest()[:16]}"
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}"
            for field in STORED_FETCH_SCHEMA
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, version string) {table_spec}"
        )
        return table

    def _parts(self) -> tuple[DataFrame, DataFrame]:
        """Read the bucketed fetches and the earlier fetches of all committed runs."""
        if not (metadata := Version.latest(self.spark, self.folder).note):
            return create_empty_df(self.spark, STORED_FETCH_SCHEMA), create_empty_df(
                self.spark, STORED_FETCH_SCHEMA
            )
        table = self._table(metadata["buckets"])
        versions = metadata["versions"]
        layers = _get_layer_versions(metadata)
        partitions = " ".join(f"PARTITION (version = '{name}')" for name in layers)
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return (
            self.spark.table(table)
            .filter(F.col("version").isin(layers))
            .drop("version"),
            self.spark.read.schema(STORED_FETCH_SCHEMA).parquet(
                *[f"{self.folder}/earlier/version={name}" for name in versions]
            ),
        )


PageSource = RawPages | PageStore


def get_page_source(site_pages: DataFrame, store_dir: str | None = None) -> PageSource:
    """Wrap ``site_pages`` as ``RawPages`` or, if ``store_dir`` is given, add them to that store and return it."""
    if store_dir is None:
        return RawPages(site_pages)
    page_store = PageStore(site_pages.sparkSession, store_dir.rstrip("/"))
    page_store.add(site_pages)
    return page_store
