"""Jobs that apply the league and team validation rules to stored records and report what is rejected."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.entities.leagues import (
    has_required_fields,
    league_entries,
    validate_leagues,
)
from pitchside.entities.records import with_valid_entries
from pitchside.entities.teams import (
    clean_teams,
    has_league_context,
    team_entries,
    parse_team_entries,
)
from pitchside.functions.arrays import array_size_or_zero
from pitchside.operators.reshape import union_all
from pitchside.operators.screening import filter_accepted, apply_rules
from pitchside.schemas import (
    FILE_ORDER_COLUMNS,
    LEAGUE_FIELDS,
    LEAGUE_SEASON_KEY,
    TEAM_FIELDS,
    TEAM_METRICS,
)
from pitchside.sources.exports import (
    write_json_records,
    write_json_records_if_any,
    write_rejected,
)
from pitchside.sources.tables import read_table
from pitchside.workspace import materialize, resolve_output_dir, run_concurrently


def validate_league_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validation result of each league entry, and write the cleaned records and rejected entries."""
    out_dir = resolve_output_dir(spark, out_dir, "validate_league_docs")
    docs_df = read_table(spark, data_dir, "league_docs")
    validated_df = materialize(validate_leagues(league_entries(docs_df)))
    records_df = with_valid_entries(
        docs_df.filter(has_required_fields()), validated_df, "leagues", LEAGUE_FIELDS
    )
    run_concurrently(
        spark,
        lambda: write_json_records(records_df, f"{out_dir}/cleaned/league_docs.jsonl"),
        lambda: write_rejected(validated_df, out_dir, "league_entries"),
    )
    verdict = F.coalesce("reason", F.lit("kept")).alias("verdict")
    return validated_df.select(
        *FILE_ORDER_COLUMNS, "league_name", "league_url", verdict, "missing_field"
    )


def clean_team_docs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the cleaned team entries. Write them as nested records, along with the rejected records and entries."""
    out_dir = resolve_output_dir(spark, out_dir, "clean_team_docs")
    docs_df = read_table(spark, data_dir, "team_docs")
    validated_df = materialize(clean_teams(team_entries(docs_df)))
    nested_df = with_valid_entries(docs_df, validated_df, "teams", TEAM_FIELDS)
    records_df = materialize(
        apply_rules(
            nested_df,
            {"no_context": ~has_league_context(), "no_teams": F.size("teams") == 0},
        )
    )
    run_concurrently(
        spark,
        lambda: write_json_records(
            filter_accepted(records_df), f"{out_dir}/cleaned/team_docs.jsonl"
        ),
        lambda: write_rejected(records_df.drop("teams"), out_dir, "team_records"),
        lambda: write_rejected(validated_df, out_dir, "team_entries"),
    )
    new_pos = F.row_number().over(Window.partitionBy("doc_id").orderBy("pos")) - 1
    return filter_accepted(validated_df).select(
        *FILE_ORDER_COLUMNS, new_pos.alias("new_pos"), *LEAGUE_SEASON_KEY, *TEAM_FIELDS
    )


def type_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each team entry's metrics as numbers, and flag the entries where all five are non-null."""
    teams_df = parse_team_entries(
        read_table(spark, data_dir, "team_docs"), ["team_name", "team_url"]
    )
    is_complete = reduce(
        Column.__and__, [F.col(name).isNotNull() for name in TEAM_METRICS]
    )
    return teams_df.select(
        *FILE_ORDER_COLUMNS,
        *LEAGUE_SEASON_KEY,
        *TEAM_FIELDS,
        is_complete.alias("complete"),
    )


def _route_leagues(docs_df: DataFrame) -> DataFrame:
    flagged_df = docs_df.withColumns(
        {"passed": has_required_fields(), "entries_in": array_size_or_zero("leagues")}
    )
    cleaned_df = with_valid_entries(
        flagged_df, validate_leagues(league_entries(docs_df)), "leagues", LEAGUE_FIELDS
    )
    return cleaned_df.withColumn("entries_out", F.size("leagues"))


def _route_teams(docs_df: DataFrame) -> DataFrame:
    entry_count = array_size_or_zero("teams.team_url")
    flagged_df = docs_df.withColumns(
        {"passed": has_league_context() & (entry_count > 0), "entries_in": entry_count}
    )
    cleaned_df = with_valid_entries(
        flagged_df, clean_teams(team_entries(docs_df)), "teams", TEAM_FIELDS
    )
    return cleaned_df.withColumn("entries_out", F.size("teams"))


def _route_details(docs_df: DataFrame) -> DataFrame:
    entry_count = array_size_or_zero("teams.team_name")
    return docs_df.withColumns(
        {"passed": F.lit(True), "entries_in": entry_count, "entries_out": entry_count}
    )


def route_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and write records by kind, and return an audit row per record. Detail records have no rules."""
    out_dir = resolve_output_dir(spark, out_dir, "route_records")
    audit_cols = ["passed", "entries_in", "entries_out"]

    def write_and_audit(
        kind: str, routed_df: DataFrame, should_materialize: bool
    ) -> DataFrame:
        output_df = materialize(routed_df) if should_materialize else routed_df
        write_json_records_if_any(
            output_df.filter("passed").drop(*audit_cols), f"{out_dir}/routed/{kind}"
        )
        return output_df.select(F.lit(kind).alias("kind"), "doc_id", *audit_cols)

    audit_dfs = run_concurrently(
        spark,
        partial(
            write_and_audit,
            "leagues",
            _route_leagues(read_table(spark, data_dir, "league_docs")),
            should_materialize=True,
        ),
        partial(
            write_and_audit,
            "teams",
            _route_teams(read_table(spark, data_dir, "team_docs")),
            should_materialize=True,
        ),
        partial(
            write_and_audit,
            "details",
            _route_details(read_table(spark, data_dir, "detail_docs")),
            should_materialize=False,
        ),
    )
    return union_all(audit_dfs)
