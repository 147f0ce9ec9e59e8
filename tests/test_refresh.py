import pytest
from pyspark.errors import ParseException

from forgelens.models.kpis import KPI_BUILDERS
from forgelens.models.marts import MART_TABLES
from forgelens.plans.refresh import (
    adhoc_row_counts,
    extract_and_refresh,
    refresh_deduplicated,
    refresh_tables,
    run_sql,
)
from forgelens.plans.relations import dim_contributors
from forgelens.quality.reports import quality_report
from forgelens.quality.rules import DataQualityError, format_failed_rules
from forgelens.sources.entities import ENTITIES
from forgelens.sources.tables import Warehouse
from tests.builders import account, commit, pull_request, raw, write_source
from tests.comparing import (
    assert_matches_definition,
    assert_rows_equal,
    connect_duckdb,
    query_definition,
)
from tests.stopping import snapshot_file_stats, run_with_injected_failures

RELATIONS = [*(entity.staging_view for entity in ENTITIES), *MART_TABLES, *KPI_BUILDERS]


@pytest.fixture(scope="module")
def built(spark, sample, messy, tmp_path_factory):
    """Build a warehouse from one source, then rebuild it from another with injected failures."""
    warehouse_path = str(tmp_path_factory.mktemp("built"))
    refresh_tables(spark, sample, warehouse_path)
    _, failure_count = run_with_injected_failures(
        lambda: refresh_tables(spark, messy, warehouse_path), growing=True
    )
    assert failure_count > 1
    return warehouse_path


def test_adhoc_sql_is_read_only(spark, messy, built):
    stats_before = snapshot_file_stats(built)
    assert_matches_definition(
        adhoc_row_counts(spark, messy, built), "adhoc_row_counts", messy
    )
    query = "WITH t AS (SELECT * FROM dim_contributors) SELECT author_id FROM t ORDER BY 1 -- ids"
    rows = run_sql(spark, query).collect()
    assert rows == sorted(rows)
    for statement in [
        "DROP VIEW fact_commits",
        "INSERT INTO fact_commits SELECT * FROM fact_commits",
        "WITH t AS (SELECT * FROM fact_commits) INSERT INTO fact_commits SELECT * FROM t",
        "SELECT 1); DROP VIEW fact_commits; (SELECT 1",
    ]:
        with pytest.raises(ParseException):
            run_sql(spark, statement)
    assert snapshot_file_stats(built) == stats_before


def test_strict_mode_fails_before_writing_any_table(spark, messy, built):
    stats_before = snapshot_file_stats(built)
    with pytest.raises(Exception, match="malformed document|unfit value"):
        refresh_tables(spark, messy, built, strict=True)
    assert snapshot_file_stats(built) == stats_before


def test_failed_rules_raise_after_full_report_is_written(spark, messy, output):
    with pytest.raises(DataQualityError, match="fact_commits.commit_sha unique"):
        quality_report(spark, messy, output, strict=True)
    assert Warehouse(spark, output).table("quality_report").read().count() == 32


def test_quality_rules_run_against_persisted_marts(spark, tmp_path, output):
    source = write_source(tmp_path / "source", pulls=[raw(pull_request(1, account(1)))])
    dim_contributors(spark, source, output)
    write_source(source, pulls=[raw(pull_request(2, account(2)))])
    report_df = quality_report(spark, source, output)
    assert format_failed_rules(report_df) == [
        "fact_pull_requests.author_id relationships (1)"
    ]


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_repeated_extract_and_refresh_matches_single_full_build(
    spark, request, tables, tmp_path, output
):
    source = request.getfixturevalue(tables)
    rows_by_entity = {}
    for entity in ENTITIES:
        job_name = entity.raw_table.replace("raw_data", "ingest")
        ingested_rows = query_definition(
            job_name, source, "SELECT repo, contents, NULL FROM result"
        )
        rows_by_entity[entity.listing] = (
            connect_duckdb(source).sql(f"FROM {entity.raw_table}").fetchall()
            + ingested_rows
        )
    extended_source = write_source(tmp_path / "extended", **rows_by_entity)

    extract_and_refresh(spark, source, output)
    contributor_work_df = extract_and_refresh(spark, source, output)
    assert_matches_definition(contributor_work_df, "contributor_work", extended_source)
    report_df = Warehouse(spark, output).table("quality_report").read()
    assert_matches_definition(report_df, "quality_report", extended_source)


def test_deduplicated_kpis_count_duplicate_records_and_renamed_authors_once(
    spark, tmp_path, output
):
    original_account = account(1, "ana")
    renamed_account = account(1, "ana-maria")
    source = write_source(
        tmp_path / "source",
        commits=[raw(commit("a", original_account, lines=(5, 0)))] * 2,
        pulls=[
            raw(pull_request(1, original_account)),
            raw(
                pull_request(1, renamed_account, updated="2024-05-01", state="closed"),
                "2024-06-01",
            ),
        ],
    )
    refresh_tables(spark, source, output)
    refresh_deduplicated(spark, source, output)

    def read_table(name):
        return Warehouse(spark, output).table(name).read()

    columns = ["active_developer", "total_commits", "total_additions"]
    assert_rows_equal(
        read_table("contributor_work")[columns], [("ana", 2, 10), ("ana-maria", 2, 10)]
    )
    assert_rows_equal(
        read_table("deduplicated/contributor_work")[columns], [("ana-maria", 1, 5)]
    )
    assert read_table("wip_tracking").count() == 2
    assert read_table("deduplicated/wip_tracking").isEmpty()
