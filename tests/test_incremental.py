from datetime import date

import pytest
from forgelens.plans.incremental import (
    incremental_contributor_work,
    upsert_pull_requests,
)
from forgelens.sources.tables import Warehouse
from tests.builders import (
    account,
    parse_timestamp,
    commit,
    pull_request,
    raw,
    write_source,
)
from tests.comparing import assert_rows_equal

JOB_NAMES = [
    "upsert_pull_requests",
    "incremental_dim_contributors",
    "incremental_contributor_work",
]


def test_upsert_ignores_late_arriving_stale_version(spark, tmp_path):
    versions = [
        raw(pull_request(1, updated="2024-02-01", title="first"), None),
        raw(pull_request(1, updated="2024-08-01", title="newest"), "2024-08-02"),
        raw(pull_request(1, updated="2024-03-01", title="replayed"), "2024-12-26"),
    ]
    result_df = upsert_pull_requests(spark, write_source(tmp_path, pulls=versions))
    assert_rows_equal(
        result_df.select("pr_title", "first_load", "last_load"), [("newest", 1, 2)]
    )


def test_upsert_ingests_rows_added_to_open_load_and_breaks_ties_by_payload(
    spark, tmp_path, output
):
    source = write_source(
        tmp_path / "source", pulls=[raw(pull_request(1, note="a", title="z"))]
    )
    upsert_pull_requests(spark, source, output, boundaries=[])
    write_source(
        source, pulls=[raw(pull_request(1, note="b", title="y")), raw(pull_request(2))]
    )
    result_df = upsert_pull_requests(spark, source, output, boundaries=[])
    assert_rows_equal(result_df.select("pr_id", "pr_title"), [(1, "y"), (2, None)])


def test_corrected_commit_moves_week_without_rewriting_other_partitions(
    spark, tmp_path, output
):
    first_load = [
        commit("moves", None, "2024-01-03"),
        commit("stays", account(1), "2024-02-07"),
    ]
    source = write_source(tmp_path / "source", commits=list(map(raw, first_load)))
    incremental_contributor_work(spark, source, output, [parse_timestamp("2024-04-01")])

    def list_february_files():
        tables = map(
            Warehouse(spark, output).table, ["current_commits", "weekly_account_work"]
        )
        return [table.read({"2024-02-01"}).inputFiles() for table in tables]

    files_before = list_february_files()
    corrected = commit("moves", account(2), "2024-03-06", lines=(4, 1))
    write_source(source, commits=[raw(corrected, "2024-04-15")])
    assert_rows_equal(
        incremental_contributor_work(
            spark,
            source,
            output,
            [parse_timestamp("2024-04-01"), parse_timestamp("2024-05-01")],
        ),
        [
            (date(2024, 2, 5), 1, 1, 0, 1, 1, 0, 1),
            (date(2024, 3, 4), 2, 1, 0, 1, 4, 1, 5),
        ],
    )
    assert all(files_before) and list_february_files() == files_before
