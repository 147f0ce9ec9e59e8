"""Tests that raw tables and snapshots yield the same latest version of each item."""

import re
import shutil

import pytest

from forgelens.jobs import JOBS
from forgelens.models.current import (
    parse_versions,
    version_order_columns,
    get_latest_versions,
    read_current,
)
from forgelens.operators.relational import keep_greatest, keep_latest
from forgelens.plans.maintenance import snapshot_current_items
from forgelens.sources.entities import ENTITIES, PULL_REQUESTS
from forgelens.sources.inputs import read_raw
from forgelens.sources.tables import Warehouse
from tests.builders import parse_timestamp, pull_request, raw, write_source
from tests.comparing import (
    assert_matches_definition,
    assert_rows_equal,
    get_executed_plan,
)

REPORTS = [
    "activity_rollup",
    "file_hotspots",
    "issue_fix_lead_time",
    "issue_resolution_by_label",
]


@pytest.fixture(scope="module")
def snapshot(spark, messy, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("snapshot"))
    snapshot_current_items(spark, messy, location)
    return location


def test_flags_ties_only_for_distinct_rows_with_latest_timestamp(spark):
    early = parse_timestamp("1960-01-01")
    late = parse_timestamp("2024-01-01")
    rows = [
        *[("repeated", late, 1, None)] * 2,
        *[("overtaken", time, a, 0) for time, a in [(None, 1), (None, 3), (early, 2)]],
        *[
            ("swapped", late, 1, None),
            ("swapped", late, None, 1),
            ("swapped", early, 9, 9),
        ],
        *[("undated", None, a, 0) for a in (1, 2)],
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz, a int, b int")
    assert_rows_equal(
        keep_latest(df, ["key"], ["time"]).select("key", "time", "is_tied"),
        [
            ("repeated", late, False),
            ("overtaken", early, False),
            ("swapped", late, True),
            ("undated", None, True),
        ],
    )


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.kind)
def test_two_pass_deduplication_matches_full_document_comparison(spark, messy, entity):
    fields = [name for name, field in entity.fields.items() if field.type != "json"]
    raw_df = read_raw(spark, messy, entity)
    latest_df = get_latest_versions(raw_df, entity, fields)
    expected_df = keep_greatest(
        parse_versions(raw_df, entity, fields),
        [entity.key],
        version_order_columns(entity),
    )
    assert_rows_equal(latest_df, expected_df.select(*latest_df.columns).collect())


def test_rereads_documents_only_when_tie_affects_selected_fields(spark, tmp_path):
    tied_versions = [
        pull_request(1, note="b", title="chosen"),
        pull_request(1, note="a", title="other"),
    ]
    source = write_source(
        tmp_path, pulls=[*map(raw, tied_versions), raw(pull_request(2, title="alone"))]
    )
    assert "contents" not in get_executed_plan(
        read_current(spark, source, PULL_REQUESTS, ["pr_state"])
    )
    titles_df = read_current(spark, source, PULL_REQUESTS, ["pr_title"]).select(
        "pr_title"
    )
    assert re.search(
        r"BroadcastHashJoin \[coalesce\(pr_id.* LeftSemi", get_executed_plan(titles_df)
    )
    assert_rows_equal(titles_df, [("chosen",), ("alone",)])


@pytest.mark.parametrize("name", REPORTS)
def test_reports_on_snapshot_skip_json_parsing(spark, messy, snapshot, name):
    report_df = JOBS[name](spark, snapshot)
    assert "from_json" not in get_executed_plan(report_df)
    assert_matches_definition(report_df, name, messy)


def test_stale_snapshot_is_ignored_after_raw_table_changes(spark, tmp_path):
    def read_pr_ids():
        return read_current(spark, source, PULL_REQUESTS, []).select("pr_id")

    source = write_source(tmp_path, pulls=[raw(pull_request(1))])
    snapshot_current_items(spark, source, source)
    assert "from_json" not in get_executed_plan(read_pr_ids())

    write_source(source, pulls=[raw(pull_request(2))])
    assert_rows_equal(read_pr_ids(), [(1,), (2,)])

    snapshot_current_items(spark, source, source)
    assert "from_json" not in get_executed_plan(read_pr_ids())
    tables = map(Warehouse(spark, source).table, ["snapshot_pulls", "snapshot_commits"])
    assert [table.version for table in tables] == [2, 1]


def test_snapshot_is_refreshed_when_raw_file_is_overwritten(spark, tmp_path, output):
    for name, item_count in (("source", 1), ("later", 3)):
        write_source(
            tmp_path / name, pulls=[raw(pull_request(n)) for n in range(item_count)]
        )
    source = str(tmp_path / "source")
    assert snapshot_current_items(spark, source, output).first()["items"] == 1
    shutil.copyfile(*sorted(tmp_path.glob("*/raw_data_pull_requests.parquet/*")))
    assert snapshot_current_items(spark, source, output).first()["items"] == 3
