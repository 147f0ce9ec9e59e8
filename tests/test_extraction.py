import logging
from datetime import datetime, timedelta, timezone

import pytest

from forgelens.plans.extraction import (
    extract_to_raw,
    flatten_pages,
    ingest_issues,
    ingest_summary,
    listing_outcomes,
)
from forgelens.sources.entities import PULL_REQUESTS
from forgelens.sources.inputs import DETAILS, PAGES, RUNS, read_raw
from forgelens.sources.tables import Warehouse
from tests.builders import raw, response_row, run_row, write_source
from tests.comparing import assert_matches_definition, assert_rows_equal
from tests.stopping import snapshot_file_stats, run_with_injected_failures


def listing(run_id, page, *numbers, status=200):
    return response_row(
        run_id, "pulls", page, [{"number": number} for number in numbers], status
    )


def detail_row(run_id, number):
    return response_row(run_id, "pulls", str(number), {"id": number})


def test_pagination_skips_failed_page_and_stops_at_empty_page(spark, tmp_path):
    pages = [
        listing(1, 1, 11),
        listing(1, 2, 12, status=502),
        listing(1, 3, 13),
        listing(1, 4),
        listing(1, 5, 15),
    ]
    source = write_source(tmp_path, runs=[run_row(1)], pages=pages)
    assert_rows_equal(
        flatten_pages(spark, source).select("page", "item_key"), [(1, "11"), (3, "13")]
    )


def test_page_caps(spark, tmp_path):
    pages = [
        listing(run_id, page, page) for run_id in (1, 2, 3, 4) for page in range(1, 13)
    ]
    source = write_source(
        tmp_path, runs=[run_row(1), run_row(2, 11), run_row(3, 0)], pages=pages
    )
    assert_rows_equal(
        flatten_pages(spark, source).groupBy("run_id").count(), [(1, 10), (2, 11)]
    )
    assert_rows_equal(
        flatten_pages(spark, source, 2).groupBy("run_id").count(), [(1, 2), (2, 11)]
    )
    with pytest.raises(ValueError, match="at least 1"):
        extract_to_raw(spark, source, default_max_pages=0)


def test_listing_outcomes_report_each_termination_reason(spark, tmp_path):
    pages = [
        *(
            listing(1, 1, 11),
            listing(1, 2, status=502),
            listing(1, 4),
            listing(1, 5, 15),
        ),
        *(listing(2, 1, 21), listing(2, 2, status=422)),
        *(listing(3, 1, 31), listing(3, 1, 31), listing(3, 2)),
        listing(4, 1, 41),
        listing(5, 1, 51),
    ]
    runs = [
        run_row(1),
        run_row(2),
        run_row(3, max_pages=1),
        run_row(4),
        run_row(5, max_pages=0),
        run_row(6),
    ]
    outcomes = listing_outcomes(spark, write_source(tmp_path, runs=runs, pages=pages))
    assert_rows_equal(
        outcomes.where("entity = 'pulls'").drop("entity", "repo"),
        [
            (1, "exhausted", 1, 1, 1),
            (2, "service_limit", 1, 0, 0),
            (3, "page_cap", 1, 0, 0),
            (4, "stopped", 1, 0, 0),
            (5, "refused", 0, 0, 0),
            (6, "stopped", 0, 0, 0),
        ],
    )


def test_ingest_issues_detects_pull_requests_by_top_level_key_only(spark, tmp_path):
    items = [
        {"id": 1, "pull_request": None},
        {"id": 2, "x": {"pull_request": 1}},
        {},
        None,
    ]
    source = write_source(
        tmp_path, runs=[run_row(1)], pages=[response_row(1, "issues", 1, items)]
    )
    assert_rows_equal(
        ingest_issues(spark, source).select("position", "issue_id"), [(1, 2), (2, None)]
    )
    assert_rows_equal(
        ingest_summary(spark, source),
        [(1, "issues", 4, 2, 1), (1, "pulls", 0, 0, 0), (1, "commits", 0, 0, 0)],
    )


def test_incremental_load_appends_only_late_details_and_new_runs(
    spark, tmp_path, output, caplog
):
    caplog.set_level(logging.INFO, "forgelens")
    source = write_source(
        tmp_path / "source",
        pulls=[raw({"id": 1})],
        runs=[run_row(1), run_row(9, 0)],
        pages=[listing(1, 1, 1, 2)],
        details=[detail_row(1, 1)],
    )
    assert_rows_equal(
        extract_to_raw(spark, source, output).drop("table_name", "repo"), [(1, 1, 2, 1)]
    )
    assert "pulls: 1 extracted, 1 skipped" in caplog.text
    assert "refused 1 run(s)" in caplog.text

    late_details = [detail_row(1, 2), detail_row(2, 2)]
    write_source(
        source, runs=[run_row(2)], pages=[listing(2, 1, 2)], details=late_details
    )
    assert_rows_equal(
        extract_to_raw(spark, source, output).drop("table_name", "repo"), [(1, 3, 4, 2)]
    )
    loaded_at = (
        read_raw(spark, output, PULL_REQUESTS).agg({"_extracted_at": "max"}).first()[0]
    )
    assert abs(datetime.now(timezone.utc).replace(tzinfo=None) - loaded_at) < timedelta(
        minutes=10
    )


def test_creates_raw_tables_when_missing_from_source(spark, tmp_path):
    write_source(
        tmp_path / "all",
        runs=[run_row(1)],
        pages=[listing(1, 1, 5)],
        details=[detail_row(1, 5)],
    )
    for table in (RUNS, PAGES, DETAILS):
        (tmp_path / f"{table}.parquet").symlink_to(
            tmp_path / "all" / f"{table}.parquet"
        )
    assert_rows_equal(
        extract_to_raw(spark, str(tmp_path)),
        [("raw_data_pull_requests", "acme/app", 0, 1, 1, 1)],
    )


def test_retried_load_matches_uninterrupted_load(spark, messy, output):
    stats_before = snapshot_file_stats(messy)
    result, failure_count = run_with_injected_failures(
        lambda: extract_to_raw(spark, messy, output), growing=True
    )
    assert failure_count > 1
    assert_matches_definition(result, "extract_to_raw", messy)
    summary = Warehouse(spark, output).table("ingest_summary").read()
    assert_matches_definition(summary, "ingest_summary", messy)
    assert snapshot_file_stats(messy) == stats_before
