"""Test that streaming jobs match batch results regardless of micro-batch boundaries or failures."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from forgelens.jobs import JOBS
from forgelens.operators import merging
from forgelens.sources.tables import Warehouse
from forgelens.streaming.commits import stream_commit_sessions, stream_fact_commits
from forgelens.streaming.current_state import stream_wip_tracking
from forgelens.streaming.responses import stream_ingest_details
from forgelens.streaming.review_queue import stream_review_queue
from forgelens.streaming.runner import TriggerConfig
from tests.builders import (
    account,
    parse_timestamp,
    commit,
    pull_request,
    raw,
    response_row,
    review_row,
    write_source,
)
from tests.comparing import assert_matches_definition, assert_rows_equal
from tests.messy import generate_messy_tables
from tests.stopping import run_with_injected_failures

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def make_arrival_batches(seed, count):
    """Shuffle the rows of each messy table and split them into ``count`` batches."""
    tables = generate_messy_tables(seed)
    for rows in tables.values():
        random.Random(seed).shuffle(rows)
    return [
        {name: rows[batch_index::count] for name, rows in tables.items()}
        for batch_index in range(count)
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_tables_are_up_to_date_after_each_batch(
    spark, tmp_path, output, name, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_APPENDS", 1)
    for batch in make_arrival_batches(seed=1, count=3):
        source = write_source(tmp_path / "source", **batch)
        assert_matches_definition(JOBS[name](spark, source, output), name, source)
    assert_matches_definition(JOBS[name](spark, source, output), name, source)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_failure_at_any_write_does_not_lose_or_duplicate_rows(
    spark, tmp_path, output, name
):
    for batch in make_arrival_batches(seed=2, count=3):
        source = write_source(tmp_path / "source", **batch)
    result_df, failure_count = run_with_injected_failures(
        lambda: JOBS[name](spark, source, output, TriggerConfig(1))
    )
    assert failure_count >= 2
    assert_matches_definition(result_df, name, source)


def test_micro_batch_replay_is_idempotent(spark, messy, tmp_path, output):
    name = "stream_upsert_issues"
    JOBS[name](spark, messy, output)
    for commit_file in (
        tmp_path / "warehouse" / "checkpoints" / name / "commits"
    ).iterdir():
        commit_file.unlink()
    assert_matches_definition(JOBS[name](spark, messy, output), name, messy)


def test_missing_checkpoint_raises_instead_of_skipping_new_rows(
    spark, messy, tmp_path, output
):
    stream_fact_commits(spark, messy, output)
    restored_path = tmp_path / "restored"
    shutil.copytree(output, restored_path, ignore=shutil.ignore_patterns("checkpoints"))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        stream_fact_commits(spark, messy, str(restored_path))


def test_late_arriving_commit_merges_two_sessions(spark, tmp_path, output):
    def process_batch(*commit_times):
        commits = [
            raw(commit(commit_time, account(1), f"2024-01-01 {commit_time}"))
            for commit_time in commit_times
        ]
        source = write_source(tmp_path / "source", commits=commits)
        return stream_commit_sessions(spark, source, output)

    assert process_batch("08:00", "12:00", "14:00:01").count() == 3
    morning_session = (
        1,
        parse_timestamp("2024-01-01 08:00"),
        parse_timestamp("2024-01-01 12:00"),
        3,
    )
    afternoon_session = (
        1,
        parse_timestamp("2024-01-01 14:00:01"),
        parse_timestamp("2024-01-01 14:00:01"),
        1,
    )
    assert_rows_equal(
        process_batch("10:00", "12:00"), [morning_session, afternoon_session]
    )


def test_closed_pull_request_is_removed_from_wip(spark, tmp_path, output):
    open_pr = pull_request(1)
    closed_pr = pull_request(1, updated="2024-01-02", state="closed")
    for document, expected_count in [(open_pr, 1), (closed_pr, 0), (open_pr, 0)]:
        source = write_source(tmp_path / "source", pulls=[raw(document)])
        assert stream_wip_tracking(spark, source, output).count() == expected_count


def test_review_queue_reflects_reviews_and_pull_request_updates(
    spark, tmp_path, output
):
    def process_batch(**tables):
        queue_df = stream_review_queue(
            spark, write_source(tmp_path / "source", **tables), output
        )
        return [row.pr_id for row in queue_df.orderBy("place").collect()]

    # These all arrive before their pull requests: a valid review, a self-review, a bot review
    # and a review dated before its pull request was created.
    early_reviews = [
        review_row(1, 1, 9, "2024-01-01"),
        review_row(2, 2, 5, "2024-01-02"),
    ]
    early_reviews += [
        review_row(3, 3, 9, "2024-01-02", kind="Bot"),
        review_row(4, 3, 9, "2023-12-29"),
    ]
    opened_pulls = [pull_request(1, account(5)), pull_request(2, account(5))]
    opened_pulls += [
        pull_request(3, account(5), "2023-12-30"),
        pull_request(4, account(5), draft=True),
    ]
    updated_pulls = [
        pull_request(2, account(6), updated="2024-02-01"),
        pull_request(4, account(5), updated="2024-02-01"),
        pull_request(1, account(5), "2024-01-03", "2024-02-01"),
    ]
    assert process_batch(reviews=early_reviews) == []
    assert process_batch(pulls=list(map(raw, opened_pulls))) == [3, 2]
    assert process_batch(pulls=list(map(raw, updated_pulls))) == [3, 4, 1]


def test_details_join_within_one_hour_and_prune_unrelated_partitions(
    spark, tmp_path, output
):
    def process_batch(**tables):
        source = write_source(tmp_path / "source", **tables)
        documents_df = stream_ingest_details(spark, source, output)
        return sorted(row.contents for row in documents_df.collect())

    def make_detail_row(document_id, fetched_at):
        return response_row(
            1, "pulls", "7", f'{{"id":{document_id}}}', fetched=fetched_at
        )

    listing_page = response_row(
        1, "pulls", 1, [{"number": 7}], fetched="2025-01-05 23:30"
    )
    assert (
        process_batch(pages=[listing_page], details=[make_detail_row(0, "2025-01-02")])
        == []
    )
    fetch_times = ["05 23:29:59", "05 23:30", "06 00:30", "06 00:30:01"]
    details = [
        make_detail_row(n, f"2025-01-{fetch_time}")
        for n, fetch_time in enumerate(fetch_times, start=1)
    ]
    # Corrupt the earlier day's partition so that any attempt to read it fails.
    (unrelated_file,) = Path(output).glob(
        "live_responses/data/*/*=2025-01-02/*.parquet"
    )
    unrelated_file.write_bytes(b"unreadable")
    assert process_batch(details=details[2:]) == ['{"id":3}']
    assert process_batch(details=details) == ['{"id":2}', '{"id":3}']


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path, output):
    table = Warehouse(spark, output).table("live_fact_commits")

    def wait_for_version(version):
        deadline = time.monotonic() + 90
        while table.version < version:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    source = write_source(tmp_path / "source", commits=[raw(commit("a"))])
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(poll_interval="1 second")
        future = pool.submit(stream_fact_commits, spark, source, output, trigger)
        try:
            wait_for_version(1)
            write_source(source, commits=[raw(commit("a")), raw(commit("b"))])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert_rows_equal(future.result().select("commit_sha"), [("a",), ("b",)])
