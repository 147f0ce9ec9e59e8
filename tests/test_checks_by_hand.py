"""Tests for data quality checks, audits and monitors against hand-computed expected results."""

from datetime import date

from tests.builders import (
    account,
    parse_timestamp,
    commit,
    issue,
    pull_request,
    raw,
    response_row,
    run_row,
)
from tests.comparing import assert_rows_equal

APP = "acme/app"
LIB = "acme/lib"
LOADED = parse_timestamp("2024-03-01")


def test_unique_values(job):
    pulls = [raw(pull_request(1, account(1)))] * 2 + [raw({})] * 2
    pulls.append(raw(pull_request(2, account(1, "renamed")) | {"number": 1}, repo=LIB))
    commits = [raw(commit(sha)) for sha in "aaA"]
    assert_rows_equal(
        job("check_unique", pulls=pulls, commits=commits, issues=[raw(issue(1))]),
        [
            ("stg_pull_requests", "pr_id", None, "1", 2),
            ("stg_pull_requests", "pr_number", APP, "1", 2),
            ("stg_commits", "commit_sha", None, "a", 2),
            ("dim_contributors", "author_id", None, "1", 2),
        ],
    )


def test_not_null(job):
    pulls = [raw({}), raw(None), raw(pull_request(1, account(1), state=""))]
    required_columns = ["pr_id", "pr_number", "pr_state", "author_id", "created_at"]
    assert_rows_equal(
        job("check_not_null", pulls=pulls, issues=[raw(issue(4))] * 2),
        [
            ("stg_pull_requests", column, APP, None, LOADED)
            for column in required_columns
        ]
        + [("stg_issues", "author_id", APP, "4", LOADED)] * 2,
    )


def test_accepted_values(job):
    pulls = [
        raw(pull_request(1, state=s))
        for s in ("open", "closed", None, "CLOSED", "CLOSED")
    ]
    assert_rows_equal(
        job(
            "check_accepted_values",
            pulls=pulls,
            issues=[raw(issue(2, state="closed "))],
        ),
        [
            ("stg_pull_requests", "pr_state", "CLOSED", 2),
            ("stg_issues", "issue_state", "closed ", 1),
        ],
    )


def test_relationships(job):
    details = [
        response_row(1, "pulls", "1", pull_request(1, account(1))),
        *[response_row(1, "pulls", "2", pull_request(2, account(2)))] * 2,
        response_row(1, "pulls", "3", pull_request(3)),
        response_row(1, "pulls", "4", pull_request(4, account(4)), status=404),
        response_row(1, "commits", "a", commit("a", account(5))),
    ]
    assert_rows_equal(
        job(
            "check_relationships",
            issues=[raw(issue(9, account(1, kind="Bot")))],
            details=details,
        ),
        [(1, "pulls", "2", 2), (1, "pulls", "2", 2), (1, "commits", "a", 5)],
    )


def test_accepted_ranges(job):
    pulls = [raw(pull_request(1, additions=500_000, deletions=1))] * 2
    commits = [raw(commit("a", lines=(1_000_001, -1)))]
    assert_rows_equal(
        job("check_accepted_ranges", pulls=pulls, commits=commits),
        [
            ("fact_pull_requests", "total_changes", "1", 500_001, "over_500k", 2),
            ("fact_commits", "additions", "a", 1_000_001, "over_1m", 1),
            ("fact_commits", "deletions", "a", -1, "negative", 1),
            ("fact_commits", "total_changes", "a", 1_000_000, "over_500k", 1),
        ],
    )


def test_source_freshness(job):
    loads = [
        (1, "2024-01-31"),
        (1, "2024-12-25"),
        (2, "2024-01-31 00:00:01"),
        (3, None),
    ]
    pulls = [raw(pull_request(number), loaded_at) for number, loaded_at in loads]
    assert_rows_equal(
        job(
            "source_freshness", pulls=pulls, commits=[raw(None, "2024-12-24 23:59:59")]
        ),
        [
            ("raw_data_pull_requests", APP, parse_timestamp("2024-12-25"), False, 3, 1),
            (
                "raw_data_commits",
                APP,
                parse_timestamp("2024-12-24 23:59:59"),
                True,
                0,
                0,
            ),
            ("raw_data_issues", APP, None, True, 0, 0),
        ],
    )


def test_kpi_inflation(job):
    commits = [commit("a", account(1))] * 2 + [
        commit("b"),
        commit("c", account(2, kind="Bot")),
    ]
    issues_with_new_login = [raw(issue(1, account(1, "renamed")))]
    assert_rows_equal(
        job(
            "kpi_inflation_audit",
            commits=list(map(raw, commits)),
            issues=issues_with_new_login,
        ),
        [(date(2024, 1, 1), 5, 3, 2, 2, 1)],
    )


def test_outdated_reloads(job):
    versions = [(1, "02", "03"), (1, "01", "04"), (2, "01", "03"), (2, "02", "04")]
    versions += [(3, "01", "04"), (3, "02", "04")]
    pulls = [
        raw(
            pull_request(number, updated=f"2024-{update_month}-01"),
            f"2024-{load_month}-01",
        )
        for number, update_month, load_month in versions
    ]
    assert_rows_equal(
        job("outdated_reloads", pulls=pulls),
        [
            (
                "raw_data_pull_requests",
                1,
                APP,
                parse_timestamp("2024-04-01"),
                parse_timestamp("2024-01-01"),
                parse_timestamp("2024-02-01"),
            )
        ],
    )


def test_login_history(job):
    logins = [
        (1, "ana", "2024-03-01"),
        (1, "Ana", "2024-03-01"),
        (2, "ana", None),
        (3, "cy", None),
    ]
    issues = [
        raw(issue(1, account(account_id, login)), loaded_at)
        for account_id, login, loaded_at in logins
    ]
    assert_rows_equal(
        job("contributor_login_history", issues=issues),
        [
            (1, "ana", LOADED, LOADED, True, 2, 2),
            (1, "Ana", LOADED, LOADED, False, 2, 1),
            (2, "ana", None, None, True, 1, 2),
        ],
    )


def test_refetch_backlog(job):
    runs = [run_row(1), run_row(2), run_row(3, repo=LIB)]
    pages = [
        response_row(n, "pulls", 1, [{"number": 1}, {"number": 2}, {}]) for n in (1, 2)
    ]
    pages.append(response_row(2, "commits", 1, [{"sha": "a"}]))
    details = [
        *[response_row(1, "pulls", "1", None, status=502)] * 2,
        response_row(2, "pulls", "1", '{"id":', fetched="2025-01-03"),
        response_row(3, "pulls", "1", {}),
        response_row(1, "pulls", "2", None, status=None),
        response_row(2, "pulls", "2", {}),
    ]
    assert_rows_equal(
        job("refetch_backlog", runs=runs, pages=pages, details=details),
        [
            (APP, "pulls", "1", 2, 2, parse_timestamp("2025-01-03")),
            (APP, "commits", "a", 1, 0, None),
        ],
    )


def test_daily_commits(job):
    commits = [
        raw(commit("a", lines=(3, 0)), "2024-01-08"),
        raw(commit("a", lines=(5, 0)), "2024-02-01"),
        raw(commit("b", lines=(2, 0)), "2024-01-08 00:00:01"),
        raw(commit("c", authored="2024-01-02", stats=None), None),
        raw(commit("undated", authored=None)),
    ]
    assert_rows_equal(
        job("stream_daily_commits", commits=commits),
        [(APP, date(2024, 1, 1), 2, 7, 1), (APP, date(2024, 1, 2), 1, None, 0)],
    )


def test_request_failures(job):
    requests = [
        (200, "10:00"),
        (200, "10:00"),
        (None, "10:14:59"),
        (502, "10:15"),
        (404, "10:15"),
    ]
    details = [
        response_row(1, "pulls", "1", None, status, f"2025-01-02 {time}")
        for status, time in requests
    ]
    expected = {"09:15": (2, 1, 0, 0, 0.5), "10:15": (2, 0, 1, 1, 1.0)}
    expected |= dict.fromkeys(["09:30", "09:45", "10:00"], (4, 1, 1, 1, 0.75))
    assert_rows_equal(
        job("stream_request_failures", details=details),
        [
            (parse_timestamp(f"2025-01-02 {start}"), "detail", "pulls", *row)
            for start, row in expected.items()
        ],
    )
