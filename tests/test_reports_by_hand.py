"""Test reports on small inputs with hand-calculated expected results."""

from datetime import date, timedelta

from tests.builders import (
    account,
    parse_timestamp,
    commit,
    issue,
    merged_pull_request,
    pull_request,
    raw,
    review_row,
)
from tests.comparing import assert_rows_equal

APP, LIB = "acme/app", "acme/lib"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
ANA = account(1)
BO = account(2)
CY = account(3)
BOT = account(9, kind="Bot")


def time_after_start(**offset):
    return parse_timestamp("2024-01-01") + timedelta(**offset)


def raw_rows(*documents, **metadata):
    return [raw(document, **metadata) for document in documents]


def commit_with_files(sha, filenames, *args, **fields):
    return commit(
        sha, *args, files=[{"filename": filename} for filename in filenames], **fields
    )


def test_size_and_staleness_correlation(job):
    def make_pull_request(number, size, hours, user=ANA):
        return pull_request(
            number,
            user,
            updated=time_after_start(hours=hours),
            additions=size,
            deletions=0,
        )

    pulls = raw_rows(
        make_pull_request(1, 0, 0),
        make_pull_request(2, 0, 1),
        make_pull_request(3, 3, 5),
        make_pull_request(4, None, 1),
    )
    # Deviations from the mean are (-1, -1, 2) and (-2, -1, 3) for the values,
    # and (-.5, -.5, 1) and (-1, 0, 1) for the ranks.
    expected_stats = (3, 9 / (6 * 14) ** 0.5, 1.5 / (1.5 * 2) ** 0.5)
    result_df = job(
        "pr_size_staleness_correlation",
        pulls=pulls + raw_rows(make_pull_request(5, 9, 9, BOT)),
    )
    assert_rows_equal(result_df, [(APP, *expected_stats), (None, *expected_stats)])


def test_cycle_time_percentiles(job):
    pulls = [
        merged_pull_request(
            n,
            ANA,
            time_after_start(minutes=59),
            time_after_start(hours=hours),
            additions=size,
            deletions=0,
        )
        for n, (hours, size) in enumerate(
            [(1, 50), (1, 60), (11, 200), (4, 201), (-2, None)]
        )
    ]
    assert_rows_equal(
        job("cycle_time_percentiles", pulls=raw_rows(*pulls, pulls[2])),
        [
            (JANUARY, "medium", 3, 1.0, 6.0, 9.0),
            (JANUARY, "large", 1, 4.0, 4.0, 4.0),
            (JANUARY, "unknown", 1, -2.0, -2.0, -2.0),
        ],
    )


def test_open_pull_request_is_censored_at_last_repo_load(job):
    stale_repo_pulls = raw_rows(pull_request(1), loaded="2024-01-03", repo=LIB)
    merged_pulls = [
        merged_pull_request(
            10 + days, ANA, time_after_start(), time_after_start(days=days)
        )
        for days in (1, 5)
    ]
    fresh_repo_pulls = raw_rows(
        *merged_pulls, pull_request(4, created="2024-12-22"), loaded="2025-01-09"
    )
    assert_rows_equal(
        job("merge_outlook_by_age", pulls=stale_repo_pulls + fresh_repo_pulls).drop(
            "size_band", "abandoned_share"
        ),
        [
            (1, 4, 0.25, 0.75),
            (2, 3, 0.25, 0.75),
            (5, 2, 0.625, 0.375),
            (10, 1, 0.625, 0.375),
        ],
    )


def test_author_inactivity_is_measured_against_last_repo_load(job):
    app_commits = commit_with_files("a", "xy", ANA), commit_with_files(
        "b", "y", BO, "2024-12-01"
    )
    commits = raw_rows(*app_commits, loaded="2024-12-02")
    commits += raw_rows(commit_with_files("c", "z", ANA), loaded="2024-06-29", repo=LIB)
    assert_rows_equal(
        job("orphaned_files", commits=commits),
        [(APP, "x", 1, time_after_start(), 1, 1.0, time_after_start())],
    )


def test_concurrent_pull_requests(job):
    pulls = raw_rows(
        merged_pull_request(1, ANA, "2024-01-01", "2024-01-03"),
        pull_request(2, ANA),
        pull_request(3, None, "2024-01-02"),
        pull_request(4, BO, "2024-01-03"),
    )
    other_repo_pulls = raw_rows(pull_request(5, ANA, "2024-01-02"), repo=LIB)
    assert_rows_equal(
        job("concurrent_open_prs", pulls=pulls + other_repo_pulls),
        [
            (1, APP, 1, 0, 0),
            (2, APP, 1, 0, 0),
            (3, APP, None, None, 2),
            (4, APP, 2, 0, 2),
            (5, LIB, 1, 2, 0),
        ],
    )


def test_assignee_workload(job):
    issues = raw_rows(
        issue(1, assignee=ANA),
        issue(2, assignee=BO, state="closed"),
        issue(3),
        repo=LIB,
    )
    pulls = raw_rows(
        pull_request(4, ANA, "2024-02-01"), pull_request(5, BO, draft=True)
    )
    assert_rows_equal(
        job(
            "assignee_workload",
            issues=issues,
            pulls=pulls + raw_rows(pull_request(6, BOT, None)),
        ),
        [("dev1", 1, 1, 2, time_after_start()), ("dev9", 0, 1, 1, None)],
    )


def test_monthly_scorecard(job):
    closed_fields = {"closed_at": "2024-02-01T00:00:00Z"}
    result_df = job(
        "repo_monthly_scorecard",
        pulls=raw_rows(merged_pull_request(1, ANA, "2024-01-31 23:59:59", "2024-02-01"))
        * 2,
        issues=raw_rows(
            issue(2, ANA, state="closed", **closed_fields),
            issue(3, BOT, **closed_fields),
        ),
        commits=raw_rows(
            commit("a", BO, parents="xy"), commit("b"), commit("c", CY, None)
        ),
    )
    assert_rows_equal(
        result_df,
        [(APP, JANUARY, 1, 0, 2, 0, 2, 1, 2), (APP, FEBRUARY, 0, 1, 0, 1, 0, 0, 0)],
    )


def test_weekly_backlog(job):
    pulls = raw_rows(
        merged_pull_request(1, ANA, "2024-12-16", "2024-12-30"),
        pull_request(2, created="2024-12-16 00:00:01"),
        pull_request(3, created="2024-12-22 23:00"),
        pull_request(4, created=None),
    )
    weekly_snapshots = [(16, 1, 0.0), (23, 3, 5.0), (30, 2, 11.0)]
    expected = [
        (APP, "pr", date(2024, 12, day), open_count, age)
        for day, open_count, age in weekly_snapshots
    ]
    assert_rows_equal(job("weekly_open_backlog", pulls=pulls), expected)


def test_contributor_concentration(job):
    authors = [ANA, ANA, BO, CY, BOT, None]
    commits = raw_rows(*(commit(f"c{n}", author) for n, author in enumerate(authors)))
    assert_rows_equal(
        job(
            "contributor_concentration",
            commits=commits + raw_rows(commit("x", ANA), repo=LIB),
        ),
        [(APP, 4, 3, 0.5, 2, 4 / 24), (LIB, 1, 1, 1.0, 1, 0.0)],
    )


def test_retention_cohorts(job):
    issues = raw_rows(
        issue(1, ANA, "2023-12-31"), issue(2, BO, "2023-12-01"), issue(3, BOT)
    )
    commits = raw_rows(commit("a", ANA, "2020-01-01", committed="2024-02-01"))
    assert_rows_equal(
        job("retention_cohorts", issues=issues, commits=commits),
        [(date(2023, 12, 1), 0, 2, 2, 1.0), (date(2023, 12, 1), 2, 2, 1, 0.5)],
    )


def test_onboarding_funnel(job):
    issues = raw_rows(issue(1, ANA), issue(2, BO), issue(3, CY)) + raw_rows(
        issue(4, BO), repo=LIB
    )
    pulls = raw_rows(
        pull_request(5, ANA, time_after_start(hours=3)),
        merged_pull_request(6, ANA, "2024-02-01", "2024-02-02"),
        pull_request(7, BO),
    )
    assert_rows_equal(
        job("onboarding_funnel", issues=issues, pulls=pulls),
        [(APP, 2, 1, 1, 3.0), (LIB, 1, 0, 0, None)],
    )


def test_rolling_work_and_streaks(job):
    weeks = [0, 0, 1, 3, 4]
    commits = [
        raw(commit(f"c{n}", ANA, time_after_start(weeks=week), lines=(n, 0)))
        for n, week in enumerate(weeks)
    ]
    expected = {
        0: (2, 1, 2, 1, 2),
        1: (1, 2, 3, 3, -1),
        3: (1, 3, 4, 6, 1),
        4: (1, 4, 3, 9, 0),
    }
    assert_rows_equal(
        job("rolling_contributor_work", commits=commits),
        [
            (1, time_after_start(weeks=week).date(), *metrics)
            for week, metrics in expected.items()
        ],
    )
    year_boundary_issues = raw_rows(issue(1, BO, "2023-12-31"), issue(2, BO))
    assert_rows_equal(
        job("contribution_streaks", commits=commits, issues=year_boundary_issues),
        [(1, 4, 2, 2, JANUARY, 1), (2, 2, 1, 2, date(2023, 12, 25), 0)],
    )


def test_unlinked_commit_attribution(job):
    author_emails = [(ANA, "a@x"), (BO, "s@x"), (CY, "s@x")]
    linked_commits = [
        commit(author["login"], author, email=email) for author, email in author_emails
    ]
    unlinked_commits = [
        commit(email or "none", email=email) for email in (" A@X", "s@x", "u@x", None)
    ]
    result_df = job(
        "attribute_unlinked_commits",
        commits=raw_rows(*linked_commits, *unlinked_commits),
    )
    assert_rows_equal(
        result_df.select("commit_sha", "attribution", "author_id"),
        [
            (" A@X", "matched", 1),
            ("s@x", "ambiguous", None),
            ("u@x", "unknown", None),
            ("none", "unknown", None),
        ],
    )


def test_time_to_first_review(job):
    pulls = raw_rows(*(pull_request(n, ANA, "2024-01-01 10:59") for n in (1, 2, 3)))
    pulls += raw_rows(pull_request(4, BOT), pull_request(5, ANA, "2024-02-01"))
    reviews = [
        review_row(1, 1, 2, "2024-01-01 10:59"),
        review_row(2, 2, 1, "2024-01-01 11:00"),
        review_row(3, 2, 9, "2024-01-01 11:00", kind="Bot"),
        *[review_row(4, 2, 2, "2024-01-01 20:01")] * 2,
        review_row(5, 2, 3, "2024-01-05"),
        review_row(6, 3, 2, "2024-01-01 10:58"),
        review_row(7, 3, None, "2024-01-02"),
    ]
    assert_rows_equal(
        job("time_to_first_review", pulls=pulls, reviews=reviews),
        [(APP, JANUARY, 3, 2, 5.0, 5.0, 9.0), (APP, FEBRUARY, 1, 0, None, None, None)],
    )


def test_merge_approval_audit(job):
    merged_at = "2024-01-05"
    mergers = enumerate([ANA, BO, None, BO])
    pulls = [
        merged_pull_request(n, ANA, "2024-01-01", merged_at, merged_by=merger)
        for n, merger in mergers
    ]
    reviews = [
        review_row(1, 0, 2, "2024-01-02", "CHANGES_REQUESTED"),
        review_row(2, 0, 2, "2024-01-03"),
        review_row(3, 0, 3, "2024-01-03", "APPROVED"),
        review_row(5, 1, 2, merged_at, "APPROVED"),
        review_row(4, 1, 2, merged_at, "CHANGES_REQUESTED"),
        review_row(6, 2, 2, "2024-01-02", "APPROVED"),
        review_row(7, 2, 2, "2024-01-03", "DISMISSED"),
        review_row(8, 3, 1, "2024-01-02", "APPROVED"),
        review_row(9, 3, 2, "2024-01-05 00:00:01", "APPROVED"),
    ]
    assert_rows_equal(
        job("merge_approval_audit", pulls=raw_rows(*pulls), reviews=reviews * 2),
        [
            (0, APP, 2, 1, 1, "overruled", True),
            (1, APP, 1, 1, 0, "approved", False),
            (2, APP, 1, 0, 0, "no_verdict", None),
            (3, APP, 0, 0, 0, "unreviewed", False),
        ],
    )


def test_file_coupling_counts_large_commits_without_generating_all_file_pairs(job):
    all_files = [*"abcd", None, *(f"f{n}" for n in range(20_000))]
    changesets = [
        all_files,
        all_files,
        "aab",
        "a",
        "b",
        "cd",
        "a",
        "a",
        "b",
        "b",
        *"cccc",
        *"dddd",
    ]
    changesets += [[filename] for filename in all_files[5:]]
    commits = raw_rows(
        *(
            commit_with_files(f"c{n}", filenames)
            for n, filenames in enumerate(changesets)
        )
    )
    commits += raw_rows(commit_with_files("merge", "cd", parents="xy"))
    assert_rows_equal(
        job("file_change_coupling", commits=commits), [(APP, "a", "b", 6, 6, 3, 0.5)]
    )
