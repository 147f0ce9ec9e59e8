"""End-to-end tests on two weeks of a small team's activity, with hand-calculated results."""

from datetime import date

import pytest

from forgelens.plans import relations
from forgelens.quality.reports import quality_report
from tests.builders import (
    account,
    parse_timestamp,
    commit,
    issue,
    merged_pull_request,
    pull_request,
    raw,
    write_source,
)
from tests.comparing import assert_rows_equal

ANA = account(1, "ana")
BO = account(2, "bo")
CY = account(3, "cy")
BOT = account(9, "ci", "Bot")
WEB = account(99, "web")
WEEK_1 = date(2024, 1, 1)
WEEK_2 = date(2024, 1, 8)


def counts(
    additions, deletions, changed_files, comments=0, review_comments=0, commits=1
):
    field_names = [
        "additions",
        "deletions",
        "changed_files",
        "comments",
        "review_comments",
        "commits",
    ]
    return dict(
        zip(
            field_names,
            [additions, deletions, changed_files, comments, review_comments, commits],
        )
    )


def january(day_and_time):
    return day_and_time and parse_timestamp(f"2024-01-{day_and_time}")


@pytest.fixture(scope="module")
def team(tmp_path_factory):
    def make_merged_pr(number, user, created_at, merged_at, *metrics):
        return merged_pull_request(
            number, user, january(created_at), january(merged_at), **counts(*metrics)
        )

    def make_open_pr(number, user, created_at, updated_at, *metrics, draft=False):
        return pull_request(
            number,
            user,
            january(created_at),
            january(updated_at),
            draft=draft,
            **counts(*metrics),
        )

    pulls = [
        make_merged_pr(101, ANA, "01 10:59", "01 11:01", 60, 40, 2, 1, 2, 1),
        make_merged_pr(102, ANA, "02 09:00", "04 08:00", 70, 30, 3, 0, 4, 4),
        make_open_pr(103, BO, "07 10:59", "08 10:00", 30, 20, 1),
        make_open_pr(104, BO, "08", "08 23:59", 40, 9, 1),
        make_open_pr(105, BO, "09", "16", 150, 50, 4),
        pull_request(106, BO, "2024-01-10", "2024-02-09", **counts(1, 200, 5)),
        make_open_pr(107, ANA, "03", "03 01:00", 5, 5, 1, draft=True),
        make_merged_pr(108, BOT, "03", "03 02:00", 500, 0, 9),
    ]
    prior_year_timestamp = "2023-12-31 23:00"
    commits = [
        commit(
            "c1",
            ANA,
            prior_year_timestamp,
            committed=january("01 08:00"),
            committer=ANA,
            lines=(10, 2),
        ),
        commit("c2", ANA, january("02 12:00"), committer=WEB, lines=(5, 5)),
        commit("c3", ANA, january("03 12:00"), committer=ANA, lines=(0, 3)),
        commit("c4", None, january("03 12:00"), lines=(7, 0)),
        commit("c5", BOT, january("04"), committer=BOT, lines=(1, 1)),
    ]
    issues = [
        issue(201, CY, january("05")),
        issue(202, ANA, january("06"), state="closed"),
    ]
    return write_source(
        tmp_path_factory.mktemp("team"),
        pulls=list(map(raw, pulls)),
        commits=list(map(raw, commits)),
        issues=list(map(raw, issues)),
    )


def test_contributor_dimension(spark, team):
    expected = [
        (1, "ana", "user", "01 08:00", "06", "01 08:00", "06", "01 10:59"),
        (2, "bo", "user", "07 10:59", "10", None, None, "07 10:59"),
        (3, "cy", "user", "05", "05", None, "05", None),
        (9, "ci", "non-user", "03", "04", "04", None, "03"),
    ]
    assert_rows_equal(
        relations.dim_contributors(spark, team),
        [(*row[:3], *map(january, row[3:])) for row in expected],
    )


def test_contributor_work_includes_unknown_authors_and_excludes_bots(spark, team):
    assert_rows_equal(
        relations.contributor_work(spark, team),
        [
            (date(2023, 12, 25), "ana", 1, 1, 0, 10, 2, 12, 8, 12.0),
            (WEEK_1, "ana", 2, 1, 1, 5, 8, 13, -3, 6.5),
            (WEEK_1, None, 1, 0, 1, 7, 0, 7, 7, 7.0),
        ],
    )


def test_contributor_impact_groups_by_pr_size_and_counts_equal_sizes_once_in_average(
    spark, team
):
    assert_rows_equal(
        relations.contributor_impact(spark, team),
        [
            (WEEK_1, "ana", 2, 2, 130, 70, 200, 60, 5, 100.0, 75.0),
            (WEEK_1, "bo", 1, 0, 30, 20, 50, 10, 1, 50.0, 75.0),
            (WEEK_2, "bo", 1, 0, 40, 9, 49, 31, 1, 49.0, 450.0),
            (WEEK_2, "bo", 1, 0, 150, 50, 200, 100, 4, 200.0, 450.0),
            (WEEK_2, "bo", 1, 0, 1, 200, 201, -199, 5, 201.0, 450.0),
        ],
    )


def test_contributor_impact_per_developer(spark, team):
    assert_rows_equal(
        relations.contributor_impact_per_developer(spark, team),
        [
            (WEEK_1, "ana", 2, 2, 130, 70, 200, 60, 5, 100.0, 125.0),
            (WEEK_1, "bo", 1, 0, 30, 20, 50, 10, 1, 50.0, 125.0),
            (WEEK_2, "bo", 3, 0, 191, 259, 450, -68, 10, 150.0, 450.0),
        ],
    )


def test_cycle_time_counts_hour_boundaries(spark, team):
    assert_rows_equal(
        relations.cycle_time_by_author(spark, team),
        [(date(2024, 1, 1), "ana", 24.0, 1.0, 2, 1, 6, 7, 5, 3.5, 2.5)],
    )


def test_wip_tracking_age_and_size_bucket_boundaries(spark, team):
    expected = [
        (
            WEEK_1,
            "bo",
            "In Last Week",
            1,
            24.0,
            1.0,
            30,
            20,
            50,
            30.0,
            20.0,
            50.0,
            0,
            1,
            0,
        ),
        (
            WEEK_2,
            "bo",
            "In Last Day",
            1,
            23.0,
            23 / 24,
            40,
            9,
            49,
            40.0,
            9.0,
            49.0,
            1,
            0,
            0,
        ),
        (
            WEEK_2,
            "bo",
            "In Last Month",
            1,
            168.0,
            7.0,
            150,
            50,
            200,
            150.0,
            50.0,
            200.0,
            0,
            1,
            0,
        ),
        (
            WEEK_2,
            "bo",
            "Over Month",
            1,
            720.0,
            30.0,
            1,
            200,
            201,
            1.0,
            200.0,
            201.0,
            0,
            0,
            1,
        ),
    ]
    assert_rows_equal(relations.wip_tracking(spark, team), expected)


def test_clean_data_passes_all_rules(spark, team):
    report_df = quality_report(spark, team, strict=True)
    assert [row.passed for row in report_df.collect()] == [True] * 32
