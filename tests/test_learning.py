"""Tests that models beat simple baselines on held-out data, avoid leakage and handle edge cases."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from forgelens.learning import linear
from forgelens.learning.forecast import forecast_weekly_prs
from forgelens.learning.merges import predict_pr_merge, predict_time_to_merge
from forgelens.learning.people import contributor_segments, predict_contributor_lapse
from forgelens.learning.triage import CLASSES, recommend_assignees, suggest_issue_label
from forgelens.sources.entities import ENTITIES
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
from tests.comparing import assert_rows_equal, query_definition

pytestmark = pytest.mark.filterwarnings("error:the fit has not converged")

CUTOFF_SQL = "TIMESTAMP '2024-07-01'"
MERGE_HOURS_SQL = "date_diff('hour', created_at, merged_at)"


def area_under_curve(df, label_col, score_col):
    rows = df.select(label_col, score_col).dropna().collect()
    positive, negative = (
        np.array([s for y, s in rows if y == label]) for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def modify_items_after_cutoff(source, definition, **overrides):
    """Return current items as raw rows, overriding fields of those created on or after the cutoff."""
    rows = query_definition(
        definition, source, f"SELECT repo, doc, created_at >= {CUTOFF_SQL} FROM result"
    )
    return [
        raw(json.loads(doc) | (overrides if is_new else {}), repo=repo)
        for repo, doc, is_new in rows
    ]


@pytest.mark.parametrize("tables, least", [("sample", 0.62), ("large_sample", 0.7)])
def test_merge_probability_ranks_merged_pull_requests_higher(
    spark, request, tables, least
):
    scored = predict_pr_merge(spark, request.getfixturevalue(tables))
    assert area_under_curve(scored, "was_merged", "merge_probability") >= least


@pytest.mark.parametrize("tables, most", [("sample", 0.97), ("large_sample", 0.9)])
def test_time_to_merge_beats_median_baseline(spark, request, tables, most):
    source = request.getfixturevalue(tables)
    query = f"SELECT median({MERGE_HOURS_SQL}) FROM result WHERE is_merged AND merged_at < {CUTOFF_SQL}"
    [(median,)] = query_definition(
        "current_pull_requests", source, f"{query} AND {MERGE_HOURS_SQL} >= 0"
    )
    hours = predict_time_to_merge(spark, source).drop("pr_id").dropna().collect()
    actual, predicted = np.log1p(hours).T
    assert (
        abs(actual - predicted).mean() <= most * abs(actual - np.log1p(median)).mean()
    )


@pytest.mark.parametrize(
    "job, outcome, highest",
    [
        (predict_pr_merge, "if(pr_state = 'closed', is_merged, NULL)", 1),
        (
            predict_time_to_merge,
            f"if(is_merged AND {MERGE_HOURS_SQL} >= 0, {MERGE_HOURS_SQL}, NULL)",
            1e9,
        ),
    ],
)
def test_scores_all_new_pull_requests_without_target_leakage(
    spark, messy, tmp_path, job, outcome, highest
):
    scored = job(spark, messy)
    query = f"SELECT pr_id, {outcome} FROM result WHERE created_at >= {CUTOFF_SQL}"
    assert_rows_equal(
        scored[scored.columns[:2]],
        query_definition("current_pull_requests", messy, query),
    )
    predictions = [(row[0], row[2]) for row in scored.collect()]
    assert all(0 <= prediction <= highest for _, prediction in predictions)

    outcome_fields = {
        "merged_at": "2024-01-01T00:00:00Z",
        "closed_at": "2024-01-01T00:00:00Z",
    }
    outcome_fields |= {"state": "closed", "merged": True, "comments": 9, "draft": True}
    pulls = modify_items_after_cutoff(messy, "current_pull_requests", **outcome_fields)
    rescored = job(spark, write_source(tmp_path, pulls=pulls))
    assert_rows_equal(rescored.drop(scored.columns[1]), predictions)


def test_last_title_token_rare_category_and_outlier_size_each_affect_prediction(
    spark, tmp_path
):
    def make_pr(
        number, word="now", branch="main", lines=10, created="2024-01-01", merged=False
    ):
        outcome_fields = {
            "state": "closed",
            "merged": merged,
            "closed_at": "2024-01-02T00:00:00Z",
        }
        fields = {
            "title": f"Change it {word}",
            "base": {"ref": branch},
            "additions": lines,
        }
        return raw(
            pull_request(number, None, created, deletions=0, **fields, **outcome_fields)
        )

    rare_features = [{"word": "someday"}, {"branch": "attic"}, {"lines": 30_000}]
    pulls = [make_pr(n, branch=f"b{n % 120}", merged=True) for n in range(10, 490)]
    pulls += [make_pr(500 + n, **rare_features[n % 3]) for n in range(9)]
    cases = [{}, *rare_features, {"lines": 3_000_000}]
    pulls += [make_pr(n, created="2024-08-01", **case) for n, case in enumerate(cases)]
    scored = predict_pr_merge(spark, write_source(tmp_path, pulls=pulls)).collect()
    baseline_prob, *rare_probs, outlier_prob = (
        row.merge_probability for row in sorted(scored)
    )
    assert baseline_prob > max(rare_probs) and rare_probs[-1] > outlier_prob


def test_warns_when_fit_does_not_converge(spark, sample, monkeypatch):
    monkeypatch.setattr(linear, "RUNAWAY_ITERATIONS", 20)
    with pytest.warns(UserWarning, match="not converged after 20"):
        suggest_issue_label(spark, sample)


def test_models_fall_back_to_constant_when_all_labels_are_equal(spark, tmp_path):
    pulls = [
        merged_pull_request(1, None, "2024-01-01", "2024-01-02"),
        pull_request(2, None, "2024-08-01"),
    ]
    issues = [issue(1, labels=[{"name": "docs"}]), issue(2, created=None)]
    source = write_source(
        tmp_path, pulls=list(map(raw, pulls)), issues=list(map(raw, issues))
    )
    assert 0.5 < predict_pr_merge(spark, source).first().merge_probability < 1
    assert_rows_equal(predict_time_to_merge(spark, source), [(2, None, 24.0)])
    assert_rows_equal(suggest_issue_label(spark, source), [(2, None, "docs")])


@pytest.mark.parametrize("tables, least", [("sample", 0.65), ("large_sample", 0.75)])
def test_suggested_labels_meet_minimum_accuracy(spark, request, tables, least):
    rows = (
        suggest_issue_label(spark, request.getfixturevalue(tables)).dropna().collect()
    )
    assert np.mean([row.actual_label == row.suggested_label for row in rows]) >= least


def test_label_model_learns_from_non_latin_tokens_at_end_of_long_text(spark, tmp_path):
    def make_issue(number, word, *label_names, created="2024-01-01"):
        body = "filler " * 3000 + word
        labels = [{"name": name} for name in label_names]
        return raw(issue(number, created=created, body=body, labels=labels))

    train_issues = [
        make_issue(n, *[("сбой", " BUG"), ("提案", "feature")][n % 2])
        for n in range(40)
    ]
    test_issues = [
        make_issue(100, "СБОЙ", "bug", "docs"),
        make_issue(101, "提案", "Docs", "docs", "other", created="2024-07-01"),
        raw({"id": 102}),
    ]
    source = write_source(tmp_path, issues=train_issues + test_issues)
    rows = sorted(suggest_issue_label(spark, source).collect())
    assert list(map(tuple, rows[:2])) == [(100, None, "bug"), (101, "docs", "feature")]
    assert len(rows) == 3 and rows[2].suggested_label in CLASSES


@pytest.mark.parametrize("tables", ["large_sample", "messy"])
def test_recommended_assignees(spark, request, tables):
    source = request.getfixturevalue(tables)
    query = (
        f"SELECT issue_id, repo, assignee_login, created_at >= {CUTOFF_SQL} FROM result"
    )
    issues = query_definition(
        "current_issues", source, f"{query} WHERE created_at IS NOT NULL"
    )
    past_assignees = defaultdict(Counter)
    suggestions = defaultdict(dict)
    for _, repo, login, is_new in issues:
        past_assignees[repo].update([login] if login is not None and not is_new else [])
    for row in recommend_assignees(spark, source).collect():
        suggestions[row.issue_id][row.suggested_login] = row.place

    hits = baseline_hits = evaluated_count = 0
    for issue_id, repo, login, is_new in issues:
        candidates, ranks = past_assignees[repo] if is_new else {}, suggestions[
            issue_id
        ]
        assert ranks.keys() <= candidates.keys()
        assert sorted(ranks.values()) == [1, 2, 3][: len(candidates)]
        evaluated_count += bool(ranks and login)
        hits += login in ranks
        baseline_hits += (
            login in sorted(candidates, key=lambda name: (-candidates[name], name))[:3]
        )
    if tables == "large_sample":
        assert evaluated_count >= 500 and hits >= 0.95 * baseline_hits


def test_lapse_probability_ranks_lapsed_contributors_higher(spark, large_sample):
    scored = predict_contributor_lapse(spark, large_sample)
    assert area_under_curve(scored, "lapsed", "lapse_probability") >= 0.62


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_lapse_prediction_uses_only_pre_cutoff_activity(
    spark, request, tmp_path, tables
):
    source = request.getfixturevalue(tables)
    scored = predict_contributor_lapse(spark, source)
    query = f"""
        SELECT author_id, count(*) FILTER (period = -1) AS recent, count(*) FILTER (period = 0) = 0
        FROM (SELECT *, floor(epoch(activity_at - {CUTOFF_SQL}) / 86400 / 180) AS period FROM result)
        GROUP BY author_id HAVING recent > 0"""
    assert_rows_equal(
        scored.drop("lapse_probability"),
        query_definition("human_activity", source, query),
    )

    query = f"SELECT repo, contents, _extracted_at FROM result WHERE activity_at < {CUTOFF_SQL}"
    pre_cutoff_rows = {
        entity.listing: query_definition(
            "current_items", source, f"{query} AND kind = '{entity.kind}'"
        )
        for entity in ENTITIES
    }
    rescored = predict_contributor_lapse(
        spark, write_source(tmp_path, **pre_cutoff_rows)
    )
    assert_rows_equal(rescored.drop("lapsed"), scored.drop("lapsed").collect())


def test_segments_have_low_within_cluster_variance(spark, large_sample):
    profiles = np.array(contributor_segments(spark, large_sample).collect())
    features = np.log1p(profiles[:, 1:5])
    segments = profiles[:, 5]
    clusters = [features[segments == segment] for segment in range(5)]
    cluster_sse = [len(cluster) * cluster.var(axis=0).sum() for cluster in clusters]
    assert sum(cluster_sse) <= 0.25 * len(features) * features.var(axis=0).sum()


def test_segments_include_profile_for_every_active_contributor(spark, messy):
    query = """
        SELECT author_id, count(*) FILTER (kind = 'commit'), count(*) FILTER (kind = 'pr'),
               count(*) FILTER (kind = 'issue'), count(DISTINCT date_trunc('week', activity_at))
        FROM result GROUP BY author_id"""
    profiles = contributor_segments(spark, messy).drop("segment")
    assert_rows_equal(profiles, query_definition("human_activity", messy, query))


@pytest.mark.parametrize("sizes", [[1], [1, 2, 9], [1, 2, 3, 4, 200]])
def test_up_to_five_distinct_profiles_get_separate_segments(spark, tmp_path, sizes):
    commit_counts = [1] * 500 + sizes
    commits = [
        raw(commit(f"{p}/{n}", account(p)))
        for p, count in enumerate(commit_counts)
        for n in range(count)
    ]
    segments = contributor_segments(spark, write_source(tmp_path, commits=commits))
    assert_rows_equal(
        segments.select("segment", "commits").distinct(), enumerate(sizes)
    )


def test_forecast_error_is_comparable_to_recent_mean_baseline(spark, large_sample):
    query = """SELECT repo, count(*) FILTER (created_at >= '2024-07-15') / 12
        FROM result WHERE created_at < '2024-10-07' GROUP BY repo"""
    means = dict(query_definition("current_pull_requests", large_sample, query))
    rows = forecast_weekly_prs(spark, large_sample).collect()
    assert len(rows) == 8 * len(means)
    error = np.linalg.norm([row.actual_prs - row.forecast_prs for row in rows])
    assert error <= 1.05 * np.linalg.norm(
        [row.actual_prs - means[row.repo] for row in rows]
    )


def test_forecast_preserves_constant_rate_and_ignores_future_data(spark, tmp_path):
    start = parse_timestamp("2024-10-07")
    history = [start - timedelta(weeks=1 + n // 3) for n in range(3 * 30)]
    future = [
        start,
        start + timedelta(days=6, hours=23),
        start + timedelta(weeks=8),
        None,
    ]
    pulls = [
        raw(pull_request(n, created=created_at))
        for n, created_at in enumerate(history + future)
    ]
    pulls += [pulls[0], raw(pull_request(999, created=start), repo="acme/brand-new")]
    assert_rows_equal(
        forecast_weekly_prs(spark, write_source(tmp_path, pulls=pulls)),
        [
            ("acme/app", start.date() + timedelta(weeks=n), 0 if n else 2, 3.0)
            for n in range(8)
        ],
    )
