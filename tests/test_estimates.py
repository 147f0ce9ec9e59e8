"""Tests that approximate results stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, date_add, hll_sketch_agg, lit

from forgelens.analytics import estimates
from forgelens.operators import similarity
from tests.builders import account, commit, raw, write_source
from tests.comparing import assert_rows_equal, query_definition

HUMAN_AUTHOR_FILTER = "author_id IS NOT NULL AND author_type = 'User'"


@pytest.fixture(params=["large_sample", "messy"])
def source(request):
    return request.getfixturevalue(request.param)


def group_into_sets(pairs):
    sets = defaultdict(set)
    for key, member in pairs:
        sets[key].add(member)
    return sets


def brute_force_similar_pairs(memberships, threshold):
    sets = group_into_sets(memberships)
    pairs = combinations(sorted(sets), 2)
    scored = ((a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs)
    return [row for row in scored if row[2] >= threshold]


def test_active_contributors(spark, source):
    query = f"SELECT activity_at::DATE AS d, author_id FROM result WHERE {HUMAN_AUTHOR_FILTER} AND d NOT NULL"
    active = group_into_sets(query_definition("all_documents", source, query))
    rows = estimates.approx_active_contributors(spark, source).collect()
    assert sorted(row.activity_day for row in rows) == sorted(active)
    for day, *approx_counts in rows:
        for days, estimate in zip((1, 7, 28), approx_counts):
            exact = len(
                set().union(*(active[d] for d in active if 0 <= (day - d).days < days))
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    day = date_add(lit("2024-01-01"), (col("id") % 2).cast("int")).alias("activity_day")
    sketch = hll_sketch_agg("id", estimates.SKETCH_PRECISION).alias("accounts")
    sketches = spark.range(2_000_000).groupBy(day).agg(sketch)
    assert all(len(row.accounts) < 17_000 for row in sketches.collect())
    latest_row = max(estimates.estimate_active_contributors(sketches).collect())
    assert latest_row[1:] == pytest.approx((1e6, 2e6, 2e6), rel=0.05)


def test_change_size_quantiles(spark, source):
    query = """SELECT model, name, list(n ORDER BY n)
        FROM result UNPIVOT (n FOR name IN (additions, deletions, total_changes)) GROUP BY ALL"""
    values = {row[:2]: row[2] for row in query_definition("all_facts", source, query)}
    rows = sorted(estimates.approx_change_size_quantiles(spark, source).collect())
    assert len(rows) == 24
    assert rows == sorted(
        rows, key=lambda row: (row.model, row.column_name, row.line_count)
    )
    for model, column, permille, count, quantile in rows:
        sorted_values = values[model, column]
        tolerance = 1 + 0.0005 * count
        min_rank = bisect_left(sorted_values, quantile) + 1
        max_rank = bisect_right(sorted_values, quantile)
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance


def test_repo_overlap_is_exact_for_small_teams(spark, source):
    query = f"SELECT repo, author_id FROM result WHERE kind = 'commit' AND {HUMAN_AUTHOR_FILTER}"
    expected = brute_force_similar_pairs(
        query_definition("all_documents", source, query), 0.2
    )
    assert expected
    assert_rows_equal(
        estimates.approx_repo_overlap(spark, source, complete_from=0.2), expected
    )
    actual_pairs = {
        row[:2] for row in estimates.approx_repo_overlap(spark, source).collect()
    }
    assert (
        {row[:2] for row in expected if row[2] >= 0.3}
        <= actual_pairs
        <= {row[:2] for row in expected}
    )


def test_small_repos_sharing_one_account_are_not_paired(spark, tmp_path):
    teams = [(0, 2 * n + 1, 2 * n + 2) for n in range(1000)] + [(0, 1, 5000)]
    commits = [
        raw(commit(f"{n}/{account_id}", account(account_id)), repo=f"r{n}")
        for n, team in enumerate(teams)
        for account_id in team
    ]
    overlap_df = estimates.approx_repo_overlap(
        spark, write_source(tmp_path, commits=commits)
    )
    assert_rows_equal(overlap_df, [("r0", "r1000", 0.5)])


@pytest.mark.parametrize("threshold", [0.1, 0.3, 1.0])
def test_filtering_and_slicing_preserve_all_similar_pairs(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "SLICE_SIZE", 7)
    rng = random.Random(4)
    rows = [
        (n, int(rng.paretovariate(0.5)))
        for n in range(150)
        for _ in range(rng.randint(1, 20))
    ]
    df = spark.createDataFrame(rows, "team int, person long")
    pairs = similarity.find_similar_sets(df, "team", "person", threshold)
    assert_rows_equal(pairs, brute_force_similar_pairs(rows, threshold))


@pytest.mark.parametrize("size", [4, 10])
def test_hot_member_and_large_sets_do_not_cause_pair_explosion(spark, size):
    small_sets = spark.range(1_000_000).selectExpr(
        f"id div {size} AS team", f"IF(id % {size} = 0, -1, id) AS person"
    )
    large_sets = spark.range(200_000).selectExpr(
        "-1 - id % 2", "5000000 + id div 2 + id % 2 * 50000"
    )
    pairs = similarity.find_similar_sets(
        small_sets.union(large_sets), "team", "person", 0.2
    ).collect()
    assert list(map(tuple, pairs)) == [(-2, -1, pytest.approx(1 / 3, abs=0.05))]
