"""Compare block-wise sequence operators with brute-force results on groups spanning many blocks."""

import random
from datetime import timedelta
from itertools import accumulate, groupby, zip_longest

from forgelens.operators.sequences import (
    find_missing_ranges,
    build_state_versions,
    with_mean_rank,
    with_exclusive_prefix_sum,
)
from tests.builders import parse_timestamp
from tests.comparing import assert_rows_equal


def test_exclusive_prefix_sum_over_three_levels_with_null_keys(spark):
    rng = random.Random(1)
    rows, expected = [], []
    for key in ("hot", None):
        sort_keys = [
            (a, b, c) for a in (1, 2, None) for b in range(4) for c in range(5)
        ]
        group = [
            (key, *sort_key, rng.randint(-3, 9))
            for sort_key in sort_keys
            if rng.random() < 0.6
        ]
        prefix_sums = accumulate((row[-1] for row in group), initial=0)
        expected += [(*row, prefix_sum) for row, prefix_sum in zip(group, prefix_sums)]
        rows += rng.sample(group, len(group))
    df = spark.createDataFrame(rows, "key string, a int, b int, c int, amount int")
    assert_rows_equal(
        with_exclusive_prefix_sum(df, ["key"], ["a", "b", "c"], "amount", "before"),
        expected,
    )


def test_tied_values_get_mean_rank(spark):
    values = random.Random(2).choices([-(2**40), -1, 0, 65_535, 65_536, 2**40], k=40)
    df = spark.createDataFrame([("k", value) for value in values], "key string, x long")
    expected = [
        ("k", x, sum(y < x for y in values) + (values.count(x) + 1) / 2) for x in values
    ]
    assert_rows_equal(with_mean_rank(df, ["key"], {"x": "rank"}), expected)


def test_missing_ranges_at_and_across_block_boundaries(spark):
    numbers = [None, -4, 0, 3, 3, 4, 65_535, 65_536, 65_538, 2**31 - 1]
    df = spark.createDataFrame(
        [("a", n) for n in numbers] + [("b", 1)], "key string, n int"
    )
    assert_rows_equal(
        find_missing_ranges(df, ["key"], "n"),
        [
            ("a", 1, 2),
            ("a", 5, 65_534),
            ("a", 65_537, 65_537),
            ("a", 65_539, 2**31 - 2),
        ],
    )


def test_state_versions_for_snapshots_spanning_many_weeks(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for item_id, change_probability in enumerate([0, 0.02, 0.3, 1]):
        snapshots, state = [], "open"
        for hour in sorted(rng.sample(range(3000), 200)):
            state = (
                rng.choice(["open", "closed", None])
                if rng.random() < change_probability
                else state
            )
            snapshots.append(
                (item_id, parse_timestamp("2024-01-01") + timedelta(hours=hour), state)
            )
        version_starts = [
            next(group) for _, group in groupby(snapshots, lambda row: row[2])
        ]
        for version, (start, next_start) in enumerate(
            zip_longest(version_starts, version_starts[1:]), start=1
        ):
            expected.append(
                (item_id, version, start[2], start[1], next_start and next_start[1])
            )
        rows += snapshots
    df = spark.createDataFrame(rows, "item int, seen_at timestamp_ntz, state string")
    assert_rows_equal(build_state_versions(df, "item", "seen_at", ["state"]), expected)
