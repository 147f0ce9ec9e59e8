from datetime import date

import pytest
from pyspark.sql.functions import lit, transform

from forgelens.functions.dates import (
    hours_between,
    timestamp_ntz_lit,
    monday_on_or_after,
    week_start,
)
from forgelens.functions.measures import size_band, staleness_band, round_two_decimals
from forgelens.functions.text import closed_issue_numbers, normalized_set
from tests.builders import parse_timestamp


def value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    "start, end, hours",
    [
        ("2024-01-01 10:59", "2024-01-01 11:01", 1),
        ("2024-01-01 10:01", "2024-01-01 10:59", 0),
        ("2024-01-01 11:01", "2024-01-01 10:59", -1),
        ("2024-03-10 01:30", "2024-03-10 03:30", 2),
        ("1969-12-31 23:30", "1970-01-01 00:30", 1),
    ],
)
def test_hours_between_counts_boundaries(spark, start, end, hours):
    assert (
        value(
            spark,
            hours_between(
                timestamp_ntz_lit(parse_timestamp(start)),
                timestamp_ntz_lit(parse_timestamp(end)),
            ),
        )
        == hours
    )


def test_weeks_start_on_monday(spark):
    monday = timestamp_ntz_lit(parse_timestamp("2024-12-30"))
    just_after = timestamp_ntz_lit(parse_timestamp("2024-12-30 00:00:00.000001"))
    assert value(
        spark, week_start(timestamp_ntz_lit(parse_timestamp("2025-01-05 23:59")))
    ) == date(2024, 12, 30)
    assert value(spark, monday_on_or_after(monday)) == date(2024, 12, 30)
    assert value(spark, monday_on_or_after(just_after)) == date(2025, 1, 6)


@pytest.mark.parametrize(
    "number, expected", [(41 / 40, 1.02), (0.125, 0.13), (-0.125, -0.13)]
)
def test_round_two_decimals_uses_binary_float_value(spark, number, expected):
    assert value(spark, round_two_decimals(lit(number))) == expected


def test_band_boundaries(spark):
    staleness_bands = transform(
        lit([-1, 23, 24, 167, 168, 719, 720, None]), staleness_band
    )
    expected_bands = ["In Last Day", "In Last Week", "In Last Month", "Over Month"]
    assert value(spark, staleness_bands) == [
        band for band in expected_bands for _ in range(2)
    ]
    size_bands = transform(lit([49, 50, 200, 201, None]), size_band)
    assert value(spark, size_bands) == ["small", "medium", "medium", "large", "unknown"]


def test_closing_keywords_match_anywhere_in_long_text(spark):
    body = (
        "Fixes #1, prefixes #2, fix#3, éCLOSED  #004 fix #1"
        + " x" * 50_000
        + " resolve #5"
    )
    assert value(spark, closed_issue_numbers(lit(body))) == [1, 4, 5]


def test_normalized_set(spark):
    assert value(spark, normalized_set(lit([" Bug", "bug ", "", None, "ÄÖ"]))) == [
        "bug",
        "äö",
    ]
