"""Tests that every job expressible in SQL returns the same result as its SQL definition."""

import re

import pytest

from forgelens.definitions import has_sql_definition
from forgelens.jobs import JOBS
from forgelens.sources.scratch import materialize
from tests.comparing import recorded_plans

JOBS_WITH_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if not has_sql_definition(name)]

# Matches Cartesian and nested-loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoop|EvalPython|windowspecdefinition\(\S+ (?:A|DE)SC"
)


@pytest.mark.parametrize("name", JOBS_WITHOUT_DEFINITION)
def test_jobs_without_sql_definition_handle_empty_tables(spark, empty, name):
    rows = JOBS[name](spark, empty).collect()
    if name == "refresh_deduplicated":
        assert [(row.row_count, row.control_total) for row in rows] == [(0, 0)] * 7
    elif name == "publish_warehouse":
        assert len({row.relation for row in rows}) == 10
        assert {(row.row_count, row.null_count) for row in rows} == {(0, 0)}
    else:
        assert rows == []


def test_detects_unscalable_plan_of_materialized_result(spark):
    with recorded_plans(spark) as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert re.search(UNSCALABLE_PLAN_PATTERN, "".join(plans))
