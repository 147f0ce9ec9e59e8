"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from forgelens.analytics.repositories import activity_rollup, top_contributors
from forgelens.jobs import JOBS
from forgelens.models.kpis import KPI_BUILDERS, join_human_authors
from forgelens.models.staging import stage_raw
from forgelens.operators.relational import (
    keep_greatest,
    lookup_join,
    salted_lookup_join,
    shuffle_lookup_join,
)
from forgelens.plans.extraction import flatten_pages, ingest_summary
from forgelens.quality.payloads import missing_item_numbers, payload_quarantine
from forgelens.quality.rules import RuleSet, evaluate_rules
from forgelens.sources.entities import PULL_REQUESTS
from forgelens.sources.folders import Folder
from forgelens.sources.inputs import read_raw
from forgelens.sources.scratch import get_scratch_root
from tests.comparing import assert_rows_equal, get_executed_plan, recorded_plans


def test_filters_do_not_reparse_json(spark, messy):
    staged = stage_raw(read_raw(spark, messy, PULL_REQUESTS), PULL_REQUESTS)
    filtered = staged.where("pr_state = 'open' AND NOT is_draft AND additions > 3")
    assert get_executed_plan(filtered).count("from_json") == get_executed_plan(
        staged
    ).count("from_json")


@pytest.mark.parametrize(
    "job, scans", [(activity_rollup, 2 * 3), (missing_item_numbers, 2)]
)
def test_plan_branches_reuse_raw_table_scans(spark, messy, job, scans):
    # Selecting the latest versions needs a second scan to read the payloads of tied items.
    with recorded_plans(spark) as plans:
        job(spark, messy).collect()
    final_plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    assert len(re.findall(r"FileScan .*contents", final_plans)) == scans


def test_quarantine_parses_each_raw_table_once_without_shuffle(spark, messy):
    with recorded_plans(spark) as plans:
        payload_quarantine(spark, messy).collect()
    assert sum(plan.count("FileScan") for plan in plans if "from_json" in plan) == 3
    assert not re.search(r"Exchange|Sort ", "".join(plans))


def test_column_rules_share_one_scan_per_relation(spark, tmp_path):
    rows = [
        (1, "open"),
        (1, "odd"),
        (1, "odd"),
        (2, "other"),
        (None, None),
        (None, "open"),
    ]
    spark.createDataFrame(rows, "id long, state string").write.parquet(
        f"{tmp_path}/items"
    )
    rules = RuleSet(
        unique=["id"], not_null=["id", "state"], accepted_values={"state": ["open"]}
    )
    report = evaluate_rules(
        {"items": spark.read.parquet(f"{tmp_path}/items")}, {"items": rules}
    )
    assert get_executed_plan(report).count("FileScan") == 1
    assert_rows_equal(
        report.select("column_name", "check_name", "failures"),
        [
            ("id", "unique", 1),
            ("id", "not_null", 2),
            ("state", "not_null", 1),
            ("state", "accepted_values", 2),
        ],
    )


def test_facts_with_null_author_bypass_join(spark):
    facts = spark.createDataFrame(
        enumerate([None, 1, 2, 3]), "item long, author_id long"
    )
    contributors = spark.createDataFrame(
        [(1, "dev1", "user"), (2, "bot", "non-user")],
        "author_id long, author_login string, user_type string",
    )
    joined = join_human_authors(facts, contributors)
    assert_rows_equal(
        joined, [(0, None, None, None), (1, 1, "dev1", "user"), (3, 3, None, None)]
    )
    fact_side_plan = get_executed_plan(joined).partition("Join")[2].partition("Scan")[0]
    assert "isnotnull(author_id" in fact_side_plan


@pytest.mark.parametrize("name", [*KPI_BUILDERS, "quality_report"])
def test_jobs_that_write_output_leave_no_scratch_tables(spark, messy, output, name):
    scratch = Folder(spark, get_scratch_root(spark))
    tables_before = set(scratch.names(""))
    assert JOBS[name](spark, messy, output).count() > 0
    assert set(scratch.names("")) == tables_before


def test_ingest_summary_does_not_shuffle_payloads(spark, messy):
    assert not re.search(
        r"first\((item|issue)#", get_executed_plan(ingest_summary(spark, messy))
    )


def test_flatten_pages_shuffles_pages_once_and_not_after_explode(spark, messy):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    downstream, explode_node, upstream = get_executed_plan(
        flatten_pages(session, messy)
    ).partition("posexplode")
    assert explode_node and "Exchange" not in downstream
    assert "Exchange" not in upstream.partition("SortMergeJoin")[0]


def test_top_n_limit_is_applied_before_shuffle(spark, messy):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(top_contributors(spark, messy)),
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    duplicates = spark.range(1000).select(lit("hot").alias("key"), "id")
    assert "partial_max" in get_executed_plan(
        keep_greatest(duplicates, ["key"], ["id"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_between_aggregations_splits_skewed_partition(spark, how):
    session = spark.newSession()
    for name, setting in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "shuffle.partitions": "64",
    }.items():
        session.conf.set(f"spark.sql.{name}", setting)
    facts = session.range(0, 300_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS key"
    )
    totals = facts.where("key < 900").groupBy("key").count()
    joined = lookup_join(facts, totals, ["key"], how)
    assert "skew=true" in get_executed_plan(joined.groupBy("key").sum())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffle_lookup_join_splits_skewed_partition_without_broadcast(spark, how):
    session = spark.newSession()
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "8k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    facts = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS key"
    )
    totals = facts.where("key < 900").groupBy("key").count()
    joined = shuffle_lookup_join(facts, totals, ["key"], how)
    plan = get_executed_plan(joined)
    assert "skew=true" in plan and "Broadcast" not in plan
    assert_rows_equal(joined, lookup_join(facts, totals, ["key"], how).collect())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_balances_partitions_without_aqe(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 999 END AS key"
    facts = session.range(30_000).selectExpr("id", key_expr)
    totals = facts.where("key < 900 OR key IS NULL").groupBy("key").count()

    def max_partition_share(df) -> float:
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        return max(sizes) / sum(sizes)

    unsalted = lookup_join(facts, totals, ["key"], how)
    salted = salted_lookup_join(facts, totals, ["key"], "id", how)
    assert_rows_equal(salted, unsalted.collect())
    assert max_partition_share(salted) < 0.2 < 1 / 3 < max_partition_share(unsalted)


def test_salted_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        salted_lookup_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"], "id"
        )
