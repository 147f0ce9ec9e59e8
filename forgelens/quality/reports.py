"""Data quality jobs: the summary report and the detailed violations for each rule type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from forgelens.models import marts
from forgelens.models.listings import DETAIL_KEY, HTTP_OK
from forgelens.models.marts import FACT_SPECS, LINE_COUNT_COLUMNS
from forgelens.operators import checks
from forgelens.operators.relational import union_all
from forgelens.plans.relations import read_contributors, read_fact, read_staged
from forgelens.quality.rules import (
    RULES,
    UNIQUENESS_SCOPES,
    assert_passed,
    evaluate_rules,
    get_fields_to_check,
    project_for_checks,
)
from forgelens.session import run_concurrently
from forgelens.sources.documents import parse_documents
from forgelens.sources.entities import ENTITIES, ISSUES, PULL_REQUESTS
from forgelens.sources.inputs import DETAILS, read_input
from forgelens.sources.scratch import Scratch, materialize
from forgelens.sources.tables import Warehouse

# Line counts above the first threshold are suspect; above the second, almost certainly invalid.
SUSPECT_LINES_THRESHOLD = 500_000
INVALID_LINES_THRESHOLD = 1_000_000


def _with_model_name(model: str, violations_df: DataFrame) -> DataFrame:
    return violations_df.select(lit(model).alias("model"), "*")


def quality_report(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Evaluate all data quality rules for the staging and mart relations and publish the report.

    Marts that exist in ``output`` are checked as stored; the rest are computed from ``source``.
    With ``strict``, raises ``DataQualityError`` after publishing if any rule failed.
    """
    warehouse = Warehouse(spark, output)
    lazy_dfs = read_staged(spark, source, get_fields_to_check())
    with Scratch(spark) as scratch:
        projected_dfs = {
            entity: project_for_checks(df, entity) for entity, df in lazy_dfs.items()
        }
        staged_dfs = run_concurrently(
            spark, lambda entity: scratch.save(projected_dfs[entity]), ENTITIES
        )
        relations = {entity.staging_view: staged_dfs[entity] for entity in ENTITIES}
        relations |= marts.build_marts(staged_dfs) | warehouse.stored(marts.MART_TABLES)
        relations["dim_contributors"] = scratch.save(relations["dim_contributors"])
        report_df = warehouse.publish("quality_report", evaluate_rules(relations))
    if strict:
        assert_passed(report_df)
    return report_df


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate key values in the staging relations and the contributor dimension."""
    fields = {
        e: [*marts.ACTIVITY_FIELDS[e], *RULES[e.staging_view].unique] for e in ENTITIES
    }
    lazy_dfs = read_staged(spark, source, fields)
    staged_dfs = run_concurrently(
        spark, lambda entity: materialize(lazy_dfs[entity]), ENTITIES
    )
    relations = {entity.staging_view: staged_dfs[entity] for entity in ENTITIES}
    relations |= marts.build_marts(staged_dfs, facts_of=())
    return union_all(
        _with_model_name(
            model, checks.check_unique(df, RULES[model].unique, UNIQUENESS_SCOPES)
        )
        for model, df in relations.items()
    ).withColumnRenamed("scope", "repo")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return one row for each null in a required column of the staging relations."""
    required_cols = {entity: RULES[entity.staging_view].not_null for entity in ENTITIES}
    return union_all(
        _with_model_name(
            entity.staging_view, checks.check_not_null(df, required_cols[entity])
        )
        .withColumn("item_key", col(entity.key).cast("string"))
        .select("model", "column_name", "repo", "item_key", "_extracted_at")
        for entity, df in read_staged(spark, source, required_cols).items()
    )


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    """Return pull request and issue states other than open and closed, with their counts."""
    accepted_values = {
        e: RULES[e.staging_view].accepted_values for e in (PULL_REQUESTS, ISSUES)
    }
    staged_dfs = read_staged(
        spark,
        source,
        {entity: list(accepted_values[entity]) for entity in accepted_values},
    )
    return union_all(
        _with_model_name(
            entity.staging_view, checks.check_accepted_values(df, column, values)
        )
        for entity, df in staged_dfs.items()
        for column, values in accepted_values[entity].items()
    )


def check_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return landed pull requests and commits whose author is not yet in ``dim_contributors``."""
    responses_df = read_input(spark, source, DETAILS).where(col("status") == HTTP_OK)
    documents_df = responses_df.withColumnRenamed("body", "contents")
    landed_df = union_all(
        parse_documents(
            documents_df.where(col("entity") == entity.listing), entity, ["author_id"]
        )
        for entity in FACT_SPECS
    ).select(*DETAIL_KEY, "author_id")
    contributors_df = read_contributors(spark, source)
    return checks.check_relationships(
        landed_df, "author_id", contributors_df, "author_id"
    )


def check_accepted_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return out-of-range line counts in the fact tables: negative, over 500K or over 1M."""
    outliers_df = union_all(
        _with_model_name(
            spec.table,
            checks.check_accepted_range(
                read_fact(spark, source, entity),
                LINE_COUNT_COLUMNS,
                0,
                SUSPECT_LINES_THRESHOLD,
            ).select(
                "column_name",
                col(entity.key).cast("string").alias("item_key"),
                col("value").cast("long").alias("line_count"),
            ),
        )
        for entity, spec in FACT_SPECS.items()
    )
    line_count = col("line_count")
    finding = (
        when(line_count < 0, "negative")
        .when(line_count > INVALID_LINES_THRESHOLD, "over_1m")
        .otherwise("over_500k")
    )
    return outliers_df.groupBy(*outliers_df.columns, finding.alias("finding")).agg(
        count("*").alias("n_records")
    )
