"""Data quality checks on the raw tables, before staging converts invalid values to nulls."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    reverse,
    struct,
    when,
)

from forgelens.defaults import AS_OF
from forgelens.functions.dates import timestamp_ntz_lit, month_start
from forgelens.functions.json_text import with_member_types
from forgelens.models.marts import FACT_SPECS
from forgelens.operators.relational import lookup_join, union_all
from forgelens.operators.sequences import find_missing_ranges
from forgelens.plans.relations import read_staged
from forgelens.session import run_concurrently
from forgelens.sources.documents import parse_documents
from forgelens.sources.entities import ENTITIES, ISSUES, PULL_REQUESTS, Entity
from forgelens.sources.inputs import RAW_COLUMNS, read_raw
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import Warehouse

STALE_THRESHOLD = timedelta(days=7)
LATE_THRESHOLD = timedelta(days=30)


def with_rejection_reason(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Add a ``reason`` column with each raw row's validation failure, or null if it is valid."""
    time_col = FACT_SPECS[entity].time if entity in FACT_SPECS else "created_at"
    reason = (
        when(isnull("contents"), "null_contents")
        .when(~col("is_object"), "not_object")
        .when(isnull(entity.key), "no_key")
        .when(isnull(time_col), "no_time")
    )
    return parse_documents(raw_df, entity, [entity.key, time_col]).select(
        *RAW_COLUMNS, reason.alias("reason")
    )


def payload_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write invalid raw rows to the ``quarantine`` table, each with its rejection reason.

    Valid rows are written unchanged to ``<output>/accepted``, which other jobs can use as their
    source. Each document is parsed once and never shuffled.
    """
    warehouse = Warehouse(spark, output)

    def validate_and_split(entity: Entity) -> DataFrame:
        validated_df = with_rejection_reason(read_raw(spark, source, entity), entity)
        accepted_table = warehouse.section("accepted").table(entity.raw_table)
        rejected_df = accepted_table.replace_with_accepted(validated_df, "reason")
        table_name = lit(entity.raw_table).alias("table_name")
        return rejected_df.select(
            table_name, "reason", "repo", "_extracted_at", "contents"
        )

    rejected_dfs = run_concurrently(spark, validate_and_split, ENTITIES)
    return warehouse.publish("quarantine", union_all(rejected_dfs.values()))


def payload_key_drift(spark: SparkSession, source: str) -> DataFrame:
    """Profile top-level JSON keys and value types by load month to detect schema drift.

    There are few distinct schemas, so documents are counted by schema before exploding the keys.
    """
    group_cols = ["table_name", "load_month"]
    documents_df = union_all(
        read_raw(spark, source, entity).withColumn("table_name", lit(entity.raw_table))
        for entity in ENTITIES
    ).withColumn("load_month", month_start("_extracted_at"))
    schema_counts_df = materialize(
        with_member_types(documents_df, "contents")
        .groupBy(*group_cols, "keys", "types")
        .count()
    )
    key = col("json_key")
    position_from_end = array_position(reverse("keys"), col("json_key"))
    key_counts_df = (
        schema_counts_df.withColumn("json_key", explode(array_distinct("keys")))
        .groupBy(
            *group_cols,
            key,
            element_at("types", -position_from_end.cast("int")).alias("json_type")
        )
        .agg(F.sum("count").alias("documents"))
    )
    totals_df = schema_counts_df.groupBy(*group_cols).agg(F.sum("count").alias("total"))
    return (
        lookup_join(key_counts_df, totals_df, group_cols)
        .withColumn("share", col("documents") / col("total"))
        .drop("total")
    )


def source_freshness(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the last load time and late-arriving item count per raw table and repository.

    A table is stale after a week without a load. An item is late if it was first loaded more than
    30 days after it was created.
    """
    items_df = union_all(
        parse_documents(
            read_raw(spark, source, entity), entity, [entity.key, "activity_at"]
        )
        .groupBy(lit(entity.raw_table).alias("table_name"), "repo", entity.key)
        .agg(
            F.max("_extracted_at").alias("last_loaded_at"),
            (F.min("_extracted_at") - F.min("activity_at")).alias("delay"),
        )
        .withColumn("is_item", isnotnull(entity.key))
        .drop(entity.key)
        for entity in ENTITIES
    )
    is_late = col("delay") > lit(LATE_THRESHOLD)

    def build_freshness_metrics(table_name: str) -> Column:
        matches_table = col("table_name") == table_name
        last_loaded_at = F.max(when(matches_table, col("last_loaded_at")))
        is_stale = coalesce(
            last_loaded_at < timestamp_ntz_lit(as_of - STALE_THRESHOLD), lit(True)
        )
        return struct(
            lit(table_name).alias("table_name"),
            col("repo"),
            last_loaded_at.alias("last_loaded_at"),
            is_stale.alias("is_stale"),
            count_if(matches_table & col("is_item")).alias("item_count"),
            count_if(matches_table & col("is_item") & is_late).alias("late_items"),
        )

    table_metrics = array(
        *(build_freshness_metrics(entity.raw_table) for entity in ENTITIES)
    )
    return (
        items_df.groupBy("repo")
        .agg(table_metrics.alias("tables"))
        .select(inline("tables"))
    )


def missing_item_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Find the gaps in each repository's shared sequence of pull request and issue numbers."""
    fields = {PULL_REQUESTS: ["pr_number"], ISSUES: ["issue_number"]}
    numbers_df = union_all(
        df.select("repo", *fields[entity]).toDF("repo", "number")
        for entity, df in read_staged(spark, source, fields).items()
    )
    gap_size = col("last_missing").cast("long") - col("first_missing") + 1
    distinct_numbers_df = materialize(numbers_df.distinct())
    return find_missing_ranges(distinct_numbers_df, ["repo"], "number").withColumn(
        "missing_count", gap_size
    )
