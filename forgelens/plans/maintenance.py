"""Table maintenance: monthly fact partitions, raw table compaction and current-item snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, octet_length

from forgelens.defaults import OPEN_MONTH
from forgelens.functions.dates import month_start
from forgelens.functions.measures import sum_or_zero
from forgelens.models.current import write_snapshot
from forgelens.models.marts import FACT_SPECS
from forgelens.operators.relational import union_all
from forgelens.plans.relations import read_fact
from forgelens.session import run_concurrently
from forgelens.sources.entities import ENTITIES, Entity
from forgelens.sources.inputs import read_raw
from forgelens.sources.tables import (
    Table,
    Warehouse,
    partition_by_month,
    month_partition_label,
)


def get_monthly_fact_table(warehouse: Warehouse, entity: Entity) -> Table:
    """Return an entity's fact table, partitioned by the month of its event time."""
    fact_spec = FACT_SPECS[entity]
    return warehouse.table(
        f"{fact_spec.table}_by_month", partition_by_month(fact_spec.time)
    )


def read_month(warehouse: Warehouse, entity: Entity, month: date) -> DataFrame:
    """Read one monthly partition of a fact table without opening the other partitions' files."""
    return get_monthly_fact_table(warehouse, entity).read(
        {month_partition_label(month)}
    )


def rebuild_month(
    warehouse: Warehouse, source: str, entity: Entity, month: date
) -> None:
    """Overwrite one monthly fact partition from the raw rows, leaving the others untouched."""
    facts = read_fact(warehouse.spark, source, entity)
    month_facts = facts.where(
        month_start(FACT_SPECS[entity].time) == month_partition_label(month)
    )
    get_monthly_fact_table(warehouse, entity).replace(
        month_facts, {month_partition_label(month)}
    )


def partitioned_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    month: date = OPEN_MONTH,
    month_only: bool = False,
) -> DataFrame:
    """Write both fact tables partitioned by month, rebuild one month, and report monthly totals.

    With ``month_only``, existing tables are not fully rewritten. This is cheaper, but new rows for
    other months are not picked up until the next full run.
    """
    warehouse = Warehouse(spark, output)

    def refresh_fact_table(entity: Entity) -> DataFrame:
        fact_spec = FACT_SPECS[entity]
        table = get_monthly_fact_table(warehouse, entity)
        if not (month_only and table.version):
            table.replace(read_fact(spark, source, entity))
        rebuild_month(warehouse, source, entity, month)
        grouped_by_month = table.read().groupBy(
            lit(fact_spec.table).alias("table_name"),
            month_start(fact_spec.time).alias("date_month"),
        )
        return grouped_by_month.agg(
            count("*").alias("row_count"),
            count_distinct(entity.key).alias("distinct_items"),
            F.sum("total_changes").alias("total_changes"),
        )

    return union_all(run_concurrently(spark, refresh_fact_table, FACT_SPECS).values())


def deduplicate_raw(raw_df: DataFrame) -> DataFrame:
    """Deduplicate documents within each repository, keeping the latest load timestamp.

    Only exact text matches are duplicates, so every state of an item is retained, including its
    latest version.
    """
    return (
        raw_df.where(isnotnull("contents"))
        .groupBy("repo", "contents")
        .agg(F.max("_extracted_at").alias("_extracted_at"))
    )


def _compute_size_stats(raw_df: DataFrame, suffix: str) -> DataFrame:
    return raw_df.groupBy("repo").agg(
        count("*").alias(f"rows_{suffix}"),
        sum_or_zero(octet_length("contents")).alias(f"bytes_{suffix}"),
    )


def compact_raw_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated copies of the raw tables, and report rows and bytes before and after.

    The copies are written to ``<output>/compacted``, which other jobs can use as their source.
    The original tables are not modified.
    """
    compacted_warehouse = Warehouse(spark, output).section("compacted")

    def compact_table(entity: Entity) -> DataFrame:
        raw_df = read_raw(spark, source, entity)
        compacted_df = compacted_warehouse.publish(
            entity.raw_table, deduplicate_raw(raw_df)
        )
        size_stats = (
            _compute_size_stats(raw_df, "before")
            .join(_compute_size_stats(compacted_df, "after"), "repo", "left")
            .fillna(0)
        )
        return size_stats.withColumn("table_name", lit(entity.raw_table))

    return union_all(run_concurrently(spark, compact_table, ENTITIES).values()).select(
        "table_name", "repo", "rows_before", "rows_after", "bytes_before", "bytes_after"
    )


def snapshot_current_items(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each item's latest version as typed columns, and count items per kind and repository.

    Parsing and deduplicating documents dominates the cost of every report on current items.
    Reports that use ``output`` as their source skip both steps and read only the columns they
    need. A snapshot is not rewritten if its raw table is unchanged.
    """
    warehouse = Warehouse(spark, output)

    def snapshot_entity(entity: Entity) -> DataFrame:
        items = write_snapshot(warehouse, read_raw(spark, source, entity), entity)
        return items.groupBy(lit(entity.kind).alias("kind"), "repo").agg(
            count("*").alias("items"), F.max("activity_at").alias("last_activity_at")
        )

    return union_all(run_concurrently(spark, snapshot_entity, ENTITIES).values())
