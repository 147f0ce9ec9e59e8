"""Rebuild the full warehouse from the raw tables and expose it for SQL queries."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, lit, posexplode
from pyspark.sql.types import StructField

from forgelens.functions.measures import sum_or_zero
from forgelens.models import marts
from forgelens.models.current import read_current
from forgelens.models.kpis import KPI_BUILDERS
from forgelens.models.listings import DEFAULT_MAX_PAGES
from forgelens.models.marts import MART_TABLES
from forgelens.models.staging import register_views, stage_raw
from forgelens.operators.relational import union_all
from forgelens.plans.catalog import (
    register_catalog,
    remove_unreferenced_folders,
    write_catalog,
)
from forgelens.plans.extraction import load_responses
from forgelens.quality import rules
from forgelens.session import run_concurrently
from forgelens.sources.entities import ENTITIES, Entity
from forgelens.sources.inputs import read_raw
from forgelens.sources.scratch import Scratch, materialize
from forgelens.sources.tables import Warehouse

log = logging.getLogger(__name__)

# SQL expression summed to produce each control total, keyed by layer and relation.
CONTROL_TOTALS = {
    "staging": {entity.staging_view: "comment_count" for entity in ENTITIES},
    "marts": {
        "dim_contributors": "IF(user_type = 'user', 1, 0)",
        "fact_pull_requests": "total_changes",
        "fact_commits": "total_changes",
    },
    "kpis": {
        "contributor_work": "total_lines_touched",
        "contributor_impact": "total_lines_touched",
        "cycle_time_by_author": "num_prs",
        "wip_tracking": "num_prs",
    },
}


def _build_staging_views(
    spark: SparkSession, source: str, strict: bool = False
) -> dict[str, DataFrame]:
    return {
        entity.staging_view: stage_raw(
            read_raw(spark, source, entity), entity, strict=strict
        )
        for entity in ENTITIES
    }


def rebuild(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    strict: bool = False,
    store_staging: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite the marts, rebuild the KPI tables from them, and register all relations as views.

    Each raw table is parsed once into a scratch table with the columns needed by the marts,
    control totals and data quality rules. If ``store_staging`` is set, or the warehouse already
    stores them, the full staging relations are published instead. With ``strict``, invalid input
    fails during parsing, before any mart is modified. Returns the three parsed tables and the
    seven built tables, keyed by name.
    """
    staging_views = _build_staging_views(spark, source, strict)

    def materialize_staging(entity: Entity) -> DataFrame:
        name = entity.staging_view
        if store_staging or warehouse.table(name).version:
            return warehouse.publish(name, staging_views[name])
        return materialize(
            rules.project_for_checks(staging_views[name], entity, "comment_count")
        )

    staged_dfs = run_concurrently(spark, materialize_staging, ENTITIES)
    published_dfs = _publish(warehouse, marts.build_marts(staged_dfs))
    register_views(staging_views | published_dfs)
    return {
        entity.staging_view: staged_dfs[entity] for entity in ENTITIES
    } | published_dfs


def _publish(
    warehouse: Warehouse, mart_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish the marts, then the KPI tables computed from the stored marts, then the catalog."""
    spark = warehouse.spark
    stored_marts = run_concurrently(
        spark, lambda name: warehouse.publish(name, mart_dfs[name]), mart_dfs
    )

    def publish_kpi(name: str) -> DataFrame:
        with Scratch(spark) as scratch:
            return warehouse.publish(
                name, KPI_BUILDERS[name](stored_marts, scratch.save)
            )

    stored_kpis = run_concurrently(spark, publish_kpi, KPI_BUILDERS)
    write_catalog(warehouse)
    return stored_marts | stored_kpis


def _compute_control_totals(relations: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        relations[name].agg(
            lit(name).alias("relation"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            sum_or_zero(expr(control_expr)).alias("control_total"),
        )
        for layer, control_exprs in CONTROL_TOTALS.items()
        for name, control_expr in control_exprs.items()
        if name in relations
    )


def refresh_tables(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild the staging views, marts and KPI tables, and return row counts and control totals.

    Each table is replaced atomically, so the job is safe to rerun after an interruption.
    """
    return _compute_control_totals(
        rebuild(spark, source, Warehouse(spark, output), strict)
    )


def publish_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    database: str = "forgelens",
    clean_up: bool = False,
) -> DataFrame:
    """Refresh all ten relations, publish them with descriptions, and return their column profiles.

    The relations are registered as views in ``database``; other sessions can create the same
    views with the latest script in ``<output>/catalog``. The views read the stored tables in
    place. ``clean_up`` deletes superseded table versions written by this process, and logs those
    from earlier runs for the operator.
    """
    warehouse = Warehouse(spark, output)
    rebuild(spark, source, warehouse, store_staging=True)
    register_catalog(spark, warehouse, database)
    for folder in remove_unreferenced_folders(warehouse) if clean_up else ():
        log.warning("replaced, and safe to delete: %s", folder)
    return union_all(
        _profile_published_view(spark, database, name, layer)
        for layer, names in CONTROL_TOTALS.items()
        for name in names
    )


def _profile_published_view(
    spark: SparkSession, database: str, name: str, layer: str
) -> DataFrame:
    """Return one row per column of a view, with its catalog metadata and null count."""
    view_df = spark.table(f"{database}.{name}")
    description = spark.catalog.getTable(f"{database}.{name}").description
    null_counts = expr(
        f"array({', '.join(f'count_if({c} IS NULL)' for c in view_df.columns)})"
    )

    def get_field_attribute(getter: Callable[[StructField], str]) -> Column:
        return get(lit(list(map(getter, view_df.schema))), "index")

    return (
        view_df.agg(count("*").alias("row_count"), null_counts.alias("nulls"))
        .select("row_count", posexplode("nulls").alias("index", "null_count"))
        .select(
            lit(name).alias("relation"),
            get_field_attribute(lambda field: field.name).alias("column_name"),
            lit(layer).alias("layer"),
            (col("index") + 1).alias("position"),
            get_field_attribute(lambda field: field.dataType.simpleString()).alias(
                "data_type"
            ),
            lit(description).alias("relation_description"),
            get_field_attribute(lambda field: field.metadata["comment"]).alias(
                "column_description"
            ),
            "row_count",
            "null_count",
        )
    )


def refresh_deduplicated(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the marts and KPI tables from deduplicated items, with one login per account.

    The standard tables count every extraction of an item, and count a renamed account's work
    under each of its logins. These tables use the same columns and formulas without the double
    counting. Writes to ``<output>/deduplicated`` and returns row counts and control totals.
    """
    fields = marts.get_required_fields()

    def materialize_current(entity: Entity) -> DataFrame:
        return materialize(read_current(spark, source, entity, fields[entity]))

    current_dfs = run_concurrently(spark, materialize_current, ENTITIES)
    accounts_df = marts.build_dim_accounts(current_dfs).drop("_extracted_at")
    mart_dfs = marts.build_marts(current_dfs) | {"dim_contributors": accounts_df}
    return _compute_control_totals(
        _publish(Warehouse(spark, output).section("deduplicated"), mart_dfs)
    )


def extract_and_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    default_max_pages: int = DEFAULT_MAX_PAGES,
    strict: bool = False,
) -> DataFrame:
    """Load landed responses, rebuild the warehouse, validate it and return ``contributor_work``.

    Failed data quality rules are stored in ``quality_report`` and logged, but do not fail the job.
    """
    warehouse = Warehouse(spark, output)
    load_responses(spark, source, warehouse, default_max_pages)
    relations = rebuild(spark, warehouse.location, warehouse, strict)
    report_df = warehouse.publish("quality_report", rules.evaluate_rules(relations))
    if failed_rules := rules.format_failed_rules(report_df):
        log.warning(
            "%d data rule(s) failed: %s", len(failed_rules), "; ".join(failed_rules)
        )
    return relations["contributor_work"]


def open_warehouse(
    spark: SparkSession, location: str, source: str | None = None
) -> None:
    """Register the ten relations of an existing warehouse as views, without copying data.

    ``source`` is the location of the staging views' raw tables, and defaults to ``location``.
    """
    warehouse = Warehouse(spark, location)
    stored_dfs = {
        name: warehouse.table(name).read() for name in (*MART_TABLES, *KPI_BUILDERS)
    }
    register_views(_build_staging_views(spark, source or location) | stored_dfs)


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a read-only user query. Wrapping it in parentheses makes Spark reject DDL and DML."""
    return spark.sql(f"(\n{query.strip().rstrip(';')}\n)")


def adhoc_row_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Open the warehouse for SQL, building it first if needed, and return each mart's row count."""
    warehouse = Warehouse(spark, output)
    if all(warehouse.table(name).version for name in (*MART_TABLES, *KPI_BUILDERS)):
        open_warehouse(spark, warehouse.location, source)
    else:
        rebuild(spark, source, warehouse)
    count_queries = (
        f"SELECT '{t}' AS relation, count(*) AS row_count FROM {t}" for t in MART_TABLES
    )
    return run_sql(spark, " UNION ALL ".join(count_queries))
