"""Load landed API responses into the append-only raw tables.

Each appended row records the run, page and position it was listed at. Loads are idempotent: rows
whose run, page and position are already in the table are skipped, so a load can be restarted, or
rerun after more responses have landed, without creating duplicates. An item listed again by a
later run does get a new row.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from forgelens.functions.dates import timestamp_ntz_lit
from forgelens.models import listings
from forgelens.models.listings import DEFAULT_MAX_PAGES, LISTING_ORDER_COLUMNS
from forgelens.operators.relational import lookup_join, union_all
from forgelens.session import run_concurrently
from forgelens.sources.documents import parse_documents
from forgelens.sources.entities import COMMITS, ENTITIES, ISSUES, PULL_REQUESTS, Entity
from forgelens.sources.folders import Folder
from forgelens.sources.inputs import DETAILS, PAGES, RUNS, get_input_name, read_input
from forgelens.sources.scratch import Scratch
from forgelens.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)


def _read_runs_and_pages(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, source, RUNS), read_input(spark, source, PAGES)


def flatten_pages(
    spark: SparkSession, source: str, default_max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Explode listing pages into one row per item, up to each listing's page cap or last page."""
    items = listings.listed_items(
        *_read_runs_and_pages(spark, source), default_max_pages
    )
    return items.select("run_id", "entity", "page", "position", "item_key", "item")


def ingest_summary(
    spark: SparkSession, source: str, default_max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Count the items that each run listed, extracted and skipped, per entity."""
    return listings.summarize_extraction(
        read_input(spark, source, RUNS),
        listings.listed_keys(*_read_runs_and_pages(spark, source), default_max_pages),
        listings.filter_usable_details(read_input(spark, source, DETAILS)),
    )


def listing_outcomes(
    spark: SparkSession, source: str, default_max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Report whether pagination completed and which pages failed, per run and entity.

    ``outcome`` is ``exhausted`` after an empty page, ``service_limit`` if the API's pagination
    limit was reached, ``page_cap`` if the run's own cap truncated the listing, ``stopped`` if the
    run ended before any of these, and ``refused`` for a cap below 1. Raising the cap only helps
    with ``page_cap``.
    """
    return listings.summarize_listing_outcomes(
        *_read_runs_and_pages(spark, source), default_max_pages
    )


def refetch_backlog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the listed pull requests and commits with no detail document, for the next run."""
    backlog = listings.find_unfetched_items(
        read_input(spark, source, RUNS),
        listings.listed_keys(*_read_runs_and_pages(spark, source)),
        read_input(spark, source, DETAILS),
    )
    return Warehouse(spark, output).publish("refetch_backlog", backlog)


def append_raw(
    table: Table, documents: DataFrame, extracted_at: datetime | None = None
) -> None:
    """Append the documents not yet in a raw table, with a UTC load timestamp (default: now)."""
    if table.version:
        existing_keys = (
            table.read().where(isnotnull("run_id")).select(*LISTING_ORDER_COLUMNS)
        )
        documents = documents.join(
            existing_keys, list(LISTING_ORDER_COLUMNS), "left_anti"
        )
    extracted_at = extracted_at or datetime.now(timezone.utc).replace(tzinfo=None)
    table.append(documents.withColumn("_extracted_at", timestamp_ntz_lit(extracted_at)))


def _ingest_entity(
    spark: SparkSession, source: str, output: str | None, entity: Entity
) -> DataFrame:
    """Load one entity and return the stored rows for the source's runs."""
    table = Warehouse(spark, output).table(entity.raw_table)
    runs, pages = _read_runs_and_pages(spark, source)
    explode_pages = listings.listed_items if entity == ISSUES else listings.listed_keys
    items = explode_pages(runs, pages.where(col("entity") == entity.listing))
    append_raw(table, _get_entity_documents(spark, source, items, entity))
    return lookup_join(table.read(), runs, ["run_id"], "left_semi").drop(
        "_extracted_at"
    )


def _get_entity_documents(
    spark: SparkSession, source: str, items: DataFrame, entity: Entity
) -> DataFrame:
    if entity == ISSUES:
        return listings.get_issue_documents(items)
    return listings.get_detail_documents(
        items, read_input(spark, source, DETAILS), entity
    )


def ingest_pull_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append the detail document of each listed pull request to its raw table."""
    return _ingest_entity(spark, source, output, PULL_REQUESTS)


def ingest_commits(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append the detail document of each listed commit, with its line counts, to its raw table."""
    return _ingest_entity(spark, source, output, COMMITS)


def ingest_issues(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append the listed issues that are not pull requests to their raw table."""
    issues = parse_documents(
        _ingest_entity(spark, source, output, ISSUES), ISSUES, ["issue_id"]
    )
    return issues.select(*LISTING_ORDER_COLUMNS, "repo", "issue_id", "contents")


def load_responses(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    default_max_pages: int = DEFAULT_MAX_PAGES,
) -> None:
    """Load all landed responses from a source into the warehouse's three raw tables.

    Existing raw tables in the source are linked into the warehouse's tables, so historical data is
    never copied or modified. The counts per run and entity are written to ``ingest_summary``, and
    their totals are logged.
    """
    (runs, pages), source_folder = _read_runs_and_pages(spark, source), Folder(
        spark, source
    )
    with Scratch(spark) as scratch:
        items = scratch.save(
            listings.listed_items(runs, pages, default_max_pages).drop("item")
        )

        def load_entity(entity: Entity) -> DataFrame:
            table = warehouse.table(entity.raw_table)
            history_name = get_input_name(entity.raw_table)
            append_raw(table, _get_entity_documents(spark, source, items, entity))
            loaded_df = table.read().withColumn("entity", lit(entity.listing))
            if source_folder.has(history_name):
                table.link(f"{source}/{history_name}")
            return loaded_df

        stored_df = union_all(run_concurrently(spark, load_entity, ENTITIES).values())
        summary = warehouse.publish(
            "ingest_summary", listings.summarize_extraction(runs, items, stored_df)
        )
    _log_load_summary(runs, summary)


def _log_load_summary(runs: DataFrame, summary: DataFrame) -> None:
    if rejected_count := listings.get_rejected_runs(runs).count():
        log.warning("refused %d run(s) with a page cap below 1", rejected_count)
    for totals in summary.groupBy("entity").sum("extracted", "skipped").collect():
        log.info("%s: %d extracted, %d skipped", *totals)


def extract_to_raw(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    default_max_pages: int = DEFAULT_MAX_PAGES,
) -> DataFrame:
    """Load every landed run into the three raw tables, and report row counts per repository.

    ``rows_before`` counts the historical rows the warehouse started with, and ``rows_appended``
    counts the rows added by all loads since.
    """
    warehouse = Warehouse(spark, output)
    load_responses(spark, source, warehouse, default_max_pages)
    return union_all(
        parse_documents(warehouse.table(entity.raw_table).read(), entity, [entity.key])
        .groupBy(lit(entity.raw_table).alias("table_name"), "repo")
        .agg(
            count_if(isnull("run_id")).alias("rows_before"),
            count("run_id").alias("rows_appended"),
            count("*").alias("rows_after"),
            count_distinct(entity.key).alias("distinct_items"),
        )
        for entity in ENTITIES
    )
