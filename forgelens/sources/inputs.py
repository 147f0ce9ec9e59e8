"""Readers for the seven input tables at ``<source>/<table>.parquet``, with explicit schemas.

Each table can be a single Parquet file or a folder of Parquet files.
"""

from pyspark.sql import DataFrame, SparkSession

from forgelens.sources.entities import ENTITIES, Entity
from forgelens.sources.folders import Folder
from forgelens.sources.tables import Warehouse

RAW_COLUMNS = ("repo", "contents", "_extracted_at")
RAW_SCHEMA = "repo string, contents string, _extracted_at timestamp_ntz"

RUNS = "extraction_runs"
PAGES = "api_pages"
DETAILS = "api_details"
REVIEWS = "pull_request_reviews"

_RESPONSE_SCHEMA = "status int, body string, fetched_at timestamp_ntz"
SCHEMAS = {
    **{entity.raw_table: RAW_SCHEMA for entity in ENTITIES},
    RUNS: "run_id bigint, repo string, started_at timestamp_ntz, max_pages int",
    PAGES: f"run_id bigint, entity string, page int, {_RESPONSE_SCHEMA}",
    DETAILS: f"run_id bigint, entity string, item_key string, {_RESPONSE_SCHEMA}",
    REVIEWS: """review_id bigint, pr_id bigint, reviewer_id bigint, reviewer_login string,
        reviewer_type string, state string, submitted_at timestamp_ntz""",
}


def get_input_name(table_name: str) -> str:
    """Return the name of a table's file or folder within the source folder."""
    return f"{table_name}.parquet"


def read_input(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{source}/{get_input_name(table_name)}"
    )


def read_raw(spark: SparkSession, source: str, entity: Entity) -> DataFrame:
    """Read an entity's raw table from either a loaded warehouse or a folder of input tables."""
    warehouse_table = Warehouse(spark, source).table(entity.raw_table)
    if warehouse_table.version:
        return warehouse_table.read().select(*RAW_COLUMNS)
    return read_input(spark, source, entity.raw_table)


def has_raw(spark: SparkSession, source: str, entity: Entity) -> bool:
    """Return whether the source contains the entity's raw table for ``read_raw`` to read."""
    in_warehouse = Warehouse(spark, source).table(entity.raw_table).version > 0
    return in_warehouse or Folder(spark, source).has(get_input_name(entity.raw_table))


def stream_input(
    spark: SparkSession,
    source: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob pattern so the path can be either a single file or a folder.
    return reader.parquet(f"{source}/{{{get_input_name(table_name)}}}")
