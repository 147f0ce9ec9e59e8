"""Streaming jobs that process incoming API responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnotnull,
    lit,
    sha2,
    unhex,
    window,
)

from forgelens.functions.dates import epoch_hour
from forgelens.functions.measures import indicator
from forgelens.models import listings
from forgelens.models.listings import (
    HTTP_BAD_GATEWAY,
    DETAIL_KEY,
    LISTINGS_WITH_DETAILS,
    HTTP_OK,
)
from forgelens.operators.merging import (
    insert_new,
    read_totals,
    update_totals,
    read_pending_changes,
)
from forgelens.operators.relational import lookup_join, union_all
from forgelens.sources.inputs import DETAILS, PAGES, stream_input
from forgelens.sources.scratch import Scratch
from forgelens.sources.tables import (
    ProgressMarker,
    Warehouse,
    partition_by_day,
    partition_by_month,
)
from forgelens.streaming.runner import TriggerConfig, run_stream

_LISTED_ITEM_COLUMNS = ("run_id", "entity", "page", "position", "item_key")
_MAX_FETCH_DELAY = timedelta(hours=1)
_FAILURE_COLUMNS = ("timeouts", "bad_gateways", "other_failures")


def _with_digest(responses_df: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` column to use instead of the body in comparisons and shuffles."""
    return responses_df.withColumn("digest", unhex(sha2("body", 256)))


def _match_timely_fetches(responses_df: DataFrame) -> DataFrame:
    """Match each listed item to one fetch per distinct body in the hour after its page was fetched.

    ``responses_df`` contains both listed items (non-null ``page``) and details (non-null
    ``digest``). The one-hour window spans the end of one hourly bucket and the start of the next,
    so if it contains any fetch of a body, it also contains a bucket's first or last fetch of it.
    Keeping only those two per bucket limits join fan-out to four matches per listed item and body,
    however often the body is polled.
    """
    hour = epoch_hour("fetched_at")
    listed_at = col("listed_at")
    listed_df = (
        responses_df.where(isnotnull("page"))
        .withColumn("hour", explode(array(hour, hour + 1)))
        .select(*_LISTED_ITEM_COLUMNS, "hour", col("fetched_at").alias("listed_at"))
    )
    fetches_df = (
        responses_df.where(isnotnull("digest"))
        .groupBy(*DETAIL_KEY, hour.alias("hour"), "digest")
        .agg(array(F.min("fetched_at"), F.max("fetched_at")).alias("ends"))
        .withColumn("fetched_at", explode(array_distinct("ends")))
    )
    return (
        lookup_join(listed_df, fetches_df, [*DETAIL_KEY, "hour"], "inner")
        .where(col("fetched_at").between(listed_at, listed_at + lit(_MAX_FETCH_DELAY)))
        .groupBy(*_LISTED_ITEM_COLUMNS, "listed_at", "digest")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )


def stream_ingest_details(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join listed pull requests and commits to their details, regardless of arrival order.

    Both sides are buffered in a table partitioned by day. Each batch reads only the partitions
    within an hour of its responses and rejoins only the items with new responses. Matching uses
    digests, and the bodies are joined back to the matched rows afterwards.
    """
    warehouse = Warehouse(spark, output)
    responses_table = warehouse.table("live_responses", partition_by_day("fetched_at"))
    documents_table = warehouse.table("live_documents", partition_by_day("listed_at"))
    fetch_key = [*DETAIL_KEY, "digest", "fetched_at"]
    time_bounds = array(
        *(
            col("fetched_at") + lit(offset)
            for offset in (-_MAX_FETCH_DELAY, _MAX_FETCH_DELAY)
        )
    )

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        insert_new(responses_table, batch_df, mark, payload="contents")
        new_responses_df, _, next_mark = read_pending_changes(
            responses_table, documents_table
        )
        partitions = responses_table.partitions_of(
            new_responses_df.select(explode(time_bounds).alias("fetched_at"))
        )
        with Scratch(spark) as scratch:
            keys_df = scratch.save(new_responses_df.select(*DETAIL_KEY).distinct())
            affected_df = lookup_join(
                responses_table.read(partitions), keys_df, DETAIL_KEY, "left_semi"
            )
            bodies_df = affected_df.where(isnotnull("digest")).select(
                *fetch_key, "contents"
            )
            matched_df = lookup_join(
                _match_timely_fetches(affected_df), bodies_df, fetch_key, "inner"
            ).drop("fetched_at")
            insert_new(documents_table, matched_df, next_mark, payload="contents")

    pages_df = stream_input(spark, source, PAGES, pace.files_per_batch)
    details_df = stream_input(spark, source, DETAILS, pace.files_per_batch)
    listed_df = (
        listings.explode_page_items(
            pages_df.where(col("entity").isin(*LISTINGS_WITH_DETAILS))
        )
        .where(isnotnull("item_key"))
        .drop("item")
    )
    valid_details_df = _with_digest(listings.filter_usable_details(details_df)).drop(
        "status"
    )
    stream_df = union_all(
        [listed_df, valid_details_df.withColumnRenamed("body", "contents")]
    )
    run_stream(stream_df, warehouse, "stream_ingest_details", process_batch, pace)
    return documents_table.read().select(*_LISTED_ITEM_COLUMNS, "contents")


def _health_contribution(requests: DataFrame) -> DataFrame:
    status = col("status")
    return requests.withColumn(
        "window", window("fetched_at", "1 hour", "15 minutes")
    ).select(
        col("window.start").alias("window_start"),
        "request_kind",
        "entity",
        lit(1).alias("requests"),
        indicator(status.isNull()).alias("timeouts"),
        indicator(status == HTTP_BAD_GATEWAY).alias("bad_gateways"),
        indicator(~status.isin(HTTP_OK, HTTP_BAD_GATEWAY)).alias("other_failures"),
    )


def stream_request_failures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count requests, timeouts and failures per entity in one-hour windows sliding every 15 minutes.

    Duplicate responses count as one request. Deduplication uses the body's digest, so bodies are
    neither shuffled nor stored.
    """
    warehouse = Warehouse(spark, output)
    requests_table = warehouse.table("live_requests", partition_by_month("fetched_at"))
    failures_table = warehouse.table(
        "live_request_failures", partition_by_month("window_start")
    )

    def process_batch(batch_df: DataFrame, mark: ProgressMarker) -> None:
        insert_new(requests_table, batch_df, mark)
        group_keys = ["window_start", "request_kind", "entity"]
        update_totals(failures_table, requests_table, _health_contribution, group_keys)

    stream_df = union_all(
        _with_digest(stream_input(spark, source, table_name, pace.files_per_batch))
        .withColumn("request_kind", lit(request_kind))
        .drop("body")
        for request_kind, table_name in (("page", PAGES), ("detail", DETAILS))
    )
    run_stream(stream_df, warehouse, "stream_request_failures", process_batch, pace)
    failure_count = sum(col(name) for name in _FAILURE_COLUMNS)
    return read_totals(failures_table).withColumn(
        "failure_rate", failure_count / col("requests")
    )
