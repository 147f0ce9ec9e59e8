"""Run a streaming query that writes to warehouse tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forgelens.sources.folders import Folder
from forgelens.sources.tables import ProgressMarker, Warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a file stream.

    Without ``poll_interval``, the query processes the available files and stops, which suits a
    scheduled job. With an interval such as ``"1 minute"``, it runs until stopped.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, ProgressMarker], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call ``apply_batch`` on each micro-batch and block until the query terminates.

    On restart, Spark replays the unfinished batch with the same progress marker, and tables that
    already committed that marker skip it. The checkpoint is stored in the warehouse because its
    batch IDs are only meaningful for those tables. If it were lost, new batches would reuse old
    IDs and be skipped, so a missing checkpoint raises ``FileNotFoundError`` in that case.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.location}/checkpoints/{name}")
    if not checkpoint.has("offsets") and any(
        t.includes(ProgressMarker(name)) for t in warehouse.tables()
    ):
        raise FileNotFoundError(
            f"the checkpoint {checkpoint.uri} is gone; use a new output"
        )
    interval = trigger_config.poll_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch(
                batch_df, ProgressMarker(name, batch_id)
            )
        )
        .option("checkpointLocation", checkpoint.uri)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
