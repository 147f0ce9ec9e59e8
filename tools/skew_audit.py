"""Detect shuffle skew by finding stages in which one task reads a large share of the rows.

    python -m tools.skew_audit SOURCE [JOB ...]

Intended for skewed tables generated by ``tools.enlarge``. Automatic broadcast joins and partition
coalescing are disabled and the size thresholds are scaled down, so that Spark plans as it would for
arbitrarily large tables. Metrics come from Spark's event log. Use at least nine copies, because a
hot key can only be split at input file boundaries.
"""

import json
import sys
import tempfile
import time
from collections import defaultdict
from pathlib import Path

from forgelens.jobs import JOBS
from forgelens.models import current
from forgelens.session import build_session

LARGE_SCALE_SETTINGS = {
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}
NOTABLE_ROWS, NOTABLE_SHARE = 5_000, 0.15


def control(spark, source: str):
    """Build a positive control: a window partitioned by repository that the audit must flag."""
    commits_df = spark.read.parquet(f"{source}/raw_data_commits.parquet")
    return commits_df.selectExpr(
        "rank() OVER (PARTITION BY repo ORDER BY _extracted_at)"
    )


def rows_read_per_task(event_log_path: Path) -> dict[str, dict[int, list[int]]]:
    query_by_stage = {}
    shuffle_reads = defaultdict(lambda: defaultdict(list))
    for line in event_log_path.open():
        if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
            event = json.loads(line)
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "audit.query"
            )
        elif line.startswith('{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            if metrics := event.get("Task Metrics"):
                stage_id = event["Stage ID"]
                read_metrics = metrics["Shuffle Read Metrics"]
                shuffle_reads[query_by_stage[stage_id]][stage_id].append(
                    read_metrics["Total Records Read"]
                )
    return shuffle_reads


def main() -> None:
    source = sys.argv[1]
    job_names = ["control", *(sys.argv[2:] or JOBS)]
    jobs = JOBS | {"control": control}
    current.SINGLE_PASS_BYTES = 0
    event_log_dir = tempfile.mkdtemp(prefix="run-")
    elapsed_seconds = {}
    spark = build_session(
        "local[8]", LARGE_SCALE_SETTINGS | {"spark.eventLog.dir": event_log_dir}
    )
    spark.sparkContext.setLogLevel("ERROR")
    for name in job_names:
        spark.sparkContext.setLocalProperty("audit.query", name)
        start_time = time.perf_counter()
        jobs[name](spark, source).write.format("noop").mode("append").save()
        elapsed_seconds[name] = time.perf_counter() - start_time
    spark.stop()
    shuffle_reads = rows_read_per_task(next(Path(event_log_dir).glob("local*")))
    for name in job_names:
        skewed_stages = [
            f"{max(row_counts)}/{sum(row_counts)} in {len(row_counts)} tasks"
            for row_counts in shuffle_reads[name].values()
            if max(row_counts) > max(NOTABLE_ROWS, NOTABLE_SHARE * sum(row_counts))
        ]
        print(
            f"{name} {elapsed_seconds[name]:.0f}s",
            "; ".join(skewed_stages[:4]) or "even",
        )


if __name__ == "__main__":
    main()
