"""Tests that published tables are queryable by name without forgelens and old versions are cleaned up."""

import subprocess
import sys
from pathlib import Path

from forgelens.plans.catalog import read_catalog, find_unreferenced_folders
from forgelens.plans.refresh import publish_warehouse, refresh_tables
from forgelens.plans.relations import fact_commits
from forgelens.sources.tables import Warehouse
from tests.builders import account, pull_request, raw, write_source
from tests.comparing import assert_rows_equal

STANDALONE_READER_SCRIPT = """
import sys
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
scripts = spark.read.text(sys.argv[1] + "/catalog", wholetext=True, pathGlobFilter="*.sql")
for statement in scripts.selectExpr("max_by(value, _metadata.file_name)").first()[0].splitlines():
    spark.sql(statement)
print(*(spark.table(name).count() for name in ("fact_pull_requests", "stg_pull_requests")))
print(spark.sql("DESCRIBE fact_pull_requests").first().comment)
"""


def test_standalone_session_reads_latest_refresh(spark, tmp_path, output):
    source = write_source(tmp_path / "source", pulls=[raw(pull_request(1, account(1)))])
    publish_warehouse(spark, source, output)
    refresh_tables(spark, write_source(source, pulls=[raw(pull_request(2))]), output)
    command = [sys.executable, "-c", STANDALONE_READER_SCRIPT, output]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert "2 2\nIdentifies the pull request" in result.stdout, result.stderr


def test_cleanup_keeps_one_version_per_table_and_unmanaged_folders(
    spark, tmp_path, output, caplog
):
    source = write_source(tmp_path / "source", pulls=[raw(pull_request(1, account(1)))])
    initial_rows = publish_warehouse(spark, source, output).collect()
    refresh_tables(spark, source, output)
    unmanaged_dir = Path(output, "fact_commits", "data", "from-an-earlier-run")
    unmanaged_dir.mkdir()
    assert_rows_equal(
        publish_warehouse(spark, source, output, clean_up=True), initial_rows
    )
    assert unmanaged_dir.exists() and str(unmanaged_dir) in caplog.text
    assert len(list(Path(output).glob("*/data/*"))) == 10 + 1

    # Rebuilding a table without republishing leaves its published version referenced by the catalog.
    warehouse = Warehouse(spark, output)
    catalog_sql = read_catalog(warehouse)
    fact_commits(spark, source, output)
    assert (read_catalog(warehouse), find_unreferenced_folders(warehouse)) == (
        catalog_sql,
        [f"file:{unmanaged_dir}"],
    )
