from datetime import date

from forgelens.plans.maintenance import (
    compact_raw_tables,
    partitioned_facts,
    read_month,
)
from forgelens.quality.audits import merge_commit_reconciliation
from forgelens.quality.payloads import payload_quarantine
from forgelens.sources.entities import COMMITS, ENTITIES
from forgelens.sources.inputs import RAW_COLUMNS, read_raw
from forgelens.sources.tables import Warehouse
from tests.builders import commit, raw, write_source
from tests.comparing import assert_matches_definition, assert_rows_equal
from tests.stopping import snapshot_file_stats

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)


def test_month_partition_is_read_and_rebuilt_independently(spark, tmp_path, output):
    def make_commits(**dates_by_sha):
        return [raw(commit(sha, None, day)) for sha, day in dates_by_sha.items()]

    first_load = make_commits(a="2024-11-30", b="2024-12-01", c=None)
    source = write_source(tmp_path / "source", commits=first_load)
    partitioned_facts(spark, source, output)
    november_files = read_month(
        Warehouse(spark, output), COMMITS, NOVEMBER
    ).inputFiles()
    assert len(november_files) == 1

    write_source(
        source,
        commits=make_commits(d="2024-11-02", e="2024-12-31 23:59", f="2025-01-01"),
    )
    partitioned_facts(spark, source, output, DECEMBER, month_only=True)
    assert read_month(Warehouse(spark, output), COMMITS, DECEMBER).count() == 2
    assert (
        read_month(Warehouse(spark, output), COMMITS, NOVEMBER).inputFiles()
        == november_files
    )

    monthly_counts = partitioned_facts(spark, source, output).select(
        "date_month", "row_count"
    )
    assert_rows_equal(
        monthly_counts, [(NOVEMBER, 2), (DECEMBER, 2), (date(2025, 1, 1), 1), (None, 1)]
    )


def test_compaction_keeps_latest_versions_and_is_idempotent(spark, messy, output):
    stats_before = snapshot_file_stats(messy)
    compact_raw_tables(spark, messy, output)
    compacted_path = f"{output}/compacted"
    assert (
        compact_raw_tables(spark, compacted_path)
        .where("rows_before != rows_after")
        .isEmpty()
    )
    reconciled = merge_commit_reconciliation(spark, compacted_path)
    assert_matches_definition(reconciled, "merge_commit_reconciliation", messy)
    assert snapshot_file_stats(messy) == stats_before


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, messy, output):
    quarantine = payload_quarantine(spark, messy, output)
    for entity in ENTITIES:
        rejected = quarantine.where(quarantine.table_name == entity.raw_table).select(
            *RAW_COLUMNS
        )
        accepted = read_raw(spark, f"{output}/accepted", entity)
        assert_rows_equal(
            accepted.union(rejected), read_raw(spark, messy, entity).collect()
        )
