from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from forgelens.operators import merging
from forgelens.operators.relational import keep_greatest
from forgelens.sources import tables
from forgelens.sources.folders import Folder
from forgelens.sources.scratch import Scratch, materialize, get_scratch_root
from forgelens.sources.tables import ProgressMarker, Table, partition_by_id_block
from tests.comparing import assert_rows_equal
from tests.stopping import snapshot_file_stats

ID_BLOCK_PARTITIONING = partition_by_id_block("id", block_size=10)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, output):
    table = Table(spark, output)
    table.replace(spark.range(3))
    failing_df = spark.range(100).where(assert_true(col("id") < 99, "lost").isNull())
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, mark=ProgressMarker("load"))
    reopened_table = Table(spark, output)
    assert ids(reopened_table.read()) == [0, 1, 2]
    assert not reopened_table.includes(ProgressMarker("load"))


def test_progress_markers_are_tracked_per_writer(spark, output):
    Table(spark, output).append(spark.range(1), ProgressMarker("a", 4))
    Table(spark, output).append(spark.range(1), ProgressMarker("b"))
    table = Table(spark, output)
    markers = [
        ProgressMarker("a", 3),
        ProgressMarker("a", 4),
        ProgressMarker("a", 5),
        ProgressMarker("b"),
        ProgressMarker("c"),
        None,
    ]
    assert list(map(table.includes, markers)) == [True, True, False, True, False, False]
    assert ids(table.read()) == [0, 0]


def test_empty_append_records_progress_marker_without_adding_folder(spark, output):
    table = Table(spark, output)
    table.append(spark.range(0))
    assert ids(table.read()) == []
    table.append(spark.range(2))
    table.append(spark.range(0), ProgressMarker("load", 1))
    assert table.includes(ProgressMarker("load", 1)) and ids(table.read()) == [0, 1]
    assert len(table.locations()) == len(list(Path(output, "data").iterdir())) == 1


def test_partition_overwrite_can_empty_a_partition_and_preserves_others(spark, output):
    table = Table(spark, output, ID_BLOCK_PARTITIONING)
    table.replace(spark.range(0, 30, 5))
    untouched_files = table.read({"2"}).inputFiles()
    table.replace(spark.range(1, 2), {"0", "1"})
    assert ids(table.read()) == [1, 20, 25]
    assert table.read({"2"}).inputFiles() == untouched_files
    table.append(spark.range(7, 9))
    assert ids(table.appended_since(1)) == [7, 8]
    with pytest.raises(ValueError, match="outside"):
        table.replace(spark.range(15), {"0"})


def test_new_reader_resolves_latest_version(spark, tmp_path, output):
    table = Table(spark, output)
    table.replace(spark.range(1))
    for version in range(2, 19):
        table.link(str(tmp_path / f"history-{version}"))
        assert Table(spark, output).version == version


def test_table_is_readable_after_move(spark, tmp_path):
    Table(spark, str(tmp_path / "here"), ID_BLOCK_PARTITIONING).replace(spark.range(12))
    (tmp_path / "here").rename(tmp_path / "over there")
    assert Table(spark, str(tmp_path / "over there")).read().count() == 12


def test_version_file_cannot_be_overwritten(spark, output):
    folder = Folder(spark, output)
    folder.create_text("version", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("version", "second")
    assert folder.read_text("version") == "first"


def test_writer_deletes_only_its_own_superseded_folders(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "GRACE_VERSIONS", 1)
    Table(spark, output).replace(spark.range(1))
    previous_run_stats = snapshot_file_stats(output)
    table = Table(spark, output)
    for row_count in range(2, 7):
        table.replace(spark.range(row_count))
    assert len(list(Path(output, "data").iterdir())) == 3
    assert previous_run_stats.items() <= snapshot_file_stats(output).items()
    assert table.read().count() == 6


def test_repeated_inserts_add_only_new_rows_and_are_compacted(
    spark, output, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_APPENDS", 2)
    table = Table(spark, output, ID_BLOCK_PARTITIONING)
    for end in range(1, 5):
        batch_df = spark.range(end).withColumn("note", lit(None).cast("string"))
        merging.insert_new(table, batch_df.union(batch_df))
    assert ids(table.read()) == [0, 1, 2, 3]
    assert table.folder_counts() == {"0": 2}


def test_merge_writes_only_changed_rows_and_is_compacted(spark, output, monkeypatch):
    def merge_batch(start, end, value):
        batch_df = spark.range(start, end).withColumn("value", lit(value))
        deduplicate = partial(keep_greatest, keys=["id"], order=["value"])
        merging.merge_into(table, batch_df, ["id"], deduplicate)
        return table.appended_since(table.version - 1).count()

    table = Table(spark, output, partition_by_id_block("id"))
    assert merge_batch(0, 10_000, 1) == 10_000
    # Five inserts and five updates (two rows written per update), then a batch with no changes.
    assert merge_batch(9_995, 10_005, 2) == 5 + 2 * 5
    assert merge_batch(9_990, 10_000, 1) == 0
    assert table.read().count() == 10_015

    monkeypatch.setattr(merging, "MAX_APPENDS", 1)
    assert merge_batch(9_999, 10_000, 3) == 2
    assert table.read().count() == 10_005 + 2
    assert_rows_equal(
        merging.read_merged(table).groupBy("value").count(),
        [(1, 9_995), (2, 9), (3, 1)],
    )


def test_retractions_set_totals_to_null_and_remove_empty_groups(spark, tmp_path):
    items_table = Table(spark, str(tmp_path / "items"))
    totals_table = Table(spark, str(tmp_path / "totals"))
    for rows, expected in [
        ([("a", 1, 5), ("a", 1, None), ("b", 1, 0)], [("a", 2, 5), ("b", 1, 0)]),
        ([("a", 1, None), ("c", 1, 0)], [("a", 1, None), ("c", 1, 0)]),
        ([("a", 1, 2), ("a", 1, -2)], [("a", 2, 0)]),
        ([], []),
    ]:
        batch = [(n, *row, True) for n, row in enumerate(rows)]
        batch += [(n, None, None, None, False) for n in range(len(rows), 3)]
        schema = "id int, team string, items int, lines int, stays boolean"
        updates_df = spark.createDataFrame(batch, schema)
        merging.merge_into(
            items_table, updates_df, ["id"], lambda df: df.where("stays").drop("stays")
        )
        merging.update_totals(
            totals_table, items_table, lambda df: df["team", "items", "lines"], ["team"]
        )
        assert_rows_equal(merging.read_totals(totals_table), expected)


def test_scratch_uses_session_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with Scratch(session) as scratch:
        assert ids(scratch.advance(scratch.advance(session.range(2)))) == [0, 1]
        assert len(list(tmp_path.glob("*/*"))) == 1
    assert not snapshot_file_stats(tmp_path)
    assert str(tmp_path) in materialize(session.range(2)).inputFiles()[0]


def test_scratch_root_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
