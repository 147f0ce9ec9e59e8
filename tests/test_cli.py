import re
import subprocess
import sys
from pathlib import Path

import pytest

from forgelens import session
from forgelens.cli import main
from forgelens.jobs import JOBS
from tests.builders import account, pull_request, raw, write_source
from tests.stopping import snapshot_file_stats


@pytest.fixture
def clean(tmp_path):
    return write_source(
        tmp_path / "source", pulls=[raw(pull_request(1, account(1, "ana")))]
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in JOBS)


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_exit_code_reflects_quality_check_results(spark, clean, messy, capsys):
    assert main(["quality_report", clean], spark) == 0
    assert main(["quality_report", messy], spark) == 1
    assert "failed: stg_issues.issue_state accepted_values" in capsys.readouterr().err


def test_missing_source_error_includes_path(spark, output, capsys):
    assert main(["stg_issues", output], spark) == 2
    assert f"no such folder: {output}" in capsys.readouterr().err


def test_passes_options_to_job_and_saves_result(spark, clean, output):
    assert (
        main(
            ["open_pr_idle_time", clean, "--as-of", "2024-01-03", "--save", output],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output).first().idle_hours == 48


def test_streaming_job_accepts_files_per_batch_option(spark, clean, capsys):
    assert main(["stream_wip_tracking", clean, "--files-per-batch", "1"], spark) == 0
    assert "In Last Day" in capsys.readouterr().out


def test_warehouse_is_queryable_from_another_process(spark, clean, output):
    assert main(["extract_and_refresh", clean, "--output", output], spark) == 0
    query = """SELECT upper(author_login)
        FROM wip_tracking JOIN stg_pull_requests USING (author_login)"""
    command = [
        sys.executable,
        "-m",
        "forgelens",
        "sql",
        output,
        query,
        "--master",
        "local[2]",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and "ANA" in result.stdout


def test_lists_unused_folders_without_deleting_them(spark, clean, output, capsys):
    stale_file = JOBS["fact_pull_requests"](spark, clean, output).inputFiles()[0]
    JOBS["fact_pull_requests"](spark, clean, output)
    Path(output, "notes", "data", "kept").mkdir(parents=True)
    stats_before = snapshot_file_stats(output)
    assert main(["unused", output], spark) == 0
    unused_folders = capsys.readouterr().out.split()
    assert [Path(folder).name for folder in unused_folders] == [
        Path(stale_file).parent.name
    ]
    assert snapshot_file_stats(output) == stats_before


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, sample, monkeypatch
):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    new_session = spark.newSession()
    session.tune_shuffle_partitions(new_session, sample)
    assert new_session.conf.get(conf_key, None) is None
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 1)
    session.tune_shuffle_partitions(new_session, sample)
    assert int(new_session.conf.get(conf_key)) == session.MAX_SHUFFLE_PARTITIONS
    new_session.conf.set(conf_key, 12)
    session.tune_shuffle_partitions(new_session, sample)
    assert new_session.conf.get(conf_key) == "12"


def test_warns_when_as_of_date_uses_default(spark, clean, capsys):
    assert main(["source_freshness", clean], spark) == 0
    assert "--as-of was not given; using 2025-01-01" in capsys.readouterr().err
