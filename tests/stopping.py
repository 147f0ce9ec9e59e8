"""Fault injection helpers that simulate a cluster failure during a table write."""

from collections.abc import Callable
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame

from forgelens.sources.folders import Folder

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def run_with_injected_failures(
    job: Callable[[], DataFrame], growing: bool = False
) -> tuple[DataFrame, int]:
    """Retry a job until it succeeds, and return its result and the number of injected failures.

    Each attempt may commit one table write. The next write fails after its data files are written
    but before they are committed. For jobs that repeat their writes on every run, ``growing``
    doubles the number of allowed writes on each attempt.
    """
    original_create_text = Folder.create_text
    for failure_count in range(60):
        writes_left = count(2**failure_count if growing else 1, -1)

        def create_text_or_fail(folder, name, text, writes_left=writes_left):
            if next(writes_left) <= 0:
                raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
            original_create_text(folder, name, text)

        with patch.object(Folder, "create_text", create_text_or_fail):
            try:
                return job(), failure_count
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
    raise AssertionError("the job makes no progress between restarts")


def snapshot_file_stats(folder: str) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under a folder."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}
