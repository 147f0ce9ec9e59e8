"""File-level reports: hotspots, orphaned files and change coupling."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from forgelens.defaults import AS_OF
from forgelens.functions.dates import timestamp_ntz_lit
from forgelens.functions.measures import is_human_authored, is_merge_commit
from forgelens.models.current import get_observation_end_times, read_current
from forgelens.operators.relational import keep_greatest, lookup_join, top_n_per_group
from forgelens.sources.entities import COMMITS
from forgelens.sources.scratch import materialize


def _file_lines_changed(file: Column) -> Column:
    return zeroifnull(file["additions"]).cast("long") + zeroifnull(file["deletions"])


def file_hotspots(spark: SparkSession, source: str, places: int = 10) -> DataFrame:
    """List each repository's most frequently changed files, with line and author counts.

    Merge commits are excluded because they duplicate their branch's changes.
    """

    def make_entry(filename: Column, commits: int, lines: Column) -> Column:
        return struct(
            filename.alias("filename"),
            lit(commits).alias("commits"),
            lines.alias("lines"),
        )

    # A commit may list a file twice. Separate entries for commit and line counts let us count the
    # commit once without shuffling every (commit, file) pair.
    entries = concat(
        transform(
            array_distinct("files.filename"), lambda name: make_entry(name, 1, lit(0))
        ),
        transform(
            "files",
            lambda file: make_entry(file["filename"], 0, _file_lines_changed(file)),
        ),
    )
    file_stats = (
        read_current(spark, source, COMMITS, ["author_id", "parent_count", "files"])
        .where(~is_merge_commit())
        .select("repo", "author_id", inline(entries))
        .where(isnotnull("filename"))
        .groupBy("repo", "filename")
        .agg(
            F.sum("commits").alias("commits"),
            F.sum("lines").alias("lines_changed"),
            count_distinct("author_id").alias("authors"),
        )
    )
    order_by = [desc("commits"), desc("lines_changed"), "filename"]
    return top_n_per_group(file_stats, ["repo"], order_by, places).select(
        "repo", "place", "filename", "commits", "lines_changed", "authors"
    )


def orphaned_files(
    spark: SparkSession,
    source: str,
    as_of: datetime = AS_OF,
    absence: timedelta = timedelta(days=180),
) -> DataFrame:
    """List the files whose main author has stopped committing to the repository.

    The main author made more than half of the file's human-authored commits. Merge commits count
    as activity but not as authorship. To count only observed inactivity, ``absence`` is measured
    back from the earlier of ``as_of`` and the repository's last load.
    """
    fields = ["author_id", "author_type", "commit_author_date", "parent_count", "files"]
    changed_files = when(~is_merge_commit(), array_distinct("files.filename"))
    authorship = materialize(
        read_current(spark, source, COMMITS, fields)
        .where(
            is_human_authored()
            & (col("commit_author_date") <= timestamp_ntz_lit(as_of))
        )
        .withColumn("filename", explode_outer(changed_files))
        .groupBy("repo", "filename", "author_id")
        .agg(
            count("*").alias("own_commits"),
            F.max("commit_author_date").alias("last_commit_at"),
        )
    )
    authors = authorship.groupBy("repo", "author_id").agg(
        F.max("last_commit_at").alias("author_last_seen_at")
    )
    inactive_authors = lookup_join(
        authors, get_observation_end_times(spark, source, as_of), ["repo"]
    ).where(col("author_last_seen_at") < col("observed_until") - lit(absence))
    main_authors = keep_greatest(
        authorship.where(isnotnull("filename")),
        ["repo", "filename"],
        ["own_commits", "author_id"],
        commits=F.sum("own_commits"),
        last_commit_at=F.max("last_commit_at"),
    ).where(2 * col("own_commits") > col("commits"))
    return lookup_join(
        main_authors, inactive_authors, ["repo", "author_id"], "inner"
    ).select(
        "repo",
        "filename",
        "commits",
        "last_commit_at",
        "author_id",
        (col("own_commits") / col("commits")).alias("author_share"),
        "author_last_seen_at",
    )


def file_change_coupling(
    spark: SparkSession, source: str, min_shared: int = 3, min_coupling: float = 0.5
) -> DataFrame:
    """Find the pairs of files in a repository that usually change in the same commit.

    ``coupling`` is the fraction of the less frequently changed file's commits that also change the
    other file. Merge commits are excluded.
    """
    filenames = array_compact(array_distinct("files.filename"))
    file_changes = materialize(
        read_current(spark, source, COMMITS, ["parent_count", "files"])
        .where(~is_merge_commit())
        .select(
            "repo", "commit_sha", size("files").alias("width"), filenames.alias("names")
        )
        .select("repo", "commit_sha", "width", explode("names").alias("file"))
    )
    frequent_files = (
        file_changes.groupBy("repo", "file").count().where(col("count") >= min_shared)
    )
    file_changes = materialize(
        lookup_join(file_changes, frequent_files, ["repo", "file"], "inner").select(
            "repo",
            "commit_sha",
            "width",
            struct("count", col("file").alias("name")).alias("file"),
        )
    )
    is_sorted = col("file.name") < col("other.name")
    a, b = (
        when(cond, col("file")).otherwise(col("other"))
        for cond in (is_sorted, ~is_sorted)
    )
    return _find_coupled_files(file_changes, min_shared, min_coupling).select(
        "repo",
        a["name"].alias("file_a"),
        b["name"].alias("file_b"),
        a["count"].alias("commits_a"),
        b["count"].alias("commits_b"),
        "shared_commits",
        (col("shared_commits") / col("file.count")).alias("coupling"),
    )


def _find_coupled_files(
    file_changes: DataFrame, min_shared: int, min_coupling: float
) -> DataFrame:
    """Pair each ``file`` with every more frequently changed ``other`` that meets both thresholds.

    A qualifying pair must co-occur outside the file's ``min_shared - 1`` largest commits by file
    count. Those commits are skipped during candidate generation and only used to verify candidates,
    so a bulk import or repository-wide reformat has linear rather than quadratic cost.
    """
    largest_first = [desc("width"), "commit_sha"]
    largest_commits = top_n_per_group(
        file_changes, ["repo", "file"], largest_first, min_shared - 1
    )
    largest_commits = materialize(largest_commits.select("repo", "file", "commit_sha"))
    other_files = file_changes.select(
        "commit_sha", col("file").alias("other"), lit(1).alias("meeting")
    )

    def meets_thresholds(shared_count: Column) -> Column:
        return (shared_count >= min_shared) & (
            shared_count / col("file.count") >= min_coupling
        )

    candidates = (
        lookup_join(
            file_changes.join(largest_commits, ["commit_sha", "file"], "left_anti"),
            other_files,
            ["commit_sha"],
        )
        .where(col("file") < col("other"))
        .groupBy("repo", "file", "other")
        .agg(count("*").alias("met"))
        .where(meets_thresholds(col("met") + min_shared - 1))
    )
    return (
        lookup_join(
            lookup_join(candidates, largest_commits, ["repo", "file"]),
            other_files,
            ["commit_sha", "other"],
        )
        .groupBy("repo", "file", "other", "met")
        .agg((col("met") + count("meeting")).alias("shared_commits"))
        .where(meets_thresholds(col("shared_commits")))
    )
