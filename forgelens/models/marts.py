"""Star schema with a contributor dimension and fact tables for pull requests and commits."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct, when

from forgelens.functions.measures import lines_changed, net_lines
from forgelens.operators.relational import union_all
from forgelens.sources.entities import COMMITS, ISSUES, PULL_REQUESTS, Entity

# Staged fields holding each activity's account ID, login, account type and timestamp.
ACTIVITY_FIELDS = {
    PULL_REQUESTS: ["author_id", "author_login", "author_type", "created_at"],
    ISSUES: ["author_id", "author_login", "author_type", "created_at"],
    COMMITS: [
        "github_author_id",
        "github_author_login",
        "github_author_type",
        "committer_date",
    ],
}

# Columns of the pull request fact table, in order.
_PULL_REQUEST_FACT_COLUMNS = """
    pr_id pr_number pr_title pr_state is_draft author_id created_at updated_at closed_at merged_at
    merge_commit_sha is_merged comment_count review_comment_count commit_count
    additions deletions total_changes net_changes changed_files base_branch repo
""".split()

# Staged fields required to build the commit fact table.
_COMMIT_FACT_FIELDS = """
    commit_sha github_author_id github_committer_id commit_author_date
    additions deletions total_changes
""".split()

_FIRST_ACTIVITY_KINDS = {
    "first_commit_at": "commit",
    "first_issue_at": "issue",
    "first_pr_at": "pr",
}
MILESTONE_COLUMNS = ("first_activity_at", "last_activity_at", *_FIRST_ACTIVITY_KINDS)


def fact_pull_requests(staged: DataFrame) -> DataFrame:
    """Build one fact row per staged pull request, with its total and net line changes."""
    enriched = staged.withColumns(
        {"total_changes": lines_changed(), "net_changes": net_lines()}
    )
    return enriched.select(*_PULL_REQUEST_FACT_COLUMNS)


def fact_commits(staged: DataFrame) -> DataFrame:
    """Build one fact row per staged commit. ``total_changes`` comes from the source document."""
    return staged.select(
        "commit_sha",
        col("github_author_id").alias("author_id"),
        "commit_author_date",
        when(is_local_commit(), "local").otherwise("web-based").alias("commit_type"),
        "additions",
        "deletions",
        "total_changes",
        net_lines().alias("net_changes"),
        "repo",
    )


def is_local_commit() -> Column:
    """Return whether the author and committer are the same account; false if either ID is null."""
    return coalesce(col("github_author_id") == col("github_committer_id"), lit(False))


def build_activity_log(
    staged: Mapping[Entity, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union the staged entities into one activity row per record. Commits use the committer date.

    ``keep`` lists additional staged columns to pass through.
    """
    return union_all(
        df.select(*ACTIVITY_FIELDS[entity], lit(entity.kind), *keep).toDF(
            "user_id", "author_login", "user_type", "activity_at", "type", *keep
        )
        for entity, df in staged.items()
    )


def to_milestones(activity: DataFrame) -> DataFrame:
    """Convert each activity with an account ID into a history row of milestone timestamps.

    The result is ready for aggregation. Additional input columns are passed through.
    """
    activity_at = col("activity_at")
    first_times = {
        name: when(col("type") == kind, activity_at)
        for name, kind in _FIRST_ACTIVITY_KINDS.items()
    }
    return (
        activity.where(isnotnull("user_id"))
        .withColumnsRenamed({"user_id": "author_id", "user_type": "author_type"})
        .withColumns(
            {
                "first_activity_at": activity_at,
                "last_activity_at": activity_at,
                **first_times,
            }
        )
        .drop("activity_at", "type")
    )


def milestone_aggs() -> list[Column]:
    """Return the milestone aggregations, which are unaffected by row order and duplicates."""
    return [
        (F.max(name) if name == "last_activity_at" else F.min(name)).alias(name)
        for name in MILESTONE_COLUMNS
    ]


def combine_identities(histories: DataFrame) -> DataFrame:
    """Aggregate histories to one row per account ID, login and raw account type."""
    return histories.groupBy("author_id", "author_login", "author_type").agg(
        *milestone_aggs()
    )


def user_type() -> Column:
    """Classify people as ``user``, and bots, organisations and unknown types as ``non-user``."""
    return when(col("author_type") == "User", "user").otherwise("non-user")


def classify_identities(identities: DataFrame) -> DataFrame:
    """Derive ``user_type`` and project the aggregated histories to the dimension schema."""
    return identities.select(
        "author_id", "author_login", user_type().alias("user_type"), *MILESTONE_COLUMNS
    )


def dim_contributors(activity: DataFrame) -> DataFrame:
    """Build the contributor dimension, with first and last activity times, from the activity log.

    An account has one row per distinct login and account type, so ``author_id`` is not unique.
    """
    return classify_identities(combine_identities(to_milestones(activity)))


def combine_accounts(histories: DataFrame) -> DataFrame:
    """Aggregate to one row per account with its latest login, typed ``user`` if any row is."""
    timestamped_login = when(
        isnotnull("author_login"), struct("_extracted_at", "author_login")
    )
    is_user = bool_or(col("user_type") == "user")
    return (
        histories.groupBy("author_id")
        .agg(
            F.max(timestamped_login).alias("last_sighting"),
            when(is_user, "user").otherwise("non-user").alias("user_type"),
            *milestone_aggs(),
        )
        .select("author_id", "last_sighting.*", "user_type", *MILESTONE_COLUMNS)
    )


def build_dim_accounts(staged: Mapping[Entity, DataFrame]) -> DataFrame:
    """Build a dimension with one row per account; ``_extracted_at`` is when its login was last seen."""
    histories = to_milestones(build_activity_log(staged, keep=["_extracted_at"]))
    return combine_accounts(histories.withColumn("user_type", user_type()))


class FactSpec(NamedTuple):
    """A fact table's name, event time column, required staged fields and build function."""

    table: str
    time: str
    fields: Sequence[str]
    build: Callable[[DataFrame], DataFrame]


FACT_SPECS = {
    PULL_REQUESTS: FactSpec(
        "fact_pull_requests",
        "created_at",
        [name for name in _PULL_REQUEST_FACT_COLUMNS if name in PULL_REQUESTS.fields],
        fact_pull_requests,
    ),
    COMMITS: FactSpec(
        "fact_commits", "commit_author_date", _COMMIT_FACT_FIELDS, fact_commits
    ),
}

MART_TABLES = ("dim_contributors", *(spec.table for spec in FACT_SPECS.values()))
LINE_COUNT_COLUMNS = ("additions", "deletions", "total_changes")


def get_required_fields(
    facts_of: Iterable[Entity] = FACT_SPECS,
) -> dict[Entity, list[str]]:
    """Return the staged fields required by the dimension and the given entities' fact tables."""
    return ACTIVITY_FIELDS | {
        entity: list(
            dict.fromkeys([*ACTIVITY_FIELDS[entity], *FACT_SPECS[entity].fields])
        )
        for entity in facts_of
    }


def build_marts(
    staged: Mapping[Entity, DataFrame], facts_of: Iterable[Entity] = FACT_SPECS
) -> dict[str, DataFrame]:
    """Build the dimension and the given entities' fact tables, keyed by table name."""
    facts = {
        FACT_SPECS[entity].table: FACT_SPECS[entity].build(staged[entity])
        for entity in facts_of
    }
    return {"dim_contributors": dim_contributors(build_activity_log(staged)), **facts}
