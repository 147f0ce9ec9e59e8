"""Reconstruct change history from repeated extractions in the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, isnull

from forgelens.models.current import get_latest_versions
from forgelens.operators.relational import keep_greatest, lookup_join, union_all
from forgelens.operators.sequences import build_state_versions
from forgelens.plans.relations import read_staged
from forgelens.sources.entities import ENTITIES, PULL_REQUESTS
from forgelens.sources.inputs import read_raw
from forgelens.sources.scratch import Scratch, materialize
from forgelens.sources.tables import Warehouse

_STATE_COLUMNS = ("pr_state", "is_draft", "is_merged")


def pr_state_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each pull request's states and their validity intervals.

    Versions are ordered by ``updated_at``, regardless of when they were loaded.
    """
    raw_df = read_raw(spark, source, PULL_REQUESTS)
    observations = (
        get_latest_versions(raw_df, PULL_REQUESTS, _STATE_COLUMNS, per=["updated_at"])
        .where(isnotnull("updated_at"))
        .select("pr_id", "updated_at", *_STATE_COLUMNS)
    )
    with Scratch(spark) as scratch:
        history = build_state_versions(
            scratch.save(observations), "pr_id", "updated_at", _STATE_COLUMNS
        )
        return Warehouse(spark, output).publish(
            "pr_state_history", history.withColumn("is_current", isnull("valid_to"))
        )


def contributor_login_history(spark: SparkSession, source: str) -> DataFrame:
    """Find renamed accounts and reused logins, which split or conflate developers in the KPIs."""
    staged_dfs = read_staged(
        spark, source, dict.fromkeys(ENTITIES, ("author_id", "author_login"))
    )
    login_history = materialize(
        union_all(staged_dfs.values())
        .dropna(subset=["author_id", "author_login"])
        .groupBy("author_id", "author_login")
        .agg(
            F.min("_extracted_at").alias("first_seen_at"),
            F.max("_extracted_at").alias("last_seen_at"),
        )
    )
    accounts = keep_greatest(
        login_history,
        ["author_id"],
        ["last_seen_at", "author_login"],
        account_logins=count("*"),
    ).select("author_id", col("author_login").alias("current_login"), "account_logins")
    accounts_per_login = login_history.groupBy("author_login").agg(
        count("*").alias("login_accounts")
    )
    return (
        lookup_join(
            lookup_join(login_history, accounts, ["author_id"]),
            accounts_per_login,
            ["author_login"],
        )
        .where(greatest("account_logins", "login_accounts") > 1)
        .select(
            *login_history.columns,
            (col("author_login") == col("current_login")).alias("is_current"),
            "account_logins",
            "login_accounts",
        )
    )
