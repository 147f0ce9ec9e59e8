"""Identity resolution across accounts and email addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnull,
    lit,
    substring_index,
    when,
)

from forgelens.functions.text import normalized
from forgelens.models.current import read_current
from forgelens.models.staging import stage_raw
from forgelens.operators.components import connected_components
from forgelens.operators.relational import lookup_join
from forgelens.sources.entities import COMMITS
from forgelens.sources.inputs import read_raw
from forgelens.sources.scratch import materialize

ACCOUNT_PREFIX = "account:"
EMAIL_PREFIX = "email:"


def _email_identity() -> Column:
    return concat(lit(EMAIL_PREFIX), normalized("commit_author_email"))


def resolve_identities(spark: SparkSession, source: str) -> DataFrame:
    """Resolve accounts and emails to persons, so that unlinked commits can be attributed.

    A commit with both an account and an email adds an edge between the two. Each connected
    component is one person, identified by its lexicographically smallest identity.
    """
    commits = stage_raw(
        read_raw(spark, source, COMMITS), COMMITS, ["author_id", "commit_author_email"]
    )
    edges = materialize(
        commits.select(
            concat(lit(ACCOUNT_PREFIX), col("author_id").cast("string")).alias(
                "account"
            ),
            _email_identity().alias("email"),
        ).distinct()
    )
    identities = connected_components(edges).toDF("identity", "person")
    identity_counts = identities.groupBy("person").agg(
        count_if(col("identity").startswith(ACCOUNT_PREFIX)).alias("accounts"),
        count_if(col("identity").startswith(EMAIL_PREFIX)).alias("emails"),
    )
    return lookup_join(identities, identity_counts, ["person"])


def attribute_unlinked_commits(spark: SparkSession, source: str) -> DataFrame:
    """Attribute commits with no ``author_id``, which the KPIs group under a null login, by email.

    ``attribution`` is ``matched`` if the email resolves to a person with exactly one account,
    ``ambiguous`` if they have several, and otherwise ``unknown``. Only a match sets ``author_id``.
    """
    unlinked_commits = (
        read_current(spark, source, COMMITS, ["author_id", "commit_author_email"])
        .where(isnull("author_id"))
        .select("commit_sha", "repo", _email_identity().alias("identity"))
    )
    account_count = col("accounts")
    attribution = when(account_count == 1, "matched").when(
        account_count > 1, "ambiguous"
    )
    # Accounts sort before emails, so for a person with one account, ``person`` contains its id.
    matched_account_id = when(
        account_count == 1, substring_index("person", ":", -1).cast("bigint")
    )
    return lookup_join(
        unlinked_commits, resolve_identities(spark, source), ["identity"]
    ).select(
        "commit_sha",
        "repo",
        "person",
        attribution.otherwise("unknown").alias("attribution"),
        matched_account_id.alias("author_id"),
    )
