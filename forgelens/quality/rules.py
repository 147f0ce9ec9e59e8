"""Define and evaluate the data quality rules for the staging and mart relations."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelens.functions.measures import sum_or_zero
from forgelens.models import marts
from forgelens.operators import checks
from forgelens.operators.relational import union_all
from forgelens.sources.entities import Entity


@dataclass(frozen=True)
class RuleSet:
    """Constraints for one relation. ``relationships`` maps a foreign key to (relation, column)."""

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    relationships: Mapping[str, tuple[str, str]] = field(default_factory=dict)


_ACCEPTED_STATES = ("open", "closed")

# Pull request and issue numbers are unique only within a repository.
UNIQUENESS_SCOPES = {"pr_number": "repo", "issue_number": "repo"}

RULES = {
    "stg_pull_requests": RuleSet(
        unique=("pr_id", "pr_number"),
        not_null=("pr_id", "pr_number", "pr_state", "author_id", "created_at"),
        accepted_values={"pr_state": _ACCEPTED_STATES},
    ),
    "stg_commits": RuleSet(
        unique=("commit_sha",),
        not_null=("commit_sha", "commit_author_date", "commit_message"),
    ),
    "stg_issues": RuleSet(
        unique=("issue_id", "issue_number"),
        not_null=("issue_id", "issue_number", "author_id"),
        accepted_values={"issue_state": _ACCEPTED_STATES},
    ),
    "dim_contributors": RuleSet(
        unique=("author_id",),
        not_null=("author_id", "author_login"),
        accepted_values={"user_type": ("user", "non-user")},
    ),
    "fact_pull_requests": RuleSet(
        unique=("pr_id", "pr_number"),
        not_null=("pr_id", "pr_number", "author_id", "created_at"),
        relationships={"author_id": ("dim_contributors", "author_id")},
    ),
    "fact_commits": RuleSet(
        unique=("commit_sha",),
        not_null=("commit_sha", "commit_author_date"),
    ),
}


class DataQualityError(Exception):
    """Raised when one or more data quality rules fail."""


def get_fields_to_check() -> dict[Entity, list[str]]:
    """Return the staging fields needed to evaluate the rules and build the marts they check."""
    fields = {}
    for entity, mart_fields in marts.get_required_fields().items():
        rule_fields = [
            name
            for columns in vars(RULES[entity.staging_view]).values()
            for name in columns
        ]
        fields[entity] = list(dict.fromkeys([*mart_fields, *rule_fields]))
    return fields


def project_for_checks(
    staged_df: DataFrame, entity: Entity, *extra_cols: str
) -> DataFrame:
    """Select the fields from ``get_fields_to_check``, plus ``repo`` and ``extra_cols``.

    The result is meant to be materialized between parsing and validation, so fields needed only
    for a not-null check, such as the commit message, are reduced to true or null.
    """
    rule_set = RULES[entity.staging_view]
    value_check_cols = [
        *rule_set.unique,
        *rule_set.accepted_values,
        *rule_set.relationships,
    ]
    passthrough_cols = dict.fromkeys(
        [*marts.get_required_fields()[entity], *value_check_cols, "repo", *extra_cols]
    )
    flag_cols = (name for name in rule_set.not_null if name not in passthrough_cols)
    return staged_df.selectExpr(
        *passthrough_cols, *(f"IF({c} IS NULL, NULL, true) AS {c}" for c in flag_cols)
    )


def _iter_failure_counts(
    df: DataFrame, rule_set: RuleSet, relations: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``check_name``, ``column_name`` and partial ``failures`` counts to sum."""
    column_rules = (rule_set.unique, rule_set.not_null, rule_set.accepted_values)
    if any(column_rules):
        yield checks.count_failures(df, *column_rules, UNIQUENESS_SCOPES)
    for column, (parent, parent_column) in rule_set.relationships.items():
        orphans_df = checks.check_relationships(
            df, column, relations[parent], parent_column
        )
        yield orphans_df.selectExpr(
            "'relationships' AS check_name",
            f"'{column}' AS column_name",
            "1L AS failures",
        )


def evaluate_rules(
    relations: Mapping[str, DataFrame], rules: Mapping[str, RuleSet] = RULES
) -> DataFrame:
    """Return one row per rule, with its ``failures`` count and ``passed`` flag.

    A failure is a duplicate or unaccepted value, or a row with a null or an orphaned foreign key.
    """
    failures_df = union_all(
        counts_df.withColumn("model", lit(model))
        for model in rules
        for counts_df in _iter_failure_counts(relations[model], rules[model], relations)
    )
    return (
        union_all([_build_rules_df(failures_df.sparkSession, rules), failures_df])
        .groupBy("model", "column_name", "check_name")
        .agg(
            lit("error").alias("severity"),
            sum_or_zero(col("failures")).alias("failures"),
        )
        .withColumn("passed", col("failures") == 0)
    )


def _build_rules_df(spark: SparkSession, rules: Mapping[str, RuleSet]) -> DataFrame:
    rows = (
        f"('{model}', '{column}', '{check}')"
        for model in rules
        for check, columns in vars(rules[model]).items()
        for column in columns
    )
    return spark.sql(
        f"VALUES {', '.join(rows)} AS rules (model, column_name, check_name)"
    )


def format_failed_rules(report_df: DataFrame) -> list[str]:
    """Return a one-line summary of each failed rule in the report."""
    return sorted(
        f"{rule.model}.{rule.column_name} {rule.check_name} ({rule.failures})"
        for rule in report_df.where(~col("passed")).collect()
    )


def assert_passed(report_df: DataFrame) -> None:
    """Raise ``DataQualityError`` listing the failed rules, if there are any."""
    if failed_rules := format_failed_rules(report_df):
        raise DataQualityError(
            f"{len(failed_rules)} data rule(s) failed: " + "; ".join(failed_rules)
        )
