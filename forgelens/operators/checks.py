"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forgelens.operators.relational import lookup_join


def check_unique(
    df: DataFrame,
    columns: Sequence[str],
    scope_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find duplicate non-null values in each of the columns in a single pass.

    ``scope_columns`` maps a column that only has to be unique within a group to its grouping
    column. The result has ``column_name``, ``scope``, ``unique_field`` and ``n_records``.
    """
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            _scope_column(name, scope_columns),
            col(name).cast("string").alias("unique_field"),
        )
        for name in columns
    ]
    return (
        df.select(inline(array(*value_structs)))
        .where(col("unique_field").isNotNull())
        .groupBy("column_name", "scope", "unique_field")
        .agg(F.count("*").alias("n_records"))
        .where(col("n_records") > 1)
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, identified by ``column_name``."""
    null_columns = array_compact(array(*(when(isnull(name), name) for name in columns)))
    invalid_rows = df.where(" OR ".join(f"`{name}` IS NULL" for name in columns))
    return invalid_rows.withColumn("column_name", explode(null_columns))


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return unaccepted non-null values as ``column_name``, ``value_field`` and ``n_records``."""
    return (
        df.where(~col(column).isin(*accepted))
        .groupBy(lit(column).alias("column_name"), col(column).alias("value_field"))
        .agg(F.count("*").alias("n_records"))
    )


def check_accepted_range(
    df: DataFrame, columns: Sequence[str], min_value: int, max_value: int
) -> DataFrame:
    """Return each row once per value outside the inclusive range, with ``column_name`` and ``value``."""
    id_columns = [name for name in df.columns if name not in columns]
    unpivoted = df.unpivot(id_columns, list(columns), "column_name", "value")
    return unpivoted.where(~col("value").between(min_value, max_value))


def check_relationships(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return orphaned child rows, whose non-null ``foreign_key`` has no match in ``parent_key``."""
    parent_keys = parent.select(col(parent_key).alias(foreign_key)).distinct()
    return lookup_join(
        child.where(col(foreign_key).isNotNull()),
        parent_keys,
        [foreign_key],
        "left_anti",
    )


def count_failures(
    df: DataFrame,
    unique: Sequence[str],
    not_null: Sequence[str],
    accepted_values: Mapping[str, Sequence[str]],
    scope_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count unique, not-null and accepted-values violations in one scan and one shuffle.

    Sum ``failures`` by ``check_name`` and ``column_name`` to get each check's violation count.
    """

    def build_candidate(check_name: str, name: str, condition: Column) -> Column:
        candidate = struct(
            lit(check_name).alias("check_name"),
            lit(name).alias("column_name"),
            _scope_column(name, scope_columns if check_name == "unique" else None),
            col(name).cast("string").alias("value"),
        )
        return when(condition, candidate)

    candidates = [
        *(build_candidate("unique", name, isnotnull(name)) for name in unique),
        *(build_candidate("not_null", name, isnull(name)) for name in not_null),
        *(
            build_candidate("accepted_values", name, ~col(name).isin(*accepted))
            for name, accepted in accepted_values.items()
        ),
    ]
    check, count = col("check_name"), col("count")
    failures = when(check == "not_null", count).otherwise(1).alias("failures")
    return (
        df.select(inline(array(*candidates)))
        .where(check.isNotNull())
        .groupBy(check, "column_name", "scope", "value")
        .count()
        .where((check != "unique") | (count > 1))
        .select(check, "column_name", failures)
    )


def _scope_column(column: str, scope_columns: Mapping[str, str] | None) -> Column:
    scope = col(scope_columns[column]) if column in (scope_columns or {}) else lit(None)
    return scope.cast("string").alias("scope")
