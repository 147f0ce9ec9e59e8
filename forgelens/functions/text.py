"""String expressions for names, labels and descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    transform,
    trim,
    when,
)

# Matches an issue-closing keyword in a pull request and captures the issue number.
CLOSING_KEYWORD_PATTERN = (
    r"(?<![A-Za-z0-9_])(?i:close[sd]?|fix(?:e[sd])?|resolve[sd]?) +#([0-9]+)"
)


def normalized(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if it is blank."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def normalized_set(texts: Column | str) -> Column:
    """Normalize and deduplicate an array of strings, dropping nulls and blanks."""
    return array_distinct(array_compact(transform(texts, normalized)))


def closed_issue_numbers(body: Column | str) -> Column:
    """Extract the distinct issue numbers referenced by closing keywords, as in ``Fixes #12``."""
    matches = regexp_extract_all(body, lit(CLOSING_KEYWORD_PATTERN), 1)
    return array_distinct(
        array_compact(transform(matches, lambda n: n.try_cast("int")))
    )
