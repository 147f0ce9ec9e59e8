"""Strict JSON parsing built on ``from_json``, which is too permissive on its own."""

import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    forall,
    from_json,
    get_json_object,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unread')"""
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_SURROGATE_PAIR = r"\\uD[89AB]..\\uD[C-F].."
_EMPTY_ARRAY = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"

# Cheap pre-check that lets most rows skip the slower _FLOAT_PATTERN.
_MAYBE_FLOAT_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
# Captures the text before the next number with a fraction or exponent, then the number itself.
_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)

# Marks values injected by this module. It is random per run, so it cannot collide with input data.
_SENTINEL = secrets.token_hex(8)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated exactly once per row.

    Catalyst inlines a projected expression into each filter that it pushes down, which would parse
    a document once per predicate. Filters on a generator's output are not pushed below it.
    """
    return df.withColumn(name, explode(array(expr)))


def with_parsed_json(df: DataFrame, name: str, text: str, schema: str) -> DataFrame:
    """Add the SQL expression ``text`` parsed as ``schema``; null unless it is one valid value.

    ``schema`` is a struct, or an array or map of strings. ``from_json`` ignores trailing content
    and returns partial results on error, so the text is wrapped in an array between two sentinel
    elements that the input cannot forge. The array has three elements and both sentinels only if
    the text is exactly one value. A type mismatch in a nested value nulls only that value; only
    those rows are parsed again, to distinguish them from malformed JSON. As in
    ``with_column_evaluated_once``, a generator prevents downstream filters from re-parsing.
    """
    schema = re.sub("^struct<", "struct<_seal:string,", schema)
    sentinel_json = f'{{"_seal":"{_SENTINEL}"}}'
    sentinel_lookup = "get(parsed.values, {})['_seal']"
    if schema.startswith("array"):
        sentinel_json = f'["{_SENTINEL}"]'
        sentinel_lookup = "get(get(parsed.values, {}), 0)"
    envelope_sql = f"""concat('{{"values":[{sentinel_json},', {text}, ',{sentinel_json}],"end":"{_SENTINEL}"}}')"""
    envelope_schema = f"values array<{schema}>, unread string"
    parse_sql = f"""explode(transform(
        array(from_json({envelope_sql}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})),
        parsed -> IF(
            size(parsed.values) = 3
            AND {sentinel_lookup.format(0)} = '{_SENTINEL}' AND {sentinel_lookup.format(2)} = '{_SENTINEL}'
            AND (
                parsed.unread IS NULL
                OR from_json({envelope_sql}, 'end string', {_STRICT_JSON_OPTIONS}).end = '{_SENTINEL}'),
            get(parsed.values, 1),
            NULL)))"""
    return df.withColumn(name, F.expr(parse_sql))


def with_array_elements(df: DataFrame, name: str, text: str) -> DataFrame:
    """Add the elements of a JSON array as JSON strings; null if ``text`` is not a valid array.

    Spark would round non-integer numbers to doubles, so they are quoted with a sentinel prefix
    during parsing and restored afterwards. Spark also strips the quotes from string elements.
    Arrays that may contain one are parsed again with all strings emptied, which identifies the
    elements to re-quote.
    """
    escaped = regexp_replace(text, _FLOAT_PATTERN, f'$1"{_SENTINEL}$2"')
    escaped = when(col(text).rlike(_MAYBE_FLOAT_PATTERN), escaped).otherwise(col(text))
    df = with_column_evaluated_once(df, "_shielded", escaped)
    df = with_parsed_json(df, name, "_shielded", "array<string>")
    escaped_col = col("_shielded")
    all_look_like_objects = forall(
        name, lambda item: item.isNull() | item.startswith("{")
    )
    has_string_with_brace = escaped_col.contains('"{') | escaped_col.contains('"\\u007')
    masked_items = from_json(
        regexp_replace(escaped_col, _STRING_TOKEN, '""'), "array<string>"
    )
    requoted = zip_with(
        name,
        masked_items,
        lambda item, masked: when(
            masked == "", to_json(item.cast("variant"))
        ).otherwise(item),
    )
    elements = when(
        all_look_like_objects & ~has_string_with_brace, col(name)
    ).otherwise(requoted)

    def restore_floats(item: Column) -> Column:
        was_escaped = octet_length(escaped_col) > octet_length(text)
        unescaped = regexp_replace(item, f'"{_SENTINEL}([^"]*)"', "$1")
        return when(was_escaped, unescaped).otherwise(item)

    return with_column_evaluated_once(
        df, name, transform(elements, restore_floats)
    ).drop("_shielded")


def with_member_types(df: DataFrame, text: str) -> DataFrame:
    """Filter to rows whose ``text`` is a JSON object, and add its ``keys`` and value ``types``.

    Both arrays preserve document order and duplicate keys. Every string is prefixed with a letter
    before parsing, so that a value's first character distinguishes ``"12"`` from ``12``.
    """

    def infer_json_type(value: Column) -> Column:
        first_char = substring(value, 1, 1)
        return (
            when(value.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )

    prefixed_df = df.withColumn(
        "_prefixed", regexp_replace(text, _STRING_TOKEN, '"s$1"')
    )
    return (
        with_parsed_json(prefixed_df, "_members", "_prefixed", "map<string,string>")
        .where(col("_members").isNotNull())
        .withColumn(
            "keys", transform(map_keys("_members"), lambda k: substr(k, lit(2)))
        )
        .withColumn("types", transform(map_values("_members"), infer_json_type))
        .drop("_prefixed", "_members")
    )


def is_empty_json_array(text: Column) -> Column:
    """Return whether the text is ``[]``, ignoring whitespace."""
    return text.rlike(_EMPTY_ARRAY)


def with_plain_emoji(text: Column) -> Column:
    """Decode the surrogate-pair escapes that Spark writes to JSON for non-BMP characters."""

    def decode_token(token: Column) -> Column:
        decoded = get_json_object(concat(lit('"'), token, lit('"')), "$")
        return when(token.rlike(_SURROGATE_PAIR), decoded).otherwise(token)

    tokens = regexp_extract_all(text, lit(_SURROGATE_PAIR + r"|\\.?|[^\\]+"), 0)
    decoded_text = array_join(transform(tokens, decode_token), "")
    return when(text.contains("\\uD"), decoded_text).otherwise(text)
