"""Schema-on-read: parse the JSON in a raw table's ``contents`` column into typed columns.

Each document is parsed once, with a schema pruned to the requested fields. Leaf values are read
as strings and cast afterwards, so ``"12"`` becomes 12 and an invalid value nulls one field rather
than the whole row.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, col, concat, expr, lit

from forgelens.functions.json_text import with_parsed_json, with_plain_emoji
from forgelens.functions.text import closed_issue_numbers
from forgelens.sources.entities import Entity, Field


class FieldReader(NamedTuple):
    """The type a JSON value is parsed as, and the SQL that converts it (``{0}`` is the value).

    ``finish`` is an optional post-processing function applied to the converted column.
    """

    parsed_as: str
    conversion: str = "{0}"
    finish: Callable[[Column], Column] | None = None


FIELD_READERS = {
    "string": FieldReader("string"),
    "json": FieldReader("string", finish=with_plain_emoji),
    "closed_issues": FieldReader("string", finish=closed_issue_numbers),
    "int": FieldReader("string", "try_cast({0} AS int)"),
    "bigint": FieldReader("string", "try_cast({0} AS bigint)"),
    "boolean": FieldReader(
        "string", "CASE {0} WHEN 'true' THEN true WHEN 'false' THEN false END"
    ),
    # Reject partial dates such as 2024 or 2024-05, which a plain cast parses as their first day.
    "timestamp": FieldReader(
        "string",
        "IF(instr({0}, '-') = 5 AND locate('-', {0}, 6) > 0, try_cast({0} AS timestamp_ntz), NULL)",
    ),
    "length": FieldReader("array<string>", "array_size({0})"),
    "names": FieldReader(
        "array<string>", "transform({0}, item -> get_json_object(item, '$.name'))"
    ),
    "shas": FieldReader(
        "array<string>", "transform({0}, item -> get_json_object(item, '$.sha'))"
    ),
    "file_changes": FieldReader(
        "array<string>",
        """transform(
            transform(
                {0},
                item -> from_json(item, 'filename string, additions string, deletions string')),
            file -> named_struct(
                'filename', file.filename,
                'additions', try_cast(file.additions AS int),
                'deletions', try_cast(file.deletions AS int)))""",
    ),
}


def parse_documents(
    raw_df: DataFrame, entity: Entity, field_names: Iterable[str], strict: bool = False
) -> DataFrame:
    """Add the requested fields, and an ``is_object`` flag for whether ``contents`` is a JSON object.

    A field is null if it is missing, cannot be cast to its type, or the document is malformed.
    With ``strict``, cast failures and malformed documents fail the job instead.
    """
    fields = {name: entity.fields[name] for name in field_names}
    parsed_df = with_parsed_json(
        raw_df, "_document", "contents", _build_document_schema(fields.values())
    )
    if strict:
        parsed_df = parsed_df.where(_strict_validation_filter(entity, fields))
    typed_df = parsed_df.selectExpr(
        *raw_df.columns,
        "_document IS NOT NULL AS is_object",
        *(f"{_conversion_sql(field)} AS {name}" for name, field in fields.items()),
    )
    for name, field in fields.items():
        if postprocess := FIELD_READERS[field.type].finish:
            typed_df = typed_df.withColumn(name, postprocess(col(name)))
    return typed_df


def _conversion_sql(field: Field) -> str:
    return FIELD_READERS[field.type].conversion.format(f"_document.{field.path}")


def _build_document_schema(fields: Iterable[Field]) -> str:
    """Return the DDL string of the minimal nested struct type that contains the fields."""
    schema_tree: dict = {}
    for field in fields:
        *parents, leaf = field.path.split(".")
        node = schema_tree
        for parent in parents:
            node = node.setdefault(parent, {})
        parsed_as = FIELD_READERS[field.type].parsed_as
        if node.setdefault(leaf, parsed_as) != parsed_as:
            raise ValueError(
                f"{field.path} cannot be read as text and as an array in one pass"
            )

    def to_ddl(node: dict | str) -> str:
        if isinstance(node, str):
            return node
        return (
            "struct<" + ",".join(f"`{key}`:{to_ddl(node[key])}" for key in node) + ">"
        )

    return to_ddl(schema_tree)


def _strict_validation_filter(entity: Entity, fields: Mapping[str, Field]) -> Column:
    """Return a predicate that keeps valid rows and raises on an invalid row's first error."""
    when_clauses = [
        "WHEN contents IS NOT NULL AND _document IS NULL THEN 'malformed document'"
    ] + [
        f"WHEN _document.{field.path} IS NOT NULL AND ({_conversion_sql(field)}) IS NULL "
        f"THEN 'unfit value for {name}'"
        for name, field in fields.items()
    ]
    validation_error = expr(f"CASE {' '.join(when_clauses)} END")
    message = concat(validation_error, lit(f" in {entity.raw_table} for "), "repo")
    return assert_true(validation_error.isNull(), message).isNull()
