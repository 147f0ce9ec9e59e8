"""Tests that document parsing matches a strict JSON parser. Corrupted documents are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from forgelens.functions.json_text import with_array_elements
from forgelens.models.staging import stage_raw
from forgelens.plans.extraction import (
    flatten_pages,
    ingest_issues,
    ingest_pull_requests,
)
from forgelens.quality.payloads import payload_key_drift, payload_quarantine
from forgelens.sources.documents import parse_documents
from forgelens.sources.entities import COMMITS, ISSUES, PULL_REQUESTS
from forgelens.sources.inputs import RAW_SCHEMA
from tests.builders import parse_timestamp, raw, response_row, run_row, write_source
from tests.comparing import assert_rows_equal


def make_raw_df(spark, *documents):
    return spark.createDataFrame([raw(document) for document in documents], RAW_SCHEMA)


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def generate_corruptions(text, count):
    rng = random.Random(3)
    yield from (text[:end] for end in range(len(text) + 1))
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(corrupted))
            fragment = rng.choice([*"{}[]\",:\\\n'x0 ", "", "", "NaN", "null", "/**/"])
            corrupted = (
                corrupted[:position]
                + fragment
                + corrupted[position + rng.randint(0, 1) :]
            )
        yield corrupted


@pytest.mark.parametrize(
    "field, document, expected",
    [
        ("additions", {"additions": "12"}, 12),
        ("additions", {"additions": 2**31}, None),
        ("additions", {"additions": 1.5}, None),
        ("additions", {"additions": True}, None),
        ("is_draft", {"draft": "true"}, True),
        ("is_draft", {"draft": 1}, None),
        (
            "created_at",
            {"created_at": "2024-03-10T02:30:00Z"},
            parse_timestamp("2024-03-10 02:30"),
        ),
        (
            "created_at",
            {"created_at": "2024-01-01T10:59:00+02:00"},
            parse_timestamp("2024-01-01 10:59"),
        ),
        ("created_at", {"created_at": "2024-02-30T00:00:00Z"}, None),
        ("created_at", {"created_at": 2024}, None),
        ("created_at", {"created_at": "2024-05"}, None),
        ("created_at", {"created_at": "2024-05-02"}, parse_timestamp("2024-05-02")),
        ("pr_title", {"title": {"a": [1, None]}}, '{"a":[1,null]}'),
        ("pr_title", {"title": 'é\t"\U0001f600'}, 'é\t"\U0001f600'),
        ("author_id", {"user": "ghost"}, None),
        ("pr_id", {"user": [{"id": 1}], "id": 5}, 5),
        ("pr_id", '{"id": 1, "id": 2}', 2),
        ("pr_id", '{"id": 1} {"id": 2}', None),
        ("pr_id", '{"id": 1}, {"id": 2}', None),
        ("pr_id", "{'id': 1}", None),
        ("pr_id", ' \n{"id": 1}\n', 1),
    ],
)
def test_parses_field_values(spark, field, document, expected):
    assert (
        stage_raw(make_raw_df(spark, document), PULL_REQUESTS).first()[field]
        == expected
    )


def test_extracts_fields_only_from_well_formed_objects(spark):
    text = json.dumps(
        {"id": 1, "title": 'a"b', "user": {"id": 2, "x": [1, {}]}, "draft": False}
    )
    fields = ["pr_id", "pr_title", "author_id", "is_draft"]
    for row in parse_documents(
        make_raw_df(spark, *generate_corruptions(text, 5000)), PULL_REQUESTS, fields
    ).collect():
        assert row.is_object == isinstance(
            strict_loads(row.contents), dict
        ), row.contents
        assert row.is_object or all(row[name] is None for name in fields)


@pytest.mark.parametrize(
    "elements",
    [[{"a": None, "b": ["c"]}, None, {}], [{"a": 1}, "{}", "", 'x"', 2, [3], True]],
)
def test_preserves_array_element_values(spark, elements):
    raw_df = make_raw_df(
        spark, *generate_corruptions(json.dumps(elements), 2000), '["{}"]', r'["{}"]'
    )
    for row in with_array_elements(raw_df, "items", "contents").collect():
        value = strict_loads(row.contents)
        items = row["items"] and [item and json.loads(item) for item in row["items"]]
        assert items == (value if isinstance(value, list) else None), row.contents


def test_labels_are_compact_json_with_unescaped_unicode(spark):
    labels = [
        {"name": "größe \U0001f6a7 \\uD83D\\uDEA7", "default": None},
        {"name": "\\\U0001f600"},
    ]
    staged_row = stage_raw(make_raw_df(spark, {"labels": labels}), ISSUES).first()
    assert staged_row.labels == json.dumps(
        labels, ensure_ascii=False, separators=(",", ":")
    )


def test_invalid_array_elements_do_not_affect_valid_elements(spark):
    document = {
        "parents": [7, {"sha": "b"}, None],
        "files": [[], {"filename": "f"}],
        "sha": "a",
    }
    fields = ["commit_sha", "parent_shas", "parent_count", "files"]
    row = stage_raw(make_raw_df(spark, document), COMMITS, fields).first()
    assert row[:3] == ("a", [None, "b", None], 3)
    assert [file.filename for file in row.files] == [None, "f"]


@pytest.mark.parametrize(
    "document, message",
    [
        ('{"id": 1', "malformed document"),
        ("[]", "malformed document"),
        ({"comments": "many"}, "unfit value for comment_count"),
    ],
)
def test_strict_mode_fails_regardless_of_selected_columns(spark, document, message):
    with pytest.raises(PySparkException, match=message):
        stage_raw(make_raw_df(spark, document), PULL_REQUESTS, strict=True).select(
            "repo"
        ).collect()


def test_strict_mode_accepts_missing_and_quoted_values(spark):
    raw_df = make_raw_df(spark, {}, None, {"id": "4", "closed_at": None})
    assert stage_raw(raw_df, PULL_REQUESTS, strict=True).count() == 2


def test_key_drift_counts_duplicate_key_once_using_last_value(spark, tmp_path):
    long_text = '\\"' * 100_000
    documents = [
        '{"a": 1, "b": {"x": 1, "x": 2}, "a": "1", "": null}',
        f'{{"a": "{long_text}"}}',
    ]
    source = write_source(
        tmp_path, issues=[raw(text) for text in [*documents, "{}", "{}", "[]"]]
    )
    assert_rows_equal(
        payload_key_drift(spark, source).select(
            "json_key", "json_type", "documents", "share"
        ),
        [("a", "string", 2, 0.5), ("b", "object", 1, 0.25), ("", "null", 1, 0.25)],
    )


def test_rejects_json_injection_that_closes_parser_wrapper(spark, tmp_path):
    def make_injections(value):
        suffixes = [
            '],"x":[0',
            '],"end":0}',
            f'],"values":[{value}',
            f',{value}],"x":[0',
        ]
        return [value + suffix for suffix in suffixes] + [
            f'null],"values":[{value},{value}'
        ]

    document = '{"id":1,"created_at":"2024-01-01T00:00:00Z"}'
    bodies = [[{"number": 1}], *make_injections('[{"number":2}]')]
    source = write_source(
        tmp_path,
        pulls=list(map(raw, make_injections(document))),
        runs=[run_row(1)],
        pages=[
            response_row(1, "pulls", page, body)
            for page, body in enumerate(bodies, start=1)
        ],
        details=[
            response_row(1, "pulls", "1", body) for body in make_injections(document)
        ],
    )
    staged_df = stage_raw(make_raw_df(spark, *make_injections(document)), PULL_REQUESTS)
    assert_rows_equal(staged_df.select("pr_id", "created_at"), [(None, None)] * 5)
    assert_rows_equal(
        payload_quarantine(spark, source).select("reason"), [("not_object",)] * 5
    )
    assert_rows_equal(
        flatten_pages(spark, source), [(1, "pulls", 1, 0, "1", '{"number":1}')]
    )
    assert_rows_equal(ingest_pull_requests(spark, source), [])


def test_preserves_numeric_precision_in_page_items(spark, tmp_path):
    item = '{"id":7,"a":0.12345678901234567890123,"b":[1e400,-2.50E-7,12],"c":"1.5 \\" 2.5"}'
    malformed = ["[1.]", "[01.5]", "[1.5e]", "[{1.5:2}]", "[-.5]", "[1.5.5]"]
    bodies = [f'[{item}, 1e400, "1.5"]', *malformed]
    pages = [
        response_row(1, "issues", page, body)
        for page, body in enumerate(bodies, start=1)
    ]
    source = write_source(tmp_path, runs=[run_row(1)], pages=pages)
    assert_rows_equal(
        flatten_pages(spark, source).select("item"), zip([item, "1e400", '"1.5"'])
    )
    assert_rows_equal(
        ingest_issues(spark, source).select("issue_id", "contents"), [(7, item)]
    )
