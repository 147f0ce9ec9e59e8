"""Test anchor-based PII detection against reference regexes. All PII and secrets are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm import queries
from forgelens.llm.personal_data import BASE_PII_KINDS, find_spans, mask, mask_pii
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    ]
    return (
        16 <= len(luhn_terms) <= 19 and sum(extract_digits(str(luhn_terms))) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_regex_matches(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


_FRAGMENTS = [*"@.+-() a0İ😀٣", "b.c", "x@y.z", "1.2", "255.", "256", "+1 555"]
_FRAGMENTS += ["4111", "4111111111111111"]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join))
def test_base_pii_spans_match_reference_regexes(text):
    assert [
        span for span in find_spans(text) if span.kind in BASE_PII_KINDS
    ] == find_regex_matches(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 Write to ann.b@mail.example.org.", "😀 Write to <EMAIL>."),
        ("a@10.0.0.1 and 10.0.0.2, not 10.0.0.256", "<EMAIL> and <IP>, not 10.0.0.256"),
        ("+1 (555) 010-0199 4111 1111 1111 1111", "<PHONE>"),
        ("+1 (555) 010-0199 4111111111111111", "<PHONE> <CARD>"),
        ("Tel.: (030) 555 0199.", "Tel.: <PHONE>."),
        ("ann [at] mail [dot] example.org wrote", "<EMAIL> wrote"),
        ("ftp://ann:hunter2@host/a", "ftp://<LOGIN>@host/a"),
        ("IBAN GB82 WEST 1234 5698 7654 32 BIC X", "IBAN <IBAN> BIC X"),
        ("Account no. 12-345 678 is closed", "Account no. <ACCOUNT> is closed"),
        ('API_KEY = "abc123def456"', 'API_KEY = "<SECRET>"'),
        ("at 12b Old Mill Road, Nowhere", "at <ADDRESS>, Nowhere"),
    ],
)
def test_mask_replaces_pii_with_placeholders(text, expected):
    assert mask(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "On account of 12 delays in 2024, the hotel 1234567 closed; see https://example.org:80/a.",
        "The secret: patience. We walked 3 miles down the road. Version 1.2.3 costs +5 @ most.",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "1." * 3 + "9" * 200_000,
        "a" * 200_000
        + "@" * 50_000
        + "+" * 50_000
        + "token=" * 20_000
        + "ssn-" * 20_000,
    ],
    ids=range(5),
)
def test_text_without_pii_is_unchanged(text):
    assert mask(text) == text


def test_mask_pii_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    docs_df = documents(
        spark,
        [(None, text) for text in [*EDGE_CASE_TEXTS, *[long_text + "a@b.example"] * 2]],
    )
    assert_rows_equal(
        docs_df.select(mask_pii("text")),
        zip([*EDGE_CASE_TEXTS, *[long_text + "<EMAIL>"] * 2]),
    )


def test_pii_report_matches_reference_on_sample_data(spark, sample):
    def build_expected_report(text: str) -> tuple:
        spans = find_regex_matches(text)
        base_spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        all_spans_str = ",".join(":".join(map(str, span)) for span in find_spans(text))
        assert all_spans_str.startswith(base_spans_str)
        return (
            *counts,
            hashlib.sha256(base_spans_str.encode()).hexdigest(),
            all_spans_str,
        )

    rows = queries.read_table(spark, sample, "documents").collect()
    expected = [(row.doc_id, *build_expected_report(row.text)) for row in rows]
    assert_rows_equal(queries.personal_data_report(spark, sample), expected)
