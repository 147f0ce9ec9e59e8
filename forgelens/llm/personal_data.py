"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. Each anchor
is dispatched to its parsers, which expand it to the candidate's boundaries and validate the result.
Every parser tracks the offset up to which it has consumed the text, so its spans are leftmost and
non-overlapping, and it never parses a region twice. Spans of different kinds may overlap.

    email            name@host.domain
    ip               four dot-separated numbers up to 255
    card             a run of 16 to 19 digits, with single spaces or hyphens, that passes Luhn
    phone            a plus sign and a run of 8 to 15 digits with spaces, brackets, dots or hyphens
    embedded_card    a card number inside a longer run of numbers that is not itself a valid card
    embedded_phone   a phone number followed by other numbers
    cued_phone       7 to 15 digits after a keyword such as "tel:"
    spelled_email    name [at] host [dot] domain
    login            user:password in a URL
    iban             an international account number with valid check digits, after "IBAN"
    account          an identifier with six or more digits after a keyword such as "account"
    secret           a value containing a digit, assigned to a key such as "password" or "token"
    address          a house number, one to three capitalised words and a suffix such as "Street"
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from forgelens.llm.tasks import map_texts

BASE_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *BASE_PII_KINDS,
    *("embedded_card", "embedded_phone", "cued_phone", "spelled_email"),
    *("login", "iban", "account", "secret", "address"),
)


class PiiSpan(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def find_pii_spans(text: Column | str) -> Column:
    """Return the PII spans in a text column, ordered by kind as in ``PII_KINDS`` and then by start.

    A null or empty text has no spans. Rows are processed independently, so duplicate rows and
    other columns have no effect.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(find_spans, texts.to_pylist()), pa.list_(span_type))

    return map_texts(
        find_batch_spans, "array<struct<kind: string, start: long, end: long>>", text
    )


def mask_pii(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Nulls are preserved."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(mask, texts.to_pylist()), pa.string())

    return when(isnotnull(text), map_texts(mask_batch, "string", text))


def find_spans(text: str) -> list[PiiSpan]:
    """Return the PII spans in a single string."""
    spans, consumed_offsets = [], defaultdict(int)
    # Lowercasing bytes affects only A to Z, so character offsets are preserved.
    for last_index, (length, parsers) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        start = last_index + 1 - length
        for parser in parsers:
            if start >= consumed_offsets[parser]:
                consumed_offsets[parser], *new_spans = parser(
                    text, start, last_index + 1, consumed_offsets[parser]
                )
                spans += new_spans
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def mask(text: str) -> str:
    """Mask the PII in a single string.

    Overlapping spans are merged into one placeholder, named after the leftmost-longest span.
    """
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.rpartition('_')[2].upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


# A parser takes the text, the anchor's start and end, and the offset up to which it has consumed
# the text (`used`). It returns the updated offset, followed by any spans it found.
_Parser = Callable[[str, int, int, int], tuple]

_DIGITS = frozenset(string.digits)
_HOST_CHARS = frozenset(string.ascii_letters + string.digits + "-")
_LOCAL_PART_CHARS = _HOST_CHARS | frozenset("._%+")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _LOCAL_PART_CHARS | frozenset("~!$&*=:")
_SECRET_CHARS = _LOCAL_PART_CHARS | frozenset("~!$*/=@#^")

_CARD_PATTERN = re.compile(
    r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{12,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"
)
_SPELLED_DOT_PATTERN = re.compile(r"\.| ?[\[(]dot[\])] ?", re.IGNORECASE)
_CUE_SUFFIX_PATTERN = re.compile(
    r"\.?(?: ?(?:number|no|nr|id)\b\.?)?(?: is\b)?[ :#=]{1,4}", re.IGNORECASE
)
_ASSIGNMENT_PATTERN = re.compile(r"""["']? {0,2}[:=] {0,2}["']?""")
_IBAN_PATTERN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]? (?:[A-Z][a-z]+\.? ){1,3}\Z"
)
_MAX_STREET_PREFIX_CHARS = 80


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], limit: int) -> int:
    while pos > limit and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _iter_char_groups(
    text: str, pos: int, allowed: frozenset[str], separators: str
) -> Iterator[tuple[int, int]]:
    """Yield the bounds of runs of allowed characters joined by single separators, from ``pos``."""
    while (end := _scan_forward(text, pos, allowed)) > pos:
        yield pos, end
        if end == len(text) or text[end] not in separators:
            return
        pos = end + 1


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_value_start(
    text: str, start: int, end: int, separator_pattern: re.Pattern = _CUE_SUFFIX_PATTERN
) -> int:
    """Return the offset of the value after a keyword, or ``len(text)`` if no value can follow."""
    match = (
        None
        if text[start - 1 : start].isalpha()
        else separator_pattern.match(text, end)
    )
    return match.end() if match else len(text)


def _parse_email(text: str, start: int, end: int, used: int) -> tuple:
    span_start = _scan_backward(text, start, _LOCAL_PART_CHARS, used)
    labels = list(_iter_char_groups(text, end, _HOST_CHARS, "."))
    if span_start == start or len(labels) < 2:
        return (used,)
    return labels[-1][1], PiiSpan("email", span_start, labels[-1][1])


def _parse_ip(text: str, start: int, _end: int, _used: int) -> tuple:
    octet_bounds = list(islice(_iter_char_groups(text, start, _DIGITS, "."), 4))
    if len(octet_bounds) < 4:
        return (octet_bounds[-1][1],)
    octets = (text[lo:hi].lstrip("0") for lo, hi in octet_bounds)
    span_end = octet_bounds[-1][1]
    is_valid = all((len(octet), octet) <= (3, "255") for octet in octets)
    return (span_end, PiiSpan("ip", start, span_end)) if is_valid else (span_end,)


def _parse_card(text: str, start: int, _end: int, _used: int) -> tuple:
    run_end = max(end for _, end in _iter_char_groups(text, start, _DIGITS, " -"))
    digits = _extract_digits(text[start:run_end])
    if 16 <= len(digits) <= 19 and _passes_luhn(digits):
        return run_end, PiiSpan("card", start, run_end)
    spans, pos = [], start
    while match := _CARD_PATTERN.search(text, pos, run_end):
        pos = match.start() + 1
        if _passes_luhn(_extract_digits(match[0])):
            pos = match.end()
            spans.append(PiiSpan("embedded_card", *match.span()))
    return run_end, *spans


def _find_phone_end(text: str, start: int) -> int:
    return _scan_backward(
        text, _scan_forward(text, start, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, start
    )


def _parse_phone(text: str, start: int, end: int, used: int) -> tuple:
    if text[end : end + 1] not in _DIGITS:
        return (used,)
    run_end = _find_phone_end(text, end)
    if 8 <= len(_extract_digits(text[end:run_end])) <= 15:
        return run_end, PiiSpan("phone", start, run_end)
    digit_positions = islice(
        (pos for pos in range(end, run_end) if text[pos] in _DIGITS), 7, 15
    )
    candidate_ends = [
        pos + 1 for pos in digit_positions if text.startswith((" ", ". "), pos + 1)
    ]
    return (
        (run_end, PiiSpan("embedded_phone", start, candidate_ends[-1]))
        if candidate_ends
        else (run_end,)
    )


def _parse_cued_phone(text: str, start: int, end: int, used: int) -> tuple:
    span_start = _find_value_start(text, start, end)
    span_end = _find_phone_end(text, span_start)
    is_valid = 7 <= len(_extract_digits(text[span_start:span_end])) <= 15
    return (
        (span_end, PiiSpan("cued_phone", span_start, span_end)) if is_valid else (used,)
    )


def _parse_spelled_email(text: str, start: int, end: int, used: int) -> tuple:
    start -= text[start - 1 : start] == " "
    span_start = _scan_backward(text, start, _LOCAL_PART_CHARS, used)
    pos = end + text.startswith(" ", end)
    label_ends = []
    while (label_end := _scan_forward(text, pos, _HOST_CHARS)) > pos:
        label_ends.append(label_end)
        pos = (
            dot_match.end()
            if (dot_match := _SPELLED_DOT_PATTERN.match(text, label_end))
            else label_end
        )
    if span_start == start or len(label_ends) < 2:
        return (used,)
    return label_ends[-1], PiiSpan("spelled_email", span_start, label_ends[-1])


def _parse_login(text: str, _start: int, end: int, used: int) -> tuple:
    span_end = _scan_forward(text, end, _USER_INFO_CHARS)
    is_valid = text.startswith("@", span_end) and ":" in text[end:span_end].strip(":")
    return (span_end, PiiSpan("login", end, span_end)) if is_valid else (used,)


def _parse_iban(text: str, start: int, end: int, used: int) -> tuple:
    span_start = _find_value_start(text, start, end)
    match = _IBAN_PATTERN.match(text, span_start)
    # The match may include a trailing uppercase word, so try each possible end, longest first.
    for span_end in range(match.end() if match else span_start, span_start + 14, -1):
        if text[span_end - 1] != " " and not text[span_end : span_end + 1].isalnum():
            rearranged = (
                text[span_start + 4 : span_end] + text[span_start : span_start + 4]
            ).replace(" ", "")
            if (
                int("".join(str(int(character, 36)) for character in rearranged)) % 97
                == 1
            ):
                return span_end, PiiSpan("iban", span_start, span_end)
    return (used,)


def _parse_account(text: str, start: int, end: int, used: int) -> tuple:
    span_start = span_end = _find_value_start(text, start, end)
    for group_start, group_end in _iter_char_groups(text, span_start, _HOST_CHARS, " "):
        if not _extract_digits(text[group_start:group_end]):
            break
        span_end = group_end
    return (
        (span_end, PiiSpan("account", span_start, span_end))
        if len(_extract_digits(text[span_start:span_end])) >= 6
        else (used,)
    )


def _parse_secret(text: str, start: int, end: int, used: int) -> tuple:
    span_start = _find_value_start(text, start, end, _ASSIGNMENT_PATTERN)
    value = text[span_start : _scan_forward(text, span_start, _SECRET_CHARS)].rstrip(
        "."
    )
    if len(value) < 6:
        return (used,)
    span_end = span_start + len(value)
    return (
        (span_end, PiiSpan("secret", span_start, span_end))
        if _extract_digits(value)
        else (span_end,)
    )


def _parse_address(text: str, start: int, end: int, used: int) -> tuple:
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return (used,)
    prefix_match = _STREET_PREFIX_PATTERN.search(
        text, max(start - _MAX_STREET_PREFIX_CHARS, used), start + 1
    )
    return (
        (end, PiiSpan("address", prefix_match.start(), end))
        if prefix_match
        else (used,)
    )


# Anchors must be lowercase, as they are matched against lowercased text.
_ANCHORS_BY_PARSER: dict[_Parser, tuple[str, ...]] = {
    _parse_email: ("@",),
    _parse_ip: tuple(string.digits),
    _parse_card: tuple(string.digits),
    _parse_phone: ("+",),
    _parse_cued_phone: ("tel", "telephone", "phone", "mobile", "fax"),
    _parse_spelled_email: ("[at]", "(at)"),
    _parse_login: ("://",),
    _parse_iban: ("iban",),
    _parse_account: ("account", "acct", "passport", "ssn", "social security", "tax id"),
    _parse_secret: tuple(
        "password passwd secret token apikey api_key api-key access_key".split()
    ),
    _parse_address: (" street", " avenue", " road", " boulevard", " lane", " drive"),
}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser, anchors in _ANCHORS_BY_PARSER.items():
        for anchor in anchors:
            _, existing_parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*existing_parsers, parser)))
    automaton.make_automaton()
    return automaton
