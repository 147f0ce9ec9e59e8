"""Tests that token IDs, token files and packed sequences match tokenizing each full text."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from forgelens.llm import queries, tokenizing
from forgelens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
    reduce_by_dominance,
)
from forgelens.llm.token_files import read_token_files, write_token_files
from forgelens.llm.tokenizing import Encoding
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

WORD_ENCODING = queries.load_default_encoding()
BYTE_ENCODING = Encoding(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 70_000
)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((2**60 - n, " ".join(generate_words(n, 7 * n))) for n in range(30)),
    *[(-5, "twice over")] * 2,
    (None, "no id"),
]

load_tokenizer = cache(Tokenizer.from_file)


def ids_of(text: str | None, encoding: Encoding = WORD_ENCODING) -> list[int]:
    encoded = load_tokenizer(encoding.tokenizer_file).encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, encoding.end_id]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("aeSΣ's1.,!: \n ́語") | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = WORD_ENCODING.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_words_are_encoded_when_cache_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 0)
    text = " ".join(generate_words(999, 50))
    assert [
        WORD_ENCODING.encode(pa.array([text])).values.tolist() for _ in range(2)
    ] == [ids_of(text)] * 2


@pytest.mark.parametrize("encoding, width", [(BYTE_ENCODING, 4), (WORD_ENCODING, 2)])
def test_token_files_contain_all_ids_in_order(spark, tmp_path, encoding, width):
    folder = tmp_path / "with space"
    manifest = write_token_files(
        documents(spark, ROWS), str(folder), encoding, shard_tokens=2000
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    expected = [ids_of(text, encoding) for _, text in sorted_rows]
    starts = [0, *accumulate(map(len, expected))]

    tokens, offsets = [], []
    for shard in manifest.orderBy("shard").collect():
        tokens += np.memmap(folder / f"{shard.name}.tokens", f"<u{width}", "r").tolist()
        offsets += (
            np.fromfile(folder / f"{shard.name}.offsets", "<u8")[:-1] + shard.base
        ).tolist()
    assert manifest.count() > 3
    assert (tokens, offsets) == (list(chain(*expected)), starts[:-1])

    (folder / "000000-000-lost.tokens").write_bytes(b"left by a lost executor")
    rows = zip(
        (doc_id for doc_id, _ in sorted_rows),
        starts,
        map(len, expected),
        map(as_bytes, expected),
    )
    assert_rows_equal(read_token_files(spark, str(folder)), rows)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), str(folder), encoding)


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*loads[:n], load + length, *loads[n + 1 :])))
            for loads in states
            for n, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(4, 16) | st.integers(1, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remainder = reduce_by_dominance(lengths, 30)
    assert Counter(chain(*fixed, remainder)) == Counter(lengths)
    assert all(sum(sequence) <= 30 for sequence in fixed)
    assert len(fixed) + optimal_sequence_count(remainder, 30) == optimal_sequence_count(
        lengths, 30
    )


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, remainder = reduce_by_dominance([99, 70, 30, 60, 35, 45, 28, 25], 100)
    assert (fixed, remainder) == ([[99], [70, 30], [60, 35], [45, 28, 25]], [])
    assert reduce_by_dominance([20] * 6, 100) == ([], [20] * 6)


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit_decreasing([2, 12, 9, 9], 20) == [[12], [9, 9, 2]]


def assert_contiguous(pieces: list, capacity: int) -> int:
    loads = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == loads[piece.sequence_id]
        loads[piece.sequence_id] += piece.length
    assert max(loads.values()) <= capacity
    return len(loads)


def test_sequences_contain_each_piece_exactly_once(spark):
    rows = ROWS + [(77, "a hot document")] * 200
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), WORD_ENCODING, 64), 64, pool_size=100
    )
    pieces = packed_df.collect()
    expected = [
        (doc_id, start // 64, start, len(piece_ids), as_bytes(piece_ids))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
        for piece_ids in [ids[start : start + 64]]
    ]
    assert Counter(piece[:5] for piece in pieces) == Counter(expected)
    assert_contiguous(pieces, 64)
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 150

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * 7 % 9 AS length"
    )
    pieces = pieces.withColumns({"offset": lit("stale"), "row": lit(1), "a.b": lit(2)})
    assert_rows_equal(
        pack_pieces(pieces, 10, 200),
        pack_pieces(pieces.repartition(5), 10, 200).collect(),
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(pieces, 8)


def test_token_files_and_packing_on_sample_documents(spark, sample):
    rows = queries.read_table(spark, sample, "documents").orderBy("doc_id").collect()
    expected = {row.doc_id: ids_of(row.text) for row in rows}
    starts = [0, *accumulate(map(len, expected.values()))]
    expected_rows = (
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, ids), start in zip(expected.items(), starts)
    )
    assert_rows_equal(queries.token_files(spark, sample), expected_rows)

    pieces = queries.packed_sequences(spark, sample).collect()
    for piece in pieces:
        piece_ids = expected[piece.doc_id][piece.start : piece.start + 4096]
        assert (piece.length, piece.ids_crc32) == (
            len(piece_ids),
            zlib.crc32(as_bytes(piece_ids)),
        )
    assert sum(piece.length for piece in pieces) == starts[-1]
    assert assert_contiguous(pieces, 4096) <= -(-starts[-1] // 4096) + 1
