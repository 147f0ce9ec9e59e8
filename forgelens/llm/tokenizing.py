"""Tokenization with a ``tokenizers`` file, which must be at the same path on every executor."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgelens.llm.arrays import Ragged, lengths_to_offsets
from forgelens.llm.tasks import iter_slices
from forgelens.llm.words import split_words

# Bytes of text per ``Encoding.encode`` call. Each call scans the word cache once.
ENCODE_BYTES = 4 << 20
REMEMBERED_BYTES = 48 << 20

# ``tokenizers`` holds on the order of 100 bytes per token until its results are released.
_TOKENIZER_CALL_BYTES = 4 << 10
_PROBE_TEXT = " One  two,\tthree's 45 6\n\nΟΔΟΣ e \u0301x\r\n- - of the New York\x0b\x0c語 語. So; a: b?! "


@dataclass(frozen=True)
class Encoding:
    """Encodes documents as token ids, without special tokens, and appends ``end_id`` to each."""

    tokenizer_file: str
    end_id: int

    def id_bytes(self) -> int:
        """Return the byte width (2 or 4) of the smallest unsigned integer that fits every token id."""
        max_id = max(
            self.end_id,
            *_get_encoder(self.tokenizer_file).tokenizer.get_vocab().values()
        )
        return 2 if max_id < 1 << 16 else 4

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the unsigned 32-bit token ids of each text."""
        ids = _get_encoder(self.tokenizer_file).encode(texts)
        ids_with_eos = np.insert(ids.values, ids.bounds[1:], self.end_id)
        return Ragged(
            ids_with_eos.astype("<u4", copy=False),
            ids.bounds + np.arange(len(ids.bounds)),
        )


class _Encoder:
    """Encodes each distinct word once if the tokenizer ignores whitespace between words.

    This is detected with a probe text; other tokenizers fall back to encoding whole texts. The first
    words seen, which tend to include the frequent ones, are cached for the life of the process.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        probe = pa.array([_PROBE_TEXT])
        self._is_wordwise = np.array_equal(
            self._whole(probe).values, self._by_word(probe).values
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return self._by_word(texts) if self._is_wordwise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> Ragged:
        values, lengths = [], []
        for row_slice in iter_slices(texts, _TOKENIZER_CALL_BYTES):
            strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            values.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return Ragged(np.concatenate(values), lengths_to_offsets(lengths))

    def _by_word(self, texts: pa.Array) -> Ragged:
        raw_words = split_words(texts)
        # Split off trailing punctuation as its own word, which leaves far fewer distinct words.
        spaced_words = pc.replace_substring_regex(
            raw_words.vocabulary, "([a-z])([.,;:!?]+)$", r"\1 \2"
        )
        words = split_words(spaced_words)
        vocabulary = words.vocabulary.cast(pa.string())
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        is_new = np.ones(len(vocabulary), bool)
        is_new[vocab_indices[cache_hits]] = False
        new_words = vocabulary.filter(is_new)
        new_ids = self._whole(new_words).to_arrow()

        lookup_table = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        table_rows = np.empty(len(vocabulary), np.int32)
        table_rows[
            np.concatenate([vocab_indices[cache_hits], np.flatnonzero(is_new)])
        ] = np.arange(len(table_rows))
        if self._words.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return raw_words.codes.expand(
            words.mapped(table_rows).expand(lookup_table).to_arrow()
        )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> _Encoder:
    # Spark gives each task one core, so the tokenizer's own threads would only compete for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(tokenizer_file)
