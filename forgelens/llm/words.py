"""Batch tokenization with dictionary encoding, so each distinct word is processed once per batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from forgelens.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

# Stop words (articles, auxiliaries, conjunctions, prepositions): English, German, French, Spanish.
COMMON_WORDS = tuple("""
    a an the this that it is are was were be been has have had do does did can will
    and or but as at by for from in of on to with
    der die das den dem des ein eine ist sind war hat wird nicht sich und oder auf für im mit von zu
    le la les un une du est sont pas et ou que qui au avec dans de en par pour sur
    el los las una es son fue se no y al con del para por
    """.split())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts, each a list of ``codes`` indexing the batch's ``vocabulary``."""

    vocabulary: pa.Array
    codes: Ragged

    def mapped(self, lookup_table: np.ndarray) -> Ragged:
        """Replace each word with its entry in an array aligned with the vocabulary."""
        return self.codes.holding(lookup_table[self.codes.values])

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches and processes."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return self.mapped(self.vocabulary_hashes())

    def among(self, word_list: tuple[str, ...]) -> Ragged:
        """Return a mask for each text indicating which of its words are in ``word_list``."""
        mask = pc.is_in(self.vocabulary, pa.array(word_list, self.vocabulary.type))
        return self.mapped(mask.to_numpy(zero_copy_only=False))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalization."""
    return _encode_non_empty(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts into non-empty lines, treating each line as one token."""
    return _encode_non_empty(pc.split_pattern(texts, "\n"))


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    raw_tokens = split_words(texts)
    lowercased = pc.utf8_lower(raw_tokens.vocabulary)
    subtokens = split_words(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " ")
    )
    return TokenizedTexts(
        subtokens.vocabulary, raw_tokens.codes.expand(subtokens.codes.to_arrow())
    )


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int):
    """Hash the n-gram of ``width`` words at each start, truncated at its exclusive end index."""
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width if len(hashes) else 0):
        indices = starts + offset
        np.copyto(
            ngram_hashes,
            ngram_hashes * GOLDEN_GAMMA + hashes.take(indices, mode="clip"),
            where=indices < ends,
        )
    return mix64(ngram_hashes)


def hash_shingles(hashes: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` words. Shorter texts yield one shingle, empty texts none."""
    lengths = hashes.lengths
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = Ragged.ranges(hashes.bounds[:-1], counts)
    ends = np.repeat(hashes.bounds[1:], counts)
    return starts.holding(hash_ngrams(hashes.values, starts.values, ends, width))


def _encode_non_empty(token_lists: pa.Array) -> TokenizedTexts:
    encoded = token_lists.flatten().dictionary_encode()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    codes = Ragged(encoded.indices.to_numpy(), offsets - offsets[0])
    empty_code = pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        encoded.dictionary,
        codes if empty_code < 0 else codes.where(codes.values != empty_code),
    )
