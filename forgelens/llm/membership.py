"""A Bloom filter on ids, used to prefilter rows so unmatched texts are not shuffled in a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from forgelens.llm.tasks import map_columns

# 64 MB. Above about 30 million ids, false positives increase, but there are no false negatives.
MAX_WORDS = 1 << 23
_IDS_PER_WORD = 4


def bloom_might_contain(ids: DataFrame, key: Column) -> Column:
    """Test whether ``key`` is in the single integer column of ``ids``; may give false positives."""
    size = min(ids.count() // _IDS_PER_WORD + 1, MAX_WORDS)
    word_index, mask = _word_index_and_mask(ids[0], size)
    nonzero_words = (
        ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = ids.sparkSession.sparkContext.broadcast(bitset)

    word_index, mask = _word_index_and_mask(key, size)
    stored_word = map_columns(
        lambda indexes: pa.array(broadcast_bitset.value[indexes.to_numpy()]),
        "long",
        word_index,
    )
    return stored_word.bitwiseAND(mask) == mask


def _word_index_and_mask(key: Column, size: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key.cast("long"))
    mask = lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return shiftrightunsigned(key_hash, 24) % size, mask
