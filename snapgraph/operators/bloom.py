"""Pre-filter a large table before a join, using a Bloom filter of the other side's join keys."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.operators.frames import scalar_aggregate

# The filter is built in one task and sent to all others, so its size is capped at 16 MB.
MAX_WORDS = 1 << 21

# Each key sets four bits of one 64-bit word. Four keys per word give a 0.5% false positive rate.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4


def might_contain(
    build_df: DataFrame, key_cols: Sequence[str], max_words: int = MAX_WORDS
) -> Column:
    """Return a non-null Bloom filter predicate for whether a row's key may be in ``build_df``.

    ``key_cols`` must have the same types on both sides. ``build_df`` is scanned twice. If its keys
    exceed the capacity of ``max_words``, false positives increase, but there are never false
    negatives.
    """
    n_words = min(math.ceil(build_df.count() / _KEYS_PER_WORD) or 1, max_words)
    key_hash = F.xxhash64(*key_cols)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), n_words).cast("int")
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, offset) for offset in bit_offsets),
    )

    zero_words = build_df.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    word_masks = build_df.select(word_index.alias("word_no"), mask.alias("bits")).union(
        zero_words
    )
    words = word_masks.groupBy("word_no").agg(F.bit_or("bits").alias("word"))
    bitset = scalar_aggregate(
        words, F.sort_array(F.collect_list(F.struct("word_no", "word")))["word"]
    )
    return F.get(bitset, word_index).bitwiseAND(mask).eqNullSafe(mask)
