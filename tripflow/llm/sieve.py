"""A bounded-size Bloom filter implemented with built-in Spark functions only.

A key's hash selects one 64-bit word and a few bits within it. The filter is stored as a table of
non-zero words, so it has at most ``BLOOM_FILTER_WORDS`` rows of two integers for any key count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ADDRESS_BITS = 20
_BITS_PER_KEY = 3

BLOOM_FILTER_WORDS = 2**_ADDRESS_BITS
# With this many keys, the false positive rate is still only about one in six.
MAX_KEYS = 16 * BLOOM_FILTER_WORDS


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches on ``key`` and non-matches, without shuffling them.

    Each row appears in exactly one output. Rows whose key is in ``keys_df`` are always in the first.
    """
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 64 - _ADDRESS_BITS)
    mask = reduce(
        Column.bitwiseOR, (_bit_mask(key_hash, i) for i in range(_BITS_PER_KEY))
    )
    bloom_df = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )

    probed_df = rows.join(
        F.broadcast(bloom_df), word_index == F.col("sieve_word"), "left"
    )
    may_match = F.bitwise_not("sieve_bits").bitwiseAND(mask).eqNullSafe(0)
    return probed_df.filter(may_match).drop(*bloom_df.columns), probed_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def _bit_mask(key_hash: Column, number: int) -> Column:
    """Return a single-bit mask, positioned by the hash's six-bit group at index ``number``."""
    bit_index = F.shiftright(key_hash, 6 * number).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
