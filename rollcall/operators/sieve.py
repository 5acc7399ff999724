"""Reduce the shuffle when joining a large table to a key set that is too large to broadcast.

A bounded-size Bloom filter is broadcast instead. It has no false negatives, and its few false
positives are resolved by the join itself.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.sizing import fits_broadcast, fits_one_task
from rollcall.operators.skew import join_lookup

# Maximum filter size in 64-bit words, enough for about ten million keys.
_BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return all rows that match a key in ``keys_df``, possibly with false positives."""
    if _join_is_cheap(df, keys_df):
        return df
    probed, may_match = _probe_bloom_filter(df, keys_df, key_columns)
    return probed.filter(may_match).select(*df.columns)


def anti_join_keys(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return rows with no matching key. Both inputs are read twice and should be materialized."""
    if _join_is_cheap(df, keys_df):
        return join_lookup(df, keys_df, key_columns, "left_anti")
    probed, may_match = _probe_bloom_filter(df, keys_df, key_columns)
    unmatched, candidates = (
        probed.filter(condition).select(*df.columns)
        for condition in (~may_match, may_match)
    )
    return unmatched.union(join_lookup(candidates, keys_df, key_columns, "left_anti"))


def _join_is_cheap(df: DataFrame, keys_df: DataFrame) -> bool:
    return fits_one_task(df) or fits_broadcast(keys_df)


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their Bloom filter word, and the membership predicate."""
    # Many keys share a prefix (e.g. league and date), so hashing only the prefix sets fewer bits.
    key_prefix = key_columns[:2]
    key_hash = F.xxhash64(*key_prefix)
    one = F.lit(1).cast("long")
    word_index = F.pmod(
        F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(_BLOOM_FILTER_WORDS)
    )
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (F.call_function("shiftleft", one, offset) for offset in bit_offsets)
    key_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)
    # Cast the keys first: equal values only have the same hash if their types match.
    typed_keys = keys_df.select(
        *(F.col(c).try_cast(df.schema[c].dataType).alias(c) for c in key_prefix)
    )
    bloom_filter = typed_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed, F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
