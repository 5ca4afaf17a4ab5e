"""Separate rows with potentially duplicate keys, so that unique rows can skip the shuffle.

Only the keys are shuffled. Duplicate keys are added to a bounded-size Bloom filter, which is
broadcast. False positives increase as the filter fills up, but there are no false negatives.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_sum,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from salesmill.functions.columns import as_column

FILTER_WORDS = 1 << 20
# Counters for a run of 2**4 consecutive integers are packed into one word, three bits each.
_RUN_BITS, _COUNTER_BITS = 4, 3


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split a materialised table into rows with guaranteed unique keys and duplicate candidates.

    All rows with the same key go to the same output. Null keys are always candidates, as are keys
    of any type other than integer or plain string.
    """
    key_type = rows.schema[key].dataType
    key_expr = as_column(key)
    if isinstance(key_type, IntegralType):
        key_expr = key_expr.cast("long")
        duplicate_keys = _find_duplicate_integer_keys(
            rows.select(key_expr.alias("key"))
        )
    elif key_type == StringType():
        duplicate_keys = (
            rows.groupBy(key_expr.alias("key")).count().filter(col("count") > 1)
        )
    else:
        return rows.limit(0), rows

    word_index, mask = _place(col("key"))
    bloom_filter = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _place(key_expr)
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = key_expr.isNull() | col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    unique_df = joined.filter(~is_candidate)
    candidates_df = joined.filter(is_candidate)
    return unique_df.drop(*bloom_filter.columns), candidates_df.drop(
        *bloom_filter.columns
    )


def _find_duplicate_integer_keys(keys_df: DataFrame) -> DataFrame:
    """Return every duplicate ``key``, plus all keys in any run where a counter overflowed.

    Overflow is detected when a run's counters sum to less than its row count.
    """

    def extract_counter(offset: Column) -> Column:
        shifted = call_function("shiftright", col("counters"), offset * _COUNTER_BITS)
        return shifted.bitwiseAND(2**_COUNTER_BITS - 1)

    offsets = [lit(offset) for offset in range(2**_RUN_BITS)]
    increment = _bit_mask(col("key").bitwiseAND(offsets[-1]) * _COUNTER_BITS)
    overflowed = ~sum(map(extract_counter, offsets)).eqNullSafe(col("rows"))
    return (
        keys_df.groupBy(shiftright("key", _RUN_BITS).alias("run"))
        .agg(try_sum(increment).alias("counters"), count("*").alias("rows"))
        .filter(col("rows") > 1)
        .select("run", "counters", overflowed.alias("overflowed"))
        .withColumn("offset", explode(array(*offsets)))
        .filter(col("overflowed") | (extract_counter(col("offset")) > 1))
        .select((shiftleft("run", _RUN_BITS) + col("offset")).alias("key"))
    )


def _place(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and a mask of the four bits it sets in that word."""
    hashed = xxhash64(key)
    bits = [
        _bit_mask(shiftrightunsigned(hashed, shift).bitwiseAND(63))
        for shift in (40, 46, 52, 58)
    ]
    return pmod(hashed, lit(FILTER_WORDS)), reduce(lambda a, b: a.bitwiseOR(b), bits)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
