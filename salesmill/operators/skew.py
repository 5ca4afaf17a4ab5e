"""Detect data skew by sampling instead of counting every key.

Rows are sampled by hash at a rate of one in ``spark.salesmill.rowsPerLandmark``. A key's sample
count is proportional to its row count, so it sets the number of salt buckets for that key in a
join. Sampling only affects how the work is distributed, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from salesmill.sources.workspace import materialise

SAMPLE_INTERVAL_KEY = "spark.salesmill.rowsPerLandmark"
DEFAULT_SAMPLE_INTERVAL = 20_000
MAX_HOT_KEYS = 100_000
ROWS_PER_TASK_KEY = "spark.salesmill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 750_000


def estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the keys sampled more than once, with their sample counts in ``count_col``.

    Sampled rows are counted per key on the executors. Only the ``MAX_HOT_KEYS`` hottest keys are
    kept, so the result is safe to broadcast, and it is materialised to avoid recomputation.
    """
    sample_df = df.filter(
        xxhash64(*df.columns) <= 2**64 // _get_sample_interval(df) - 2**63 - 1
    )
    return _top_hot_keys(sample_df.distinct(), keys).withColumnRenamed(
        "count", count_col
    )


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys, including those whose rows are exact duplicates.

    Exact duplicates share a hash, so rows are sampled by position instead. The result is
    materialised so that every consumer sees the same keys.
    """
    sample_df = df.select(key).sample(fraction=1 / _get_sample_interval(df), seed=0)
    return _top_hot_keys(sample_df, [key]).select(key)


def _top_hot_keys(sample_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_counts = sample_df.groupBy(*keys).count().filter(col("count") > 1)
    return materialise(
        key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS), "hot_keys"
    )


def repartition_by_keys(df: DataFrame, *keys: str, expands_to: int = 0) -> DataFrame:
    """Repartition by ``keys`` into the session's full shuffle partition count, without coalescing.

    Adaptive execution coalesces partitions by byte size. That underestimates the work for rows
    that are about to be exploded, and for exact duplicates, which compress to almost nothing.

    ``expands_to`` is the expected row count after expansion. Partitions are added until each task
    produces about ``spark.salesmill.rowsPerTask`` rows, regardless of table size.
    """
    conf = df.sparkSession.conf
    min_partitions = math.ceil(
        expands_to / int(conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )
    return df.repartition(
        max(int(conf.get("spark.sql.shuffle.partitions")), min_partitions), *keys
    )


def _get_sample_interval(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SAMPLE_INTERVAL_KEY, str(DEFAULT_SAMPLE_INTERVAL))
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is the file size for a materialised table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
