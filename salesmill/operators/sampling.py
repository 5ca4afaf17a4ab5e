"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, shiftright, xxhash64

from salesmill.operators.joins import null_safe_join
from salesmill.sources.workspace import materialise

_BAND_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    size_fn: Callable[[Column], Column],
    seed: int,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Sample ``size_fn(n)`` of each stratum's n rows, adding ``stratum_rows`` and ``sample_rows``.

    Selects the rows whose unique ``key`` has the smallest hash. Row counts per hash band determine
    which bands are needed, so only those are shuffled and each is sorted independently. The same
    rows and seed produce the same sample under any partitioning. ``keys_df`` is an optional table
    with the keys and strata of exactly the same rows that is cheaper to scan.
    """
    key_hash = xxhash64(key, lit(seed))
    band = shiftright(key_hash, 64 - _BAND_BITS).alias("_band")
    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - col(
        "count"
    )
    quotas = (
        (df if keys_df is None else keys_df)
        .groupBy(*strata, band)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "sample_rows", least(size_fn(col("stratum_rows")), col("stratum_rows"))
        )
        .withColumn("_quota", col("sample_rows") - preceding_count)
        .filter(col("_quota") > 0)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*strata, "_band").orderBy(key_hash, key)
    )
    return (
        null_safe_join(
            df.select("*", band), materialise(quotas, "quotas"), [*strata, "_band"]
        )
        .withColumn("_place", row_number)
        .filter(col("_place") <= col("_quota"))
        .drop("_band", "_quota", "_place")
    )
