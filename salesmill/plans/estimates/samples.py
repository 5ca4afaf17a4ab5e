"""Weighted stratified sampling of orders, for quick exploration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit

from salesmill.functions.money import TOTAL, ratio, total
from salesmill.operators.sampling import stratified_sample
from salesmill.plans.shop.rules import ORDERS


def sample_by_state(
    raw_orders: DataFrame,
    downsample_factor: int = 20,
    at_least: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample 1 / ``downsample_factor`` of the cleaned orders in each shipping state.

    ``at_least`` is the minimum target sample size per state. ``weight`` is the number of orders
    that each sampled row represents.
    """

    def get_size(orders_in_state: Column) -> Column:
        return greatest(lit(at_least), ceil(orders_in_state / downsample_factor))

    strata = ["shipping_state"]
    population = ORDERS.clean(ORDERS.narrow(raw_orders, strata))
    sample = stratified_sample(
        ORDERS.clean(raw_orders), strata, ORDERS.key, get_size, seed, population
    )
    return sample.withColumn("weight", ratio("stratum_rows", "sample_rows"))


def estimate_revenue(sample: DataFrame) -> DataFrame:
    """Extrapolate revenue per state using decimal arithmetic; exact for fully sampled states."""
    extrapolated = total("net_amount") * col("stratum_rows") / col("sample_rows")
    return (
        sample.groupBy("shipping_state", "stratum_rows", "sample_rows")
        .agg(extrapolated.cast(TOTAL).alias("estimated_revenue"))
        .withColumnsRenamed(
            {"stratum_rows": "total_orders", "sample_rows": "sample_orders"}
        )
    )
