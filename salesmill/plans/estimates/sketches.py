"""Fixed-size sketches that are merged across tasks to avoid shuffling rows."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from salesmill.functions.dates import year_and_month
from salesmill.functions.money import AMOUNT
from salesmill.functions.text import is_known
from salesmill.plans.retail.reports import REGION_PERIOD_KEYS

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of about 0.8%.
REACH_PRECISION = 14
# KLL sketches of this size have a rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4000


def reach_summaries(orders: DataFrame) -> DataFrame:
    """Compute an exact order count and a customer HLL sketch per known shipping state and month."""
    return (
        orders.filter(is_known("shipping_state"))
        .groupBy("shipping_state", *year_and_month("order_date", "order"))
        .agg(
            count("*").alias("total_orders"),
            hll_sketch_agg("customer_id", REACH_PRECISION).alias("customers"),
        )
    )


def customer_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct customers per state and month, state and year, state, and overall."""
    grain = (
        when(grouping("shipping_state") == 1, "all")
        .when(grouping("order_year") == 1, "state")
        .when(grouping("order_month") == 1, "state_year")
        .otherwise("state_month")
    )
    keys = ["shipping_state", "order_year", "order_month"]
    return (
        summaries.rollup(*keys)
        .agg(
            grain.alias("grain"),
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select("grain", *keys, "total_orders", "approx_customers")
    )


def sale_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the sale amount per region and booking period.

    Amounts are sketched as integer cents because a double cannot represent every amount exactly.
    """
    cents = (col("net_amount") * 100).cast("bigint")
    sketches = sales.groupBy(*REGION_PERIOD_KEYS).agg(
        count("*").alias("total_orders"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )

    def get_percentile(percentile: int) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (
            (quantile_cents * lit(Decimal("0.01"))).cast(AMOUNT).alias(f"p{percentile}")
        )

    return sketches.select(
        *REGION_PERIOD_KEYS, "total_orders", *map(get_percentile, percentiles)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find non-null values in the ID ``columns`` with a relative frequency of at least ``support``.

    The first pass keeps 2 / support counters per column and has no false negatives. The second
    counts only those candidates, which removes false positives and makes ``approx_rows`` exact.
    """
    candidates = df.freqItems(list(columns), support / 2).first()
    candidate_columns = [
        when(
            col(name).isin([value for value in values if value is not None]), col(name)
        )
        for name, values in zip(columns, candidates)
    ]
    counts = (
        df.select(*candidate_columns)
        .toDF(*columns)
        .unpivot([], None, "column_name", "key_id")
        .groupBy("column_name", "key_id")
        .agg(count("*").alias("approx_rows"))
    )
    frequency = col("approx_rows") / F.sum("approx_rows").over(
        Window.partitionBy("column_name")
    )
    return (
        counts.withColumn("_held", frequency)
        .filter(col("key_id").isNotNull() & (col("_held") >= support))
        .drop("_held")
    )
