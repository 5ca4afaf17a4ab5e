"""Predefined approximate queries over a data directory. Any tables they write are temporary."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.estimates import samples, sketches
from salesmill.plans.retail.rules import SALES
from salesmill.plans.shop.rules import ORDERS
from salesmill.sources.inputs import read_clean, read_raw
from salesmill.sources.stored import create_temp_table


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per state and month, and estimate distinct counts at every grain."""
    summaries = create_temp_table(spark, "reach_summaries")
    orders = read_clean(spark, data_dir, ORDERS, "shipping_state")
    summaries.replace(sketches.reach_summaries(orders))
    return sketches.customer_reach(summaries.read())


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per region and month."""
    return sketches.sale_value_quantiles(read_clean(spark, data_dir, SALES))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that appear in at least 1% of raw orders, e.g. guest accounts."""
    raw_orders = read_raw(spark, data_dir, ORDERS.table)
    return sketches.find_heavy_hitters(raw_orders, ["customer_id", "product_id"])


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a weighted order sample stratified by shipping state, and estimate revenue from it."""
    sample = create_temp_table(spark, "order_sample")
    sample.replace(samples.sample_by_state(read_raw(spark, data_dir, ORDERS.table)))
    return samples.estimate_revenue(sample.read())
