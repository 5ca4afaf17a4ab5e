"""Predefined product analytics queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.products import affinity, assortment
from salesmill.plans.retail.rules import SALES
from salesmill.plans.shop.rules import ORDERS, PRODUCTS
from salesmill.sources.inputs import read_clean


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category's products to ABC classes by revenue."""
    return assortment.assign_abc_classes(
        read_clean(spark, data_dir, ORDERS), read_clean(spark, data_dir, PRODUCTS)
    )


def channel_product_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shop and retail revenue by product and month."""
    return assortment.compare_channel_revenue(
        read_clean(spark, data_dir, ORDERS),
        read_clean(spark, data_dir, PRODUCTS),
        read_clean(spark, data_dir, SALES),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that customers order on the same day, for bundles and cross-selling."""
    return affinity.find_co_purchased_pairs(read_clean(spark, data_dir, ORDERS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products in customers' purchase histories."""
    return affinity.frequent_product_sets(read_clean(spark, data_dir, ORDERS))


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over transitions between customers' consecutive purchases."""
    return affinity.compute_product_page_rank(read_clean(spark, data_dir, ORDERS))
