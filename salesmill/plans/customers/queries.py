"""Predefined customer analytics queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.customers import activity, identity, value
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.sources.inputs import read_clean


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order history, revenue and top category for each cleaned customer."""
    return value.customer_summary(
        read_clean(spark, data_dir, ORDERS),
        read_clean(spark, data_dir, CUSTOMERS),
        read_clean(spark, data_dir, PRODUCTS),
    )


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, overall and within their segment."""
    return value.customer_ranking(
        read_clean(spark, data_dir, ORDERS), read_clean(spark, data_dir, CUSTOMERS)
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recency, frequency and monetary value (RFM) from 1 to 5, for campaign targeting."""
    return value.rfm_scores(read_clean(spark, data_dir, ORDERS))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and add cumulative spend and days since the previous order."""
    return activity.running_spend(read_clean(spark, data_dir, ORDERS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue per monthly cohort, by months since the first order."""
    return activity.cohort_retention(read_clean(spark, data_dir, ORDERS))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 30-day and 90-day active customer counts, and new customers per day."""
    return activity.rolling_active_customers(read_clean(spark, data_dir, ORDERS))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked transitively by shared emails or phone numbers."""
    return identity.identity_groups(
        read_clean(spark, data_dir, CUSTOMERS, "phone"),
        read_clean(spark, data_dir, ORDERS),
    )
