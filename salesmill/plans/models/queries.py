"""Predefined models over a data directory. Predictive models hold out the latest orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.models import demand, propensity, recommendations, segments
from salesmill.plans.retail.rules import SALES
from salesmill.plans.shop.master import read_master
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.sources.inputs import read_clean

HALF_YEAR_HOLDOUT_START = date(2024, 7, 1)
YEAR_HOLDOUT_START = date(2024, 1, 1)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quantity sold varies with the discount for each retail category."""
    return demand.discount_response(read_clean(spark, data_dir, SALES, "quantity"))


def state_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per shipping state for July to December 2024, with actuals."""
    orders = read_clean(spark, data_dir, ORDERS, "shipping_state")
    return demand.state_revenue_forecast(orders, HALF_YEAR_HOLDOUT_START)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by buying behaviour."""
    return segments.cluster_customers_by_value(read_clean(spark, data_dir, ORDERS))


def segment_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every customer's segment so that the segment report can include Unknown customers."""
    return segments.impute_segments(
        read_clean(spark, data_dir, CUSTOMERS),
        read_clean(spark, data_dir, ORDERS, "discount_pct"),
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again in the second half of 2024."""
    orders = read_clean(spark, data_dir, ORDERS)
    return propensity.repeat_purchase_scores(orders, HALF_YEAR_HOLDOUT_START)


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability of each order from 2024 onwards."""
    master = read_master(spark, data_dir, "payment_method")
    return propensity.predict_return_risk(master, YEAR_HOLDOUT_START)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer, excluding those they bought before July 2024."""
    return recommendations.recommend_products(
        read_clean(spark, data_dir, ORDERS),
        read_clean(spark, data_dir, PRODUCTS),
        HALF_YEAR_HOLDOUT_START,
    )
