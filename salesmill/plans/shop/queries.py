"""Predefined shop queries over a data directory. Tables are saved to a temporary namespace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.shop import breakdowns, master, reports, trends
from salesmill.plans.shop.refresh import MASTER, refresh_shop
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.session import run_concurrently
from salesmill.sources.catalog import replace_table, create_temp_namespace
from salesmill.sources.csv_files import write_csv
from salesmill.sources.inputs import read_clean, read_raw
from salesmill.sources.workspace import create_temp_folder


def ecommerce_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full shop job on three CSV exports and return row counts and revenue per stage."""
    export_dir = create_temp_folder(spark, "shop_exports")
    paths = {
        rules.table: f"{export_dir}/{rules.table}"
        for rules in (ORDERS, CUSTOMERS, PRODUCTS)
    }
    export_tasks = [
        partial(write_csv, read_raw(spark, data_dir, table), path, "gzip")
        for table, path in paths.items()
    ]
    run_concurrently(spark, *export_tasks)
    return refresh_shop(spark, *paths.values(), create_temp_namespace(spark, "shop"))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders with all required fields, excluding cancelled orders."""
    return ORDERS.clean(read_raw(spark, data_dir, ORDERS.table))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalised row per active customer who has a name and is aged 18 to 80."""
    return CUSTOMERS.clean(read_raw(spark, data_dir, CUSTOMERS.table))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalised row per product that has a name and a category and is not inactive."""
    return PRODUCTS.clean(read_raw(spark, data_dir, PRODUCTS.table))


def sales_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned orders, enriched with customer and product attributes."""
    return master.read_master(spark, data_dir)


def master_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the master as a catalog table and return the latest 100 orders."""
    table_name = f"{create_temp_namespace(spark, 'shop')}.{MASTER}"
    return master.get_latest_orders(
        replace_table(sales_master(spark, data_dir), table_name)
    )


def master_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the master partitioned by shipping state and return metrics for each partition."""
    table_name = f"{create_temp_namespace(spark, 'shop')}.{MASTER}"
    return master.publish_by_state(sales_master(spark, data_dir), table_name)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's monthly revenue trend."""
    return reports.monthly_revenue(read_clean(spark, data_dir, ORDERS))


def segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by revenue."""
    return reports.segment_ranking(
        read_clean(spark, data_dir, ORDERS), read_clean(spark, data_dir, CUSTOMERS)
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each category."""
    return reports.product_ranking(
        read_clean(spark, data_dir, ORDERS), read_clean(spark, data_dir, PRODUCTS)
    )


def state_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per shipping state, with a running total."""
    return reports.state_running_revenue(
        read_clean(spark, data_dir, ORDERS, "shipping_state")
    )


def state_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-on-month and year-on-year growth per shipping state, filling missing months."""
    return trends.state_revenue_growth(
        read_clean(spark, data_dir, ORDERS, "shipping_state")
    )


def product_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per product with trailing 7-day and 28-day totals."""
    return trends.product_rolling_revenue(read_clean(spark, data_dir, ORDERS))


def order_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation and return rates per category and month."""
    return trends.order_status_rates(
        read_raw(spark, data_dir, ORDERS.table), read_clean(spark, data_dir, PRODUCTS)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over year, shipping state, category and segment."""
    return breakdowns.revenue_cube(
        read_clean(spark, data_dir, ORDERS, "shipping_state"),
        read_clean(spark, data_dir, CUSTOMERS),
        read_clean(spark, data_dir, PRODUCTS),
    )


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles (p25, p50, p90, p99) per segment and year."""
    return breakdowns.order_value_percentiles(
        read_clean(spark, data_dir, ORDERS), read_clean(spark, data_dir, CUSTOMERS)
    )
