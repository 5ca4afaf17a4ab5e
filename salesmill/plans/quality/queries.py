"""Predefined data quality checks that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.quality import anomalies, profiles, rejects
from salesmill.plans.retail.rules import SALES
from salesmill.plans.shop.master import read_master
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.plans.shop.validation import find_unreadable_registration_dates
from salesmill.sources.inputs import read_clean, read_raw
from salesmill.sources.workspace import create_temp_folder

CLEANED_TABLES = (ORDERS, CUSTOMERS, PRODUCTS, SALES)
LABEL_COLUMNS = {
    ORDERS.table: ("status", "shipping_state"),
    SALES.table: ("status", "category", "region", "sales_rep", "customer_segment"),
}


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by the cleaning rule that rejects them, and quarantine them for review."""
    tables = [
        (rules, read_raw(spark, data_dir, rules.table)) for rules in CLEANED_TABLES
    ]
    return rejects.quarantine_rejects(tables, create_temp_folder(spark, "rejects"))


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicate orders and flag those where an invalid row displaces a valid one."""
    return rejects.find_conflicting_duplicates(
        ORDERS, read_raw(spark, data_dir, ORDERS.table)
    )


def unmatched_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs in cleaned orders that the cleaned dimensions lack, and why."""
    orders = read_clean(spark, data_dir, ORDERS)
    unmatched_customers, unmatched_products = (
        rejects.find_unmatched_keys(
            orders, dimension, rules, read_raw(spark, data_dir, rules.table)
        )
        for dimension, rules in (("customer", CUSTOMERS), ("product", PRODUCTS))
    )
    return unmatched_customers.unionByName(unmatched_products)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue totals across the four shop reports."""
    return rejects.reconcile_reports(read_master(spark, data_dir, "shipping_state"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for each column of the four raw inputs."""
    return profiles.profile_columns(
        {
            rules.table: read_raw(spark, data_dir, rules.table)
            for rules in CLEANED_TABLES
        }
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent label spellings that split report groups or fail to match status rules."""
    return profiles.find_label_variants(
        {
            table: read_raw(spark, data_dir, table).select(*columns)
            for table, columns in LABEL_COLUMNS.items()
        }
    )


def registration_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned customers whose registration date is present but cannot be parsed.

    If any are found, :func:`salesmill.plans.shop.validation.clean_customers` fails in strict
    mode.
    """
    return find_unreadable_registration_dates(
        read_raw(spark, data_dir, CUSTOMERS.table)
    )


def sale_period_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retail revenue booked under a year and month that do not match the sale date."""
    return anomalies.find_sale_period_mismatches(read_clean(spark, data_dir, SALES))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose per-unit amount is an outlier for the product, e.g. data entry errors."""
    return anomalies.find_amount_outliers(
        read_clean(spark, data_dir, ORDERS, "quantity")
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with a spike or sharp drop in a region's retail revenue."""
    return anomalies.find_daily_revenue_anomalies(read_clean(spark, data_dir, SALES))
