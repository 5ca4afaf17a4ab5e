"""Predefined retail queries over a data directory. Tables are saved to a temporary namespace."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.retail import reports
from salesmill.plans.retail.refresh import refresh_retail
from salesmill.plans.retail.rules import SALES
from salesmill.sources.catalog import create_temp_namespace
from salesmill.sources.inputs import read_clean, read_raw, register_raw


def retail_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full retail job on a catalog table and return row counts and revenue per stage."""
    namespace = create_temp_namespace(spark, "retail")
    return refresh_retail(
        spark, register_raw(spark, data_dir, SALES.table, namespace), namespace
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, completed sales with all required fields and normalised labels."""
    return SALES.clean(read_raw(spark, data_dir, SALES.table))


def region_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retail revenue per region."""
    return reports.region_monthly_revenue(read_clean(spark, data_dir, SALES))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten retail products with the most revenue."""
    return reports.top_products(read_clean(spark, data_dir, SALES))


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and mean discount per sales representative."""
    return reports.rep_scorecard(read_clean(spark, data_dir, SALES))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, mean order value and mean discount per customer segment."""
    return reports.segment_summary(read_clean(spark, data_dir, SALES))


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per region and month, with their revenue share."""
    return reports.top_products_by_region_month(read_clean(spark, data_dir, SALES))


def rep_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales representatives per region and month, including the previous month's rank."""
    return reports.rep_monthly_ranking(read_clean(spark, data_dir, SALES))
