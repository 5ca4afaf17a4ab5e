"""Predefined queries over order files. Target tables are written to temporary directories."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.deliveries import inspection, loading, parsing
from salesmill.plans.shop.rules import ORDERS
from salesmill.sources.inputs import read_clean, read_raw
from salesmill.sources.stored import create_temp_table


def order_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into one typed raw table, quarantining malformed lines."""
    raw_orders = create_temp_table(spark, "raw_orders")
    quarantine = create_temp_table(spark, "quarantine")
    loading.ingest_files(
        read_raw(spark, data_dir, "order_files"), raw_orders, quarantine, "all"
    )
    return raw_orders.read()


def order_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store malformed lines with their location and rejection reason, for the sender to fix."""
    quarantine = create_temp_table(spark, "quarantine")
    lines = parsing.parse_orders(read_raw(spark, data_dir, "order_files"))
    quarantine.replace(parsing.rejected(lines))
    return quarantine.read()


def order_files_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, showing where a single bad value changes the schema."""
    return inspection.infer_schemas(read_raw(spark, data_dir, "order_files"))


def order_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted and rejected lines, control total, header drift and duplicates per file."""
    return inspection.audit_files(read_raw(spark, data_dir, "order_files"))


def order_files_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files into the cleaned orders, applying inserts, updates and deletes."""
    orders = create_temp_table(spark, "orders", ["order_id"])
    orders.replace(ORDERS.clean(read_raw(spark, data_dir, ORDERS.table)))
    loading.merge_files(read_raw(spark, data_dir, "order_files"), orders)
    return orders.read().drop(ORDERS.stamp)


def order_files_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the files would restate monthly revenue, before closed months change."""
    files = read_raw(spark, data_dir, "order_files")
    return loading.revenue_impact(files, read_clean(spark, data_dir, ORDERS))
