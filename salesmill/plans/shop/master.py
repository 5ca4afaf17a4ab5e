"""The master table: one row per cleaned order, enriched with customer and product attributes."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif

from salesmill.functions.money import order_revenue_aggs
from salesmill.operators.joins import star_join
from salesmill.operators.ranking import top_rows
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.sources.catalog import replace_table
from salesmill.sources.inputs import read_raw

PREVIEW_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "customer_segment",
    "product_name",
    "category",
    "net_amount",
    "status",
    "shipping_state",
)


def build_master(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join cleaned orders to customers and products. Unmatched orders get null attributes.

    If provided, ``census`` is used to detect hot keys, such as a shared guest account.
    """
    dimensions = [(customers, "customer_id"), (products, "product_id")]
    return star_join(orders, dimensions, ["order_id"], census)


def align_join_key_types(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> tuple[DataFrame, list[tuple[DataFrame, str]]]:
    """Return the fact and dimension tables, casting join keys to string where types differ."""
    dimensions = []
    for dimension, key in ((customers, CUSTOMERS.key), (products, PRODUCTS.key)):
        if dimension.schema[key].dataType != orders.schema[key].dataType:
            string_key = col(key).cast("string")
            orders = orders.withColumn(key, string_key)
            dimension = dimension.withColumn(key, string_key)
        dimensions.append((dimension, key))
    return orders, dimensions


def read_master(spark: SparkSession, data_dir: str, *order_columns: str) -> DataFrame:
    """Build the master from a data directory, keeping at least ``order_columns`` (default: all)."""
    processed_at = datetime.now(timezone.utc)
    raw_orders = read_raw(spark, data_dir, ORDERS.table)
    return build_master(
        ORDERS.clean(
            ORDERS.narrow(raw_orders, order_columns or raw_orders.columns), processed_at
        ),
        CUSTOMERS.clean(read_raw(spark, data_dir, CUSTOMERS.table), processed_at),
        PRODUCTS.clean(read_raw(spark, data_dir, PRODUCTS.table), processed_at),
        census=raw_orders,
    )


def get_latest_orders(master: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest orders, numbered from 1, breaking date ties by descending order ID."""
    sort_order = [desc("order_date"), desc("order_id")]
    return top_rows(master.select(*PREVIEW_COLUMNS), sort_order, count)


def publish_by_state(
    master: DataFrame, table_name: str, table_format: str = "parquet"
) -> DataFrame:
    """Replace ``table_name`` with the master, partitioned by state, and return partition metrics.

    Null and empty states share one partition, which reads back as null.
    """
    saved_df = replace_table(
        master, table_name, table_format, partition_by=["shipping_state"]
    )
    return saved_df.groupBy(
        nullif("shipping_state", lit("")).alias("shipping_state")
    ).agg(
        *order_revenue_aggs(),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
