"""Apply new customer and product exports to a saved master table without reading raw orders."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from salesmill.functions.columns import as_column
from salesmill.operators.cleaning import CleaningRules
from salesmill.operators.joins import star_join
from salesmill.plans.shop import reports
from salesmill.plans.shop.master import align_join_key_types
from salesmill.plans.shop.refresh import MASTER, REPORTS, build_report_tables
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.session import run_concurrently
from salesmill.sources.catalog import TableReplacement, replace_tables
from salesmill.sources.workspace import Scratch, materialise

DIMENSION_REPORTS = {
    name: REPORTS[name] for name in ("segment_ranking", "product_ranking")
}
UNCHANGED = "none"


def update_dimensions(
    raw_customers: DataFrame,
    raw_products: DataFrame,
    namespace: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Replace the master's customer and product columns and rebuild the two dependent reports.

    Returns the orders whose customer or product was ``gained``, ``lost`` or ``changed``, with their
    old and new segment and category. No orders are added or removed, and unchanged dimension rows
    keep their processing timestamp. If a write fails, all three tables are left unchanged.

    Attributes are compared per customer and product rather than per order, so the master is
    written once and its old attributes are never shuffled with the orders.
    """
    spark = raw_customers.sparkSession
    processed_at = datetime.now(timezone.utc)
    master = spark.table(f"{namespace}.{MASTER}")
    # In the master, each source table's columns end with its processing timestamp.
    end_offsets = [
        master.columns.index(rules.stamp) + 1 for rules in (ORDERS, CUSTOMERS, PRODUCTS)
    ]
    customer_columns = master.columns[end_offsets[0] : end_offsets[1]]
    product_columns = master.columns[end_offsets[1] : end_offsets[2]]
    cleaned_dimensions = CUSTOMERS.clean(raw_customers, processed_at), PRODUCTS.clean(
        raw_products, processed_at
    )
    master, [(new_customers, _), (new_products, _)] = align_join_key_types(
        master, *cleaned_dimensions
    )
    orders = master.drop(*customer_columns, *product_columns)

    with Scratch(spark, "new_dimensions") as scratch:
        customers, products = run_concurrently(
            spark,
            lambda: scratch.materialise(
                _diff_dimension(master, customer_columns, new_customers, CUSTOMERS)
            ),
            lambda: scratch.materialise(
                _diff_dimension(master, product_columns, new_products, PRODUCTS)
            ),
        )
        affected_orders = materialise(
            _find_reclassified_orders(orders, customers, products), "reclassified"
        )
        customers, products = (
            df.drop("_old", "_change") for df in (customers, products)
        )
        builders = {
            "segment_ranking": partial(reports.segment_ranking, customers=customers),
            "product_ranking": partial(reports.product_ranking, products=products),
        }
        updated_master = star_join(
            orders, [(customers, CUSTOMERS.key), (products, PRODUCTS.key)]
        )
        # Replace the master last, so a retry after an interrupted run still reads the old version.
        report_tables = build_report_tables(orders, namespace, builders)
        replace_tables(
            [*report_tables, TableReplacement(f"{namespace}.{MASTER}", updated_master)],
            table_format,
        )
    return affected_orders


def _diff_dimension(
    master: DataFrame, old_columns: list[str], new_df: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Return the new dimension rows and removed IDs, with ``_old`` attributes and ``_change`` type.

    A column missing from either export is treated as null in that export.
    """

    def is_unchanged(column: str) -> Column:
        old_value = col("_old")[column] if column in old_columns else lit(None)
        return old_value.eqNullSafe(
            as_column(column) if column in new_df.columns else lit(None)
        )

    old_df = master.filter(isnotnull(rules.stamp))
    old_df = old_df.select(
        rules.key, struct(*map(as_column, old_columns)).alias("_old")
    )
    old_timestamp = col("_old")[rules.stamp]
    new_timestamp = col(rules.stamp)
    attributes = sorted({*old_columns, *new_df.columns} - {rules.key, rules.stamp})
    change_type = (
        when(old_timestamp.isNull(), "gained")
        .when(new_timestamp.isNull(), "lost")
        .when(array_contains(array(*map(is_unchanged, attributes)), False), "changed")
        .otherwise(UNCHANGED)
    )
    timestamp = when(col("_change") == UNCHANGED, old_timestamp).otherwise(
        new_timestamp
    )
    joined_df = new_df.join(old_df.dropDuplicates([rules.key]), rules.key, "full")
    return joined_df.withColumn("_change", change_type).withColumn(
        rules.stamp, timestamp
    )


def _find_reclassified_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    customer_changes = customers.select(
        CUSTOMERS.key,
        col("_change").alias("customer_change"),
        col("_old.customer_segment").alias("old_segment"),
        col("customer_segment").alias("new_segment"),
    )
    product_changes = products.select(
        PRODUCTS.key,
        col("_change").alias("product_change"),
        col("_old.category").alias("old_category"),
        col("category").alias("new_category"),
    )
    change_columns = ["customer_change", "product_change"]
    label_columns = "old_segment", "new_segment", "old_category", "new_category"
    return (
        star_join(
            orders, [(customer_changes, CUSTOMERS.key), (product_changes, PRODUCTS.key)]
        )
        .select("order_id", "net_amount", *change_columns, *label_columns)
        .fillna(UNCHANGED, change_columns)
        .filter(array(*change_columns) != lit([UNCHANGED] * 2))
    )
