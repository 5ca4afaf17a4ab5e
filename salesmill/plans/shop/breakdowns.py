"""Multidimensional shop revenue aggregates and order value distributions."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when, year

from salesmill.functions.money import order_revenue_aggs, order_revenue_rollup_aggs
from salesmill.operators.joins import lookup_join
from salesmill.operators.ordered import exact_quantiles
from salesmill.operators.skew import repartition_by_keys
from salesmill.sources.workspace import materialise

PERCENTILES = (25, 50, 90, 99)


def revenue_cube(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of customers, orders and revenue over year, state, category and segment.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over (8, 4, 2 and 1, in that
    order). Each customer has one segment, so distinct customer counts are additive across segments.
    Only the other three dimensions are expanded per customer, giving 8 grouping sets instead of 16.
    Per-customer aggregates are materialised and counted first to bound the rows each task expands.
    """
    dimensions = ["order_year", "shipping_state", "category"]
    categories = products.select("product_id", "category")
    customer_totals = (
        lookup_join(orders, categories, ["product_id"], ["order_id"])
        .withColumn("order_year", year("order_date"))
        .groupBy("customer_id", *dimensions)
        .agg(*order_revenue_aggs())
    )
    customer_totals = materialise(customer_totals, "customer_cells")
    expanded_row_count = customer_totals.count() * 2 ** len(dimensions)
    # Repartition both sides, or the join would inherit the partitioning of cleaned customers.
    customer_totals, segments = (
        repartition_by_keys(df, "customer_id", expands_to=expanded_row_count)
        for df in (customer_totals, customers.select("customer_id", "customer_segment"))
    )
    customer_totals = customer_totals.join(segments, "customer_id", "left")
    segment_totals = (
        _with_subtotals(
            customer_totals.withColumn("rolled_up", lit(0)),
            dict(zip(dimensions, (8, 4, 2))),
        )
        .groupBy("customer_id", "rolled_up", *dimensions, "customer_segment")
        .agg(*order_revenue_rollup_aggs())
        .groupBy("rolled_up", *dimensions, "customer_segment")
        .agg(count("*").alias("total_customers"), *order_revenue_rollup_aggs())
    )
    return (
        _with_subtotals(segment_totals, {"customer_segment": 1})
        .groupBy("rolled_up", *dimensions, "customer_segment")
        .agg(
            F.sum("total_customers").alias("total_customers"),
            *order_revenue_rollup_aggs(),
        )
    )


def _with_subtotals(df: DataFrame, dimension_bits: dict[str, int]) -> DataFrame:
    """Explode each row into one row per grouping set, setting rolled-up dimensions to null.

    Unlike ``cube``, this preserves the input partitioning, so the expanded rows are not shuffled.
    """
    masks = [0]
    for bit in dimension_bits.values():
        masks += [mask + bit for mask in masks]
    rolled_up = explode(array(*[col("rolled_up") + mask for mask in masks]))
    masked_columns = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in dimension_bits.items()
    }
    return df.withColumn("rolled_up", rolled_up).withColumns(masked_columns)


def order_value_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact order value percentiles per segment and year, including null and Unknown."""
    segments = customers.select("customer_id", "customer_segment")
    enriched_orders = lookup_join(orders, segments, ["customer_id"], ["order_id"])
    return exact_quantiles(
        enriched_orders.withColumn("order_year", year("order_date")),
        ["customer_segment", "order_year"],
        "net_amount",
        {f"p{k}": Fraction(k, 100) for k in PERCENTILES},
        count="total_orders",
    )
