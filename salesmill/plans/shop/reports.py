"""The four standard shop reports.

``orders`` is either the master table or the cleaned orders, passed with the dimension table the
report needs. Each report aggregates before joining, so high-volume customers or products do not
cause skew. Window functions run only on aggregated rows: one per segment, product, or state and
month.

``stored`` orders have a known size, so they can be hash-bucketed by customer into slices of bounded
size. Grouping keys and partial sums are then shuffled once per slice instead of once per customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    isnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from salesmill.functions.columns import ColumnOrName
from salesmill.functions.dates import year_and_month
from salesmill.functions.money import (
    order_revenue_aggs,
    rounded_mean,
    order_revenue_rollup_aggs,
)
from salesmill.functions.text import is_known
from salesmill.operators.joins import lookup_join
from salesmill.operators.ranking import rank_descending, running_total
from salesmill.operators.skew import estimated_bytes

BYTES_PER_SLICE = 4 << 20


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value for each month with orders."""
    by_month = orders.groupBy(*year_and_month("order_date", "order"))
    return monthly_report(by_month.agg(*order_revenue_aggs()))


def monthly_report(months: DataFrame) -> DataFrame:
    """Build the monthly report from pre-aggregated monthly order counts and revenue."""
    months = months.select("order_year", "order_month", "total_revenue", "total_orders")
    return _with_avg_order_value(months).orderBy("order_year", "order_month")


def segment_ranking(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Rank known customer segments by revenue, excluding orders without a cleaned customer."""
    has_known_segment = is_known("customer_segment")
    if customers is None:
        customer_totals = _aggregate_per_customer(
            orders.filter(has_known_segment), "customer_segment"
        )
    else:
        segments = customers.filter(has_known_segment).select(
            "customer_id", "customer_segment"
        )
        customer_totals = _aggregate_per_customer(orders).join(segments, "customer_id")
    return (
        _roll_up(customer_totals, "customer_segment")
        .withColumn("revenue_rank", rank_descending("total_revenue"))
        .orderBy(desc("total_revenue"), "customer_segment")
    )


def product_totals(
    orders: DataFrame, products: DataFrame | None = None, stored: bool = False
) -> DataFrame:
    """Return customer count, order count and revenue per known product name and category.

    Products with the same name and category are aggregated together.
    """
    has_known_name = is_known("product_name")
    if products is None:
        sales = orders.filter(has_known_name)
    else:
        product_lookup = products.filter(has_known_name).select(
            "product_id", "product_name", "category"
        )
        sales = orders.select("order_id", "customer_id", "product_id", "net_amount")
        sales = lookup_join(
            sales, product_lookup, ["product_id"], ["order_id"], how="inner"
        )
    return _aggregate_measures(sales, ["product_name", "category"], stored)


def product_ranking(
    orders: DataFrame, products: DataFrame | None = None, stored: bool = False
) -> DataFrame:
    """Rank :func:`product_totals` by revenue within each category."""
    return (
        product_totals(orders, products, stored)
        .withColumn(
            "category_revenue_rank", rank_descending("total_revenue", ["category"])
        )
        .orderBy(desc("total_revenue"), "product_name", "category")
    )


def state_running_revenue(orders: DataFrame, stored: bool = False) -> DataFrame:
    """Return monthly measures per known shipping state, with cumulative revenue across years."""
    state_orders = orders.filter(is_known("shipping_state")).select(
        "customer_id",
        "net_amount",
        "shipping_state",
        *year_and_month("order_date", "order")
    )
    cumulative_revenue = running_total(
        "total_revenue", ["shipping_state"], ["order_year", "order_month"]
    )
    return (
        _aggregate_measures(
            state_orders, ["shipping_state", "order_year", "order_month"], stored
        )
        .withColumn("revenue_by_state", cumulative_revenue)
        .orderBy("order_year", "shipping_state", "order_month")
    )


def _aggregate_measures(orders: DataFrame, keys: list[str], stored: bool) -> DataFrame:
    """Aggregate the report measures by ``keys``.

    Each customer hashes to exactly one slice, so distinct counts are additive across slices.
    """
    if not stored:
        return _roll_up(_aggregate_per_customer(orders, *keys), *keys)
    orders = orders.select(*keys, "customer_id", "net_amount")
    num_slices = min(estimated_bytes(orders) // BYTES_PER_SLICE + 1, 2**62)
    slice_id = pmod(xxhash64("customer_id"), lit(num_slices))
    distinct_customers = size(collect_set("customer_id")) + F.max(
        isnull("customer_id")
    ).cast("int")
    slice_totals = orders.groupBy(*keys, slice_id).agg(
        distinct_customers.alias("buyers"), *order_revenue_aggs()
    )
    customers = F.sum("buyers").alias("total_customers")
    return _with_avg_order_value(
        slice_totals.groupBy(*keys).agg(customers, *order_revenue_rollup_aggs())
    )


def _aggregate_per_customer(orders: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return orders.groupBy(*keys, "customer_id").agg(*order_revenue_aggs())


def _roll_up(customer_totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals by ``keys``. One row per group and customer gives an exact distinct count."""
    customers = count("*").alias("total_customers")
    return _with_avg_order_value(
        customer_totals.groupBy(*keys).agg(customers, *order_revenue_rollup_aggs())
    )


def _with_avg_order_value(report: DataFrame) -> DataFrame:
    return report.withColumn(
        "avg_order_value", rounded_mean("total_revenue", "total_orders")
    )
