"""Shop revenue trends. Window functions run on daily or monthly aggregates per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    unix_date,
    when,
    year,
)

from salesmill.functions.dates import month_start, month_sequence, year_and_month
from salesmill.functions.money import (
    TOTAL,
    coalesce_zero,
    order_revenue_aggs,
    ratio,
    total,
)
from salesmill.functions.text import code, is_known
from salesmill.operators.ranking import running_total
from salesmill.plans.shop.rules import ORDERS
from salesmill.sources.workspace import materialise


def state_months(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by known shipping state and ``month_start``."""
    return (
        orders.filter(is_known("shipping_state"))
        .groupBy("shipping_state", month_start("order_date").alias("month_start"))
        .agg(*order_revenue_aggs())
    )


def state_revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per state.

    Each series runs from the state's first month to the latest month across all states.
    """
    monthly_totals = materialise(state_months(orders), "state_months")
    last_month = monthly_totals.agg(F.max("month_start")).scalar()
    date_spine = (
        monthly_totals.groupBy("shipping_state")
        .agg(F.min("month_start").alias("first_month"))
        .withColumn("last_month", last_month)
        .select(
            "shipping_state",
            explode(month_sequence("first_month", "last_month")).alias("month_start"),
        )
    )
    gap_filled_df = date_spine.join(
        monthly_totals, ["shipping_state", "month_start"], "left"
    ).select(
        "shipping_state",
        "month_start",
        coalesce_zero("total_revenue").alias("total_revenue"),
    )
    state_window = Window.partitionBy("shipping_state").orderBy("month_start")
    previous_month_revenue = lag("total_revenue", 1).over(state_window)
    previous_year_revenue = lag("total_revenue", 12).over(state_window)

    def compute_growth_rate(baseline: Column) -> Column:
        return ratio(col("total_revenue") - baseline, F.abs(baseline))

    return gap_filled_df.withColumns(
        {
            "previous_month_revenue": previous_month_revenue,
            "previous_year_revenue": previous_year_revenue,
            "month_growth": compute_growth_rate(previous_month_revenue),
            "year_growth": compute_growth_rate(previous_year_revenue),
            "year_to_date_revenue": running_total(
                "total_revenue",
                ["shipping_state", year("month_start")],
                ["month_start"],
            ),
        }
    )


def product_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Return daily revenue per product with rolling totals over 7 and 28 calendar days."""
    daily_totals = orders.groupBy("product_id", "order_date").agg(
        count("*").alias("day_orders"), total("net_amount").alias("day_revenue")
    )
    product_window = Window.partitionBy("product_id").orderBy("_day")
    window_7d = product_window.rangeBetween(-6, 0)
    window_28d = product_window.rangeBetween(-27, 0)
    rolling_columns = {
        "revenue_7_days": F.sum("day_revenue").over(window_7d).cast(TOTAL),
        "revenue_28_days": F.sum("day_revenue").over(window_28d).cast(TOTAL),
        "orders_28_days": F.sum("day_orders").over(window_28d),
    }
    return (
        daily_totals.withColumn("_day", unix_date("order_date"))
        .withColumns(rolling_columns)
        .drop("_day")
    )


def order_status_rates(raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute cancellation and return rates per category and month.

    Covers all complete, deduplicated orders. Unlike the cleaning rules, status matching ignores
    surrounding whitespace as well as case.
    """
    orders = ORDERS.survivors(ORDERS.narrow(raw_orders, []))
    is_cancelled = code("status") == "CANCELLED"
    is_returned = code("status") == "RETURNED"
    count_aggs = {
        "total_orders": count("*"),
        "cancelled_orders": count_if(is_cancelled),
        "returned_orders": count_if(is_returned),
    }
    amount_aggs = {
        "cancelled_amount": F.sum(when(is_cancelled, col("net_amount"))),
        "returned_amount": F.sum(when(is_returned, col("net_amount"))),
    }
    return (
        orders.filter(ORDERS.is_complete(orders))
        .groupBy("product_id", *year_and_month("order_date", "order"))
        .agg(
            *[
                measure.alias(name)
                for name, measure in (count_aggs | amount_aggs).items()
            ]
        )
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("category", "order_year", "order_month")
        .agg(
            *[F.sum(name).alias(name) for name in count_aggs],
            *[coalesce_zero(F.sum(name)).alias(name) for name in amount_aggs],
        )
        .withColumn("cancel_rate", ratio("cancelled_orders", "total_orders"))
        .withColumn("return_rate", ratio("returned_orders", "total_orders"))
    )
