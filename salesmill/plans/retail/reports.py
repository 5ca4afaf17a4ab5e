"""Reports built from cleaned retail sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, asc, col, desc, lag, when

from salesmill.functions.dates import month_start
from salesmill.functions.money import order_revenue_aggs, ratio, rounded_mean, total
from salesmill.operators.joins import null_safe_join
from salesmill.operators.ordered import with_dense_rank
from salesmill.operators.ranking import top_per_group
from salesmill.sources.workspace import materialise

# The booking period comes from the year and month columns, which may not match sale_date.
REGION_PERIOD_KEYS = ("region", "sale_year", "sale_month")
PRODUCT_KEYS = ("product_name", "category")


def product_sort_order() -> list[Column]:
    """Return the product sort order: revenue descending, then name and category ascending."""
    return [desc("total_revenue"), *map(asc, PRODUCT_KEYS)]


def region_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return order count and revenue per region and booking period."""
    period_totals = sales.groupBy(*REGION_PERIOD_KEYS).agg(*order_revenue_aggs())
    return period_totals.orderBy("sale_year", "sale_month", "region")


def top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue, grouped by normalised name and raw category."""
    product_totals = sales.groupBy(*PRODUCT_KEYS).agg(*order_revenue_aggs())
    product_totals = product_totals.select(
        *PRODUCT_KEYS, "total_revenue", "total_orders"
    )
    return product_totals.orderBy(*product_sort_order()).limit(count)


def rep_scorecard(sales: DataFrame) -> DataFrame:
    """Return revenue, order count and unrounded mean discount per sales representative.

    Rows with a null ``sales_rep`` form their own group.
    """
    return (
        sales.groupBy("sales_rep")
        .agg(*order_revenue_aggs(), _mean_discount())
        .select("sales_rep", "total_revenue", "total_orders", "avg_discount")
        .orderBy(desc("total_revenue"), "sales_rep")
    )


def segment_summary(sales: DataFrame) -> DataFrame:
    """Return order count, revenue and rounded means per segment, including null and Unknown."""
    return (
        sales.groupBy("customer_segment")
        .agg(
            *order_revenue_aggs(),
            rounded_mean(F.sum("net_amount"), F.count("*")).alias("avg_order_value"),
            rounded_mean(F.sum("discount_pct"), F.count("discount_pct")).alias(
                "avg_discount"
            ),
        )
        .orderBy(desc("total_revenue"), "customer_segment")
    )


def top_products_by_region_month(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products per region and booking period, with their revenue share."""
    product_totals = sales.groupBy(*REGION_PERIOD_KEYS, *PRODUCT_KEYS).agg(
        *order_revenue_aggs()
    )
    product_totals = materialise(product_totals, "product_periods")
    period_totals = product_totals.groupBy(*REGION_PERIOD_KEYS).agg(
        total("total_revenue").alias("period_revenue")
    )
    top_products_df = top_per_group(
        product_totals, REGION_PERIOD_KEYS, product_sort_order(), count
    )
    return null_safe_join(top_products_df, period_totals, REGION_PERIOD_KEYS).select(
        *REGION_PERIOD_KEYS,
        "position",
        *PRODUCT_KEYS,
        "total_orders",
        "total_revenue",
        ratio("total_revenue", "period_revenue").alias("revenue_share"),
    )


def rep_monthly_ranking(sales: DataFrame) -> DataFrame:
    """Rank representatives per region and calendar month, including the previous month's rank.

    The number of representatives grows with the business, so the ranking for each region and
    month is distributed across tasks.
    """
    monthly_totals = (
        sales.filter(col("sales_rep").isNotNull())
        .groupBy("region", month_start("sale_date").alias("month_start"), "sales_rep")
        .agg(*order_revenue_aggs(), _mean_discount())
    )
    ranked_df = with_dense_rank(
        materialise(monthly_totals, "rep_months"),
        ["region", "month_start"],
        "total_revenue",
        spread_by=["sales_rep"],
        rank="revenue_rank",
    ).withColumn("revenue_rank", col("revenue_rank").cast("int"))
    rep_window = Window.partitionBy("region", "sales_rep").orderBy("month_start")
    sold_last_month = lag("month_start").over(rep_window) == add_months(
        "month_start", -1
    )
    return ranked_df.withColumn(
        "previous_rank", when(sold_last_month, lag("revenue_rank").over(rep_window))
    )


def _mean_discount() -> Column:
    return ratio(F.sum("discount_pct"), F.count("discount_pct")).alias("avg_discount")
