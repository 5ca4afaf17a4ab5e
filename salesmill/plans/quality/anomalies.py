"""Anomaly detection for records that pass cleaning."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    month,
    stddev,
    when,
    year,
)

from salesmill.functions.columns import first_matching_name
from salesmill.functions.dates import date_sequence, year_and_month
from salesmill.functions.money import (
    coalesce_zero,
    order_revenue_aggs,
    ratio,
    rounded_mean,
    total,
)
from salesmill.operators.joins import lookup_join
from salesmill.operators.ordered import exact_quantiles
from salesmill.sources.workspace import materialise


def find_sale_period_mismatches(sales: DataFrame) -> DataFrame:
    """Aggregate retail sales whose booking year or month is null or differs from the sale date."""
    same_year = col("sale_year").eqNullSafe(year("sale_date"))
    same_month = col("sale_month").eqNullSafe(month("sale_date"))
    return (
        sales.filter(~(same_year & same_month))
        .groupBy(
            "region", "sale_year", "sale_month", *year_and_month("sale_date", "date")
        )
        .agg(*order_revenue_aggs())
    )


def find_amount_outliers(
    orders: DataFrame, min_orders: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find orders whose unit amount is more than ``iqr_multiplier`` IQRs outside the quartiles.

    Quartiles are exact and per product. Products with fewer than ``min_orders`` orders are skipped.
    """
    unit_amounts = orders.filter(col("quantity") > 0).select(
        "order_id",
        "product_id",
        "net_amount",
        rounded_mean("net_amount", "quantity").alias("unit_amount"),
    )
    unit_amounts = materialise(unit_amounts, "unit_amounts")
    quartiles = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    product_quartiles = exact_quantiles(
        unit_amounts, ["product_id"], "unit_amount", quartiles, count="orders"
    )
    product_quartiles = materialise(
        product_quartiles.filter(col("orders") >= min_orders), "quartiles"
    )

    amount, lower, upper = map(col, ("unit_amount", *quartiles))
    margin = (upper - lower) * iqr_multiplier
    direction = first_matching_name(
        {"high": amount > upper + margin, "low": amount < lower - margin}
    )
    return (
        lookup_join(
            unit_amounts, product_quartiles, ["product_id"], ["order_id"], how="inner"
        )
        .select(*unit_amounts.columns, *quartiles, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def find_daily_revenue_anomalies(
    sales: DataFrame, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Find days on which the absolute z-score of a region's revenue exceeds ``threshold``.

    The baseline is the preceding ``baseline_days`` days. Days without sales count as 0, so a feed
    outage shows up as a revenue drop.
    """
    daily_revenue = sales.groupBy("region", "sale_date").agg(
        total("net_amount").alias("revenue")
    )
    region_window = Window.partitionBy("region").orderBy("sale_date")
    # Fill date gaps by expanding each sale date through the day before the next one.
    fill_end = coalesce(
        date_sub(lead("sale_date").over(region_window), 1), col("sale_date")
    )
    gap_filled = (
        daily_revenue.withColumn("through", fill_end)
        .withColumn("day", explode(date_sequence("sale_date", "through")))
        .select(
            "region",
            col("day").alias("sale_date"),
            coalesce_zero(when(col("day") == col("sale_date"), col("revenue"))).alias(
                "day_revenue"
            ),
        )
    )
    baseline = region_window.rowsBetween(-baseline_days, -1)
    revenue = col("day_revenue")
    has_full_baseline = count("*").over(baseline) == baseline_days
    has_variance = F.min(revenue).over(baseline) < F.max(revenue).over(baseline)
    return (
        gap_filled.withColumns(
            {
                "baseline_mean": F.sum(revenue).over(baseline).cast("double")
                / baseline_days,
                "baseline_deviation": when(
                    has_full_baseline & has_variance, stddev(revenue).over(baseline)
                ),
            }
        )
        .withColumn(
            "z_score", ratio(revenue - col("baseline_mean"), "baseline_deviation")
        )
        .filter(F.abs("z_score") > threshold)
    )
