"""Demand models: discount response and monthly revenue forecasting."""

from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    when,
)

from salesmill.functions.dates import month_number
from salesmill.functions.money import coalesce_zero
from salesmill.functions.text import code
from salesmill.plans.shop.trends import state_months
from salesmill.sources.workspace import materialise

# Exponential decay factor per year of history, used when computing a state's revenue share.
YEARLY_DECAY = 0.8


def discount_response(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of quantity on discount per category, in one aggregation."""
    discount = col("discount_pct")
    quantity = col("quantity")
    discount_varies = F.min(discount) < F.max(discount)
    quantity_varies = F.min(quantity) < F.max(quantity)
    slope = when(quantity_varies, regr_slope(quantity, discount)).otherwise(0.0)
    return (
        sales.filter(discount.isNotNull() & quantity.isNotNull())
        .groupBy(code("category").alias("category"))
        .agg(
            count("*").alias("total_orders"),
            when(discount_varies, slope).alias("slope"),
            when(discount_varies, regr_intercept(quantity, discount)).alias(
                "intercept"
            ),
            when(discount_varies & quantity_varies, regr_r2(quantity, discount)).alias(
                "r_squared"
            ),
        )
    )


def state_revenue_forecast(
    orders: DataFrame, first_month: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast each state's revenue for ``horizon_months`` from ``first_month``, with actuals.

    A single state's monthly revenue is too noisy to estimate seasonality, so the forecast is
    top-down: seasonality and growth are estimated across all states, and the total is allocated by
    each state's long-run share. Only months before ``first_month`` are used for training.
    """
    first_month = first_month.replace(day=1)
    actuals = materialise(state_months(orders), "state_months")
    age = month_number(lit(first_month)) - month_number("month_start") - 1
    history = actuals.withColumn("age", age).filter(col("age") >= 0)
    # Safe to collect: there is one row per calendar month.
    totals = history.groupBy("age").agg(F.sum("total_revenue").cast("double")).collect()
    totals = dict(sorted(totals))

    weighted_total = sum(
        revenue * YEARLY_DECAY ** (months_ago // 12)
        for months_ago, revenue in totals.items()
    )
    weighted_revenue = col("total_revenue") * F.pow(
        YEARLY_DECAY, floor(col("age") / 12)
    )
    share = try_divide(
        F.sum(weighted_revenue.cast("decimal(28,4)")), lit(float(weighted_total))
    )
    overall_forecasts = [
        struct(
            add_months(lit(first_month), months_ahead).alias("month_start"),
            lit(_overall_forecast(totals, months_ahead)).alias("overall"),
        )
        for months_ahead in range(horizon_months)
    ]
    return (
        history.groupBy("shipping_state")
        .agg(coalesce(share, lit(0.0)).alias("share"))
        .select("*", inline(array(*overall_forecasts)))
        .join(actuals, ["shipping_state", "month_start"], "left")
        .select(
            "shipping_state",
            "month_start",
            coalesce_zero("total_revenue").alias("actual_revenue"),
            (col("share") * col("overall")).alias("forecast_revenue"),
        )
    )


def _overall_forecast(totals: dict[int, float], months_ahead: int) -> float:
    """Forecast revenue across all states from monthly totals keyed by age (0 is the latest month).

    Takes the median of the same calendar month in earlier years, each compounded forward at the
    median year-on-year growth rate. Medians keep both estimates robust to an outlier month. With
    less than a year of history, seasonality cannot be estimated and the monthly mean is used.
    """
    history_months = max(totals, default=0) + 1
    if history_months < 12:
        return sum(totals.values()) / history_months
    growth_rates = [
        revenue / totals[age + 12]
        for age, revenue in totals.items()
        if revenue > 0 and totals.get(age + 12, 0) > 0
    ]
    growth = median(growth_rates or [1.0])
    same_month_ages = range(11 - months_ahead % 12, history_months, 12)
    return median(
        totals.get(age, 0.0) * growth ** ((age + 1 + months_ahead) // 12)
        for age in same_month_ages
    )
