"""Customer activity over time: running spend, cohort retention and active customer counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from salesmill.functions.dates import month_number, month_start
from salesmill.functions.money import TOTAL, ratio, total
from salesmill.operators.ordered import with_window_columns
from salesmill.operators.ranking import running_total

ORDER_SEQUENCE = ("order_date", "order_id")


def running_spend(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add cumulative spend and days since the previous order."""
    orders = orders.select("order_id", "customer_id", "order_date", "net_amount")
    numbered = with_window_columns(
        orders,
        ["customer_id"],
        ORDER_SEQUENCE,
        sums={"order_number": lit(1), "running_spend": "net_amount"},
        previous={"previous_date": "order_date"},
    )
    return numbered.select(
        *orders.columns,
        "order_number",
        col("running_spend").cast(TOTAL),
        datediff("order_date", "previous_date").alias("days_since_previous"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers and revenue per monthly cohort, by months since the first order."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = (
        orders.groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(total("net_amount").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"),
            total("revenue").alias("total_revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
        "total_revenue",
        running_total("total_revenue", ["cohort_month"], ["months_since"]).alias(
            "cumulative_revenue"
        ),
    )


def rolling_active_customers(
    orders: DataFrame, window_days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Return exact counts of new, daily active and rolling active customers per order date.

    Each order date opens an activity interval that ends after the window length or on the
    customer's next order date, whichever is first. Emitting +1 at its start and -1 at its end makes
    the running sum by date the distinct count, without exploding orders into one row per day.
    """
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    gap = datediff(lead("order_date").over(by_day), "order_date")
    intervals = (
        orders.select("customer_id", "order_date")
        .distinct()
        .withColumns(
            {
                "gap": least(gap, lit(max(window_days))),
                "is_new": row_number().over(by_day) == 1,
            }
        )
        .groupBy("order_date", "gap")
        .agg(count("*").alias("customers"), count_if("is_new").alias("newcomers"))
    )

    def build_event(days: int) -> Column:
        event_date = date_add("order_date", least("gap", lit(days)))
        return struct(event_date.alias("order_date"), lit(days).alias("ends"))

    def sum_events(column: str, days: int) -> Column:
        return F.sum(when(col("ends") == days, col(column)).otherwise(0))

    # "ends" is 0 for an interval's start event and the window length for its end events.
    events = inline(array(*map(build_event, (0, *window_days))))
    running_window = Window.orderBy("order_date")
    active_counts = [
        F.sum(sum_events("customers", 0) - sum_events("customers", days))
        .over(running_window)
        .alias(f"active_{days}_days")
        for days in window_days
    ]
    return (
        intervals.select(events, "customers", "newcomers")
        .groupBy("order_date")
        .agg(
            sum_events("newcomers", 0).alias("new_customers"),
            sum_events("customers", 0).alias("active_1_day"),
            *active_counts,
        )
        .filter(col("active_1_day") > 0)
    )
