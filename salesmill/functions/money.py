"""Exact monetary arithmetic, so results do not depend on row order or partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from salesmill.functions.columns import ColumnOrName, as_column

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def total(amount: ColumnOrName) -> Column:
    """Return the exact decimal sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0 and cast to the ``TOTAL`` decimal type."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def order_revenue_aggs(amount: ColumnOrName = "net_amount") -> list[Column]:
    """Return the ``total_orders`` and ``total_revenue`` aggregates. Assumes one row per order."""
    return [F.count("*").alias("total_orders"), total(amount).alias("total_revenue")]


def order_revenue_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up :func:`order_revenue_aggs` results to a coarser grain."""
    return [
        F.sum("total_orders").alias("total_orders"),
        total("total_revenue").alias("total_revenue"),
    ]


def rounded_mean(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``amount / count`` rounded half away from zero to cents; null unless count > 0.

    Decimal ``avg`` and decimal division both round to an intermediate precision first, which can
    cause double-rounding errors. Integer division in half cents rounds only once.
    """
    amount = as_column(amount).cast(TOTAL)
    count = as_column(count).cast("bigint")
    cents = when(
        count > 0, call_function("div", F.abs(amount) * 200 + count, count * 2)
    )
    return (when(amount < 0, -cents).otherwise(cents) * lit(Decimal("0.01"))).cast(
        AMOUNT
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
