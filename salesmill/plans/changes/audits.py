"""Audit the change feed's impact on revenue and the changes a watermark-based load would miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from salesmill.functions.dates import month_start
from salesmill.functions.money import TOTAL, total
from salesmill.operators.accounting import find_restated_groups
from salesmill.plans.incremental.revenue import (
    REGION_MONTH_KEYS,
    counts_as_revenue,
    region_month_columns,
    region_revenue,
)


def revenue_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the regions and months whose completed sales or revenue differ between snapshots."""
    return find_restated_groups(
        region_revenue(before), region_revenue(after), REGION_MONTH_KEYS
    )


def revenue_as_reported(history: DataFrame) -> DataFrame:
    """Return totals per region and month, as of the end of each month in which they changed.

    ``history`` is the sales version history. ``reported_month`` is null for the snapshot's totals.
    Each version is added to its group at ``valid_from`` and subtracted at ``valid_to``, so one
    running sum gives every month-end state without copying the table for each month.
    """

    def build_event(timestamp_column: str, sign: int) -> Column:
        month = month_start(col(timestamp_column).cast("date")).alias("reported_month")
        return struct(month, lit(sign).alias("sign"))

    running_window = Window.partitionBy(*REGION_MONTH_KEYS).orderBy("reported_month")
    return (
        history.filter(counts_as_revenue())
        .select(
            "*",
            inline(array(build_event("valid_from", 1), build_event("valid_to", -1))),
        )
        .filter((col("sign") > 0) | col("reported_month").isNotNull())
        .groupBy(*region_month_columns(), "reported_month")
        .agg(
            F.sum("sign").alias("orders_change"),
            total(col("net_amount") * col("sign")).alias("revenue_change"),
        )
        .filter((col("orders_change") != 0) | (col("revenue_change") != 0))
        .withColumn("total_orders", F.sum("orders_change").over(running_window))
        .withColumn(
            "total_revenue", F.sum("revenue_change").over(running_window).cast(TOTAL)
        )
    )


def late_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Count, per commit date, the changes missed by a load using the previous night's watermark.

    These are deletes and writes whose ``updated_at`` is null or at or before the watermark. The
    oldest late timestamp shows how much lookback the load would have needed.
    """
    late_timestamp = when(col("updated_at") <= col("mark"), col("updated_at"))
    return (
        _with_nightly_watermark(snapshot, changes)
        .groupBy("commit_date", "mark")
        .agg(
            count("*").alias("total_changes"),
            count_if("is_delete").alias("deletes"),
            count_if(~col("is_delete") & isnull("updated_at")).alias(
                "unstamped_writes"
            ),
            count(late_timestamp).alias("late_writes"),
            F.min(late_timestamp).alias("oldest_late_stamp"),
        )
    )


def lookback_coverage(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Count late writes by the minimum lookback, in whole days, a nightly load needs to read them.

    ``recovered_share`` is the cumulative fraction of late writes recovered by that lookback.
    """
    lateness = col("mark") - col("updated_at")
    days = call_function("div", lateness, expr("INTERVAL 1 DAY")) + 1
    by_lookback = Window.orderBy("lookback_days")
    full_window = by_lookback.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    late_count = F.sum("late_writes")
    return (
        _with_nightly_watermark(snapshot, changes)
        .filter(col("updated_at") <= col("mark"))
        .groupBy(days.cast("int").alias("lookback_days"))
        .agg(count("*").alias("late_writes"))
        .withColumn(
            "recovered_share",
            late_count.over(by_lookback) / late_count.over(full_window),
        )
    )


def _with_nightly_watermark(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Deduplicate changes and add the watermark: the max ``updated_at`` committed on prior days."""
    changes = changes.select(
        "change_id",
        "is_delete",
        col("committed_at").cast("date").alias("commit_date"),
        when(~col("is_delete"), col("updated_at")).alias("updated_at"),
    )
    # Snapshot rows have a null commit date, so they sort first.
    prior_days = Window.orderBy("commit_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        changes.unionByName(snapshot.select("updated_at"), allowMissingColumns=True)
        .groupBy("commit_date")
        .agg(F.max(F.max("updated_at")).over(prior_days).alias("mark"))
    )
    # One watermark per calendar day is small enough to broadcast.
    return changes.distinct().join(broadcast(watermarks), "commit_date")
