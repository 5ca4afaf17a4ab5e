"""Streaming jobs over the change data capture (CDC) feed of the operational sales table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from salesmill.functions.dates import hour_start
from salesmill.operators.joins import lookup_join
from salesmill.operators.ranking import first_per_key
from salesmill.plans.changes.feed import COMMIT_ORDER, FEED_COLUMNS, write_changes
from salesmill.plans.incremental.revenue import (
    REGION_MONTH_KEYS,
    counts_as_revenue,
    region_month_columns,
)
from salesmill.sources.stored import StoredTable, empty_like
from salesmill.sources.tables import timestamp_ntz_literal, build_range_filter
from salesmill.sources.workspace import Scratch
from salesmill.streaming.runner import for_each_batch
from salesmill.streaming.state import IncrementalTotals, track_latest_changes


def copy_changes(changes: DataFrame, target: StoredTable) -> DataStreamWriter:
    """Append every change to ``target`` exactly once, no matter how late it is redelivered."""
    target.ensure(empty_like(changes))
    return for_each_batch(changes, lambda batch, _: append_new_changes(batch, target))


def append_new_changes(batch: DataFrame, target: StoredTable) -> None:
    """Deduplicate the batch and append the changes that are not already in ``target``.

    Deduplicating against the target keeps the stream stateless. Only target IDs within the batch's
    ``change_id`` range are read.
    """
    seen = target.read().filter(build_range_filter(batch, "change_id"))
    unseen = first_per_key(batch, ["change_id"], ["change_id"]).join(
        seen, "change_id", "left_anti"
    )
    target.append(unseen)


def replicate_sales(
    changes: DataFrame, snapshot: DataFrame, replica: StoredTable
) -> DataStreamWriter:
    """Maintain ``replica``, keyed by ``sale_id``, as the snapshot with all changes applied."""
    replica.ensure(snapshot)
    return for_each_batch(
        track_latest_changes(changes, "sale_id"),
        lambda latest, _: write_changes(replica, latest),
    )


def track_region_revenue(
    changes: DataFrame, snapshot: DataFrame, ledger: StoredTable, report: StoredTable
) -> DataStreamWriter:
    """Maintain monthly revenue per region in ``report``; ``ledger`` is keyed by ``sale_id``."""

    def to_entries(sales: DataFrame) -> DataFrame:
        revenue = when(counts_as_revenue() & ~col("is_delete"), col("net_amount"))
        return sales.select(
            "sale_id", *region_month_columns(), revenue.alias("net_amount")
        )

    aggregator = IncrementalTotals(ledger, report, REGION_MONTH_KEYS)
    aggregator.open(to_entries(snapshot.withColumn("is_delete", lit(False))))
    return for_each_batch(
        to_entries(track_latest_changes(changes, "sale_id")), aggregator.post
    )


def monitor_hourly_changes(
    changes: DataFrame,
    log: StoredTable,
    report: StoredTable,
    lag: timedelta = timedelta(hours=1),
) -> DataStreamWriter:
    """Maintain hourly volume and timestamp quality metrics in ``report``, keyed by ``hour_start``.

    An exact distinct count of sales needs all changes for the hour, so changes are stored in
    ``log`` and the hours affected by each micro-batch are recomputed from it.
    """
    events = changes.select(
        *FEED_COLUMNS,
        "sale_id",
        "updated_at",
        hour_start("committed_at").alias("hour_start")
    )
    report.ensure(compute_hourly_metrics(empty_like(events), lag))
    log.ensure(empty_like(events))

    def process_batch(batch: DataFrame, _: str) -> None:
        append_new_changes(batch, log)
        range_filter = build_range_filter(batch, "hour_start")
        # Small enough to broadcast: at most one row per hour.
        affected_hours = broadcast(batch.select("hour_start").distinct())
        affected = (
            log.read()
            .filter(range_filter)
            .join(affected_hours, "hour_start", "left_semi")
        )
        report.merge(compute_hourly_metrics(affected, lag))

    return for_each_batch(events, process_batch)


def compute_hourly_metrics(events: DataFrame, lag: timedelta) -> DataFrame:
    """Count changes, distinct sales, deletes, and missing or lagging timestamps per hour.

    ``events`` must already be deduplicated.
    """
    is_write = ~col("is_delete")
    is_lagging = col("updated_at") < col("committed_at") - lit(lag)
    return events.groupBy("hour_start").agg(
        count("*").alias("total_changes"),
        count_distinct("sale_id").alias("sales_touched"),
        count_if("is_delete").alias("deletes"),
        count_if(is_write & isnull("updated_at")).alias("unstamped_writes"),
        count_if(is_write & is_lagging).alias("lagging_writes"),
    )


def alert_overdue(
    changes: DataFrame,
    log: StoredTable,
    latest_commit: StoredTable,
    watchlist: StoredTable,
    alerts: StoredTable,
    pending_timeout: timedelta = timedelta(weeks=1),
) -> DataStreamWriter:
    """Maintain ``alerts`` with the sales whose first pending interval exceeded ``pending_timeout``.

    A late change can move an interval's start to before any change seen so far, so each sale's
    full history is needed. That history is unbounded, so it is stored in ``log`` rather than in
    per-key state. Intervals are recomputed only for the sales in a micro-batch, reading only their
    buckets of the log. ``watchlist``, keyed by ``sale_id``, holds the intervals that were settled
    late or are still open, and ``latest_commit`` holds the latest commit timestamp.
    """
    is_pending = ~col("is_delete") & col("status").eqNullSafe("Pending")
    events = changes.select(
        "sale_id", *COMMIT_ORDER, is_pending.alias("is_pending"), "region", "net_amount"
    )
    log.ensure(empty_like(events))
    latest_commit.ensure(empty_like(events).select("committed_at"))
    for table in (watchlist, alerts):
        table.ensure(find_first_pending_intervals(empty_like(events)))
    deadline = col("pending_since") + lit(pending_timeout)

    def process_batch(batch: DataFrame, _: str) -> None:
        with Scratch(log.spark, "histories") as scratch:
            batch = scratch.materialise(
                first_per_key(batch, ["change_id"], ["change_id"])
            )
            history = scratch.materialise(
                log.lookup(batch.select("sale_id").distinct(), "sale_id")
            )
            new_events = scratch.materialise(
                batch.join(history, "change_id", "left_anti")
            )
            log.append(new_events)
            intervals = find_first_pending_intervals(history.unionByName(new_events))
            is_on_time = col("settled_at") <= deadline
            watchlist.merge(
                intervals.withColumn("in_time", is_on_time), removed="in_time"
            )
            commit_times = latest_commit.read().union(batch.select("committed_at"))
            latest_commit.replace(
                commit_times.agg(F.max("committed_at").alias("committed_at"))
            )
        # Measure open intervals in event time, up to the feed's latest commit.
        end = coalesce(
            "settled_at", timestamp_ntz_literal(latest_commit.newest("committed_at"))
        )
        alerts.replace(watchlist.read().filter(end > deadline))

    return for_each_batch(events, process_batch)


def find_first_pending_intervals(events: DataFrame) -> DataFrame:
    """Return each sale's first pending change and the time of its next non-pending one, if any."""
    first_pending = first_per_key(
        events.filter("is_pending"), ["sale_id"], COMMIT_ORDER
    )
    commit_position = struct(*COMMIT_ORDER)
    starts = first_pending.select("sale_id", commit_position.alias("start"))
    settled = (
        lookup_join(
            events.filter("NOT is_pending"),
            starts,
            ["sale_id"],
            ["change_id"],
            how="inner",
        )
        .filter(commit_position > col("start"))
        .groupBy("sale_id")
        .agg(F.min("committed_at").alias("settled_at"))
    )
    pending_since = col("committed_at").alias("pending_since")
    return first_pending.join(settled, "sale_id", "left").select(
        "sale_id", "region", "net_amount", pending_since, "settled_at"
    )
