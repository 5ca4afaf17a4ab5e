"""Load a large backlog in resumable daily batches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, when

from salesmill.functions.money import coalesce_zero
from salesmill.operators.accounting import union_all
from salesmill.plans.incremental.loads import IncrementalLoad
from salesmill.sources.stored import StoredTable
from salesmill.sources.tables import (
    TimestampRange,
    timestamp_ntz_literal,
    as_timestamp_ntz,
)
from salesmill.sources.workspace import Scratch

# Batches are keyed by their lower watermark, so a retry overwrites the earlier attempt's log row.
LOG_KEYS = ("lower_mark",)
WATERMARK_COLUMNS = ("lower_mark", "upper_mark")
TAG_PREFIX = "catch-up-"


def catch_up(
    load: IncrementalLoad, batch_log: StoredTable, amount_col: str = "net_amount"
) -> None:
    """Append the pending slice in one batch per calendar date, oldest first.

    Source and target are scanned once and staged, partitioned by date. For each date, the rows are
    appended, the batch is upserted into ``batch_log`` (keyed by ``LOG_KEYS``) and the watermark is
    advanced, in that order. An interrupted job resumes from the watermark and produces the same
    target, log and watermark as an uninterrupted run.
    """
    pending_range = load.pending()
    target = load.target
    pending_rows = _flag_pending_rows(load, pending_range)
    timestamp = as_timestamp_ntz(pending_rows, load.stamp)

    with Scratch(target.spark, "backlog") as scratch:
        with_batch_date = pending_rows.withColumn("batch_date", timestamp.cast("date"))
        staged = scratch.materialise(with_batch_date, partition_by=["batch_date"])
        batches = scratch.materialise(
            _summarise_batches(staged, timestamp, amount_col, pending_range.after)
        )
        batch_log.ensure(batches.limit(0))
        # Safe to collect: there is one row per calendar day, regardless of the backlog's size.
        for batch_date, *watermarks in sorted(
            batches.select("batch_date", *WATERMARK_COLUMNS).collect()
        ):
            in_batch = col("batch_date") == batch_date
            new_rows = staged.filter(in_batch & col("_is_new"))
            target.append(
                new_rows.drop("batch_date", "_is_new", "_counts"),
                f"{TAG_PREFIX}{batch_date}",
            )
            batch_log.merge(batches.filter(in_batch))
            load.finish(TimestampRange(load.stamp, *watermarks))


def _flag_pending_rows(
    load: IncrementalLoad, pending_range: TimestampRange
) -> DataFrame:
    """Flag the pending rows to append (``_is_new``) and to log as appended (``_counts``).

    Rows already appended by an interrupted attempt are not new, but are still counted in the log.
    """
    target = load.target
    version_keys = [load.key, load.stamp]
    pending_rows = load.slice_with_novelty(
        pending_range, target if target.exists() else None
    )
    min_tag = f"{TAG_PREFIX}{pending_range.after.date() if pending_range.after else ''}"
    attempt_tags = [
        tag for tag in target.tags() if tag.startswith(TAG_PREFIX) and tag >= min_tag
    ]
    if not attempt_tags:
        return pending_rows.withColumn("_counts", col("_is_new"))
    appended = union_all(
        target.read_tagged(tag).select(*version_keys) for tag in attempt_tags
    )
    joined = pending_rows.join(
        appended.distinct().withColumn("_own", lit(True)), version_keys, "left"
    )
    return joined.select(
        pending_rows["*"], coalesce("_own", "_is_new").alias("_counts")
    )


def _summarise_batches(
    staged: DataFrame,
    timestamp: Column,
    amount_col: str,
    initial_watermark: datetime | None,
) -> DataFrame:
    previous_watermark = lag(F.max(timestamp)).over(Window.orderBy("batch_date"))
    return staged.groupBy("batch_date").agg(
        coalesce(previous_watermark, timestamp_ntz_literal(initial_watermark)).alias(
            "lower_mark"
        ),
        F.max(timestamp).alias("upper_mark"),
        count("*").alias("slice_rows"),
        count_if("_counts").alias("appended_rows"),
        coalesce_zero(F.sum(when(col("_counts"), col(amount_col)))).alias(
            "appended_amount"
        ),
    )
