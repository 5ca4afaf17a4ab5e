"""Predefined queries over the change feed. Target tables are written to temporary directories."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.plans.changes import audits, feed
from salesmill.sources.inputs import read_raw
from salesmill.sources.stored import create_temp_table


def merge_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into a stored copy of the source table."""
    snapshot, changes = _read_snapshot_and_changes(spark, data_dir)
    target = create_temp_table(spark, "sales_copy", ["sale_id"])
    target.replace(snapshot)
    feed.merge_changes(target, changes)
    return target.read()


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every sale with its validity period, for point-in-time reporting."""
    history = create_temp_table(spark, "sale_history")
    history.replace(feed.version_history(*_read_snapshot_and_changes(spark, data_dir)))
    return history.read()


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how later corrections, returns and deletes restated monthly revenue per region."""
    snapshot, changes = _read_snapshot_and_changes(spark, data_dir)
    return audits.revenue_restatements(snapshot, feed.apply_changes(snapshot, changes))


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region as of each month end, to reproduce earlier reports."""
    return audits.revenue_as_reported(
        feed.version_history(*_read_snapshot_and_changes(spark, data_dir))
    )


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that a nightly watermark-based load would miss each day."""
    return audits.late_changes(*_read_snapshot_and_changes(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of late writes that a nightly load recovers for each lookback window."""
    return audits.lookback_coverage(*_read_snapshot_and_changes(spark, data_dir))


def _read_snapshot_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "source_sales"), read_raw(
        spark, data_dir, "source_changes"
    )
