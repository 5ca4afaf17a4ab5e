"""Audit and reconciliation checks for incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from salesmill.functions.columns import first_matching_name, concat_matching_names
from salesmill.functions.money import coalesce_zero, total
from salesmill.plans.incremental.loads import LoadResult
from salesmill.sources.tables import timestamp_ntz_literal


def compare_watermarks(
    before: DataFrame, after: DataFrame, table_name: str, result: LoadResult
) -> DataFrame:
    """Compare all control table watermarks ``before`` and ``after`` a load of ``table_name``."""
    loaded_table = before.sparkSession.range(1, numPartitions=1).select(
        lit(table_name).alias("table_name")
    )
    is_loaded = (col("table_name") == table_name).cast("bigint")
    return (
        before.withColumnRenamed("last_loaded_at", "old_mark")
        .unionByName(after.withColumnRenamed("last_loaded_at", "new_mark"), True)
        .unionByName(loaded_table, True)
        .groupBy("table_name")
        .agg(F.max("old_mark").alias("old_mark"), F.max("new_mark").alias("new_mark"))
        .withColumn("slice_rows", is_loaded * result.slice_rows)
        .withColumn("appended_rows", is_loaded * result.appended_rows)
    )


def find_duplicate_loads(
    target: DataFrame,
    watermark: datetime | None,
    key_col: str = "sale_id",
    timestamp_col: str = "updated_at",
    amount_col: str = "net_amount",
) -> DataFrame:
    """Return the dates on which an append-only target has duplicate or partially loaded rows.

    Reports exact duplicates (``exact_copies``) and the amount they add, record versions (key and
    timestamp) with conflicting rows, and rows past the ``watermark`` left by an interrupted run.
    """
    duplicate_count = col("count") - 1
    is_past_watermark = col(timestamp_col) > timestamp_ntz_literal(
        watermark or datetime.min
    )
    versions = (
        target.groupBy(*target.columns)
        .count()
        .groupBy(key_col, timestamp_col)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("variants"),
            total(col(amount_col) * duplicate_count).alias("copied"),
        )
    )
    return (
        versions.groupBy(col(timestamp_col).cast("date").alias("stamp_date"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - col("variants")).alias("exact_copies"),
            coalesce_zero(F.sum("copied")).alias("copied_amount"),
            count_if(col("variants") > 1).alias("conflicting_versions"),
            F.sum(when(is_past_watermark, col("rows")).otherwise(0)).alias(
                "rows_past_mark"
            ),
        )
        .filter(greatest("exact_copies", "conflicting_versions", "rows_past_mark") > 0)
    )


def differences(
    source: DataFrame,
    target: DataFrame,
    key_col: str = "sale_id",
    amount_col: str = "net_amount",
) -> DataFrame:
    """Reconcile two tables with one row per key and return the keys that differ.

    ``finding`` is ``missing`` (not in the target), ``deleted`` (not in the source) or ``stale``,
    in which case ``differing_columns`` lists the mismatched columns.
    """
    joined = source.select(key_col, struct("*").alias("source")).join(
        target.select(key_col, struct("*").alias("target")), key_col, "full"
    )
    source_row = col("source")
    target_row = col("target")
    differing_cols = concat_matching_names(
        {
            name: ~source_row[name].eqNullSafe(target_row[name])
            for name in source.columns
        }
    )
    finding = first_matching_name(
        {
            "missing": target_row.isNull(),
            "deleted": source_row.isNull(),
            "stale": differing_cols.isNotNull(),
        }
    )
    return joined.select(
        key_col,
        finding.alias("finding"),
        when(finding == "stale", differing_cols).alias("differing_columns"),
        source_row[amount_col].alias("source_amount"),
        target_row[amount_col].alias("target_amount"),
    ).filter(col("finding").isNotNull())
