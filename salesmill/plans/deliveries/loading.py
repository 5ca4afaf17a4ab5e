"""Jobs that load delivered order files into stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from salesmill.functions.dates import year_and_month
from salesmill.functions.money import order_revenue_aggs
from salesmill.operators.accounting import find_restated_groups
from salesmill.operators.ranking import first_per_key
from salesmill.plans.deliveries.parsing import (
    ORDER_COLUMNS,
    accepted,
    parse_orders,
    rejected,
)
from salesmill.plans.shop.rules import ORDERS
from salesmill.session import run_concurrently
from salesmill.sources.stored import StoredTable
from salesmill.sources.workspace import Scratch, materialise

ARRIVAL_ORDER = ("arrived_at", "file_id", "line_no")


def ingest_files(
    files: DataFrame, raw_orders: StoredTable, quarantine: StoredTable, batch_id: str
) -> None:
    """Append well-formed lines to ``raw_orders`` and malformed lines to ``quarantine``.

    ``batch_id`` identifies this delivery. Loading is idempotent: a retry writes only what the
    previous attempt did not complete. Completed deliveries are tracked in a separate control
    table, so neither compaction nor retention can cause a duplicate load.
    """
    spark = raw_orders.spark
    load_log = StoredTable(spark, f"{raw_orders.path}/_deliveries")
    if (
        load_log.exists()
        and not load_log.read().filter(col("delivery") == batch_id).isEmpty()
    ):
        return
    append_lines(files, raw_orders, quarantine, batch_id)
    load_log.append(
        spark.range(1, numPartitions=1).select(lit(batch_id).alias("delivery"))
    )


def append_lines(
    files: DataFrame, raw_orders: StoredTable, quarantine: StoredTable, tag: str
) -> None:
    """Append parsed lines to the two tables, skipping any whose recent writes include ``tag``."""
    with Scratch(raw_orders.spark, "parsed_lines") as scratch:
        lines = scratch.materialise(parse_orders(files))
        writes = [
            partial(table.append, df, tag)
            for table, df in (
                (raw_orders, accepted(lines)),
                (quarantine, rejected(lines)),
            )
            if tag not in table.tags()
        ]
        run_concurrently(raw_orders.spark, *writes)


def merge_files(files: DataFrame, orders: StoredTable) -> None:
    """Merge the latest delivered line for each ``order_id`` into the cleaned ``orders``.

    A valid line upserts the order and records its ``file_id``. A cancelled or incomplete line
    deletes it. Malformed lines are ignored. The table tracks the latest line applied to each
    order, so merges are idempotent and files can be applied in any order.
    """
    orders.merge(
        deciding_lines(parse_orders(files)), removed="is_invalid", version="place"
    )


def revenue_impact(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Dry-run :func:`merge_files` and return the months whose orders or revenue would change."""

    def agg_monthly(df: DataFrame) -> DataFrame:
        return df.groupBy(*year_and_month("order_date", "order")).agg(
            *order_revenue_aggs()
        )

    columns = "order_id", "order_date", "net_amount"
    lines = deciding_lines(parse_orders(files)).select(*columns, "is_invalid")
    lines = materialise(lines, "deciding_lines")
    orders = materialise(orders.select(*columns), "order_amounts")
    unchanged = orders.join(lines, "order_id", "left_anti")
    merged = unchanged.unionByName(lines.filter(~col("is_invalid")).select(*columns))
    return find_restated_groups(
        agg_monthly(orders), agg_monthly(merged), ["order_year", "order_month"]
    )


def deciding_lines(parsed: DataFrame) -> DataFrame:
    """Return each order's latest well-formed line, cleaned, with ``place`` and ``is_invalid``."""
    lines = accepted(parsed, "arrived_at").filter(col("order_id").isNotNull())
    latest = first_per_key(lines, ["order_id"], [desc(name) for name in ARRIVAL_ORDER])
    latest = ORDERS.normalise(latest.withColumn("is_invalid", ~ORDERS.is_valid(latest)))
    version = struct(*ARRIVAL_ORDER).alias("place")
    return latest.select(*ORDER_COLUMNS, ORDERS.stamp, "file_id", "is_invalid", version)
