"""Monthly revenue per region from operational sales, with incremental refresh of the report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from salesmill.functions.dates import year_and_month
from salesmill.functions.money import order_revenue_aggs, order_revenue_rollup_aggs
from salesmill.functions.text import code
from salesmill.plans.incremental.loads import IncrementalLoad, slice_tag
from salesmill.sources.stored import StoredTable
from salesmill.sources.workspace import Scratch

MONTH_KEYS = ("sale_year", "sale_month")
REGION_MONTH_KEYS = ("region", *MONTH_KEYS)


def counts_as_revenue() -> Column:
    """Return whether a sale is completed and has a date, a region and an amount. Never null."""
    has_required_fields = (
        isnotnull("sale_date") & isnotnull("region") & isnotnull("net_amount")
    )
    return col("status").eqNullSafe("Completed") & has_required_fields


def region_month_columns() -> list[Column]:
    """Return the report's grouping columns, aliased to match ``REGION_MONTH_KEYS``."""
    return [code("region").alias("region"), *year_and_month("sale_date", "sale")]


def region_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate the count and revenue of completed sales by region and month of the sale date."""
    return (
        sales.filter(counts_as_revenue())
        .groupBy(*region_month_columns())
        .agg(*order_revenue_aggs())
    )


def upsert_and_refresh(load: IncrementalLoad, report: StoredTable) -> None:
    """Upsert the pending slice and rewrite the affected months in ``report``.

    ``report`` is keyed by ``MONTH_KEYS`` and is built from the target if it does not exist yet. A
    month is affected if the old or new version of a changed sale contributes to it. Only changed
    sales are looked up, so a target bucketed by their key avoids a full scan. Their old values are
    subtracted from the report snapshot preceding this slice, so reapplying a slice is idempotent.
    """
    pending_range = load.pending()
    target = load.target
    tag = slice_tag(pending_range.after)
    report.ensure(
        region_revenue(target.ensure(load.source.read().limit(0)).read(before=tag))
    )
    if pending_range.is_empty:
        return
    target.merge(load.source.read_range(pending_range), tag=tag)

    changed_sales = target.read_tagged(tag)
    additions = region_revenue(target.lookup(changed_sales, load.key))
    retractions = _scale_measures(
        region_revenue(target.lookup(changed_sales, load.key, before=tag)), -1
    )
    # Zero deltas force a rewrite of months written by an interrupted attempt, even if the changed
    # sales no longer belong to them.
    zero_deltas = _scale_measures(region_revenue(changed_sales), 0)
    with Scratch(report.spark, "differences") as scratch:
        deltas = scratch.materialise(additions.union(retractions).union(zero_deltas))
        affected_rows = report.read(before=tag).join(
            deltas, list(MONTH_KEYS), "left_semi"
        )
        grouped = affected_rows.unionByName(deltas).groupBy(*REGION_MONTH_KEYS)
        updated_rows = grouped.agg(*order_revenue_rollup_aggs())
        updated_rows = updated_rows.withColumn("is_empty", col("total_orders") == 0)
        report.merge(updated_rows, removed="is_empty", tag=tag)
    load.finish(pending_range)


def _scale_measures(report: DataFrame, factor: int) -> DataFrame:
    measures = "total_orders", "total_revenue"
    return report.withColumns({name: col(name) * factor for name in measures})
