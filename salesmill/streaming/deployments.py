"""The standard configuration of each streaming job: its source and the tables it maintains."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from salesmill.plans.shop.rules import CUSTOMERS, PRODUCTS
from salesmill.sources.inputs import read_raw
from salesmill.sources.stored import StoredTable
from salesmill.streaming import change_feed, orders

WriterAndTable = tuple[DataStreamWriter, StoredTable]


@dataclass(frozen=True)
class Deployment:
    """A job's storage locations: ``folder`` for its tables and ``data_dir`` for static inputs."""

    spark: SparkSession
    folder: str
    data_dir: str

    def table(self, name: str, *keys: str, bucket_by: str | None = None) -> StoredTable:
        """Return the named table under the job's directory."""
        return StoredTable(self.spark, f"{self.folder}/{name}", keys, bucket_by)

    def ledger(self, key: str) -> StoredTable:
        """Return the table in which each micro-batch looks up the previous values of its keys."""
        return self.table("ledger", key, bucket_by=key)

    def fixed(self, table: str) -> DataFrame:
        """Read a static input, such as the initial snapshot for the change feed."""
        return read_raw(self.spark, self.data_dir, table)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    ``reads`` names the source table. ``wire`` takes a stream of that table and a deployment, and
    returns the stream writer and the result table.
    """

    reads: str
    wire: Callable[[DataFrame, Deployment], WriterAndTable]


def _build_order_files_job(files: DataFrame, site: Deployment) -> WriterAndTable:
    raw_orders, quarantine, file_log = map(
        site.table, ("raw_orders", "quarantine", "taken_files")
    )
    return (
        orders.ingest_arriving_files(files, raw_orders, quarantine, file_log),
        raw_orders,
    )


def _build_sales_master_job(raw_orders: DataFrame, site: Deployment) -> WriterAndTable:
    master = site.table("sales_master", "order_id")
    customers = CUSTOMERS.clean(site.fixed(CUSTOMERS.table), stored=True)
    products = PRODUCTS.clean(site.fixed(PRODUCTS.table))
    return orders.maintain_master(raw_orders, customers, products, master), master


def _build_monthly_revenue_job(
    raw_orders: DataFrame, site: Deployment
) -> WriterAndTable:
    ledger = site.ledger("order_id")
    totals = site.table("month_totals")
    report = site.table("monthly_revenue")
    return orders.track_monthly_revenue(raw_orders, ledger, totals, report), report


def _build_top_products_job(sales: DataFrame, site: Deployment) -> WriterAndTable:
    ledger = site.ledger("sale_id")
    totals = site.table("product_totals")
    report = site.table("top_products")
    return orders.track_top_products(sales, ledger, totals, report), report


def _build_change_copy_job(changes: DataFrame, site: Deployment) -> WriterAndTable:
    target = site.table("changes")
    return change_feed.copy_changes(changes, target), target


def _build_current_sales_job(changes: DataFrame, site: Deployment) -> WriterAndTable:
    replica = site.table("current_sales", "sale_id")
    return (
        change_feed.replicate_sales(changes, site.fixed("source_sales"), replica),
        replica,
    )


def _build_region_revenue_job(changes: DataFrame, site: Deployment) -> WriterAndTable:
    snapshot = site.fixed("source_sales")
    ledger = site.ledger("sale_id")
    report = site.table("region_revenue")
    return change_feed.track_region_revenue(changes, snapshot, ledger, report), report


def _build_hourly_changes_job(changes: DataFrame, site: Deployment) -> WriterAndTable:
    report = site.table("hourly_changes", "hour_start")
    return (
        change_feed.monitor_hourly_changes(changes, site.table("log"), report),
        report,
    )


def _build_overdue_sales_job(changes: DataFrame, site: Deployment) -> WriterAndTable:
    watchlist = site.table("watchlist", "sale_id")
    alerts = site.table("overdue_sales")
    log = site.table("log", bucket_by="sale_id")
    latest_commit = site.table("clock")
    return (
        change_feed.alert_overdue(changes, log, latest_commit, watchlist, alerts),
        alerts,
    )


STREAM_JOBS = {
    "order-files": StreamJob("order_files", _build_order_files_job),
    "sales-master": StreamJob("shop_orders", _build_sales_master_job),
    "monthly-revenue": StreamJob("shop_orders", _build_monthly_revenue_job),
    "top-products": StreamJob("retail_sales", _build_top_products_job),
    "change-copy": StreamJob("source_changes", _build_change_copy_job),
    "current-sales": StreamJob("source_changes", _build_current_sales_job),
    "region-revenue": StreamJob("source_changes", _build_region_revenue_job),
    "hourly-changes": StreamJob("source_changes", _build_hourly_changes_job),
    "overdue-sales": StreamJob("source_changes", _build_overdue_sales_job),
}
