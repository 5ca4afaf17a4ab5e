"""Streaming jobs over incoming shop orders, order files and retail sales."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from salesmill.functions.columns import ColumnOrName
from salesmill.functions.dates import year_and_month
from salesmill.operators.cleaning import CleaningRules
from salesmill.operators.ranking import first_per_key, top_rows
from salesmill.plans.deliveries import parsing
from salesmill.plans.deliveries.loading import append_lines
from salesmill.plans.retail.reports import PRODUCT_KEYS, product_sort_order
from salesmill.plans.retail.rules import SALES
from salesmill.plans.shop.master import build_master
from salesmill.plans.shop.reports import monthly_report
from salesmill.plans.shop.rules import ORDERS
from salesmill.session import temporary_default_settings
from salesmill.sources.stored import StoredTable, empty_like
from salesmill.sources.workspace import (
    PARQUET_COMPRESSION_SETTINGS,
    Scratch,
    materialise,
)
from salesmill.streaming.runner import for_each_batch
from salesmill.streaming.state import IncrementalTotals, deduplicate_stream


def ingest_arriving_files(
    files: DataFrame,
    raw_orders: StoredTable,
    quarantine: StoredTable,
    file_log: StoredTable,
) -> DataStreamWriter:
    """Append the lines of each new ``file_id`` to the raw or quarantine table exactly once.

    Duplicates are detected from the file IDs alone, which are recorded in ``file_log``. File
    contents are therefore shuffled only when a new file appears more than once in a micro-batch.
    """
    empty_lines = parsing.parse_orders(empty_like(files))
    raw_orders.ensure(parsing.accepted(empty_lines))
    quarantine.ensure(parsing.rejected(empty_lines))

    def process_batch(batch: DataFrame, tag: str) -> None:
        if tag not in file_log.tags():
            file_log.append(batch.groupBy("file_id").count(), tag)
        file_ids = file_log.read_tagged(tag)
        seen = file_log.lookup(file_ids, "file_id", before=tag).withColumn(
            "is_known", lit(True)
        )
        batch_dups = file_ids.filter("count > 1").withColumn("is_known", lit(False))
        dup_ids = (
            seen.union(batch_dups)
            .groupBy("file_id")
            .agg(F.max("is_known").alias("is_known"))
        )
        with Scratch(file_log.spark, "repeats") as scratch:
            dup_ids = scratch.materialise(dup_ids)
            if not dup_ids.isEmpty():
                new_dups = batch.join(
                    dup_ids.filter("NOT is_known"), "file_id", "left_semi"
                )
                batch = batch.join(dup_ids, "file_id", "left_anti")
                batch = batch.union(first_per_key(new_dups, ["file_id"]))
            append_lines(batch, raw_orders, quarantine, tag)

    return for_each_batch(files, process_batch)


def maintain_master(
    raw_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    master: StoredTable,
) -> DataStreamWriter:
    """Upsert orders into ``master`` by ``order_id``, enriched with cleaned customers and products.

    A later duplicate that sorts first replaces the stored order, or deletes the order if that
    duplicate is invalid.
    """
    spark = master.spark
    customers, products = materialise(customers, "customers"), materialise(
        products, "products"
    )

    def enrich_orders(orders: DataFrame) -> DataFrame:
        flagged = orders.withColumn("is_invalid", ~ORDERS.is_valid(orders))
        return build_master(ORDERS.normalise(flagged), customers, products)

    def process_batch(batch: DataFrame, _: str) -> None:
        # Materialise the batch so that skew detection in the joins does not rerun the stateful
        # operator.
        with temporary_default_settings(spark, PARQUET_COMPRESSION_SETTINGS), Scratch(
            spark, "batch"
        ) as scratch:
            master.merge(
                enrich_orders(scratch.materialise(batch)), removed="is_invalid"
            )

    master.ensure(enrich_orders(empty_like(raw_orders)).drop("is_invalid"))
    return for_each_batch(deduplicate_stream(raw_orders, ORDERS.key), process_batch)


def track_top_products(
    raw_sales: DataFrame,
    ledger: StoredTable,
    totals: StoredTable,
    report: StoredTable,
    top_n: int = 10,
) -> DataStreamWriter:
    """Maintain the top retail products in ``report``; ``ledger`` is keyed by ``sale_id``.

    ``totals`` covers all products, so a product that drops out of the ranking can re-enter it.
    """
    entries = _build_ledger_entries(raw_sales, SALES, PRODUCT_KEYS, PRODUCT_KEYS)

    def rank(products: DataFrame) -> DataFrame:
        products = products.select(*PRODUCT_KEYS, "total_revenue", "total_orders")
        return top_rows(products, product_sort_order(), top_n)

    return _maintain_report(
        entries, IncrementalTotals(ledger, totals, PRODUCT_KEYS), rank, report
    )


def track_monthly_revenue(
    raw_orders: DataFrame, ledger: StoredTable, totals: StoredTable, report: StoredTable
) -> DataStreamWriter:
    """Maintain the shop's monthly revenue in ``report``; ``ledger`` is keyed by ``order_id``."""
    entries = _build_ledger_entries(
        raw_orders, ORDERS, [], year_and_month("order_date", "order")
    )
    aggregator = IncrementalTotals(ledger, totals, ("order_year", "order_month"))
    return _maintain_report(entries, aggregator, monthly_report, report)


def _build_ledger_entries(
    raw: DataFrame,
    rules: CleaningRules,
    columns: Sequence[str],
    group_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Deduplicate the stream by key into ledger entries. Invalid rows get a null ``net_amount``."""
    deduplicated = deduplicate_stream(rules.narrow(raw, columns), rules.key)
    valid_amount = when(rules.is_valid(deduplicated), col("net_amount"))
    entries = rules.normalise(deduplicated.withColumn("net_amount", valid_amount))
    return entries.select(rules.key, *group_by, "net_amount")


def _maintain_report(
    entries: DataFrame,
    aggregator: IncrementalTotals,
    build_report: Callable[[DataFrame], DataFrame],
    report: StoredTable,
) -> DataStreamWriter:
    """Apply each micro-batch of entries to the totals, then rebuild and overwrite the report."""

    def process_batch(batch: DataFrame, tag: str) -> None:
        aggregator.post(batch, tag)
        report.replace(build_report(aggregator.totals.read()))

    aggregator.open(empty_like(entries))
    report.ensure(build_report(aggregator.totals.read()))
    return for_each_batch(entries, process_batch)
