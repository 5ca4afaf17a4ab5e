"""Streaming shop job that loads CSV orders from a landing directory into the master and reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from salesmill.operators.joins import star_join
from salesmill.plans.deliveries import parsing
from salesmill.plans.deliveries.loading import deciding_lines
from salesmill.plans.shop import reports
from salesmill.plans.shop.master import align_join_key_types
from salesmill.plans.shop.refresh import REPORTS, build_report_tables
from salesmill.session import run_concurrently
from salesmill.sources.catalog import ensure_namespace, replace_tables
from salesmill.sources.stored import StoredTable, empty_like
from salesmill.sources.workspace import Scratch
from salesmill.streaming.runner import (
    read_csv_file_stream,
    for_each_batch,
    run_available,
)

_REPORTED_COLUMNS = (
    "customer_id",
    "order_date",
    "net_amount",
    "shipping_state",
    "customer_segment",
    "product_name",
    "category",
)


def initialize_master(master: StoredTable, initial_rows: DataFrame) -> None:
    """Create the master table from ``initial_rows`` if it does not exist.

    Bucketing only speeds up lookups of previously merged lines. The initial rows are never looked
    up, so they are written without bucketing.
    """
    StoredTable(master.spark, master.path).ensure(initial_rows)


def process_landing_folder(
    landing_dir: str,
    customers: DataFrame,
    products: DataFrame,
    master: StoredTable,
    quarantine: StoredTable,
    checkpoint_dir: str,
    namespace: str,
    table_format: str = "parquet",
) -> None:
    """Ingest the files that have arrived since the last run, then overwrite the four reports.

    ``master`` is keyed by ``order_id``; ``customers`` and ``products`` must already be cleaned.
    Each order keeps its latest line by arrival order, so an older file that lands late never
    overwrites newer data. Malformed lines go to ``quarantine``. Distinct customer counts cannot be
    updated from a micro-batch alone, so the reports are rebuilt once per run from a subset of the
    master's columns.
    """
    spark = master.spark
    files = read_csv_file_stream(spark, landing_dir)
    quarantine.ensure(parsing.rejected(parsing.parse_orders(empty_like(files))))

    def process_batch(batch: DataFrame, tag: str) -> None:
        with Scratch(spark, "parsed_lines") as batch_scratch:
            lines = batch_scratch.materialise(parsing.parse_orders(batch))
            orders = deciding_lines(lines).drop("file_id")
            enriched = star_join(*align_join_key_types(orders, *dimensions))
            writes = [
                lambda: master.merge(enriched, removed="is_invalid", version="place")
            ]
            if tag not in quarantine.tags():
                writes.append(lambda: quarantine.append(parsing.rejected(lines), tag))
            run_concurrently(spark, *writes)

    with Scratch(spark, "shop_dimensions") as scratch:
        dimensions = scratch.materialise(customers), scratch.materialise(products)
        run_available(spark, for_each_batch(files, process_batch), checkpoint_dir)
    ensure_namespace(spark, namespace)
    builders = {**REPORTS, "state_running_revenue": _build_nonempty_states_report}
    with Scratch(spark, "reported_orders") as scratch:
        snapshot = scratch.materialise(master.read().select(*_REPORTED_COLUMNS))
        replace_tables(build_report_tables(snapshot, namespace, builders), table_format)


def _build_nonempty_states_report(master: DataFrame) -> DataFrame:
    """Build the running revenue report by state.

    An empty string is not a valid partition value, so empty states are excluded like null ones.
    """
    return reports.state_running_revenue(
        master.filter(col("shipping_state") != ""), stored=True
    )
