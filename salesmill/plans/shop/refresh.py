"""Shop refresh job that builds the master table and four report tables from three CSV exports."""

from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from salesmill.operators.accounting import Tally, collect_dataset_metrics
from salesmill.operators.joins import star_join
from salesmill.operators.skew import fits_broadcast
from salesmill.plans.shop import reports
from salesmill.plans.shop.master import align_join_key_types
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.plans.shop.validation import clean_customers
from salesmill.session import temporary_default_settings, run_concurrently
from salesmill.sources import schemas
from salesmill.sources.catalog import TableReplacement, ensure_namespace, replace_tables
from salesmill.sources.csv_files import read_csv_as_strings
from salesmill.sources.exports import Export
from salesmill.sources.stored import StoredTable
from salesmill.sources.workspace import PARQUET_COMPRESSION_SETTINGS, Scratch

Reports = Mapping[str, Callable[[DataFrame], DataFrame]]

MASTER = "sales_master"
REPORTS: Reports = {
    "monthly_revenue": reports.monthly_revenue,
    "segment_ranking": reports.segment_ranking,
    "product_ranking": partial(reports.product_ranking, stored=True),
    "state_running_revenue": partial(reports.state_running_revenue, stored=True),
}
PARTITION_COLUMNS = {"state_running_revenue": ("shipping_state",)}
# These columns are used in calculations, so like string columns they must keep their declared types.
CALCULATION_COLUMNS = ("order_date", "net_amount", "age")


class UnreadableExportsError(ValueError):
    """Raised when exports contain malformed rows, before any output table is modified.

    ``figures`` holds the ``row_count``, ``unreadable_rows`` and ``bad_columns`` of each export.
    """

    def __init__(self, metrics: Mapping[str, Mapping]):
        errors = [
            f"{table_metrics['unreadable_rows']} rows of {table} in {table_metrics['bad_columns']}"
            for table, table_metrics in metrics.items()
            if table_metrics["unreadable_rows"]
        ]
        super().__init__(
            f"cannot read {'; '.join(errors)}. If ids hold letters, infer the types"
        )
        self.figures = metrics


def refresh_shop(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    products_path: str,
    namespace: str,
    table_format: str = "parquet",
    *,
    infer_types: bool = False,
    multi_line: bool = True,
    strict_dates: bool = False,
    quarantine_dir: str | None = None,
    processed_at: datetime | None = None,
    report_builders: Reports = REPORTS,
) -> DataFrame:
    """Replace the master and the report tables in ``namespace``.

    Returns row counts and revenue for each raw, cleaned and saved dataset. Each export is parsed,
    counted, validated and materialised in a single pass. Any type mismatch fails the run before the
    master is built; malformed rows are written to one table per export in ``quarantine_dir``.
    The job is stateless, so it can safely be rerun after an interruption.

    Use ``infer_types`` for exports that do not match the declared types, such as alphanumeric IDs;
    it requires an extra pass. ``multi_line`` is passed to the CSV reader. ``strict_dates`` fails
    the run if a customer's registration date cannot be parsed.
    """
    run_timestamp = processed_at or datetime.now(timezone.utc)
    paths = {
        ORDERS.table: orders_path,
        CUSTOMERS.table: customers_path,
        PRODUCTS.table: products_path,
    }
    open_tasks = [
        partial(_open_export, spark, *entry, infer_types, multi_line)
        for entry in paths.items()
    ]
    exports = dict(zip(paths, run_concurrently(spark, *open_tasks)))
    ensure_namespace(spark, namespace)

    compression_settings = temporary_default_settings(
        spark, PARQUET_COMPRESSION_SETTINGS
    )
    with compression_settings, Tally(spark) as tally, Scratch(
        spark, "parsed_exports"
    ) as scratch:

        def parse_export(table: str) -> DataFrame:
            export = exports[table]
            return tally.count(table, export.checked(), *export.faults()).drop(
                "bad_columns"
            )

        orders, customers, products = run_concurrently(
            spark,
            lambda: scratch.materialise(parse_export(ORDERS.table)),
            lambda: scratch.materialise(parse_export(CUSTOMERS.table)),
            lambda: scratch.materialise(
                tally.count(
                    "clean_products",
                    PRODUCTS.clean(parse_export(PRODUCTS.table), run_timestamp),
                )
            ),
        )
        _validate_exports(exports, tally, quarantine_dir)
        can_broadcast = fits_broadcast(customers)
        orders = tally.count(
            "clean_orders", ORDERS.clean(orders, run_timestamp, stored=True)
        )
        customers = clean_customers(
            customers, run_timestamp, strict_dates, stored=not can_broadcast
        )
        customers = tally.count("clean_customers", customers)
        customers = scratch.materialise(customers) if can_broadcast else customers
        master = star_join(*align_join_key_types(orders, customers, products))
        replace_tables(
            [TableReplacement(f"{namespace}.{MASTER}", master)], table_format
        )

    master = spark.table(f"{namespace}.{MASTER}")
    replace_tables(
        build_report_tables(master, namespace, report_builders), table_format
    )
    saved_tables = {
        name: spark.table(f"{namespace}.{name}") for name in (MASTER, *report_builders)
    }
    return collect_dataset_metrics(saved_tables, tally)


def build_report_tables(
    master: DataFrame, namespace: str, builders: Reports = REPORTS
) -> list[TableReplacement]:
    """Build a ``TableReplacement`` for each report from the master table."""
    return [
        TableReplacement(
            f"{namespace}.{name}", build(master), PARTITION_COLUMNS.get(name, ())
        )
        for name, build in builders.items()
    ]


def _open_export(
    spark: SparkSession, table: str, path: str, infer: bool, multi_line: bool
) -> Export:
    schema = schemas.SCHEMAS_BY_TABLE[table]
    export = Export.declared(read_csv_as_strings(spark, path, multi_line), schema)
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    return export.inferred([*CALCULATION_COLUMNS, *string_columns]) if infer else export


def _validate_exports(
    exports: Mapping[str, Export], tally: Tally, quarantine_dir: str | None
) -> None:
    metrics = {table: tally.figures(table) for table in exports}
    invalid_tables = [table for table in exports if metrics[table]["unreadable_rows"]]
    for table in invalid_tables if quarantine_dir else ():
        malformed_df = exports[table].unreadable_rows()
        StoredTable(malformed_df.sparkSession, f"{quarantine_dir}/{table}").replace(
            malformed_df
        )
    if invalid_tables:
        raise UnreadableExportsError(metrics)
