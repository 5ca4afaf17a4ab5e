"""Erase customers' personal data from the stored shop tables, without changing any revenue."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from salesmill.functions.columns import as_column
from salesmill.operators.joins import lookup_join
from salesmill.plans.shop.rules import CUSTOMERS
from salesmill.session import run_concurrently
from salesmill.sources.stored import StoredTable
from salesmill.sources.workspace import Scratch

# Customer-entered free text that may contain PII.
PERSONAL_ORDER_COLUMNS = ("order_note",)


def erase_customers(
    requests: DataFrame,
    customers: StoredTable,
    orders: StoredTable,
    master: StoredTable,
) -> list[str]:
    """Delete each requested ``customer_id`` and redact the personal data in its orders.

    Each table is fully rewritten, because a merge would leave the old values in its files. An
    interrupted run loses no data, and the job can be rerun with the same or additional requests.

    Superseded versions written through these table instances are deleted. Paths of versions from
    earlier runs are returned instead: erasure is complete only once retention has deleted them.
    """
    attributes = {*customers.read().columns, CUSTOMERS.stamp} - {CUSTOMERS.key}
    with Scratch(master.spark, "erasure") as scratch:
        ids = scratch.materialise(requests.select(CUSTOMERS.key).dropna().distinct())
        transforms = {
            customers: lambda df: _restore_column_order(
                df, df.join(ids, CUSTOMERS.key, "left_anti")
            ),
            orders: partial(_redact_columns, ids, PERSONAL_ORDER_COLUMNS),
            master: partial(
                _redact_columns, ids, [*PERSONAL_ORDER_COLUMNS, *attributes]
            ),
        }
        rewrites = [
            partial(table.compact, transform) for table, transform in transforms.items()
        ]
        run_concurrently(master.spark, *rewrites)
    return [path for table in transforms for path in table.discard_superseded()]


def with_erased_flag(orders: DataFrame, ids: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column flagging orders whose customer is in ``ids``, which must be distinct."""
    flagged = lookup_join(
        orders, ids.withColumn(flag, lit(True)), [CUSTOMERS.key], ["order_id"]
    )
    return flagged.withColumn(flag, isnotnull(flag))


def _redact_columns(
    ids: DataFrame, columns: Sequence[str], rows: DataFrame
) -> DataFrame:
    existing_columns = [name for name in columns if name in rows.columns]
    redacted = {
        name: when(~col("_erased"), as_column(name)) for name in existing_columns
    }
    return _restore_column_order(
        rows, with_erased_flag(rows, ids, "_erased").withColumns(redacted)
    )


def _restore_column_order(original: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.select(*map(as_column, original.columns))
