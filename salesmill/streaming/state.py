"""Shared stateful streaming operations: deduplication, change tracking and incremental totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from salesmill.functions.columns import nulls_last_key
from salesmill.functions.money import order_revenue_rollup_aggs
from salesmill.operators.accounting import union_all
from salesmill.plans.changes.feed import COMMIT_ORDER
from salesmill.sources.stored import StoredTable


def deduplicate_stream(raw_df: DataFrame, key: str) -> DataFrame:
    """For each key in a micro-batch, return the row that sorts first among those seen so far.

    Uses a streaming aggregation, so duplicates of a hot key are reduced before the shuffle.
    """
    value_cols = [name for name in raw_df.columns if name != key]
    deduped_df = (
        raw_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(nulls_last_key(value_cols)))
    )
    return deduped_df.toDF(key, "row").select(
        key, *[col("row")[name].alias(name) for name in value_cols]
    )


def track_latest_changes(changes_df: DataFrame, key: str) -> DataFrame:
    """Return the latest change so far for each key in a micro-batch. Deletes also stay in state."""
    value_cols = [
        name for name in changes_df.columns if name not in (key, *COMMIT_ORDER)
    ]
    latest_df = changes_df.groupBy(key).agg(
        F.max(struct(*COMMIT_ORDER, *value_cols)).alias("row")
    )
    return latest_df.select(key, "row.*")


@dataclass(frozen=True)
class IncrementalTotals:
    """Maintains ``total_orders`` and ``total_revenue`` per group as sales are added or updated.

    An *entry* contains a sale's key, its ``groups`` columns and its ``net_amount``, which is null
    if the sale is excluded from the totals. The ``ledger`` stores each sale's latest entry so it
    can be retracted on update. Groups with no remaining sales are dropped from ``totals``.
    """

    ledger: StoredTable
    totals: StoredTable
    groups: Sequence[str]

    def open(self, entries_df: DataFrame) -> None:
        """Initialise the ledger and totals from the given entries, unless they already exist."""
        self.totals.ensure(
            self._summed(self._signed(self.ledger.ensure(entries_df).read(), 1))
        )

    def post(self, entries_df: DataFrame, tag: str) -> None:
        """Upsert a batch of entries, one per sale, and update totals, retracting replaced entries.

        Both tables are read at the version before ``tag``, so replaying a batch is idempotent.
        """
        self.ledger.merge(entries_df, tag=tag)
        new_df = self.ledger.read_tagged(tag, last_only=True)
        replaced_df = self.ledger.lookup(new_df, self.ledger.keys[0], before=tag)
        dfs = (
            self.totals.read(before=tag),
            self._signed(new_df, 1),
            self._signed(replaced_df, -1),
        )
        self.totals.replace(self._summed(*dfs), tag)

    def _signed(self, entries_df: DataFrame, sign: int) -> DataFrame:
        return entries_df.filter(col("net_amount").isNotNull()).select(
            *self.groups,
            lit(sign).alias("total_orders"),
            (col("net_amount") * sign).alias("total_revenue"),
        )

    def _summed(self, *dfs: DataFrame) -> DataFrame:
        totals_df = (
            union_all(dfs).groupBy(*self.groups).agg(*order_revenue_rollup_aggs())
        )
        return totals_df.filter(col("total_orders") > 0)
