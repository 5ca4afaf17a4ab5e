"""A target table stored as a directory of immutable Parquet batches.

Plain Parquet has no ``MERGE`` and cannot be overwritten by a query that reads it, so every write
goes to a new numbered subdirectory and becomes visible only once it is complete. An interrupted
job therefore leaves the table unchanged, and a merge writes only the changed rows. Reads scan the
batches and use a join to filter out superseded rows (merge-on-read). When the merged keys are too
large to broadcast, that join is limited to keys that were written more than once.

A table supports only one writer at a time.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    substring,
)
from pyspark.sql.types import StructType

from salesmill.functions.columns import as_column
from salesmill.operators.joins import null_safe_join
from salesmill.operators.repeats import split_duplicate_candidates
from salesmill.operators.skew import fits_broadcast
from salesmill.sources import batches
from salesmill.sources.batches import APPEND, FOLD, FULL, MERGE, Batch, BatchLayout
from salesmill.sources.tables import Table
from salesmill.sources.workspace import (
    CreatedFolderTracker,
    Scratch,
    create_temp_folder,
)

logger = logging.getLogger(__name__)

# Metadata columns that merges add to the stored rows. They are never exposed to readers.
_REMOVED, _VERSION = _HIDDEN = "_removed", "_version"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StoredTable(Table):
    """A merge-on-read Parquet table at ``path``. Merging requires the merge ``keys``.

    If ``bucket_by`` is set, subsequent writes are bucketed by that column for :meth:`lookup`.
    A write may have a ``tag`` identifying its unit of work, such as a micro-batch. A restarted job
    uses it to detect what the interrupted attempt already wrote; older tags are not retained.
    After ``compact_after`` merges, the next merge first compacts the table into a single batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
        compact_after: int = 100,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.bucket_by = bucket_by
        self.compact_after = compact_after
        self._shapes: dict[int, BatchLayout] = {}
        self._own = CreatedFolderTracker(spark)

    def exists(self) -> bool:
        """Return whether the table has at least one committed batch."""
        return bool(self._history(last=1))

    def tags(self) -> set[str]:
        """Return the tags of the most recent committed writes, at most ``SHELF_SIZE`` of them."""
        return {batch.tag for batch in self._history(last=batches.SHELF_SIZE)}

    def read(self, before: str | None = None) -> DataFrame:
        """Return the current rows, or the rows as of just before the first write tagged ``before``.

        The result is a snapshot: later writes do not change it.
        """
        return _drop_tombstones_and_metadata(
            self._current(self._history(before), before)
        )

    def lookup(
        self, keys_df: DataFrame, key: str, before: str | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return only the rows whose ``key`` is in ``keys_df``.

        In a merged table, ``key`` must be one of the merge keys. The scan is pruned to the buckets
        of the requested keys, and within those to the files and pages that cover their range.
        """
        history, keys_df = self._history(before), keys_df.select(key)
        pruning_filter = self._near(keys_df, key, history)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows.filter(pruning_filter).join(keys_df, key, "left_semi")

        return _drop_tombstones_and_metadata(
            self._current(history, before, filter_by_keys)
        )

    def read_tagged(self, tag: str, last_only: bool = False) -> DataFrame:
        """Return the rows written with ``tag``, or only its last write if ``last_only`` is set."""
        tagged = [
            batch
            for batch in self._history(tag)
            if batch.tag == tag and batch.kind != FOLD
        ]
        rows = self._scan(tagged[-1:] if last_only else tagged, tagged[-1])
        return rows.drop("_batch", "_bucket", *_HIDDEN)

    def ensure(self, rows: DataFrame) -> "StoredTable":
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self._write([], rows, FULL)
        return self

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(self._history(last=1), rows, FULL, tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows``. Columns are matched by name, and new ones are added to the schema."""
        self._write(self._history(last=1), rows, APPEND, tag)

    def merge(
        self,
        rows: DataFrame,
        removed: str | None = None,
        tag: str = "",
        version: str | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys.

        ``removed`` and ``version`` name control columns that are not part of the table. A row where
        ``removed`` is true is a tombstone that deletes its key. With ``version``, a row is applied
        only if its version exceeds every version previously merged for its key, tombstones
        included. Stored versions are looked up by the first merge key, as in :meth:`lookup`.
        """
        history = self._history()
        if not self.keys or (
            history and self._shape(history[-1]).keys not in ([], self.keys)
        ):
            raise ValueError(
                f"{self.path} must be opened with the keys that it is merged by"
            )
        if sum(batch.kind == MERGE for batch in history) >= self.compact_after:
            history = [self._fold(history)]
        rows = rows.withColumn(_REMOVED, col(removed) if removed else lit(False))
        rows = rows.drop(removed) if removed else rows
        rows = rows.withColumnRenamed(version, _VERSION) if version else rows
        if version and history and _VERSION in self._shape(history[-1]).schema.names:
            with Scratch(self.spark, "offered_rows") as scratch:
                newer_rows = self._only_newer(scratch.materialise(rows), history)
                self._write(history, newer_rows, MERGE, tag)
        else:
            self._write(history, rows, MERGE, tag)

    def compact(self, transform: Transform = _identity) -> None:
        """Rewrite the current rows as a single batch, so that reads no longer need a join.

        ``transform`` may filter rows or update values, but must preserve all columns.
        """
        self._fold(self._history(), transform)

    def superseded_folders(self) -> list[str]:
        """Return the batch directories, committed or not, that precede the latest full write.

        A retention process may delete them once no job or reader is running or awaiting a restart.
        """
        active = self._history()
        all_batches = batches.list_all_batches(self.spark, self.path) if active else []
        return [
            batch.folder for batch in all_batches if batch.number < active[0].number
        ]

    def discard_superseded(self) -> list[str]:
        """Delete the superseded directories written by this instance and return the rest."""
        return [
            folder
            for folder in self.superseded_folders()
            if not self._own.remove(folder)
        ]

    def _history(self, tag: str | None = None, last: int | None = None) -> list[Batch]:
        """Return the batches in write order, starting at the latest full write not tagged ``tag``.

        ``last`` limits the result to that many of the most recent batches.
        """
        history = []
        for batch in islice(
            batches.iter_batches_newest_first(self.spark, self.path), last
        ):
            history.append(batch)
            if batch.is_whole and batch.tag != tag:
                break
        return history[::-1]

    def _current(
        self,
        history: list[Batch],
        before: str | None = None,
        prune: Transform = _identity,
    ) -> DataFrame:
        """Return the rows not superseded by a later merge, with tombstones and metadata columns."""
        if not history:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        tags = [batch.tag for batch in history]
        active = history[: tags.index(before)] if before in tags else history
        latest = active[-1] if active else history[0]
        rows = prune(self._scan(active, latest))
        merges = [b for b in active if b.kind == MERGE]
        if merges:
            keys = self._shape(latest).keys
            merged = prune(self._scan(merges, latest)).select(*keys, "_batch")
            if prune is not _identity or len(keys) > 1 or fits_broadcast(merged):
                rows = _drop_superseded_rows(rows, merged, keys)
            else:
                unique_rows, candidates = split_duplicate_candidates(rows, keys[0])
                merged = candidates.filter(
                    col("_batch").isin([b.number for b in merges])
                )
                rows = unique_rows.unionByName(
                    _drop_superseded_rows(candidates, merged, keys)
                )
        return rows.select(*map(as_column, self._shape(latest).schema.names))

    def _near(self, keys_df: DataFrame, key: str, history: list[Batch]) -> Column:
        """Build a predicate that prunes a scan to the range and buckets of the requested keys."""
        slots, has_null, *bounds = keys_df.agg(
            collect_set(batches.key_slot(keys_df, key)),
            bool_or(isnull(key)),
            F.min(key).cast("string"),
            F.max(key).cast("string"),
        ).first()
        cond = col(key).between(
            *[lit(b).cast(keys_df.schema[key].dataType) for b in bounds]
        )
        if has_null:
            cond |= isnull(key)
        if history and self._shape(history[-1]).bucket_by == key and slots:
            cond &= expr(
                f"_bucket IN ({', '.join(map(str, batches.buckets_for_slots(slots)))})"
            )
        return cond

    def _only_newer(self, rows: DataFrame, history: list[Batch]) -> DataFrame:
        merged = self._scan(
            [b for b in history if b.kind in (MERGE, FOLD)], history[-1]
        )
        pruned = merged.filter(
            self._near(rows, self.keys[0], history) & isnotnull(_VERSION)
        )
        versioned = null_safe_join(
            pruned, rows.select(*self.keys), self.keys, "left_semi"
        )
        max_versions = versioned.groupBy(*self.keys).agg(F.max(_VERSION).alias("_held"))
        rows = null_safe_join(rows, max_versions, self.keys, "left")
        return rows.filter(f"_held IS NULL OR {_VERSION} > _held").drop("_held")

    def _fold(self, history: list[Batch], transform: Transform = _identity) -> Batch:
        """Compact ``history`` into a single batch, retaining versioned tombstones.

        The new batch inherits the latest tag, because that unit of work may be retried.
        """
        rows = self._current(history)
        has_version = isnotnull(_VERSION) if _VERSION in rows.columns else lit(False)
        rows = transform(rows.filter(~_is_tombstone(rows) | has_version))
        return self._write(history, rows, FOLD, history[-1].tag)

    def _shape(self, batch: Batch) -> BatchLayout:
        if batch.number not in self._shapes:
            self._shapes[batch.number] = batch.read_shape(self.spark)
        return self._shapes[batch.number]

    def _scan(self, source_batches: Sequence[Batch], schema_batch: Batch) -> DataFrame:
        """Read the batches' raw rows, with the batch number parsed from the directory name."""
        schema = StructType([*self._shape(schema_batch).schema])
        schema = (
            schema.add("_shelf", "string")
            .add("_batch", "string")
            .add("_bucket", "integer")
        )
        reader = self.spark.read.option("basePath", self.path).schema(schema)
        rows = reader.parquet(*[batch.folder for batch in source_batches]).drop(
            "_shelf"
        )
        batch_number = substring("_batch", 1, batches.BATCH_NUMBER_DIGITS).cast("int")
        return rows.withColumn("_batch", batch_number)

    def _write(
        self, history: list[Batch], rows: DataFrame, kind: str, tag: str = ""
    ) -> Batch:
        prev_layout = (
            self._shape(history[-1]) if history else BatchLayout(rows.schema, [], None)
        )
        if kind != FULL:
            # Each batch includes all existing columns, so the latest one defines the table schema.
            empty_df = self.spark.read.schema(prev_layout.schema).parquet()
            rows = empty_df.unionByName(rows, allowMissingColumns=True)
        keys = {FULL: [], MERGE: self.keys}.get(kind, prev_layout.keys)
        layout = BatchLayout(rows.schema, keys, prev_layout.bucket_by or self.bucket_by)
        batch = Batch.new(
            self.path, history[-1].number + 1 if history else 1, kind, tag
        )
        self._own.claim(batch.folder)
        batch.write(rows, layout)
        self._shapes[batch.number] = layout
        logger.info("%s has a new %s batch, number %d", self.path, kind, batch.number)
        return batch


def _drop_superseded_rows(
    rows: DataFrame, merged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    latest_merges = merged.groupBy(*keys).agg(F.max("_batch").alias("_since"))
    rows = null_safe_join(rows, latest_merges, keys, "left")
    return rows.filter("_since IS NULL OR _batch >= _since").drop("_since")


def _is_tombstone(rows: DataFrame) -> Column:
    return col(_REMOVED).eqNullSafe(True) if _REMOVED in rows.columns else lit(False)


def _drop_tombstones_and_metadata(rows: DataFrame) -> DataFrame:
    return rows.filter(~_is_tombstone(rows)).drop(*_HIDDEN)


def create_temp_table(
    spark: SparkSession,
    label: str,
    keys: Sequence[str] = (),
    bucket_by: str | None = None,
) -> StoredTable:
    """Return an uninitialised table in a new temporary directory."""
    return StoredTable(spark, create_temp_folder(spark, label), keys, bucket_by)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of ``df``, which may be streaming."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    return df.sparkSession.range(1).select(*nulls).limit(0)
