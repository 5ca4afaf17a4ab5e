"""Directory layout and key bucketing for the batches of a stored table.

Each batch is written to ``_shelf=<n>/_batch=<number>_<kind>_<tag>_<suffix>/_bucket=<b>`` and is
committed once its marker file exists. Grouping batches into ``_shelf`` partitions keeps directory
listings short, regardless of how many superseded batches a table has.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.types import IntegralType, StructType

from salesmill.sources.workspace import list_paths, read_file, unique_name, write_file

# FOLD is a compaction: it rewrites earlier batches as one full batch without changing any rows.
FULL = "full"
FOLD = "fold"
APPEND = "append"
MERGE = "merge"
BATCH_NUMBER_DIGITS = 9
SHELF_SIZE = 200

BUCKETS_SETTING = "spark.salesmill.keyBuckets"
DEFAULT_BUCKETS = 16
MAX_BUCKET_BITS = 12
# Each range of 2**8 consecutive ids shares a bucket, so recent ids touch only a few buckets.
RUN_BITS = 8

_SHAPE, _MARKER = "_shape.json", "_FINISHED"


@dataclass(frozen=True)
class BatchLayout:
    """Batch metadata: the schema, the table's merge ``keys`` and the bucketing column."""

    schema: StructType
    keys: list[str]
    bucket_by: str | None


@dataclass(frozen=True)
class Batch:
    """A single write to a stored table."""

    folder: str
    number: int
    kind: str
    tag: str

    @classmethod
    def at(cls, folder: str) -> "Batch":
        """Parse a batch from its directory name."""
        number, kind, tag_and_suffix = folder.rsplit("=", 1)[1].split("_", 2)
        return cls(folder, int(number), kind, tag_and_suffix.rsplit("_", 1)[0])

    @classmethod
    def new(cls, table: str, number: int, kind: str, tag: str) -> "Batch":
        """Create an unwritten batch with a path unique to this write attempt."""
        if not re.fullmatch(r"[\w-]*", tag, re.ASCII):
            raise ValueError(
                f"a tag may hold only letters, digits, - and _, unlike {tag!r}"
            )
        name = unique_name(f"_batch={number:0{BATCH_NUMBER_DIGITS}d}_{kind}_{tag}")
        return cls.at(
            f"{table}/_shelf={number // SHELF_SIZE:0{BATCH_NUMBER_DIGITS}d}/{name}"
        )

    @property
    def is_whole(self) -> bool:
        """Whether this batch is a full snapshot that supersedes all earlier batches."""
        return self.kind in (FULL, FOLD)

    def write(self, rows: DataFrame, layout: BatchLayout) -> None:
        """Write the rows sorted within buckets, then the layout, and finally the commit marker."""
        spark = rows.sparkSession
        if layout.bucket_by:
            # With n buckets, ids range from n to 2n - 1, so the bucket count can vary by batch.
            requested_buckets = int(
                spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
            num_buckets = 1 << min(
                (requested_buckets - 1).bit_length(), MAX_BUCKET_BITS
            )
            rows = rows.withColumn(
                "_bucket", num_buckets + key_slot(rows, layout.bucket_by) % num_buckets
            )
            rows = rows.hint("rebalance", "_bucket")
            rows = rows.sortWithinPartitions("_bucket", layout.bucket_by)
            rows.write.partitionBy("_bucket").parquet(self.folder)
        else:
            rows.write.parquet(f"{self.folder}/_bucket=1")
        metadata = {**vars(layout), "schema": layout.schema.jsonValue()}
        write_file(spark, f"{self.folder}/{_SHAPE}", json.dumps(metadata).encode())
        write_file(spark, f"{self.folder}/{_MARKER}", b"")

    def read_shape(self, spark: SparkSession) -> BatchLayout:
        """Read the layout metadata written with this batch."""
        metadata = json.loads(read_file(spark, f"{self.folder}/{_SHAPE}"))
        return BatchLayout(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )


def iter_batches_newest_first(spark: SparkSession, table: str) -> Iterator[Batch]:
    """Yield a table's committed batches, newest first, listing each ``_shelf`` partition lazily."""
    for partition_path in reversed(list_paths(spark, f"{table}/_shelf=*")):
        for marker_path in reversed(
            list_paths(spark, f"{partition_path}/_batch=*/{_MARKER}")
        ):
            yield Batch.at(marker_path.removesuffix(f"/{_MARKER}"))


def list_all_batches(spark: SparkSession, table: str) -> list[Batch]:
    """List all batches still in storage, including uncommitted ones."""
    return [
        Batch.at(folder) for folder in list_paths(spark, f"{table}/_shelf=*/_batch=*")
    ]


def key_slot(rows: DataFrame, key: str) -> Column:
    """Return the key's hash slot, which is its bucket index at the maximum bucket count."""
    is_integral = isinstance(rows.schema[key].dataType, IntegralType)
    hash_input = (
        shiftright(col(key).cast("long"), RUN_BITS) if is_integral else col(key)
    )
    return pmod(F.hash(hash_input), lit(1 << MAX_BUCKET_BITS))


def buckets_for_slots(slots: Iterable[int]) -> set[int]:
    """Return the bucket ids for the given hash slots across all supported bucket counts."""
    bucket_counts = [1 << bits for bits in range(MAX_BUCKET_BITS + 1)]
    return {
        num_buckets + slot % num_buckets
        for slot in slots
        for num_buckets in bucket_counts
    }
