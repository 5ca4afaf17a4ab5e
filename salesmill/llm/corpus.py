"""Shared helpers for corpus operators: input preparation and intermediate storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from salesmill.functions.columns import as_column
from salesmill.session import temporary_settings
from salesmill.sources.inputs import input_path
from salesmill.sources.workspace import Scratch, list_paths, unique_name, write_file

COMPLETION_MARKER = "_FINISHED"
LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, such as ``documents`` or ``labels``, from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, table))


def raw_text() -> Column:
    """Return the ``text`` column with its bytes unchanged and nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(raw_text())


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), valid_text().alias("text")
    )


def content_address(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text, 256))


def row_struct(docs_df: DataFrame) -> Column:
    """Pack all input columns into a ``row`` struct to avoid name clashes with temporary columns."""
    return struct(*map(as_column, docs_df.columns)).alias("row")


def sort_corpus(docs_df: DataFrame) -> DataFrame:
    """Return ids and texts, range-partitioned and sorted by ``doc_id``, then by text hash."""
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    return (
        select_id_and_text(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element when an array function references it.
    """
    return transform(array(value), lambda x: body(x))[0]


def write_finished(df: DataFrame, path_prefix: str) -> None:
    """Write ``df`` to a new directory starting with ``path_prefix``, then mark it complete."""
    output_dir = unique_name(path_prefix)
    with temporary_settings(df.sparkSession, LOW_DISK_CONF):
        df.write.parquet(output_dir)
    write_file(df.sparkSession, f"{output_dir}/{COMPLETION_MARKER}", b"")


def finished_folders(spark: SparkSession, path_prefix: str) -> list[str]:
    """List the directories that :func:`write_finished` has marked complete."""
    marker_paths = list_paths(spark, f"{path_prefix}_*/{COMPLETION_MARKER}")
    return [path.removesuffix(f"/{COMPLETION_MARKER}") for path in marker_paths]


@contextmanager
def working_copies(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Provide a scratch directory for a multi-step job with corpus-sized intermediate results.

    Within this context, tables use stronger compression and each step's shuffle files are deleted
    once its output is written. Peak disk usage is that of the largest step, not of all steps.
    """
    with temporary_settings(spark, LOW_DISK_CONF), Scratch(spark, label) as scratch:
        yield scratch
