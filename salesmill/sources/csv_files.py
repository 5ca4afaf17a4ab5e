"""Read and write RFC 4180 CSV files with a header row."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    nullif,
    regexp_extract,
    to_timestamp_ntz,
    xxhash64,
)
from pyspark.sql.types import StructType

from salesmill.functions.dates import to_utc_timestamp_ntz
from salesmill.operators.skew import estimated_bytes
from salesmill.sources.exports import Export

logger = logging.getLogger(__name__)

# A file name may encode the arrival timestamp and file id: 20250131T235959.000000_17.csv
_TIMESTAMPED_FILENAME_PATTERN = r"([0-9]{8}T[0-9]{6}\.[0-9]{6})_(-?[0-9]+)\.csv\z"
FILENAME_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSS"

ROWS_PER_FILE = 250_000
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into typed columns.

    Headers are matched to ``schema`` case-insensitively, and extra columns are kept as strings.
    Without a schema, types are inferred, which requires a second pass over the data. Empty fields
    become null. A value that cannot be cast to its declared type fails the read with an error
    naming the column; use :class:`salesmill.sources.exports.Export` to count such values instead.
    """
    if schema is None:
        return read_csv_as_strings(spark, path, multi_line, inferSchema=True)
    rows = Export.declared(
        read_csv_as_strings(spark, path, multi_line), schema
    ).checked()
    error_message = concat(lit(f"{path} has an unreadable value in "), "bad_columns")
    return rows.filter(assert_true(isnull("bad_columns"), error_message).isNull()).drop(
        "bad_columns"
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, multi_line: bool = True, **more: bool
) -> DataFrame:
    """Read a CSV file or directory as string columns. Mismatched headers fail the read.

    ``multi_line`` allows newlines within fields but makes files non-splittable. Disable it for very
    large files known to have no embedded newlines; a warning is logged when it limits parallelism.
    """
    options = {**CSV_DIALECT, "multiLine": multi_line, "enforceSchema": False, **more}
    rows = spark.read.options(**options).csv(path)
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    total_bytes = estimated_bytes(rows)
    if (
        multi_line
        and total_bytes > max_partition_bytes
        and total_bytes > max_partition_bytes * len(rows.inputFiles())
    ):
        logger.warning(
            "each file of %s is large and is parsed by one task; see multi_line", path
        )
    return rows


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a single row with the ``order_files`` schema."""
    return to_order_files(spark.read.text(path, wholetext=True))


def to_order_files(files_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming ``wholetext`` DataFrame to the ``order_files`` schema.

    If the file name does not encode an id and arrival time, they fall back to a hash of the path
    and the file's modification time.
    """
    file_name = col("_metadata.file_name")
    timestamp_str, id_str = (
        regexp_extract(file_name, _TIMESTAMPED_FILENAME_PATTERN, group)
        for group in (1, 2)
    )
    arrived_at = to_timestamp_ntz(
        nullif(timestamp_str, lit("")), lit(FILENAME_TIMESTAMP_FORMAT)
    )
    return files_df.select(
        coalesce(id_str.try_cast("long"), xxhash64("_metadata.file_path")).alias(
            "file_id"
        ),
        file_name,
        coalesce(
            arrived_at, to_utc_timestamp_ntz(col("_metadata.file_modification_time"))
        ).alias("arrived_at"),
        col("value").alias("csv_text"),
    )


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files to a new directory, preserving whitespace, quotes and embedded newlines.

    These files are non-splittable, so each is capped at ``ROWS_PER_FILE`` rows, and the data is
    repartitioned across all cores if at least half would otherwise be idle. For the same reason, a
    ``compression`` codec such as ``gzip`` does not reduce read parallelism.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() * 2 <= parallelism:
        rows = rows.repartition(parallelism)
    writer = rows.write.options(**CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path, compression=compression)
