"""Create or replace catalog tables without exposing partial writes to readers.

``saveAsTable`` in overwrite mode drops a Parquet table before writing the new rows, so a failed
refresh loses the table. Instead, each refresh writes to a new directory and updates the catalog
only after all of its tables are written. Previous versions are kept because running queries may
still read them; :func:`superseded_folders` lists them for retention cleanup.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from salesmill.functions.columns import as_column, quoted
from salesmill.session import run_concurrently, temporary_settings
from salesmill.sources.csv_files import CSV_DIALECT
from salesmill.sources.workspace import (
    Scratch,
    list_paths,
    partitioned_writer,
    unique_name,
    create_temp_folder,
)

logger = logging.getLogger(__name__)

# Formats that support atomic overwrite natively.
TRANSACTIONAL_FORMATS = ("delta", "iceberg")
# The default CSV options strip surrounding whitespace and split rows on embedded newlines.
_FORMAT_OPTIONS = {"csv": {**CSV_DIALECT, "multiLine": True}}

# Discover partitions from the file system, because the metastore cannot store partition values
# that differ only by a trailing space. This also lets all partitions follow a location change.
_PARTITION_DISCOVERY_SETTINGS = {"spark.sql.hive.manageFilesourcePartitions": "false"}


@dataclass(frozen=True)
class TableReplacement:
    """The rows and partitioning for a full refresh of the catalog table ``name``."""

    name: str
    rows: DataFrame
    partition_by: Sequence[str] = ()

    def writer(self, table_format: str) -> DataFrameWriter:
        """Return a writer configured with the given format and this table's partitioning."""
        writer = partitioned_writer(self.rows, self.partition_by).format(table_format)
        return writer.options(**_FORMAT_OPTIONS.get(table_format, {}))

    def as_saved(self) -> DataFrame:
        """Return the rows with partition columns last, matching the catalog's column order."""
        data_columns = [
            name for name in self.rows.columns if name not in self.partition_by
        ]
        return self.rows.select(*map(as_column, (*data_columns, *self.partition_by)))


def replace_tables(
    tables: Sequence[TableReplacement],
    table_format: str = "parquet",
    approve: Callable[[], None] | None = None,
) -> None:
    """Create or replace the tables. If any write fails, all tables keep their previous contents.

    ``approve`` is a pre-commit callback. It runs after all rows are computed but before any table
    changes, and may raise to abort the refresh. Transactional formats commit each table
    independently through their connector, so their rows must be materialised for approval first.
    """
    if not tables:
        return
    spark, table_format = tables[0].rows.sparkSession, table_format.lower()
    if table_format in TRANSACTIONAL_FORMATS:
        with Scratch(spark, "unapproved") as scratch:
            if approve:
                tables = [
                    replace(table, rows=scratch.materialise(table.rows))
                    for table in tables
                ]
                approve()
            run_concurrently(
                spark, *[partial(_overwrite, table, table_format) for table in tables]
            )
        return
    version = unique_name(f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}")
    table_locations = [
        (table, f"{_versions_folder(spark, table.name)}/{version}") for table in tables
    ]
    writes = [
        partial(table.writer(table_format).save, folder)
        for table, folder in table_locations
    ]
    run_concurrently(spark, *writes)
    if approve:
        approve()
    for table, folder in table_locations:
        _switch_table_location(spark, table, table_format, folder)
        logger.info("%s now reads %s", table.name, folder)


def replace_table(
    rows: DataFrame,
    name: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or replace a single table and return a DataFrame that reads from it."""
    replace_tables([TableReplacement(name, rows, partition_by)], table_format)
    return rows.sparkSession.table(name)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace at the catalog's default location if it does not exist."""
    if not spark.catalog.databaseExists(namespace):
        spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", [namespace])


def create_temp_namespace(spark: SparkSession, label: str) -> str:
    """Create a unique namespace backed by a temporary directory and return its name."""
    namespace = unique_name(label)
    spark.sql(
        "CREATE NAMESPACE IDENTIFIER(?) LOCATION ?",
        [namespace, create_temp_folder(spark, label)],
    )
    return namespace


def superseded_folders(spark: SparkSession, name: str) -> list[str]:
    """List version directories older than the table's current one, including incomplete writes."""
    current_version = _describe_table(spark, name)["Location"].rsplit("/", 1)[-1]
    folders = list_paths(spark, f"{_versions_folder(spark, name)}/*")
    return [folder for folder in folders if folder.rsplit("/", 1)[-1] < current_version]


def _overwrite(table: TableReplacement, table_format: str) -> None:
    writer = table.writer(table_format).mode("overwrite")
    writer.options(overwriteSchema=True, partitionOverwriteMode="static").saveAsTable(
        table.name
    )


def _switch_table_location(
    spark: SparkSession, table: TableReplacement, table_format: str, folder: str
) -> None:
    """Point the catalog table at the newly written directory.

    A location-only change takes one catalog operation. A schema or format change takes two, and
    the table is briefly unavailable between them.
    """
    if spark.catalog.tableExists(table.name):
        live = _describe_table(spark, table.name)
        if live["Type"] != "EXTERNAL":
            # Dropping a managed table would delete files that this library did not write.
            backup_name = unique_name(
                ".".join(table.name.split(".")[-2:]) + "_replaced"
            )
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)",
                [table.name, backup_name],
            )
        elif _has_same_layout(spark, table, table_format, live):
            spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table.name, folder])
            spark.catalog.refreshTable(table.name)
            return
        else:
            spark.sql("DROP TABLE IDENTIFIER(?)", [table.name])
    _create_external_table(spark, table, table_format, folder)


def _create_external_table(
    spark: SparkSession, table: TableReplacement, table_format: str, folder: str
) -> None:
    ddl = f"({table.as_saved().schema.toNullable().toDDL()}) USING {table_format}"
    if table_format in _FORMAT_OPTIONS:
        options = [
            f"{name} '{value}'" for name, value in _FORMAT_OPTIONS[table_format].items()
        ]
        ddl += f" OPTIONS ({', '.join(options)})"
    if table.partition_by:
        ddl += f" PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
    with temporary_settings(spark, _PARTITION_DISCOVERY_SETTINGS):
        spark.sql(f"CREATE TABLE IDENTIFIER(?) {ddl} LOCATION ?", [table.name, folder])


def _has_same_layout(
    spark: SparkSession,
    table: TableReplacement,
    table_format: str,
    live: dict[str, str],
) -> bool:
    if live.get("Provider") != table_format or "Partition Provider" in live:
        return False
    columns = spark.catalog.listColumns(table.name)
    expected = [
        (name, dtype, name in table.partition_by)
        for name, dtype in table.as_saved().dtypes
    ]
    return [
        (column.name, column.dataType, column.isPartition) for column in columns
    ] == expected


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    metadata_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name])
    return {row.col_name: row.data_type for row in metadata_df.collect()}


def _versions_folder(spark: SparkSession, name: str) -> str:
    namespace, _, table = name.rpartition(".")
    location = spark.catalog.getDatabase(
        namespace or spark.catalog.currentDatabase()
    ).locationUri
    return f"{location}/{table.lower()}.versions"
