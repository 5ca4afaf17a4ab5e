"""Read input tables from a data directory containing one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.operators.cleaning import CleaningRules
from salesmill.sources import schemas
from salesmill.sources.workspace import qualify_path


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference pass."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(
        input_path(data_dir, table)
    )


def read_clean(
    spark: SparkSession, data_dir: str, rules: CleaningRules, *extra_columns: str
) -> DataFrame:
    """Read and clean a table, keeping its key, the columns its rules check and ``extra_columns``.

    Other columns are pruned where that reduces the size of the deduplication shuffle.
    """
    return rules.clean(
        rules.narrow(read_raw(spark, data_dir, rules.table), extra_columns)
    )


def register_raw(spark: SparkSession, data_dir: str, table: str, namespace: str) -> str:
    """Register a raw input as an external table without copying it, and return the table name."""
    name = f"{namespace}.{table}"
    path = qualify_path(spark, input_path(data_dir, table))
    spark.catalog.createTable(name, path, "parquet", schemas.SCHEMAS_BY_TABLE[table])
    return name
