"""Data quality reports on delivered files, for raising issues with the sender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    when,
)

from salesmill.functions import csv_fields
from salesmill.functions.money import coalesce_zero
from salesmill.operators.joins import lookup_join
from salesmill.operators.ranking import first_per_key
from salesmill.plans.deliveries.parsing import (
    ORDER_COLUMNS,
    header_names,
    parse_orders,
    split_lines,
)


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column position.

    Lines with invalid quoting or the wrong number of fields are ignored.
    """
    lines = split_lines(
        files.select("file_id", "csv_text", size(header_names()).alias("_width"))
    )
    column_stats = (
        lines.filter(array_size("fields") == col("_width"))
        .select("file_id", posexplode("fields").alias("_index", "_text"))
        .filter(col("_text") != "")
        .groupBy("file_id", "_index")
        .agg(
            bit_and(csv_fields.compatible_types_mask(col("_text"))).alias("_fitting"),
            count("*").alias("_filled"),
        )
    )
    columns = files.select(
        "file_id", posexplode(header_names()).alias("_index", "column_name")
    )
    return columns.join(column_stats, ["file_id", "_index"], "left").select(
        "file_id",
        (col("_index") + 1).alias("position"),
        "column_name",
        csv_fields.narrowest_type(col("_fitting")).alias("inferred_type"),
        coalesce("_filled", lit(0)).alias("filled_values"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report accepted and rejected lines, control total, header drift and duplicates per file.

    Duplicate files are detected by SHA-256 digest to avoid shuffling their contents.
    """
    is_accepted = col("reason").isNull()
    file_stats = (
        parse_orders(files)
        .groupBy("file_id")
        .agg(
            count_if(is_accepted).alias("accepted_lines"),
            count("reason").alias("rejected_lines"),
            F.sum(when(is_accepted, col("net_amount"))).alias("total_amount"),
        )
    )
    file_metadata = files.select(
        "file_id",
        "arrived_at",
        header_names().alias("_header"),
        sha2("csv_text", 256).alias("_digest"),
    )
    originals = first_per_key(file_metadata, ["_digest"], ["arrived_at", "file_id"])
    originals = originals.select("_digest", col("file_id").alias("_original"))
    unknown_columns = F.filter("_header", lambda name: ~name.isin("", *ORDER_COLUMNS))
    return (
        lookup_join(file_metadata, originals, ["_digest"], ["file_id"])
        .join(file_stats, "file_id", "left")
        .select(
            "file_id",
            coalesce("accepted_lines", lit(0)).alias("accepted_lines"),
            coalesce("rejected_lines", lit(0)).alias("rejected_lines"),
            coalesce_zero("total_amount").alias("total_amount"),
            _join_names(array_except(lit(ORDER_COLUMNS), "_header")).alias(
                "missing_columns"
            ),
            _join_names(unknown_columns).alias("unknown_columns"),
            nullif("_original", "file_id").alias("copy_of"),
        )
    )


def _join_names(names: Column) -> Column:
    return nullif(array_join(names, ","), lit(""))
