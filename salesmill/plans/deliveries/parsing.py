"""Parse delivered CSV files into typed rows, using each file's own header.

``files`` has one row per file: ``file_id``, ``file_name``, ``arrived_at`` and ``csv_text``. Lines
end in LF or CRLF, the first line is the header, and multiline fields are not supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    floor,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    when,
)

from salesmill.functions import csv_fields
from salesmill.functions.columns import first_matching_name
from salesmill.sources.schemas import SHOP_ORDERS

ORDER_COLUMNS = SHOP_ORDERS.names
OVERSIZED_BYTES = 16 << 20
LINES_PER_CHUNK = 50_000


def header_names() -> Column:
    """Return the column names in a file's header, or an empty array for an empty file."""
    first_line = regexp_extract("csv_text", r"(?s)\A(.*?)(?:\r?\n|\z)", 1)
    return when(col("csv_text") != "", split(first_line, ",")).otherwise(array())


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per data line: ``line_no``, ``line_text`` and ``fields``.

    ``fields`` is null if the quoting is invalid. Lines are parsed without a shuffle, except that
    oversized files are repartitioned in chunks of consecutive lines to avoid straggler tasks.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    raw_lines = split(replace("csv_text", lit("\r\n"), lit("\n")), "\n")

    def explode_lines(df: DataFrame) -> DataFrame:
        return (
            df.select(
                *passthrough_columns, posexplode(raw_lines).alias("_index", "line_text")
            )
            .filter((col("_index") > 0) & (col("line_text") != ""))
            .select(
                *passthrough_columns, (col("_index") + 1).alias("line_no"), "line_text"
            )
        )

    is_oversized = octet_length("csv_text") > OVERSIZED_BYTES
    chunk_id = floor(col("line_no") / LINES_PER_CHUNK)
    repartitioned = explode_lines(files.filter(is_oversized)).repartition(
        "file_id", chunk_id
    )
    lines = explode_lines(files.filter(~is_oversized)).union(repartitioned)
    return _with_columns_evaluated_once(
        lines, fields=csv_fields.split_fields(col("line_text"))
    )


def parse_orders(files: DataFrame) -> DataFrame:
    """Parse each data line into typed order columns and a rejection ``reason``, if any.

    The reason is ``quoting``, ``field_count`` or ``value``. For ``value``, ``bad_column`` names the
    first invalid column. Columns missing from the header are null and unknown ones are ignored.
    """
    positions = [
        array_position("_header", name).cast("int") - 1 for name in ORDER_COLUMNS
    ]
    layouts = files.withColumn("_header", header_names()).select(
        *files.columns,
        size("_header").alias("_width"),
        array(*positions).alias("_places"),
    )
    raw_values, typed_values, is_invalid = {}, {}, {}
    for index, column in enumerate(SHOP_ORDERS):
        field = get("fields", col("_places")[index])
        text = col(f"_text_{index}")
        raw_values[f"_text_{index}"] = csv_fields.null_if_missing(
            field, column.dataType
        )
        typed_values[column.name] = csv_fields.try_cast_text(text, column.dataType)
        is_invalid[column.name] = text.isNotNull() & col(column.name).isNull()
    lines = _with_columns_evaluated_once(
        split_lines(layouts).withColumns(raw_values), **typed_values
    )

    field_count_matches = array_size("fields") == col("_width")
    bad_column = when(field_count_matches, first_matching_name(is_invalid))
    reason = first_matching_name(
        {
            "quoting": col("fields").isNull(),
            "field_count": ~field_count_matches,
            "value": bad_column.isNotNull(),
        }
    )
    return lines.select(
        "file_id",
        "line_no",
        "file_name",
        "arrived_at",
        *ORDER_COLUMNS,
        reason.alias("reason"),
        bad_column.alias("bad_column"),
        when(reason.isNotNull(), col("line_text")).alias("line_text"),
    )


def accepted(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the well-formed lines as raw orders, with their file ID and line number."""
    rows = lines.filter(col("reason").isNull())
    return rows.select("file_id", "line_no", *ORDER_COLUMNS, *extra_columns)


def rejected(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text, source location and rejection reason."""
    rows = lines.filter(col("reason").isNotNull())
    return rows.select(
        "file_id", "line_no", "file_name", "reason", "bad_column", "line_text"
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated once.

    With a plain projection, the optimiser would inline the expressions into every downstream
    filter that references them, reparsing each line for every reference.
    """
    struct_column = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(struct_column)))
