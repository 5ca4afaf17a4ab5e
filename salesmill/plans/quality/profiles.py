"""Raw column profiling. Each table is scanned once, regardless of the number of columns."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    first,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from salesmill.functions.columns import as_column
from salesmill.functions.text import label
from salesmill.operators.accounting import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for each column.

    String columns also get a count of space-padded values and a maximum length.
    """
    value, is_text = col("value"), col("is_text")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")))

    count_aggs = {
        "row_count": F.sum("row_count"),
        "null_count": count_rows_where(value.isNull()),
        "distinct_count": count(value),
        "padded_count": count_rows_where(value != trim(value)),
    }
    metric_aggs = {**count_aggs, "max_length": F.max(length(value))}
    metrics_df = (
        _value_counts(tables)
        .groupBy("column_no")
        .agg(*[agg.alias(name) for name, agg in metric_aggs.items()])
    )
    return (
        _build_column_index(tables)
        .join(metrics_df, "column_no", "left")
        .fillna(0, list(count_aggs))
        .withColumn("padded_count", when(is_text, col("padded_count")))
        .withColumn("max_length", when(is_text, col("max_length")))
        .select("table_name", "column_name", *metric_aggs)
    )


def find_label_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find values within a column that differ only by case or leading and trailing spaces."""
    label_window = (
        Window.partitionBy("column_no", "label")
        .orderBy(desc("row_count"), "spelling")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        _value_counts(tables)
        .filter(col("value").isNotNull())
        .withColumns({"spelling": col("value"), "label": label("value")})
        .withColumn("usual_spelling", first("spelling").over(label_window))
        .withColumn("spellings", count("*").over(label_window))
        .filter(col("spellings") > 1)
        .join(_build_column_index(tables), "column_no")
        .select(
            "table_name",
            "column_name",
            "spelling",
            "label",
            "row_count",
            "usual_spelling",
        )
    )


def _build_column_index(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Assign a sequential index to the columns of all tables.

    Unpivoted rows use this index instead of carrying both the table and column name.
    """
    column_metadata = [
        struct(lit(table_name), lit(column), lit(dtype == "string"))
        for table_name, df in tables.items()
        for column, dtype in df.dtypes
    ]
    spark = next(iter(tables.values())).sparkSession
    indexed_df = spark.range(1, numPartitions=1).select(
        posexplode(array(*column_metadata))
    )
    return indexed_df.select("pos", "col.*").toDF(
        "column_no", "table_name", "column_name", "is_text"
    )


def _value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each distinct ``value`` (cast to string) in each column."""

    def unpivot(df: DataFrame, column_offset: int) -> DataFrame:
        string_values = array(
            *[as_column(column).cast("string") for column in df.columns]
        )
        indexed_df = df.select(posexplode(string_values)).select(
            col("pos") + column_offset, "col"
        )
        return indexed_df.toDF("column_no", "value")

    column_offsets = accumulate((len(df.columns) for df in tables.values()), initial=0)
    unpivoted_df = union_all(map(unpivot, tables.values(), column_offsets))
    return unpivoted_df.groupBy("column_no", "value").agg(count("*").alias("row_count"))
