"""Top-k selection, deduplication and window functions for pre-aggregated reports.

For windows whose row count grows with the data, see :mod:`salesmill.operators.ordered`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    desc,
    isnull,
    monotonically_increasing_id,
    shiftright,
    when,
)

from salesmill.functions.columns import ColumnOrName, as_column
from salesmill.functions.money import TOTAL
from salesmill.operators.skew import hot_keys, repartition_by_keys

# A row range covers up to 2**16 consecutive rows of one input partition.
_RANGE_BITS = 16


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so a hot key
    contributes at most ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(col(position_col) <= k)


def dedup_sort_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Return the tie-break order for duplicates: non-key columns in schema order, nulls last."""
    sort_cols = [name for name in df.columns if name not in keys] or keys
    return [as_column(name).asc_nulls_last() for name in sort_cols]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Keep one whole row per key. Unlike ``dropDuplicates``, this is deterministic on retries."""
    order_by = order_by or dedup_sort_order(df, keys)
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def flag_first(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Flag the row that deduplication would keep for each non-null key of a materialised table.

    All rows are returned, so hot keys cannot be filtered before the shuffle. Instead, they are
    ranked in two stages: first within each row range of the input, then among the first rows of
    those ranges. Rows eliminated in the first stage, and rows with null keys, stay distributed.
    """
    range_id = shiftright(monotonically_increasing_id(), _RANGE_BITS)
    window = Window.partitionBy(key, "_stretch").orderBy(*dedup_sort_order(df, [key]))
    is_first = F.row_number().over(window) == 1
    hot_keys_df = broadcast(hot_keys(df, key))
    regular_df = df.join(hot_keys_df, key, "left_anti").withColumn(
        "_stretch", when(isnull(key), range_id)
    )
    skewed_df = df.join(hot_keys_df, key, "left_semi").withColumn("_stretch", range_id)
    # Clear the range id on each range's first row so those rows share a window in the second stage.
    skewed_df = repartition_by_keys(skewed_df, key, "_stretch").withColumn(
        "_stretch", when(~is_first, col("_stretch"))
    )
    skewed_df = repartition_by_keys(skewed_df, key, "_stretch")
    is_retained = col("_stretch").isNull() & is_first
    flagged_df = regular_df.withColumn(flag_col, is_retained).unionByName(
        skewed_df.withColumn(flag_col, is_retained)
    )
    return flagged_df.drop("_stretch")


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. The single-partition window sees only those."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(position_col), "*")


def rank_descending(measure: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the dense rank of report rows by ``measure`` descending."""
    return dense_rank().over(Window.partitionBy(*partition_by).orderBy(desc(measure)))


def running_total(
    measure: str, partition_by: Sequence[ColumnOrName], order_by: Sequence[str]
) -> Column:
    """Return the cumulative sum of a report's measure per group, including the current row."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    window = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(measure).over(window).cast(TOTAL)
