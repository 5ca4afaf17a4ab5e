"""Running sums, lag/lead, ranks and exact quantiles over groups of any size.

A standard window sends each group to a single task. These operators range-partition the rows into
equally sized blocks, regardless of key skew. The window runs within each block, and for the few
groups that span blocks, one summary row per block carries the state across the boundary.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from salesmill.functions.columns import ColumnOrName, as_column
from salesmill.operators.joins import lookup_join
from salesmill.sources.workspace import materialise

Inputs = Mapping[str, ColumnOrName] | None


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Inputs = None,
    totals: Inputs = None,
    previous: Inputs = None,
    following: Inputs = None,
) -> DataFrame:
    """Add running sums, totals and lag/lead values within each group of ``keys``.

    ``order_by`` is ascending with nulls first (negate a number to sort descending) and must be
    unique within a group. Each mapping goes from an output column name to its input: ``sums`` are
    cumulative through the current row, ``totals`` cover the whole group, ``previous`` is a one-row
    lag and ``following`` a one-row lead. ``rows`` is evaluated eagerly.
    """
    # Range boundaries are sampled, so materialise the blocks to keep them stable across reads.
    blocks = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    sort_key = struct(
        *[as_column(column).alias(f"_{i}") for i, column in enumerate(order_by)]
    )
    blocks = materialise(blocks, "blocks").withColumn("_group", struct(*keys, lit(0)))

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    group_window = Window.partitionBy("_group").orderBy("_block")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    local_exprs, carry_exprs, final_exprs = {}, {}, {}
    for name, value in (sums or {}).items():
        local_exprs[name] = F.sum(value).over(block_window.rowsBetween(start, 0))
        carry_exprs[name] = F.sum(F.sum(value)).over(
            group_window.rowsBetween(start, -1)
        )
        final_exprs[name] = coalesce(col(name) + _carried(name), name, _carried(name))
    for name, value in (totals or {}).items():
        local_exprs[name] = F.sum(value).over(block_window.rowsBetween(start, end))
        carry_exprs[name] = F.sum(F.sum(value)).over(
            group_window.rowsBetween(start, end)
        )
        final_exprs[name] = coalesce(_carried(name), name)
    for inputs, offset_fn, boundary_fn in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, value in (inputs or {}).items():
            # Wrap in a struct to distinguish a null lag/lead value from a block boundary.
            local_exprs[name] = offset_fn(struct(as_column(value).alias("value"))).over(
                block_window
            )
            carry_exprs[name] = offset_fn(boundary_fn(value, sort_key)).over(
                group_window
            )
            final_exprs[name] = when(isnull(name), _carried(name)).otherwise(
                col(name)["value"]
            )

    # Only a block's first and last groups can span blocks, so both broadcasts contain at most
    # two rows per shuffle partition.
    boundary_groups = explode(array(F.min("_group"), F.max("_group"))).alias("_group")
    carry_state = (
        blocks.join(
            broadcast(blocks.groupBy("_block").agg(boundary_groups)),
            ["_group", "_block"],
            "semi",
        )
        .groupBy("_group", "_block")
        .agg(
            struct(*[expr.alias(name) for name, expr in carry_exprs.items()]).alias(
                "_carried"
            )
        )
    )
    return (
        blocks.drop("_group")
        .withColumns(local_exprs)
        .withColumn("_group", struct(*keys, lit(0)))
        .join(broadcast(carry_state), ["_group", "_block"], "left")
        .select(
            *rows.columns, *[value.alias(name) for name, value in final_exprs.items()]
        )
    )


def _carried(name: str) -> Column:
    return col("_carried")[name]


def with_dense_rank(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    spread_by: Sequence[str],
    rank: str,
    cumulative: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a dense rank within each group, ordered by the non-null ``measure`` descending.

    ``cumulative`` names an optional output column: the measure summed over all rows of equal or
    better rank. Ties are aggregated before ranking, and ``spread_by`` distinguishes tied rows for
    salting. ``rows`` is read several times, so either materialise it or pass ``census``, a
    materialised table with the keys and measures of exactly the same rows.
    """
    census = rows if census is None else census
    join_key = struct(*keys, measure).alias("_level")
    measure_totals = census.groupBy(*keys, measure).agg(F.sum(measure).alias("_held"))
    sums = {rank: lit(1), **({cumulative: "_held"} if cumulative else {})}
    ranked = with_window_columns(measure_totals, keys, [-col(measure)], sums).select(
        join_key, *sums
    )
    ranked = materialise(ranked, "ranks")
    rows = rows.select("*", join_key)
    census = census.select(*spread_by, join_key)
    return lookup_join(rows, ranked, ["_level"], spread_by, census=census).drop(
        "_level"
    )


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count: str,
) -> DataFrame:
    """Return each group's non-null ``count`` n and its values at sorted positions ceiling(q * n).

    Spark's ``percentile`` collects all distinct values of a group in one task. This builds a
    histogram first and then finds the positions from a distributed cumulative count.
    """
    histogram = (
        rows.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_counts = with_window_columns(
        histogram, keys, [value_col], sums={"_so_far": "_rows"}, totals={count: "_rows"}
    )

    def build_quantile_expr(quantile: Fraction) -> Column:
        meets_threshold = (
            col("_so_far") * quantile.denominator >= col(count) * quantile.numerator
        )
        return F.min(when(meets_threshold, col(value_col)))

    quantile_exprs = [
        build_quantile_expr(quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cumulative_counts.groupBy(*keys, count).agg(*quantile_exprs)
