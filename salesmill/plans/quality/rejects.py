"""Reconciliation between raw and cleaned tables, and across the reports built on them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from salesmill.functions.columns import as_column, concat_matching_names, nulls_last_key
from salesmill.functions.dates import year_and_month
from salesmill.functions.money import coalesce_zero, order_revenue_aggs, total
from salesmill.functions.text import is_known
from salesmill.operators.accounting import union_all
from salesmill.operators.cleaning import KEPT, CleaningRules
from salesmill.operators.joins import lookup_join
from salesmill.session import run_concurrently
from salesmill.sources.stored import StoredTable
from salesmill.sources.workspace import materialise


def quarantine_rejects(
    tables: Sequence[tuple[CleaningRules, DataFrame]], quarantine_dir: str
) -> DataFrame:
    """Write each raw table's rejected rows with their ``outcome`` and return counts per outcome."""
    spark = tables[0][1].sparkSession

    def quarantine_table(rules: CleaningRules, raw_df: DataFrame) -> DataFrame:
        rejects_table = StoredTable(spark, f"{quarantine_dir}/{rules.table}")
        rejects_table.replace(rules.outcomes(raw_df).filter(col("outcome") != KEPT))
        # Derive the kept count as raw minus rejected to avoid a second cleaning pass.
        reject_counts = rejects_table.read().groupBy("outcome").count()
        return (
            reject_counts.union(reject_counts.select(lit(KEPT), -col("count")))
            .union(raw_df.agg(lit(KEPT), count("*")))
            .select(lit(rules.table).alias("table_name"), "outcome", "count")
        )

    outcome_counts = run_concurrently(
        spark, *[partial(quarantine_table, *table) for table in tables]
    )
    return (
        union_all(outcome_counts)
        .groupBy("table_name", "outcome")
        .agg(F.sum("count").alias("row_count"))
        .filter(col("row_count") > 0)
    )


def find_conflicting_duplicates(rules: CleaningRules, raw_df: DataFrame) -> DataFrame:
    """Find duplicate keys with conflicting values and list the columns that differ.

    ``lost_valid_row`` flags a key that cleaning drops even though one of its rows was valid.
    """
    key = rules.key
    value_columns = [name for name in raw_df.columns if name != rules.key]
    # Duplicates are rare, so find them from the key column alone and compare only those rows.
    keyed_df = raw_df.filter(col(key).isNotNull())
    duplicate_keys = materialise(
        keyed_df.groupBy(key).count().filter("count > 1").select(key), "repeated"
    )
    # Exact duplicates match in every column, so salt hot keys with a generated row ID.
    indexed_df = keyed_df.withColumn("_place", monotonically_increasing_id())
    variants_df = (
        lookup_join(indexed_df, duplicate_keys, [key], ["_place"], how="left_semi")
        .groupBy(key, *map(as_column, value_columns))
        .agg(count("*").alias("_copies"))
    )

    def has_conflict(column: Column) -> Column:
        is_partially_null = count(column).between(1, count("*") - 1)
        return is_partially_null | (F.min(column) != F.max(column))

    is_valid = rules.is_valid(raw_df)
    retained_row_is_valid = min_by(is_valid, nulls_last_key(value_columns))
    return (
        variants_df.groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("variant_count"),
            concat_matching_names(
                {name: has_conflict(as_column(name)) for name in value_columns}
            ).alias("differing_columns"),
            (bool_or(is_valid) & ~retained_row_is_valid).alias("lost_valid_row"),
        )
        .filter(col("variant_count") > 1)
    )


def find_unmatched_keys(
    orders: DataFrame, dimension: str, rules: CleaningRules, raw_df: DataFrame
) -> DataFrame:
    """Return IDs in cleaned orders that are missing from a cleaned dimension, with their revenue.

    ``reason`` is ``absent`` if the ID is also missing from the raw dimension, else ``removed``.
    """
    deduplicated_df = rules.survivors(rules.narrow(raw_df, []))
    dimension_keys = deduplicated_df.select(
        rules.key, rules.is_valid(deduplicated_df).alias("is_kept")
    )
    return (
        orders.groupBy(rules.key)
        .agg(*order_revenue_aggs())
        .join(dimension_keys, rules.key, "left")
        .filter("is_kept IS NOT TRUE")
        .select(
            lit(dimension).alias("dimension"),
            col(rules.key).alias("key_id"),
            when(isnull("is_kept"), "absent").otherwise("removed").alias("reason"),
            "total_orders",
            "total_revenue",
        )
    )


def reconcile_reports(master: DataFrame) -> DataFrame:
    """Return the monthly revenue excluded from each of the segment, product and state reports."""
    in_segment_report, in_product_report, in_state_report = map(
        is_known, ("customer_segment", "product_name", "shipping_state")
    )

    def sum_revenue_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("net_amount"))))

    return master.groupBy(*year_and_month("order_date", "order")).agg(
        total("net_amount").alias("master_revenue"),
        sum_revenue_where(~in_segment_report).alias("outside_segment_report"),
        sum_revenue_where(~in_product_report).alias("outside_product_report"),
        sum_revenue_where(~in_state_report).alias("outside_state_report"),
        sum_revenue_where(
            in_segment_report & in_product_report & in_state_report
        ).alias("in_all_reports"),
    )
