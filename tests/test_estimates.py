"""Tests that sketch and sample estimates stay within their documented error bounds."""

from decimal import Decimal
from math import ceil, sqrt

import numpy as np
import pytest

from salesmill.plans.estimates import queries
from salesmill.plans.estimates.samples import sample_by_state
from salesmill.plans.estimates.sketches import sale_value_quantiles
from salesmill.sources import schemas
from salesmill.sources.inputs import read_raw
from tests.support import make_df, run_sql_file, collect_sorted


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


def group_rows(table, key_fn):
    """Group an Arrow table's rows by ``key_fn``. Null key values appear as None."""
    groups = {}
    for row in table.to_pylist():
        groups.setdefault(key_fn(row), []).append(row)
    return groups


def test_reach_is_within_five_percent_at_every_grain(spark, data_dir):
    customers_by_group = {}
    for order in run_sql_file("clean_orders", data_dir).to_pylist():
        dimensions = (
            order["shipping_state"],
            order["order_date"].year,
            order["order_date"].month,
        )
        if dimensions[0] not in (None, "Unknown"):
            for depth, grain in enumerate(
                ("all", "state", "state_year", "state_month")
            ):
                group_key = grain, *dimensions[:depth], *[None] * (3 - depth)
                customers_by_group.setdefault(group_key, []).append(
                    order["customer_id"]
                )
    reach_df = queries.approx_customer_reach(spark, data_dir)
    estimates = {row[:4]: row[4:] for row in reach_df.collect()}
    assert estimates.keys() == customers_by_group.keys()
    for group_key, customer_ids in customers_by_group.items():
        expected_distinct = pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)
        assert estimates[group_key] == (len(customer_ids), expected_distinct)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sales = run_sql_file("clean_sales", data_dir)
    sales_by_group = group_rows(
        sales, lambda sale: (sale["region"], sale["sale_year"], sale["sale_month"])
    )
    estimates = queries.approx_sale_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(sales_by_group)
    for row in estimates:
        amounts = sorted(sale["net_amount"] for sale in sales_by_group[row[:3]])
        assert row.total_orders == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            rank_error = min(abs(rank - quantile * len(amounts)) for rank in ranks)
            assert rank_error <= len(amounts) / 200 + 1


def test_sampled_revenue_is_exact_for_small_states_and_close_for_large_ones(
    spark, data_dir
):
    orders_by_state = group_rows(
        run_sql_file("clean_orders", data_dir), lambda order: order["shipping_state"]
    )
    estimates = queries.sampled_revenue_estimate(spark, data_dir).collect()
    assert len(estimates) == len(orders_by_state)
    outlier_count = 0
    for state, order_count, sample_size, estimate in estimates:
        amounts = [order["net_amount"] for order in orders_by_state[state]]
        assert (order_count, sample_size) == (
            len(amounts),
            min(order_count, max(100, ceil(order_count / 20))),
        )
        if sample_size == order_count:
            assert estimate == sum(amounts)
        else:
            std_error = (
                order_count
                * np.std(np.array(amounts, float), ddof=1)
                * sqrt((1 - sample_size / order_count) / sample_size)
            )
            outlier_count += abs(estimate - sum(amounts)) > 3 * std_error
    assert outlier_count <= ceil(len(orders_by_state) / 10)


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir, "shop_orders")

    def collect_sample(df, seed):
        return collect_sorted(
            sample_by_state(df, at_least=5, seed=seed), "order_id", "weight"
        )

    sample = collect_sample(raw_df, seed=1)
    assert (
        sample
        == collect_sample(raw_df.repartition(5), seed=1)
        != collect_sample(raw_df, seed=2)
    )
    order_count = run_sql_file("clean_orders", awkward_dir).num_rows
    assert sum(weight for _, weight in sample) == pytest.approx(order_count)


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = [Decimal("1234567890123456.78"), Decimal("9999999999999999.99")]
    sales_df = make_df(
        spark, schemas.RETAIL_SALES, [{"net_amount": amount} for amount in amounts]
    )
    assert collect_sorted(sale_value_quantiles(sales_df), "p50", "p99") == [
        tuple(amounts)
    ]
