"""Tests for the cleaning rules, and for the reports on a small hand-verified dataset."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, unix_seconds

from salesmill.plans.quality.rejects import quarantine_rejects
from salesmill.plans.shop import reports
from salesmill.plans.shop.master import build_master
from salesmill.plans.shop.rules import CUSTOMERS, ORDERS, PRODUCTS
from salesmill.plans.shop.validation import UnreadableDatesError, clean_customers
from salesmill.sources import schemas
from salesmill.sources.stored import StoredTable
from tests.support import make_df, collect_sorted


def order(
    order_id,
    customer_id=1,
    product_id=10,
    order_date="2023-01-05",
    amount="100",
    status="Delivered",
    state="TX",
):
    net_amount = amount and Decimal(amount)
    return (
        order_id,
        customer_id,
        product_id,
        date.fromisoformat(order_date),
        net_amount,
        status,
        state,
    )


def customer(customer_id, segment="Budget", age=30, active="Yes", registered=None):
    return {
        "customer_id": customer_id,
        "first_name": "a",
        "last_name": "b",
        "customer_segment": segment,
        "registration_date": registered,
        "is_active": active,
        "age": age,
    }


@pytest.fixture
def raw_orders(spark):
    rows = [
        order(1),
        order(1),
        order(2, 2, 11, "2023-01-20", status="shipped"),
        order(3, 3, 12, "2023-03-02", "40", " Cancelled "),
        order(4, status="cancelled"),
        order(5, status=None),
        order(6, amount=None),
        order(7, 4, 13, "2023-03-15", "10.01", state="Unknown"),
        order(8, 5, 13, "2024-01-01", "5", state="CA"),
        order(8, 5, 13, "2024-01-01", None, state="CA"),
        order(9, status="Cancelled"),
        order(9, status="Delivered"),
        order(None),
    ]
    return make_df(spark, schemas.SHOP_ORDERS, rows)


@pytest.fixture
def customers(spark):
    rows = [
        customer(1, " premium", 18),
        customer(2, "REGULAR", 80, "yes"),
        customer(3, "Premium", active=" no "),
        customer(4, None),
        customer(5, "budget", active="N"),
        customer(6, "Premium", 81),
    ]
    return CUSTOMERS.clean(make_df(spark, schemas.SHOP_CUSTOMERS, rows))


@pytest.fixture
def products(spark):
    rows = [
        (10, "Lamp", "home ", None, "Active"),
        (11, "Rug", "HOME", None, "active"),
        (12, "Vase", "Home", None, " inactive"),
        (13, "Mug", "Home", None, "Discontinued"),
    ]
    return PRODUCTS.clean(make_df(spark, schemas.SHOP_PRODUCTS, rows))


def collect_lines(report_df):
    return [" ".join(map(str, row)) for row in report_df.collect()]


def test_master_keeps_orders_of_removed_customers_and_products(
    raw_orders, customers, products
):
    master_df = build_master(ORDERS.clean(raw_orders), customers, products)
    assert collect_sorted(
        master_df, "order_id", "status", "customer_segment", "product_status"
    ) == [
        (1, "DELIVERED", "Premium", "ACTIVE"),
        (2, "SHIPPED", "Regular", "ACTIVE"),
        (3, " CANCELLED ", None, None),
        (7, "DELIVERED", "Unknown", "DISCONTINUED"),
        (8, "DELIVERED", "Budget", "DISCONTINUED"),
    ]


def test_reports_match_hand_verified_results(raw_orders, customers, products):
    orders_df = ORDERS.clean(raw_orders)
    assert collect_lines(reports.monthly_revenue(orders_df)) == [
        "2023 1 200.00 2 100.00",
        "2023 3 50.01 2 25.01",
        "2024 1 5.00 1 5.00",
    ]
    assert collect_lines(reports.segment_ranking(orders_df, customers)) == [
        "Premium 1 1 100.00 100.00 1",
        "Regular 1 1 100.00 100.00 1",
        "Budget 1 1 5.00 5.00 2",
    ]
    assert collect_lines(reports.product_ranking(orders_df, products)) == [
        "Lamp Home 1 1 100.00 100.00 1",
        "Rug Home 1 1 100.00 100.00 1",
        "Mug Home 2 2 15.01 7.51 2",
    ]
    assert collect_lines(reports.state_running_revenue(orders_df)) == [
        "TX 2023 1 2 2 200.00 100.00 200.00",
        "TX 2023 3 1 1 40.00 40.00 240.00",
        "CA 2024 1 1 1 5.00 5.00 5.00",
    ]


def test_quarantines_each_rejected_row_with_first_failed_rule(
    spark, raw_orders, tmp_path
):
    counts_df = quarantine_rejects([(ORDERS, raw_orders.repartition(3))], str(tmp_path))
    rejected_df = StoredTable(spark, f"{tmp_path}/{ORDERS.table}").read()
    assert rejected_df.columns == [*raw_orders.columns, "outcome"]
    assert collect_sorted(rejected_df, "order_id", "status", "outcome") == [
        (None, "Delivered", "null_key"),
        (1, "Delivered", "repeat"),
        (4, "cancelled", "status"),
        (5, None, "status"),
        (6, "Delivered", "missing_value"),
        (8, "Delivered", "repeat"),
        (9, "Cancelled", "status"),
        (9, "Delivered", "repeat"),
    ]
    assert ("kept", 5) in collect_sorted(counts_df, "outcome", "row_count")


def test_extra_columns_pass_through_and_break_deduplication_ties(spark):
    raw_df = make_df(spark, schemas.SHOP_ORDERS, [order(1)])
    raw_df = raw_df.withColumn("gift.wrap", explode(lit(["red", None, "blue"])))
    assert ORDERS.clean(raw_df).first()["gift.wrap"] == "blue"


def test_missing_required_column_raises(raw_orders):
    with pytest.raises(ValueError, match="shop_orders lacks the columns .'status'"):
        ORDERS.clean(raw_orders.drop("status"))


def test_nan_amount_is_treated_as_missing(spark):
    raw_df = make_df(spark, schemas.SHOP_ORDERS, [order(1)])
    assert ORDERS.clean(raw_df.withColumn("net_amount", lit(float("nan")))).isEmpty()


def test_all_rows_use_given_processing_timestamp(raw_orders):
    processed_at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    timestamps_df = (
        ORDERS.clean(raw_orders, processed_at)
        .select(unix_seconds(ORDERS.stamp))
        .distinct()
    )
    assert collect_sorted(timestamps_df) == [(processed_at.timestamp(),)]


def test_strict_mode_raises_on_invalid_dates_only_for_retained_customers(spark):
    rejected_row = customer(3, age=9, registered="?")
    rows = [customer(1, registered="2021-03-04"), customer(2), rejected_row]
    assert (
        clean_customers(
            make_df(spark, schemas.SHOP_CUSTOMERS, rows), strict=True
        ).count()
        == 2
    )

    raw_df = make_df(
        spark, schemas.SHOP_CUSTOMERS, [customer(4, registered="2021-02-30")]
    )
    assert collect_sorted(clean_customers(raw_df), "registration_date") == [(None,)]
    with pytest.raises(UnreadableDatesError, match="2021-02-30"):
        clean_customers(raw_df, strict=True)
