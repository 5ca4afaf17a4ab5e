"""Tests that the models beat simple baselines on holdout data, without target leakage."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from salesmill.operators.learning import fit_logistic
from salesmill.plans.models import queries, recommendations
from salesmill.plans.models.demand import state_revenue_forecast
from salesmill.plans.models.recommendations import recommend_products
from salesmill.plans.models.segments import impute_segments
from salesmill.session import temporary_settings
from salesmill.sources import schemas
from tests import awkward_tables
from tests.support import make_df, run_sql_file, stage_sizes, collect_sorted

HOLDOUT_START = queries.HALF_YEAR_HOLDOUT_START


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_logistic_fit_recovers_rates_with_large_sample_weights(spark):
    rates = {x: 1 / (1 + np.exp(3 - x)) for x in (-1.0, 0.0, 2.0)}
    rows = [(x, True, 1e9 * rate) for x, rate in rates.items()]
    rows += [(x, False, 1e9 * (1 - rate)) for x, rate in rates.items()]
    train_df = make_df(spark, "x double, hit boolean, n double", rows)
    probability = fit_logistic(train_df, ["x"], "hit", train_df["n"])
    assert dict(train_df.select("x", probability).collect()) == pytest.approx(
        rates, rel=1e-3
    )


def test_forecast_is_robust_to_single_outlier_month(spark):
    months = [
        date(year, month, 1) for year in range(2021, 2025) for month in range(1, 13)
    ]
    revenue = {month: Decimal(100 + month.month) for month in months} | {
        months[20]: Decimal(9999)
    }
    rows = [("North", *entry) for entry in revenue.items()]
    orders_df = make_df(
        spark, "shipping_state string, order_date date, net_amount decimal(18,2)", rows
    )
    forecast = collect_sorted(
        state_revenue_forecast(orders_df, HOLDOUT_START),
        "month_start",
        "forecast_revenue",
    )
    assert forecast == [
        (month, pytest.approx(100 + month.month)) for month in months[-6:]
    ]


@pytest.mark.parametrize("growth", [2, 0.5])
def test_forecast_follows_steep_growth_and_decline(spark, growth):
    months = [
        date(year, month, 1) for year in range(2021, 2025) for month in range(1, 13)
    ]
    rows = [
        ("North", month, Decimal(800 * growth ** (month.year - 2021)))
        for month in months
    ]
    orders_df = make_df(
        spark, "shipping_state string, order_date date, net_amount decimal(18,2)", rows
    )
    forecast = collect_sorted(
        state_revenue_forecast(orders_df, HOLDOUT_START), "forecast_revenue"
    )
    assert forecast == [(pytest.approx(800 * growth**3),)] * 6


def test_clusters_converge_with_lower_inertia_than_revenue_quintiles(spark, data_dir):
    clusters = queries.customer_value_clusters(spark, data_dir).toPandas()
    clusters = clusters.sort_values(["total_revenue", "customer_id"], ignore_index=True)
    rfm = clusters[["recency_days", "total_orders", "total_revenue"]].astype(float)
    features = np.log1p(rfm.clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(clusters.cluster_id).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert set(clusters.cluster_id) == set(range(5))
    assert (nearest_centroid == clusters.cluster_id).mean() >= 0.98
    assert compute_inertia(clusters.cluster_id) < compute_inertia(
        clusters.index * 5 // len(clusters)
    )


def test_repeat_purchase_scores_beat_recency_and_are_calibrated(spark, data_dir):
    scores = (
        queries.repeat_purchase_scores(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
    )
    orders = run_sql_file("clean_orders", data_dir).to_pandas()
    past_order_dates = (
        orders[orders.order_date < HOLDOUT_START].groupby("customer_id").order_date
    )
    holdout_buyers = orders[
        orders.order_date.between(HOLDOUT_START, date(2024, 12, 31))
    ].customer_id
    assert scores.past_orders.to_dict() == past_order_dates.size().to_dict()
    assert scores.last_order_date.to_dict() == past_order_dates.max().to_dict()
    assert (scores.ordered_again == scores.index.isin(holdout_buyers)).all()

    baseline_auc = area_under_curve(
        pd.to_datetime(scores.last_order_date), scores.ordered_again
    )
    assert area_under_curve(scores.probability, scores.ordered_again) > baseline_auc
    assert scores.probability.mean() == pytest.approx(
        scores.ordered_again.mean(), abs=0.1
    )


def test_return_risk_beats_category_rate_baseline(spark, data_dir):
    scores = queries.return_risk_scores(spark, data_dir).toPandas()
    master = (
        run_sql_file("sales_master", data_dir).to_pandas().fillna({"category": "none"})
    )
    master["returned"] = master.status.str.strip(" ") == "RETURNED"
    is_holdout = master.order_date >= queries.YEAR_HOLDOUT_START
    holdout = master[is_holdout]
    category_rates = master[~is_holdout].groupby("category").returned.mean()
    expected_labels = dict(zip(holdout.order_id, holdout.returned))
    assert dict(zip(scores.order_id, scores.was_returned)) == expected_labels
    baseline_auc = area_under_curve(
        holdout.category.map(category_rates), holdout.returned
    )
    assert area_under_curve(scores.probability, scores.was_returned) > baseline_auc


def test_imputed_segments_beat_age_group_mode_baseline(spark, data_dir):
    customers = run_sql_file("clean_customers", data_dir).to_pandas()
    predictions = (
        queries.segment_imputation(spark, data_dir).toPandas().merge(customers)
    )
    labelled = predictions[predictions.customer_segment != "Unknown"]
    baseline = labelled.groupby(labelled.age // 10).customer_segment.transform(
        lambda s: s.mode()[0]
    )
    assert len(predictions) == len(customers)
    assert set(predictions.predicted_segment) <= set(labelled.customer_segment)
    is_correct = labelled.predicted_segment == labelled.customer_segment
    assert is_correct.mean() > (baseline == labelled.customer_segment).mean()


@pytest.mark.parametrize(
    ("segments", "predictions"),
    [(["A", "Unknown"], [None, "A"]), (["A", "B"], ["B", "A"])],
)
def test_segment_imputation_excludes_customers_own_label(spark, segments, predictions):
    rows = [(customer_id, segment, 30) for customer_id, segment in enumerate(segments)]
    customers_df = make_df(
        spark, "customer_id long, customer_segment string, age int", rows
    )
    imputed_df = impute_segments(customers_df, make_df(spark, schemas.SHOP_ORDERS, []))
    assert collect_sorted(imputed_df, "customer_id", "predicted_segment") == list(
        enumerate(predictions)
    )


def get_validated_recommendations(spark, data_dir):
    """Validate each customer's recommendations and return them with a popularity baseline."""
    orders = run_sql_file("clean_orders", data_dir).to_pandas()
    past_purchases = (
        orders[orders.order_date < HOLDOUT_START]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    catalog_ids = set(
        run_sql_file("clean_products", data_dir)["product_id"].to_pylist()
    )
    buyer_counts = Counter(
        product for products in past_purchases for product in products & catalog_ids
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    rows_by_customer = {}
    for customer, *entry in collect_sorted(
        queries.product_recommendations(spark, data_dir)
    ):
        rows_by_customer.setdefault(customer, []).append(entry)
    assert rows_by_customer.keys() <= set(past_purchases.index)
    model_recs, baseline_recs = {}, {}
    for customer, products in past_purchases.items():
        candidates = [product for product in by_popularity if product not in products]
        positions, product_ids, scores = (
            zip(*rows_by_customer[customer])
            if customer in rows_by_customer
            else ((), (), ())
        )
        model_recs[customer], baseline_recs[customer] = set(product_ids), set(
            candidates[:5]
        )
        assert list(positions) == list(range(1, len(baseline_recs[customer]) + 1))
        assert len(model_recs[customer] & set(candidates)) == len(positions)
        assert list(scores) == sorted(scores, reverse=True)
    return model_recs, baseline_recs


def test_recommendation_hit_rate_beats_popularity_baseline(spark, data_dir):
    orders = run_sql_file("clean_orders", data_dir).to_pandas()
    holdout_purchases = (
        orders[orders.order_date >= HOLDOUT_START]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    model_hits, baseline_hits = (
        sum(
            bool(product_ids & holdout_purchases.get(customer, set()))
            for customer, product_ids in recs.items()
        )
        for recs in get_validated_recommendations(spark, data_dir)
    )
    assert model_hits > baseline_hits


def test_co_purchased_products_score_higher_regardless_of_count_or_time_gap(spark):
    related_orders = [
        (customer, item, date(2024, 1, item))
        for customer in range(20)
        for item in range(1, 31)
    ]
    unrelated_orders = [
        (customer, item, date(2024, 1, 1))
        for customer in range(20, 40)
        for item in range(31, 61)
    ]
    history = [*related_orders, *unrelated_orders, (99, 1, date(2024, 1, 1))]
    orders_df = make_df(
        spark, "customer_id long, product_id long, order_date date", history
    )
    recs_df = recommend_products(
        orders_df, orders_df.select("product_id").distinct(), HOLDOUT_START, count=59
    )
    scores = dict(
        collect_sorted(recs_df.where("customer_id = 99"), "product_id", "score")
    )
    assert min(scores[item] for item in range(2, 31)) > max(
        scores[item] for item in range(31, 61)
    )


@pytest.mark.parametrize("broadcast_votes", [0, 1000])
def test_scoring_parallelism_scales_with_vote_count(
    spark, at_scale, monkeypatch, broadcast_votes
):
    history = [
        (customer, (customer + item) % 30, date(2024, 1, 1))
        for customer in range(60)
        for item in range(5)
    ]
    orders_df = make_df(
        spark, "customer_id long, product_id long, order_date date", history
    )
    products_df = orders_df.select("product_id").distinct()
    expected = collect_sorted(recommend_products(orders_df, products_df, HOLDOUT_START))
    monkeypatch.setattr(recommendations, "BROADCAST_VOTES", broadcast_votes)
    with temporary_settings(spark, {"spark.salesmill.rowsPerTask": "100"}):
        recs_df = recommend_products(orders_df, products_df, HOLDOUT_START)
    with stage_sizes(spark) as task_counts:
        assert collect_sorted(recs_df) == expected
    assert max(task_counts) > 20


def test_recommendations_are_empty_only_without_candidates(
    spark, at_scale, awkward_dir
):
    model_recs, _ = get_validated_recommendations(spark, awkward_dir)
    assert min(map(len, model_recs.values())) == 0 < max(map(len, model_recs.values()))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.state_revenue_forecast,
            ("shipping_state", "month_start", "forecast_revenue"),
        ),
        (queries.repeat_purchase_scores, ("customer_id", "probability")),
        (queries.return_risk_scores, ("order_id", "probability")),
        (
            queries.product_recommendations,
            ("customer_id", "position", "product_id", "score"),
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, columns
):
    def perturb_holdout_outcome(order):
        if order["order_date"] < HOLDOUT_START:
            return order
        if query is queries.return_risk_scores:
            return order | {"status": "Returned"}
        return order | {"customer_id": 2, "net_amount": -order["net_amount"]}

    orders = map(
        perturb_holdout_outcome, run_sql_file("clean_orders", awkward_dir).to_pylist()
    )
    awkward_tables.write(
        tmp_path, awkward_tables.generate_tables() | {"shop_orders": list(orders)}
    )
    predictions = collect_sorted(query(spark, awkward_dir), *columns)
    assert predictions and None not in [row[-1] for row in predictions]
    assert predictions == collect_sorted(query(spark, str(tmp_path)), *columns)
