"""Propensity models for repeat purchases and order returns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    rint,
    struct,
    trim,
    when,
)

from salesmill.operators.joins import lookup_join
from salesmill.operators.learning import fit_logistic
from salesmill.sources.workspace import materialise

RETURN_LABELS = ("category", "payment_method", "customer_segment")
# Pseudo-count that smooths each categorical value's return rate towards the overall rate.
PRIOR_ORDERS = 20


def repeat_purchase_scores(
    orders: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each customer's probability of reordering within ``horizon_months`` of ``cutoff``.

    Only customers who ordered before the cutoff are scored. The model is trained one period
    earlier, so its labels also predate the cutoff. Later orders only supply ``ordered_again``, the
    ground truth for evaluating the scores.
    """
    scoring_cutoff = lit(cutoff)
    training_cutoff = add_months(scoring_cutoff, -horizon_months)
    horizon_end = add_months(scoring_cutoff, horizon_months)
    order_date = col("order_date")
    customers = (
        orders.groupBy("customer_id", "order_date")
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum(when(order_date < scoring_cutoff, col("count"))).alias("past_orders"),
            F.max(when(order_date < scoring_cutoff, order_date)).alias(
                "last_order_date"
            ),
            _purchase_features(training_cutoff, scoring_cutoff).alias("then"),
            _purchase_features(scoring_cutoff, horizon_end).alias("now"),
        )
        .filter(col("past_orders").isNotNull())
    )
    customers = materialise(customers, "customer_habits")
    training_data = customers.select("then.*").filter(col("recency").isNotNull())
    feature_cols = [name for name in training_data.columns if name != "ordered_again"]
    probability = fit_logistic(training_data, feature_cols, "ordered_again", lit(1))
    passthrough_cols = ["customer_id", "past_orders", "last_order_date"]
    return customers.select(*passthrough_cols, "now.*").select(
        *passthrough_cols, "ordered_again", probability.alias("probability")
    )


def _purchase_features(cutoff: Column, horizon_end: Column) -> Column:
    """Aggregate order dates into features before ``cutoff`` and a label up to ``horizon_end``."""
    order_date = col("order_date")
    days_ago = when(order_date < cutoff, datediff(cutoff, order_date))
    return struct(
        log1p(F.min(days_ago) / 30).alias("recency"),
        log1p(F.max(days_ago) / 30).alias("tenure"),
        log1p(count(days_ago)).alias("visits"),
        log1p(count_if(days_ago <= 365)).alias("recent_visits"),
        bool_or((order_date >= cutoff) & (order_date < horizon_end)).alias(
            "ordered_again"
        ),
    )


def predict_return_risk(master: DataFrame, cutoff: date) -> DataFrame:
    """Predict the return probability of orders on or after ``cutoff``, training on earlier orders.

    Categorical features are target-encoded as the log odds ratio of their smoothed return rate to
    the overall rate. Null is its own category, and values unseen in training get the overall rate.
    """
    numeric_features = {
        "discount": coalesce(col("discount_pct") / 10, lit(0.0)),
        "amount": rint(log1p(greatest(col("net_amount"), lit(0))) * 2) / 2,
    }
    orders = master.select(
        "order_id",
        "order_date",
        (trim("status") == "RETURNED").alias("was_returned"),
        *[struct(name).alias(name) for name in RETURN_LABELS],
        *[feature.alias(name) for name, feature in numeric_features.items()],
    )
    orders = materialise(orders, "return_features")
    training_data = (
        orders.filter(col("order_date") < cutoff)
        .groupBy(*RETURN_LABELS, *numeric_features, "was_returned")
        .agg(count("*").alias("orders"), F.min("order_id").alias("order_id"))
    )
    training_data = materialise(training_data, "return_examples")

    return_count = F.sum(col("orders") * col("was_returned").cast("int"))
    overall_rate = (
        training_data.agg((return_count + 0.5) / (F.sum("orders") + 1)).first()[0]
        or 0.5
    )
    smoothed_rate = (return_count + PRIOR_ORDERS * overall_rate) / (
        F.sum("orders") + PRIOR_ORDERS
    )
    log_odds_ratio = log(
        smoothed_rate / (1 - smoothed_rate) * (1 - overall_rate) / overall_rate
    )
    encodings = {
        name: training_data.groupBy(name).agg(log_odds_ratio.alias(f"{name}_lift"))
        for name in RETURN_LABELS
    }

    def add_target_encodings(df: DataFrame) -> DataFrame:
        joined = df
        for name, encoding in encodings.items():
            joined = lookup_join(joined, encoding, [name], ["order_id"], census=df)
        return joined.fillna({f"{name}_lift": 0.0 for name in encodings})

    feature_cols = [*numeric_features, *(f"{name}_lift" for name in encodings)]
    probability = fit_logistic(
        add_target_encodings(training_data), feature_cols, "was_returned", col("orders")
    )
    return add_target_encodings(orders.filter(col("order_date") >= cutoff)).select(
        "order_id", "order_date", "was_returned", probability.alias("probability")
    )
