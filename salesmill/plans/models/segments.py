"""Customer segmentation: behavioural clustering and imputation of unknown segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from salesmill.functions.text import is_known
from salesmill.operators.joins import lookup_join
from salesmill.operators.learning import k_means, standardise
from salesmill.operators.ordered import with_window_columns
from salesmill.operators.skew import repartition_by_keys
from salesmill.plans.customers.value import buying_behaviour
from salesmill.sources.workspace import materialise

# Approximate number of bins per feature, assumed for Laplace (add-one) smoothing.
BINS_PER_FEATURE = 12


def cluster_customers_by_value(orders: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster customers by the standardised logarithms of recency, order count and revenue.

    K-means is initialised from equal-frequency revenue bins, so it needs no random seed and its
    within-cluster variance is no higher than that of the bins.
    """
    buyers = buying_behaviour(orders)
    measures = ["recency_days", "total_orders", greatest("total_revenue", lit(0))]
    features = dict(
        zip("xyz", standardise(buyers, [log1p(value) for value in measures]))
    )
    ranked = with_window_columns(
        buyers, [], ["total_revenue", "customer_id"], {"number": lit(1)}
    )
    initial_cluster = floor(
        (col("number") - 1) * num_clusters / max(buyers.count(), 1)
    ).cast("int")
    points = materialise(
        ranked.withColumns({**features, "band": initial_cluster}), "customer_points"
    )
    cluster = k_means(points, list(features), start="band")
    return points.select(*buyers.columns, cluster.alias("cluster_id"))


def impute_segments(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Predict a known segment for every customer using naive Bayes on age and buying behaviour.

    The model is a table of counts. Subtracting a customer's own contribution gives an exact
    leave-one-out model, so predictions for labelled customers can be used to measure accuracy.
    """
    features = materialise(_build_features(customers, orders), "customer_traits")
    exploded_cols = [
        "customer_id",
        "customer_segment",
        posexplode("bands").alias("trait", "band"),
    ]
    counts = (
        features.filter(is_known("customer_segment"))
        .select(*exploded_cols)
        .groupBy("trait", "band", col("customer_segment").alias("segment"))
        .count()
    )
    # Repartition by customer before exploding to avoid shuffling the expanded rows.
    joined = lookup_join(
        repartition_by_keys(features, "customer_id").select(*exploded_cols),
        materialise(counts, "trait_counts"),
        ["trait", "band"],
        spread_by=["customer_id"],
    )

    leave_one_out_count = col("count") - (
        col("segment") == col("customer_segment")
    ).cast("int")
    # Feature 0 is constant, so its count is the segment size and gives the class prior.
    is_prior = col("trait") == 0
    num_features = len(_feature_bins()) - 1
    prior_term = log(leave_one_out_count) - num_features * log(
        leave_one_out_count + BINS_PER_FEATURE
    )
    log_term = when(is_prior, prior_term).otherwise(log1p(leave_one_out_count))
    # Sum in fixed point to keep the score independent of row order.
    score = F.sum((log_term * 1e9).cast("bigint"))
    candidate = when(
        bool_or(is_prior & (leave_one_out_count > 0)), struct(-score, "segment")
    )
    return (
        joined.groupBy("customer_id", "customer_segment", "segment")
        .agg(candidate.alias("choice"))
        .groupBy("customer_id", "customer_segment")
        .agg(F.min("choice")["segment"].alias("predicted_segment"))
    )


def _build_features(customers: DataFrame, orders: DataFrame) -> DataFrame:
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        avg("discount_pct").alias("discount"),
        avg("quantity").alias("quantity"),
        try_divide(F.sum("net_amount"), F.sum("quantity")).alias("unit_price"),
    )
    return customers.join(order_stats, "customer_id", "left").select(
        "customer_id", "customer_segment", array(*_feature_bins()).alias("bands")
    )


def _feature_bins() -> list[Column]:
    """Return bins for the constant feature, then the observed features. Nulls get their own bin."""
    scaled = [
        lit(0),
        col("age") / 5,
        log2("orders"),
        sqrt(F.abs("discount")) * 2,
        log2("quantity") * 2,
        log2("unit_price") * 2,
    ]
    return [coalesce(floor(value), lit(-999)) for value in scaled]
