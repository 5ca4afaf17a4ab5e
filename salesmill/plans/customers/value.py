"""Customer value metrics: profiles, revenue rankings and RFM scores."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, unix_date, when

from salesmill.functions.money import (
    TOTAL,
    coalesce_zero,
    order_revenue_aggs,
    order_revenue_rollup_aggs,
    total,
)
from salesmill.operators.joins import lookup_join
from salesmill.operators.ordered import exact_quantiles, with_dense_rank
from salesmill.sources.workspace import materialise


def customer_summary(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one profile per cleaned customer, including their top category by spend."""
    customer_products = orders.groupBy("customer_id", "product_id").agg(
        *order_revenue_aggs(),
        lit(1).alias("distinct_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    rollup_aggs = [
        *order_revenue_rollup_aggs(),
        F.sum("distinct_products").alias("distinct_products"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    ]
    sort_key = when(isnotnull("category"), struct(-col("total_revenue"), "category"))
    categories = products.select("product_id", "category")
    # Pre-aggregating by product limits customer skew, and all later steps reuse one partitioning.
    customer_totals = (
        lookup_join(customer_products, categories, ["product_id"], ["customer_id"])
        .repartition("customer_id")
        .groupBy("customer_id", "category")
        .agg(*rollup_aggs)
        .groupBy("customer_id")
        .agg(*rollup_aggs, F.min(sort_key)["category"].alias("top_category"))
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "customer_segment",
        coalesce("total_orders", lit(0)).alias("total_orders"),
        coalesce("distinct_products", lit(0)).alias("distinct_products"),
        coalesce_zero("total_revenue").alias("total_revenue"),
        "first_order_date",
        "last_order_date",
        "top_category",
    )


def customer_ranking(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank customers who have orders by revenue, overall and within their segment.

    ``cumulative_revenue`` is the total revenue of all customers with the same or a better rank.
    """
    revenue = (
        orders.groupBy("customer_id")
        .agg(total("net_amount").alias("total_revenue"))
        .join(
            customers.select("customer_id", "customer_segment"), "customer_id", "left"
        )
    )
    revenue = materialise(revenue, "spenders")
    rank_kwargs = {
        "measure": "total_revenue",
        "spread_by": ["customer_id"],
        "census": revenue,
    }
    ranked = with_dense_rank(
        revenue, [], rank="revenue_rank", cumulative="cumulative_revenue", **rank_kwargs
    )
    ranked = with_dense_rank(
        ranked, ["customer_segment"], rank="segment_rank", **rank_kwargs
    )
    return ranked.select(
        "customer_id",
        "customer_segment",
        "total_revenue",
        "revenue_rank",
        "segment_rank",
        col("cumulative_revenue").cast(TOTAL),
    )


def buying_behaviour(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and recency in days per customer, as of the latest order date."""
    buyers = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), *order_revenue_aggs()
    )
    buyers = materialise(buyers, "buyers")
    as_of_day = buyers.agg(unix_date(F.max("last_order_date"))).first()[0]
    recency = (
        (lit(as_of_day) - unix_date("last_order_date"))
        .cast("int")
        .alias("recency_days")
    )
    return buyers.select("customer_id", recency, "total_orders", "total_revenue")


def rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Compute RFM scores as 1 + floor(levels * fraction of customers with a strictly worse value).

    This equals adding one point for each exact quantile k / levels that the customer's value
    exceeds, so scoring needs only a few cut points rather than a global sort.
    """
    buyers = buying_behaviour(orders)
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_revenue"),
    }
    values = buyers.select(
        *[value.cast(TOTAL).alias(name) for name, value in measures.items()]
    )
    quantiles = {f"cut_{k}": Fraction(k, levels) for k in range(1, levels)}
    thresholds = exact_quantiles(
        values.unpivot([], None, "score", "value"),
        ["score"],
        "value",
        quantiles,
        count="customers",
    )
    cut_points = {
        row.score: [row[name] for name in quantiles] for row in thresholds.collect()
    }
    scores = {
        name: sum(
            ((value > cut).cast("int") for cut in cut_points.get(name, ())), lit(1)
        )
        for name, value in measures.items()
    }
    return buyers.withColumns(scores)
