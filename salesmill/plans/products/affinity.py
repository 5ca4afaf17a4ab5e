"""Product affinity: co-purchased pairs, frequent itemsets and PageRank over purchase sequences."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    lit,
    nullif,
    size,
    when,
)

from salesmill.functions.money import ratio
from salesmill.operators.baskets import frequent_pairs, frequent_itemsets
from salesmill.operators.graphs import page_rank
from salesmill.operators.ordered import with_window_columns
from salesmill.plans.customers.activity import ORDER_SEQUENCE
from salesmill.sources.workspace import materialise


def find_co_purchased_pairs(orders: DataFrame, min_customers: int = 3) -> DataFrame:
    """Find product pairs that at least ``min_customers`` customers each ordered on a single day.

    ``overlap`` is the ratio of these customers to all customers who ever ordered either product.
    """
    purchases = orders.select("customer_id", "order_date", "product_id")
    purchases = materialise(purchases.toDF("owner", "visit", "item"), "purchases")
    pairs = frequent_pairs(purchases, min_customers)
    customer_counts = purchases.groupBy("item").agg(count_distinct("owner"))
    union_size = col("customers_a") + col("customers_b") - col("pair_customers")
    return (
        pairs.toDF("product_a", "product_b", "pair_customers")
        .join(customer_counts.toDF("product_b", "customers_b"), "product_b")
        .join(customer_counts.toDF("product_a", "customers_a"), "product_a")
        .select(
            "product_a", "product_b", "pair_customers", "customers_a", "customers_b"
        )
        .withColumn("overlap", ratio("pair_customers", union_size))
    )


def frequent_product_sets(
    orders: DataFrame,
    min_customers: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of two or more products in customers' full purchase histories."""
    purchases = orders.select("customer_id", "product_id").toDF("owner", "item")
    purchases = materialise(purchases.distinct(), "holdings")
    num_customers = purchases.agg(count_distinct("owner")).first()[0]
    itemsets = frequent_itemsets(
        purchases, max(min_customers, ceil(num_customers * min_support))
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("owners").alias("total_customers"),
        ratio("owners", lit(num_customers)).alias("support"),
    )


def compute_product_page_rank(orders: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each ordered product's PageRank from transitions between customers' orders."""
    orders = orders.select("customer_id", *ORDER_SEQUENCE, "product_id")
    transitions = (
        with_window_columns(
            orders, ["customer_id"], ORDER_SEQUENCE, previous={"source": "product_id"}
        )
        .groupBy(nullif("source", "product_id"), "product_id")
        .count()
        .toDF("source", "target", "weight")
    )
    # Rows with a null source are not edges, but ensure that every product appears as a target.
    transitions = materialise(transitions, "journey_steps")
    is_edge = col("source").isNotNull()
    edges = transitions.filter(is_edge)
    in_degrees = transitions.groupBy(col("target").alias("node")).agg(
        F.sum(when(is_edge, col("weight")).otherwise(0)).alias("moves_in")
    )
    out_degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    scores = page_rank(in_degrees.select("node"), edges, damping)
    return (
        scores.join(in_degrees, "node")
        .join(out_degrees, "node", "left")
        .select(
            col("node").alias("product_id"),
            "moves_in",
            coalesce("moves_out", lit(0)).alias("moves_out"),
            "score",
        )
    )
