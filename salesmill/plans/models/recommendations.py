"""Item-to-item product recommendations with a popularity baseline.

A candidate's score is its share of all purchases plus its association with each product the
customer has bought, measured as co-occurrence in excess of chance. Purchase histories are never
truncated. To avoid a cross join of customers and products, a product is scored only if it is
popular enough to reach the customer's top N or is associated with one of their purchases. This
pruning is lossless, so the result is the exact top N under the model.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from salesmill.operators.baskets import group_by_item_pairs
from salesmill.operators.joins import lookup_join
from salesmill.operators.ordered import with_window_columns
from salesmill.operators.ranking import top_per_group
from salesmill.operators.skew import fits_broadcast, repartition_by_keys
from salesmill.sources.workspace import materialise

# Number of standard errors subtracted from a pair's excess co-occurrence to discount noise.
STANDARD_ERRORS = 1.25
# Added to a product's co-occurrence total so that a few chance pairs give no strong association.
SHRINKAGE = 20
# Always broadcast a vote table of up to this many rows to avoid shuffling the expanded join output.
BROADCAST_VOTES = 500_000


def recommend_products(
    orders: DataFrame, products: DataFrame, cutoff: date, count: int = 5
) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer who ordered before ``cutoff``.

    Only orders before the cutoff are used for training, and only cleaned products that appear in
    those orders are candidates.
    """
    history = (
        orders.filter(col("order_date") < cutoff)
        .groupBy("customer_id", "product_id")
        .agg(F.min("order_date").alias("first_date"))
    )
    catalogue = products.select("product_id", lit(True).alias("is_offered"))
    history = materialise(
        lookup_join(history, catalogue, ["product_id"], ["customer_id"]), "history"
    )
    purchases = history.filter("is_offered")
    popularity = _compute_popularity(purchases)
    votes = materialise(
        _build_vote_table(popularity, _find_associated_products(purchases, popularity)),
        "votes",
    )
    should_broadcast = fits_broadcast(votes) or votes.count() <= BROADCAST_VOTES
    max_joined_rows = _max_votes_per_purchase(history, votes, count)

    # For a customer with k products, the k + count most popular include at least `count` new ones.
    purchase_number = row_number().over(
        Window.partitionBy("customer_id").orderBy("product_id")
    )
    first_rank = when(col("place") == 1, 1).otherwise(col("place") + count)
    ranks = sequence(first_rank, col("place") + count).cast("array<bigint>")
    lookup_keys = (
        repartition_by_keys(
            history,
            "customer_id",
            expands_to=max_joined_rows if should_broadcast else 0,
        )
        .withColumn("place", purchase_number)
        .select("customer_id", posexplode(concat(array("product_id"), ranks)))
        .select(
            "customer_id", (col("pos") > 0).alias("is_rank"), col("col").alias("cue")
        )
    )
    if should_broadcast:
        customer_votes = lookup_keys.join(broadcast(votes), ["is_rank", "cue"])
    else:
        customer_votes = lookup_join(
            lookup_keys, votes, ["is_rank", "cue"], ["customer_id"], how="inner"
        )
        customer_votes = repartition_by_keys(
            customer_votes, "customer_id", expands_to=max_joined_rows
        )
    score = F.max("share") + coalesce(F.sum("pull").cast("double"), lit(0.0))
    candidates = (
        customer_votes.groupBy("customer_id", "product_id")
        .agg(score.alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(col("is_owned").isNull())
    )
    top_products = top_per_group(
        candidates, ["customer_id"], [desc("score"), "product_id"], count
    )
    # Each scoring task outputs few rows, so consolidate them into fewer partitions.
    return top_products.select(
        "customer_id", "position", "product_id", "score"
    ).repartition("customer_id")


def _max_votes_per_purchase(history: DataFrame, votes: DataFrame, count: int) -> int:
    """Return an upper bound on the scoring join's row count, summed over all purchases.

    Each purchase matches all vote rows for its product and at most ``count + 1`` popularity ranks.
    """
    by_product = votes.filter(~col("is_rank")).groupBy(col("cue").alias("product_id"))
    vote_counts = by_product.agg(F.count("*").alias("votes"))
    purchase_counts = (
        history.groupBy("product_id").count().join(vote_counts, "product_id", "left")
    )
    max_rows = col("count") * (coalesce("votes", lit(0)) + count + 1)
    return purchase_counts.agg(F.sum(max_rows)).first()[0] or 0


def _build_vote_table(popularity: DataFrame, associations: DataFrame) -> DataFrame:
    """Build one model table so that scoring is a single join that preserves customer partitioning.

    The join key ``cue`` is either a popularity rank, which maps to the product at that rank, or a
    purchased product, which maps to its associated products and to an exclusion row for itself.
    """
    by_rank = popularity.withColumnRenamed("rank", "cue").withColumn(
        "is_rank", lit(True)
    )
    by_product = associations.withColumnRenamed("product_id", "cue").withColumnRenamed(
        "companion", "product_id"
    )
    exclusions = popularity.select(
        col("product_id").alias("cue"), "product_id", lit(True).alias("is_owned")
    )
    by_product = by_product.unionByName(exclusions, allowMissingColumns=True)
    by_product = by_product.withColumn("is_rank", lit(False))
    return by_rank.unionByName(by_product, allowMissingColumns=True)


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Compute each candidate's ``share`` of all purchases and its popularity ``rank``."""
    buyer_counts = purchases.groupBy("product_id").count()
    ranked = with_window_columns(
        buyer_counts, [], [-col("count"), "product_id"], {"rank": lit(1)}
    )
    share = (col("count") / max(purchases.count(), 1)).alias("share")
    return materialise(ranked.select("product_id", share, "rank"), "popularity")


def _find_associated_products(purchases: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return positively associated products with their ``share`` and association (``pull``)."""
    baskets = purchases.groupBy("customer_id").agg(
        sort_array(collect_list("product_id")).alias("items")
    )
    # Down-weight pairs from long purchase histories. Decimals keep sums independent of row order.
    weight = F.pow(size("items") - 1, -0.5).cast("decimal(5,4)")
    baskets = baskets.filter(size("items") > 1).withColumn("weight", weight)
    baskets = baskets.withColumn("square", (weight * weight).cast("decimal(8,7)"))
    pairs = group_by_item_pairs(baskets, ["customer_id"], "weight", "square").agg(
        F.sum("weight").alias("together"), F.sum("square").alias("variance")
    )
    directed_pairs = array(
        struct(col("item_a").alias("product_id"), col("item_b").alias("companion")),
        struct(col("item_b").alias("product_id"), col("item_a").alias("companion")),
    )
    cooccurrences = (
        pairs.select(inline(directed_pairs), "together", "variance")
        .withColumn("overall", F.sum("together").over(Window.partitionBy("product_id")))
        .join(
            popularity.select(col("product_id").alias("companion"), "share"),
            "companion",
        )
    )
    noise_threshold = col("overall") * col("share") + STANDARD_ERRORS * sqrt("variance")
    association_score = (col("together") - noise_threshold) / (
        col("overall") + SHRINKAGE
    )
    associations = cooccurrences.withColumn(
        "pull", association_score.cast("decimal(8,7)")
    ).filter("pull > 0")
    return associations.select("product_id", "companion", "share", "pull")
