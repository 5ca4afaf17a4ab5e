"""Exact co-occurrence counts for market basket analysis.

Exploding a basket into pairs is quadratic in its size, and a shared account may contain the whole
catalogue. Both operators avoid this in the same way. Any itemset with at least ``m`` owners has
at least one owner outside the ``m - 1`` largest. The largest owners are therefore excluded from
candidate generation and only probed for the other owners' candidates, which keeps results exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    array_size,
    arrays_overlap,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    zip_with,
)

from salesmill.operators.accounting import union_all
from salesmill.operators.joins import lookup_join
from salesmill.operators.ranking import top_rows
from salesmill.operators.skew import repartition_by_keys
from salesmill.sources.workspace import Scratch, materialise

# Baskets are exploded in chunks of this many items, so a large basket can span several tasks.
_ITEMS_PER_CHUNK = 64
# An item's membership in the probed baskets is stored as a bitmask in one signed 64-bit integer.
_MASK_BITS = 63


def frequent_pairs(purchases: DataFrame, min_owners: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` bought in one visit by at least ``min_owners`` owners.

    ``purchases`` must have the non-null columns ``owner``, ``visit`` and ``item``. The support
    count is returned in ``owners``. Intermediate arrays hold either the distinct items of one
    visit or the visits in which one owner bought one item.
    """
    baskets = purchases.groupBy("owner", "visit").agg(
        sort_array(collect_set("item")).alias("items")
    )
    baskets = materialise(baskets.filter(size("items") > 1), "baskets")
    owner_costs = baskets.groupBy("owner").agg(
        F.sum(F.pow(size("items"), 2).cast("long")).alias("work")
    )
    num_probed = min_owners - 1
    largest_owners = top_rows(owner_costs, [desc("work"), "owner"], num_probed).select(
        "owner", "position"
    )
    largest_owners = broadcast(largest_owners)
    pairs = group_by_item_pairs(
        baskets.join(largest_owners, "owner", "left_anti"), ["owner", "visit"], "owner"
    )
    pairs = pairs.agg(count_distinct("owner").alias("owners"))
    if num_probed:
        pairs = _with_probed_owners(
            pairs, baskets.join(largest_owners, "owner"), num_probed
        )
    return pairs.filter(col("owners") >= min_owners)


def group_by_item_pairs(
    baskets: DataFrame, keys: Sequence[str], *extra_cols: str
) -> GroupedData:
    """Explode baskets into pairs ``item_a < item_b`` and group by pair.

    ``items`` must be sorted and have at least two elements. Pairs feed directly into a partial
    aggregation, and large baskets are exploded in chunks.
    """
    chunk_starts = sequence(lit(1), size("items") - 1, lit(_ITEMS_PER_CHUNK))
    chunks = repartition_by_keys(
        baskets.withColumn("start", explode(chunk_starts)), *keys, "start"
    )
    remaining_items = F.slice("items", col("start"), size("items"))
    chunks = chunks.select(*extra_cols, remaining_items.alias("rest"))
    return (
        chunks.select(
            "*",
            posexplode(F.slice("rest", 1, _ITEMS_PER_CHUNK)).alias("index", "item_a"),
        )
        .select(
            *extra_cols, "item_a", explode(_slice_after_index("rest")).alias("item_b")
        )
        .groupBy("item_a", "item_b")
    )


def _with_probed_owners(
    pairs: DataFrame, baskets: DataFrame, num_probed: int
) -> DataFrame:
    """Increment ``owners`` for each probed owner who bought both items in the same visit."""
    visits_by_owner = [
        collect_list(when(col("position") == position, col("visit")))
        for position in range(1, num_probed + 1)
    ]
    item_visits = (
        baskets.select("position", "visit", explode("items").alias("item"))
        .groupBy("item")
        .agg(array(*visits_by_owner))
    )
    item_visits = materialise(item_visits, "probed_visits")
    joined = pairs
    for item_col, other_col in (("item_a", "item_b"), ("item_b", "item_a")):
        lookup = item_visits.toDF(item_col, f"{item_col}_visits")
        joined = lookup_join(joined, lookup, [item_col], [other_col], census=pairs)
    overlaps = zip_with("item_a_visits", "item_b_visits", arrays_overlap)
    extra_owners = coalesce(array_size(array_remove(overlaps, False)), lit(0))
    return joined.select(
        "item_a", "item_b", (col("owners") + extra_owners).alias("owners")
    )


def frequent_itemsets(holdings: DataFrame, min_owners: int) -> DataFrame:
    """Return all itemsets of two or more sorted ``items`` with ``owners >= min_owners``.

    ``holdings`` is a materialised table of distinct ``(owner, item)`` rows. Itemsets grow by one
    item per iteration. Each basket is represented by the frequent prefixes it contains and the
    later items that can still extend them, so the work shrinks as itemsets become less frequent.
    """
    with Scratch(holdings.sparkSession, "growing_sets") as scratch:
        return materialise(_mine_itemsets(holdings, min_owners, scratch), "item_sets")


def _mine_itemsets(holdings: DataFrame, min_owners: int, scratch: Scratch) -> DataFrame:
    frequent_items = (
        holdings.groupBy("item")
        .count()
        .filter(col("count") >= min_owners)
        .select("item")
    )
    baskets = (
        lookup_join(holdings, frequent_items, ["item"], ["owner"], how="left_semi")
        .groupBy("owner")
        .agg(sort_array(collect_list("item")).alias("rest"))
    )
    baskets = scratch.materialise(baskets.filter(size("rest") > 1))
    small_baskets, masks = _split_largest_baskets(
        baskets, min(min_owners - 1, _MASK_BITS)
    )
    masks = scratch.materialise(masks)

    prefixes = _expand_itemsets(
        repartition_by_keys(small_baskets, "owner").withColumn(
            "items", F.slice("rest", 1, 0)
        )
    )
    frequent = masks.select(
        array("item").alias("items"), col("item_mask").alias("mask")
    )
    results = []
    while True:
        extensions = scratch.materialise(
            _frequent_extensions(prefixes, frequent, masks, min_owners)
        )
        frequent = extensions.withColumn("items", array_append("items", col("item")))
        results.append(frequent.select("items", "owners"))
        candidates = extensions.groupBy("items").agg(
            collect_list("item").alias("viable")
        )
        candidates = candidates.filter(size("viable") > 1)
        if candidates.isEmpty():
            return union_all(results)
        pruned = lookup_join(
            prefixes, candidates, ["items"], ["owner"], how="inner"
        ).select("owner", "items", array_intersect("rest", "viable").alias("rest"))
        prefixes = _expand_itemsets(
            scratch.materialise(pruned.filter(size("rest") > 1))
        )


def _split_largest_baskets(baskets: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """Return all but the ``n`` largest baskets, and per-item membership bitmasks for those ``n``."""
    sizes = baskets.select("owner", size("rest").alias("size"))
    largest_owners = broadcast(top_rows(sizes, [desc("size"), "owner"], n).drop("size"))
    masks = (
        baskets.join(largest_owners, "owner")
        .select(explode("rest").alias("item"), "position")
        .groupBy("item")
        .agg(bit_or(expr("shiftleft(1L, position - 1)")).alias("item_mask"))
    )
    return baskets.join(largest_owners, "owner", "left_anti"), masks


def _slice_after_index(array_col: str) -> Column:
    return F.slice(array_col, col("index") + 2, size(array_col))


def _expand_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by each item in ``rest``, keeping the later items as the new ``rest``."""
    return (
        prefixes.select("*", posexplode("rest").alias("index", "item"))
        .filter(col("index") < size("rest") - 1)
        .select(
            "owner",
            array_append("items", col("item")).alias("items"),
            _slice_after_index("rest").alias("rest"),
        )
    )


def _frequent_extensions(
    prefixes: DataFrame, frequent: DataFrame, masks: DataFrame, min_owners: int
) -> DataFrame:
    """Return the frequent one-item extensions, including support from the probed baskets."""
    counts = (
        prefixes.select("items", explode("rest").alias("item"))
        .groupBy("items", "item")
        .count()
    )
    mask = coalesce(col("mask").bitwiseAND(col("item_mask")), lit(0))
    return (
        counts.join(frequent.select("items", "mask"), "items", "left")
        .join(masks, "item", "left")
        .withColumn("mask", mask)
        .select(
            "items", "item", "mask", (col("count") + bit_count("mask")).alias("owners")
        )
        .filter(col("owners") >= min_owners)
    )
