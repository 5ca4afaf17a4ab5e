"""Plan the cell probes still needed after comparing bucket representatives (see ``near_dedup``).

A text is *unmatched* if it was not linked to its bucket's representative (the ``envoy`` column).
Unmatched texts are usually few, and each probes the bucket's other cells. In a *hot* bucket, such
as one of dissimilar pages that share a template, that cost is quadratic in the bucket size. There,
an unmatched text probes only cells containing a text with one of its rarest shingles. This is the
prefix filter of exact similarity joins (Xiao et al., 2008), and it has no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    pmod,
    row_number,
    when,
)

from salesmill.llm.arrays import slices_by_bytes
from salesmill.llm.minhash import SKETCH_BATCH_BYTES, MinHash
from salesmill.llm.tasks import Batches, map_batches
from salesmill.operators.graphs import connected_components
from salesmill.operators.joins import lookup_join
from salesmill.sources.workspace import Scratch

# Counting a text's shingles costs about as much as this many probes. Affects performance only.
MAX_PROBES_PER_TEXT = 16


def plan_remaining_probes(
    members: DataFrame,
    texts: DataFrame,
    edges: DataFrame,
    scheme: MinHash,
    scratch: Scratch,
) -> DataFrame:
    """Return (``node``, ``cell``) probes covering the similar candidate pairs not yet connected."""
    groups = edges.filter("NOT is_visit").select("a", "b").toDF("node", "group")
    matched = edges.select("a", "b", lit(True)).toDF("envoy", "group", "is_reached")
    members = members.join(groups, "node").join(matched, ["envoy", "group"], "left")
    members = scratch.materialise(
        members.select("bucket", "node", "cell", "is_reached")
    )
    hot_buckets = scratch.materialise(_find_hot_buckets(members))
    if hot_buckets.isEmpty():
        return _visits(members.withColumn("is_core", lit(True))).distinct()

    hot_nodes = members.join(hot_buckets, "bucket").select("node", "cell").distinct()
    hot_nodes = scratch.materialise(
        with_component(hot_nodes, connected_components(edges))
    )
    rare_shingles = _bucket_by_rarest_shingles(
        texts.join(hot_nodes, "node", "left_semi"), scheme, scratch
    )
    shingle_members = _with_largest_component(
        scratch.materialise(rare_shingles.join(hot_nodes, "node")), scratch
    )
    # Shingle buckets cover all pairs of hot nodes, so LSH bands need only cover the other pairs.
    members = members.join(hot_nodes.drop("cell"), "node", "left")
    members = members.withColumn("is_core", isnull("component"))
    return _visits(members).union(_visits(shingle_members)).distinct()


def salt_hot_cells(
    probes: DataFrame, probes_per_salt: int, scratch: Scratch
) -> DataFrame:
    """Add a salt column, ``sitting``, that spreads hot cells across tasks.

    Each salt value of a hot cell receives about ``probes_per_salt`` probes.
    """
    salt_counts = probes.groupBy("cell").agg(
        ceil(count("*") / probes_per_salt).alias("sittings")
    )
    hot_cells = scratch.materialise(salt_counts.filter("sittings > 1"))
    salt = pmod(F.hash("node"), coalesce("sittings", lit(1))).alias("sitting")
    return probes.join(hot_cells, "cell", "left").select("node", "cell", salt)


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``, defaulting to the node's own id if it has no edges."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_hot_buckets(members: DataFrame) -> DataFrame:
    cell_counts = members.groupBy("bucket", "cell").agg(
        count("*").alias("texts"), count_if(isnull("is_reached")).alias("strays")
    )
    probes_per_text = F.sum("strays") * (count("*") - 1) / F.sum("texts")
    buckets = cell_counts.groupBy("bucket").agg(
        probes_per_text.alias("visits_per_text")
    )
    return buckets.filter(col("visits_per_text") > MAX_PROBES_PER_TEXT).select("bucket")


def _visits(members: DataFrame) -> DataFrame:
    """Return probes for each bucket's cross-cell pairs that have an unmatched and a core member."""
    cells = members.groupBy("bucket", "cell").agg(
        F.max("is_reached").alias("holds_reached"), F.max("is_core").alias("holds_core")
    )
    core_flags = when(col("holds_core"), lit([True, False])).otherwise(lit([True]))
    unmatched = members.filter(isnull("is_reached")).withColumnRenamed("cell", "home")
    probes = unmatched.join(
        cells.withColumn("is_core", explode(core_flags)), ["bucket", "is_core"]
    )
    # A pair of unmatched texts only needs to be compared in one of their two cells.
    return probes.filter("cell > home OR (holds_reached AND cell < home)").select(
        "node", "cell"
    )


def _bucket_by_rarest_shingles(
    texts: DataFrame, scheme: MinHash, scratch: Scratch
) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` for every shingle that could be its rarest shared one.

    With shingles ranked by descending frequency, the rank of the last one that two texts share is
    at least the size of their overlap. If they are similar at threshold t, that overlap is at least
    a fraction t of either text and 2t / (1 + t) of the smaller one. Members that meet the stricter
    bound are *core* members.
    """
    texts = texts.select("node", col("text").cast("string"))
    shingles = map_batches(
        texts, _list_shingles, "node long, size long, bucket long", scheme
    )
    shingles = scratch.materialise(shingles)
    doc_freqs = scratch.materialise(
        shingles.groupBy("bucket").count().filter("count > 1")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "bucket")
    )
    # The 0.5 margin stops rounding errors from dropping a pair exactly at the threshold.
    shared = lookup_join(shingles, doc_freqs, ["bucket"], ["node"], "inner")
    ranked = shared.withColumn("depth", (rank + 0.5) / col("size"))
    relative_rank = col("depth")
    t = scheme.threshold
    is_core = (relative_rank >= 2 * t / (1 + t)).alias("is_core")
    return ranked.filter(relative_rank >= t).select("bucket", "node", is_core)


def _with_largest_component(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Mark each bucket's largest component as ``is_reached``, so it generates no probes.

    Texts in the same component do not need to be compared.
    """
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("component")
    )
    largest = scratch.materialise(largest.withColumn("is_reached", lit(True)))
    return scratch.materialise(members.join(largest, ["bucket", "component"], "left"))


def _list_shingles(batches: Batches, scheme: MinHash) -> Batches:
    for batch in batches:
        for rows in slices_by_bytes(batch["text"], SKETCH_BATCH_BYTES):
            hashes, bounds = scheme.shingle_hashes(batch["text"][rows])
            hashes = hashes.view(np.int64)
            sizes = np.diff(bounds)
            nodes = batch["node"][rows].to_numpy().repeat(sizes)
            yield pa.record_batch(
                {"node": nodes, "size": sizes.repeat(sizes), "bucket": hashes}
            )
