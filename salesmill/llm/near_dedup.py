"""Near-duplicate detection: MinHash LSH, Bayesian pruning and exact verification.

Candidates are texts that share an LSH bucket in some band, but candidate pairs are never
materialised. Each text is assigned to a *cell*, a bounded-size partition of likely similar texts,
and is compared within it. To reach candidates in other cells, it *probes* those cells:

1. One representative of each bucket (the ``envoy`` column) probes the bucket's other cells. That
   alone connects a huge cluster of near duplicates, at a cost linear in its size.
2. Texts that are not connected to their representative probe other cells themselves (see
   ``visits``). After that, every candidate pair has been compared, is already connected or cannot
   be similar.
"""

import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from salesmill.llm.arrays import to_list_array, slices_by_bytes, unflatten
from salesmill.llm.corpus import (
    content_address,
    select_id_and_text,
    valid_text,
    row_struct,
    working_copies,
)
from salesmill.llm.minhash import SKETCH_BATCH_BYTES, MinHash
from salesmill.llm.tasks import Batches, map_batches
from salesmill.llm.visits import salt_hot_cells, plan_remaining_probes, with_component
from salesmill.operators.graphs import connected_components
from salesmill.operators.skew import repartition_by_keys
from salesmill.sources.workspace import Scratch, materialise

SKETCH_SCHEMA = (
    "doc_id long, digest binary, n_shingles long, signature binary, buckets array<long>"
)
SHINGLES_PER_CELL = 300_000
# Fixed per-text overhead, counted in shingles, which also bounds the number of texts in a cell.
OVERHEAD_SHINGLES = 100

Edge = tuple[int, int, bool]


def near_copy_groups(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    shingles_per_cell: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, text ``digest``, ``n_shingles``, ``component_id``, ``kept`` per document.

    Similar documents are connected, and ``component_id`` is the smallest id in the connected
    component, with nulls last. That document is marked ``kept``, as are all its duplicate rows.
    The digest breaks ties between different texts with the same id. A text without words matches
    nothing. ``shingles_per_cell`` bounds task memory and does not affect the result.
    """
    hashed_docs = select_id_and_text(docs).withColumn(
        "digest", content_address(col("text"))
    )
    with working_copies(docs.sparkSession, "near_copies") as scratch:
        sketches = scratch.materialise(
            map_batches(hashed_docs, _sketch, SKETCH_SCHEMA, scheme)
        )
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
        ]
        texts = sketches.filter("n_shingles > 0").groupBy("digest")
        texts = texts.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
        texts = scratch.materialise(
            texts.withColumn("node", monotonically_increasing_id())
        )

        components = _cluster_similar_texts(
            hashed_docs, texts, scheme, shingles_per_cell, scratch
        )
        texts = scratch.materialise(
            with_component(texts["node", "doc_id", "digest"], components)
        )
        sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "digest")
        leaders = texts.groupBy("component").agg(F.min(sort_key).alias("leader"))
        digest_leaders = texts.join(scratch.materialise(leaders), "component").select(
            "digest", "leader"
        )
        leader = coalesce("leader", sort_key)
        result = sketches.join(digest_leaders, "digest", "left").select(
            "doc_id",
            "digest",
            "n_shingles",
            leader["doc_id"].alias("component_id"),
            (leader == sort_key).alias("kept"),
        )
        return materialise(result, "near_copy_groups")


def remove_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per :func:`near_copy_groups` cluster, plus every row without words."""
    kept_keys = near_copy_groups(docs, scheme).filter("kept AND n_shingles > 0")
    kept_keys = kept_keys.select(struct("doc_id", "digest").alias("key")).distinct()
    digest = content_address(valid_text()).alias("digest")
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), digest).alias("key")
    window = Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    ranked = docs.select(join_key, row_struct(docs)).withColumn(
        "repeat", row_number().over(window)
    )
    # Spark also applies this filter before the shuffle, so each task emits one row per key.
    deduplicated = ranked.filter("repeat = 1").join(kept_keys, "key").select("row.*")
    return deduplicated.union(docs.filter(~valid_text().rlike(r"\S")))


def _cluster_similar_texts(
    docs: DataFrame,
    texts: DataFrame,
    scheme: MinHash,
    shingles_per_cell: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has an edge to another node.

    Aggregates are materialised before they are joined back, which lets Spark split skewed keys.
    """
    join_key = struct("doc_id", "digest").alias("key")
    assigned = texts.join(_assign_cells(texts, shingles_per_cell, scratch), "node")
    candidates = assigned.select(
        join_key, "node", "cell", "signature", "buckets", "shared"
    )
    cell_texts = docs.select(join_key, col("text").cast("binary")).join(
        candidates, "key"
    )
    cell_texts = scratch.materialise(cell_texts.dropDuplicates(["key"]).drop("key"))
    members = cell_texts.select("node", "cell", inline("shared"))
    cell_texts = cell_texts.drop("shared")

    probes = members.select(col("envoy").alias("node"), "cell").distinct()
    probe_rows = _build_probe_rows(probes, cell_texts)
    edges = scratch.materialise(
        _find_similar_edges(cell_texts, probe_rows, scheme, among_residents=True)
    )
    probes = scratch.materialise(
        plan_remaining_probes(members, cell_texts, edges, scheme, scratch)
    )
    if not probes.isEmpty():
        probes = salt_hot_cells(
            probes, math.ceil(shingles_per_cell / OVERHEAD_SHINGLES), scratch
        )
        build_rows = cell_texts.join(
            probes.select("cell", "sitting").distinct(), "cell"
        )
        build_rows, probe_rows = map(
            _salt_cell_key, (build_rows, _build_probe_rows(probes, cell_texts))
        )
        edges = edges.union(
            _find_similar_edges(build_rows, probe_rows, scheme, among_residents=False)
        )
    return connected_components(edges)


def _assign_cells(
    texts: DataFrame, shingles_per_cell: int, scratch: Scratch
) -> DataFrame:
    """Return the ``cell`` and ``shared`` buckets, with representatives, of each candidate text.

    Texts are grouped by ``centre``, the largest bucket of any of their candidates, so that most
    candidate pairs fall in the same cell. A group too large for one cell is split by hash.
    """
    members = texts.select("node", "n_shingles", explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("envoy")
    )
    members = members.join(scratch.materialise(sizes.filter("size > 1")), "bucket")
    largest_bucket = F.max(struct("size", "bucket")).over(Window.partitionBy("node"))
    members = scratch.materialise(members.withColumn("largest", largest_bucket))

    centres = scratch.materialise(
        members.groupBy("bucket").agg(F.max("largest").alias("centre"))
    )
    shared_buckets = collect_list(struct("bucket", "envoy")).alias("shared")
    nodes = members.join(centres, "bucket").groupBy("node", "n_shingles")
    nodes = scratch.materialise(
        nodes.agg(F.max("centre").alias("centre"), shared_buckets)
    )

    num_cells = ceil(
        F.sum(col("n_shingles") + OVERHEAD_SHINGLES) / shingles_per_cell
    ).alias("slices")
    oversized = scratch.materialise(
        nodes.groupBy("centre").agg(num_cells).filter("slices > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("slices", lit(1)))
    cell = xxhash64("centre", salt).alias("cell")
    return nodes.join(oversized, "centre", "left").select("node", "shared", cell)


def _build_probe_rows(probes: DataFrame, cell_texts: DataFrame) -> DataFrame:
    source_texts = cell_texts.withColumnRenamed("cell", "home")
    return probes.join(source_texts, "node").filter("cell != home").drop("home")


def _salt_cell_key(texts: DataFrame) -> DataFrame:
    return texts.withColumn("cell", xxhash64("cell", "sitting")).drop("sitting")


def _find_similar_edges(
    build_rows: DataFrame, probe_rows: DataFrame, scheme: MinHash, among_residents: bool
) -> DataFrame:
    """Return edges from each text ``a`` to the root text ``b`` of every group that it matches."""
    rows = build_rows.withColumn("is_visitor", lit(False))
    rows = rows.unionByName(probe_rows.withColumn("is_visitor", lit(True)))
    rows = repartition_by_keys(rows, "cell").sortWithinPartitions(
        "cell", "is_visitor", "node"
    )
    schema = "a long, b long, is_visit boolean"
    return map_batches(rows, _compare_in_cells, schema, scheme, among_residents)


def _sketch(batches: Batches, scheme: MinHash) -> Batches:
    for batch in batches:
        for rows in slices_by_bytes(batch["text"], SKETCH_BATCH_BYTES):
            shingle_counts, signatures, buckets = scheme.sketch(batch["text"][rows])
            row_offsets = np.arange(len(shingle_counts) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "digest": batch["digest"][rows],
                    "n_shingles": shingle_counts,
                    "signature": unflatten(
                        signatures.ravel(), row_offsets * scheme.hashes
                    ),
                    "buckets": to_list_array(
                        buckets.ravel(), row_offsets * buckets.shape[1]
                    ),
                }
            )


def _compare_in_cells(
    batches: Batches, scheme: MinHash, among_residents: bool
) -> Batches:
    def generate_edges() -> Iterator[Edge]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slices_by_bytes(batch["text"], 1 << 20)
        )
        texts = (text for chunk in chunks for text in chunk.to_pylist())
        for (_, is_probe), group_rows in groupby(
            texts, itemgetter("cell", "is_visitor")
        ):
            if not is_probe:
                cell = _Cell(list(group_rows), scheme)
                yield from cell.link_residents() if among_residents else ()
            else:
                for probe in group_rows:
                    yield from cell.receive(probe, unite=not among_residents)

    edges = generate_edges()
    while edge_batch := list(islice(edges, 50_000)):
        yield pa.record_batch(
            list(map(pa.array, zip(*edge_batch))), names=["a", "b", "is_visit"]
        )


class _Cell:
    """A cell's texts, grouped by similarity. After one match, the rest of a group is skipped."""

    def __init__(self, texts: list[dict], scheme: MinHash):
        self._residents, self._scheme = texts, scheme
        self._buckets = np.array([text["buckets"] for text in texts])
        self._signatures = np.array([_decode_signature(text) for text in texts])
        self._group = np.arange(len(texts))

    def link_residents(self) -> Iterator[Edge]:
        for index, text in enumerate(self._residents):
            if groups := self._alike_groups(text, index):
                self._group[np.isin(self._group, [index, *groups])] = min(groups)
        for text, group in zip(self._residents, self._group.tolist()):
            yield text["node"], self._residents[group]["node"], False

    def receive(self, probe: dict, unite: bool) -> Iterator[Edge]:
        """Return edges to matching groups. ``unite`` merges them, so edges stay fewer than texts."""
        groups = self._alike_groups(probe, len(self._residents))
        if unite and len(groups) > 1:
            self._group[np.isin(self._group, groups)] = min(groups)
        return (
            (probe["node"], self._residents[group]["node"], True) for group in groups
        )

    def _alike_groups(self, text: dict, limit: int) -> list[int]:
        bucket_matches = np.flatnonzero(
            (self._buckets[:limit] == text["buckets"]).any(axis=1)
        )
        candidates = self._scheme.survivors(
            _decode_signature(text), self._signatures, bucket_matches
        )
        groups = []
        for index, group in zip(candidates.tolist(), self._group[candidates].tolist()):
            if group not in groups:
                shingle_sets = self._shingles(text), self._shingles(
                    self._residents[index]
                )
                if self._scheme.are_alike(*shingle_sets):
                    groups.append(group)
        return groups

    def _shingles(self, text: dict) -> set[bytes]:
        if "shingles" not in text:
            text["shingles"] = self._scheme.shingles(text["text"])
        return text["shingles"]


def _decode_signature(text: dict) -> np.ndarray:
    return np.frombuffer(text["signature"], np.uint8)
