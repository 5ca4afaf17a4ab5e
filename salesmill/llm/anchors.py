"""Co-locate identical text windows across a corpus without shuffling every window.

A window's *anchor* is its minimiser (Roberts et al., 2004): the smallest hash of the shorter
n-grams it contains. Identical windows have the same anchor and adjacent windows usually share one,
so a text splits into a few *segments* with one anchor each. Only anchors are counted corpus-wide.
Segments with a repeated anchor are then shuffled, as text, to that anchor's shard and compared by
the caller's function. Hashes are only used for partitioning, so collisions cannot affect results.

Two kinds of skew are handled. A *hot* (``crowded``) anchor has too many segments for one shard, as
with boilerplate. These are re-split using longer n-grams, down to single windows, which cannot
overload a shard. A *global hot* anchor is in so many blocks that even one task cannot count it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from salesmill.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    slices_by_bytes,
    flatten,
    merge_ranges,
    owners,
    window_mask,
)
from salesmill.llm.blocks import ByteTexts, Units, pack_blocks, unpack_blocks
from salesmill.llm.corpus import working_copies
from salesmill.llm.hashing import mix_bits, rolling_hashes, sliding_minimum
from salesmill.llm.tasks import Batches, map_batches
from salesmill.operators.skew import repartition_by_keys
from salesmill.sources.workspace import Scratch, materialise

SEGMENT_SCHEMA = "anchor long, block long, places array<long>, text binary"
WINDOWS_PER_BATCH = 1 << 15
ANCHOR_BUCKET_BYTES = 16 << 20
# Global hot anchors occur in at least this many sampled blocks. Their list is capped at 8 MB.
HOT_ANCHOR_MIN_COUNT = 8
MAX_HOT_ANCHORS = 1 << 20

# Takes texts and a window length; returns the start offsets (in units) of windows seen earlier.
RepeatFinder = Callable[[ByteTexts, int], np.ndarray]


@dataclass(frozen=True)
class MemoryLimits:
    """Per-task memory limits. These do not affect results."""

    block_bytes: int = 2 << 20
    shard_bytes: int = 512 << 10
    crowd: int = 20_000


class Segments(NamedTuple):
    """Segment ranges in units. The weight is 2 if the anchor repeats within the segment, else 1."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    weights: np.ndarray


def blocks_with_repeats(
    docs: DataFrame, units: Units, length: int, find: RepeatFinder, limits: MemoryLimits
) -> DataFrame:
    """Pack the corpus into blocks, each with its ``repeats`` (``length`` and ``places`` in units).

    Together, the repeats cover exactly the windows that also occur earlier in the corpus.
    """
    if length < 1:
        raise ValueError("a window needs a positive length")
    with working_copies(docs.sparkSession, "anchors") as scratch:
        blocks = materialise(pack_blocks(docs, units, limits.block_bytes), "blocks")
        repeated_anchors = scratch.materialise(
            _find_repeated_anchors(blocks, units, length, limits.crowd)
        )
        candidate_blocks = repartition_by_keys(blocks, "block").join(
            repeated_anchors.hint("merge"), "block"
        )
        schema = f"{SEGMENT_SCHEMA}, is_crowded boolean"
        segments = scratch.materialise(
            map_batches(candidate_blocks, _extract_segments, schema, units, length)
        )
        segments = _split_hot_anchors(segments, units, length, limits.crowd, scratch)
        sort_keys = "anchor", "block", col("places")[0]
        shards = repartition_by_keys(segments, "anchor").sortWithinPartitions(
            *sort_keys
        )
        schema = "block long, length long, places array<long>"
        matches = map_batches(
            shards, _find_repeats, schema, units, length, find, limits.shard_bytes
        )
        repeats = collect_list(struct("length", "places")).alias("repeats")
        repeats = materialise(matches.groupBy("block").agg(repeats), "repeats")
    return repartition_by_keys(blocks, "block").join(
        repeats.hint("merge"), "block", "left"
    )


def segment_texts(texts: ByteTexts, length: int, gram: int) -> Segments:
    """Split texts by anchor so that each window of ``length`` belongs to exactly one segment."""
    symbols = texts.symbols()
    is_window = window_mask(texts.bounds, length)
    positions = np.arange(WINDOWS_PER_BATCH + length, dtype=np.uint64)
    segment_batches = [np.zeros((4, 0), np.int64)]
    for base in range(0, len(symbols) - length + 1, WINDOWS_PER_BATCH):
        hashes = rolling_hashes(
            symbols[base : base + WINDOWS_PER_BATCH + length - 1], gram
        )
        packed_keys = hashes & 0xFFFFFFFF00000000 | positions[: len(hashes)]
        min_indices = sliding_minimum(packed_keys, length - gram + 1).astype(np.int32)
        min_indices[~is_window[base : base + len(min_indices)]] = -1
        starts = np.flatnonzero(np.append(True, min_indices[1:] != min_indices[:-1]))
        anchors = hashes[min_indices[starts]].view(np.int64)
        is_valid = min_indices[starts] >= 0
        # Periodic text repeats an anchor consecutively. Merge such runs into bounded segments.
        is_boundary = np.diff(
            np.stack([anchors, is_valid, starts // (2 * length)])
        ).any(axis=0)
        run_starts = np.flatnonzero(np.append(True, is_boundary))
        weights = np.minimum(np.diff(run_starts, append=len(starts)), 2)
        ends = np.append(starts[run_starts[1:]], len(min_indices)) + length - 1
        columns = np.stack(
            [anchors[run_starts], base + starts[run_starts], base + ends, weights]
        )
        segment_batches.append(columns[:, is_valid[run_starts]])
    return Segments(*np.concatenate(segment_batches, axis=1))


def _gram_sizes(length: int) -> list[int]:
    return sorted({math.ceil(length * fifths / 5) for fifths in (2, 4, 5)})


def _find_repeated_anchors(
    blocks: DataFrame, units: Units, length: int, crowd: int
) -> DataFrame:
    """Return each block's ``anchors`` that repeat in the corpus, and the hot subset (``crowded``).

    A block emits each anchor once. Global hot anchors are treated as hot wherever they occur, so
    they need no total count and are salted across all buckets.
    """
    buckets = math.ceil(
        (blocks.agg(F.sum("size")).first()[0] or 1) / ANCHOR_BUCKET_BYTES
    )
    partial_counts = count_anchors(blocks, units, length, buckets, crowd)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        anchor_lists = bucket["anchors"].combine_chunks()
        anchors = anchor_lists.flatten()
        bounds = lengths_to_bounds(anchor_lists.value_lengths().to_numpy())
        codes = pc.dictionary_encode(anchors).indices.to_numpy()
        totals = np.bincount(
            codes, bucket["counts"].combine_chunks().flatten().to_numpy()
        )[codes]

        def filter_anchors(mask: np.ndarray) -> pa.Array:
            return to_list_array(anchors.filter(mask), lengths_to_bounds(mask)[bounds])

        columns = {
            "anchors": filter_anchors(totals > 1),
            "crowded": filter_anchors(totals > crowd),
        }
        return pa.table({"block": bucket["block"], **columns})

    schema = "block long, anchors array<long>, crowded array<long>"
    repeated_anchors = (
        partial_counts.groupBy("bucket")
        .applyInArrow(aggregate_bucket, schema)
        .filter("size(anchors) > 0")
    )
    aggs = [
        F.flatten(collect_list(name)).alias(name) for name in ("anchors", "crowded")
    ]
    return repeated_anchors.groupBy("block").agg(*aggs)


def count_anchors(
    blocks: DataFrame, units: Units, length: int, buckets: int, crowd: int
) -> DataFrame:
    """Return ``anchors`` and their ``counts`` for each hash ``bucket`` and ``block``.

    Blocks are sampled to detect anchors that occur in roughly ``crowd`` blocks or more. Sampling
    only affects load balancing: an anchor it misses is counted like any other.
    """
    sc = blocks.sparkSession.sparkContext
    schema = "bucket long, block long, anchors array<long>, counts array<int>"

    def count_per_block(
        df: DataFrame, num_buckets: int, hot_anchors: np.ndarray
    ) -> DataFrame:
        hot_anchors_bc = sc.broadcast(hot_anchors)
        return map_batches(
            df,
            _count_block_anchors,
            schema,
            units,
            length,
            num_buckets,
            crowd,
            hot_anchors_bc,
        )

    sampled_blocks = blocks.filter(
        xxhash64("block") % math.ceil(crowd / HOT_ANCHOR_MIN_COUNT) == 0
    )
    sampled_anchors = count_per_block(sampled_blocks, 1, np.zeros(0, np.int64)).select(
        explode("anchors").alias("anchor")
    )
    frequent_anchors = (
        sampled_anchors.groupBy("anchor")
        .count()
        .filter(col("count") >= HOT_ANCHOR_MIN_COUNT)
    )
    top_anchors = (
        frequent_anchors.orderBy(desc("count")).limit(MAX_HOT_ANCHORS).toArrow()
    )
    return count_per_block(blocks, buckets, np.sort(top_anchors["anchor"].to_numpy()))


def _count_block_anchors(
    batches: Batches,
    units: Units,
    length: int,
    buckets: int,
    crowd: int,
    widespread: Broadcast,
) -> Batches:
    for block in unpack_blocks(batches, units):
        segments = segment_texts(block.texts, length, _gram_sizes(length)[0])
        anchors, counts = np.unique(
            segments.anchors.repeat(segments.weights), return_counts=True
        )
        hot_anchors = widespread.value
        is_hot = hot_anchors.searchsorted(anchors) < hot_anchors.searchsorted(
            anchors, "right"
        )
        counts[is_hot] = crowd + 1
        bucket_ids = (mix_bits(anchors ^ is_hot * block.number) % buckets).astype(
            np.int64
        )
        order = np.argsort(bucket_ids)
        unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        yield pa.record_batch(
            {
                "bucket": unique_buckets,
                "block": np.full(len(unique_buckets), block.number),
                "anchors": to_list_array(anchors[order], lengths_to_bounds(sizes)),
                "counts": to_list_array(
                    counts[order].astype(np.int32), lengths_to_bounds(sizes)
                ),
            }
        )


def _extract_segments(batches: Batches, units: Units, length: int) -> Batches:
    """Yield each block's segments that have a repeated anchor, one row per distinct text."""
    for block in unpack_blocks(batches, units):
        segments = segment_texts(block.texts, length, _gram_sizes(length)[0])
        is_repeated = np.asarray(pc.is_in(segments.anchors, block.listed("anchors")))
        anchors, starts, ends, _ = (column[is_repeated] for column in segments)
        texts = pc.dictionary_encode(block.texts.passages(starts, ends))
        codes = texts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        bounds = lengths_to_bounds(np.bincount(codes))
        anchors = anchors[order[bounds[:-1]]]
        yield pa.record_batch(
            {
                "anchor": anchors,
                "block": np.full(len(anchors), block.number),
                "places": to_list_array(starts[order], bounds),
                "text": texts.dictionary,
                "is_crowded": pc.is_in(anchors, block.listed("crowded")),
            }
        )


def _split_hot_anchors(
    segments: DataFrame, units: Units, length: int, crowd: int, scratch: Scratch
) -> DataFrame:
    non_hot_dfs = []
    for gram in _gram_sizes(length)[1:]:
        hot_segments = segments.filter("is_crowded")
        if hot_segments.isEmpty():
            break
        non_hot_dfs.append(segments.filter("NOT is_crowded"))
        schema = f"{SEGMENT_SCHEMA}, shift long, weight long"
        shifted_positions = transform(
            "places", lambda position: position + col("shift")
        )
        subsegments = (
            map_batches(hot_segments, _resegment_batches, schema, units, length, gram)
            .groupBy("anchor", "block", "text")
            .agg(
                sort_array(F.flatten(collect_list(shifted_positions))).alias("places"),
                F.sum(col("weight") * size("places")).alias("weight"),
            )
        )
        subsegments = scratch.materialise(subsegments)
        anchor_counts = subsegments.groupBy("anchor").agg(
            F.sum("weight").alias("total"), (count("*") > crowd).alias("is_crowded")
        )
        repeated_anchors = scratch.materialise(anchor_counts.filter("total > 1"))
        segments = scratch.materialise(
            subsegments.join(repeated_anchors, "anchor").select(segments.columns)
        )
    return reduce(DataFrame.union, non_hot_dfs, segments).drop("is_crowded")


def _resegment_batches(
    batches: Batches, units: Units, length: int, gram: int
) -> Batches:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slices_by_bytes(batch["text"], 1 << 18)
    ):
        texts = units(*flatten(chunk["text"]))
        anchors, starts, ends, weights = segment_texts(texts, length, gram)
        parent_indices = owners(texts.bounds, starts)
        yield pa.record_batch(
            {
                "anchor": anchors,
                "block": chunk["block"].take(parent_indices),
                "places": chunk["places"].take(parent_indices),
                "text": texts.passages(starts, ends),
                "shift": starts - texts.bounds[parent_indices],
                "weight": weights,
            }
        )


def _find_repeats(
    batches: Batches, units: Units, length: int, find: RepeatFinder, shard_bytes: int
) -> Batches:
    for shard, overlap_count in _iter_shards(batches, shard_bytes):
        texts = units(*flatten(shard["text"]))
        starts = find(texts, length)
        starts = starts[starts >= texts.bounds[overlap_count]]
        starts, ends = merge_ranges(starts, starts + length, texts.bounds)
        rows = owners(texts.bounds, starts)
        positions = (
            pc.list_element(shard["places"], 0).to_numpy()[rows]
            + starts
            - texts.bounds[rows]
        )
        positions = to_list_array(positions, np.arange(len(positions) + 1))
        repeats = {
            "block": shard["block"].take(rows),
            "length": ends - starts,
            "places": positions,
        }
        yield pa.record_batch(repeats)

        # Only a segment's first occurrence in the block was searched. The rest are full duplicates.
        duplicate_positions = pc.list_slice(shard["places"], 1).cast(positions.type)
        repeats = {
            "block": shard["block"],
            "length": np.diff(texts.bounds),
            "places": duplicate_positions,
        }
        has_duplicates = duplicate_positions.value_lengths().to_numpy() > 0
        yield pa.record_batch(repeats)[overlap_count:].filter(
            has_duplicates[overlap_count:]
        )


def _iter_shards(
    batches: Batches, shard_bytes: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield shards of sorted segments, each with its number of leading overlap rows.

    The overlap holds the distinct segments already seen for the shard's first anchor.
    """
    shard = None
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slices_by_bytes(batch["text"], shard_bytes)
    ):
        overlap = chunk[:0]
        if shard is not None:
            anchor_rows = shard.filter(pc.equal(shard["anchor"], chunk["anchor"][0]))
            overlap = anchor_rows.take(
                pc.index_in(pc.unique(anchor_rows["text"]), anchor_rows["text"])
            )
        shard = pa.concat_batches([overlap, chunk])
        yield shard, len(overlap)
