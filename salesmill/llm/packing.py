"""Best-fit packing of documents into training sequences (Ding et al., 2024).

Concatenating documents and splitting at the sequence length fragments most of them. Here only
documents longer than a sequence are split, and the pieces are packed by best-fit decreasing.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from salesmill.llm.tasks import Batches, map_batches
from salesmill.llm.tokens import ID_TYPE
from salesmill.sources.workspace import materialise

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]
PLACEMENT_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack(
    tokenised: DataFrame, capacity: int, pieces_per_shard: int = 40_000
) -> DataFrame:
    """Bin-pack ``(doc_id, ids)`` rows into sequences of at most ``capacity`` token ids.

    Returns one row per piece: ``doc_id``, its index ``piece``, its ``start`` in the document,
    ``length``, ``ids``, ``sequence_id`` and its ``offset`` in that sequence. A longer document is
    split into a first piece holding the remainder, followed by full-length pieces. Rows without
    token ids produce no pieces, and duplicate rows are each packed.

    Full-length pieces are already sequences and are never shuffled. The rest are sorted by length
    and distributed round-robin into shards of about ``pieces_per_shard``. Every shard gets the
    same length distribution, so packing them independently adds very few sequences.
    """
    if capacity < 1 or pieces_per_shard < 1:
        raise ValueError("capacity and pieces_per_shard must be positive")
    pieces = _split_into_pieces(tokenised, capacity).sortWithinPartitions("length")
    # Materialise so that the generated ids are stable across retries of downstream tasks.
    pieces = materialise(
        pieces.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    full_pieces = pieces.filter(col("length") == capacity).select(
        *PIECE_COLUMNS,
        col("serial").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    short_pieces = pieces.filter(col("length") < capacity)
    num_shards = max(1, math.ceil(short_pieces.count() / pieces_per_shard))
    # The bits above 33 hold the partition id. Hashing it staggers each partition's starting shard.
    round_robin_index = col("serial") + F.hash(shiftright("serial", 33))
    sorted_shards = (
        short_pieces.withColumn(
            "shard", pmod(round_robin_index, lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(desc("length"), "doc_id", "serial")
    )
    return full_pieces.unionByName(
        map_batches(sorted_shards, _pack_shard, PLACEMENT_SCHEMA, capacity)
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    grouped = placements.groupBy("sequence_id").agg(pieces)
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(tokenised: DataFrame, capacity: int) -> DataFrame:
    num_tokens = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    last_index = floor((num_tokens - 1) / capacity).cast("int")

    def build_piece(index: Column) -> Column:
        end = num_tokens - (last_index - index) * capacity
        start = greatest(end - capacity, lit(0))
        ids = substring(
            "ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
        )
        values = index, start, end - start, ids
        return struct(
            *[value.alias(name) for name, value in zip(PIECE_COLUMNS[1:], values)]
        )

    pieces = when(num_tokens > 0, transform(sequence(lit(0), last_index), build_piece))
    return tokenised.select(col("doc_id").cast("long"), inline(pieces))


def _pack_shard(batches: Batches, capacity: int) -> Batches:
    """Pack a shard in one streaming pass. A sequence's id is the ``serial`` of its first piece."""
    bins = OpenBins(capacity)
    for batch in batches:
        sequence_ids, offsets = [], []
        for serial, length in zip(
            batch["serial"].to_pylist(), batch["length"].to_pylist()
        ):
            sequence_id, free_space = bins.take_tightest(length) or (serial, capacity)
            bins.put(sequence_id, free_space - length)
            sequence_ids.append(sequence_id)
            offsets.append(capacity - free_space)
        placements = batch.select(PIECE_COLUMNS)
        placements = placements.append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield placements.append_column("offset", pa.array(offsets, pa.int64()))


class OpenBins:
    """Open bins indexed by free space, using a segment tree with one leaf per free-space value.

    Each node stores the maximum free space of any bin in its subtree. Both operations traverse a
    single path, so they run in O(log capacity) regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        """Insert a bin unless it is full."""
        if free_space:
            self._bins[free_space].append(bin_id)
            self._refresh(free_space)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fit bin and return its id and free space, or None if no bin fits."""
        if self._most_room[1] < required_space:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < required_space)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        tree = self._most_room
        max_free_space = free_space if self._bins[free_space] else 0
        while node and tree[node] != max_free_space:
            tree[node] = max_free_space
            node, max_free_space = node // 2, max(max_free_space, tree[node ^ 1])
