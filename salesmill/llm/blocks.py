"""Pack the corpus into compressed blocks for jobs that scan the full text several times.

Block ids follow corpus order, so positions can be ordered by block id and offset within the
block. Offsets are measured in *units*, which are either bytes or words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmill.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    slices_by_bytes,
    flatten,
    merge_ranges,
    owners,
    ranges_mask,
    substrings,
    unflatten,
    word_ranges,
)
from salesmill.llm.corpus import sort_corpus
from salesmill.llm.hashing import hash_words
from salesmill.llm.tasks import Batches, map_batches

BLOCK_SCHEMA = (
    "block long, size long, doc_ids array<long>, bounds array<long>, compressed binary"
)
SPANS_TYPE = "array<struct<start: long, end: long>>"


class ByteTexts:
    """Texts indexed by byte. ``bounds`` holds the text offsets in units."""

    def __init__(self, data: np.ndarray, byte_offsets: np.ndarray):
        self.data, self.bounds = data, byte_offsets

    @staticmethod
    def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the data buffer and offsets of the texts, normalised for comparison."""
        return flatten(texts)

    def symbols(self) -> np.ndarray:
        """Return one integer per unit. Equal units map to the same integer."""
        return self.data

    def byte_at(self, units: np.ndarray) -> np.ndarray:
        """Convert unit offsets to byte offsets."""
        return units

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each range of units."""
        return substrings(self.data, self.byte_at(starts), self.byte_at(ends))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        """Remove ranges of units from the texts.

        Return each text's original ``length``, merged ``removed`` spans and ``kept`` bytes.
        """
        starts, ends = merge_ranges(starts, ends, self.bounds)
        text_starts = self.bounds[owners(self.bounds, starts)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, self.bounds)
        starts = self.byte_at(starts)
        ends = self.byte_at(ends)
        remaining_bytes = self.data[~ranges_mask(starts, ends, len(self.data))]
        remaining_offsets = (
            self.byte_at(self.bounds) - lengths_to_bounds(ends - starts)[span_offsets]
        )
        return {
            "length": pa.array(np.diff(self.bounds)),
            "removed": to_list_array(spans, span_offsets),
            "kept": unflatten(remaining_bytes, remaining_offsets),
        }


class WordTexts(ByteTexts):
    """Texts indexed by word. Every word is followed by exactly one space."""

    def __init__(self, data: np.ndarray, byte_offsets: np.ndarray):
        self.edges = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        super().__init__(data, np.searchsorted(self.edges, byte_offsets))

    @staticmethod
    def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        data = np.insert(data, offsets[1:], ord(" "))
        starts, ends, offsets = word_ranges(data, offsets + np.arange(len(offsets)))
        data[ends] = ord(" ")
        return (
            data[ranges_mask(starts, ends + 1, len(data))],
            lengths_to_bounds(ends + 1 - starts)[offsets],
        )

    def symbols(self) -> np.ndarray:
        return hash_words(self.data, self.edges[:-1], self.edges[1:] - 1)

    def byte_at(self, units: np.ndarray) -> np.ndarray:
        return self.edges[units]


Units = type[ByteTexts]


@dataclass(frozen=True)
class Block:
    """A decompressed block and its source ``row``, including any joined columns."""

    number: int
    texts: ByteTexts
    row: pa.RecordBatch

    def listed(self, column: str) -> pa.Array:
        """Return the elements of an array column, treating null as empty."""
        return self.row[column].flatten()


def pack_blocks(docs_df: DataFrame, units: Units, block_bytes: int) -> DataFrame:
    """Pack whole documents into blocks.

    Materialise the result before use, as block ids are not stable until then.
    """
    return map_batches(
        sort_corpus(docs_df), _pack_batches, BLOCK_SCHEMA, units, block_bytes
    )


def unpack_blocks(batches: Batches, units: Units) -> Iterator[Block]:
    """Decompress and yield a task's blocks one at a time."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        data = np.frombuffer(
            zstandard.decompress(row["compressed"][0].as_py()), np.uint8
        )
        texts = units(data, row["bounds"].flatten().to_numpy())
        yield Block(row["block"][0].as_py(), texts, row)


def _pack_batches(batches: Batches, units: Units, block_bytes: int) -> Batches:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_bytes(batch["text"], block_bytes)
    )
    for block_id, chunk in enumerate(
        chunks, start=TaskContext.get().partitionId() << 32
    ):
        data, offsets = units.normalise(chunk["text"])
        yield pa.record_batch(
            {
                "block": [block_id],
                "size": [len(data)],
                "doc_ids": to_list_array(
                    chunk["doc_id"], lengths_to_bounds([len(chunk)])
                ),
                "bounds": [offsets],
                "compressed": [zstandard.compress(data.tobytes(), 1)],
            }
        )
