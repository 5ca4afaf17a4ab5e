"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array is several times larger than the corpus and mostly indexes unique text.
It is therefore built in shards, over candidate duplicates only (see ``anchors``). These shards are
highly repetitive, so prefix-free parsing sorts their suffixes cheaply.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmill.llm.anchors import MemoryLimits, blocks_with_repeats
from salesmill.llm.arrays import window_mask
from salesmill.llm.blocks import SPANS_TYPE, ByteTexts, unpack_blocks
from salesmill.llm.prefix_free import sort_suffixes
from salesmill.llm.tasks import Batches, map_batches

COMPARISONS_PER_BATCH = 1 << 14


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs earlier in corpus order.

    Returns one row per document: ``doc_id``, its ``length`` in bytes, the maximal ``removed``
    spans, and the ``kept`` bytes, which may end mid-character. Substrings never cross document
    boundaries, may overlap, and are matched against the original input. Duplicate rows are treated
    like any other later occurrence.
    """
    blocks = blocks_with_repeats(
        docs, ByteTexts, length, _find_repeated_windows, limits
    )
    return map_batches(
        blocks,
        _remove_repeats,
        f"doc_id long, length long, removed {SPANS_TYPE}, kept binary",
    )


def _find_repeated_windows(texts: ByteTexts, length: int) -> np.ndarray:
    """Return the start offsets of windows that duplicate an earlier window.

    Suffixes with a common prefix are adjacent in the suffix array. Within each such run, all but
    the earliest occurrence are duplicates.
    """
    window_starts = np.flatnonzero(window_mask(texts.bounds, length))
    suffixes = sort_suffixes(texts.data, texts.bounds, window_starts)
    is_run_start = np.ones(len(suffixes), bool)
    for i in range(1, len(suffixes), COMPARISONS_PER_BATCH):
        starts = suffixes[i - 1 : i + COMPARISONS_PER_BATCH]
        prefixes = texts.passages(starts, starts + length)
        is_run_start[i : i + COMPARISONS_PER_BATCH] = pc.not_equal(
            prefixes[1:], prefixes[:-1]
        )
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[window_starts] = True
    is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))] = False
    return np.flatnonzero(is_duplicate)


def _remove_repeats(batches: Batches) -> Batches:
    for block in unpack_blocks(batches, ByteTexts):
        lengths, offsets = block.listed("repeats").flatten()
        starts = offsets.flatten().to_numpy()
        ends = starts + lengths.to_numpy().repeat(offsets.value_lengths().to_numpy())
        deduplicated = block.texts.without(starts, ends)
        yield pa.record_batch({"doc_id": block.listed("doc_ids"), **deduplicated})
