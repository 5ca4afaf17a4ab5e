"""Word-level passage deduplication using Aho-Corasick automata.

Candidate duplicate passages are co-located (see ``anchors``) and verified word for word. The
verified ones are compiled into automata, which scan the documents to locate every occurrence. A
single automaton of all passages would grow with the corpus, so passages are sharded by the block
of documents in which they occur, and each document is scanned only by its own block's automata.
"""

from collections.abc import Iterator
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from salesmill.llm.anchors import MemoryLimits, blocks_with_repeats
from salesmill.llm.arrays import (
    lengths_to_bounds,
    merge_ranges,
    owners,
    slices_by_size,
    window_mask,
)
from salesmill.llm.blocks import SPANS_TYPE, Block, WordTexts, unpack_blocks
from salesmill.llm.tasks import Batches, map_batches

AUTOMATON_BYTES = 1 << 20
MATCHES_PER_BATCH = 1 << 18
# Caps pattern length: on periodic text, each automaton step is linear in the longest pattern.
WINDOWS_PER_PATTERN = 2


def remove_repeated_words(
    docs: DataFrame, length: int = 20, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Remove every run of ``length`` words that also starts earlier in corpus order.

    Returns one row per document: ``doc_id``, its ``length`` in words, the maximal ``removed`` word
    spans, and the ``kept`` words joined by single spaces. Words are split on ASCII whitespace and
    compared without normalisation. Runs never cross documents, may overlap, and are matched
    against the original input. A duplicate row is treated like any other later occurrence.
    """
    blocks = blocks_with_repeats(
        docs, WordTexts, length, _find_repeated_windows, limits
    )
    schema = f"doc_id long, length long, removed {SPANS_TYPE}, kept binary"
    cleaned = map_batches(blocks, _remove_repeats, schema, length)
    return cleaned.withColumn("kept", rtrim(col("kept").cast("string")))


def _find_repeated_windows(texts: WordTexts, length: int) -> np.ndarray:
    """Return the starts of repeated windows: those whose dictionary code is not a new maximum."""
    starts = np.flatnonzero(window_mask(texts.bounds, length))
    codes = pc.dictionary_encode(
        texts.passages(starts, starts + length)
    ).indices.to_numpy()
    return starts[1:][codes[1:] <= np.maximum.accumulate(codes)[:-1]]


def _remove_repeats(batches: Batches, length: int) -> Batches:
    for block in unpack_blocks(batches, WordTexts):
        spans = [
            np.zeros((2, 0), int),
            *_find_occurrences(block.texts, *_pattern_ranges(block, length)),
        ]
        cleaned_columns = block.texts.without(*np.concatenate(spans, axis=1))
        yield pa.record_batch({"doc_id": block.listed("doc_ids"), **cleaned_columns})


def _pattern_ranges(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges where the verified passages first occur as duplicates."""
    lengths, positions = block.listed("repeats").flatten()
    starts = pc.list_element(positions, 0).to_numpy()
    ranges = np.stack([starts, starts + lengths.to_numpy()])
    # Passages overlap heavily. Merge those with a single position, as they need no separate search.
    is_single = positions.value_lengths().to_numpy() == 1
    merged = merge_ranges(*ranges[:, is_single], block.texts.bounds)
    starts, ends = np.concatenate([merged, ranges[:, ~is_single]], axis=1)

    max_pattern_length = WINDOWS_PER_PATTERN * length
    num_parts = -((starts - ends) // max_pattern_length)
    part_index = np.arange(num_parts.sum()) - lengths_to_bounds(num_parts)[:-1].repeat(
        num_parts
    )
    starts, sizes, num_parts = (
        starts.repeat(num_parts),
        (ends - starts).repeat(num_parts),
        num_parts.repeat(num_parts),
    )
    return (
        starts + sizes * part_index // num_parts,
        starts + sizes * (part_index + 1) // num_parts,
    )


def _find_occurrences(
    texts: WordTexts, starts: np.ndarray, ends: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the word ranges that match a pattern at or after that pattern's own position."""
    # Latin-1 gives one character per byte, and the leading space puts every word between spaces.
    haystack = " " + texts.data.tobytes().decode("latin-1")
    byte_starts = texts.byte_at(starts)
    byte_ends = texts.byte_at(ends)
    for shard in slices_by_size(byte_ends - byte_starts, AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Duplicate patterns overwrite each other, so the earliest must be added last.
        for index in (shard.start + np.argsort(-starts[shard])).tolist():
            automaton.add_word(
                haystack[byte_starts[index] : byte_ends[index] + 1], index
            )
        automaton.make_automaton()
        matches = automaton.iter(haystack)
        while match_batch := list(islice(matches, MATCHES_PER_BATCH)):
            last_byte, pattern = (
                np.fromiter(chain.from_iterable(match_batch), int).reshape(-1, 2).T
            )
            end = np.searchsorted(texts.edges, last_byte)
            start = end - (ends[pattern] - starts[pattern])
            in_one_text = end <= texts.bounds[owners(texts.bounds, start) + 1]
            is_duplicate = in_one_text & (start >= starts[pattern])
            yield np.stack(
                merge_ranges(start[is_duplicate], end[is_duplicate], texts.bounds)
            )
