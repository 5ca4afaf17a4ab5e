"""Test suffix sorting and byte- and word-level substring deduplication against brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm import anchors
from salesmill.llm.arrays import flatten
from salesmill.llm.blocks import ByteTexts
from salesmill.llm.prefix_free import sort_suffixes

TEXTS = st.lists(st.text("ab\0", max_size=60).map(str.encode), min_size=1, max_size=6)
DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 4), st.integers(1, 6))
def test_prefix_free_parsing_builds_correct_suffix_array(
    texts, trigger_bytes, phrase_bytes
):
    texts = texts + texts[:2]
    data, offsets = flatten(pa.array(texts))
    suffixes = [text[i:] for text in texts for i in range(len(text))]
    suffix_array = sort_suffixes(
        data, offsets, np.arange(len(data)), trigger_bytes, phrase_bytes
    )
    assert suffix_array.tolist() == sorted(range(len(data)), key=suffixes.__getitem__)


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 5), st.integers(0, 5))
def test_segments_cover_each_window_once_with_consistent_anchors(
    texts, ngram_size, extra_bytes
):
    byte_texts = ByteTexts(*flatten(pa.array(texts)))
    length = ngram_size + extra_bytes
    anchor_by_window, window_counts = {}, Counter()
    for anchor, start, end, _ in zip(
        *anchors.segment_texts(byte_texts, length, ngram_size)
    ):
        for i in range(start, end - length + 1):
            window = byte_texts.data[i : i + length].tobytes()
            assert anchor_by_window.setdefault(window, anchor) == anchor
            window_counts[window] += 1
    starts = [(text, i) for text in texts for i in range(len(text) - length + 1)]
    assert window_counts == Counter(text[i : i + length] for text, i in starts)
