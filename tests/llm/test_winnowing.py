"""Tests for winnowing, with a reference implementation that uses a true rolling hash."""

import pytest
import xxhash
from pyspark.sql.functions import col

from salesmill.llm.corpus import read_table
from salesmill.llm.winnowing import Winnowing, fingerprint_similarity
from tests.support import make_df


def reference_winnow(text, ngram_size, window_size):
    def rotate_left(value, bits):
        return (value << bits | value >> 64 - bits) % 2**64

    word_hashes = [
        xxhash.xxh64_intdigest(word.lower().encode(), seed=42) for word in text.split()
    ]
    word_hashes += [0] * (ngram_size - len(word_hashes)) if word_hashes else []
    rolling_hash, hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (i >= ngram_size and rotate_left(word_hashes[i - ngram_size], ngram_size))
        )
        hashes += [(rolling_hash + 2**63) % 2**64 - 2**63] * (i >= ngram_size - 1)
    positions = range(len(hashes))
    windows = [
        positions[start : start + window_size]
        for start in positions[: len(hashes) - window_size + 1]
    ]
    windows = windows if len(hashes) >= window_size else [positions] * bool(hashes)
    selected_positions = {
        min(window, key=lambda i: (hashes[i], -i)) for window in windows
    }
    return [(i, hashes[i]) for i in sorted(selected_positions)]


def test_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    pairs = [("", None), ("a b c", " A  b\nc"), ("", "a"), ("a b c", "d e f")]
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs_df = make_df(
        spark, "a string, b string", [*pairs, (cjk_text, cjk_text[101:])]
    )
    similarity = fingerprint_similarity(
        Winnowing().marks(col("a")), Winnowing().marks(col("b"))
    )
    scores = [value for (value,) in pairs_df.select(similarity).collect()]
    assert scores == [1, 1, 0, 0, pytest.approx(0.6, abs=0.15)]
