"""Document-level text quality features, transformed to be approximately Gaussian."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmill.llm.arrays import slices_by_bytes, flatten, window_mask, word_ranges
from salesmill.llm.hashing import hash_words, rolling_hashes

FEATURE_NAMES = (
    "capitals",
    "digits",
    "stops",
    "symbols",
    "line_breaks",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "word_length",
    "words",
)
SMALL, CAPITAL, DIGIT, STOP, SYMBOL, SPACE, LINE_BREAK = CLASSES = range(7)
BATCH_BYTES = 1 << 20

# Smoothing pseudocounts: ratios are computed as if the text had this many extra plain characters
# or words, so a few unusual characters do not make a very short text look low quality.
PLAIN_CHARACTERS, PLAIN_WORDS = 100, 15


def measure(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Empty texts get all zeros."""
    parts = [
        _compute_features(texts[rows]) for rows in slices_by_bytes(texts, BATCH_BYTES)
    ]
    return np.concatenate([np.zeros((0, len(FEATURE_NAMES))), *parts])


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, bounds = flatten(texts)
    row_ids = np.arange(len(texts))
    n_chars = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    bins = np.repeat(row_ids * len(CLASSES), n_chars) + _build_char_class_table().take(
        code_points, mode="clip"
    )
    class_counts = np.bincount(bins, minlength=len(texts) * len(CLASSES)).reshape(
        len(texts), -1
    )

    starts, ends, word_bounds = word_ranges(data, bounds)
    n_words = np.diff(word_bounds)
    hashes = hash_words(data, starts, ends)
    word_rows = np.repeat(row_ids, n_words)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    trigrams = np.flatnonzero(window_mask(word_bounds, 3))
    word_counts = [
        np.bincount(matched_rows, minlength=len(texts))
        for matched_rows in (
            word_rows[ends - starts <= 3],
            word_rows[1:][is_adjacent_repeat],
            _duplicate_hash_owners(word_rows, hashes),
            _duplicate_hash_owners(
                word_rows[trigrams], rolling_hashes(hashes, 3)[trigrams]
            ),
        )
    ]
    char_counts = class_counts[:, [CAPITAL, DIGIT, STOP, SYMBOL, LINE_BREAK]]
    return np.column_stack(
        [
            np.arcsin(np.sqrt(char_counts / (n_chars[:, None] + PLAIN_CHARACTERS))),
            np.arcsin(
                np.sqrt(np.column_stack(word_counts) / (n_words[:, None] + PLAIN_WORDS))
            ),
            np.log1p(n_chars / PLAIN_CHARACTERS) - np.log1p(n_words / PLAIN_WORDS),
            np.log1p(n_words),
        ]
    )


def _duplicate_hash_owners(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the row id of each hash that duplicates an earlier one in the same row."""
    keys = np.sort(row_ids << 40 | (hashes >> 24).astype(np.int64))
    return keys[1:][keys[1:] == keys[:-1]] >> 40


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The table ends at U+20000 (rare CJK ideographs), whose class applies to all higher code points.
    """

    def classify(char: str) -> int:
        category = unicodedata.category(char)
        if category[0] in "LM":
            return CAPITAL if category == "Lu" else SMALL
        if char.isspace():
            return LINE_BREAK if char == "\n" else SPACE
        return DIGIT if category[0] == "N" else STOP if char in ".,;:。，、" else SYMBOL

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x20001)], np.uint8
    )
