"""Suffix sorting by prefix-free parsing (Boucher et al., 2019).

A *trigger* is a short window whose rolling hash falls in a fixed range. Texts are split into
phrases that run from one trigger to the end of the next, so repetitive texts have few distinct
phrases. No suffix of a phrase that ends in a trigger is a proper prefix of another such suffix.
Text suffixes are therefore ordered by the suffix of their current phrase, with ties broken by the
sequence of phrases that follows. Only the dictionary and the parse need sorting.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmill.llm.arrays import flatten, owners, substrings, window_mask
from salesmill.llm.hashing import rolling_hashes


def sort_suffixes(
    data: np.ndarray,
    bounds: np.ndarray,
    positions: np.ndarray,
    trigger_bytes: int = 6,
    phrase_bytes: int = 24,
) -> np.ndarray:
    """Sort ``positions``, which must be ascending, by the suffix that starts at each.

    A suffix stops at the end of its text, and equal suffixes stay in text order. ``trigger_bytes``
    (trigger length) and ``phrase_bytes`` (mean distance between triggers) affect only performance.
    """
    if not len(positions):
        return positions
    starts, ends, text_indices = _parse_phrases(
        data, bounds, trigger_bytes, phrase_bytes
    )
    phrases = pc.dictionary_encode(substrings(data, starts, ends))
    parse = phrases.indices.to_numpy()

    # Terminate each text's parse with a unique sentinel that sorts before all phrases.
    slots = np.arange(len(parse)) + text_indices
    num_texts = len(bounds) - 1
    symbols = np.full(len(parse) + num_texts, -1)
    symbols[slots] = num_texts + _dense_ranks(phrases.dictionary)[parse]
    symbols[symbols < 0] = np.arange(num_texts)
    next_parse_ranks = _suffix_ranks(symbols)[slots + 1]

    position_counts = np.diff(np.searchsorted(positions, starts), append=len(positions))
    dict_data, dict_bounds = flatten(phrases.dictionary)
    dict_positions = positions + np.repeat(dict_bounds[parse] - starts, position_counts)
    dict_ranks = _dictionary_ranks(dict_data, dict_bounds, dict_positions)
    return positions[
        np.argsort(
            dict_ranks * len(symbols) + np.repeat(next_parse_ranks, position_counts)
        )
    ]


def _parse_phrases(
    data: np.ndarray, bounds: np.ndarray, trigger_bytes: int, phrase_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each phrase's start, end and text index. Consecutive phrases overlap by a trigger."""
    is_start = window_mask(bounds, trigger_bytes)
    hashes = rolling_hashes(data, trigger_bytes)
    is_start[: len(hashes)] &= hashes <= (2**64 - 1) // phrase_bytes
    is_start[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(is_start)
    text_indices = owners(bounds, starts)
    ends = np.minimum(
        np.append(starts[1:], len(data)) + trigger_bytes, bounds[text_indices + 1]
    )
    return starts, ends, text_indices


def _dictionary_ranks(
    data: np.ndarray, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Rank the dictionary suffixes at ``positions``, sorting each distinct position only once."""
    is_used = np.zeros(len(data), bool)
    is_used[positions] = True
    unique_positions = np.flatnonzero(is_used)
    ends = np.repeat(bounds[1:], np.diff(np.searchsorted(unique_positions, bounds)))
    ranks = np.empty(len(data), np.int64)
    ranks[unique_positions] = _dense_ranks(substrings(data, unique_positions, ends))
    return ranks[positions]


def _dense_ranks(strings: pa.Array) -> np.ndarray:
    return pc.rank(strings, tiebreaker="dense").to_numpy().astype(np.int64)


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of the parse by prefix doubling."""
    ranks, prefix_length = symbols, 1
    while True:
        pairs = ranks << 32
        pairs[:-prefix_length] += ranks[prefix_length:] + 1
        unique_pairs, ranks = np.unique(pairs, return_inverse=True)
        if len(unique_pairs) == len(ranks):
            return ranks
        prefix_length *= 2
