"""Vectorised hashing of words and sliding windows, using wrapping 64-bit arithmetic."""

import numpy as np
import xxhash

from salesmill.llm.arrays import sliding_numeric_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on every input bit."""
    values = values.astype(np.uint64) + GOLDEN
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range. Ranges of up to 16 bytes (most words) use a vectorised fast path."""
    lengths = ends - starts
    uint64_view = sliding_numeric_view(
        np.concatenate([data, np.zeros(16, np.uint8)]), np.uint64
    )
    prefixes = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix_bits(prefixes + lengths.astype(np.uint64) * GOLDEN)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = mix_bits(
        hashes[over_8_bytes] ^ uint64_view[ends[over_8_bytes] - 8]
    )
    over_16_bytes = np.flatnonzero(lengths > 16)
    ranges = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
    hashes[over_16_bytes] = [
        xxhash.xxh3_64_intdigest(data[start:end]) for start, end in ranges
    ]
    return hashes


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every sliding window. Only the high bits are well mixed.

    Windows are built by doubling instead of rolling, which takes O(log window_size) passes.
    """
    if len(symbols) < window_size:
        return np.zeros(0, np.uint64)
    symbol_hashes = symbols.astype(np.uint64) * FIRST_MIXER
    hashes, current_size = symbol_hashes, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = _combine_hashes(hashes, current_size, hashes, current_size)
        current_size = 2 * current_size
        if bit == "1":
            hashes = _combine_hashes(hashes, current_size, symbol_hashes, 1)
            current_size = current_size + 1
    return hashes


def _combine_hashes(
    left: np.ndarray, left_length: int, right: np.ndarray, right_length: int
) -> np.ndarray:
    combined = left[:-right_length] * pow(GOLDEN, right_length, 2**64)
    combined += right[left_length:]
    return combined


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every sliding window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
