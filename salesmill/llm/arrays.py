"""Utilities for byte strings packed into one NumPy buffer with an offsets array.

String i is ``data[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Arrow binary views store strings up to this size inline and reference a buffer for longer ones.
INLINE_BYTES = 12


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an Arrow string or binary array without nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from an array of any numeric dtype and its element offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concatenate_groups(strings: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate ``strings[group_offsets[i]:group_offsets[i + 1]]`` for each group i."""
    data, offsets = flatten(strings)
    return unflatten(data, offsets[group_offsets])


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy byte ranges into an Arrow binary array. Ranges may overlap and need not be sorted."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(INLINE_BYTES, np.uint8)])
    views = np.zeros((len(starts), 4), np.int32)
    views[:, 0], views[:, 1], views[:, 3] = (
        lengths,
        sliding_numeric_view(padded, np.int32)[starts],
        starts,
    )
    inline_indices = np.flatnonzero(lengths <= INLINE_BYTES)
    inline = sliding_window_view(padded, INLINE_BYTES)[starts[inline_indices]]
    views[inline_indices, 1:] = (
        inline * (np.arange(INLINE_BYTES) < lengths[inline_indices, None])
    ).view(np.int32)
    buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(padded)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.binary()
    )


def sliding_numeric_view(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return a view that reads one ``dtype`` value at every byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive strings to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the string containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask that is True inside the ranges, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the start positions where a window fits within a single string."""
    return ranges_mask(
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1),
        offsets[-1],
    )


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each string. The result is sorted."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_separate = starts[1:] > max_ends[:-1]
    adjacent = np.flatnonzero(starts[1:] == max_ends[:-1])
    is_separate[adjacent] = np.isin(max_ends[adjacent], offsets)
    return starts[np.append(True, is_separate)], max_ends[np.append(is_separate, True)]


def word_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts, word ends and text offsets in words."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def slices_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices totalling about ``target_size``. Only a slice's last item can push it over."""
    slice_ids = lengths_to_bounds(lengths)[:-1] // target_size
    edges = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(lengths)]
    return (slice(start, end) for start, end in pairwise(edges))


def slices_by_bytes(strings: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, to limit peak memory use."""
    return slices_by_size(pc.binary_length(strings).to_numpy(), target_bytes)
