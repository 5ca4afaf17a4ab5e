"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as SQL expressions.

Every n-gram of ``gram`` words is hashed, and the minimum of each ``window`` of consecutive hashes
is selected, taking the rightmost on ties. Two texts that share ``window + gram - 1`` consecutive
words are therefore guaranteed to share a fingerprint, whose positions locate the match.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from salesmill.llm.corpus import select_id_and_text, let

# Thai, Lao, kana and CJK ideographs are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
WORD_PATTERN = rf"[^\s{UNSPACED_SCRIPT_RANGES}]+|\S"
FINGERPRINTS_TYPE = "array<struct<position: int, hash: bigint>>"


@dataclass(frozen=True)
class Winnowing:
    """A winnowing scheme that selects about ``2 / (window + 1)`` of the n-grams as fingerprints."""

    gram: int = 3
    window: int = 8

    def __post_init__(self):
        if not (1 <= self.gram <= 64 and self.window >= 1):
            raise ValueError("gram must be from 1 to 64, and window positive")

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and fingerprints (``marks``), without a shuffle."""
        return select_id_and_text(docs).select(
            "doc_id", self.marks(col("text")).alias("marks")
        )

    def marks(self, text: Column) -> Column:
        """Return a text's fingerprints in order, each a word ``position`` and a 64-bit ``hash``.

        Case and whitespace are ignored. A text shorter than an n-gram counts as one n-gram, and one
        with fewer n-grams than a window counts as one window. The result is empty only for a text
        with no words.
        """
        words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
        word_hashes = transform(words, lambda word: xxhash64(lower(word)))

        def winnow(hashes: Column) -> Column:
            return when(size(hashes) > 0, let(self._gram_hashes(hashes), self._select))

        return coalesce(let(word_hashes, winnow), array().cast(FINGERPRINTS_TYPE))

    def _gram_hashes(self, word_hashes: Column) -> Column:
        """Compute cyclic polynomial rolling hashes in closed form, as SQL arrays have no scan."""

        def hash_ngram(start: Column) -> Column:
            terms = [
                _rotate_left(
                    coalesce(get(word_hashes, start + i), lit(0)), self.gram - 1 - i
                )
                for i in range(self.gram)
            ]
            return reduce(lambda acc, term: acc.bitwiseXOR(term), terms)

        return transform(_window_starts(word_hashes, self.gram), hash_ngram)

    def _select(self, hashes: Column) -> Column:
        """Select each window's minimum hash by repeatedly merging pairs of narrower windows."""

        def argmin(left: Column, right: Column) -> Column:
            return when(get(hashes, right) <= get(hashes, left), right).otherwise(left)

        def merge_windows(offset: int, indices: Column) -> Column:
            return zip_with(
                indices, F.slice(indices, offset + 1, size(indices)), argmin
            )

        min_indices, width = _window_starts(hashes, 1), 1
        while width < self.window:
            step = min(width, self.window - width)
            min_indices = let(min_indices, partial(merge_windows, step))
            width = width + step
        n_windows = greatest(size(hashes) - self.window + 1, lit(1))
        positions = array_distinct(F.slice(min_indices, 1, n_windows))
        return transform(
            positions,
            lambda pos: struct(pos.alias("position"), get(hashes, pos).alias("hash")),
        )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, or 1.0 if both are empty."""
    hashes = left["hash"], right["hash"]
    intersection = size(array_intersect(*hashes))
    union = size(array_union(*hashes))
    return coalesce(try_divide(intersection, union), lit(1.0))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as comma-separated ``position:HASH`` pairs, with hexadecimal hashes."""
    pairs = transform(
        fingerprints, lambda x: concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return array_join(pairs, ",")


def _window_starts(values: Column, length: int) -> Column:
    return sequence(lit(0), greatest(size(values) - length, lit(0)))


def _rotate_left(value: Column, bits: int) -> Column:
    if not bits:
        return value
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
