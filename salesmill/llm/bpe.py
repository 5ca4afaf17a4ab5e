"""Vectorised byte-level BPE that applies merges to many documents at once.

A standard encoder repeatedly scans each word for its lowest-rank pair. Here, each task
deduplicates the words in its partition and indexes their adjacent token pairs. Each merge is then
applied once, in rank order, at every indexed position, and only the neighbouring pairs are
reindexed. Token ids do not depend on partitioning, so no text is shuffled.
"""

import base64
import heapq
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from salesmill.llm.arrays import (
    lengths_to_bounds,
    slices_by_bytes,
    concatenate_groups,
    flatten,
    owners,
    unflatten,
)
from salesmill.llm.corpus import select_id_and_text
from salesmill.llm.tasks import Batches, map_batches
from salesmill.llm.tokens import ID_TYPE, encode_by_chunks, broadcast_vocabulary

# Pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DECODED_SCHEMA = "doc_id long, ids binary, decoded binary"
ENCODE_BATCH_BYTES = 16 << 20
DECODE_BATCH_BYTES = 4 << 20
SENTINEL = np.iinfo(np.int32).max


def encode(
    docs_df: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenise documents, returning ``doc_id`` and the same token ``ids`` as ``tiktoken``.

    ``rank_file`` lists base64-encoded tokens and their ranks. Each match of ``pattern`` is encoded
    separately, and there are no special tokens. An empty text produces no ids.
    """
    ranks = broadcast_vocabulary(docs_df, rank_file)
    return map_batches(
        select_id_and_text(docs_df), _encode, "doc_id long, ids binary", ranks, pattern
    )


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    Null ``ids`` are treated as empty. Out-of-vocabulary ids raise an error.
    """
    ids = coalesce("ids", lit(b"")).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return map_batches(
        ids_df, _decode, DECODED_SCHEMA, broadcast_vocabulary(encoded_df, rank_file)
    )


def round_trip(
    docs_df: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    ranks = broadcast_vocabulary(docs_df, rank_file)
    return map_batches(
        select_id_and_text(docs_df), _round_trip, DECODED_SCHEMA, ranks, pattern
    )


def _round_trip(batches: Batches, ranks: Broadcast, pattern: str) -> Batches:
    return _decode(_encode(batches, ranks, pattern), ranks)


def _encode(batches: Batches, ranks: Broadcast, pattern: str) -> Batches:
    merges = _merges(ranks.value)
    splitter = regex.compile(pattern)

    def encode_texts(texts: pa.Array) -> pa.Array:
        words = [pa.array([], pa.binary())]
        word_counts = []
        for row_slice in slices_by_bytes(texts, 1 << 18):
            matches = [splitter.findall(text) for text in texts[row_slice].to_pylist()]
            words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
            word_counts += map(len, matches)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays(words))
        ids = MergeReplay(merges, dict_encoded.dictionary).run()
        return concatenate_groups(
            ids.take(dict_encoded.indices), lengths_to_bounds(word_counts)
        )

    # The default pattern never matches across chunks, so only distinct chunks need encoding.
    is_default_pattern = pattern == SPLIT_PATTERN
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], ENCODE_BATCH_BYTES):
            texts = batch["text"][row_slice]
            ids = (
                encode_by_chunks(texts, encode_texts)
                if is_default_pattern
                else encode_texts(texts)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})


def _decode(batches: Batches, ranks: Broadcast) -> Batches:
    vocabulary = _load_tokens(ranks.value)
    for batch in batches:
        for row_slice in slices_by_bytes(batch["ids"], DECODE_BATCH_BYTES):
            data, offsets = flatten(batch["ids"][row_slice])
            tokens = vocabulary.take(data.view(ID_TYPE))
            if tokens.null_count:
                raise IndexError("some ids are not in the vocabulary")
            decoded = concatenate_groups(tokens, offsets // ID_TYPE.itemsize)
            yield batch[row_slice].append_column("decoded", decoded)


@lru_cache(maxsize=1)
def _load_tokens(rank_file: bytes) -> pa.Array:
    lines = [line.split() for line in rank_file.splitlines() if line.strip()]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


@lru_cache(maxsize=1)
def _merges(rank_file: bytes) -> "Merges":
    return Merges(_load_tokens(rank_file))


class Merges:
    """Lookup table of all mergeable token pairs. A merge's rank is the resulting token's id."""

    def __init__(self, tokens: pa.Array):
        ranks = {token: rank for rank, token in enumerate(tokens.to_pylist()) if token}
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(
            [*sorted(pairs), (SENTINEL, SENTINEL, SENTINEL)]
        ).T
        self.tokens = tokens
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.parts_of_lower_ranks = {
            *left[merged < left].tolist(),
            *right[merged < right].tolist(),
        }
        self._pairs = left << 32 | right
        self._ranks = merged.astype(np.int32)

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return each pair's merge rank, or ``SENTINEL`` if the pair cannot be merged."""
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], SENTINEL
        )


class MergeReplay:
    """Apply BPE merges to words stored as linked lists of tokens.

    An inverted index maps each merge rank to its positions, where a position is a token's starting
    byte offset. One extra sentinel position terminates every word's list.
    """

    def __init__(self, merges: Merges, words: pa.Array):
        data, self._bounds = flatten(words)
        self._merges, end = merges, len(data)
        self._token = np.append(merges.of_byte[data], np.int32(SENTINEL))
        self._next = np.arange(1, end + 2, dtype=np.int32)
        self._previous = np.arange(-1, end, dtype=np.int32)
        self._next[self._bounds - 1] = self._previous[self._bounds] = end

        # A word in the vocabulary becomes a single token, even if merging would not produce it.
        token_ids = pc.index_in(words, merges.tokens).fill_null(-1).to_numpy()
        self._token[:end][np.repeat(token_ids >= 0, np.diff(self._bounds))] = SENTINEL
        self._token[self._bounds[:-1][token_ids >= 0]] = token_ids[token_ids >= 0]

        self._rank = np.full(end + 1, SENTINEL, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, end, 1 << 18):
            self._enter(np.arange(start, min(start + (1 << 18), end), dtype=np.int32))

    def run(self) -> pa.Array:
        """Apply all merges in rank order and return each word's token ids."""
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._index.pop(rank))
            candidates = np.sort(candidates[self._rank[candidates] == rank])
            if len(candidates):
                self._merge(
                    self._before_lower_ranks(self._disjoint(candidates), rank), rank
                )
                self._enter(candidates[self._rank[candidates] == rank])
        positions = np.flatnonzero(self._token != SENTINEL)
        return unflatten(
            self._token[positions].astype(ID_TYPE), positions.searchsorted(self._bounds)
        )

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Stale entries are skipped in :meth:`run`."""
        if not len(positions):
            return
        ranks = self._merges.rank(
            self._token[positions], self._token[self._next[positions]]
        )
        self._rank[positions] = ranks
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        group_starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[group_starts].tolist(), pairwise([*group_starts, len(ranks)])
        ):
            if rank in self._index:
                self._index[rank].append(positions[start:end])
            elif rank != SENTINEL:
                self._index[rank] = [positions[start:end]]
                heapq.heappush(self._due, rank)

    def _disjoint(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        chain_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - chain_start) % 2 == 0]

    def _before_lower_ranks(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Truncate each word's positions after the first merge that creates a lower-rank pair.

        The new pair takes priority over the word's remaining merges.
        """
        if rank not in self._merges.parts_of_lower_ranks:
            return positions
        left_tokens = self._token[self._previous[positions]]
        next_positions = self._next[self._next[positions]]
        left_tokens[1:][next_positions[:-1] == positions[1:]] = rank
        left_pairs = (left_tokens, rank)
        right_pairs = (rank, self._token[next_positions])
        creates_lower_rank = (
            np.minimum(self._merges.rank(*left_pairs), self._merges.rank(*right_pairs))
            < rank
        )
        if not creates_lower_rank.any():
            return positions
        word_indices = owners(self._bounds, positions)
        last_truncated_word = np.maximum.accumulate(
            np.where(creates_lower_rank, word_indices, -1)
        )
        return positions[np.append(True, last_truncated_word[:-1] != word_indices[1:])]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._token[positions] = rank
        self._token[right_positions] = self._rank[right_positions] = SENTINEL
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self._previous[positions]
        self._enter(
            np.concatenate(
                [
                    positions,
                    prev_positions[:1],
                    prev_positions[1:][prev_positions[1:] != positions[:-1]],
                ]
            )
        )
