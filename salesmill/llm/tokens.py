"""Document tokenisation. Token ids are serialised as binary values of little-endian uint32.

Because words repeat, text is split into *chunks* at boundaries that no token crosses, and only the
distinct chunks are passed to the tokenizer.
"""

import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from salesmill.llm.arrays import (
    lengths_to_bounds,
    slices_by_bytes,
    concatenate_groups,
    flatten,
    unflatten,
)
from salesmill.llm.corpus import select_id_and_text
from salesmill.llm.tasks import Batches, map_batches

ID_TYPE = np.dtype("<u4")
TEXT_BATCH_BYTES = 4 << 20
CHUNK_BATCH_BYTES = 4 << 10
CHUNK_CACHE_BYTES = 12 << 20

# Covers every kind of chunk boundary. Chunking is disabled if it changes this text's token ids.
PROBE_TEXT = "One two,  three.\n\nIt's\tfour... e.g. 5.6, (seven) \r\n É, 八。 a,b .c \u00a0 end. "
# Latin, Greek and Cyrillic letters, none of which combines with a neighbour when normalised.
LETTERS = "".join(
    chr(cp) for cp in range(0x530) if unicodedata.category(chr(cp)) in ("Ll", "Lu")
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(docs: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the tokenizer file's contents, so executors do not need access to the file."""
    return docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenise documents with a ``tokenizers`` file, returning ``doc_id`` and ``ids``.

    ``end_id`` is appended to each document. No other special tokens are added.
    """
    vocabulary = broadcast_vocabulary(docs, tokenizer_path)
    schema = "doc_id long, ids binary"
    return map_batches(
        select_id_and_text(docs), tokenise_batches, schema, vocabulary, end_id
    )


def tokenise_batches(batches: Batches, vocabulary: Broadcast, end_id: int) -> Batches:
    """Tokenise one partition's batches. This is the executor side of :func:`tokenise`."""
    encoder = _get_encoder(vocabulary.value)
    eos = np.array([end_id], ID_TYPE).tobytes()
    for batch in batches:
        for rows in slices_by_bytes(batch["text"], TEXT_BATCH_BYTES):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"][rows]), eos, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][rows], "ids": ids})


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the token ids of each text, calling ``encode`` only on the distinct chunks."""
    data, bounds = flatten(texts)
    chunk_bounds = _chunk_boundaries(data, bounds)
    chunks = pc.dictionary_encode(unflatten(data, chunk_bounds))
    ids = encode(chunks.dictionary.cast(pa.string())).take(chunks.indices)
    return concatenate_groups(ids, np.searchsorted(chunk_bounds, bounds))


def _chunk_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Find split offsets: where whitespace begins, and between an ASCII letter and "," or "."."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # Non-ASCII whitespace has the UTF-8 lead byte 0xC2 (two bytes) or 0xE1 to 0xE3 (three bytes).
    after_unicode_space = (padded[spaces + 1] == 0xC2) | (padded[spaces] - 0xE1 <= 2)
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (padded[spaces + 2] > ord(" ")) & ~after_unicode_space
    is_boundary[punctuation] = (padded[punctuation + 2] | 0x20) - ord("a") < 26
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """A tokenizer with a bounded cache of the first chunks seen, typically the most frequent."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        probe = pa.array([PROBE_TEXT])
        self._may_cut = encode_by_chunks(probe, self._tokenise) == self._tokenise(probe)
        self._spelling = _spelling(self._tokenizer)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return (
            encode_by_chunks(texts, self._recall)
            if self._may_cut
            else self._tokenise(texts)
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._tokenise_chunks(misses)])
        if self._chunks.nbytes + misses.nbytes <= CHUNK_CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), ids
        return ids.take(cache_indices)

    def _tokenise_chunks(self, chunks: pa.Array) -> pa.Array:
        """Tokenise chunks, passing plain words directly to the model, which is about 4x faster."""
        if not self._spelling:
            return self._tokenise(chunks)
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        is_plain = np.asarray(pc.match_substring_regex(chunks, f"^ [{letters}]+$"))
        ids, counts, model = [], [], self._tokenizer.model
        for word in chunks.filter(is_plain).to_pylist():
            tokens = model.tokenize(word.translate(self._spelling))
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        plain_ids = unflatten(np.array(ids, ID_TYPE), lengths_to_bounds(counts))
        all_ids = pa.concat_arrays(
            [self._tokenise(chunks.filter(~is_plain)), plain_ids]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _tokenise(self, texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for rows in slices_by_bytes(texts, CHUNK_BATCH_BYTES):
            batch = texts[rows].to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            parts.append(
                unflatten(np.array(encoded.ids, ID_TYPE), lengths_to_bounds(counts))
            )
        return pa.concat_arrays(parts)


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table that reproduces normalisation and pre-tokenisation of plain words.

    A plain word is a space followed by letters. The table is empty unless those steps map such a
    word to a single pre-token, character by character.
    """

    def pre_tokenise(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    is_word_like = [not content.strip(f" {LETTERS}") for content in added_tokens]
    if not tokenizer.pre_tokenizer or any(is_word_like) or len(pre_tokenise(" a")) != 1:
        return {}
    (prefix,), probes = pre_tokenise(" a"), {
        char: pre_tokenise(f" a{char}") for char in LETTERS
    }
    char_map = {
        char: parts[0][len(prefix) :]
        for char, parts in probes.items()
        if len(parts) == 1
    }
    table = str.maketrans(char_map | {" ": prefix.removesuffix(char_map.get("a", ""))})
    words = [f" {char}{char}" for char in char_map] + [f" {''.join(char_map)}"]
    is_equivalent = all(pre_tokenise(word) == [word.translate(table)] for word in words)
    return table if char_map and is_equivalent else {}


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> ChunkEncoder:
    return ChunkEncoder(definition)
