"""Brute-force reference implementations of the corpus queries over ``(doc_id, text)`` rows.

Order-sensitive functions expect rows in corpus order.
"""

import base64
import hashlib
import re
import struct
import zlib
from collections import defaultdict
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from salesmill.llm.bpe import SPLIT_PATTERN
from salesmill.llm.tokens import tokenizer_file

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def encode_uint32(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text: str | None, name: str) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


def packed_pieces(rows, capacity=1024):
    for doc_id, text in rows:
        ids = token_ids(text, "byte_bpe_50k.json")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                encode_uint32(ids[start:end])
            )


def best_fit_decreasing(lengths, capacity):
    """Run best-fit decreasing bin packing and return the bins' remaining capacities, sorted."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((capacity if best_fit is None else best_fit) - length)
    return sorted(free_space)


def stored_tokens(rows):
    offset = 0
    for doc_id, text in rows:
        ids = token_ids(text, "word_bpe_49k.json")
        yield doc_id, offset, len(ids), zlib.crc32(encode_uint32(ids))
        offset += len(ids)


def tiktoken_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def bpe_round_trip(rows):
    encoding = tiktoken_encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        yield doc_id, len(ids), sha256(encode_uint32(ids)), sha256(
            (text or "").encode()
        )


def mark_repeated_windows(sequences, length):
    """Yield a boolean mask per sequence, marking elements covered by a previously seen window."""
    seen = set()
    for sequence in sequences:
        mask = [False] * len(sequence)
        for i in range(len(sequence) - length + 1):
            if sequence[i : i + length] in seen:
                mask[i : i + length] = [True] * length
            seen.add(sequence[i : i + length])
        yield mask


def flags_to_spans(flags):
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def remove_repeated_bytes(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(
        rows, texts, mark_repeated_windows(texts, length)
    ):
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield doc_id, len(text), flags_to_spans(mask), deduped


def remove_repeated_words(rows, length):
    texts = [tuple(WORD_PATTERN.findall(text or "")) for _, text in rows]
    for (doc_id, _), words, mask in zip(
        rows, texts, mark_repeated_windows(texts, length)
    ):
        deduped = " ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        )
        yield doc_id, len(words), flags_to_spans(mask), deduped


def repeated_bytes(rows):
    for doc_id, num_bytes, spans, deduped in remove_repeated_bytes(rows, 100):
        yield doc_id, num_bytes, num_bytes - len(deduped), len(spans), sha256(deduped)


def repeated_words(rows):
    for doc_id, num_words, spans, deduped in remove_repeated_words(rows, 20):
        yield doc_id, num_words, sum(end - start for start, end in spans), sha256(
            deduped.encode()
        )


def shingles(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def near_copies(rows, threshold_pct=85):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            clusters[a] != clusters[b]
            and min_size
            and 100 * min_size >= threshold_pct * max_size
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                clusters = [
                    clusters[a] if label == clusters[b] else label for label in clusters
                ]
    doc_ids_by_cluster = defaultdict(list)
    for label, (doc_id, _) in zip(clusters, rows):
        doc_ids_by_cluster[label] += [] if doc_id is None else [doc_id]
    for label, (doc_id, _), doc_shingles in zip(clusters, rows, shingle_sets):
        canonical_id = min(doc_ids_by_cluster[label], default=None)
        yield doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id


def find_secret_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def secret_findings(rows):
    for doc_id, text in rows:
        spans = find_secret_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in SECRET_RULES]
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        yield doc_id, *counts, sha256(formatted_spans.encode()), formatted_spans
