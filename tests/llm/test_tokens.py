"""Test that chunked encoding and BPE merge replay match the reference tokenizer libraries."""

from functools import cache
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from salesmill.llm import bpe
from salesmill.llm.tokens import ChunkEncoder, tokenizer_file
from tests.llm.brute_force import encode_uint32, token_ids
from tests.support import make_df, collect_sorted

SPACES = "   \t\r\n\x1c\x85\xa0\u1680\u2003\u3000"
PARTS = [*"abÉ1.,'s!\u0301Σ🎁", *SPACES, "'ll", "<|endoftext|>"]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@cache
def encoder(name):
    return ChunkEncoder(Path(tokenizer_file(name)).read_bytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=30).map("".join), min_size=1))
def test_chunking_preserves_token_ids(name, texts):
    expected = [encode_uint32(token_ids(text, name)[:-1]) for text in texts]
    assert encoder(name).encode(pa.array(texts)).to_pylist() == expected


def test_skips_chunking_for_incompatible_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one, two.\nthree"
    (ids,) = (
        ChunkEncoder(tokenizer.to_str().encode()).encode(pa.array([text])).to_pylist()
    )
    assert ids == encode_uint32(tokenizer.encode(text).ids)


@pytest.mark.parametrize("seed", range(12))
def test_replay_matches_tiktoken_when_merge_creates_lower_rank_pair(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "plain", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(300)]
    replay = bpe.MergeReplay(bpe.Merges(pa.array(tokens)), pa.array(words, pa.binary()))
    assert replay.run().to_pylist() == [
        encode_uint32(reference.encode_ordinary(word)) for word in words
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = make_df(spark, "doc_id int, text binary", [(1, b"a\xffb")])
    path = tokenizer_file(RANKS_FILE)
    assert collect_sorted(bpe.round_trip(docs_df, path), "decoded") == [
        ("a\ufffdb".encode(),)
    ]
