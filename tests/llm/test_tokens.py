"""Tests comparing token counts and packing with full-text encoding by the tokenizers library."""

import json
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import sort_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_words,
    text,
    with_conflicting_columns,
)
from vectorload.llm import chunks
from vectorload.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from vectorload.llm.packing import assemble_sequences, pack_pieces
from vectorload.llm.tasks import get_tokenizer_path
from vectorload.llm.token_counts import count_bpe_tokens, count_tokens

EDGE_CASE_FRAGMENTS = [
    "a",
    "Th",
    "é",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "'",
    "s",
    "ll",
    ".",
]
EDGE_CASE_FRAGMENTS += [",", "!", "7", "漢", "\u0301", "Σ", "<|endoftext|>", "|"]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode(tokenizer, content):
    return tokenizer.encode(content or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
def test_tokens_do_not_cross_chunk_boundaries(name):
    tokenizer = load_reference_tokenizer(name)

    @settings(deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
            min_size=1,
        )
    )
    def check(texts):
        distinct, codes, offsets = chunks.split_chunks(pa.array(texts))
        for content, doc_codes in zip(texts, np.split(codes, offsets[1:-1])):
            actual = [
                i
                for code in doc_codes
                for i in encode(tokenizer, distinct[code].decode())
            ]
            assert actual == encode(tokenizer, content)

    check()


def test_chunk_cache_returns_correct_values_after_eviction(monkeypatch):
    monkeypatch.setattr(chunks, "_REMEMBERED_CHUNKS", 2)
    cache = chunks.ChunkCache(lambda texts: [len(chunk) for chunk in texts])
    for size in (1, 2, 3, 100, 1, 4, 5, 2):
        assert cache.lookup([b"x" * size, b"", b"y" * size]) == [size, 0, size]


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert count_bpe_tokens("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_bpe_tokens("", {}) == 0


def test_token_counts_match_reference_tokenizer(spark):
    rng = np.random.default_rng(1)
    rows = EDGE_CASE_DOCS + [
        (n, "".join(rng.choice(EDGE_CASE_FRAGMENTS, 40))) for n in range(300)
    ]
    tokenizer = load_reference_tokenizer(COUNTING_TOKENIZER)
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_rows(
        count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    ) == sort_rows(
        (doc_id, len((content or "").encode()), len(encode(tokenizer, content)))
        for doc_id, content in rows
    )


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(params=["by chunk", "whole texts"])
def packing_tokenizer(request, tmp_path):
    """Return a tokenizer path. The second variant adds a prefix space, so chunking is unsafe."""
    if request.param == "by chunk":
        return get_tokenizer_path(PACKING_TOKENIZER)
    config = json.loads(load_reference_tokenizer(COUNTING_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    return str(tmp_path / "prefixed.json")


def test_sequence_packing_round_trips_all_documents(spark, packing_tokenizer):
    rows = EDGE_CASE_DOCS + [(n, text(generate_words(n, n))) for n in range(60)]
    docs = with_conflicting_columns(documents(spark, rows, 5))
    pieces = pack_pieces(docs, packing_tokenizer, end_id=2, sequence_length=64)
    sequences = assemble_sequences(pieces, pad_id=7, sequence_length=64).toArrow()
    sequences = sequences.sort_by("sequence_id").to_pylist()

    assert [seq["sequence_id"] for seq in sequences] == list(range(len(sequences)))
    assert {seq["n_tokens"] for seq in sequences[:-1]} == {64}
    unpacked = []
    for seq in sequences:
        assert seq["input_ids"][seq["n_tokens"] :] == [7] * (64 - seq["n_tokens"])
        bounds = seq["offsets"], [*seq["offsets"][1:], seq["n_tokens"]]
        for doc_id, doc_start, start, end in zip(
            seq["doc_ids"], seq["doc_starts"], *bounds
        ):
            if doc_start == 0:
                unpacked.append((doc_id, []))
            assert (unpacked[-1][0], len(unpacked[-1][1])) == (doc_id, doc_start)
            unpacked[-1][1].extend(seq["input_ids"][start:end])
    tokenizer = Tokenizer.from_file(packing_tokenizer)
    assert sort_rows(unpacked) == sort_rows(
        (i, [*encode(tokenizer, content), 2]) for i, content in rows
    )

    lengths = defaultdict(int)
    for doc_id, doc_tokens, length in collect_rows(
        pieces, "doc_id", "doc_tokens", "length"
    ):
        lengths[doc_id, doc_tokens] += length
    assert all(total % doc_tokens == 0 for (_, doc_tokens), total in lengths.items())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_token_ids_match_reference_for_words_next_to_special_characters(spark, name):
    rng = random.Random(3)
    path = get_tokenizer_path(name)
    alphabet = [*"aeJIst  \n'.,1ÀÉéßÿ×İΣ\u030c\u0307\u00a0", "the"]
    alphabet += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(2000)]
    pieces = pack_pieces(documents(spark, list(enumerate(texts))), path, end_id=2)
    packed = [[] for _ in texts]
    for piece in pieces.orderBy("start").collect():
        packed[piece.doc_id] += np.frombuffer(piece.token_bytes, "<u4").tolist()
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert packed == [[*encoding.ids, 2] for encoding in expected]
