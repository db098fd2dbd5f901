"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of bytes, with a heap of the adjacent pairs that the vocabulary
can merge. The lowest-ranked pair is merged until none remain, and the token count is the byte
count minus the number of merges. A word of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from vectorload.llm.chunks import CLOSING_MARKS, ChunkCache, split_chunks
from vectorload.llm.tasks import Columns, map_texts, get_or_build_per_worker
from vectorload.llm.words import sum_segments

MergeRanks = Mapping[tuple[str, str], int]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``n_bytes`` and ``n_tokens`` of its full text.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer and is only needed on the
    driver. Counts match the ``tokenizers`` library without added BOS or EOS tokens; a special token
    appearing in the text counts as one token. A null or empty text has zero tokens. Duplicate rows
    are counted separately, an empty input yields no rows, and no other columns are read. A word of
    n bytes takes O(n log n) time, even when it is very long.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _read_vocabulary(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> Columns:
        return get_or_build_per_worker(vocabulary, _TokenCounter)(texts)

    return map_texts(docs, count_batch, "n_bytes long, n_tokens long", keep)


def count_bpe_tokens(word: str, ranks: MergeRanks) -> int:
    """Count the symbols in ``word`` after all BPE merges, breaking rank ties left to right."""
    symbols = [*word, None]
    get_rank = ranks.get
    size = len(word)
    pairs = enumerate(map(get_rank, zip(word, word[1:])))
    heap = [(rank, left) for left, rank in pairs if rank is not None]
    heapify(heap)
    # The trailing None is the sentinel for both ends of the list, since index -1 also points to it.
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return size - n_merges


def _read_vocabulary(path: str) -> tuple[MergeRanks, list[str]]:
    """Load the merge ranks and special tokens from a tokenizer file."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    unsupported = [
        model.get("type") != "BPE",
        tokenizer.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("end_of_word_suffix", "ignore_merges", "dropout")
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        ),
        *(
            re.search(rf"[\s{CLOSING_MARKS}]", token["content"])
            for token in added_tokens
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}, [
        t["content"] for t in added_tokens
    ]


class _TokenCounter:
    def __init__(self, vocabulary: tuple[MergeRanks, list[str]]):
        self._vocabulary = vocabulary
        self._memo = ChunkCache(self._count_chunks)

    def __call__(self, texts: pa.Array) -> Columns:
        chunks, codes, offsets = split_chunks(texts)
        counts = np.array(self._memo.lookup(chunks), np.int64)
        return [pc.binary_length(texts), sum_segments(counts[codes], offsets)]

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        # Use the library only for pre-tokenization, so its Unicode tables define what a letter is.
        from tokenizers.pre_tokenizers import ByteLevel

        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        ranks, special_tokens = self._vocabulary
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_pattern = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        counts = []
        for chunk in chunks:
            parts = special_pattern.split(chunk)
            count = len(parts) - 1
            for part in parts:
                for word, _ in pre_tokenize(part):
                    count += count_bpe_tokens(word, ranks) if len(word) > 1 else 1
            counts.append(count)
        return counts
