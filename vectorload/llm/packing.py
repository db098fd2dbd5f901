"""Packing documents into training sequences by concatenating them and cutting fixed windows.

The first pass tokenizes each partition into a table and notes where in its partition a document
begins. Prefix sums over the partitions' totals turn that into a position in one global stream of
tokens. The second pass cuts the stream at every multiple of the sequence length. Neither pass
shuffles a token, and since the order is fixed by the table, a repeated task cuts the same pieces.

Tokens are held as ``token_bytes``: unsigned 32-bit ids, little-endian.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorload import storage
from vectorload.llm.chunks import ChunkCache, split_chunks
from vectorload.llm.tasks import (
    Columns,
    map_partitions,
    get_or_build_per_worker,
    plain_text,
    slice_batches,
)
from vectorload.llm.words import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_segments,
    sum_segments,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = """start long, length long, doc_tokens long, sequence_id long, offset long,
    token_bytes binary"""

# A text on which a tokenizer shows whether it looks across the borders of chunks.
_PROBE_TEXT = "A b,  c\n\nd's 1 2,\t(é) \n e.g. it: no?! "
# The letters of Latin-1, which Unicode normalization leaves alone whatever letter follows them.
_PLAIN_WORD = re.compile("[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+")


def pack_pieces(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, sequence_length: int = 4096
) -> DataFrame:
    """The boundary records of the packing: one row per piece of a document in a sequence.

    A document is its ids by the ``tokenizers`` file at ``tokenizer_path``, and then ``end_id``.
    A piece has its ``doc_id``, ``start`` in the document, ``length``, the document's
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, and its ``token_bytes``. All
    sequences but the last are full. A null or empty text is ``end_id`` alone, and every row is
    packed, whether its id is null or repeated. Documents follow the order of the input. A text
    longer than a sequence has several pieces, an empty table none. Other columns are not read.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    doc_id = f"doc_id {docs.select('doc_id').dtypes[0][1]}"
    tokens = storage.materialize(
        map_partitions(
            docs.select("doc_id", plain_text()),
            functools.partial(_tokenize, definition, end_id),
            f"{doc_id}, part int, part_offset long, doc_tokens long, token_bytes binary",
        )
    )
    # One number per partition of the input.
    totals = dict(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    starts = lengths_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0) + 1)]
    )
    cut = functools.partial(
        _split_into_pieces, context.broadcast(starts), sequence_length
    )
    return map_partitions(tokens, cut, f"{doc_id}, {_PIECE_SCHEMA}")


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """One row per sequence of :func:`pack_pieces`, ready for training.

    It has ``sequence_id``, ``n_tokens``, ``input_ids`` padded to ``sequence_length``, and its
    pieces' ``doc_ids``, ``doc_starts`` and ``offsets``, from which attention masks follow.
    """

    @F.arrow_udf("array<int>")
    def padded(token_bytes: pa.Array) -> pa.Array:
        content, offsets = flatten_bytes(token_bytes)
        ids = np.full((len(token_bytes), sequence_length), pad_id, np.int32)
        filled = (
            np.arange(sequence_length)
            < np.diff(offsets)[:, None] // _TOKEN_ID_DTYPE.itemsize
        )
        ids[filled] = np.frombuffer(content, _TOKEN_ID_DTYPE)
        bounds = np.arange(len(ids) + 1, dtype=np.int32) * sequence_length
        return pa.ListArray.from_arrays(bounds, ids.ravel())

    piece = F.struct("offset", "doc_id", "start", "token_bytes")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded(
            F.aggregate("pieces.token_bytes", F.lit(b""), lambda a, b: F.concat(a, b))
        ).alias("input_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("doc_starts"),
        F.col("pieces.offset").alias("offsets"),
    )


class _Encoder:
    """Encodes each distinct chunk once, if the tokenizer gives the same ids that way."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        letters = list(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
        self._spelling = str.maketrans(
            {char: self._spell(char) for char in [" ", "\n", *letters]}
        )
        words = [*letters, "".join(letters), " the", "\n\nThe", "  inThe", *added]
        self._memo = ChunkCache(
            self._encode_words
            if self._encode_words(words) == self._encode(words)
            else self._encode
        )
        probe = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added)])
        self._by_chunk = np.array_equal(self._chunked(probe)[0], self._whole(probe)[0])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        return self._chunked(texts) if self._by_chunk else self._whole(texts)

    def _chunked(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, codes, offsets = split_chunks(texts)
        ids, lengths = _concat_token_ids(self._memo.lookup(chunks))
        used = lengths[codes]
        at = np.repeat(
            lengths_to_offsets(lengths)[codes], used
        ) + positions_within_segments(used)
        return ids[at], sum_segments(used, offsets)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _concat_token_ids(self._encode(texts.to_pylist()))

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encoded]

    def _encode_words(self, chunks: list[str]) -> list[bytes]:
        """Plain words go straight to the model, as preparing one costs more than its merges."""
        is_plain = list(map(_PLAIN_WORD.fullmatch, chunks))
        others = iter(
            self._encode([chunk for chunk, plain in zip(chunks, is_plain) if not plain])
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                array(
                    "I",
                    [token.id for token in tokenize(chunk.translate(self._spelling))],
                ).tobytes()
                if plain
                else next(others)
            )
            for chunk, plain in zip(chunks, is_plain)
        ]

    def _spell(self, char: str) -> str:
        """What the tokenizer's model gets to see of a character."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        char = char if normalizer is None else normalizer.normalize_str(char)
        if splitter is None:
            return char
        return "".join(part for part, _ in splitter.pre_tokenize_str(char))


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return (
        np.frombuffer(b"".join(encoded), np.uint32),
        sizes // _TOKEN_ID_DTYPE.itemsize,
    )


def _tokenize(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    part, before = TaskContext.get().partitionId(), 0
    for docs in slice_batches(batches):
        ids, counts = get_or_build_per_worker(definition, _Encoder)(docs["text"])
        ended = np.insert(ids, np.cumsum(counts), end_id).astype(_TOKEN_ID_DTYPE)
        offsets = lengths_to_offsets(counts + 1)
        token_bytes = split_bytes(ended.tobytes(), offsets * _TOKEN_ID_DTYPE.itemsize)
        parts = np.full(len(counts), part)
        yield [docs["doc_id"], parts, before + offsets[:-1], counts + 1, token_bytes]
        before += len(ended)


def _split_into_pieces(
    part_starts: Broadcast, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for docs in slice_batches(batches, "token_bytes"):
        sizes = docs["doc_tokens"].to_numpy()
        begins = (
            part_starts.value[docs["part"].to_numpy()] + docs["part_offset"].to_numpy()
        )
        n_pieces = (
            (begins + sizes - 1) // sequence_length - begins // sequence_length + 1
        )
        doc = np.repeat(np.arange(len(sizes)), n_pieces)
        sequence = begins[doc] // sequence_length + positions_within_segments(n_pieces)
        first = np.maximum(begins[doc], sequence * sequence_length)
        length = (
            np.minimum((begins + sizes)[doc], (sequence + 1) * sequence_length) - first
        )
        content, _ = flatten_bytes(docs["token_bytes"])
        yield [
            docs["doc_id"].take(doc),
            first - begins[doc],
            length,
            sizes[doc],
            sequence,
            first % sequence_length,
            split_bytes(content, lengths_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize),
        ]
