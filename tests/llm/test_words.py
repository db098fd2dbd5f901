import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from vectorload.llm.tasks import slice_batches
from vectorload.llm.words import Words, rolling_hashes


@settings(deadline=None)
@given(st.lists(st.text("aAé\x00 \n\t\u00a0", max_size=30), min_size=2, max_size=6))
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(texts).slice(1), lower=True)
    expected = [split_words(text, lower=True) for text in texts[1:]]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_rolling_hash_depends_on_word_order():
    hashes = Words(pa.array(["a b a b a"])).hashes()
    first, second, third, _ = rolling_hashes(hashes, 2).tolist()
    assert first == third != second
    assert len(rolling_hashes(hashes, 6)) == 0


def test_slice_batches_respects_limits_and_preserves_all_rows():
    sizes = [3, 3, 20, 0, 0, 0, 0, 9, 1]
    batch = pa.record_batch(
        [["x" * size for size in sizes], np.arange(9)], ["text", "n"]
    )
    slices = slice_batches([batch, batch.slice(0, 0)], max_bytes=10, max_rows=3)
    assert [part["n"].to_pylist() for part in slices] == [
        [0, 1],
        [2],
        [3, 4, 5],
        [6, 7, 8],
    ]
