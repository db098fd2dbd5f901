import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import create_df, sort_rows, collect_rows
from vectorload.llm import repeats

ROWS_SCHEMA = "id long, version long, at int, hash long"


@pytest.mark.parametrize(
    ("n_rows", "n_buckets", "chunk"), [(0, 4, 9), (6000, 1, 9), (6000, 99, 999)]
)
def test_returns_exactly_the_rows_with_duplicate_hashes(
    spark, n_rows, n_buckets, chunk
):
    rng = random.Random(n_buckets)
    hashes = [
        -(2**63),
        2**63 - 1,
        0,
        *(rng.getrandbits(64) - 2**63 for _ in range(5000)),
    ]
    rows = [
        (n, -n, n % 7, rng.choice(hashes[: 3 if n % 3 else None]))
        for n in range(n_rows)
    ]
    rows += rows[:9]
    df = create_df(spark, rows, ROWS_SCHEMA).repartition(3)

    def split_batches(batches):
        return (
            batch[i : i + 70].columns
            for batch in batches
            for i in range(0, len(batch), 70)
        )

    duplicates_df = repeats.find_duplicate_rows(
        df, split_batches, ROWS_SCHEMA, n_buckets, chunk
    )
    counts = Counter(row[-1] for row in rows)
    assert collect_rows(duplicates_df) == sort_rows(
        row for row in rows if counts[row[-1]] > 1
    )


def test_hot_key_sends_only_two_rows_to_its_bucket():
    rows = np.full(10_000, 7, np.dtype([("hash", "<i8")]))
    (_, representatives), (buckets, overflow) = repeats._pack_buckets(rows, 16)
    assert [len(packed) for packed in representatives.to_pylist()] == [
        2 * rows.itemsize
    ]
    assert (
        len(buckets) > 10
        and sum(map(len, overflow.to_pylist())) == 9998 * rows.itemsize
    )
