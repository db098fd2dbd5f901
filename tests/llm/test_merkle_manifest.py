import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, sort_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCS, with_conflicting_columns
from tests.llm.plain_merkle import DOCUMENT_SCHEMA, plain_leaf, reference_manifest
from vectorload.llm.merkle_manifest import (
    compute_root_from_proof,
    leaf_hash,
    read_manifest,
    write_manifest,
)
from vectorload.llm.ordering import add_row_numbers
from vectorload.llm.veb_layout import node_addresses
from vectorload.storage import Scratch

GROUP_SIZES = {None: 3, "": 1, "de": 4, "en": 70, "Z": 5, "é": 16, "￮": 17, "🙂": 2}
ROWS = [
    (i * 37 % 101, "site", lang, i, f"text {i}")
    for lang, size in GROUP_SIZES.items()
    for i in range(size)
] + [(doc_id, None, "odd", None, text) for doc_id, text in EDGE_CASE_DOCS]


def reference_tree_layout(levels, depth=0, index=0):
    if levels == 1:
        return [(depth, index)]
    top = levels // 2
    subtrees = [
        reference_tree_layout(levels - top, depth + top, (index << top) + n)
        for n in range(2**top)
    ]
    return sum(subtrees, reference_tree_layout(top, depth, index))


@pytest.mark.parametrize("height", range(9))
def test_node_addresses_match_reference_veb_layout(height):
    actual = [
        node_addresses(height, depth, np.array([i]))[0]
        for depth, i in reference_tree_layout(height + 1)
    ]
    assert actual == list(range(2 ** (height + 1) - 1))


def test_root_to_leaf_path_reads_fewer_pages_than_level_order():
    path_nodes = [(depth, 40_000 >> (16 - depth)) for depth in range(17)]
    pages = {
        node_addresses(16, depth, np.array([i]))[0] // 64 for depth, i in path_nodes
    }
    assert 2 * len(pages) <= len({(2**depth - 1 + i) // 64 for depth, i in path_nodes})


@pytest.mark.parametrize("block_height", [2, 10])
def test_proofs_match_reference_merkle_tree(spark, tmp_path, block_height):
    docs = with_conflicting_columns(
        create_df(spark, ROWS, DOCUMENT_SCHEMA).repartition(block_height)
    )
    docs = docs.selectExpr("*", "1 AS leaf", "2 AS tree", "3 AS group", "4 AS row_no")
    proofs = write_manifest(
        docs, str(tmp_path / "m"), block_height=block_height
    ).prove()
    proofs = proofs.withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    assert sort_rows(
        (
            entry.row.doc_id,
            entry.leaf,
            entry.subroot,
            entry.root,
            list(map(tuple, entry.proof)),
        )
        for entry in proofs
    ) == sort_rows((row[0], *rest) for row, *rest in reference_manifest(ROWS))
    assert all(entry.folded == entry.root for entry in proofs)


def test_stored_manifest_detects_modified_rows(spark, tmp_path):
    rows = [(n, "site", "en" if n % 3 else "de", 0, "") for n in range(40)]
    write_manifest(
        create_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path / "m"), block_height=3
    )
    manifest = read_manifest(spark, str(tmp_path / "m"))
    assert collect_rows(manifest.groups, "group", "n_rows") == [("de", 14), ("en", 26)]

    to_verify = [
        rows[4],
        (5, "site", "en", 0, None),
        (7, "sit", "een", 0, ""),
        rows[39],
    ]
    to_verify = create_df(spark, to_verify, DOCUMENT_SCHEMA).select(
        "doc_id", leaf_hash().alias("shown")
    )
    proofs = manifest.prove(
        manifest.entries.join(to_verify, F.col("row.doc_id") == F.col("doc_id"))
    )
    is_intact = compute_root_from_proof(F.col("shown"), F.col("proof")) == F.col("root")
    assert dict(collect_rows(proofs, "doc_id", is_intact)) == {
        4: True,
        5: False,
        7: False,
        39: True,
    }


def test_manifest_diff_reports_added_removed_and_modified_rows(spark, tmp_path):
    before = [(n, "site", "en" if n % 3 else None, 0, "") for n in range(24)]
    edited = (4, "site", "en", 0, None)
    after = [*before[:4], edited, *before[5:21], *before[22:], before[22], before[22]]
    old, new = (
        write_manifest(
            create_df(spark, rows, DOCUMENT_SCHEMA),
            str(tmp_path / name),
            block_height=3,
        )
        for name, rows in (("old", before), ("new", after))
    )
    expected = [(before[4], -1), (edited, 1), (before[21], -1), (before[22], 2)]
    assert collect_rows(
        old.changes_to(new), "row.doc_id", "leaf", "change"
    ) == sort_rows((row[0], plain_leaf(row), change) for row, change in expected)
    assert old.changes_to(old).isEmpty()


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(
    spark, tmp_path, rows
):
    manifest = write_manifest(
        create_df(spark, rows, DOCUMENT_SCHEMA), str(tmp_path / "m")
    )
    assert manifest.root == (plain_leaf(rows[0]) if rows else None)
    assert collect_rows(manifest.prove(), "subroot", "proof") == [
        (manifest.root, [])
    ] * len(rows)


def test_row_numbers_are_contiguous_with_duplicate_sort_keys(spark):
    df = spark.range(0, 3000, 1, 4).selectExpr("if(id % 3 = 0, 7, id) AS value")
    with Scratch(spark) as scratch:
        numbered_df, count = add_row_numbers(df, ["value"], scratch)
        actual = sorted(collect_rows(numbered_df, "row_no", "value"))
    assert actual == list(
        enumerate(sorted(7 if n % 3 == 0 else n for n in range(count)))
    )
