"""Merkle manifests: a root hash for a whole table and a compact inclusion proof for each row.

The rows of each group are the leaves of a binary tree, whose root is the group's *subroot*. The
subroots are the leaves of a top-level tree. Each node is the SHA-256 of its children's hex digests.

Trees are stored in *blocks*: aligned subtrees of bounded height, one per row, in the layout defined
by :mod:`veb_layout`. The roots of one *tier* of blocks are the leaves of the next, so a group of any
size can be built in parallel and a proof is assembled from one block per tier. Only block-level
proofs are shuffled; row-level proofs are generated in the tasks that consume them.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from vectorload import storage
from vectorload.functions.columns import column
from vectorload.llm.joins import join_totals
from vectorload.llm.ordering import add_row_numbers
from vectorload.llm.tasks import Columns, map_partitions
from vectorload.llm.veb_layout import NODE_DTYPE, build_block, sibling_addresses

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BLOCK_KEY = ["tree", "block_no"]
# ``width`` is the number of leaves that the block's tree has in this tier.
_BLOCK_SCHEMA = (
    "tree long, block_no long, width long, height int, nodes binary, node string"
)
_PROOF_TYPE = "array<struct<left string, right string>>"
_SUMMARY_SCHEMA = "root string, block_height int, group_tiers int, top_tiers int"


def leaf_hash(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of ``fields``, each encoded as ``<byte length>:<text>`` or ``-`` if null."""
    texts = [(column(f) if isinstance(f, str) else f).cast("string") for f in fields]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*(F.coalesce(text, F.lit("-")) for text in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. A modified row will not match the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None if the table was empty.

    ``entries`` holds each row's ``keep`` columns in the ``row`` struct, plus its ``leaf``, ``tree``
    and ``position``. ``groups`` holds each ``group`` with its ``tree``, ``n_rows`` and ``subroot``.
    """

    root: str | None
    entries: DataFrame
    groups: DataFrame
    block_height: int
    group_tiers: list[DataFrame]
    top_tiers: list[DataFrame]

    def prove(self, entries_df: DataFrame | None = None) -> DataFrame:
        """Add ``subroot``, ``proof`` and ``root`` columns to ``entries_df`` (default: all entries).

        A proof has one step per level, from leaf to root. Each step holds the sibling hash in
        ``left`` or ``right`` and leaves the other empty. Both are empty if the node has no sibling.
        """
        top_tree_id = F.lit(0).cast("long").alias("tree")
        empty_proof = F.array().cast(_PROOF_TYPE)
        root_proof_df = self.top_tiers[-1].select("tree", empty_proof.alias("proof"))
        subroots_df = self.groups.select(
            top_tree_id, "position", F.col("tree").alias("below"), "subroot"
        )
        subroot_proofs_df = self._descend(subroots_df, self.top_tiers, root_proof_df)
        subroot_proofs_df = subroot_proofs_df.select(
            F.col("below").alias("tree"), "subroot", "proof"
        )
        requested_df = self.entries if entries_df is None else entries_df
        proofs_df = self._descend(requested_df, self.group_tiers, subroot_proofs_df)
        return proofs_df.withColumn("root", F.lit(self.root).cast("string"))

    def changes_to(self, other: Manifest) -> DataFrame:
        """Return each ``leaf`` whose count differs in ``other``, with its ``row`` and ``change``.

        Both manifests must hash and keep the same columns. An updated row appears twice: -1 for the
        old leaf and 1 for the new. Blocks with matching roots cancel out, so only leaves in the
        remaining blocks are counted: one block for an update, or the rest of the group for an
        insert. Identical tables return no rows.
        """
        signed_manifests = [
            (self, F.lit(-1).alias("change")),
            (other, F.lit(1).alias("change")),
        ]
        net_change = F.sum("change").alias("change")
        old_df, new_df = (
            manifest.group_tiers[0].select("node", sign)
            for manifest, sign in signed_manifests
        )
        unmatched_df = (
            old_df.union(new_df).groupBy("node").agg(net_change).filter("change != 0")
        )

        def get_candidate_leaves(manifest: Manifest, sign: Column) -> DataFrame:
            blocks_df = (
                manifest.group_tiers[0]
                .join(unmatched_df, "node", "left_semi")
                .select(*_BLOCK_KEY)
            )
            leaves_df = manifest.entries.select(
                "tree", _block_no(manifest.block_height), "leaf", "row", sign
            )
            return leaves_df.join(blocks_df, _BLOCK_KEY, "left_semi")

        old_df, new_df = (
            get_candidate_leaves(manifest, sign) for manifest, sign in signed_manifests
        )
        changes_df = (
            old_df.union(new_df)
            .groupBy("leaf")
            .agg(F.first("row").alias("row"), net_change)
        )
        return changes_df.filter("change != 0")

    def _descend(
        self, leaves_df: DataFrame, tiers: list[DataFrame], root_proofs_df: DataFrame
    ) -> DataFrame:
        """Build proofs for lowest-tier leaves, appending their tree's proof from ``root_proofs_df``."""
        blocks_df, *upper_tiers = tiers
        is_root_block = F.col("width") <= 2**self.block_height
        block_proofs_df = (
            blocks_df.filter(is_root_block)
            .select(*_BLOCK_KEY)
            .join(root_proofs_df, "tree")
        )
        if upper_tiers:
            non_root_df = blocks_df.filter(~is_root_block).select(
                "tree", F.col("block_no").alias("position")
            )
            non_root_df = self._descend(
                non_root_df, upper_tiers, root_proofs_df
            ).withColumnRenamed("position", "block_no")
            block_proofs_df = block_proofs_df.unionByName(non_root_df)
        members_df = leaves_df.groupBy("tree", _block_no(self.block_height))
        members_df = members_df.agg(F.collect_list(F.struct("*")).alias("members"))
        joined_df = members_df.join(blocks_df.drop("width", "node"), _BLOCK_KEY).join(
            block_proofs_df, _BLOCK_KEY
        )
        extra_fields = [
            field
            for field in root_proofs_df.schema
            if field.name not in ("tree", "proof")
        ]
        schema = StructType(
            [
                StructField(f.name, f.dataType)
                for f in (*leaves_df.schema, *extra_fields)
            ]
        )
        schema.add("proof", DataType.fromDDL(_PROOF_TYPE))
        return map_partitions(
            joined_df,
            functools.partial(_generate_proofs, [f.name for f in extra_fields]),
            schema,
        )


def write_manifest(
    df: DataFrame,
    path: str,
    *,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    order_by: str = "doc_id",
    keep: Sequence[Column | str] = ("doc_id",),
    block_height: int = 10,
) -> Manifest:
    """Write a manifest to the new directory ``path``. Scans ``df`` once and shuffles no text.

    Groups and their rows are sorted ascending, with nulls first and strings in byte order. Ties are
    broken by leaf hash and each duplicate row gets its own leaf, so the root is independent of the
    table's physical layout and of ``block_height``. Null and the empty string hash differently, and
    text is never truncated. A single leaf is its own subroot, and a single subroot is the root.
    Columns not referenced by the arguments are ignored, regardless of their names.
    """
    if not 1 <= block_height <= 16:
        raise ValueError("block_height must be from 1 to 16")
    spark = df.sparkSession
    leaves_df = df.select(
        F.struct(*keep).alias("row"),
        leaf_hash(fields).alias("leaf"),
        # Wrap the join key in a struct to make the join null-safe.
        F.struct(column(group_by).alias("value")).alias("group"),
        column(order_by).alias("order"),
    )
    with storage.Scratch(spark) as scratch:
        leaves_df, _ = add_row_numbers(leaves_df, ["group", "order", "leaf"], scratch)
        # Use each group's first row number as its tree id.
        trees_df = leaves_df.groupBy("group").agg(
            F.min("row_no").alias("tree"), F.count("*").alias("n")
        )
        trees_df, n_trees = add_row_numbers(trees_df, ["tree"], scratch)
        indexed_df = join_totals(
            leaves_df, trees_df.drop("row_no"), "group"
        ).selectExpr("row", "leaf", "tree", "row_no - tree AS position", "n AS width")
        entries_df = storage.write_table(indexed_df, f"{path}/entries")
        n_group_tiers = _count_tiers(
            trees_df.agg(F.max("n")).first()[0] or 0, block_height
        )
        nodes_df = entries_df.withColumnRenamed("leaf", "node")
        subroots_df = _write_tiers(
            nodes_df, f"{path}/group_blocks", n_group_tiers, block_height
        )
        groups_df = trees_df.join(subroots_df, "tree").selectExpr(
            "group.value AS group",
            "tree",
            "n AS n_rows",
            "node AS subroot",
            "row_no AS position",
        )
        groups_df = storage.write_table(groups_df, f"{path}/groups")
    n_top_tiers = _count_tiers(n_trees, block_height)
    nodes_df = groups_df.selectExpr(
        "0L AS tree", "position", f"{n_trees}L AS width", "subroot AS node"
    )
    root_row = _write_tiers(
        nodes_df, f"{path}/top_blocks", n_top_tiers, block_height
    ).first()
    summary = [root_row and root_row.node, block_height, n_group_tiers, n_top_tiers]
    summary_df = spark.range(0, 1, 1, 1).select(*map(F.lit, summary))
    # Write the summary last, since it marks the manifest as complete.
    summary_df.toDF(*StructType.fromDDL(_SUMMARY_SCHEMA).names).write.json(
        f"{path}/summary"
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the manifest that :func:`write_manifest` wrote to ``path``."""
    summary = spark.read.schema(_SUMMARY_SCHEMA).json(f"{path}/summary").first()

    def read_tiers(name: str, n_tiers: int) -> list[DataFrame]:
        reader = spark.read.schema(_BLOCK_SCHEMA)
        return [reader.parquet(f"{path}/{name}/tier={tier}") for tier in range(n_tiers)]

    return Manifest(
        summary.root,
        spark.read.parquet(f"{path}/entries").drop("width"),
        spark.read.parquet(f"{path}/groups"),
        summary.block_height,
        read_tiers("group_blocks", summary.group_tiers),
        read_tiers("top_blocks", summary.top_tiers),
    )


def _count_tiers(n_leaves: int, block_height: int) -> int:
    return max(1, math.ceil((n_leaves - 1).bit_length() / block_height))


def _block_no(block_height: int) -> Column:
    return F.shiftright("position", block_height).alias("block_no")


def _write_tiers(
    nodes_df: DataFrame, path: str, n_tiers: int, block_height: int
) -> DataFrame:
    """Write the trees over ``nodes_df`` tier by tier. Return each ``tree`` and its root ``node``."""
    leaves_per_block, root_dfs = 2**block_height, []
    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "node")))["node"]
    for tier in range(n_tiers):
        grouped_df = nodes_df.groupBy("tree", _block_no(block_height), "width")
        grouped_df = grouped_df.agg(
            F.array_join(sorted_nodes, "").cast("binary").alias("leaves")
        )
        blocks_df = map_partitions(
            grouped_df, functools.partial(_build_blocks, block_height), _BLOCK_SCHEMA
        )
        blocks_df = storage.write_table(blocks_df, f"{path}/tier={tier}")
        root_dfs.append(
            blocks_df.filter(F.col("width") <= leaves_per_block).select("tree", "node")
        )
        nodes_df = blocks_df.filter(F.col("width") > leaves_per_block).selectExpr(
            "tree",
            "block_no AS position",
            f"(width - 1) div {leaves_per_block} + 1 AS width",
            "node",
        )
    return functools.reduce(DataFrame.union, root_dfs)


def _build_blocks(
    block_height: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for tree, block_no, width, leaves in zip(*batch.to_pydict().values()):
            height = min(block_height, (width - 1).bit_length())
            nodes = build_block(np.frombuffer(leaves, NODE_DTYPE), height)
            yield [
                [tree],
                [block_no],
                [width],
                [height],
                [nodes.tobytes()],
                [nodes[0].decode()],
            ]


def _generate_proofs(
    passed_on: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            members, block_proof = (
                batch["members"][row_idx].values,
                batch["proof"][row_idx].values,
            )
            height = batch["height"][row_idx].as_py()
            nodes = np.frombuffer(batch["nodes"][row_idx].as_buffer(), NODE_DTYPE)
            leaf_idx = members.field("position").to_numpy() % 2**height
            passthrough_cols = [
                pa.repeat(batch[name][row_idx], len(members)) for name in passed_on
            ]
            yield [
                *members.flatten(),
                *passthrough_cols,
                _build_block_proofs(nodes, height, leaf_idx, block_proof),
            ]


def _build_block_proofs(
    nodes: np.ndarray, height: int, leaf_idx: np.ndarray, block_proof: pa.StructArray
) -> pa.Array:
    """Build a proof for each leaf in ``leaf_idx``: its steps in the block, then ``block_proof``."""
    sibling_idx, is_left = sibling_addresses(height, leaf_idx)
    local_step_idx = np.arange(sibling_idx.size).reshape(sibling_idx.shape)
    step_idx = np.hstack(
        [
            local_step_idx,
            np.tile(sibling_idx.size + np.arange(len(block_proof)), (len(leaf_idx), 1)),
        ]
    )
    siblings, hashes_by_side = nodes[sibling_idx], {}
    for side, side_mask in (("left", is_left), ("right", ~is_left)):
        local_hashes = pa.array(np.where(side_mask, siblings, b"").ravel(), pa.binary())
        all_hashes = pa.concat_arrays(
            [local_hashes.cast(block_proof.field(side).type), block_proof.field(side)]
        )
        hashes_by_side[side] = all_hashes.take(step_idx.ravel())
    offsets = np.arange(len(leaf_idx) + 1, dtype=np.int32) * step_idx.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.record_batch(hashes_by_side).to_struct_array()
    )
