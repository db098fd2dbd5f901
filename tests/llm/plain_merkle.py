"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

import hashlib
import itertools

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def reference_merkle_tree(nodes):
    """Return the Merkle root of ``nodes`` and each node's proof as (left, right) sibling hashes."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            idx = leaf_idx >> level
            proof.append(
                (nodes[idx - 1], "")
                if idx % 2
                else ("", "".join(nodes[idx + 1 : idx + 2]))
            )
        nodes, level = [
            digest(*nodes[idx : idx + 2]) for idx in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_manifest(rows):
    """Return (row, leaf hash, subroot, root, proof) for each ``DOCUMENT_SCHEMA`` row."""

    def sort_key(row):
        lang, doc_id = row[2], row[0]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            plain_leaf(row),
        )

    groups = [
        list(group)
        for _, group in itertools.groupby(sorted(rows, key=sort_key), lambda r: r[2])
    ]
    subtrees = [reference_merkle_tree(list(map(plain_leaf, group))) for group in groups]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
