"""In-memory reference implementation of the Merkle manifest."""

from hashlib import sha256

from tests.brute_force.tables import group_by


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(values) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's inclusion proof, as one (left, right) sibling pair per level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            index = leaf_index >> level
            proof.append(
                (nodes[index - 1], "")
                if index % 2
                else ("", "".join(nodes[index + 1 : index + 2]))
            )
        nodes, level = [
            digest(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def compute_root_from_proof(node: str, proof) -> str:
    for left, right in proof:
        node = digest(left, node, right)
    return node


def manifest(rows):
    """Yield each (doc_id, source, lang, n_chars, text) row with its leaf hash, subroot, root and inclusion proof."""
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row)))
    groups = group_by(
        sorted_rows, lambda row: (row[2] is not None, (row[2] or "").encode())
    )
    trees = [
        (groups[key], *build_merkle_tree([leaf(row) for row in groups[key]]))
        for key in sorted(groups)
    ]
    root, subroot_proofs = build_merkle_tree([subroot for _, subroot, _ in trees])
    for (group_rows, subroot, proofs), subroot_proof in zip(trees, subroot_proofs):
        yield from (
            (row, leaf(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(group_rows, proofs)
        )
