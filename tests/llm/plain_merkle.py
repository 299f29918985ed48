"""Pure Python reference implementation of the Merkle manifest."""

import hashlib
import itertools

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row.get(name) for name in FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def fold(node: str, proof: list[tuple]) -> str:
    for left, right in proof:
        node = digest(left, node, right)
    return node


def build_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list]]:
    """Return the root hash and the inclusion proof for each leaf."""
    proofs, width = [[] for _ in nodes], 1
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent, offset = divmod(leaf_index // width, fan_out)
            proof.append(
                (
                    "".join(chunks[parent][:offset]),
                    "".join(chunks[parent][offset + 1 :]),
                )
            )
        nodes, width = [digest(*chunk) for chunk in chunks], width * fan_out
    return nodes[0], proofs


def build_proofs(records: list[dict], fan_out: int = 2) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each record."""

    def group_key(row: dict) -> tuple:
        return row.get("lang") is not None, (row.get("lang") or "").encode()

    def sort_key(row: dict) -> tuple:
        return group_key(row), row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)

    groups = [
        list(g) for _, g in itertools.groupby(sorted(records, key=sort_key), group_key)
    ]
    subtrees = [build_tree([leaf(row) for row in group], fan_out) for group in groups]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row["doc_id"], leaf(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]
