"""Reference implementation of the Merkle manifest that builds each tree level by level."""

from hashlib import sha256
from itertools import groupby

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(doc: dict) -> str:
    return digest(
        *[
            "-" if doc[name] is None else f"{len(str(doc[name]).encode())}:{doc[name]}"
            for name in FIELDS
        ]
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's witness (inclusion proof): its left and right siblings at every level."""
    positions, witnesses = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, witness in zip(positions, witnesses, strict=True):
            start = position - position % arity
            witness.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], witnesses


def build_reference_manifest(docs: list[dict], arity: int = 16) -> list[tuple]:
    """Return a (doc_id, source, leaf, subroot, root, witness) tuple for each document."""

    def sort_key(doc: dict) -> tuple:
        source, doc_id = doc["source"], doc["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(doc),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), lambda doc: doc["source"])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), arity) for group in source_groups
    ]
    root, subroot_witnesses = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (
            doc["doc_id"],
            doc["source"],
            leaf_of(doc),
            subroot,
            root,
            witness + subroot_witness,
        )
        for group, (subroot, witnesses), subroot_witness in zip(
            source_groups, subtrees, subroot_witnesses, strict=True
        )
        for doc, witness in zip(group, witnesses, strict=True)
    ]
