"""Incrementally build a Merkle tree and the witness (inclusion proof) of each appended node."""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# A witness stores proof steps by index, since all nodes in a subtree share the steps above it.
Witness = list[int]


class _Subtree(NamedTuple):
    """A finalized subtree with an open parent: its digest, its proof step to that parent and its nodes' witnesses."""

    digest: str
    step: int
    witnesses: list[Witness]


class Frontier:
    """The open subtrees on the right edge of a Merkle tree of the given ``height``; finalized ones are discarded.

    ``lefts[n]`` and ``rights[n]`` hold the sibling digests for proof step ``n``. Left siblings are known when a
    subtree is attached; right siblings are appended as they are finalized.
    """

    def __init__(self, arity: int, height: int):
        self.arity = arity
        self.open: list[list[_Subtree]] = [[] for _ in range(height + 1)]
        self.lefts: list[str] = []
        self.rights: list[str] = []

    def append(self, digest: str) -> Witness:
        """Append a node and return its partial witness, which is updated in place until the tree is closed."""
        witness = []
        self._attach(0, digest, [witness])
        return witness

    def close(self) -> str:
        """Finalize all open subtrees, even partially filled ones, and return the root digest."""
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self._finish(level)
        (root,) = self.open[-1]
        return root.digest

    def _attach(self, level: int, digest: str, witnesses: list[Witness]) -> None:
        siblings, step = self.open[level], len(self.lefts)
        if level < len(self.open) - 1:
            self.lefts.append("".join(sibling.digest for sibling in siblings))
            self.rights.append("")
            for sibling in siblings:
                self.rights[sibling.step] += digest
            for witness in witnesses:
                witness.append(step)
        siblings.append(_Subtree(digest, step, witnesses))
        if len(siblings) == self.arity:
            self._finish(level)

    def _finish(self, level: int) -> None:
        children, self.open[level] = self.open[level], []
        digest = sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        self._attach(
            level + 1,
            digest,
            [witness for child in children for witness in child.witnesses],
        )
