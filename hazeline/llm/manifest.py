"""Build a Merkle manifest of a table: a single root hash, plus a witness (inclusion proof) for each row.

Each group of rows, such as a source, has its own tree, and the group roots form the top-level tree. Spark splits every
tree into aligned blocks of bounded size. A task appends a block's nodes to a :class:`Frontier`, and the block roots are
combined recursively in the same way. A top-down pass then appends each block's witness to the witnesses of its nodes.

Text is hashed map-side, so only digests are shuffled. Row witnesses are built in the final stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.llm.witnesses import Frontier, Witness
from hazeline.storage import stored
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

WITNESS_SCHEMA = "array<struct<left: string, right: string>>"
# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def leaf_digest(*fields: Column | str) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*[F.coalesce(value, F.lit("-")) for value in prefixed]), 256)


def compute_merkle_root(
    leaf: Column | str, witness: Column | str = "witness"
) -> Column:
    """Compute the root from a leaf and its witness. It matches the manifest root only if the row is unchanged."""
    return F.aggregate(
        witness,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def witness_digest(witness: Column | str = "witness") -> Column:
    """Return the SHA-256 of all sibling digests in a witness, concatenated level by level, left to right."""
    return F.sha2(
        F.array_join(
            F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    *,
    keep: Sequence[Column | str] = (),
    arity: int = 16,
    block_levels: int = 2,
    group_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each input row's id, group and ``keep`` columns with its ``leaf``, ``subroot``, ``root`` and ``witness``.

    A leaf is the :func:`leaf_digest` of the row's untruncated ``fields``. Each group's leaves are sorted by id. The
    hex digests of every ``arity`` consecutive nodes (possibly fewer at the end) are then hashed together, level by
    level, until only the group's subroot remains. The subroots, sorted by group, are reduced to the root in the same
    way. A witness holds the ``left`` and ``right`` siblings at each level; see :func:`compute_merkle_root`.

    Null ids and groups sort first. Ties on id are broken by leaf, and duplicate rows each get their own leaf. An
    empty table produces no rows and no root. Other input columns are ignored, regardless of their names. A task holds
    ``arity ** block_levels`` nodes at a time; the block size does not affect the result.
    """
    if arity < 2 or block_levels < 1:
        raise ValueError("arity must be at least 2 and block_levels at least 1")
    builder = _SubtreeBuilder(arity, block_levels)

    def init_root_witness(root_df: DataFrame) -> DataFrame:
        return root_df.select(
            "row",
            F.array().cast(WITNESS_SCHEMA).alias("witness"),
            F.array("digest").alias("roots"),
        )

    def attach_subroot_witnesses(subroots: DataFrame) -> DataFrame:
        top_leaves = subroots.select(
            F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", "row"
        )
        witness_df = _attach_witnesses(
            *_assign_leaf_positions(top_leaves), builder, init_root_witness
        )
        return witness_df.withColumn("roots", F.array_prepend("roots", F.col("digest")))

    leaves = df.select(
        F.col(group_col).alias("tree"),
        F.col(id_col).alias("key"),
        leaf_digest(*fields).alias("digest"),
        F.struct(id_col, group_col, *keep).alias("row"),
    )
    witness_df = _attach_witnesses(
        *_assign_leaf_positions(leaves), builder, attach_subroot_witnesses
    )
    manifest_exprs = {
        "leaf": "digest",
        "subroot": "roots[0]",
        "root": "roots[1]",
        "witness": "witness",
    }
    passthrough_cols = [
        name
        for name in leaves.schema["row"].dataType.names
        if name.lower() not in manifest_exprs
    ]
    return witness_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        *[F.expr(sql).alias(name) for name, sql in manifest_exprs.items()],
    )


class _SubtreeBuilder(NamedTuple):
    """Computes the root and witnesses of one block, a subtree of ``levels`` levels, within a task."""

    arity: int
    levels: int

    def root(self, block: pa.Table) -> pa.Table:
        frontier, _ = self._appended(block.sort_by("place"))
        return (
            block[:1]
            .drop_columns("digest")
            .append_column("digest", [[frontier.close()]])
        )

    def witnesses(self, block: pa.Table, root: pa.Table) -> pa.Table:
        """Build each node's witness from its steps within the block, followed by those of the block's ``root``."""
        block = block.sort_by("place")
        root_witness = root["witness"][0].as_py()
        frontier, witnesses = self._appended(block)
        frontier.close()
        sides = {"left": frontier.lefts, "right": frontier.rights}
        siblings = [
            pa.array(local + [step[side] for step in root_witness], pa.string())
            for side, local in sides.items()
        ]
        steps = pa.StructArray.from_arrays(siblings, list(sides))
        shared_indices = list(range(len(frontier.lefts), len(steps)))
        indices = np.array(
            [witness + shared_indices for witness in witnesses], np.int64
        )
        witness = pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * indices.shape[1], steps.take(indices.ravel())
        )
        roots = root["roots"].take(np.zeros(len(block), np.int64))
        return pa.table(
            {
                "row": block["row"],
                "digest": block["digest"],
                "witness": witness,
                "roots": roots,
            }
        )

    def _appended(self, block: pa.Table) -> tuple[Frontier, list[Witness]]:
        """Append the block's digests to a new frontier and return it with their witnesses.

        A tree smaller than a block uses only the levels it needs; the last block of a larger tree has full height.
        """
        tree_size = block["size"][0].as_py()
        frontier = Frontier(
            self.arity,
            sum(self.arity**level < tree_size for level in range(self.levels)),
        )
        return frontier, list(map(frontier.append, block["digest"].to_pylist()))


def _attach_witnesses(
    nodes: DataFrame,
    max_tree_size: int,
    builder: _SubtreeBuilder,
    root_witness_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``row``, ``digest``, ``witness`` and ancestor ``roots`` of each node, across multiple trees.

    ``max_tree_size`` is the largest tree ``size``. ``root_witness_fn`` supplies the witness and roots for each
    tree's root.
    """
    block_size = builder.arity**builder.levels
    block_key = F.struct("tree", F.expr(f"place div {block_size}").alias("place"))
    blocks = nodes.select(block_key.alias("block"), "place", "size", "digest", "row")
    digests = blocks.drop("row")
    roots = stored(
        digests.groupBy("block").applyInArrow(
            lambda block: builder.root(block), digests.schema
        )
    )
    roots = roots.selectExpr(
        "block.*", f"(size - 1) div {block_size} + 1 AS size", "digest", "block AS row"
    )
    root_witnesses = (
        _attach_witnesses(
            roots, (max_tree_size - 1) // block_size + 1, builder, root_witness_fn
        )
        if max_tree_size > block_size
        else root_witness_fn(roots)
    )

    root_witnesses = root_witnesses.select(
        F.col("row").alias("block"), "witness", "roots"
    )
    witness_fields = StructType.fromDDL(
        f"witness {WITNESS_SCHEMA}, roots array<string>"
    )
    schema = StructType([*blocks.select("row", "digest").schema, *witness_fields])
    cogrouped = blocks.groupBy("block").cogroup(root_witnesses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, root: builder.witnesses(block, root), schema
    )


def _assign_leaf_positions(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with their position (``place``) in ``key`` order and tree ``size``, plus the largest size.

    A single range sort spreads a tree of any size, including duplicate rows, across partitions. Each partition then
    needs only an offset: the number of that tree's leaves in the preceding partitions.
    """
    sort_cols = ["tree", "key", "digest", "serial"]
    numbered = stored(leaves.withColumn("serial", F.monotonically_increasing_id()))
    sorted_leaves = numbered.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    ranked = stored(
        sorted_leaves.select(
            "tree", "digest", "row", F.monotonically_increasing_id().alias("serial")
        )
    )
    ranked = ranked.withColumn(
        "stretch",
        F.struct("tree", F.shiftright("serial", _ROW_BITS).alias("partition")),
    )

    tree_window = Window.partitionBy("stretch.tree")
    counts = ranked.groupBy("stretch").agg(
        F.max("serial").alias("last"), F.count("*").alias("leaves")
    )
    offset = F.sum("leaves").over(tree_window.orderBy("last")) - 1 - F.col("last")
    offsets = stored(
        counts.select(
            "stretch",
            offset.alias("shift"),
            F.sum("leaves").over(tree_window).alias("size"),
        )
    )
    positioned = ranked.join(offsets, "stretch").selectExpr(
        "tree", "serial + shift AS place", "size", "digest", "row"
    )
    return positioned, offsets.agg(F.max("size")).first()[0] or 0
