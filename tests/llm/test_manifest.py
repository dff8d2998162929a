import random

import pytest
from pyspark.sql import functions as F
from hazeline.llm.manifest import build_manifest, compute_merkle_root
from hazeline.llm.witnesses import Frontier
from hazeline.operators.frames import create_local_df
from tests.llm.merkle_trees import (
    FIELDS,
    digest,
    build_reference_manifest,
    build_merkle_tree,
)


def make_doc(doc_id, source="web", text="text", lang="en") -> dict:
    return dict(
        zip(
            FIELDS,
            (doc_id, source, lang, None if text is None else len(text), text),
            strict=True,
        )
    )


def table(spark, docs):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return create_local_df(spark, [doc.values() for doc in docs], schema)


def assert_manifest(manifest, docs, arity=16):
    actual = [(*row[:5], list(map(tuple, row.witness))) for row in manifest.collect()]
    assert sorted(actual, key=repr) == sorted(
        build_reference_manifest(docs, arity), key=repr
    )


@pytest.mark.parametrize(
    ("n_nodes", "height"),
    [(1, 0), (2, 1), (3, 1), (4, 2), (9, 2), (10, 3), (26, 3), (27, 3)],
)
def test_incremental_merkle_tree_matches_level_by_level_build(n_nodes, height):
    nodes = [digest(str(n)) for n in range(n_nodes)]
    frontier = Frontier(3, height)
    witnesses = list(map(frontier.append, nodes))
    root = frontier.close()
    siblings = [
        [(frontier.lefts[step], frontier.rights[step]) for step in witness]
        for witness in witnesses
    ]
    assert (root, siblings) == build_merkle_tree(nodes, 3)


def test_witness_updates_as_right_siblings_complete():
    frontier, snapshots = Frontier(2, 2), []
    first_witness = frontier.append("a")
    for node in "bcd":
        snapshots.append([frontier.rights[step] for step in first_witness])
        frontier.append(node)
    assert snapshots == [[""], ["b", ""], ["b", ""]]
    assert [frontier.rights[step] for step in first_witness] == ["b", digest("c", "d")]


@pytest.mark.parametrize(("arity", "block_levels"), [(16, 2), (16, 1), (3, 2)])
def test_manifest_matches_reference_across_tree_sizes_and_partitions(
    spark, configure, arity, block_levels
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    source_sizes = {None: 2, "": 1, "Z": 16, "a": 17, "～": 256, "😀": 257} | {
        f"small {n}": 1 + n % 3 for n in range(14)
    }
    docs = [
        make_doc(7 * n - 50, source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    random.Random(0).shuffle(docs)
    manifest = build_manifest(
        table(spark, docs), FIELDS, arity=arity, block_levels=block_levels
    )
    assert_manifest(
        manifest.filter(compute_merkle_root("leaf") == F.col("root")), docs, arity
    )


def test_handles_nulls_duplicates_long_text_and_conflicting_columns(
    spark, no_broadcasts
):
    docs = [
        make_doc(None, None, None, None),
        make_doc(None),
        make_doc(1, text=""),
        make_doc(1, text="-"),
        make_doc(2, text="é😀" * 500_000),
    ]
    docs += [make_doc(3)] * 40
    conflicting_df = table(spark, docs).selectExpr(
        "*", *[f"1 AS {name}" for name in ("leaf", "root", "tree", "key", "row")]
    )
    assert_manifest(build_manifest(conflicting_df, FIELDS, keep=["root"]), docs)
