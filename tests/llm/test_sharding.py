import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from hazeline.llm.sharding import jump_hash, read_shards, plan_shard_moves, write_shards

KEYS = np.random.default_rng(0).integers(0, 2**64, 48_000, np.uint64)


def reference_jump_hash(key: int, n_shards: int) -> int:
    next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )


@pytest.mark.parametrize("n_shards", [1, 2, 24, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    assert jump_hash(KEYS[:300], n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in KEYS[:300].tolist()
    ]


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert np.bincount(before) == pytest.approx([2000] * 24, rel=0.1)
    assert set(after[before != after]) == {24}
    assert (before != after).mean() == pytest.approx(1 / 25, rel=0.1)


def test_resharding_moves_are_minimal_and_reversible(documents):
    docs = documents([None] * 3000)
    scale_out_moves, scale_in_moves = (
        plan_shard_moves(docs, *shard_counts).drop("text").collect()
        for shard_counts in ((8, 12), (12, 8))
    )
    assert len(scale_out_moves) == pytest.approx(1000, rel=0.1)
    assert {row.shard for row in scale_out_moves} == set(range(8)) and {
        row.new_shard for row in scale_out_moves
    } == {8, 9, 10, 11}
    assert sorted(scale_out_moves) == sorted(
        (doc_id, new_shard, shard) for doc_id, shard, new_shard in scale_in_moves
    )
    assert (
        plan_shard_moves(docs, 8, 8).collect()
        == plan_shard_moves(documents([]), 8, 12).collect()
        == []
    )


def test_slots_follow_key_order_across_files_and_hot_key_is_split(
    spark, documents, out_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxRecordsPerFile", "20")
    ids = [None if n % 3 == 0 else n for n in range(600)]
    docs = documents([None if i is None else "x" * i for i in ids], ids)
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("shard", "slot", "row", "file", "first", "_metadata", "a.b")
    }
    write_shards(
        docs.withColumns(
            conflicting_columns | {"tags": F.create_map(F.lit(1), F.lit(2))}
        ),
        out_dir,
        3,
    )
    rows = read_shards(spark, out_dir).orderBy("shard", "slot").collect()

    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert {(row.row, row.file, row["_metadata"], row["a.b"]) for row in rows} == {
        ("mine",) * 4
    }
    assert_contiguous_slots(rows)
    assert rows == sorted(rows, key=lambda row: (row.shard, row.doc_id or 0))
    assert len({row.shard for row in rows if row.doc_id is None}) == 1
    write_task_id = F.regexp_extract(F.input_file_name(), r"part-\d+", 0)
    assert (
        spark.read.parquet(out_dir)
        .filter("doc_id IS NULL")
        .select(write_task_id)
        .distinct()
        .count()
        > 1
    )


def test_empty_input_round_trips_and_existing_output_is_rejected(
    spark, documents, out_dir
):
    with pytest.raises(FileNotFoundError):
        read_shards(spark, out_dir)
    write_shards(documents([]), out_dir, 24)
    assert read_shards(spark, out_dir).columns == ["doc_id", "text", "shard", "slot"]
    assert read_shards(spark, out_dir).collect() == []
    with pytest.raises(AnalysisException):
        write_shards(documents(["a"]), out_dir, 24)
