import random
import re

import numpy as np
import pytest
import xxhash

from hazeline.llm import simhash
from hazeline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_hamming_edges,
    simhash_components,
)
from hazeline.operators.components import find_component_roots
from hazeline.operators.frames import create_local_df
from tests.llm.prose import random_text


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    roots = {}
    for start in sorted(fingerprints):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += [
                    i
                    for i, other in fingerprints.items()
                    if ((fingerprints[node] ^ other) % 2**64).bit_count() <= 3
                ]
    return roots


@pytest.mark.parametrize("stretch", [1, 7, 10_000])
def test_fingerprint_matches_reference(monkeypatch, stretch):
    monkeypatch.setattr(simhash, "PART_BYTES", stretch)
    for text in [
        "",
        " \n",
        "One",
        "one  TWO",
        "a b c",
        "É\xa0é\x1cx\vy\fz w ",
        "a b a b a b",
        random_text(300, 0),
    ]:
        assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("max_bucket", [40, 1024])
def test_components_match_reference_with_skewed_buckets_and_long_chains(
    spark, max_bucket
):
    def flip_random_bits(value, n_bits):
        for bit in rng.sample(range(64), n_bits):
            value ^= 1 << bit
        return value

    rng = random.Random(5)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_random_bits(chain[-1], 4 if step == 30 else 3))
    fingerprints = {
        value - 2**63
        for value in chain
        + [flip_random_bits(centre, rng.randint(1, 6)) for _ in range(400)]
    }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    roots = dict(
        find_component_roots(
            build_hamming_edges(fingerprints_df, 3, max_bucket)
        ).collect()
    )
    identity_map = {value: value for value in fingerprints}
    assert identity_map | roots == reference_connected_components(identity_map)


def test_handles_edge_case_rows_without_broadcast_joins(documents, no_broadcasts):
    long_text = random_text(90_000, 1)
    duplicate_text = random_text(30, 2)
    unique_text = random_text(30, 3)
    texts = [
        None,
        "",
        " ",
        long_text + " end",
        long_text.upper(),
        duplicate_text,
        duplicate_text,
        duplicate_text,
        unique_text,
    ]
    docs = documents(texts, [3, 2, 4, 6, 5, 7, 7, None, None])
    docs = docs.selectExpr(
        "*", "1 AS key", "2 AS row", "3 AS fingerprint", "4 AS root", "map(5, 6) AS id"
    )
    actual = [
        (row.doc_id, row.component_id) for row in simhash_components(docs).collect()
    ]
    expected = [
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
        (6, 5),
        (7, 7),
        (7, 7),
        (None, 7),
        (None, None),
    ]
    assert sorted(actual, key=str) == expected
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == [
        docs.collect()[n] for n in (1, 4, 5, 8)
    ]


def test_empty_input_returns_no_rows(documents):
    assert (
        simhash_components(documents([])).collect()
        == drop_near_duplicates(documents([])).collect()
        == []
    )
