import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hazeline.llm.repeats import deduplicate_substrings
from hazeline.llm.suffix_buckets import bucket_pointers
from tests.llm.prose import random_text


def reference_remove_repeats(
    texts, length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes, using a brute-force count of sliding windows."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                duplicate_mask[n : n + length] = b"x" * length
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def collect_removal_results(docs, *args, **options):
    rows = deduplicate_substrings(docs, *args, **options).collect()
    return [
        (list(map(tuple, row.spans)), row.kept)
        for row in sorted(rows, key=lambda row: row.doc_id)
    ]


@pytest.mark.parametrize("depth", [1, 5, 8, 9, 21, 64])
def test_bucket_pointers_order_suffixes_lexicographically(depth):
    rng = random.Random(depth)
    chunks = [
        bytes(rng.choices(b"\0\xff", [9, 1], k=rng.randint(1, 150))) for _ in range(20)
    ]
    data = b"".join(chunks)
    suffix_lengths = np.concatenate([np.arange(len(chunk), 0, -1) for chunk in chunks])
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), suffix_lengths, depth)
    buckets = sorted(
        {
            (data[n : n + depth], pointers[n])
            for n in np.flatnonzero(suffix_lengths >= depth)
        }
    )
    assert len({prefix for prefix, _ in buckets}) == len(buckets)
    assert (np.diff([pointer for _, pointer in buckets]) > 0).all()


def test_removes_duplicate_substrings(documents):
    texts = ["xxabcdyy", "abcd", "abc", "d", "aaaaa", "1234é", "234è!", None, ""]
    assert collect_removal_results(documents(texts), 4) == [
        ([(2, 6)], b"xxyy"),
        ([(0, 4)], b""),
        ([], b"abc"),
        ([], b"d"),
        ([(0, 5)], b""),
        ([(1, 5)], b"1\xa9"),
        ([(0, 4)], b"\xa8!"),
        ([], b""),
        ([], b""),
    ]


@pytest.mark.parametrize(
    ("length", "max_bucket"), [(1, 4096), (12, 4096), (50, 3), (200, 1), (200, 4096)]
)
def test_matches_reference_on_texts_with_shared_fragments(
    documents, length, max_bucket
):
    rng = random.Random(length)
    source_text = random_text(400, 0) + "a" * 500 + "éab" * 200

    def make_fragment():
        start = rng.randrange(len(source_text))
        substring = source_text[
            start : start + rng.choice([length - 1, length, length + 1, 3 * length])
        ]
        return (
            substring
            if rng.random() < 0.6
            else random_text(rng.randrange(60), rng.getrandbits(30))
        )

    long_text = random_text(60_000, 1)
    texts = [
        "".join(make_fragment() for _ in range(rng.randrange(6))) for _ in range(60)
    ]
    texts += [long_text + long_text[32_700:33_000], "Q" * length, "Z" * (length + 1)]
    assert collect_removal_results(
        documents(texts), length, max_bucket=max_bucket
    ) == reference_remove_repeats(texts, length)


def test_handles_frequent_passage_and_duplicate_rows_and_ids(documents, no_broadcasts):
    frequent_passage = random_text(25, 2)
    duplicate_text = random_text(80, 3)
    texts = [
        f"{random_text(20, n // 2 + 9)} {frequent_passage} {random_text(30, n + 99)}"
        for n in range(40)
    ] + [duplicate_text] * 20
    ids = [None, 1] * 30
    docs = documents(texts, ids).selectExpr(
        "*", "1 AS anchor", "2 AS spans", "3 AS id", "4 AS text_hash"
    )
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), row.kept)
        for row in deduplicate_substrings(docs, max_bucket=8).collect()
    ]
    expected = [
        (doc_id, *result)
        for doc_id, result in zip(
            ids, reference_remove_repeats(texts, 200), strict=True
        )
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(documents):
    assert collect_removal_results(documents([])) == []
