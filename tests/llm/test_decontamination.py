import random
import re
from collections import Counter

import numpy as np
import pytest

from hazeline.llm import decontamination
from hazeline.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    ShingleBatch,
    drop_contaminated,
    mark_leaks,
)
from hazeline.operators.frames import create_local_df
from tests.llm.prose import random_text, random_words

BENCHMARK_ITEMS = [
    random_text(n_words, n_words) for n_words in (5, 14, 30, 31, 60, 90, 120)
]


def weighted_shingles(words: list[str], width: int) -> Counter:
    weights = Counter()
    for n in range(len(words) - width + 1):
        weights[tuple(words[n : n + width])] += sum(
            min(len(word), 12) for word in words[n : n + width]
        )
    return weights


def best_similarity(text: str, item: str, width: int) -> float:
    words = text.split()
    size = len(item.split())
    item_shingles = weighted_shingles(item.split(), width)
    windows = (
        weighted_shingles(words[n : n + size], width)
        for n in range(max(1, len(words) - size + 1))
    )
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


def texts_with_edited_items() -> list[str]:
    rng, texts = random.Random(0), []
    for seed in range(1000, 1080):
        words = rng.choice(BENCHMARK_ITEMS).split()[rng.choice([0, 0, 1, 4]) :]
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = random_words(
                rng.randrange(2), seed
            )
        prefix, suffix = (
            random_words(rng.choice([0, 3, 25]), seed * n) for n in (2, 3)
        )
        texts.append(" ".join(prefix + words + suffix))
    return texts


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(5, 0.8, 20)], ids=["default", "strict"]
)
@pytest.mark.parametrize("at_once", [17, 8192])
def test_search_matches_brute_force(monkeypatch, at_once, matching):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", at_once)
    texts = texts_with_edited_items()
    similarities = [
        [
            best_similarity(text, item, matching.shingle_words)
            for item in BENCHMARK_ITEMS
        ]
        for text in texts
    ]
    expected = [
        {n: score for n, score in enumerate(row) if score >= matching.min_similarity}
        for row in similarities
    ]
    assert (
        list(
            map(
                dict,
                ItemIndex(
                    range(len(BENCHMARK_ITEMS)), BENCHMARK_ITEMS, matching
                ).search(texts),
            )
        )
        == expected
    )
    assert (
        sum(0 < sum(matches.values()) < 1 for matches in expected) > 10
        and {} in expected
    )


@pytest.mark.parametrize("radius", [0, 3, 8])
def test_verifies_exactly_the_windows_within_hamming_radius(radius):
    def simhash(words):
        return ShingleBatch.of([" ".join(words)], 5).votes(slice(None)).sum(axis=0) > 0

    item = BENCHMARK_ITEMS[-1].split()
    texts = texts_with_edited_items()
    for text, matches in zip(
        texts,
        ItemIndex([0], BENCHMARK_ITEMS[-1:], MatchConfig(5, 0.8, radius)).search(texts),
        strict=True,
    ):
        words = text.split()
        windows = [
            words[n : n + len(item)] for n in range(max(1, len(words) - len(item) + 1))
        ]
        candidates = [
            " ".join(window)
            for window in windows
            if np.sum(simhash(window) != simhash(item)) <= radius
        ]
        best_score = max(
            (best_similarity(window, BENCHMARK_ITEMS[-1], 5) for window in candidates),
            default=0,
        )
        assert matches == [(0, best_score)] * (best_score >= 0.8)


@pytest.mark.parametrize("max_index_bytes", [900, 1 << 20])
def test_handles_edge_case_rows_in_single_or_multiple_passes(
    spark, documents, max_index_bytes
):
    extra_items = [
        (7, None),
        (8, ""),
        (9, "Name the largest planet"),
        (2, BENCHMARK_ITEMS[2]),
        (12, "Define entropy."),
    ]
    extra_items += [(10, "Die große Straße ist naß"), (11, "這是一道考試題目")]
    benchmark = make_benchmark_df(spark, [*enumerate(BENCHMARK_ITEMS), *extra_items])
    expected = [
        (None, []),
        ("", []),
        ("name the entropy, define the largest planet", []),
        (BENCHMARK_ITEMS[4][:170], []),
        (BENCHMARK_ITEMS[4][170:], []),
        ("Name the largest planet", [9]),
        ("First define entropy, then name the largest planet.", [9, 12]),
        ("Ja! DIE GROSSE STRASSE,\nIST NASS.", [10]),
        ("前面這是一道考試題目後面", [11]),
        (f"{BENCHMARK_ITEMS[3]} and {BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[2]}", [2, 3]),
        (f"{random_text(80_000, 1)} {BENCHMARK_ITEMS[1]}", [1]),
    ]
    docs = documents([text for text, _ in expected], [None] * len(expected)).selectExpr(
        "*", "'mine' AS leaks"
    )
    marked_rows = mark_leaks(docs, benchmark, max_index_bytes=max_index_bytes).collect()
    assert {
        row.text: [leak.item_id for leak in row.leaks] for row in marked_rows
    } == dict(expected)
    assert (
        drop_contaminated(docs.union(docs), benchmark).collect()
        == docs.collect()[:5] * 2
    )


def test_empty_tables(spark, documents):
    assert (
        mark_leaks(
            documents([]), make_benchmark_df(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    for rows in ([], [(0, None)]):
        assert drop_contaminated(
            documents(BENCHMARK_ITEMS), make_benchmark_df(spark, rows)
        ).count() == len(BENCHMARK_ITEMS)


def test_sample_items_are_found_with_one_word_changed(sample):
    items = [item["text"] for item in sample("benchmark")]
    edited = [
        [*words[: len(words) // 2], "changed", *words[len(words) // 2 + 1 :]]
        for words in map(str.split, items)
    ]
    texts = [
        " ".join([*random_words(30, n), *words, *random_words(30, -n)])
        for n, words in enumerate(edited)
    ]
    matches = ItemIndex(range(len(items)), items, MatchConfig()).search(texts)
    assert np.mean([n in dict(leaks) for n, leaks in enumerate(matches)]) >= 0.9
