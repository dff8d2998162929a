import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from hazeline.llm import language
from hazeline.llm.language import (
    drop_rejected,
    drop_unknown_languages,
    fit_languages,
    identify_languages,
)
from hazeline.operators.frames import create_local_df


def random_text_from_alphabet(alphabet: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(80))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_drop_unknown_languages_matches_fit_then_drop_rejected(
    spark, sample, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    valid_rows = [(doc["text"], doc["lang"]) for doc in sample("documents")]
    invalid_rows = [
        (None, "en"),
        ("", None),
        ("12 3", "de"),
        (random_text_from_alphabet("жщюяфы", 0), None),
        (random_text_from_alphabet("qxjkwzvyfp", 0), None),
    ]
    rows = [
        *valid_rows,
        *invalid_rows,
        *invalid_rows,
        valid_rows[0],
        (valid_rows[1][0] * 300, None),
    ]
    docs = create_local_df(spark, rows, "text string, lang string").selectExpr(
        "*", "1 AS digest", "2 AS row", "3 AS goes"
    )
    actual = drop_unknown_languages(docs).collect()
    assert Counter(actual) == Counter(
        drop_rejected(docs, fit_languages(docs)).collect()
    )
    assert len(actual) > 0.98 * len(valid_rows) and not {
        row[:2] for row in actual
    } & set(invalid_rows)


def test_multi_script_language_gets_one_centroid_per_script(spark, documents):
    alphabets = [("two", "abcde"), ("two", "абвгд"), ("two", "abcde"), ("one", "vwxyz")]
    rows = [
        (lang, random_text_from_alphabet(alphabet, seed))
        for seed, (lang, alphabet) in enumerate(alphabets * 15)
    ]
    train_df = create_local_df(
        spark,
        [*rows, (None, "abc"), ("blank", "42"), ("blank", None)],
        "lang string, text string",
    )
    test_df = documents(
        [
            random_text_from_alphabet("abcde", 100),
            random_text_from_alphabet("абвгд", 101),
        ]
    )
    multi_centroid_model, single_centroid_model = (
        fit_languages(train_df, centroids_per_language=n) for n in (2, 1)
    )
    assert multi_centroid_model.languages == ["one", "one", "two", "two"]
    assert all(
        row.lang_pred == "two" and row.score > 0.9
        for row in identify_languages(test_df, multi_centroid_model).collect()
    )
    assert (
        min(
            row.score
            for row in identify_languages(test_df, single_centroid_model).collect()
        )
        < 0.75
    )


def test_scores_match_reference_tf_idf_cosine_similarity(spark, documents):
    def count_ngrams(text):
        padded = f" {text} "
        positions = [n for n, char in enumerate(text, 1) if char != " "]
        return Counter(
            ngram
            for n in positions
            for ngram in (padded[n], padded[n - 1 : n + 1], padded[n - 1 : n + 2])
        )

    def l2_normalize(weights):
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_frequencies[ngram]))
            for ngram in count_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    rows = [
        ("x", "abba cab"),
        ("x", "baa abc abc"),
        ("y", "cede dec"),
        ("y", "bed cede"),
    ]
    rows += [("z", text) for lang, text in rows if lang == "y"]
    doc_frequencies = Counter(ngram for _, text in rows for ngram in count_ngrams(text))
    centroids = {
        label: l2_normalize(
            sum((vectorize(text) for lang, text in rows if lang == label), Counter())
        )
        for label in "xy"
    }
    expected_langs = {"cab baba": "x", "deed": "y", "a bed cede": "y"}
    expected_scores = [
        sum(
            weight * centroids[lang][ngram] for ngram, weight in vectorize(text).items()
        )
        for text, lang in expected_langs.items()
    ]

    model = fit_languages(
        create_local_df(spark, rows, "lang string, text string"),
        centroids_per_language=1,
    )
    predictions = identify_languages(documents(list(expected_langs)), model).collect()
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores, abs=1e-4
    )
    # Languages y and z have identical training texts, so the tie resolves to the first (y).
    assert [row.lang_pred for row in predictions] == list(expected_langs.values())


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    texts = [
        "",
        random_text_from_alphabet("abcé", 1),
        "7",
        random_text_from_alphabet("xyz", 2),
    ]
    unchunked = language._count_ngrams(texts)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 37)
    assert np.array_equal(language._count_ngrams(texts), unchunked)
    assert unchunked[2].sum() == 3 * 800


def test_handles_empty_or_unlabelled_training_data(documents):
    model = fit_languages(documents([]).selectExpr("*", "'en' AS lang"))
    assert identify_languages(documents([]), model).collect() == []
    rows = identify_languages(documents(["word", "1"]), model).collect()
    assert [row[2:] for row in rows] == [("und", 0.0, False), ("und", 0.0, True)]
    unlabelled_df = documents(["word", "1"]).selectExpr("*", "string(NULL) AS lang")
    assert [row.text for row in drop_unknown_languages(unlabelled_df).collect()] == [
        "word"
    ]
