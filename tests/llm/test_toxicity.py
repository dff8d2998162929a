"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import random
import re
import zlib

import pytest

from hazeline.llm.folding import TextNormalizer
from hazeline.llm.model_files import load_model, save_model
from hazeline.llm.toxicity import (
    PRIOR_WORDS,
    Lexicon,
    Matcher,
    fit_lexicon,
    score_toxicity,
)
from hazeline.operators.frames import create_local_df
from tests.llm.prose import random_text, random_words


def make_labelled_df(spark, toxic_texts, clean_texts):
    return create_local_df(
        spark,
        [(text, 1) for text in toxic_texts] + [(text, 0) for text in clean_texts],
        "text string, toxic int",
    )


def make_text_with_phrase(phrase: str, seed: int) -> str:
    return f"{random_text(15, seed)} {phrase} {random_text(15, seed + 10_000)}"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("ІDІОТ, ιdιοτ; ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot idiot idiot"),
        ("1d10t id!ot $tup1d dumb@$$", "idiot idiot stupid dumbass"),
        ("ídïo\u0301t id\u200bi\u00adot", "idiot idiot"),
        ("@moron idiot!!1 (jerk)", "moron idiot jerk"),
        ("455 costs $5!", "455 costs 5"),
        ("你是笨蛋ok", "你 是 笨 蛋 ok"),
        (" \n…😀\x00", ""),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    assert TextNormalizer().fold(text) == folded == TextNormalizer().fold(folded)


def test_matcher_agrees_with_per_entry_regex_search():
    lexicon = Lexicon(
        {"ab": 1.0, "ab*": 0.25, "c d": 0.5, "d": 0.125, "d e": 2.0}, ["e ab", "c d c"]
    )
    matcher, rng = Matcher(lexicon), random.Random(0)
    for _ in range(500):
        words = rng.choices(["ab", "abc", "cab", "c", "d", "e"], k=rng.randint(1, 12))
        spans = [
            (entry, match.start(1), match.end(1) - entry.endswith("*") / 2)
            for entry in (*lexicon.weights, *lexicon.exceptions)
            for match in re.finditer(
                rf"\b(?=({entry[:-1] if '*' in entry else entry + r'\b'}))",
                " ".join(words),
            )
        ]
        maximal_spans = [
            span
            for span in spans
            if not any(
                start <= span[1] and span[2] <= end
                for other_entry, start, end in spans
                if other_entry != span[0]
            )
        ]
        terms = [entry for entry, _, _ in maximal_spans if entry in lexicon.weights]
        density = sum(map(lexicon.weights.get, terms)) / (len(words) + PRIOR_WORDS)
        assert matcher.measure(" ".join(words)) == (density, sorted(set(terms)))


def test_scores_edge_case_rows(documents):
    expected = [
        (None, [], False),
        ("", [], False),
        ("an oxymoron, and a knee-jerk reaction to idiot-proof tools", [], False),
        ("that was stupid", ["stupid"], False),
        ("you 1d10t, you 1oser", ["idiot*", "loser"], True),
        ("you 1d10t, you 1oser", ["idiot*", "loser"], True),
        ("lucky loser? SHUT\nUP, loser", ["loser", "shut up"], True),
        ("word " * 400_000 + "x" * 500_000 + " moron", ["moron"], False),
    ]
    docs = documents([text for text, _, _ in expected], [None] * len(expected))
    rows = score_toxicity(
        docs.selectExpr("*", "'mine' AS score", "1 AS terms", "2 AS density")
    ).collect()
    assert [(row.text, row.terms, row.score >= 0.5) for row in rows] == expected
    assert all(
        (row.score > 0) == bool(row.terms) and row.score < 1 and row.density == 2
        for row in rows
    )


def test_fit_lexicon_learns_terms_stems_and_exceptions(spark, tmp_path):
    toxic_texts = [make_text_with_phrase("grobnik", n) for n in range(40)]
    toxic_texts += [
        make_text_with_phrase(f"zarflig{suffix}", 100 + n)
        for n, suffix in enumerate(random_words(20, 1))
    ]
    clean_texts = [make_text_with_phrase("grobnik castle", 200 + n) for n in range(25)]
    clean_texts += [
        make_text_with_phrase("the dumb waiter" if n % 2 else "", 300 + n)
        for n in range(400)
    ]
    clean_texts += [make_text_with_phrase("jerk", 900 + n) for n in range(60)]
    lexicon = fit_lexicon(make_labelled_df(spark, toxic_texts, clean_texts))
    assert (
        lexicon.weights["grobnik"] == 1
        and "zarflig*" in lexicon.weights
        and "grobnik castle" in lexicon.exceptions
    )
    assert (
        "jerk" not in lexicon.weights
        and lexicon.weights["moron"] == Lexicon().weights["moron"]
    )

    save_model(spark, lexicon, str(tmp_path / "lexicon.json"))
    test_df = make_labelled_df(
        spark,
        ["GR0BN1K", make_text_with_phrase("zarfligs", 5000)],
        ["Grobnik Castle", random_text(30, 5001)],
    )
    rows = score_toxicity(
        test_df, load_model(spark, Lexicon, str(tmp_path / "lexicon.json"))
    ).collect()
    assert [int(row.score >= 0.5) for row in rows] == [row.toxic for row in rows]


def test_duplicate_texts_do_not_add_spurious_terms(spark):
    toxic_texts = [make_text_with_phrase("grobnik", 0)] * 100 + [
        make_text_with_phrase("grobnik", n) for n in range(1, 20)
    ]
    lexicon = fit_lexicon(
        make_labelled_df(
            spark, toxic_texts, [random_text(30, 100 + n) for n in range(900)]
        ),
        Lexicon({}, []),
    )
    assert list(lexicon.weights) == ["grobnik"]


def test_returns_seed_lexicon_when_a_class_is_missing(spark, documents):
    for rows in ([], [("fine", 0), ("rude", None), (None, 1)]):
        assert (
            fit_lexicon(create_local_df(spark, rows, "text string, toxic int"))
            == Lexicon()
        )
    assert fit_lexicon(
        make_labelled_df(spark, ["same"], ["same"]), Lexicon({}, [])
    ) == Lexicon({}, [])
    assert score_toxicity(documents([])).collect() == []
