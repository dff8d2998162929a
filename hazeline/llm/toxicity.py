"""Score toxicity by matching a weighted lexicon against normalized text with Aho-Corasick.

A text's density is its total match weight per word. Matches contained in a longer match are ignored, so an exception
phrase suppresses the terms inside it and a whole word takes precedence over its stem. Scoring needs no shuffle.

The lexicon can be fitted on all labelled documents. Candidate terms are selected from word counts, then weighted by
their distinct contexts in toxic and clean texts, so duplicate texts count only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.batches import as_text, chunked_arrow_udf
from hazeline.llm.folding import TextNormalizer
from hazeline.llm.toxic_terms import SEED_EXCEPTIONS, SEED_TERMS
from hazeline.operators.frames import create_local_df
from hazeline.storage import scratch
from hazeline.tasks import broadcast_model, register_module_by_value

register_module_by_value(__name__)

# Added to every text's word count so that a single mild term does not flag a short text as toxic.
PRIOR_WORDS = 50
# Toxic-to-clean frequency ratio at which a term gets weight 1. The square root of this ratio gives weight 0.5.
FULL_WEIGHT_RATIO = 100
MIN_WEIGHT = 0.45
# Minimum log-likelihood ratio for a term or exception. About one in 100,000 words reaches it by chance.
MIN_LOG_LIKELIHOOD_RATIO = 9.0

_STEM_LENGTHS = (5, 7)
_MAX_WORD_CHARS = 64
_PRIOR_PSEUDOCOUNT = 2
_BINS_PER_DOUBLING = 8
_NO_WORD = ""


class Lexicon(NamedTuple):
    """Weighted words, phrases and stems (``idiot*``), their exception phrases, and the density that scores 0.5."""

    weights: dict[str, float] = SEED_TERMS
    exceptions: Sequence[str] = SEED_EXCEPTIONS
    threshold: float = 0.01


class Matcher:
    """A lexicon compiled into one automaton. ``1`` normalizes to ``i``, so entries also match with ``i`` replacing ``l``."""

    def __init__(self, lexicon: Lexicon):
        self.weights = lexicon.weights
        self.folder = TextNormalizer()
        self.automaton = ahocorasick.Automaton()
        entries = {
            self._pattern(term): term
            for term in sorted(lexicon.weights, key=lexicon.weights.get)
        }
        entries |= dict.fromkeys(map(self._pattern, lexicon.exceptions))
        for pattern, term in (
            {key.replace("l", "i"): term for key, term in entries.items()} | entries
        ).items():
            if pattern.strip():
                self.automaton.add_word(pattern, (len(pattern), term))
        self.automaton.make_automaton()

    def measure(self, normalized_text: str) -> tuple[float, list[str]]:
        """Return the density of a normalized text and its distinct matched terms in alphabetical order."""
        terms = [term for term, _, _ in self._matches(f" {normalized_text} ")]
        n_words = normalized_text.count(" ") + 1
        return math.fsum(map(self.weights.get, terms)) / (
            n_words + PRIOR_WORDS
        ), sorted(set(terms))

    def uses(self, normalized_text: str) -> list[tuple[str, str, str]]:
        """Return each matched term with the phrases it forms with the preceding word and with the following word."""
        text, contexts = f" {normalized_text} ", set()
        for term, start, end in self._matches(text):
            end = text.index(" ", end - 1)
            before = text[text.rfind(" ", 0, start) + 1 : end] if start else _NO_WORD
            after = (
                text[start + 1 : text.find(" ", end + 1)]
                if end + 1 < len(text)
                else _NO_WORD
            )
            contexts.add((term, before, after))
        return list(contexts)

    def _pattern(self, entry: str) -> str:
        return f" {self.folder.fold(entry)}{'' if entry.endswith('*') else ' '}"

    def _matches(self, text: str) -> Iterator[tuple[str, int, int]]:
        matches = self.automaton.iter(text) if len(self.automaton) else ()
        spans = [
            (term, last_index + 1 - length, last_index + 1)
            for last_index, (length, term) in matches
        ]
        max_end = 0
        for term, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if end > max_end and term is not None:
                yield term, start, end
            max_end = max(max_end, end)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = Lexicon(), text_col: str = "text"
) -> DataFrame:
    """Add the matched ``terms`` and a ``score`` from 0 to 1, where 0.5 corresponds to the lexicon's threshold.

    The score depends only on the text, so duplicate rows get the same score. Texts are never truncated. A text
    that is null, empty or has no matches scores 0.
    """
    measure_udf = _make_matcher_udf(
        docs.sparkSession,
        lexicon,
        _measure_raw_text,
        "struct<density: double, terms: array<string>>",
    )
    result = measure_udf(as_text(text_col))
    odds = F.pow(result["density"] / lexicon.threshold, 2)
    return docs.withColumns({"score": odds / (1 + odds), "terms": result["terms"]})


def fit_lexicon(
    labelled: DataFrame,
    seed: Lexicon = Lexicon(),
    *,
    max_terms: int = 50_000,
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Learn terms, weights, exception phrases and the threshold from all rows with a non-null label.

    The lexicon is broadcast, so additions are limited to the ``max_terms`` most significant terms and the same
    number of exceptions. A ``seed`` term keeps its weight unless the labels contradict it. If either the toxic or
    the clean class has no words, the seed is returned unchanged.
    """
    normalizer = TextNormalizer()
    normalize_udf = chunked_arrow_udf(
        lambda texts: list(map(normalizer.fold, texts.to_pylist())), "string"
    )
    examples = labelled.select(
        as_text(text_col).alias("text"), F.col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    texts = examples.withColumn("text", normalize_udf("text"))
    with scratch(labelled.sparkSession) as store:
        texts = store(texts.withColumn("size", F.octet_length("text")))
        bytes_by_label = dict(texts.groupBy("toxic").agg(F.sum("size")).collect())
        if not (bytes_by_label.get(True) and bytes_by_label.get(False)):
            return seed

        base_rate = bytes_by_label[True] / (
            bytes_by_label[True] + bytes_by_label[False]
        )
        candidate = seed._replace(
            weights=dict.fromkeys(
                _find_candidate_terms(texts, base_rate, max_terms), 0.0
            )
            | seed.weights
        )
        contexts = store(_extract_distinct_contexts(texts, candidate))
        lexicon = candidate._replace(
            exceptions=sorted(
                {
                    *seed.exceptions,
                    *_find_exception_phrases(contexts, base_rate, max_terms),
                }
            )
        )
        lexicon = lexicon._replace(
            weights=_fit_term_weights(contexts, lexicon, base_rate)
        )
        return lexicon._replace(threshold=_fit_threshold(texts, lexicon))


def _make_matcher_udf(
    spark: SparkSession, lexicon: Lexicon, method: Callable, return_type: str
) -> Callable[..., Column]:
    matcher = broadcast_model(spark, Matcher(lexicon))
    return chunked_arrow_udf(
        lambda texts: [method(matcher.value, text) for text in texts.to_pylist()],
        return_type,
    )


def _measure_raw_text(matcher: Matcher, text: str) -> tuple[float, list[str]]:
    return matcher.measure(matcher.folder.fold(text))


def _label_counts() -> list[Column]:
    return [
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    ]


def _toxic_fraction() -> Column:
    return F.col("n_toxic") / (F.col("n_toxic") + F.col("n_clean"))


def _log_likelihood_ratio(expected_rate: Column | float) -> Column:
    """Compute the log-likelihood ratio of ``n_toxic`` and ``n_clean`` against the expected toxic rate."""
    classes = (
        ("n_toxic", _toxic_fraction(), expected_rate),
        ("n_clean", 1 - _toxic_fraction(), 1 - expected_rate),
    )
    return sum(
        F.when(F.col(n) > 0, F.col(n) * F.log(observed / expected)).otherwise(0.0)
        for n, observed, expected in classes
    )


def _smoothed_weight(prior_weight: Column, base_rate: float) -> Column:
    """Compute a term weight from ``n_toxic`` and ``n_clean``, smoothed towards ``prior_weight`` with pseudocounts."""
    base_odds = base_rate / (1 - base_rate)
    prior_clean = _PRIOR_PSEUDOCOUNT / (
        1 + base_odds * F.pow(float(FULL_WEIGHT_RATIO), prior_weight)
    )
    odds = (F.col("n_toxic") + _PRIOR_PSEUDOCOUNT - prior_clean) / (
        F.col("n_clean") + prior_clean
    )
    return F.round(
        F.least(F.log(odds / base_odds) / math.log(FULL_WEIGHT_RATIO), F.lit(1.0)), 6
    )


def _find_candidate_terms(
    texts: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the words and stems that are significantly overrepresented in toxic documents."""
    words = texts.select(
        F.explode(F.array_distinct(F.split("text", " "))).alias("word"), "toxic"
    )
    word_counts = (
        words.filter(F.length("word").between(1, _MAX_WORD_CHARS))
        .groupBy("word")
        .agg(*_label_counts())
    )
    stems = [
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    exploded_stems = word_counts.withColumn("word", F.explode(F.array(*stems))).dropna(
        subset="word"
    )
    stem_counts = exploded_stems.groupBy("word").agg(F.sum("n_toxic"), F.sum("n_clean"))
    candidates = word_counts.union(stem_counts).filter(
        _smoothed_weight(F.lit(0.0), base_rate) >= MIN_WEIGHT / 2
    )
    return _select_top_entries(
        candidates.select("word", _log_likelihood_ratio(base_rate)), max_terms
    )


def _select_top_entries(entries: DataFrame, limit: int) -> list[str]:
    significant = entries.toDF("entry", "evidence").filter(
        F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
    )
    return [
        row.entry
        for row in significant.orderBy(F.desc("evidence"), "entry").take(limit)
    ]


def _extract_distinct_contexts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return_type = "array<struct<term: string, before: string, after: string>>"
    contexts_udf = _make_matcher_udf(
        texts.sparkSession, lexicon, Matcher.uses, return_type
    )
    return texts.select(F.inline(contexts_udf("text")), "toxic").distinct()


def _find_exception_phrases(
    contexts: DataFrame, base_rate: float, max_phrases: int
) -> list[str]:
    """Return phrases whose toxic rate is at most the base rate and significantly below that of the term they contain."""
    term_rates = (
        contexts.groupBy("term")
        .agg(*_label_counts())
        .select("term", _toxic_fraction().alias("share_of_term"))
    )
    phrases = contexts.withColumn(
        "phrase", F.explode(F.array("before", "after"))
    ).filter(F.col("phrase") != _NO_WORD)
    benign = (
        phrases.groupBy("term", "phrase")
        .agg(*_label_counts())
        .filter(_toxic_fraction() <= base_rate)
    )
    joined = benign.join(F.broadcast(term_rates), "term")
    return _select_top_entries(
        joined.select("phrase", _log_likelihood_ratio(F.col("share_of_term"))),
        max_phrases,
    )


def _fit_term_weights(
    contexts: DataFrame, lexicon: Lexicon, base_rate: float
) -> dict[str, float]:
    """Fit term weights on contexts outside the exception phrases, dropping terms that the data does not support."""
    terms = create_local_df(
        contexts.sparkSession, lexicon.weights.items(), "term string, prior double"
    )
    for side in ("before", "after"):
        exceptions = create_local_df(
            contexts.sparkSession, zip(lexicon.exceptions), f"{side} string"
        )
        contexts = contexts.join(F.broadcast(exceptions), side, "left_anti")
    term_counts = terms.join(
        contexts.groupBy("term").agg(*_label_counts()), "term", "left"
    ).fillna(0)
    weight = _smoothed_weight(F.col("prior"), base_rate)
    is_new_term = (weight >= MIN_WEIGHT) & (
        _log_likelihood_ratio(base_rate) >= MIN_LOG_LIKELIHOOD_RATIO
    )
    selected_terms = term_counts.filter(
        F.when(F.col("prior") > 0, weight > 0).otherwise(is_new_term)
    )
    return dict(sorted(selected_terms.select("term", weight).collect()))


def _fit_threshold(texts: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold that minimizes misclassifications, choosing the middle candidate on ties."""
    density_udf = _make_matcher_udf(
        texts.sparkSession,
        lexicon,
        lambda matcher, text: matcher.measure(text)[0],
        "double",
    )
    histogram = texts.groupBy(
        F.floor(F.log2(density_udf("text")) * _BINS_PER_DOUBLING).alias("bin")
    ).agg(*_label_counts())
    counts = np.array([row for row in histogram.collect() if row.bin is not None])
    if not len(counts):
        return lexicon.threshold
    bins, n_toxic, n_clean = counts.T
    cutoffs = np.arange(bins.min() - _BINS_PER_DOUBLING, bins.max() + 2)
    errors = (bins < cutoffs[:, None]) @ (n_toxic - n_clean)
    best_cutoffs = cutoffs[errors == errors.min()]
    return float(2 ** (best_cutoffs[len(best_cutoffs) // 2] / _BINS_PER_DOUBLING))
