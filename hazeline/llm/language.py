"""Nearest-centroid language identification with several centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed character 1-, 2- and 3-grams. Spherical k-means fits a few
centroids per language to cover its different scripts and styles. A text is assigned the language of the centroid with
the highest cosine similarity, and is rejected if that similarity is far below what is typical for the language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.batches import as_text, chunked_arrow_udf, parts, run_starts
from hazeline.llm.characters import MARK, normalize_characters
from hazeline.llm.samples import bounded_sample
from hazeline.operators.frames import create_local_df
from hazeline.operators.joins import sparse_left_join
from hazeline.storage import materialize, scratch
from hazeline.tasks import broadcast_model, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS
# Keeps the broadcast model within 256 MB.
MAX_CENTROIDS = 1024
_CHARACTERS_AT_ONCE = 1 << 20
_KMEANS_ITERATIONS = 8


class LanguageModel(NamedTuple):
    """A fitted model. ``centroids`` has one column per entry of ``languages``, where a language can repeat.

    Short texts are less similar to every centroid than long ones, so ``floors`` maps each language to a threshold
    curve: size classes, and the cosine similarity below which a text in each class is rejected.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: dict[str, tuple[list[float], list[float]]]


def fit_languages(
    labelled_df: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_fit_rows: int = 1000,
    tolerance: float = 0.5,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the labelled rows whose text contains at least one letter.

    Centroids are fitted on at most ``max_fit_rows`` distinct texts per language. Document frequencies and rejection
    thresholds use all rows. Each threshold is the mean cosine similarity of the language's texts of similar size,
    minus the larger of ``tolerance`` times that mean and four standard deviations.
    """
    rows = _select_training_rows(labelled_df, text_col, label_col)
    model = _fit_centroids(rows, centroids_per_language, max_fit_rows)
    scores_df = rows.select(
        "lang",
        _predict_language(rows.sparkSession, model, F.col("text")).alias("nearest"),
    )
    return model._replace(
        floors=_fit_score_thresholds(
            scores_df.select("lang", "nearest.*"), model.languages, tolerance
        )
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the columns ``lang_pred``, ``score`` (cosine similarity from 0 to 1) and ``rejected``.

    A rejected text keeps its nearest language; ties go to the language that sorts first. A text with no letters
    is ``und``, scores 0 and is rejected. A model fitted on no data predicts ``und`` for every text, but only rejects
    those with no letters. Long texts are processed in chunks and never truncated.
    """
    prediction = _predict_language(docs.sparkSession, model, as_text(text_col))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the schema unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, model, as_text(text_col))["rejected"]
    )


def drop_unknown_languages(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_fit_rows: int = 1000,
    tolerance: float = 0.5,
    text_col: str = "text",
    label_col: str = "lang",
) -> DataFrame:
    """Filter a corpus with a model fitted on its own labels, as in ``drop_rejected(docs, fit_languages(docs))``.

    Each text is scored only once: the stored scores are used to fit the thresholds and then compared against them.
    Rejections are joined back by text digest, and only rows that might match are shuffled.
    """
    spark = docs.sparkSession
    digest = F.sha2(as_text(text_col), 256).alias("digest")
    model = _fit_centroids(
        _select_training_rows(docs, text_col, label_col),
        centroids_per_language,
        max_fit_rows,
    )
    label = F.col(label_col).cast("string")
    prediction = _predict_language(spark, model, as_text(text_col))
    with scratch(spark) as store:
        scores_df = store(
            docs.select(digest, label.alias("lang"), prediction.alias("nearest"))
        )
        scores_df = scores_df.select("digest", "lang", "nearest.*")
        thresholds = [
            (language, size_class, float(np.interp(size_class, *curve)))
            for language, curve in _fit_score_thresholds(
                scores_df, model.languages, tolerance
            ).items()
            for size_class in range(N_FEATURES.bit_length() + 1)
        ]
        thresholds = F.broadcast(
            create_local_df(
                spark, thresholds, "lang_pred string, size_class int, floor double"
            )
        )
        rejected_df = scores_df.join(
            thresholds, ["lang_pred", "size_class"], "left"
        ).filter("rejected OR score <= floor")
        rejected_df = materialize(
            rejected_df.select("digest", F.lit(True).alias("goes")).distinct()
        )
    keyed_df = docs.select(digest, F.struct("*").alias("row"))
    return (
        sparse_left_join(keyed_df, rejected_df, ["digest"])
        .filter("goes IS NULL")
        .select("row.*")
    )


def _select_training_rows(
    labelled_df: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    rows = labelled_df.select(
        F.col(label_col).cast("string").alias("lang"), as_text(text_col).alias("text")
    )
    return rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))


def _fit_centroids(
    rows: DataFrame, centroids_per_language: int, max_fit_rows: int
) -> LanguageModel:
    """Fit the IDF weights and centroids, and return a model without rejection thresholds."""
    n_texts, n_languages = rows.agg(F.count("*"), F.count_distinct("lang")).first()
    if n_languages * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages need more than {MAX_CENTROIDS} centroids"
        )

    partial_counts_df = rows.select("text").mapInArrow(
        _count_document_frequencies, "feature long, n long"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), N_FEATURES
    )
    idf = (1 + np.log((1 + n_texts) / (1 + doc_frequencies))).astype(np.float32)

    tfidf_udf = chunked_arrow_udf(
        lambda texts: _compute_tfidf_vectors(texts, idf),
        "struct<features: array<int>, values: array<float>>",
    )
    sample_df = bounded_sample(rows, max_fit_rows, by="lang")
    vectors_df = sample_df.select(
        "lang", F.xxhash64("text").alias("lot"), tfidf_udf("text").alias("vector")
    )
    centroids_df = vectors_df.groupBy("lang").applyInArrow(
        lambda group: _spherical_kmeans(group, centroids_per_language),
        "lang string, centroid binary",
    )
    centroid_rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, N_FEATURES)
    return LanguageModel(
        idf, [row.lang for row in centroid_rows], np.ascontiguousarray(centroids.T), {}
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    model_bc = broadcast_model(spark, model)
    return chunked_arrow_udf(
        lambda texts: [
            _classify_vector(model_bc.value, *vector)
            for vector in _compute_tfidf_vectors(texts, model_bc.value.idf)
        ],
        "struct<lang_pred: string, score: double, rejected: boolean, size_class: int>",
    )(text)


def _classify_vector(
    model: LanguageModel, features: np.ndarray, values: np.ndarray
) -> tuple[str, float, bool, int]:
    size_class = len(features).bit_length()
    if not (size_class and model.languages):
        return UNDETERMINED, 0.0, not size_class, size_class
    similarities = (
        (values @ model.centroids.take(features, axis=0)).astype(float).round(5)
    )
    language = model.languages[similarities.argmax()]
    score = min(1.0, similarities.max())
    threshold = np.interp(size_class, *model.floors.get(language, ([0], [0.0])))
    return language, score, bool(score <= threshold), size_class


def _fit_score_thresholds(
    scores_df: DataFrame, languages: list[str], tolerance: float
) -> dict[str, tuple[list[float], list[float]]]:
    """Compute rejection thresholds by language and size class.

    Texts whose predicted language differs from their label are excluded as mislabelled.
    """
    matched_score = F.when(F.col("lang_pred") == F.col("lang"), F.col("score"))
    threshold_expr = F.avg(matched_score) - F.greatest(
        tolerance * F.avg(matched_score), 4 * F.stddev_pop(matched_score)
    )
    thresholds_df = scores_df.groupBy("lang_pred", "size_class").agg(
        F.round(threshold_expr, 4)
    )
    thresholds = {language: ([0], [0.0]) for language in languages}
    for language, size_class, threshold in sorted(thresholds_df.collect()):
        if threshold is not None and size_class:
            thresholds[language][0].append(size_class)
            thresholds[language][1].append(max(0.0, threshold))
    return thresholds


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(N_FEATURES, np.int64)
    for batch in batches:
        for chunk in parts(batch["text"]):
            _, features, _ = _count_ngrams(batch["text"][chunk].to_pylist())
            totals += np.bincount(features, minlength=N_FEATURES)
    yield pa.record_batch({"feature": np.flatnonzero(totals), "n": totals[totals > 0]})


def _spherical_kmeans(sample: pa.Table, n_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialising clusters round-robin in hash order."""
    features, values = sample.sort_by("lot")["vector"].combine_chunks().flatten()
    text_idx = np.repeat(np.arange(len(sample)), features.value_lengths())
    features, values = features.flatten().to_numpy(), values.flatten().to_numpy()
    clusters = np.arange(len(sample)) % n_centroids
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.bincount(
            clusters[text_idx] << FEATURE_BITS | features,
            values,
            n_centroids * N_FEATURES,
        )
        sums = sums.reshape(n_centroids, N_FEATURES)[np.unique(clusters)]
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
        clusters = np.argmax(
            [
                np.bincount(text_idx, centroid[features] * values, len(sample))
                for centroid in centroids
            ],
            axis=0,
        )
    serialized = [centroid.astype(np.float32).tobytes() for centroid in centroids]
    return pa.table({"lang": sample["lang"][: len(serialized)], "centroid": serialized})


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's sparse TF-IDF vector as feature indices and values, using sublinear (log) term frequency."""
    text_idx, features, counts = _count_ngrams(texts.to_pylist())
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    offsets = np.searchsorted(
        text_idx, np.arange(len(texts) + 1, dtype=text_idx.dtype)
    ).tolist()
    return [
        (features[start:end], values[start:end] / np.linalg.norm(values[start:end]))
        for start, end in pairwise(offsets)
    ]


def _count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams and return text indices, feature indices and counts, sorted by text and feature.

    Characters other than letters and marks are treated as spaces. A text with no letters has no n-grams, even if
    normalisation would expand a symbol such as ™ into letters.
    """
    codes, char_classes, offsets = normalize_characters(
        [text if any(map(str.isalpha, text)) else "" for text in texts]
    )
    keys = np.zeros(0, np.uint32)
    counts = np.zeros(0, np.int64)
    for chunk_start in range(0, len(codes), _CHARACTERS_AT_ONCE):
        chunk = slice(chunk_start, chunk_start + _CHARACTERS_AT_ONCE + 2)
        in_word = char_classes[chunk] >= MARK
        masked_codes = codes[chunk] * in_word
        positions = np.flatnonzero(in_word[1:-1])
        letters_per_text = np.diff(np.searchsorted(positions, offsets - chunk_start))
        key_prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, letters_per_text
        )

        # Hash each letter (unigram), then add the previous character (bigram) and the next one (trigram).
        hashes = np.zeros(len(positions), np.uint32)
        ngrams = []
        for shift in (1, 0, 2):
            hashes = (
                (hashes ^ hashes >> 15) + masked_codes[shift:][positions]
            ) * np.uint32(0x9E3779B1)
            ngrams.append(key_prefixes | hashes >> 32 - FEATURE_BITS)
        ngrams = np.sort(np.concatenate([keys, *ngrams]))
        starts = run_starts(ngrams)
        prev_keys, prev_counts = keys, counts
        keys = ngrams[starts]
        counts = np.diff(starts, append=len(ngrams))
        counts[np.searchsorted(keys, prev_keys)] += prev_counts - 1
    keys = keys.view(np.int32)
    return keys >> FEATURE_BITS, keys & N_FEATURES - 1, counts
