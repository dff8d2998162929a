"""Detect credentials using three fixed regex patterns and likelihood scoring against learned formats.

A probabilistic automaton is fitted for each kind of labelled credential and each kind of benign token. Every long
token in a text is scored against all automata. A token is flagged as a secret if a credential automaton scores it
about as well as its training examples, and far better than any benign automaton does. Texts are never shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.automata import Automaton, costs_in_bits, infer_automaton
from hazeline.llm.batches import as_text, chunked_arrow_udf
from hazeline.llm.credential_examples import (
    CREDENTIAL_FORMATS,
    BENIGN_FORMATS,
    generate_examples,
)
from hazeline.llm.samples import bounded_sample
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

BASE_KINDS = ("assign", "access", "hex")
BENIGN = "harmless"
MAX_KINDS = 256

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 12
_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
_MIN_TOKEN_CHARS = 16
# Map token characters to "x" so long tokens can be found by substring search, which is much faster than a regex.
_TOKEN_MASK = re.sub(
    rb"[^x]", b" ", re.sub(rb"[A-Za-z0-9+/_.-]", b"x", bytes(range(256)))
)
_PADDING = re.compile(r"={1,2}(?![\w\"'=])|")
_PATH_PART = re.compile(r"[^/.=]{16,}")
# UUIDs have high entropy like keys, but are identifiers rather than credentials.
_UUID = re.compile("[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
_TOKEN_BATCH_SIZE = 2048


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Format(NamedTuple):
    """An automaton with a minimum token length and a maximum per-character cost derived from its examples."""

    automaton: Automaton
    shortest: int
    max_bits_per_character: float

    @classmethod
    def fit(cls, examples: Sequence[str]) -> Format:
        automaton = infer_automaton(examples)
        lengths = np.array(list(map(len, examples)))
        max_cost = (costs_in_bits([automaton], examples) / lengths).max()
        return cls(automaton, lengths.min(), 1.1 * max_cost)

    def fits(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self.shortest <= lengths) & (
            bits <= self.max_bits_per_character * lengths
        )


class SecretModel(NamedTuple):
    credentials: dict[str, Format]
    harmless: list[Automaton]
    margin_bits: float

    def kinds(self, tokens: Sequence[str]) -> dict[str, str]:
        """Map each token classified as a secret to its most likely format."""
        names, formats = zip(*self.credentials.items(), strict=True)
        tokens = sorted(
            {token for token in tokens if not _UUID.fullmatch(token)}, key=len
        )
        kind_by_token = {}
        for offset in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            batch = tokens[offset : offset + _TOKEN_BATCH_SIZE]
            lengths = np.array(list(map(len, batch)))
            bits = costs_in_bits(
                [fmt.automaton for fmt in formats] + self.harmless, batch
            )
            fits = [
                fmt.fits(fmt_bits, lengths)
                for fmt, fmt_bits in zip(formats, bits, strict=False)
            ]
            secret_bits = np.where(fits, bits[: len(formats)], np.inf)
            benign_bits = bits[len(formats) :].min(axis=0)
            for i in np.flatnonzero(
                secret_bits.min(axis=0) + self.margin_bits <= benign_bits
            ):
                kind_by_token[batch[i]] = names[secret_bits[:, i].argmin()]
        return kind_by_token


def extract_labelled_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Extract fixed-pattern matches and long words from a corpus as (``kind``, ``token``) training examples."""
    extract_udf = chunked_arrow_udf(
        lambda texts: list(map(_extract_examples, texts.to_pylist())),
        "array<struct<kind: string, token: string>>",
    )
    return docs.select(F.inline(extract_udf(as_text(text_col))))


def fit_secret_model(
    labelled: DataFrame | None = None,
    *,
    max_examples: int = 300,
    max_example_chars: int = 512,
    margin_bits: float = 10,
) -> SecretModel:
    """Fit a model on common published formats and the (``kind``, ``token``) rows of ``labelled``.

    Each kind is learned from at most ``max_examples`` distinct tokens of at most ``max_example_chars`` characters.
    The ``harmless`` kind holds negative examples, and rows containing nulls are ignored. A secret must be
    ``2 ** margin_bits`` times more likely under its format than as a benign token. Examples are cached only during
    fitting and are never written to shared storage.
    """
    examples = defaultdict(
        list,
        {
            kind: generate_examples(specs, max_examples)
            for kind, specs in CREDENTIAL_FORMATS.items()
        },
    )
    if labelled is not None:
        valid_tokens = labelled.select("kind", "token").filter(
            F.length("token").between(1, max_example_chars)
        )
        for kind, token in _sample_tokens(valid_tokens, max_examples):
            examples[kind].append(token)
    benign_tokens = examples.pop(BENIGN, [])
    benign_groups = [
        benign_tokens,
        [token.upper() for token in benign_tokens if token.isalpha()],
    ]
    benign_groups += [
        generate_examples(specs, max_examples) for specs in BENIGN_FORMATS.values()
    ]
    credentials = {kind: Format.fit(tokens) for kind, tokens in examples.items()}
    return SecretModel(
        credentials,
        [infer_automaton(tokens) for tokens in benign_groups if tokens],
        margin_bits,
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    *,
    with_names: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans in code points; empty for null text.

    The fixed patterns produce the kinds ``assign`` (a value of 12 or more characters assigned to a password, secret,
    token or API key), ``access`` (AKIA plus 14 or more uppercase letters or digits) and ``hex`` (16 or more hex
    digits). The model adds tokens not covered by those spans as ``like_<format>``. Spans are sorted by start, then by
    kind in the order above. Texts and tokens are never truncated. ``with_names`` extends an ``assign`` span to the
    whole assignment, from the name to the end of the value.
    """
    scan_udf = chunked_arrow_udf(
        lambda texts: _scan_texts(texts.to_pylist(), model, with_names),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", scan_udf(as_text(text_col)))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    marker: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each contiguous region detected by :func:`scan_secrets` with one ``marker``, preserving nulls."""

    def redact_batch(texts: list[str]) -> list[str]:
        return [
            _redact(text, spans, marker)
            for text, spans in zip(texts, _scan_texts(texts, model), strict=True)
        ]

    redacted = chunked_arrow_udf(
        lambda texts: redact_batch(texts.to_pylist()), "string"
    )(as_text(text_col))
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), redacted))


def _sample_tokens(tokens: DataFrame, max_examples: int) -> list[tuple[str, str]]:
    tokens.persist()
    try:
        if tokens.select("kind").distinct().count() > MAX_KINDS:
            raise ValueError(f"there are more than {MAX_KINDS} kinds of tokens")
        return sorted(bounded_sample(tokens, max_examples, by="kind").collect())
    finally:
        tokens.unpersist()


def _scan_texts(
    texts: Sequence[str], model: SecretModel, with_names: bool = False
) -> list[list[Span]]:
    runs = [list(_find_candidate_runs(text)) for text in texts]
    candidates = [list(_candidates(*pair)) for pair in zip(texts, runs, strict=True)]
    kinds = model.kinds(
        [token for text_candidates in candidates for _, token in text_candidates]
    )
    results = []
    for text, text_runs, text_candidates in zip(texts, runs, candidates, strict=True):
        spans = _find_pattern_spans(text, text_runs, with_names)
        starts = [span.start for span in spans]
        max_ends = [0, *accumulate((span.end for span in spans), max)]
        last_end = 0
        for start, token in text_candidates:
            if token in kinds and start + len(token) > max(
                last_end, max_ends[bisect_right(starts, start)]
            ):
                last_end = start + len(token)
                spans.append(Span(f"like_{kinds[token]}", start, last_end))
        results.append(sorted(spans, key=lambda span: span.start))
    return results


def _find_candidate_runs(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each maximal run of 16 or more characters from the credential alphabet."""
    mask = text.encode("ascii", "replace").translate(_TOKEN_MASK) + b" "
    end = 0
    while (start := mask.find(b"x" * _MIN_TOKEN_CHARS, end)) >= 0:
        end = mask.index(b" ", start)
        yield start, end


def _find_pattern_spans(
    text: str, runs: Sequence[tuple[int, int]], with_names: bool = False
) -> list[Span]:
    assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
    group = 0 if with_names else 1
    spans = [
        Span("assign", *match.span(group))
        for match in assignments
        if len(match[1]) >= _MIN_ASSIGNED_CHARS
    ]
    for kind, pattern in _PATTERNS.items():
        spans += [
            Span(kind, *match.span())
            for run in runs
            for match in pattern.finditer(text, *run)
        ]
    return sorted(spans, key=lambda span: span.start)


def _candidates(
    text: str, runs: Sequence[tuple[int, int]]
) -> Iterator[tuple[int, str]]:
    """Yield (start, token) for each run, with padding and without trailing periods, then for any long path segments."""
    for start, end in runs:
        token = text[start : _PADDING.match(text, end).end()].rstrip(".")
        yield start, token
        if "/" in token or "." in token:
            yield from (
                (start + part.start(), part[0]) for part in _PATH_PART.finditer(token)
            )


def _extract_examples(text: str) -> list[tuple[str, str]]:
    """Extract (kind, token) examples. Numbers and plain words are not used as credentials, as they show no format."""
    runs = list(_find_candidate_runs(text))
    matches = {
        (kind, text[start:end]) for kind, start, end in _find_pattern_spans(text, runs)
    }
    words = {
        token
        for _, token in _candidates(text, runs)
        if token.isalpha() and token[1:].islower()
    }
    secrets = [
        (kind, token)
        for kind, token in matches
        if re.search("[0-9]", token) and re.search("[A-Za-z]", token)
    ]
    return sorted(secrets) + [(BENIGN, word) for word in sorted(words)]


def _redact(text: str, spans: Sequence[Span], marker: str) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start > cursor or not segments:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return marker.join([*segments, text[cursor:]])
