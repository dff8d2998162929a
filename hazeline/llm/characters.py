"""Vectorized character classification and word tokenization over a single array of case-folded code points."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from hazeline.llm.batches import concat_ranges, prefix_sums
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# Character classes. IDEOGRAPH covers letters from scripts written without spaces between words.
OTHER, DIGIT, MARK, LETTER, IDEOGRAPH = range(5)
_WORD_BATCH_SIZE = 1 << 16


class CharacterBatch(NamedTuple):
    """Concatenated texts, each surrounded by spaces. Text ``n`` spans ``offsets[n]`` to ``offsets[n + 1]``."""

    codes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


class WordBatch(NamedTuple):
    """Ordered words for a batch of texts. The words of text ``n`` span ``offsets[n]`` to ``offsets[n + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def normalize_characters(texts: Sequence[str]) -> CharacterBatch:
    """Apply NFKC normalization and case folding, then classify each code point."""
    normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    codes = np.frombuffer(
        " ".join(["", *normalized, ""]).encode("utf-32-le"), np.uint32
    )
    kind_lookup = np.zeros(codes.max() + 1, np.uint8)
    kind_lookup[codes] = True
    unique_codes = np.flatnonzero(kind_lookup)
    kind_lookup[unique_codes] = [
        _classify_character(chr(code)) for code in unique_codes.tolist()
    ]
    return CharacterBatch(
        codes, kind_lookup[codes], prefix_sums([len(text) + 1 for text in normalized])
    )


def tokenize_words(texts: Sequence[str]) -> WordBatch:
    """Split texts into runs of letters, marks and digits, and hash each to 64 bits. Each ideograph is one word."""
    codes, kinds, offsets = normalize_characters(texts)
    is_word_char = kinds != OTHER
    continues_word = (kinds != OTHER) & (kinds != IDEOGRAPH)
    is_boundary = ~(continues_word[:-1] & continues_word[1:])
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    lengths = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1 - starts

    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        char_indices = concat_ranges(starts[batch], lengths[batch])
        positional_codes = (
            char_indices - np.repeat(starts[batch], lengths[batch])
        ) << 21 | codes[char_indices]
        hashes[batch] = np.add.reduceat(
            mix64(positional_codes.view(np.uint64)), prefix_sums(lengths[batch])[:-1]
        )
    return WordBatch(hashes, lengths, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _classify_character(character: str) -> int:
    kind = {"L": LETTER, "M": MARK, "N": DIGIT}.get(
        unicodedata.category(character)[0], OTHER
    )
    return (
        IDEOGRAPH
        if kind == LETTER and unicodedata.east_asian_width(character) == "W"
        else kind
    )
