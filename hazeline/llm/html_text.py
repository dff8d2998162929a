"""Main text extraction from web pages with a recurrent block labeller (after Leonhardt, Anand and Khosla, 2020).

A page is a sequence of leaf blocks. Each block's feature vector encodes its tag path, the hashed names on that path,
its hashed words, its structure and its position in the page. A bidirectional LSTM runs over the whole sequence and
classifies each block as main text or boilerplate. Inference runs within each partition and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import as_text, chunked_arrow_udf, prefix_sums
from hazeline.llm.characters import tokenize_words
from hazeline.llm.html_blocks import (
    PATH_BITS,
    BOILERPLATE_MASK,
    NAME_BITS,
    PATH_NAMES,
    PATH_TAGS,
    Block,
    leaf_blocks,
)
from hazeline.llm.html_layouts import Layout
from hazeline.llm.html_story import BlockPosition, compute_block_positions
from hazeline.llm.lstm import BiLstm
from hazeline.llm.samples import bounded_sample
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

WORD_BUCKETS = 64
_SENTENCE_ENDS = (".", "!", "?", "。", '"', "”")
# Maximum length of the sequences that pages are split into for training, and the batch size per step.
_BLOCKS_PER_SEQUENCE = 64
_SEQUENCES_PER_BATCH = 32
# Oversampling factor for real pages relative to synthetic layouts.
_REAL_PAGE_WEIGHT = 2


def fit_block_labeller(
    pages: DataFrame,
    *,
    max_fit_pages: int = 400,
    max_fit_page_bytes: int = 200_000,
    n_layouts: int = 3000,
    n_steps: int = 900,
    html_col: str = "html",
    main_text_col: str | None = None,
) -> BiLstm:
    """Train on up to ``max_fit_pages`` pages of at most ``max_fit_page_bytes``, plus ``n_layouts`` synthetic pages.

    ``main_text_col`` optionally holds the ground-truth text, one block per line. Without it, labels are inferred for
    pages that mark their content region, and other pages are skipped. The main text paragraphs are then placed in
    random layouts so that the model generalises to other markup. Empty input trains on synthetic pages only.
    """
    main_text = as_text(main_text_col) if main_text_col else F.lit(None).cast("string")
    training_df = pages.select(
        as_text(html_col).alias("html"), main_text.alias("main_text")
    )
    sample = bounded_sample(
        training_df.filter(F.octet_length("html") <= max_fit_page_bytes), max_fit_pages
    ).collect()
    labelled_pages = [
        page for row in sorted(sample) if any((page := _label_blocks(*row))[1])
    ]

    paragraphs = [
        block.text
        for blocks, labels in labelled_pages
        for block in compress(blocks, labels)
    ]
    labelled_pages *= _REAL_PAGE_WEIGHT
    for layout in (Layout(paragraphs, seed) for seed in range(n_layouts)):
        labelled_pages.append(_label_blocks(layout.html, "\n".join(layout.main_texts)))
    sequences = []
    for blocks, labels in labelled_pages:
        split_points = range(_BLOCKS_PER_SEQUENCE, len(blocks), _BLOCKS_PER_SEQUENCE)
        vectors = featurize_blocks([blocks]).astype(np.float16)
        sequences += zip(
            np.split(vectors, split_points),
            np.split(np.float32(labels), split_points),
            strict=True,
        )
    return BiLstm.untrained(sequences[0][0].shape[1]).trained(
        _generate_training_batches(sequences), np.linspace(0.015, 0, n_steps)
    )


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all blocks classified as main text, in page order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. A null page, or one with
    no main text blocks, yields an empty string.
    """
    extract_udf = chunked_arrow_udf(
        lambda chunk: _extract_main_texts(chunk.to_pylist(), labeller), "string"
    )
    return pages.withColumn("text", extract_udf(as_text(html_col)))


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block: hashed words, tag path, regions, structure and position."""
    page_idx = np.repeat(np.arange(len(pages)), [len(blocks) for blocks in pages])
    texts, *numeric_fields, _ = zip(
        *[block for blocks in pages for block in blocks], strict=True
    )
    paths, regions, link_shares, parents, climbs = map(np.array, numeric_fields)

    hashes, _, offsets = tokenize_words(texts)
    n_words = np.diff(offsets)
    bucket_idx = np.repeat(np.arange(len(texts)) * WORD_BUCKETS, n_words) + (
        hashes % WORD_BUCKETS
    ).view(np.int64)
    bag_of_words = np.bincount(bucket_idx, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    ) / (n_words[:, None] + 3)

    lengths = np.array(list(map(len, texts)))
    non_link_lengths = lengths * (1 - link_shares)
    _, parent_idx = np.unique(page_idx << 32 | parents, return_inverse=True)
    in_content = paths & PATH_BITS["content"] > 0
    structure_features = [
        ~in_content & (np.bincount(page_idx, in_content)[page_idx] > 0),
        np.log1p(lengths) / 3 - 1,
        link_shares,
        [text.endswith(_SENTENCE_ENDS) for text in texts],
        np.minimum(climbs, 4) / 2,
        np.diff(parent_idx, prepend=-1) == 0,
        np.log(np.bincount(parent_idx).clip(max=20))[parent_idx] / 2,
        np.bincount(parent_idx, non_link_lengths)[parent_idx]
        / (np.bincount(page_idx, non_link_lengths)[page_idx] + 1),
    ]
    path_bits = paths[:, None] >> np.arange(len(PATH_NAMES)) & 1
    positions = [
        position for blocks in pages for position in compute_block_positions(blocks)
    ]
    region_bits = [
        np.array(bits)[:, None] >> np.arange(len(PATH_TAGS), len(PATH_NAMES)) & 1
        for bits in (regions, [position.branch.regions for position in positions])
    ]
    name_bytes = np.frombuffer(
        b"".join(
            position.branch.names.to_bytes(NAME_BITS // 8) for position in positions
        ),
        np.uint8,
    )
    name_bits = np.unpackbits(name_bytes).reshape(-1, NAME_BITS).astype(np.float32)
    name_bits /= np.sqrt(name_bits.sum(axis=1, keepdims=True) + 8)
    position_features = [
        (position.in_story, *position.numbers) for position in positions
    ]
    return np.hstack(
        [
            bag_of_words,
            name_bits,
            path_bits,
            *region_bits,
            np.transpose(structure_features),
            position_features,
        ],
        dtype=np.float32,
    )


def _extract_main_texts(htmls: Sequence[str], labeller: BiLstm) -> list[str]:
    pages = list(map(leaf_blocks, htmls))
    lengths = np.array(list(map(len, pages)))
    is_main_text = (
        labeller.predict(featurize_blocks(pages), lengths) > 0.5
        if lengths.any()
        else []
    )
    return [
        "\n\n".join(block.text for block in compress(blocks, is_main_text[start:end]))
        for blocks, (start, end) in zip(
            pages, pairwise(prefix_sums(lengths)), strict=True
        )
    ]


def _label_blocks(html: str, main_text: str | None) -> tuple[list[Block], list[bool]]:
    blocks = leaf_blocks(html)
    if main_text is None:
        return blocks, list(
            map(_is_in_content_region, blocks, compute_block_positions(blocks))
        )
    lines = {" ".join(line.split()) for line in main_text.splitlines()}
    return blocks, [block.text in lines for block in blocks]


def _is_in_content_region(block: Block, standing: BlockPosition) -> bool:
    """Return whether the block is in the story, marked as content and outside any nested boilerplate region.

    A headline (h1 or h2) is allowed inside a header region.
    """
    allowed_mask = (
        PATH_BITS["header"]
        if block.path & (PATH_BITS["<h1>"] | PATH_BITS["<h2>"])
        else 0
    )
    is_boilerplate = standing.branch.regions & BOILERPLATE_MASK & ~allowed_mask
    return (
        bool(block.path & PATH_BITS["content"])
        and standing.in_story
        and not is_boilerplate
    )


def _generate_training_batches(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield random batches indefinitely, masking the word features of half the blocks to avoid memorising text."""
    rng = np.random.default_rng(0)
    while True:
        batch = [
            sequences[i]
            for i in rng.integers(len(sequences), size=_SEQUENCES_PER_BATCH)
        ]
        vectors, labels = (
            np.concatenate(arrays, dtype=np.float32)
            for arrays in zip(*batch, strict=True)
        )
        vectors[rng.random(len(vectors)) < 0.5, :WORD_BUCKETS] = 0
        yield vectors, np.array([len(labels) for _, labels in batch]), labels
