import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from hazeline.llm import bpe
from hazeline.operators.frames import create_local_df
from tests.llm.prose import random_text, random_words

# Chunk boundary edge cases: contractions, added tokens, combining marks, composable Hangul jamo, unusual whitespace.
TEXT_FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    "!",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "a",
    "ab",
    "The",
    "7",
    "é",
    "\u0301",
    "\u0316",
    "İ",
    "Σ",
    "\u1100",
    "\u1161",
    "\u11a8",
    "漢",
    "😀",
    "<|endoftext|>",
    "<|",
    "\0",
]


def make_edge_case_text(seed: int) -> str:
    rng = random.Random(seed)
    fragments = rng.sample(TEXT_FRAGMENTS, rng.randint(1, len(TEXT_FRAGMENTS)))
    return "".join(
        rng.choice(fragments) * rng.choices([1, 2, 301], [60, 10, 1])[0]
        for _ in range(300)
    )


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_merged_chunks_match_full_text_encoding_for_any_split(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = bpe.LeafEncoder(tokenizer)
    long_texts = [
        "a" * 5001,
        "ab" * 2000 + "a",
        " " * 3000 + "x",
        "a" + "\u0316" * 900 + "\u0301",
        "'s" * 999,
        "".join(random_words(900, 1)),
        random_text(900, 2),
    ]
    for n, text in enumerate(
        long_texts + [make_edge_case_text(seed) for seed in range(60)]
    ):
        leaves = bpe.split_into_leaves(text, (700, 301, 40)[n % 3])
        merged = bpe.merge_encodings(
            [bpe.EncodedChunk(leaf, encoder(leaf)) for leaf in leaves], encoder
        )
        assert merged.text == text
        assert (
            merged.ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(
    documents, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    long_text = random_text(3000, 4)
    texts = [
        None,
        "",
        " ",
        "Short one.",
        long_text,
        long_text,
        long_text,
        long_text.upper(),
        make_edge_case_text(99),
    ]
    doc_ids = [0, 1, 2, 3, 4, 4, None, 4, 5]
    docs = (
        documents(texts, doc_ids)
        .coalesce(2)
        .selectExpr("*", "1 AS ids", "2 AS tree", "3 AS leaf", "4 AS id")
    )
    rows = bpe.decode(
        bpe.encode(docs, tokenizer_file, leaf_chars=1000), f"file://{tokenizer_file}"
    ).collect()
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    assert sorted(map(tuple, rows), key=str) == sorted(
        zip(doc_ids, encoded, decoded, strict=True), key=str
    )


def test_encode_returns_packed_ids_and_decoded_text_in_one_pass(
    documents, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [None, "", "Short one.", random_text(600, 5)]
    tokens = bpe.encode(
        documents(texts).coalesce(1),
        tokenizer_file,
        packed=True,
        with_decoded=True,
        leaf_chars=1000,
    )
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (n, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids))
        for n, ids in enumerate(encoded)
    ]
    assert sorted(map(tuple, tokens.collect())) == expected


def test_decode_skips_invalid_token_ids(spark, documents, tokenizer_file):
    encoded_df = create_local_df(
        spark, [(None,), ([],), ([5, None, -7, 10**6, 6],)], "ids array<int>"
    )
    texts = [row.text for row in bpe.decode(encoded_df, tokenizer_file).collect()]
    assert texts == ["", "", Tokenizer.from_file(tokenizer_file).decode([5, 6])]
    assert (
        bpe.decode(bpe.encode(documents([]), tokenizer_file), tokenizer_file).collect()
        == []
    )
