"""BPE encoding and decoding, with long texts encoded in parallel and combined by a tree merge.

Long texts are split in half recursively, ignoring word boundaries, and the leaf chunks are distributed across the
cluster. Their encodings are then merged pairwise. Splitting can change the tokens near a boundary, so each merge
re-encodes a window around the boundary, doubling its size until its tokens match those of both halves.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hazeline.llm.batches import as_text, binary_array, chunked_arrow_udf
from hazeline.tasks import broadcast_model, register_module_by_value

register_module_by_value(__name__)

# A common pre-tokenizer: split into contractions, letters, digits and punctuation, then apply byte-level encoding.
_LETTER_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
# Pre-tokenizers that split on and discard all whitespace, so each word can be encoded independently.
_WORD_SPLITTERS = ({"type": "Whitespace"}, {"type": "WhitespaceSplit"}, _LETTER_SPLIT)
# Normalizers that never depend on context across whitespace.
_WORD_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Lowercase Latin letters and trailing punctuation, which _LETTER_SPLIT separates but otherwise leaves unchanged.
_PLAIN_WORD = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:;?]*)")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
# Limits the word cache to about 80 MB per Python worker.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_INITIAL_WINDOW_CHARS = 128


class EncodedChunk(NamedTuple):
    """A chunk of text and the exact token ids produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    packed: bool = False,
    with_decoded: bool = False,
    leaf_chars: int = 32_768,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, returning one row per input row with the document id and its token ``ids``.

    The ids match those of the ``tokenizers`` library with no added special tokens, truncation or padding. Null or
    empty text yields no tokens. ``tokenizer_file`` is a local path or a URI that Spark can read. Only texts longer
    than ``leaf_chars`` characters are shuffled; the rest are encoded as a single chunk.

    ``packed`` returns the ids as binary, four little-endian bytes each, the layout that training data loaders
    memory-map. ``with_decoded`` adds a ``decoded`` column with the output of :func:`decode`, avoiding the second
    Python worker per task that a separate call would need.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(spark, tokenizer_file)
    encoder = broadcast_model(spark, LeafEncoder(tokenizer))
    decoder = broadcast_model(
        spark, _build_decoder(tokenizer) if with_decoded else None
    )
    tokens_type = f"struct<ids: {'binary' if packed else 'array<int>'}{', decoded: string' if with_decoded else ''}>"

    def encode_batch(texts: pa.Array) -> list[np.ndarray]:
        return list(map(encoder.value, texts.to_pylist()))

    def merge_group(group: pa.Table) -> pa.Table:
        tokens = _build_token_array(
            [_merge_tree(group, encoder.value)], packed, decoder.value
        )
        return pa.table({"id": group["id"][:1], "tokens": tokens})

    texts_df = docs.select(F.col(id_col).alias("id"), as_text(text_col).alias("text"))
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    encode_udf = chunked_arrow_udf(
        lambda batch: _build_token_array(encode_batch(batch), packed, decoder.value),
        tokens_type,
    )
    short_df = texts_df.filter(~is_long).select(
        "id", encode_udf("text").alias("tokens")
    )

    # Derive the tree key from the content so it stays stable across task retries.
    tree_key = F.concat_ws(
        ":", F.spark_partition_id(), F.xxhash64("id"), F.sha2("text", 256)
    )
    long_df = texts_df.filter(is_long).withColumn("tree", tree_key)
    leaves_df = long_df.mapInArrow(
        lambda batches: _explode_leaves(batches, leaf_chars),
        StructType([*long_df.schema]).add("leaf", "long"),
    )
    encoded_leaves_df = leaves_df.repartition("tree", "leaf").withColumn(
        "ids", chunked_arrow_udf(encode_batch, "array<int>")("text")
    )
    merged_df = encoded_leaves_df.groupBy("tree").applyInArrow(
        merge_group, short_df.schema.toNullable()
    )
    return short_df.union(merged_df).select(F.col("id").alias(id_col), "tokens.*")


def decode(
    encoded_df: DataFrame, tokenizer_file: str, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``text`` column, matching the ``tokenizers`` library with special tokens kept.

    Null arrays are treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    spark = encoded_df.sparkSession
    decoder = broadcast_model(
        spark, _build_decoder(load_tokenizer(spark, tokenizer_file))
    )

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decoder.value(ids)

    return encoded_df.withColumn(
        "text", F.arrow_udf(decode_batch, "string")(F.coalesce(ids_col, F.array()))
    )


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load the tokenizer on the driver, which ships it to executors so they need no access to the file."""
    if "://" in path:
        tokenizer = Tokenizer.from_str(
            spark.read.text(path, wholetext=True).first().value
        )
    else:
        tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class LeafEncoder(dict):
    """Encoder for a single chunk of text that caches token ids per word when the tokenizer allows it."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        if config["model"]["type"] != "BPE" or config["model"]["dropout"]:
            raise ValueError("the tokenizer must be BPE without dropout")
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.tokenizer = tokenizer
        normalizers = _as_step_list(config["normalizer"], "normalizers")
        splitter, *remaining_steps = _as_step_list(
            config["pre_tokenizer"], "pretokenizers"
        ) or [None]
        self.by_word = (
            splitter in _WORD_SPLITTERS
            and remaining_steps in ([], [_BYTE_LEVEL_CONFIG])
            and all(step in _WORD_NORMALIZERS for step in normalizers)
            and all(token.split() == [token] for token in added_tokens)
        )
        self.knows_plain_words = (
            [splitter, *remaining_steps] == [_LETTER_SPLIT, _BYTE_LEVEL_CONFIG]
            and {"type": "Lowercase"} in normalizers
            and not any(_PLAIN_WORD.fullmatch(token.lower()) for token in added_tokens)
        )
        # Required overlap: more tokens than splitting an added token or a contraction such as 'll can affect.
        self.agreement = 8 + max(map(len, added_tokens), default=0)

    def __call__(self, text: str) -> np.ndarray:
        if not self.by_word:
            return np.frombuffer(self._ids(text), np.int32)
        return np.frombuffer(
            b"".join(map(self.__getitem__, text.encode().split())), np.int32
        )

    def __missing__(self, word: bytes) -> bytes:
        ids = self._word_ids(word.decode())
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _word_ids(self, word: str) -> bytes:
        """Encode a word. Most cache misses are plain words, which skip costly preprocessing and go straight to BPE."""
        if not (
            plain_match := self.knows_plain_words
            and _PLAIN_WORD.fullmatch(word.lower())
        ):
            return self._ids(word)
        if word not in plain_match.groups():
            return self[plain_match[1].encode()] + self[plain_match[2].encode()]
        byte_level_word = (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(_UNPRINTABLE)
        )
        return array(
            "i", [token.id for token in self.tokenizer.model.tokenize(byte_level_word)]
        ).tobytes()

    def _ids(self, text: str) -> bytes:
        return array(
            "i", self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text into ordered leaf chunks.

    Never splits before a combining mark, because normalization can reorder marks over a long distance.
    """
    if len(text) > leaf_chars:
        for split_pos in range(len(text) // 2, len(text)):
            if not unicodedata.category(text[split_pos]).startswith("M"):
                return split_into_leaves(
                    text[:split_pos], leaf_chars
                ) + split_into_leaves(text[split_pos:], leaf_chars)
    return [text]


def merge_encodings(
    leaves: Sequence[EncodedChunk], encoder: LeafEncoder
) -> EncodedChunk:
    """Merge consecutive encoded chunks into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(leaves[:middle], encoder)
    right = merge_encodings(leaves[middle:], encoder)
    width = _INITIAL_WINDOW_CHARS
    while (ids := _merge_at_boundary(left, right, width, encoder)) is None:
        width *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedChunk, right: EncodedChunk, width: int, encoder: LeafEncoder
) -> np.ndarray | None:
    """Merge two chunks by re-encoding ``width`` characters on each side, or return None if that is too narrow.

    Each side of the window is also encoded separately. Those ids align with their chunk's ids from the boundary
    outward, and with the window's ids from its edge inward. Where the two aligned ranges overlap, the chunk and the
    window have identical tokens, and BPE encodings can be spliced safely at a shared token.
    """
    tail = left.text[-width:]
    head = right.text[:width]
    window_ids = encoder(tail + head)
    tail_ids = encoder(tail)
    head_ids = encoder(head)
    start = _common_prefix_length(window_ids, tail_ids)
    end = len(window_ids) - _common_prefix_length(
        window_ids[start:][::-1], head_ids[::-1]
    )
    left_trim = len(tail_ids) - start
    right_trim = len(head_ids) - (len(window_ids) - end)

    left_matches = (
        _common_prefix_length(left.ids[::-1], tail_ids[::-1]) - left_trim
        >= encoder.agreement
    )
    right_matches = (
        _common_prefix_length(right.ids, head_ids) - right_trim >= encoder.agreement
    )
    if (left_matches or width >= len(left.text)) and (
        right_matches or width >= len(right.text)
    ):
        return np.concatenate(
            [
                left.ids[: len(left.ids) - left_trim],
                window_ids[start:end],
                right.ids[right_trim:],
            ]
        )
    return None


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def _explode_leaves(
    batches: Iterable[pa.RecordBatch], leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    """Explode each document into one row per leaf chunk.

    Tree keys get an occurrence number, so duplicate rows form separate groups and are merged independently.
    """
    key_counts = Counter()
    for batch in batches:
        schema = batch.schema.append(pa.field("leaf", pa.int64()))
        for row_idx in range(len(batch)):
            [row] = batch[row_idx : row_idx + 1].to_pylist()
            key_counts[row["tree"]] += 1
            row["tree"] += f":{key_counts[row['tree']]}"
            leaves = [
                row | {"text": text, "leaf": i}
                for i, text in enumerate(split_into_leaves(row["text"], leaf_chars))
            ]
            yield pa.RecordBatch.from_pylist(leaves, schema)


def _merge_tree(tree: pa.Table, encoder: LeafEncoder) -> np.ndarray:
    tree = tree.sort_by("leaf")
    leaves = [
        EncodedChunk(text.as_py(), ids.values.to_numpy())
        for text, ids in zip(tree["text"], tree["ids"], strict=True)
    ]
    return merge_encodings(leaves, encoder).ids


def _build_token_array(
    encodings: list[np.ndarray],
    packed: bool,
    decoder: Callable[[pa.Array], pa.Array] | None,
) -> pa.Array:
    ids = pa.array(encodings, pa.list_(pa.int32()))
    fields = {"ids": ids}
    if packed:
        fields["ids"] = binary_array(
            ids.flatten().to_numpy().astype("<u4"), 4 * ids.value_lengths().to_numpy()
        )
    if decoder:
        fields["decoded"] = decoder(ids)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _as_step_list(component: dict | None, sequence_key: str) -> list[dict]:
    """Return a tokenizer config component as a list of steps, whether it is missing, a single step or a sequence."""
    return component.get(sequence_key, [component]) if component else []


def _build_decoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of token ids into strings.

    A tokenizer with no decoder just joins its tokens with spaces, which is much faster in Arrow.
    """
    tokens = pa.array(
        [
            tokenizer.id_to_token(i)
            for i in range(max(tokenizer.get_vocab().values()) + 2)
        ]
    )
    in_vocab = tokens.is_valid().to_numpy(zero_copy_only=False)
    native_decoder = tokenizer if tokenizer.decoder else None

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(tokens) - 1)
        invalid_indices = np.flatnonzero(~in_vocab[ids])
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        ids, offsets = np.delete(ids, invalid_indices), offsets - np.searchsorted(
            invalid_indices, offsets
        )
        if native_decoder:
            texts = [
                native_decoder.decode(row.tolist(), skip_special_tokens=False)
                for row in np.split(ids, offsets[1:-1])
            ]
            return pa.array(texts)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(ids)), " ")

    return lambda id_lists: pa.concat_arrays(
        [decode_batch(id_lists[i : i + 64]) for i in range(0, len(id_lists), 64)]
    )
