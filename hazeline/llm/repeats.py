"""Exact substring deduplication: use suffix sorting to remove every passage that occurs more than once in a corpus.

A window is the first ``min_bytes`` of a suffix. A byte is removed if a window covering it shares a suffix array bucket
with another window. Shuffling one row per suffix would move many times the corpus size, so the sort has two stages:

1. Spark buckets the windows by their anchor, a q-gram they contain. As in any suffix sort, a singleton bucket (here,
   a single run of windows) needs no further sorting. This resolves most of the corpus without shuffling its text.
2. The text segments of the remaining runs are shuffled to their buckets and fully sorted by bucket-pointer refinement.
   A bucket too large for one task is first split using longer anchors that include the grams at later offsets.

Both stages emit only unique windows, and the duplicates are their complement. Even a passage that makes up a third of
the corpus is therefore pre-aggregated before each shuffle and never joined back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import (
    as_bytes,
    binary_array,
    flatten_bytes,
    chunked_arrow_udf,
    parts,
    concat_ranges,
    run_starts,
    prefix_sums,
    rebatch_by_group,
)
from hazeline.llm.suffix_buckets import AnchorRuns, find_anchor_runs, bucket_pointers
from hazeline.operators.joins import lookup_join
from hazeline.storage import materialize
from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# Documents are keyed by a hash of the text, plus a hash of the id to distinguish duplicates.
_DOCUMENT_KEYS = ["text_hash", "id_hash"]
# A run of windows is packed into one long: start offset in the high 32 bits, window count in the low 32 bits.
_RUNS_SCHEMA = "text_hash long, id_hash int, run long"


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    max_bucket: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate substrings and return each input row's id, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. Spans are maximal, from ``start`` to ``end`` (exclusive). They may split a multibyte
    character, so ``kept`` is binary; decode it with ``make_valid_utf8``. Duplicate rows count as separate
    occurrences. Texts shorter than ``min_bytes`` are unchanged, and longer texts are searched without truncation.

    ``max_bucket`` limits the number of runs that a task sorts together and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(F.col(id_col).alias("id"), as_bytes(text_col).alias("text"))
    texts = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "id_hash": F.hash("id")}
    )

    runs = texts.mapInArrow(
        lambda batches: _extract_runs(batches, min_bytes),
        f"{_RUNS_SCHEMA}, anchor long, weight int",
    )
    singleton_runs, skewed_anchors = _find_singleton_runs_and_skewed_anchors(
        runs, max_bucket
    )
    texts = texts.join(singleton_runs, _DOCUMENT_KEYS, "left")

    # Run boundaries depend on the preceding rows, so sort to keep them deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(*_DOCUMENT_KEYS)
    segments = sorted_texts.mapInArrow(
        lambda batches: _extract_segments(batches, min_bytes),
        f"{_RUNS_SCHEMA}, anchor long, piece binary",
    )
    segments = lookup_join(segments, skewed_anchors, ["anchor"], "left")
    weighted = segments.withColumn("weight", F.lit(1).cast("long"))
    unique_df = _find_unique_runs(weighted.filter("crowded IS NULL"), min_bytes)
    if skewed_anchors.count():
        unique_df = unique_df.union(
            _find_unique_runs(
                _split_skewed_buckets(
                    weighted.filter("crowded"), min_bytes, max_bucket
                ),
                min_bytes,
            )
        )

    texts_with_runs = texts.join(
        unique_df.groupBy(*_DOCUMENT_KEYS).agg(F.collect_list("run").alias("refined")),
        _DOCUMENT_KEYS,
        "left",
    )
    deduplicated = chunked_arrow_udf(
        lambda text, unique_runs: _remove_duplicate_spans(text, unique_runs, min_bytes),
        "struct<spans: array<struct<start: long, end: long>>, kept: binary>",
    )(
        "text",
        F.concat(F.coalesce("alone", F.array()), F.coalesce("refined", F.array())),
    )
    return texts_with_runs.select(
        F.col("id").alias(id_col),
        F.octet_length("text").cast("long").alias("n_bytes"),
        deduplicated["spans"].alias("spans"),
        deduplicated["kept"].alias("kept"),
    )


def _find_singleton_runs_and_skewed_anchors(
    runs: DataFrame, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Find each document's singleton-bucket runs (``alone``) and the anchors of oversized buckets in one pass."""
    buckets = _sum_weights_by_key(runs, "anchor")
    is_singleton = F.col("weight") == 1
    by_document_or_anchor = buckets.filter(
        is_singleton | (F.col("weight") > max_bucket)
    ).groupBy(
        *[F.when(is_singleton, F.col(name)).alias(name) for name in _DOCUMENT_KEYS],
        F.when(~is_singleton, F.col("anchor")).alias("anchor"),
    )
    aggregated = materialize(
        by_document_or_anchor.agg(F.collect_list("run").alias("alone"))
    )
    skewed_anchors = materialize(
        aggregated.filter("anchor IS NOT NULL").select(
            "anchor", F.lit(True).alias("crowded")
        )
    )
    return aggregated.filter("anchor IS NULL").drop("anchor"), skewed_anchors


def _sum_weights_by_key(runs: DataFrame, *keys: str) -> DataFrame:
    """Sum ``weight`` by key. When the total is 1, the other columns identify the source run."""
    source_cols = [F.max(name).alias(name) for name in (*_DOCUMENT_KEYS, "run")]
    return runs.groupBy(*keys).agg(F.sum("weight").alias("weight"), *source_cols)


def _find_unique_runs(segments: DataFrame, window_size: int) -> DataFrame:
    buckets = segments.select(
        *_DOCUMENT_KEYS, "run", "anchor", "piece", "weight"
    ).repartition("anchor")
    return buckets.sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _find_unique_windows(batches, window_size), _RUNS_SCHEMA
    )


def _split_skewed_buckets(
    segments: DataFrame, window_size: int, max_bucket: int
) -> DataFrame:
    """Redistribute the distinct segments of oversized buckets into buckets small enough for a task to sort.

    An anchor nearly as long as the window separates windows that only partly overlap a frequent passage. If a bucket is
    still oversized, the whole window becomes the anchor, so only duplicates share a bucket and collapse into one row.
    """

    def rebucket(anchor_size: int, df: DataFrame) -> DataFrame:
        sorted_df = df.select(
            *_DOCUMENT_KEYS, "run", "piece", "weight"
        ).sortWithinPartitions("piece")
        schema = f"{_RUNS_SCHEMA}, anchor long, piece binary, weight long"
        return _sum_weights_by_key(
            sorted_df.mapInArrow(
                lambda batches: _split_segments(batches, window_size, anchor_size),
                schema,
            ),
            "anchor",
            "piece",
        )

    rebucketed = rebucket(
        window_size - window_size // 12, _sum_weights_by_key(segments, "piece")
    )
    skewed_anchors = (
        rebucketed.groupBy("anchor").count().filter(F.col("count") > max_bucket)
    )
    rebucketed = rebucketed.join(skewed_anchors, "anchor", "left")
    return (
        rebucketed.filter("count IS NULL")
        .drop("count")
        .unionByName(rebucket(window_size, rebucketed.filter("count > 0")))
    )


def _extract_runs(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of every document. Periodic runs get weight 2 so they are never assumed unique without a check."""
    for docs in (batch[part] for batch in batches for part in parts(batch["text"])):
        data, offsets = flatten_bytes(docs["text"])
        for runs in find_anchor_runs(
            data, offsets[:-1], _window_ends(offsets, window_size), window_size
        ):
            columns = _build_run_columns(
                docs,
                runs.owners,
                runs.starts - offsets[runs.owners],
                runs.ends - runs.starts,
            )
            yield pa.record_batch(
                columns
                | {"anchor": runs.anchors, "weight": runs.periodic + np.int32(1)}
            )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs in non-singleton buckets, each with the text segment (``piece``) that its windows cover."""
    for docs in (batch[part] for batch in batches for part in parts(batch["text"])):
        data, offsets = flatten_bytes(docs["text"])
        doc_idx, starts, ends = _complement_window_ranges(
            offsets, docs["alone"], window_size
        )
        sizes = ends - starts + window_size - 1
        passages = data[concat_ranges(starts, sizes)]
        passage_starts = prefix_sums(sizes)[:-1]
        shifts = starts - offsets[doc_idx] - passage_starts
        for runs in find_anchor_runs(
            passages, passage_starts, passage_starts + ends - starts, window_size
        ):
            columns = _build_run_columns(
                docs,
                doc_idx[runs.owners],
                runs.starts + shifts[runs.owners],
                runs.ends - runs.starts,
            )
            yield pa.record_batch(
                columns | _build_segment_columns(passages, runs, window_size)
            )


def _split_segments(
    batches: Iterable[pa.RecordBatch], window_size: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into shorter ones whose windows share an anchor of ``anchor_size`` bytes."""
    for segments in (
        batch[part] for batch in batches for part in parts(batch["piece"])
    ):
        data, offsets = flatten_bytes(segments["piece"])
        shifts = (segments["run"].to_numpy() >> 32) - offsets[:-1]
        for runs in find_anchor_runs(
            data,
            offsets[:-1],
            _window_ends(offsets, window_size),
            window_size,
            anchor_size,
        ):
            columns = _build_run_columns(
                segments,
                runs.owners,
                runs.starts + shifts[runs.owners],
                runs.ends - runs.starts,
            )
            yield pa.record_batch(
                columns
                | _build_segment_columns(data, runs, window_size)
                | {"weight": segments["weight"].take(runs.owners)}
            )


def _build_segment_columns(
    data: np.ndarray, runs: AnchorRuns, window_size: int
) -> dict:
    sizes = runs.ends - runs.starts + window_size - 1
    return {
        "anchor": runs.anchors,
        "piece": binary_array(data[concat_ranges(runs.starts, sizes)], sizes),
    }


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort complete buckets and yield the runs of unique windows. Identical segments are sorted only once."""
    for segments in rebatch_by_group(batches, ["anchor"]):
        segment_codes = pc.dictionary_encode(segments["piece"]).indices
        _, distinct_idx = np.unique(segment_codes, return_index=True)
        counts = np.bincount(segment_codes, segments["weight"].to_numpy())
        anchors = segments["anchor"].to_numpy()[distinct_idx]
        needs_sort = np.isin(anchors, anchors[counts == 1])
        if not needs_sort.any():
            continue
        segments = segments.take(distinct_idx[needs_sort])
        counts = counts[needs_sort]

        data, offsets = flatten_bytes(segments["piece"])
        segment_idx = np.repeat(np.arange(len(segments)), np.diff(offsets))
        suffix_lengths = offsets[1:][segment_idx] - np.arange(len(data))
        window_starts = np.flatnonzero(suffix_lengths >= window_size)
        pointers = bucket_pointers(data, suffix_lengths, window_size)[window_starts]
        unique_starts = window_starts[
            np.bincount(pointers, counts[segment_idx[window_starts]])[pointers] == 1
        ]

        run_start_idx = run_starts(
            unique_starts - np.arange(len(unique_starts)), segment_idx[unique_starts]
        )
        row_idx = segment_idx[unique_starts[run_start_idx]]
        starts = (
            (segments["run"].to_numpy()[row_idx] >> 32)
            + unique_starts[run_start_idx]
            - offsets[row_idx]
        )
        yield pa.record_batch(
            _build_run_columns(
                segments,
                row_idx,
                starts,
                np.diff(run_start_idx, append=len(unique_starts)),
            )
        )


def _remove_duplicate_spans(
    texts: pa.Array, unique_runs: pa.Array, window_size: int
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    doc_idx, starts, ends = _complement_window_ranges(offsets, unique_runs, window_size)
    ends = ends + window_size - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    kept_bytes = binary_array(
        data[keep_mask], np.diff(offsets - prefix_sums(ends - starts)[span_offsets])
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, spans), kept_bytes], ["spans", "kept"]
    )


def _complement_window_ranges(
    offsets: np.ndarray, runs: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index and flat-buffer start and end of each window range not covered by ``runs``."""
    packed = runs.flatten().to_numpy()
    run_offsets = np.repeat(offsets[:-1], runs.value_lengths().fill_null(0)) + (
        packed >> 32
    )
    starts = np.sort(
        np.concatenate([offsets[:-1], run_offsets + (packed & 0xFFFFFFFF)])
    )
    ends = np.sort(np.concatenate([run_offsets, _window_ends(offsets, window_size)]))
    starts, ends = starts[starts < ends], ends[starts < ends]
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def _window_ends(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return each document's exclusive upper bound on the start offset of a full window."""
    return np.maximum(offsets[:-1], offsets[1:] - window_size + 1)


def _build_run_columns(
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> dict:
    return {name: source[name].take(row_idx) for name in _DOCUMENT_KEYS} | {
        "run": starts << 32 | n_windows
    }
