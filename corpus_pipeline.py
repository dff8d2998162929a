"""Prepare tokenized training data from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

``DATA_DIR`` contains the ``documents`` and ``benchmark`` tables. Each stage reads the previous stage's output and is
checkpointed to Parquet, so a lost executor or an interrupted run only requires recomputing the current stage.

Every stage processes texts of any length without truncation and returns an empty table for empty input. All stages
except the last pass through their input columns, regardless of name, and preserve nulls.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from hashlib import sha256
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import bpe
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.jobs import default_tokenizer, read_table
from hazeline.llm.language import drop_unknown_languages
from hazeline.llm.secret_scan import (
    fit_secret_model,
    extract_labelled_tokens,
    redact_secrets,
)
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.session import build_session
from hazeline.sources.tables import Tables
from hazeline.storage import exists, join_path, new_run_folder, read_json, write_json


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the ``lang`` column.

    Null and empty texts are dropped. Documents with a null ``lang`` are excluded from training but are still scored.
    Duplicate rows are all kept or all dropped, regardless of length. Other columns are unchanged.
    """
    return drop_unknown_languages(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Full texts are compared, and null and empty texts count as duplicates of each other. Null ids sort last, ties are
    broken by hash, and identical rows are kept once. Other columns are unchanged.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text, verbatim or with a few words changed.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped. Other columns are unchanged.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials of any length with a redaction marker. No rows are dropped, and null texts stay null.

    If present, ``n_chars`` is recomputed from the redacted text. Other columns are unchanged.
    """
    redacted = redact_secrets(docs, fit_secret_model(extract_labelled_tokens(docs)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the token ``ids``, the ``decoded`` text and ``n_tokens``.

    Null and empty texts produce no tokens. Very long texts are encoded in parallel. Duplicate rows are preserved.
    """
    return bpe.encode(docs, default_tokenizer(), with_decoded=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to ``out_dir`` or a new directory on shared storage.

    Each completed stage writes a ``<name>.json`` manifest with its table name and input and output row counts. A rerun
    with the same ``out_dir`` resumes after the last completed stage, or restarts if the input files have changed.
    Changing a stage's settings, code or tokenizer reruns it and all downstream stages. Tables are never overwritten:
    the first attempt writes ``<name>.parquet``, the next ``<name>-2.parquet``.
    """
    out_dir = out_dir or new_run_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    inputs = [
        Tables(spark, sf_dir).fingerprint(table) for table in ("documents", "benchmark")
    ]
    input_count = docs.count()
    for name, stage in STAGES:
        inputs = [*inputs, _stage_fingerprint(spark, stage)]
        manifest_path = join_path(out_dir, f"{name}.json")
        manifest = read_json(spark, manifest_path)
        if manifest is None or manifest["inputs"] != inputs:
            table = _next_available_table_name(spark, out_dir, name)
            stage(spark, docs, sf_dir).write.parquet(
                join_path(out_dir, f"{table}.parquet")
            )
            output_count = read_table(spark, out_dir, table).count()
            manifest = {
                "inputs": inputs,
                "table": table,
                "read": input_count,
                "kept": output_count,
            }
            write_json(spark, manifest_path, manifest)
        docs = read_table(spark, out_dir, manifest["table"])
        input_count = manifest["kept"]
        inputs = [*inputs, manifest["table"]]
    return docs


def _stage_fingerprint(spark: SparkSession, stage: Callable) -> str:
    """Hash the source of the stage and the operator modules it calls, which together define all of its settings."""
    modules = {
        inspect.getmodule(value)
        for value in inspect.getclosurevars(stage).globals.values()
    }
    sources = sorted(
        inspect.getsource(module)
        for module in modules
        if module and module.__package__ == bpe.__package__
    )
    vocabulary = (
        bpe.load_tokenizer(spark, default_tokenizer()).to_str()
        if stage is tokenize
        else None
    )
    return sha256(
        repr([inspect.getsource(stage), sources, vocabulary]).encode()
    ).hexdigest()


def _next_available_table_name(spark: SparkSession, out_dir: str, name: str) -> str:
    candidates = (f"{name}-{attempt}" if attempt > 1 else name for attempt in count(1))
    return next(
        table
        for table in candidates
        if not exists(spark, join_path(out_dir, f"{table}.parquet"))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
