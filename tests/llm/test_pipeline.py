import json

import pytest

import corpus_pipeline
from hazeline.operators.frames import create_local_df
from tests.stops import stopped_at_record

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ("rejected", "score", "key", "leaks", "secrets", "ids")


@pytest.fixture
def clean(sample):
    """Return 60 English texts with no lines in common."""
    lines = sorted(
        {
            line
            for doc in sample("documents")
            if doc["lang"] == "en"
            for line in doc["text"].splitlines()
        }
    )
    lines = [
        line
        for line in lines
        if line.isascii() and line.translate(str.maketrans("", "", " .,")).isalpha()
    ]
    return ["\n".join(lines[n::60][:12]) for n in range(60)]


def test_resumes_after_interruption_and_reruns_when_input_changes(
    spark, tmp_path, documents, monkeypatch
):
    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def run_and_collect_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        )

    stage_calls = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(1)]
    )
    documents(["a", "b", "c"]).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with stopped_at_record(corpus_pipeline, 2):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [2] and stage_calls == [
        0,
        1,
        1,
    ]
    record = json.loads((tmp_path / "out" / "without_1.json").read_text())
    assert (record["table"], record["read"], record["kept"]) == ("without_1-2", 2, 1)

    documents(["d"], [7]).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    assert run_and_collect_ids() == [2, 7] and stage_calls == [0, 1, 1, 0, 1]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 2, 2]),
        ("near_dedup", [None, 0, 2]),
        ("decontamination", [None, 0, 1, 2, 2]),
        ("secret_scan", [None, 0, 1, 2, 2]),
        ("bpe_encoding", [None, 0, 1, 2, 2]),
    ],
)
def test_stage_handles_nulls_and_long_text(spark, sample_dir, clean, name, kept):
    rows = [
        (None, " ".join(clean[1:]) * 5, "en"),
        (0, None, "en"),
        (1, "", None),
        *[(2, clean[0], None)] * 2,
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string, lang string")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir).collect()
    assert sorted((row.doc_id for row in result), key=repr) == sorted(kept, key=repr)
