import pytest

from hazeline.llm.__main__ import main
from hazeline.llm.sharding import read_shards


def test_help_lists_only_corpus_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in ("nearest_embeddings", "page_texts", "repeated_passages")
    )
    assert "read_table" not in help_text and "surface_aqi_job" not in help_text


def test_job_accepts_options_and_writes_outputs(spark, tmp_path, documents, out_dir):
    documents(["text"] * 40).write.parquet(f"{tmp_path}/documents.parquet")
    main(["document_shards", str(tmp_path), out_dir, "--n-shards", "3"])
    report = spark.read.parquet(f"{out_dir}/results/document_shards.parquet").collect()
    assert {row.shard for row in report} == {0, 1, 2}
    assert read_shards(spark, f"{out_dir}/shards").count() == len(report) == 40
