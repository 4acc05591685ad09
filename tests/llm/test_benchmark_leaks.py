"""Test that the pipeline's decontamination stage fits on all of its input documents. All texts are synthetic."""

import pytest

import corpus_pipeline
from aquifold.runtime import create_local_table
from tests.llm.test_latent_space import (
    ITEM_TEXT,
    NUM_PASSAGES,
    long_documents,
    record_svd_fits,
)


def test_decontamination_stage_fits_svd_on_all_passages(spark, monkeypatch, tmp_path):
    (docs, benchmark), svd_fits = long_documents(spark), record_svd_fits(monkeypatch)
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    contaminated_df = create_local_table(
        spark, [(-1, ITEM_TEXT)], "doc_id bigint, text string"
    )
    clean_df = corpus_pipeline.remove_benchmark_leaks(
        spark, docs.union(contaminated_df), str(tmp_path)
    )
    assert sorted(row.doc_id for row in clean_df.select("doc_id").collect()) == list(
        range(150)
    )
    assert svd_fits == [(NUM_PASSAGES + 2, pytest.approx(2))]
