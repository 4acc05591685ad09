"""Test materialised pipeline steps and duplicate fingerprint detection."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from aquifold.llm import fingerprints
from aquifold.llm.frames import (
    corpus_settings,
    interim_tables,
    stored,
    stored_step,
    select_texts,
)
from aquifold.runtime import run_concurrently

RECORD_DTYPE = np.dtype([("key", "<i8"), ("doc_id", "<i8")])


def test_stored_step_deletes_only_its_own_interim_tables(spark):
    tables = [stored(spark.range(3))]

    @stored_step
    def double_ids():
        tables.append(stored(tables[0].selectExpr("2 * id AS id")))
        return tables[1]

    tables.append(double_ids())
    assert [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables
    ] == [True, False, True]
    assert sorted(row.id for row in tables[2].collect()) == [0, 2, 4]


def test_interim_tables_context_keeps_only_retained_tables(spark):
    with interim_tables() as retain:
        tables = [stored(spark.range(3)), retain(spark.range(2))]
    assert [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables
    ] == [False, True]


def test_session_config_is_restored_after_concurrent_steps_and_errors(spark, configure):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_conf = spark.conf.getAll
    docs = spark.range(9).selectExpr("id AS doc_id", "'a' AS text")
    run_concurrently(spark, {i: lambda: stored(select_texts(docs)) for i in range(4)})
    with pytest.raises(ZeroDivisionError), corpus_settings(spark):
        stored(docs)
        assert spark.conf.get(conf_key) == str(8 << 20)
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf

    configure(conf_key, "12345")
    with corpus_settings(spark):
        assert spark.conf.get(conf_key) == "12345"


def test_finds_duplicate_fingerprints_with_skewed_keys(spark, any_size):
    def fingerprint(batch):
        ids = batch["doc_id"].to_numpy()
        return np.rec.fromarrays(
            [np.where(ids % 3, ids * ids % 20_011 - 9000, 7), ids], RECORD_DTYPE
        )

    docs = spark.range(12_000).selectExpr("id AS doc_id", "'' AS text")
    records = fingerprint(docs.toArrow()).tolist()
    key_counts = Counter(key for key, _ in records)
    actual = fingerprints.find_duplicate_fingerprints(
        docs, fingerprint, RECORD_DTYPE, len(records)
    ).collect()
    assert sorted(actual) == sorted(
        record for record in records if key_counts[record[0]] > 1
    )
