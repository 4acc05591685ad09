"""Test the corpus queries against their reference SQL, and the pipeline end to end."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from aquifold.llm import queries, queries_sql
from tests.llm.corpora import replace_random_words, random_words, words


@pytest.mark.parametrize(
    "name", ["jaccard_components", "repeated_word_removal", "top_inner_products"]
)
def test_query_matches_reference_sql(spark, small, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{small}/{table}.parquet'")
    expected = connection.sql(getattr(queries_sql, name.upper()))
    actual = getattr(queries, name)(spark, small)
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())


def write_input_tables(data_dir, texts, labels, benchmark_items):
    def make_ids(rows):
        return pa.array(range(len(rows)), pa.int64())

    docs = pa.table(
        {
            "doc_id": make_ids(texts),
            "text": pa.array(texts, pa.string()),
            "score": pa.nulls(len(texts), "int8"),
        }
    )
    pq.write_table(pa.concat_tables([docs, docs[:3]]), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": make_ids(labels), "toxic": pa.array(labels, pa.int32())}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "item_id": make_ids(benchmark_items),
                "text": pa.array(benchmark_items, "string"),
            }
        ),
        data_dir / "benchmark.parquet",
    )


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    # Use synthetic words as placeholders for toxic terms and for a benchmark item.
    vocabulary = words(rng, 2000)
    toxic_terms = words(rng, 4)
    benchmark_item = words(rng, 25)
    passage = words(rng, 60)
    token_lists = [
        random_words(rng, vocabulary, 120) + toxic_terms * (doc_id % 4 == 0)
        for doc_id in range(120)
    ]
    token_lists += [
        token_lists[1],
        replace_random_words(rng, token_lists[2], 1),
        words(rng, 50) + benchmark_item,
        words(rng, 50) + passage,
        passage,
    ]
    token_lists += [[*passage, "end"]]
    labels = [int(doc_id % 4 == 0) for doc_id in range(100)]
    write_input_tables(
        tmp_path,
        [*map(" ".join, token_lists), None, "", " ".join(words(rng, 150_000))],
        labels,
        [" ".join(benchmark_item)],
    )

    lengths = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert sorted(lengths) == [
        *(doc_id for doc_id in range(120) if doc_id % 4),
        123,
        126,
        127,
        128,
    ]
    assert lengths[126] == lengths[127] == 1 and lengths[128] > 150_000


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_input_tables(tmp_path, [], [], ["an item that no document can hold"])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
