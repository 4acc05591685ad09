"""Queries that run the corpus operators on a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Texts and token ids are reported as digests, so the results of two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.llm.collocations import (
    get_top_per_language,
    mine_frequent_phrases,
    score_collocations,
)
from aquifold.llm.decontamination import find_contamination
from aquifold.llm.embedding_duplicates import find_near_duplicate_embeddings
from aquifold.llm.frames import stored
from aquifold.llm.language_id import fit_language_model, identify_languages
from aquifold.llm.near_duplicates import JaccardJoin
from aquifold.llm.packing import pack, tokenize_into_pieces
from aquifold.llm.repeated_bytes import remove_repeated_bytes
from aquifold.llm.repeated_words import remove_repeated_words
from aquifold.llm.sharding import assign_shards
from aquifold.llm.toxicity import score_toxicity
from aquifold.llm.url_filters import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from aquifold.llm.vector_search import VectorIndex, quantise
from aquifold.runtime import create_local_table
from aquifold.sources.tables import table_path

CRAWL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the sequence and offset of each piece."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).components()


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and return removal statistics per document."""
    cleaned = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+", " ")
    )
    return stored(
        cleaned.select(
            "doc_id",
            "n_words",
            "n_removed",
            F.sha2(normalised_text, 256).alias("kept_sha256"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a verbatim or paraphrased benchmark item, along with its best match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    cleaned = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), length=100
    )
    summary_cols = F.size("spans").cast("long").alias("n_spans"), F.sha2(
        "kept", 256
    ).alias("kept_sha256")
    return stored(cleaned.select("doc_id", "n_bytes", "n_removed", *summary_cols))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    # Adding a shard recomputes all byte-balanced boundaries, so a document has no fixed target shard.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs.select("doc_id", "text", checksum), shards=16)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest examples, holding out 20% of labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(5, 0)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, labels.filter(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for each embedding whose id is a multiple of 50."""
    vectors = stored(quantise(read_corpus_table(spark, data_dir, "embeddings")))
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, holding out 25% of documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = stored(
        identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by CRAWL_RULES, which also apply through redirects and canonical links."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_table(spark, CRAWL_RULES, RULE_SCHEMA),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate cluster, using a cosine similarity of at least 0.9."""
    return find_near_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    ).vectors


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 highest-scoring bigram and trigram collocations that occur at least ten times."""
    counts = mine_frequent_phrases(
        read_corpus_table(spark, data_dir, "documents")
    ).counts
    return get_top_per_language(score_collocations(counts), top=2000)
