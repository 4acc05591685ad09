"""Pipeline that turns raw documents into packed training sequences using the `aquifold.llm` operators.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Every stage except the last returns
the retained documents with their input schema. All stages drop rows with a null ID, deduplicate by ID, accept null,
empty and very long texts, and break ties by the smallest ID. Extra columns never affect the result, regardless of
their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.llm.decontamination import drop_contaminated
from aquifold.llm.frames import stored
from aquifold.llm.near_duplicates import drop_near_duplicates
from aquifold.llm.packing import pack, tokenize_into_pieces
from aquifold.llm.queries import read_corpus_table
from aquifold.llm.repeated_words import drop_repeated_words
from aquifold.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, using the labelled documents as training data."""
    return drop_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each connected component, linking documents at 80% five-word shingle similarity."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence. Drop documents that lose all words."""
    return drop_repeated_words(docs, window=50)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with its position, token IDs and their checksum."""
    packed_df = pack(tokenize_into_pieces(docs))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
