"""Extract collocations, using Toivonen's (1996) algorithm to mine frequent phrases.

1. Mine a sample of the documents at a lowered threshold to generate candidate phrases.
2. Scan all documents to get exact counts for the candidates and their negative border. The negative border contains
   every non-candidate phrase whose subphrases are all candidates.
3. A frequent phrase in the negative border is a miss: longer phrases containing it may not have been counted. Add the
   misses to the candidates and run another pass that counts only the new phrases. Stop when a pass has no misses.

Sampling only affects which pass counts a phrase, never the result. Candidates are broadcast as a Bloom filter of
bounded size. Counts are pre-aggregated in each task, so very common phrases do not cause bucket skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import sum_or_zero, to_wide_decimal
from aquifold.kernels.arrays import group_indices_by_value
from aquifold.llm.frames import broadcast_join_if_small, stored, select_texts
from aquifold.llm.kernels.batches import Batches, release_memory, iter_text_slices
from aquifold.llm.kernels.phrases import (
    PhraseBloomFilter,
    merge_counts,
    count_phrases,
    serialize_counts,
    hash_phrases,
    deserialize_counts,
)
from aquifold.operators.joins import lookup_join
from aquifold.operators.rows import union_all
from aquifold.runtime import repartition_by_keys, choose_partition_count

UNDETERMINED_LANG = "und"
# Approximate bytes of input text whose phrase counts are aggregated in one bucket.
BUCKET_BYTES = 8 << 20
MAX_FILTER_BYTES = 32 << 20

_TEXT_BYTES_PER_FILTER_BYTE = 256
_TEXT_BATCH_BYTES = 4 << 20
_ENTRY_BATCH_SIZE = 2_000_000
_MERGE_FAN_IN = 8
# A sampled phrase becomes a candidate at this fraction of the count expected of a frequent phrase.
_SAMPLE_THRESHOLD_FACTOR = 0.8


@dataclass(frozen=True)
class MiningSettings:
    """A phrase of up to `max_words` words is frequent if it occurs at least `min_count` times in one language.

    `sample_share` is the fraction of documents sampled to generate candidates; final counts use all documents.
    """

    min_count: int = 10
    max_words: int = 3
    sample_share: float = 0.05

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or not 0 <= self.sample_share <= 1:
            raise ValueError(
                "min_count must be at least 1, max_words at least 2, and sample_share between 0 and 1"
            )


class FrequentPhrases(NamedTuple):
    """Phrase `counts` (lang, phrase, words, count) and the number of full `passes`. The empty phrase counts all words."""

    counts: DataFrame
    passes: int


def _run_counting_pass(
    texts: DataFrame,
    total_bytes: float,
    min_count: int,
    max_words: int,
    current_filter: Broadcast,
    previous_filter: Broadcast | None,
) -> DataFrame:
    """Scan the texts and return the frequent phrases covered by `current_filter` but not by `previous_filter`."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        candidates = PhraseBloomFilter(current_filter.value)
        previous_candidates = previous_filter and PhraseBloomFilter(
            previous_filter.value
        )
        for batch in iter_text_slices(batches, _TEXT_BATCH_BYTES):
            for _, rows in group_indices_by_value(
                batch["lang"].dictionary_encode().indices.to_numpy()
            ):
                lang, salt, num_buckets = (
                    batch[name][rows[0]] for name in ("lang", "salt", "buckets")
                )
                counts = count_phrases(
                    batch["text"].take(rows),
                    salt.as_py(),
                    max_words,
                    candidates,
                    previous_candidates,
                )
                serialized = serialize_counts(counts, num_buckets.as_py())
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(serialized["bucket"])), **serialized}
                )

    def merge_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(deserialize_counts(batch))
            if sum(map(len, buffered[1:])) > _ENTRY_BATCH_SIZE:
                buffered = [merge_counts(buffered)]
        totals = merge_counts(buffered)
        frequent = totals.filter(totals["count"].to_numpy() >= min_count)
        yield from frequent.add_column(
            0, "lang", pa.repeat(key[0], len(frequent))
        ).to_batches()
        release_memory()

    partial_counts = texts.mapInArrow(
        count_partition,
        "lang string, bucket bigint, entries bigint, size bigint, content binary",
    )
    buckets = repartition_by_keys(
        partial_counts, "lang", "bucket", size=total_bytes
    ).groupBy("lang", "bucket")
    totals = buckets.applyInArrow(
        merge_bucket, "lang string, phrase binary, count bigint"
    )
    phrase = F.col("phrase").cast("string")
    return stored(
        totals.select(
            "lang",
            phrase,
            F.regexp_count(phrase, F.lit("[^ ]+")).alias("words"),
            "count",
        )
    )


def _add_to_bloom_filter(bitset: np.ndarray, phrases: DataFrame) -> np.ndarray:
    """Return a copy of the Bloom filter with `phrases` added. Collects at most one row per 64-bit limb."""
    num_limbs = len(bitset)

    def compute_bitmasks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_phrases(batch["phrase"], batch["salt"].to_numpy())
            yield pa.record_batch(
                list(PhraseBloomFilter.marks(hashes, num_limbs)), ["limb", "bits"]
            )

    bitmasks = phrases.select("phrase", F.xxhash64("lang").alias("salt")).mapInArrow(
        compute_bitmasks, "limb bigint, bits bigint"
    )
    limb_indices, bits = (
        column.to_numpy()
        for column in bitmasks.groupBy("limb").agg(F.bit_or("bits")).toArrow()
    )
    updated = bitset.copy()
    updated[limb_indices] |= bits
    return updated


def mine_frequent_phrases(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> FrequentPhrases:
    """Return exact counts of every frequent word and phrase per language in (doc_id, text, lang).

    A-Z are lowercased. Text is split into clauses on `.,;:!?` and line breaks, then into words on spaces and tabs.
    Phrases never cross a clause boundary. Overlapping occurrences are all counted.

    A null language becomes `und`, null text is treated as empty, and long texts are not truncated. Rows without an id
    are dropped, duplicate ids count once, other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(docs, "lang").withColumn(
        "lang", F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
    )
    lang_sizes = stored(
        texts.groupBy("lang").agg(sum_or_zero(F.octet_length("text")).alias("size"))
    )
    num_buckets = (F.floor(F.col("size") / BUCKET_BYTES) + 1).alias("buckets")
    texts = broadcast_join_if_small(
        texts,
        lang_sizes.select("lang", F.xxhash64("lang").alias("salt"), num_buckets),
        "lang",
    )
    total_bytes = lang_sizes.agg(sum_or_zero(F.col("size"))).first()[0]
    bitset = np.zeros(
        min(total_bytes // _TEXT_BYTES_PER_FILTER_BYTE + (1 << 16), MAX_FILTER_BYTES)
        // 8,
        np.int64,
    )
    is_extensible = F.col("words").between(1, settings.max_words - 1)
    fraction = settings.sample_share
    broadcast = docs.sparkSession.sparkContext.broadcast

    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), 1 << 20) < fraction * (1 << 20))
    sample = sample.withColumn("buckets", F.ceil(F.col("buckets") * fraction))
    sample_min_count = max(
        int(_SAMPLE_THRESHOLD_FACTOR * fraction * settings.min_count),
        min(2, settings.min_count),
    )
    sample_counts = _run_counting_pass(
        sample,
        fraction * total_bytes,
        sample_min_count,
        settings.max_words - 1,
        broadcast(np.array([-1])),
        None,
    )

    pass_results, current_filter, previous_filter = (
        [],
        broadcast(
            bitset := _add_to_bloom_filter(bitset, sample_counts.filter(is_extensible))
        ),
        None,
    )
    while True:
        pass_results.append(
            _run_counting_pass(
                texts,
                total_bytes,
                settings.min_count,
                settings.max_words,
                current_filter,
                previous_filter,
            )
        )
        updated_bitset = _add_to_bloom_filter(
            bitset, pass_results[-1].filter(is_extensible)
        )
        if np.array_equal(updated_bitset, bitset):
            return FrequentPhrases(union_all(pass_results), len(pass_results))
        current_filter, previous_filter = (
            broadcast(bitset := updated_bitset),
            current_filter,
        )


def _subphrase_key(start: Column | int, num_words: Column) -> Column:
    """Build a (lang, phrase) join key for the `num_words` words beginning at the 1-based position `start`."""
    return F.struct(
        "lang",
        F.array_join(F.slice(F.split("phrase", " "), start, num_words), " ").alias(
            "phrase"
        ),
    )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates contained in a longer candidate that has at least `nested_percent` percent of their count."""
    with_lengths = candidates.filter("words > 2").withColumn(
        "length", F.expr("explode(sequence(2, words - 1))")
    )
    with_starts = with_lengths.withColumn(
        "start", F.expr("explode(sequence(1, words - length + 1))")
    )
    subphrases = with_starts.select(
        _subphrase_key(F.col("start"), F.col("length")).alias("part"), "a"
    ).select("part.*", "a")
    max_parent_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("host")
    )
    is_nested = 100 * to_wide_decimal(
        F.coalesce("host", F.lit(-1))
    ) >= nested_percent * to_wide_decimal(F.col("a"))
    return (
        candidates.join(max_parent_counts, ["lang", "phrase"], "left")
        .filter(~is_nested)
        .drop("host")
    )


def _add_prefix_suffix_counts(
    phrases: DataFrame, counts: DataFrame, length: int
) -> DataFrame:
    """Append the counts of each phrase's `length`-word prefix and suffix to `heads` and `tails` respectively."""
    ngram_counts = counts.filter(F.col("words") == length).select(
        F.struct("lang", "phrase").alias("part"), "count"
    )
    for column, start in ("heads", 1), (
        "tails",
        F.greatest(F.col("words") - length + 1, F.lit(1)),
    ):
        joined = lookup_join(
            phrases.withColumn("part", _subphrase_key(start, F.lit(length))),
            ngram_counts,
            "part",
            "phrase",
        )
        phrases = joined.withColumn(
            column, F.array_append(column, F.col("count"))
        ).drop("part", "count")
    return stored(phrases)


def _score_split(cut: Column) -> Column:
    """Return a (score, cut, l, r) struct for splitting a phrase after `cut` words."""
    left_count = F.get("heads", cut - 1)
    right_count = F.get("tails", F.col("words") - cut - 1)
    score = F.call_function(
        "div",
        to_wide_decimal(F.col("a")) * F.col("a") * 1_000_000,
        to_wide_decimal(left_count) * right_count,
    )
    return F.struct(
        score.alias("score"),
        cut.alias("cut"),
        left_count.alias("l"),
        right_count.alias("r"),
    )


def score_collocations(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases in the `counts` from `mine_frequent_phrases` as (lang, phrase, a, l, r, n, score).

    `a` is the phrase count and `n` is the total word count of its language. For each two-way split, `l` and `r` are the
    counts of the two parts and the score is floor(1,000,000 a^2 / (l r)) in exact arithmetic. The lowest-scoring split
    is used, with ties going to the first. A phrase is dropped if it is nested in a longer frequent phrase that has at
    least `nested_percent` percent of its count.
    """
    totals = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    candidates = stored(
        _drop_nested_phrases(
            counts.filter("words > 1").withColumnRenamed("count", "a"), nested_percent
        )
    )

    # Keep one row per phrase throughout to avoid having to regroup its splits.
    with_counts = candidates.withColumns(
        dict.fromkeys(("heads", "tails"), F.array().cast("array<bigint>"))
    )
    for length in range(1, candidates.agg(F.max("words")).first()[0] or 1):
        with_counts = _add_prefix_suffix_counts(with_counts, counts, length)
    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.col("words") - 1), _score_split)
    )
    scored = broadcast_join_if_small(
        with_counts.withColumn("weakest", min_split), totals, "lang"
    )
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def get_top_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the `top` rows of `score_collocations` for each language, with a 1-based `rank`.

    Rows are ordered by score descending, count descending, then the phrase's UTF-8 bytes. Each language is first ranked
    within salted partitions, whose top rows are then tree-merged, so no merge task sorts more than a small multiple
    of `top` rows per language.
    """
    order = (F.desc("score"), F.desc("a"), "phrase")
    num_salts = choose_partition_count(scored.sparkSession)
    ranked = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), num_salts))
    while True:
        rank = F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= top)
        if num_salts == 1:
            return ranked.select(
                "lang", F.col("rank").cast("long"), *scored.drop("lang").columns
            )
        num_salts = -(-num_salts // _MERGE_FAN_IN)
        ranked = ranked.withColumn("salt", F.col("salt") % num_salts)
