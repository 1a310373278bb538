"""Score texts by their marginal likelihood under a subword unigram language model.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its words' lattices, and each distinct
word in the corpus is marginalized once. Word counts stay in a DataFrame regardless of their number. During scoring,
each document shard looks up its distinct words in the hash buckets of that table. This limits skew, since even the
most frequent word is requested only once per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import (
    get_num_buckets,
    checkpoint,
    make_cogrouped_map_fn,
    make_grouped_map_fn,
    ship_package,
)
from vacantia.llm.documents import select_keyed_texts, select_texts
from vacantia.llm.lattice import Vocabulary
from vacantia.llm.words import WordBatch, slice_batches
from vacantia.sources import filesystem

SHARD_TEXT_BYTES = 8 * 2**20
WORDS_PER_BUCKET = 200_000
# Strength of the prior derived from the vocabulary's scores, as a total pseudo-count of pieces.
PRIOR_PIECES = 10_000
# Must match the seed of Spark's xxhash64 so that Python and the JVM hash a word to the same bucket.
SPARK_HASH_SEED = 42

LOOKUP_REQUEST_SCHEMA = "bucket int, word array<binary>, slot array<int>, shard int"
LOOKUP_RESPONSE_SCHEMA = (
    "bucket int, slot array<int>, count array<long>, marginal array<double>"
)
DOCUMENT_TOTALS_SCHEMA = (
    "doc_id long, n_words long, n_known long, log_counts double, log_marginal double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the (`word`, `count`) table, training corpus totals, and piece log probabilities."""

    word_counts: DataFrame
    texts: int
    words: int
    distinct_words: int
    vocabulary: Broadcast
    piece_weights: np.ndarray
    end_weight: float


def train_language_model(
    docs: DataFrame, vocabulary_path: str, rounds: int = 2
) -> LanguageModel:
    """Count the ASCII-lowercased words in `docs` and fit the piece weights of an existing vocabulary to them.

    Weights are initialized from the vocabulary's scores and refined by `rounds` iterations of expectation-maximization;
    the set of pieces is fixed. Duplicate and empty rows are counted too. Empty input leaves the scores unchanged.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_words, "word binary, count long")
    )
    word_counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_words, num_distinct_words = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    num_texts = docs.count()

    vocabulary = spark.sparkContext.broadcast(
        Vocabulary(filesystem.read_bytes(spark, vocabulary_path))
    )
    prior = vocabulary.value.prior
    weights, end_weight = _normalize_to_log_probs(
        prior * max(num_words, PRIOR_PIECES), num_texts
    )
    for _ in range(rounds):
        partial_sums = word_counts.mapInArrow(
            partial(_compute_expected_piece_counts, vocabulary, weights),
            "piece long, expected double",
        )
        piece_totals = (
            partial_sums.groupBy("piece")
            .agg(F.sum("expected").alias("expected"))
            .toArrow()
        )
        expected = np.bincount(
            piece_totals["piece"].to_numpy(),
            piece_totals["expected"].to_numpy(),
            len(prior),
        )
        weights, end_weight = _normalize_to_log_probs(
            expected + PRIOR_PIECES * prior, num_texts
        )
    return LanguageModel(
        word_counts,
        num_texts,
        num_words,
        num_distinct_words,
        vocabulary,
        weights,
        end_weight,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each input row. Its tokens are its words plus an end token; a null or empty text has only the end token.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` and `base_score`.
    `score` is the log10 probability of the text, marginalized over all segmentations. `base_score` is a baseline from
    a word-level model with add-one smoothing. Heavily duplicated rows are spread across shards to avoid skew.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts, total_bytes = select_keyed_texts(docs)
    num_shards = get_num_buckets(spark, total_bytes, SHARD_TEXT_BYTES)
    num_buckets = max(
        num_shards, get_num_buckets(spark, model.distinct_words, WORDS_PER_BUCKET)
    )

    sharded = texts.select(
        F.pmod("key", F.lit(num_shards)).cast("int").alias("shard"), "*"
    )
    requests = sharded.groupBy("shard").applyInArrow(
        make_grouped_map_fn(_build_lookup_requests, num_buckets), LOOKUP_REQUEST_SCHEMA
    )
    word_counts = model.word_counts.withColumn(
        "bucket", F.pmod(F.xxhash64("word"), F.lit(num_buckets)).cast("int")
    )
    resolve_fn = make_cogrouped_map_fn(
        _resolve_lookup_requests, model.vocabulary, model.piece_weights
    )
    responses = checkpoint(
        requests.groupBy("bucket")
        .cogroup(word_counts.groupBy("bucket"))
        .applyInArrow(resolve_fn, LOOKUP_RESPONSE_SCHEMA)
    )
    doc_totals = (
        sharded.groupBy("shard")
        .cogroup(responses.groupBy("bucket"))
        .applyInArrow(_aggregate_document_totals, DOCUMENT_TOTALS_SCHEMA)
    )

    num_tokens = F.col("n_words") + 1
    num_known_end_tokens = int(model.texts > 0)
    train_tokens = model.words + model.texts
    log_normalizer = math.log10(
        train_tokens + model.distinct_words + num_known_end_tokens + 1
    )
    return doc_totals.select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (F.col("n_known") + num_known_end_tokens).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + math.log10(model.texts + 1)
            - num_tokens * log_normalizer
        ).alias("base_score"),
        ((F.col("log_marginal") + model.end_weight) / math.log(10)).alias("score"),
    )


def _normalize_to_log_probs(
    piece_counts: np.ndarray, num_texts: int
) -> tuple[np.ndarray, float]:
    total = piece_counts.sum() + num_texts + 1
    return np.log(piece_counts / total), math.log((num_texts + 1) / total)


def _count_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=SHARD_TEXT_BYTES):
        words = WordBatch(pc.ascii_lower(batch["text"])).encoded
        yield pa.record_batch(
            {"word": words.dictionary, "count": np.bincount(words.indices.to_numpy())}
        )


def _compute_expected_piece_counts(
    vocabulary: Broadcast, weights: np.ndarray, batches
) -> Iterator[pa.RecordBatch]:
    expected = np.zeros(len(weights))
    for batch in batches:
        expected += vocabulary.value.expected_counts(
            batch["word"], batch["count"].to_numpy(), weights
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(expected), "expected": expected[expected != 0]}
    )


def _sort_shard(shard: pa.Table) -> tuple[pa.ChunkedArray, WordBatch]:
    """Return a shard's doc ids and words in deterministic order, so that a word gets the same slot on every read."""
    shard = shard.sort_by([("key", "ascending"), ("doc_id", "ascending")])
    return shard["doc_id"], WordBatch(pc.ascii_lower(shard["text"].combine_chunks()))


def _build_lookup_requests(buckets: int, shard: pa.Table) -> pa.Table:
    words = _sort_shard(shard)[1].encoded.dictionary
    hashes = (
        xxhash.xxh64_intdigest(word, SPARK_HASH_SEED)
        for word in arrays.to_object_array(words)
    )
    bucket_ids = np.fromiter(hashes, np.uint64).view(np.int64) % buckets
    requests = arrays.pack_by_bucket(
        bucket_ids, word=words, slot=np.arange(len(words), dtype=np.int32)
    )
    return pa.table(requests).append_column(
        "shard", pa.repeat(shard["shard"][0], len(requests))
    )


def _resolve_lookup_requests(
    vocabulary: Broadcast, weights: np.ndarray, questions: pa.Table, known: pa.Table
) -> pa.Table:
    requested_words = questions["word"].combine_chunks()
    words = requested_words.flatten().dictionary_encode()
    match_indices = pc.index_in(
        words.dictionary, known["word"].combine_chunks().cast(words.dictionary.type)
    )
    counts = known["count"].take(match_indices).fill_null(0).to_numpy()
    marginals = vocabulary.value.log_marginals(words.dictionary, weights)
    indices = words.indices.to_numpy()
    offsets = arrays.lengths_to_offsets(requested_words.value_lengths())
    return pa.table(
        {
            "bucket": questions["shard"],
            "slot": questions["slot"],
            "count": arrays.to_list_array(counts[indices], offsets),
            "marginal": arrays.to_list_array(marginals[indices], offsets),
        }
    )


def _aggregate_document_totals(shard: pa.Table, answers: pa.Table) -> pa.Table:
    doc_ids, words = _sort_shard(shard)
    slots, counts, marginals = arrays.unpack_buckets(
        answers, "slot", "count", "marginal"
    )
    response_indices = np.argsort(slots)[words.encoded.indices.to_numpy()]
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_known": arrays.segment_sum(
                (counts > 0)[response_indices], words.offsets
            ),
            "log_counts": arrays.segment_sum(
                np.log10(counts + 1)[response_indices], words.offsets
            ),
            "log_marginal": arrays.segment_sum(
                marginals[response_indices], words.offsets
            ),
        }
    )
