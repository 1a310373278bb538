"""Queries that run each operator with production settings on a folder of Parquet tables and return comparable columns."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm import warc
from vacantia.llm.alignment import align_documents, score_alignments
from vacantia.llm.byte_bpe import encode_documents
from vacantia.llm.cluster import resolve_vocabulary_path
from vacantia.llm.documents import is_in_fold
from vacantia.llm.embedding_dedup import find_near_duplicate_vectors
from vacantia.llm.exact_dedup import find_exact_duplicates
from vacantia.llm.jaccard_join import join_similar_documents
from vacantia.llm.lm_scoring import score_documents, train_language_model
from vacantia.llm.packing import pack_documents
from vacantia.llm.prefix_trie import build_prefix_trie
from vacantia.llm.quality import score_quality, train_quality_rules
from vacantia.llm.substring_dedup import remove_repeated_passages
from vacantia.llm.token_counts import count_tokens
from vacantia.llm.toxicity import score_toxicity, train_toxicity_model
from vacantia.session import new_scratch_dir

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
CONTEXT_LENGTH = 4096
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
IDS_PER_PIECE = 200
# The fold held out from each model's training data, as (remainder, divisor).
QUALITY_HOLDOUT = (2, 4)
LANGUAGE_MODEL_HOLDOUT = (2, 7)
TOXICITY_HOLDOUT = (0, 5)


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the remaining words joined by spaces."""
    deduplicated = remove_repeated_passages(
        read(spark, folder).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read(spark, folder), resolve_vocabulary_path(PIECE_MODEL_FILE, vocabularies)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def build_training_pieces(
    docs: DataFrame, vocabularies: str | None = None
) -> DataFrame:
    """Pack `docs` into sequences and return each piece with its token ids and their CRC32 checksum."""
    pieces = pack_documents(
        docs,
        resolve_vocabulary_path(PACKING_TOKENIZER_FILE, vocabularies),
        EOS_TOKEN_ID,
    )
    placement_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step_id"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def packed_sequences(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return the position of each document piece within packed sequences of up to 2,048 tokens."""
    return build_training_pieces(read(spark, folder), vocabularies).drop("ids")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates into connected components, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return join_similar_documents(read(spark, folder)).drop("row")


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        read(spark, folder),
        resolve_vocabulary_path(BYTE_RANKS_FILE, vocabularies),
        decode=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train quality rules on the labels outside the holdout and return `document`, `score` and `predicted`."""
    scored = score_quality(
        docs, train_quality_rules(docs, labels.filter(~is_in_fold(*QUALITY_HOLDOUT)))
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    predictions = predict_document_quality(
        read(spark, folder).select("doc_id", "text"), read(spark, folder, "labels")
    )
    flattened = predictions.select("document.doc_id", "score", "predicted")
    return flattened.select(
        "doc_id", is_in_fold(*QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    return find_exact_duplicates(read(spark, folder)).drop("row")


def archived_pages(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Write all pages as WARC files, by default in the shared scratch space, and describe the records read back."""
    archives = archives or new_scratch_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.describe_records(warc.read_chunks(spark, archives)).drop("url")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate group, linked by cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read(spark, folder, "embeddings"))


def language_model_scores(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a language model trained on documents outside the holdout."""
    docs = read(spark, folder)
    held_out = is_in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = train_language_model(
        docs.filter(~held_out), resolve_vocabulary_path(PIECE_MODEL_FILE, vocabularies)
    )
    scores = score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def aligned_tokens(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the links by their corpus frequency."""
    paths = (
        resolve_vocabulary_path(name, vocabularies)
        for name in (BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = (
        align_documents(read(spark, folder), *paths)
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return score_alignments(aligned).select("doc_id", *count_cols, "groups_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    docs = read(spark, folder).select("doc_id", "text")
    held_out = is_in_fold(*TOXICITY_HOLDOUT)
    model = train_toxicity_model(docs, read(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model).select("document.doc_id", "score")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the sorted ids of the conversations that end there."""
    trie = build_prefix_trie(turns, conversations)
    node_keys = ["conv_id", "depth"]
    piece_start = F.explode(
        F.sequence(F.lit(1), F.size("ending"), F.lit(IDS_PER_PIECE))
    )
    pieces = trie.endings.withColumn("first", piece_start).select(
        *node_keys,
        F.element_at("ending", F.col("first")).alias("smallest"),
        F.array_join(
            F.slice("ending", "first", IDS_PER_PIECE).cast("array<string>"), ","
        ).alias("ids"),
    )
    sorted_pieces = pieces.repartition(*node_keys).sortWithinPartitions(
        *node_keys, "smallest"
    )
    digests = sorted_pieces.mapInArrow(
        _digest_pieces, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_keys, "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def _digest_pieces(batches) -> Iterator[pa.RecordBatch]:
    """Compute one SHA-256 digest per node.

    SHA-256 is sequential, so a node's pieces are streamed through a single hasher rather than collected in memory.
    """

    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), pieces in groupby(rows, itemgetter("conv_id", "depth")):
            hasher = hashlib.sha256(next(pieces)["ids"].encode())
            for piece in pieces:
                hasher.update(f",{piece['ids']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": hasher.hexdigest(),
            }

    for digest_rows in batched(iter_digests(), 10_000):
        yield pa.RecordBatch.from_pylist(list(digest_rows))
