"""Align the tokens that two tokenizers produce for the same text, as needed for cross-vocabulary distillation.

Two tokens overlap if and only if one starts within the other. An as-of join on token start offsets, keyed by document,
finds each token's covering token on the other side, and the union of both directions gives all links (overlapping
token pairs). An alignment group ends where both sides end at the same byte. Texts are aligned within their partitions;
only the counts of ID pairs are shuffled.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import checkpoint, ship_package
from vacantia.llm.documents import select_texts
from vacantia.llm.tokenizer_pair import TokenizerPair, TokenBatch, loaded_pair
from vacantia.llm.words import slice_batches
from vacantia.operators.frames import union_by_name, total
from vacantia.operators.joins import splittable_join
from vacantia.sources import filesystem

# Pairs above this fraction of all links are broadcast, so the broadcast has fewer than 1 / FREQUENT_SHARE rows.
FREQUENT_SHARE = 1 / 500_000
# A slice's arrays use roughly 80 times as much memory as its text.
SLICE_BYTES = 768 * 2**10

ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, n: int>>"
# Delimiters after a token ID in `groups`: within a side, between sides, between groups, and at the end of the document.
SEPARATORS = (",", "|", ";", "")


def align_documents(
    docs_df: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Align each space-prefixed text's tokens from a byte-level BPE (side A) and a SentencePiece BPE model (side B).

    Returns one row per input row: `doc_id`, the token counts `n_a` and `n_b`, `n_groups`, the ordered `groups` as
    decimal IDs in the format `a1,a2|b1;a3|b2,b3`, and `links`: each pair of token IDs `a` and `b` that overlap, with
    its occurrence count `n`.

    Special token strings are treated as plain text. Null or empty texts have no tokens, groups or links. The same
    applies to texts that don't round-trip through both tokenizers, such as those containing U+2581.
    """
    spark = docs_df.sparkSession
    ship_package(spark)
    tokenizer_files = filesystem.read_text(
        spark, byte_level_path
    ), filesystem.read_bytes(spark, sentencepiece_path)
    broadcast_files = spark.sparkContext.broadcast(tokenizer_files)

    def align_partition(batches) -> Iterator[pa.RecordBatch]:
        tokenizers = loaded_pair(*broadcast_files.value)
        for batch in slice_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_align_batch(tokenizers, batch["text"])}
            )
        pa.default_memory_pool().release_unused()

    return (
        select_texts(docs_df).drop("row").mapInArrow(align_partition, ALIGNMENT_SCHEMA)
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Build the vocabulary mapping: the corpus-wide link `count` for each pair of token IDs `a` and `b`.

    `best` flags the pair with the highest count for each `b`, including ties. Duplicate rows are counted each time.
    """
    counts_df = (
        aligned_df.select(F.inline("links"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("count"))
    )
    # Each window partition has at most one row per side A token ID.
    return counts_df.withColumn(
        "best", F.col("count") == F.max("count").over(Window.partitionBy("b"))
    )


def score_alignments(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's `links` with scores based on their corpus frequency from `count_links`.

    `n_links` is the number of links, `n_best` the number that belong to a best pair, and `count_sum` the sum of their
    pairs' counts. Other columns are preserved. Frequent pairs use a broadcast join, so only rare pairs go through the
    shuffle join, which avoids hot keys.
    """
    passthrough_cols = [name for name in aligned_df.columns if name != "links"]
    row_id = F.monotonically_increasing_id().alias("entry")
    indexed_df = checkpoint(
        aligned_df.select(row_id, F.struct(*passthrough_cols).alias("others"), "links")
    )
    counts_df = checkpoint(count_links(indexed_df))
    is_frequent = (
        F.col("count") > counts_df.agg(total("count")).first()[0] * FREQUENT_SHARE
    )

    n = F.col("n")
    score_exprs = {"n_best": F.when(F.col("best"), n), "count_sum": n * F.col("count")}
    unmatched_keys = (
        F.when(F.col("count").isNull(), F.col(side)).alias(side) for side in "ab"
    )
    partial_df = checkpoint(
        indexed_df.select("entry", F.inline("links"))
        .join(F.broadcast(counts_df.where(is_frequent)), ["a", "b"], "left")
        .groupBy("entry", *unmatched_keys)
        .agg(
            F.sum(n).alias("n"),
            *(F.sum(expr).alias(name) for name, expr in score_exprs.items()),
        )
    )
    rare_df = splittable_join(
        partial_df.select("entry", "a", "b", "n"),
        counts_df.where(~is_frequent),
        ["a", "b"],
    )
    subtotal_dfs = [
        partial_df.select("entry", n.alias("n_links"), *score_exprs),
        rare_df.withColumns(score_exprs),
    ]
    score_cols = ["n_links", *score_exprs]
    scores_df = (
        union_by_name(subtotal_dfs)
        .groupBy("entry")
        .agg(*(F.sum(name).alias(name) for name in score_cols))
    )
    return (
        indexed_df.join(scores_df, "entry", "left")
        .fillna(0, score_cols)
        .select("others.*", *score_cols)
    )


def _align_batch(
    tokenizers: TokenizerPair, texts: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    a, b = tokenizers.encode(texts)
    a_to_b = _find_covering_tokens(a, b)
    b_to_a = _find_covering_tokens(b, a)
    # Tokens are contiguous, so a start offset shared by both sides is also the end of the previous group.
    a_starts_group = a.starts == b.starts[a_to_b]
    b_starts_group = b.starts == a.starts[b_to_a]
    b_only_links = np.flatnonzero(~b_starts_group)
    linked_a = np.append(np.arange(len(a.ids)), b_to_a[b_only_links])
    linked_b = np.append(a_to_b, b_only_links)

    doc_indices = np.arange(len(texts) + 1)
    a_offsets = np.searchsorted(a.documents, doc_indices)
    b_offsets = np.searchsorted(b.documents, doc_indices)
    a_groups, b_groups = (
        np.append(np.flatnonzero(mask), len(mask))
        for mask in (a_starts_group, b_starts_group)
    )
    vocab_size = max(tokenizers.sizes)
    return {
        "n_a": np.diff(a_offsets),
        "n_b": np.diff(b_offsets),
        "n_groups": np.diff(np.searchsorted(a_groups, a_offsets)),
        "groups": _format_groups(
            a.ids, a_groups, b.ids, b_groups, a_offsets + b_offsets, vocab_size
        ),
        "links": _count_pairs(
            a.documents[linked_a],
            a.ids[linked_a],
            b.ids[linked_b],
            len(texts),
            vocab_size,
        ),
    }


def _find_covering_tokens(tokens: TokenBatch, other_tokens: TokenBatch) -> np.ndarray:
    """For each token, return the index in `other_tokens` of the same-document token that contains its first byte."""
    left_pdf = pd.DataFrame(
        {"document": tokens.documents, "start": tokens.starts}, copy=False
    )
    right_pdf = pd.DataFrame(
        {
            "document": other_tokens.documents,
            "start": other_tokens.starts,
            "place": np.arange(len(other_tokens.ids)),
        },
        copy=False,
    )
    return pd.merge_asof(left_pdf, right_pdf, on="start", by="document")[
        "place"
    ].to_numpy(np.int64)


@cache
def _build_token_strings(size: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(size)
            for separator in SEPARATORS
        ]
    )


def _format_groups(
    a_ids, a_groups, b_ids, b_groups, document_offsets: np.ndarray, size: int
) -> pa.Array:
    """Interleave both sides' token IDs using their group offsets and serialize them as one string per document."""
    a_positions = np.arange(len(a_ids)) + np.repeat(b_groups[:-1], np.diff(a_groups))
    b_positions = np.arange(len(b_ids)) + np.repeat(a_groups[1:], np.diff(b_groups))
    string_indices = np.empty(len(a_ids) + len(b_ids), np.int32)
    string_indices[a_positions], string_indices[b_positions] = a_ids * len(
        SEPARATORS
    ), b_ids * len(SEPARATORS)
    string_indices[a_positions[a_groups[1:] - 1]] += SEPARATORS.index("|")
    string_indices[b_positions[b_groups[1:] - 1]] += SEPARATORS.index(";")
    string_indices[np.unique(document_offsets)[1:] - 1] += SEPARATORS.index(
        ""
    ) - SEPARATORS.index(";")
    data, offsets = arrays.to_ragged_bytes(
        _build_token_strings(size).take(string_indices)
    )
    return arrays.to_binary_array(data, offsets[document_offsets]).view(pa.string())


def _count_pairs(
    documents: np.ndarray, a_ids: np.ndarray, b_ids: np.ndarray, texts: int, size: int
) -> pa.Array:
    """Return each document's distinct token ID pairs with their link counts."""
    id_bits = size.bit_length()
    packed_links = np.sort((documents << id_bits | a_ids) << id_bits | b_ids)
    run_offsets = arrays.get_run_offsets(packed_links)
    pairs = packed_links[run_offsets[:-1]]
    mask = (1 << id_bits) - 1
    fields = [
        values.astype(np.int32)
        for values in (pairs >> id_bits & mask, pairs & mask, np.diff(run_offsets))
    ]
    offsets = np.searchsorted(pairs >> 2 * id_bits, np.arange(texts + 1))
    return arrays.to_list_array(
        pa.StructArray.from_arrays(fields, ["a", "b", "n"]), offsets
    )
