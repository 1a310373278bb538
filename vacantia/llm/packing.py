"""Pack tokenized documents into training sequences of several context lengths.

Documents are hash-partitioned into fixed-size shards, which mixes the sources and is independent of the input
partitioning. Each shard is tokenized and packed independently, so the corpus is shuffled once and tokenized once.
"""

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vacantia.llm import arrays
from vacantia.llm.cluster import get_num_shards, ship_package
from vacantia.llm.documents import select_keyed_texts
from vacantia.llm.words import TokenCache, WordBatch, text_spans
from vacantia.sources import filesystem

SHARD_TEXT_BYTES = 8 * 2**20
WORDS_PER_LINE = 100
PIECE_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (256, 512, 1024, 2048),
    step_tokens: int = 32_768,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences with the context lengths in `tiers`.

    Returns one row per document piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id` and the `offset` within that sequence, the sequence's `tier` and `step_id`, and `ids` as
    little-endian 32-bit integers. At most one sequence per shard is not completely full. A training step holds
    `step_tokens` tokens in sequences of the same tier and similar attention cost; a shard's last step for each tier
    may hold fewer.

    A null or empty text yields only the end token, and duplicate rows are packed once per occurrence. Only heavily
    duplicated rows are assigned to shards by their position in the input.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError(
            "Tiers must be positive, and a step must hold a sequence of the longest"
        )
    spark = docs.sparkSession
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(
        TextEncoder(filesystem.read_text(spark, tokenizer_path))
    )

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("doc_id", "ascending")])
        encoded = encoder.value.encode(shard["text"].combine_chunks())
        ids = [np.append(tokens, end_id).astype("<u4") for tokens in encoded]
        steps = balance_steps(
            pack_into_tiers([len(tokens) for tokens in ids], tiers), step_tokens
        )
        return _build_pieces_table(
            steps, ids, shard["doc_id"], first_id=key[0].as_py() << 32
        )

    texts, total_bytes = select_keyed_texts(docs)
    sharded = texts.select(
        F.pmod("key", F.lit(get_num_shards(total_bytes, SHARD_TEXT_BYTES))).alias(
            "shard"
        ),
        "*",
    )
    numeric_fields = ", ".join(f"{name} long" for name in PIECE_NUMERIC_COLUMNS)
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, f"doc_id long, {numeric_fields}, ids binary"
    )


def pack_into_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents of the given lengths and return the sequences for each tier.

    Each document is split into full-length pieces for the longest tier, and the remainder is queued in the shortest
    tier that fits it. Tiers are packed longest first. A sequence is filled greedily with the longest pending piece
    that fits; if none fits, the shortest is split to fill the remaining capacity and the rest of it is requeued.
    """
    pending = {tier: [] for tier in tiers}

    def enqueue(piece: Piece) -> None:
        insort(pending[tiers[bisect_left(tiers, piece.length)]], piece)

    def pop_best_fit(capacity: int) -> Piece | None:
        for queue in reversed(pending.values()):
            if num_fitting := bisect_left(queue, (capacity + 1,)):
                return queue.pop(num_fitting - 1)
        for queue in filter(None, pending.values()):
            shortest = queue.pop(0)
            enqueue(
                Piece(
                    shortest.length - capacity,
                    shortest.document,
                    shortest.start + capacity,
                )
            )
            return shortest._replace(length=capacity)
        return None

    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(min(tiers[-1], length - start), doc_index, start))

    sequences = {tier: [] for tier in reversed(tiers)}
    for tier, tier_sequences in sequences.items():
        while pending[tier]:
            pieces, capacity = [], tier
            while capacity and (piece := pop_best_fit(capacity)):
                pieces.append(piece)
                capacity -= piece.length
            tier_sequences.append(pieces)
    return sequences


def balance_steps(
    sequences: dict[int, list[list[Piece]]], step_tokens: int
) -> Iterator[tuple[int, tuple]]:
    """Yield (tier, sequences) per step, batched by quadratic attention cost since a step waits for its slowest sequence."""
    for tier, tier_sequences in sequences.items():
        by_cost = sorted(
            tier_sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
        )
        yield from ((tier, step) for step in batched(by_cost, step_tokens // tier))


def _build_pieces_table(
    steps, ids: list[np.ndarray], doc_ids: pa.ChunkedArray, first_id: int
) -> pa.Table:
    doc_indices = []
    numeric_rows = []
    token_bytes = []
    sequence_id = first_id
    for step_id, (tier, step) in enumerate(steps, first_id):
        for pieces in step:
            offset = 0
            for length, doc_index, start in pieces:
                doc_indices.append(doc_index)
                numeric_rows.append(
                    (
                        start,
                        length,
                        len(ids[doc_index]),
                        sequence_id,
                        offset,
                        tier,
                        step_id,
                    )
                )
                token_bytes.append(ids[doc_index][start : start + length].tobytes())
                offset += length
            sequence_id += 1
    columns = dict(
        zip(PIECE_NUMERIC_COLUMNS, np.array(numeric_rows, np.int64).T, strict=True)
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            **columns,
            "ids": pa.array(token_bytes, pa.binary()),
        }
    )


class TextEncoder:
    """Encodes text using a serialized `tokenizers` definition, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> TokenCache | None:
        """A per-word token cache, or None. Valid only if the tokenizer has an end-of-word suffix and drops whitespace."""
        text_ids, *word_ids = self._encode_texts(
            [" a\tb\n\x0b\x0c\rc  d ", "a", "b", "c", "d"]
        )
        is_cacheable = getattr(
            self._tokenizer.model, "end_of_word_suffix", None
        ) and text_ids == sum(word_ids, [])
        return TokenCache(self._encode_words) if is_cacheable else None

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words joined into lines to amortize per-call overhead, then split the result by token offsets."""
        lines = [" ".join(line) for line in batched(words, WORDS_PER_LINE)]
        encodings = self._tokenizer.encode_batch(lines, add_special_tokens=False)
        word_starts = arrays.lengths_to_offsets([len(word) + 1 for word in words])
        line_starts = word_starts[::WORDS_PER_LINE].tolist()
        token_starts = [
            line_start + start
            for encoding, line_start in zip(encodings, line_starts)
            for start, _ in encoding.offsets
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return arrays.to_binary_array(
            ids.view(np.uint8), 4 * np.searchsorted(token_starts, word_starts)
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self._memo:
            for span in text_spans(texts, 2 * SHARD_TEXT_BYTES):
                words = WordBatch(texts[span])
                ids, offsets = self._memo.token_ids(words.encoded, words.offsets)
                yield from np.split(ids, offsets[1:-1])
        else:
            for span in text_spans(texts):
                yield from (
                    np.array(ids, np.int32)
                    for ids in self._encode_texts(texts[span].to_pylist())
                )
