"""Count tokens under a SentencePiece BPE model using vectorized merges over each batch's pre-tokens.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the lowest-ranked
pair of every sequence at once and drops the sequences that have no merges left. No shuffle is required.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from vacantia.llm import arrays
from vacantia.llm.cluster import ship_package
from vacantia.llm.documents import select_texts
from vacantia.llm.words import slice_batches
from vacantia.sources import filesystem

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
NO_MERGE_RANK = 2**30
# Maximum sequence length for the vectorized path. It merges one pair per sequence per iteration, so long unsplittable
# sequences would take quadratic time. Those use a heap instead, which produces the same merges.
LONGEST_IN_STEP = 256


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each input row. Counts match the sentencepiece library exactly.

    No BOS or EOS token is added, and strings such as `<s>` are treated as ordinary text. A null or empty text has zero
    tokens. The model must be BPE with byte fallback and no normalization.
    """
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_merger = spark.sparkContext.broadcast(
        PairMerger(filesystem.read_bytes(spark, model_path))
    )

    def count_partition(batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = broadcast_merger.value.count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return (
        select_texts(docs)
        .drop("row")
        .mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")
    )


class PairMerger:
    """BPE merge table over integer symbol IDs. ID 0 represents any character that does not appear in any piece."""

    def __init__(self, serialized_model: bytes):
        model = ModelProto.FromString(serialized_model)
        scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece.NORMAL
        }
        _validate_plain_bpe(model, scores)
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""

        scores = {
            piece.replace(SPACE_MARKER, " "): score for piece, score in scores.items()
        }
        characters = sorted(set("".join(scores)))
        symbol_ids = {
            symbol: idx
            for idx, symbol in enumerate(dict.fromkeys(["", *characters, *scores]))
        }
        self.code_points = np.array([-1, *map(ord, characters)])
        self.is_piece = np.array([symbol in scores for symbol in symbol_ids])

        # Bitmap of the character bigrams that occur in some piece. A merge can never span any other bigram.
        self.spanned = np.zeros(
            (len(self.code_points), len(self.code_points) // 8 + 1), np.uint8
        )
        for left, right in {
            (symbol_ids[a], symbol_ids[b])
            for piece in scores
            for a, b in pairwise(piece)
        }:
            self.spanned[left, right >> 3] |= 1 << (right & 7)

        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = sorted(
            (
                symbol_ids[piece[:split]] * len(symbol_ids) + symbol_ids[piece[split:]],
                ranks[score],
                symbol_ids[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        )
        self.pairs, self.ranks, self.products = np.array(
            [*merges, (len(symbol_ids) ** 2, NO_MERGE_RANK, 0)]
        ).T.copy()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        A pre-token is a run of spaces plus the characters up to the next space. No piece spans two pre-tokens.
        """
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        texts = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self.prefix),
        )
        data, text_offsets = arrays.to_ragged_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        pre_tokens = arrays.to_binary_array(data, offsets).dictionary_encode()
        counts = self._count_distinct(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return arrays.segment_sum(counts, np.searchsorted(offsets, text_offsets))

    def _count_distinct(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count tokens per pre-token, splitting at bigrams that no piece contains and merging each segment separately."""
        data, offsets = arrays.to_ragged_bytes(pre_tokens)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        offsets = np.searchsorted(char_starts, offsets)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        symbols = np.searchsorted(self.code_points, code_points, "right") - 1
        symbols[self.code_points[symbols] != code_points] = 0
        # Byte fallback: an out-of-vocabulary character counts as one token per byte.
        weights = np.where(
            self.is_piece[symbols], 1, np.diff(char_starts, append=len(data))
        )

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.spanned[symbols[:-1], symbols[1:] >> 3] >> (symbols[1:] & 7) & 1 == 0
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        lengths = np.diff(segment_offsets)
        is_short = lengths <= LONGEST_IN_STEP
        symbol_mask = np.repeat(is_short, lengths)
        counts = np.zeros(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[symbol_mask], weights[symbol_mask], lengths[is_short]
        )
        for idx in np.flatnonzero(~is_short):
            span = slice(segment_offsets[idx], segment_offsets[idx + 1])
            counts[idx] = self._merge_by_heap(symbols[span], weights[span])
        return arrays.segment_sum(counts, np.searchsorted(segment_offsets, offsets))

    def _look_up(self, left, right) -> tuple[np.ndarray, np.ndarray]:
        """Return the merge rank and merged symbol ID for each pair of symbols."""
        pair_keys = left * len(self.is_piece) + right
        idx = np.searchsorted(self.pairs, pair_keys)
        return (
            np.where(self.pairs[idx] == pair_keys, self.ranks[idx], NO_MERGE_RANK),
            self.products[idx],
        )

    def _merge_in_step(
        self, symbols: np.ndarray, weights: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply vectorized merges to all sequences and return the token count of each.

        `ranks` and `merged_ids` describe the pair that starts at each symbol.
        """
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        ranks, merged_ids = self._look_up(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = arrays.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE_RANK
            # Pack the position into the low bits so that the minimum is the leftmost pair with the lowest rank.
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 < NO_MERGE_RANK
            counts[active[~has_merge]] = np.add.reduceat(weights, offsets[:-1])[
                ~has_merge
            ]

            pos = best[has_merge] & 0xFFFFFFFF
            symbols[pos], weights[pos] = merged_ids[pos], 1
            ranks[pos], merged_ids[pos] = self._look_up(
                symbols[pos], symbols.take(pos + 2, mode="clip")
            )
            inner_pos = pos[pos > offsets[:-1][has_merge]]
            ranks[inner_pos - 1], merged_ids[inner_pos - 1] = self._look_up(
                symbols[inner_pos - 1], symbols[inner_pos]
            )

            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[pos + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            weights = weights[keep_idx]
            ranks = ranks[keep_idx]
            merged_ids = merged_ids[keep_idx]
            active = active[has_merge]
            lengths = lengths[has_merge] - 1
        return counts

    def _merge_by_heap(self, symbols: np.ndarray, weights: np.ndarray) -> int:
        """Merge one long sequence using a min-heap and a doubly linked list, and return its token count."""
        end = len(symbols)
        ranks, merged_ids = (
            column.tolist() for column in self._look_up(symbols[:-1], symbols[1:])
        )
        symbols, weights = symbols.tolist(), weights.tolist()
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos, merged_ids[pos])
            for pos, rank in enumerate(ranks)
            if rank < NO_MERGE_RANK
        )
        ranks.append(NO_MERGE_RANK)
        while heap:
            rank, pos, merged_id = heapq.heappop(heap)
            if ranks[pos] != rank or merged_ids[pos] != merged_id:
                continue
            right = next_pos[pos]
            symbols[pos], weights[pos], weights[right], ranks[pos], ranks[right] = (
                merged_id,
                1,
                0,
                NO_MERGE_RANK,
                NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left], merged_ids[left] = map(
                        int, self._look_up(symbols[left], symbols[next_pos[left]])
                    )
                    if ranks[left] < NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[left], left, merged_ids[left]))
        return sum(weights)


def _validate_plain_bpe(model: ModelProto, pieces) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    requirements = {
        "be a BPE model": trainer.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "leave text unnormalised": not normalizer.precompiled_charsmap
        and not normalizer.remove_extra_whitespaces,
        "mark spaces in front of words": normalizer.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "have no piece across words": not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        ),
        "have no user-defined or unused piece": not any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model must {' and '.join(unmet)}")
