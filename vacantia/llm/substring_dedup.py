"""Substring deduplication: remove repeated passages, detected with difference-cover anchors.

A difference cover is a set of residues such that, for any two positions, some common shift smaller than the period
maps both into the set. Two identical windows therefore share a shorter anchor at cover positions in both documents.

1. Hash and shuffle only the anchors, which are under a third of all positions.
2. Expand each repeated anchor to its surrounding candidate windows, and compare those.
3. Remove the words of every window that has an earlier occurrence.

In both shuffles, each slice of texts sends one record per hash to that hash's bucket. The other occurrences are
resolved locally (flagged `settled`) and partitioned by document, so even a passage that appears in a third of all
documents causes no task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import (
    get_num_buckets,
    checkpoint,
    make_grouped_map_fn,
    ship_package,
)
from vacantia.llm.documents import (
    ROW_KEY_TYPE,
    estimate_corpus_bytes,
    build_row_key,
    select_texts,
    sanitize_text,
)
from vacantia.llm.words import WordBatch, ngram_hashes, slice_batches, text_spans
from vacantia.operators.joins import splittable_join
from vacantia.session import discard

TEXT_BYTES_PER_BUCKET = 8 * 2**20

POSITIONS_SCHEMA = "bucket int, key array<long>, place array<int>"
ANCHORS_SCHEMA = f"{POSITIONS_SCHEMA}, hash array<int>, settled array<boolean>"
WINDOW_STARTS_SCHEMA = f"{POSITIONS_SCHEMA}, id array<long>"
WINDOWS_SCHEMA = f"{WINDOW_STARTS_SCHEMA}, hash array<long>, check array<int>, settled array<boolean>"
DEDUPLICATED_TEXT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class DifferenceCover:
    """A difference cover. Defaults to the perfect cover modulo 13, where each non-zero difference occurs once."""

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            != self.period
        ):
            raise ValueError(
                f"The differences of {self.residues} don't cover every residue modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), np.mod(self.residues, self.period))[
            positions % self.period
        ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller position in the same document. Windows are matched
    against the original input, case-sensitively, using hashes of at least 96 bits.

    Returns per input row: `document` (a struct of the original columns), the remaining `text` with its line breaks,
    `n_words`, `n_removed`, and `removed_spans` as half-open ranges of word positions. Texts shorter than a window are
    unchanged. Rows with the same id and text are treated as one document, not as duplicates of each other.
    """
    if window < cover.period:
        raise ValueError(
            f"A window needs at least the cover's period of {cover.period} words"
        )
    ship_package(docs.sparkSession)
    buckets = get_num_buckets(
        docs.sparkSession, estimate_corpus_bytes(docs), TEXT_BYTES_PER_BUCKET
    )
    texts = select_texts(docs).select("row", "text", F.col("row.key").alias("key"))

    anchors = texts.select("key", "text").mapInArrow(
        partial(_emit_anchors, window, cover, buckets), ANCHORS_SCHEMA
    )
    repeated_anchors = checkpoint(
        anchors.groupBy("bucket").applyInArrow(
            make_grouped_map_fn(_find_repeated_anchors, buckets), POSITIONS_SCHEMA
        )
    )
    anchors_by_doc = repeated_anchors.groupBy("bucket").applyInArrow(
        _group_anchors_by_document, "key long, places array<int>"
    )

    candidate_texts = splittable_join(texts, anchors_by_doc, "key")
    windows = candidate_texts.mapInArrow(
        partial(_hash_candidate_windows, window, cover, buckets), WINDOWS_SCHEMA
    )
    duplicates = checkpoint(
        windows.groupBy("bucket").applyInArrow(
            make_grouped_map_fn(_find_duplicate_windows, buckets), WINDOW_STARTS_SCHEMA
        )
    )
    discard(repeated_anchors)
    starts_by_doc = duplicates.groupBy("bucket").applyInArrow(
        _group_starts_by_document, f"row {ROW_KEY_TYPE}, places array<int>"
    )

    @F.arrow_udf(DEDUPLICATED_TEXT_SCHEMA)
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(window, texts[span], starts[span])
                for span in text_spans(texts)
            ]
        )

    joined = splittable_join(
        docs.select(build_row_key(), F.struct("*").alias("document")),
        starts_by_doc,
        "row",
        "left",
    )
    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    result = remove_windows_udf.asNondeterministic()(
        sanitize_text("document.text"),
        F.coalesce("places", F.array().cast("array<int>")),
    )
    return joined.select("document", result.alias("cut")).select("document", "cut.*")


def _deduplicate_slices(batches) -> Iterator[pa.RecordBatch]:
    """Slice the batches and deduplicate each slice by key, so that a row is emitted at most once per slice."""
    for batch in slice_batches(batches):
        unique_idx = np.unique(batch["key"].to_numpy(), return_index=True)[1]
        yield batch if len(unique_idx) == len(batch) else batch.take(unique_idx)


def _emit_anchors(
    window: int, cover: DifferenceCover, buckets: int, batches
) -> Iterator[pa.RecordBatch]:
    """Hash the anchors at cover positions and pack them by bucket.

    Anchors only select candidate windows, so a short hash is enough: collisions cost time but don't affect results.
    """
    anchor_length = window - cover.period + 1
    for batch in _deduplicate_slices(batches):
        words = WordBatch(batch["text"])
        long_enough = np.repeat(words.counts >= window, words.counts)
        anchor_idx = np.flatnonzero(
            cover.holds(words.places) & words.has_room_for(anchor_length) & long_enough
        )
        hashes = ngram_hashes(words.hashes, anchor_length)[anchor_idx]
        order = np.argsort(hashes)
        anchor_idx = anchor_idx[order]
        hashes = hashes[order]
        keys = batch["key"].to_numpy()[words.owners[anchor_idx]]
        yield arrays.pack_by_bucket(
            np.where(arrays.is_run_start(hashes), hashes >> 32, keys) % buckets,
            key=keys,
            place=words.places[anchor_idx].astype(np.int32),
            hash=hashes.astype(np.int32),
            settled=arrays.get_run_lengths(arrays.get_run_offsets(hashes)) > 1,
        )


def _find_repeated_anchors(buckets: int, parcels: pa.Table) -> pa.Table:
    keys, positions, hashes, is_local_repeat = arrays.unpack_buckets(
        parcels, "key", "place", "hash", "settled"
    )
    order = np.argsort(hashes)
    repeat_idx = order[
        is_local_repeat[order]
        | (arrays.get_run_lengths(arrays.get_run_offsets(hashes[order])) > 1)
    ]
    return pa.table(
        arrays.pack_by_bucket(
            keys[repeat_idx] % buckets,
            key=keys[repeat_idx],
            place=positions[repeat_idx],
        )
    )


def _argsort_distinct(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of distinct records in sorted order. Duplicate input rows all emit the same positions."""
    order = np.lexsort(columns[::-1])
    return order[arrays.is_run_start(*(column[order] for column in columns))]


def _group_anchors_by_document(parcels: pa.Table) -> pa.Table:
    keys, positions = arrays.unpack_buckets(parcels, "key", "place")
    order = _argsort_distinct(keys, positions)
    offsets = arrays.get_run_offsets(keys[order])
    return pa.table(
        {
            "key": keys[order[offsets[:-1]]],
            "places": arrays.to_list_array(positions[order], offsets),
        }
    )


def _cumulative_marked_counts(words: WordBatch, positions: pa.Array) -> np.ndarray:
    """Mark the words at each text's `positions` and return the prefix sums of that mask."""
    text_idx = arrays.get_segment_ids(
        arrays.lengths_to_offsets(positions.value_lengths())
    )
    positions = positions.flatten().to_numpy()
    is_marked = np.zeros(len(words.starts), bool)
    is_marked[
        (words.offsets[text_idx] + positions)[positions < words.counts[text_idx]]
    ] = True
    return arrays.lengths_to_offsets(is_marked)


def _hash_candidate_windows(
    window: int, cover: DifferenceCover, buckets: int, batches
) -> Iterator[pa.RecordBatch]:
    """Hash every window that has a repeated anchor within its first period."""
    for batch in _deduplicate_slices(batches):
        words = WordBatch(batch["text"])
        cum_anchors = _cumulative_marked_counts(words, batch["places"])
        starts = np.flatnonzero(words.has_room_for(window))
        starts = starts[cum_anchors[starts + cover.period] > cum_anchors[starts]]
        hashes, check_hashes = (
            ngram_hashes(words.hashes, window, seed)[starts] for seed in (1, 2)
        )
        ids, keys = (
            batch["row"].field(name).to_numpy()[words.owners[starts]]
            for name in ("id", "key")
        )
        positions = words.places[starts].astype(np.int32)
        order, is_first, is_duplicate = _rank_occurrences(
            hashes, check_hashes, ids, keys, positions
        )
        emit_idx = order[is_first | is_duplicate]
        is_local_duplicate = is_duplicate[is_first | is_duplicate]
        yield arrays.pack_by_bucket(
            np.where(is_local_duplicate, keys[emit_idx], check_hashes[emit_idx] >> 32)
            % buckets,
            key=keys[emit_idx],
            place=positions[emit_idx],
            id=ids[emit_idx],
            hash=hashes[emit_idx],
            check=check_hashes[emit_idx].astype(np.int32),
            settled=is_local_duplicate,
        )


def _rank_occurrences(
    hashes, check_hashes, *position_cols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort windows by hash, then by position.

    Returns the sort order and two masks in that order: each window's first occurrence, and those that start later.
    """
    order = np.lexsort((*reversed(position_cols), check_hashes, hashes))
    is_first = arrays.is_run_start(hashes[order], check_hashes[order])
    first_idx = order[is_first][np.cumsum(is_first) - 1]
    return (
        order,
        is_first,
        np.any(
            [column[order] != column[first_idx] for column in position_cols], axis=0
        ),
    )


def _find_duplicate_windows(buckets: int, parcels: pa.Table) -> pa.Table:
    hashes, check_hashes, ids, keys, positions, is_local_duplicate = (
        arrays.unpack_buckets(parcels, "hash", "check", "id", "key", "place", "settled")
    )
    order, _, duplicates = _rank_occurrences(hashes, check_hashes, ids, keys, positions)
    duplicates = order[duplicates | is_local_duplicate[order]]
    return pa.table(
        arrays.pack_by_bucket(
            keys[duplicates] % buckets,
            key=keys[duplicates],
            place=positions[duplicates],
            id=ids[duplicates],
        )
    )


def _group_starts_by_document(parcels: pa.Table) -> pa.Table:
    ids, keys, positions = arrays.unpack_buckets(parcels, "id", "key", "place")
    order = _argsort_distinct(keys, ids, positions)
    offsets = arrays.get_run_offsets(ids[order], keys[order])
    row_keys = pa.StructArray.from_arrays(
        [ids[order[offsets[:-1]]], keys[order[offsets[:-1]]]], ["id", "key"]
    )
    return pa.table(
        {"row": row_keys, "places": arrays.to_list_array(positions[order], offsets)}
    )


def _remove_windows(window: int, texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Remove the windows at `starts`. Each word is removed together with its trailing whitespace."""
    words = WordBatch(texts)
    cum_starts = _cumulative_marked_counts(words, starts)
    removed_idx = np.flatnonzero(
        cum_starts[1:]
        > cum_starts[np.maximum(np.arange(len(words.starts)) + 1 - window, 0)]
    )
    run_offsets = arrays.get_run_offsets(
        removed_idx - np.arange(len(removed_idx)), words.owners[removed_idx]
    )
    first_word = removed_idx[run_offsets[:-1]]
    last_word = removed_idx[run_offsets[1:] - 1]
    text_idx = words.owners[first_word]

    byte_starts = words.starts[first_word]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[last_word + 1],
        words.text_offsets[text_idx + 1],
    )
    segment_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
        )
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    text_offsets = (
        words.text_offsets
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )

    bounds = [
        words.places[first_word].astype(np.int32),
        (words.places[last_word] + 1).astype(np.int32),
    ]
    columns = {
        "text": arrays.to_binary_array(words.data[keep_mask], text_offsets).view(
            pa.string()
        ),
        "n_words": words.counts,
        "n_removed": arrays.segment_sum(last_word - first_word + 1, span_offsets),
        "removed_spans": arrays.to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "stop"]), span_offsets
        ),
    }
    return pa.record_batch(columns).to_struct_array()
