"""Exact Jaccard similarity self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the document-by-shingle incidence matrix, `A @ A.T` contains all pairwise intersection sizes. Almost all pairs
can be pruned using bounds derived from the set sizes:

1. Identical rows are deduplicated.
2. Prefix filtering: columns are ordered by ascending frequency. Two sets can reach the threshold only if they share
   one of their first `size - ceil(threshold * size) + 1` columns. Most rows have no shared prefix column and are pruned.
3. Rows connected by shared prefix columns form the diagonal blocks of the product. Each block is multiplied in tiles,
   and a pair is linked if its overlap reaches the minimum required for the two set sizes.
4. The smaller set of a linked pair shares at least `2 * threshold / (1 + threshold)` of its columns. Rows that share
   less than that with the entire corpus, such as pages with some unique text and a long boilerplate footer, are not
   compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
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
from vacantia.llm.documents import ROW_KEY_TYPE, select_texts
from vacantia.llm.linking import assign_components, collapse_duplicates, find_links
from vacantia.llm.words import WordBatch, ngram_hashes, slice_batches, text_spans
from vacantia.operators.graph import connected_components_by_value
from vacantia.operators.joins import splittable_join
from vacantia.session import discard

ENTRIES_PER_BUCKET = 1_000_000
ENTRIES_PER_TILE = 500_000
TILE_ROWS = 1_000
# A column with at least this many entries in one batch is considered frequent. It is ranked last without an exact
# count, so its entries do not have to be shuffled to a single task.
FREQUENT_COLUMN_THRESHOLD = 8
FREQUENT_COLUMN_LEVEL = 127
# Columns with up to this many pairs are expanded directly; the rest use dense multiplication, one panel at a time.
SPARSE_COLUMN_PAIRS = 32
DENSE_PANEL_COLUMNS = 2_048

SETS_SCHEMA = (
    f"doc_id long, row {ROW_KEY_TYPE}, n_shingles long, digest binary, set_key long"
)
ENTRIES_SCHEMA = (
    "bucket int, column array<long>, set_key array<long>, common array<boolean>"
)
RANKS_SCHEMA = "bucket int, set_key array<long>, rank array<long>"
PREFIXES_SCHEMA = "set_key long, rank long, leads boolean"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match criterion: Jaccard similarity of at least `min_percent` percent over shingles of `shingle_words` words."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word at least, and the threshold is a percentage above 0"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle is padded to one."""
        shingle_size = self.shingle_words
        words = WordBatch(pc.ascii_lower(texts))
        ngrams = ngram_hashes(words.hashes, shingle_size)
        sets = []
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count >= shingle_size:
                shingles = np.sort(ngrams[start : start + count - shingle_size + 1])
                sets.append(shingles[arrays.is_run_start(shingles)])
            else:
                sets.append(
                    ngram_hashes(words.hashes[start : start + count], shingle_size)[:1]
                )
        return sets

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes - (sizes * self.min_percent + 99) // 100 + 1

    def may_lead(self, num_shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Check whether a set with `num_shared` shared columns can match a set of equal or greater size."""
        return (100 + self.min_percent) * num_shared >= 2 * self.min_percent * sizes


def join_similar_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    panels: int = 2,
) -> DataFrame:
    """Link all documents with similar shingle sets and group them into connected components.

    Text is ASCII-lowercased, and shingles are compared by 64-bit hash. A text shorter than a shingle yields a single
    shingle; null or blank text yields none and has no links. Duplicate rows link to each other.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the component),
    `n_links`, `kept` (true for the component's first document) and the `row` key for `filter_kept_documents`. Shingle
    frequencies are counted in `panels` passes; more passes reduce peak disk usage without changing the result.
    """
    ship_package(docs.sparkSession)
    texts = select_texts(docs)
    rows = checkpoint(
        texts.mapInArrow(partial(_summarize_shingle_sets, similarity), SETS_SCHEMA)
    )
    nodes = collapse_duplicates(rows, "set_key", "n_shingles")

    candidates = nodes.join(
        _find_candidate_groups(texts, nodes, similarity, panels), "set_key"
    )
    with_text = splittable_join(
        texts.select(F.col("row").alias("node"), "text"), candidates, "node"
    )
    projected = with_text.select(
        "group", "node", "copies", "n_shingles", "leads", "text"
    )
    members = checkpoint(projected.dropDuplicates(["node"]))
    tile_fraction = F.greatest(
        F.col("n_shingles") / ENTRIES_PER_TILE, F.lit(1 / TILE_ROWS)
    )
    links = find_links(
        members, tile_fraction, partial(_linker, similarity), F.col("leads")
    )
    discard(members)
    return assign_components(rows, nodes, links).select(
        "doc_id", "n_shingles", "component_id", "n_links", "kept", "row"
    )


def _find_candidate_groups(
    texts: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity, panels: int
) -> DataFrame:
    """Return `set_key`, `group` and `leads` for each candidate set. Matching sets are always in the same group."""
    buckets = get_num_buckets(
        texts.sparkSession,
        nodes.agg(F.sum("n_shingles") / panels).first()[0],
        ENTRIES_PER_BUCKET,
    )
    panel_ranks = [
        checkpoint(
            texts.select("text")
            .mapInArrow(
                partial(_emit_panel_entries, similarity, panel, panels, buckets),
                ENTRIES_SCHEMA,
            )
            .groupBy("bucket")
            .applyInArrow(
                make_grouped_map_fn(_rank_shared_columns, buckets), RANKS_SCHEMA
            )
        )
        for panel in range(panels)
    ]
    set_sizes = nodes.select(
        F.pmod("set_key", F.lit(buckets)).cast("int").alias("bucket"),
        "set_key",
        "n_shingles",
    )
    cogrouped = (
        reduce(DataFrame.unionByName, panel_ranks)
        .groupBy("bucket")
        .cogroup(set_sizes.groupBy("bucket"))
    )
    prefixes = checkpoint(
        cogrouped.applyInArrow(
            make_cogrouped_map_fn(_extract_shared_prefixes, similarity), PREFIXES_SCHEMA
        )
    )
    discard(*panel_ranks)
    components = connected_components_by_value(prefixes, "set_key", "rank")
    groups = components.union(
        components.select("root", "root").distinct()
    ).withColumnRenamed("root", "group")
    return groups.join(prefixes.select("set_key", "leads").distinct(), "set_key")


def _compute_set_keys(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64).view(np.int64)


def _summarize_shingle_sets(
    similarity: JaccardSimilarity, batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row": batch["row"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                        for shingles in sets
                    ],
                    pa.binary(),
                ),
                "set_key": _compute_set_keys(sets),
            }
        )


def _emit_panel_entries(
    similarity: JaccardSimilarity, panel: int, panels: int, buckets: int, batches
) -> Iterator[pa.RecordBatch]:
    """Yield the panel's matrix entries, bucketed by column.

    For a frequent column, one entry goes to the column's bucket to flag it and the rest are bucketed by row.
    """
    for batch in slice_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        keys, unique_idx = np.unique(_compute_set_keys(sets), return_index=True)
        columns = np.concatenate([sets[i] for i in unique_idx])
        keys = np.repeat(keys, [len(sets[i]) for i in unique_idx])
        panel_idx = np.flatnonzero(columns % panels == panel)
        panel_idx = panel_idx[np.argsort(columns[panel_idx])]
        columns = columns[panel_idx]
        keys = keys[panel_idx]
        is_frequent = (
            arrays.get_run_lengths(arrays.get_run_offsets(columns))
            >= FREQUENT_COLUMN_THRESHOLD
        )
        bucket_ids = (
            np.where(is_frequent & ~arrays.is_run_start(columns), keys, columns >> 16)
            % buckets
        )
        yield arrays.pack_by_bucket(
            bucket_ids, column=columns, set_key=keys, common=is_frequent
        )


def _rank_shared_columns(buckets: int, parcels: pa.Table) -> pa.Table:
    """Return the ranks of each row's shared columns, bucketed by row.

    The high bits of a rank increase with the column's frequency. The low bits come from the smallest set key that
    contains it, so the many columns common to a cluster of near-duplicates share one rank and yield one edge per member.
    """
    columns, keys, is_frequent = arrays.unpack_buckets(
        parcels, "column", "set_key", "common"
    )
    order = np.argsort(columns)
    order = order[
        is_frequent[order]
        | (arrays.get_run_lengths(arrays.get_run_offsets(columns[order])) > 1)
    ]
    order = order[np.lexsort((keys[order], columns[order]))]
    is_frequent = arrays.reduce_over_runs(
        np.logical_or, is_frequent[order], arrays.get_run_offsets(columns[order])
    )
    is_first = arrays.is_run_start(columns[order], keys[order])
    columns = columns[order[is_first]]
    keys = keys[order[is_first]]
    is_frequent = is_frequent[is_first]

    offsets = arrays.get_run_offsets(columns)
    counts = arrays.get_run_lengths(offsets)
    levels = np.where(
        is_frequent,
        FREQUENT_COLUMN_LEVEL,
        np.ceil(3 * np.log2(counts)).astype(np.int64),
    )
    ranks = levels << 56 | np.where(
        is_frequent, columns, arrays.reduce_over_runs(np.minimum, keys, offsets)
    ) & (2**56 - 1)
    is_shared = is_frequent | (counts > 1)
    return pa.table(
        arrays.pack_by_bucket(
            keys[is_shared] % buckets, set_key=keys[is_shared], rank=ranks[is_shared]
        )
    )


def _extract_shared_prefixes(
    similarity: JaccardSimilarity, parcels: pa.Table, sets: pa.Table
) -> pa.Table:
    """Return the shared-column ranks in each set's prefix. Unshared columns sort first and often fill the prefix."""
    keys, ranks = arrays.unpack_buckets(parcels, "set_key", "rank")
    order = np.lexsort((ranks, keys))
    keys = keys[order]
    ranks = ranks[order]
    sets = sets.sort_by("set_key")
    sizes = sets["n_shingles"].to_numpy()[
        np.searchsorted(sets["set_key"].to_numpy(), keys)
    ]
    offsets = arrays.get_run_offsets(keys)
    num_unshared = sizes - arrays.get_run_lengths(offsets)
    in_prefix = (
        num_unshared + arrays.get_segment_positions(offsets)
        < similarity.prefix_lengths(sizes)
    ) & arrays.is_run_start(keys, ranks)
    can_match_larger = similarity.may_lead(sizes - num_unshared, sizes)
    return pa.table(
        {
            "set_key": keys[in_prefix],
            "rank": ranks[in_prefix],
            "leads": can_match_larger[in_prefix],
        }
    )


def _linker(similarity: JaccardSimilarity, rows: pa.Table):
    texts = rows["text"].combine_chunks()
    sizes = rows["n_shingles"].to_numpy()
    sets = [
        shingles
        for span in text_spans(texts)
        for shingles in similarity.shingle_sets(texts[span])
    ]
    min_percent = similarity.min_percent

    def compute_link_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes_l = sizes[left, None]
        sizes_r = sizes[None, right]
        passes_size_filter = 100 * np.minimum(
            sizes_l, sizes_r
        ) >= min_percent * np.maximum(sizes_l, sizes_r)
        if not passes_size_filter.any():
            return passes_size_filter
        overlaps = sparse_matmul([sets[i] for i in left], [sets[i] for i in right])
        return (100 + min_percent) * overlaps >= min_percent * (sizes_l + sizes_r)

    return compute_link_mask


def sparse_matmul(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute `left @ right.T` for two sparse binary matrices, given as the distinct column indices of each row."""
    (rows_l, columns_l), (rows_r, columns_r) = _to_column_major(left), _to_column_major(
        right
    )
    offsets = arrays.get_run_offsets(columns_l)
    starts_l = offsets[:-1]
    counts_l = np.diff(offsets)
    starts_r = np.searchsorted(columns_r, columns_l[starts_l])
    counts_r = np.searchsorted(columns_r, columns_l[starts_l], "right") - starts_r
    pair_counts = counts_l * counts_r

    sparse_offsets = arrays.lengths_to_offsets(
        np.where(pair_counts <= SPARSE_COLUMN_PAIRS, pair_counts, 0)
    )
    column_idx = arrays.get_segment_ids(sparse_offsets)
    pos_l, pos_r = np.divmod(
        arrays.get_segment_positions(sparse_offsets), counts_r[column_idx]
    )
    flat_idx = (
        rows_l[starts_l[column_idx] + pos_l] * len(right)
        + rows_r[starts_r[column_idx] + pos_r]
    )
    overlaps = np.bincount(flat_idx, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_columns = np.flatnonzero(pair_counts > SPARSE_COLUMN_PAIRS)
    for start in range(0, len(dense_columns), DENSE_PANEL_COLUMNS):
        panel = dense_columns[start : start + DENSE_PANEL_COLUMNS]
        panel_l = _build_dense_panel(
            len(left), rows_l, starts_l[panel], counts_l[panel]
        )
        panel_r = _build_dense_panel(
            len(right), rows_r, starts_r[panel], counts_r[panel]
        )
        overlaps += (panel_l @ panel_r.T).astype(np.int64)
    return overlaps


def _to_column_major(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    columns = np.concatenate(sets)
    order = np.argsort(columns)
    return np.repeat(np.arange(len(sets)), list(map(len, sets)))[order], columns[order]


def _build_dense_panel(
    num_rows: int, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    offsets = arrays.lengths_to_offsets(counts)
    columns = arrays.get_segment_ids(offsets)
    panel = np.zeros((num_rows, len(starts)), np.float32)
    panel[rows[starts[columns] + arrays.get_segment_positions(offsets)], columns] = 1
    return panel
