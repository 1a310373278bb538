"""A prefix trie over conversation turns, used to measure the savings from sharing prefixes during training.

Each conversation is a row of turn ids. Rows are range-partitioned into shards, and each shard sorts its padded matrix.
A node starts wherever a row differs from the previous row in any column up to the node's own, and `reduceat`
aggregates its rows. Only nodes on a shard's first or last row can span shards; these boundary nodes are merged
afterwards. This avoids skew: an opening turn or a whole conversation shared by a third of the corpus is spread over
many shards instead of one.

Long conversations are split into bands of `BAND_TURNS` turns to bound the padding. Each band is a row whose first
column, `stem`, is a hash of all preceding turns. Turns and prefixes are compared by 128-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import get_num_buckets, checkpoint, ship_package
from vacantia.llm.documents import sanitize_text
from vacantia.operators.frames import count_by, union_by_name
from vacantia.operators.joins import lookup
from vacantia.operators.ranking import with_running_totals

BAND_TURNS = 16
SHARD_ROWS = 100_000
DIGEST_BYTES = 16

SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", *SUBTREE_COLUMNS)
SHARD_NODES_SCHEMA = (
    ", ".join(f"{name} long" for name in (*NODE_COLUMNS, "column", "size"))
    + ", ending array<long>, node binary, parent binary"
)


class PrefixTrie(NamedTuple):
    """Each node is keyed by `conv_id`, the smallest id among its conversations, and `depth`, measured in turns."""

    nodes: DataFrame
    """Per node: `parent_conv_id` (null for the root), `n_convs` (conversation count), `n_children`, and the subtree
    totals `n_leaves` and `saved_tokens` (code points of text saved by not repeating shared turns)."""

    endings: DataFrame
    """Ids of the conversations that end at each node, as ascending `ending` arrays no longer than a shard. The id
    ranges of a node's arrays don't overlap."""


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from rows of `conv_id`, `turn`, `role` and `text`. The root is at depth 0 and has no text.

    A null role or text is treated as empty, and two turns match if both fields are equal. Turns are ordered by `turn`
    (nulls first), then by role and text; a duplicate row counts as an additional turn. Rows with a null `conv_id` and
    any extra columns are ignored. `conversations` may list additional ids without turns, which end at the root. If
    there are no conversations, the trie has no nodes.
    """
    ship_package(turns.sparkSession)
    conv_ids = union_by_name(
        df.select(F.col("conv_id").cast("long"))
        for df in (turns, conversations)
        if df is not None
    )
    bands = _group_turns_into_bands(turns, conv_ids.dropna().distinct())
    zero_totals = dict.fromkeys(SUBTREE_COLUMNS, F.lit(0).cast("long"))
    if bands.filter(F.col("band") > 0).isEmpty():
        return _build_sharded_trie(
            bands.withColumns({"stem": F.lit(""), **zero_totals})
        )[0]

    bands = _add_prefix_hashes(bands)
    _, band_roots = _build_sharded_trie(
        bands.filter(F.col("band") > 0).withColumns(zero_totals)
    )
    return _build_sharded_trie(checkpoint(_add_subtree_totals(bands, band_roots)))[0]


def _group_turns_into_bands(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the concatenated turn `digests` and their `sizes` per `conv_id` and `band`. Only the last band is partial."""
    role = sanitize_text("role")
    text = sanitize_text()
    turn_key = F.struct("conv_id", "turn").alias("moment")
    cleaned = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        turn_key,
    )
    cleaned = cleaned.dropna(subset=["conv_id"])
    duplicate_keys = count_by(cleaned, "moment").filter(F.col("cnt") > 1)
    # Only shuffle the text when it is needed as a tiebreaker.
    hashed = lookup(cleaned, duplicate_keys, "moment", "left").select(
        "conv_id",
        "turn",
        F.when(F.col("cnt").isNotNull(), F.struct("role", "text")).alias("tie"),
        F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias("digest"),
        F.length("text").alias("size"),
    )
    # Append a sentinel row to each conversation so that it always has a final band, even an empty one.
    with_sentinels = checkpoint(union_by_name([hashed, conversations]))
    numbered = with_running_totals(
        with_sentinels,
        ["conv_id"],
        [F.col("digest").isNull(), "turn", "tie"],
        place=F.lit(1),
    )
    band = F.floor((F.col("place") - 1) / BAND_TURNS).alias("band")
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "digest", "size")))
    return checkpoint(
        numbered.groupBy("conv_id", band).agg(
            F.unhex(F.array_join(sorted_turns["digest"], "")).alias("digests"),
            F.array_compact(sorted_turns["size"]).alias("sizes"),
        )
    )


def _add_prefix_hashes(bands: DataFrame) -> DataFrame:
    """Add `stem`, a running sum of earlier bands' hashes. Two bands share it exactly when all preceding turns match."""
    hashes = {
        name: F.xxhash64(F.lit(name), "band", "digests").cast("decimal(20, 0)")
        for name in ("first_sum", "second_sum")
    }
    running_sums = with_running_totals(
        bands.filter(F.size("sizes") == BAND_TURNS), ["conv_id"], ["band"], **hashes
    )
    prefix_hashes = running_sums.select(
        "conv_id",
        (F.col("band") + 1).alias("band"),
        F.concat_ws(":", *hashes).alias("stem"),
    )
    return checkpoint(
        bands.join(prefix_hashes, ["conv_id", "band"], "left").fillna("", ["stem"])
    )


def _add_subtree_totals(bands: DataFrame, band_roots: DataFrame) -> DataFrame:
    """Add subtree totals from deeper bands to each row. A prefix's totals are attributed to its smallest `conv_id`."""
    root_totals = band_roots.select(
        "conv_id", F.floor(F.col("depth") / BAND_TURNS).alias("band"), *SUBTREE_COLUMNS
    )
    deeper_bands = (
        bands.filter(F.col("band") > 0)
        .select("conv_id", "band")
        .join(root_totals, ["conv_id", "band"], "left")
    )
    running_sums = with_running_totals(
        deeper_bands.fillna(0),
        ["conv_id"],
        [F.desc("band")],
        leaves=F.col("n_leaves"),
        saved=F.col("saved_tokens"),
    )
    subtree_totals = running_sums.select(
        "conv_id", F.col("band") - 1, "n_children", "leaves", "saved"
    )
    return bands.join(
        subtree_totals.toDF("conv_id", "band", *SUBTREE_COLUMNS),
        ["conv_id", "band"],
        "left",
    ).fillna(0, SUBTREE_COLUMNS)


def _build_sharded_trie(bands: DataFrame) -> tuple[PrefixTrie, DataFrame]:
    """Return the trie of `bands` and the band roots (`stem` nodes), which duplicate the previous band's last column."""
    path = F.concat(F.unhex(F.md5("stem")), "digests").alias("path")
    rows = bands.select("conv_id", "band", path, "sizes", *SUBTREE_COLUMNS)
    shards = rows.repartitionByRange(
        get_num_buckets(rows.sparkSession, rows.count(), SHARD_ROWS), "path", "conv_id"
    )
    shard_nodes = checkpoint(
        shards.mapInArrow(partial(_build_shard_nodes, BAND_TURNS), SHARD_NODES_SCHEMA)
    )
    interior_nodes = shard_nodes.filter(F.col("node").isNull())
    boundary_nodes = shard_nodes.filter(F.col("node").isNotNull())
    merged_nodes = checkpoint(_merge_boundary_nodes(boundary_nodes))

    parents = merged_nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("whole_parent")
    )
    nodes = lookup(
        union_by_name([interior_nodes, merged_nodes]), parents, "parent", "left"
    ).withColumn(
        "parent_conv_id",
        F.when(F.col("depth") > 0, F.coalesce("whole_parent", "parent_conv_id")),
    )
    endings = union_by_name(
        [
            interior_nodes,
            boundary_nodes.drop("conv_id").join(
                merged_nodes.select("node", "conv_id"), "node"
            ),
        ]
    )
    trie = PrefixTrie(
        nodes.filter((F.col("column") > 0) | (F.col("depth") == 0)).select(
            *NODE_COLUMNS
        ),
        endings.filter(F.size("ending") > 0).select("conv_id", "depth", "ending"),
    )
    return trie, nodes.filter(F.col("column") == 0)


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge boundary nodes across shards, then add each node's contribution to its own and its ancestors' totals."""
    column = F.col("column")

    def get_ancestor_path(level: Column) -> Column:
        return F.col("node").substr(F.lit(1), ((level + 1) * DIGEST_BYTES).cast("int"))

    sums = (F.sum(name).alias(name) for name in ("n_convs", *SUBTREE_COLUMNS))
    merged = boundary_nodes.groupBy("node", "depth", "column", "size").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )
    merged = merged.withColumn(
        "parent", F.when(column > 0, get_ancestor_path(column - 1))
    )
    merged = merged.join(
        count_by(merged, F.col("parent").alias("node")), "node", "left"
    ).withColumn("n_children", F.col("n_children") + F.coalesce("cnt", F.lit(0)))
    ancestor_totals = (
        merged.withColumn("at", F.explode(F.sequence(F.lit(0), column)))
        .groupBy(get_ancestor_path(F.col("at")).alias("node"))
        .agg(
            F.count_if((F.col("n_children") == 0) & (column < BAND_TURNS)).alias(
                "leaves"
            ),
            F.sum((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        )
    )
    return merged.join(ancestor_totals, "node").withColumns(
        {
            "n_leaves": F.col("n_leaves") + F.col("leaves"),
            "saved_tokens": F.col("saved_tokens") + F.col("saved"),
        }
    )


def _to_padded_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Convert a ragged array to a zero-padded matrix."""
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _encode_turn_ids(paths: pa.Array) -> np.ndarray:
    """Encode prefix and turn digests as a padded matrix of 1-based dense ranks, matching the shards' sort order."""
    data, offsets = arrays.to_ragged_bytes(paths)
    digests = arrays.to_binary_array(data, np.arange(0, len(data) + 1, DIGEST_BYTES))
    return _to_padded_matrix(
        pc.rank(digests, tiebreaker="dense").to_numpy().astype(np.int32),
        np.diff(offsets) // DIGEST_BYTES,
    )


def _build_shard_nodes(band_turns: int, batches) -> Iterator[pa.RecordBatch]:
    """Yield a shard's trie nodes bottom-up, from the last column to the first.

    Each row accumulates the leaf counts and savings of the nodes that start at it, so that their ancestors can sum
    them. A boundary node is keyed by its path in `node`, and its own contribution is deferred until it is merged.
    """
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    rows = pa.concat_batches(batches)
    turn_ids = _encode_turn_ids(rows["path"])
    order = np.lexsort((rows["conv_id"].to_numpy(), *turn_ids.T[::-1]))
    rows, turn_ids = rows.take(order), turn_ids[order]
    is_run_start = np.ones(turn_ids.shape, bool)
    is_run_start[1:] = np.logical_or.accumulate(turn_ids[1:] != turn_ids[:-1], axis=1)

    conv_ids = rows["conv_id"].to_numpy()
    bands = rows["band"].to_numpy()
    lengths = (turn_ids > 0).sum(axis=1) - 1
    sizes = np.pad(
        _to_padded_matrix(rows["sizes"].flatten().to_numpy(), lengths), ((0, 0), (1, 0))
    )
    child_counts, leaf_counts, saved_tokens = (
        rows[name].to_numpy().copy() for name in SUBTREE_COLUMNS
    )
    boundary_paths = rows["path"].take([0, len(rows) - 1])

    def get_boundary_keys(runs: np.ndarray, column: int) -> pa.Array:
        is_interior = (runs > 0) & (runs < is_run_start[:, column].sum() - 1)
        keys = pc.binary_slice(boundary_paths, 0, (column + 1) * DIGEST_BYTES)
        return keys.take(pa.array(np.minimum(runs, 1), mask=is_interior))

    for column in reversed(range(turn_ids.shape[1])):
        parent_column = max(column - 1, 0)
        starts = np.flatnonzero(is_run_start[:, column])
        parent_starts = np.flatnonzero(is_run_start[:, parent_column])
        parents = np.searchsorted(parent_starts, starts, "right") - 1
        is_node = lengths[starts] >= column
        n_convs = np.diff(starts, append=len(rows))
        n_children = np.add.reduceat(child_counts, starts)

        interior = np.flatnonzero(is_node[1:-1]) + 1
        # The next band determines whether a node in a full band's last column is a leaf.
        leaf_counts[starts[interior]] += (n_children[interior] == 0) & (
            column < band_turns
        )
        saved_tokens[starts[interior]] += (n_convs[interior] - 1) * sizes[
            starts[interior], column
        ]
        child_counts = np.bincount(starts[interior], minlength=len(rows))
        terminal_rows = np.flatnonzero((lengths == column) & (column < band_turns))
        nodes = {
            "conv_id": np.minimum.reduceat(conv_ids, starts),
            "depth": bands[starts] * band_turns + column,
            "parent_conv_id": np.minimum.reduceat(conv_ids, parent_starts)[parents],
            "n_convs": n_convs,
            "n_children": n_children,
            "n_leaves": np.add.reduceat(leaf_counts, starts),
            "saved_tokens": np.add.reduceat(saved_tokens, starts),
            "column": np.full(len(starts), column),
            "size": sizes[starts, column].astype(np.int64),
            "ending": arrays.to_list_array(
                conv_ids[terminal_rows],
                np.searchsorted(terminal_rows, np.append(starts, len(rows))),
            ),
            "node": get_boundary_keys(np.arange(len(starts)), column),
            "parent": get_boundary_keys(parents, parent_column),
        }
        yield pa.record_batch(nodes).filter(is_node)
