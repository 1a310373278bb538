"""Tiled pairwise comparison within candidate groups, and clustering of the resulting links into connected components.

Each group is split into tiles of bounded load, and each pair of its tiles forms one block of work. A block never
emits its matching pairs: it outputs each member's link count and a single edge to the root of its local component.
Exact duplicates are collapsed beforehand into one `node`, with their count in `copies`.
"""

from collections.abc import Callable
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import get_num_buckets, checkpoint, make_grouped_map_fn
from vacantia.llm.documents import ROW_KEY_TYPE, extract_id
from vacantia.operators.frames import total
from vacantia.operators.graph import connected_components_by_edge
from vacantia.operators.joins import salted_join, splittable_join

# Takes a bucket's rows and returns a function that maps two arrays of row indices to a boolean link matrix.
Linker = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Tiles are compared in slices of this many rows to bound the number of links held in memory.
SLICE_ROWS = 1_200


def collapse_duplicates(rows: DataFrame, *content_cols: str) -> DataFrame:
    """Deduplicate by `digest`, returning the minimum `row` as `node`, the count as `copies`, and `content_cols`."""
    content_aggs = (F.first(column).alias(column) for column in content_cols)
    grouped = rows.filter(F.col("digest").isNotNull()).groupBy("digest")
    return checkpoint(
        grouped.agg(
            F.min("row").alias("node"), F.count("*").alias("copies"), *content_aggs
        )
    )


def find_links(
    members: DataFrame, share: Column, linker: Linker, leads: Column | None = None
) -> DataFrame:
    """Compare nodes pairwise within each `group`. `share` is the fraction of a tile's capacity that a member uses.

    Pass `leads` if every link is known to have at least one member that satisfies it. The remaining members then go
    into separate tiles, which are only compared with the leading tiles.
    `members` is read more than once. Returns `node`, `links` and `root` for each block in which a node has links.
    """
    leads = F.lit(True) if leads is None else leads
    group_loads = members.groupBy("group").agg(
        total(F.when(leads, share)).alias("leading_load"),
        total(F.when(~leads, share)).alias("other_load"),
        F.count("*").alias("size"),
    )
    num_lead_tiles = F.ceil("leading_load")
    num_other_tiles = F.ceil("other_load")
    groups = checkpoint(group_loads.filter((F.col("size") > 1) & (num_lead_tiles > 0)))
    cost = (
        F.col("leading_load") * (num_lead_tiles + num_other_tiles)
        + F.col("other_load") * num_lead_tiles
    )
    num_buckets = get_num_buckets(
        members.sparkSession, groups.agg(F.sum(cost)).first()[0], 2
    )

    tile = F.when(leads, F.pmod("node.key", num_lead_tiles)).otherwise(
        num_lead_tiles + F.pmod("node.key", num_other_tiles)
    )
    last_tile = (
        F.when(leads, num_lead_tiles + num_other_tiles).otherwise(num_lead_tiles) - 1
    )
    tiled = salted_join(members, groups, "group").select(
        *members.columns, tile.alias("tile"), last_tile.alias("last_tile")
    )
    paired = tiled.select(
        "*", F.explode(F.sequence(F.lit(0), "last_tile")).alias("other")
    )
    blocks = paired.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    bucketed = blocks.withColumn(
        "bucket", F.pmod(F.xxhash64("group", "low", "high"), F.lit(num_buckets))
    )
    schema = f"node {ROW_KEY_TYPE}, links long, root {ROW_KEY_TYPE}"
    return checkpoint(
        bucketed.groupBy("bucket").applyInArrow(
            make_grouped_map_fn(_compare_blocks, linker, SLICE_ROWS), schema
        )
    )


def assign_components(
    rows: DataFrame, nodes: DataFrame, block_links: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to `rows`. A row with a null `digest` has no links."""
    link_counts = block_links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components_by_edge(block_links, "node", "root")
    counts_with_roots = link_counts.join(roots, "node", "left")
    nodes_with_links = splittable_join(
        nodes.select("digest", "node", "copies"), counts_with_roots, "node", "left"
    )
    components = nodes_with_links.select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("root", "node").alias("root"),
    )
    root = F.coalesce("root", "row")
    return salted_join(rows, components, "digest", "left").select(
        *rows.columns,
        F.coalesce("links", F.lit(0)).alias("n_links"),
        extract_id(root).alias("component_id"),
        (root == F.col("row")).alias("kept"),
    )


def _compare_blocks(linker: Linker, slice_rows: int, rows: pa.Table) -> pa.Table:
    nodes = rows["node"].combine_chunks()
    group, low, high, tile, copies = (
        rows[name].to_numpy() for name in ("group", "low", "high", "tile", "copies")
    )
    order = np.lexsort(
        (nodes.field("key").to_numpy(), nodes.field("id").to_numpy(), high, low, group)
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    link_fn = linker(rows)

    for start, stop in pairwise(
        arrays.get_run_offsets(group[order], low[order], high[order])
    ):
        block = order[start:stop]
        left, right = (
            np.flatnonzero(tile[block] == side[block]) for side in (low, high)
        )
        is_same_tile = low[block[0]] == high[block[0]]
        local_roots = np.arange(len(block))
        for left_slice, right_slice in product(
            _split_tile(left, slice_rows), _split_tile(right, slice_rows)
        ):
            if is_same_tile and left_slice[0] > right_slice[0]:
                continue
            src, dst = np.divmod(
                np.flatnonzero(link_fn(block[left_slice], block[right_slice])),
                len(right_slice),
            )
            src, dst = left_slice[src], right_slice[dst]
            if is_same_tile:
                src, dst = src[src < dst], dst[src < dst]
            np.add.at(link_counts, block[src], copies[block[dst]])
            np.add.at(link_counts, block[dst], copies[block[src]])
            local_roots = find_local_components(
                len(block), local_roots[src], local_roots[dst]
            )[local_roots]
        roots[block] = block[local_roots]

    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "node": nodes.take(linked),
            "links": link_counts[linked],
            "root": nodes.take(roots[linked]),
        }
    )


def _split_tile(tile: np.ndarray, size: int) -> list[np.ndarray]:
    return [tile[start : start + size] for start in range(0, len(tile), size)]


def find_local_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of `size` nodes with the smallest node in its component, using hooking and pointer jumping."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots
