"""Near-duplicate detection for embeddings, comparing vectors within the cells of a hierarchical spherical k-means.

1. Identical vectors are deduplicated, and all vectors of the same dimension form a root cell.
2. A cell is split using centroids that a single task fits on a bounded sample. Each vector is assigned to the nearest
   child cell, plus a few others if it is close to their boundaries. Oversized child cells are split recursively, so the
   number of cells scales with the data. Neither centroids nor vectors are collected to the driver.
3. Leaf cells are compared pairwise in tiles. A pair is counted only in the first cell that contains both vectors.

Because cells overlap, their total size is several times the input. They are processed in multiple passes (waves), and
shuffle files are deleted after each pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import (
    checkpoint,
    make_cogrouped_map_fn,
    make_grouped_map_fn,
    get_num_shards,
    ship_package,
)
from vacantia.llm.documents import build_row_key
from vacantia.llm.linking import assign_components, collapse_duplicates, find_links
from vacantia.llm.vector_cells import NO_CELL, Cells, normalize_rows
from vacantia.operators.frames import union_by_name
from vacantia.operators.joins import lookup
from vacantia.session import discard

TILE_ROWS = 4_000
SHARD_VALUES = 2_000_000
MAX_CENTROIDS = 4_096
SAMPLES_PER_CENTROID = 16
# A child cell is split further only if at most this fraction of its comparisons would remain.
MAX_COMPARED_FRACTION = 0.5
# Each pass shuffles this many rows per distinct vector, or MIN_WAVE_ROWS in total if that is larger.
PASS_SIZE_FACTOR = 1.5
MIN_WAVE_ROWS = 100_000

CENTROID_SCHEMA = "group long, number int, label int, centroid array<float>"


@dataclass(frozen=True)
class _SearchConfig:
    min_cosine: float
    probes: int
    cell_rows: int
    sample_values: int
    wave_rows: float


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    probes: int = 6,
    cell_rows: int = 1_000,
    sample_values: int = 8_000_000,
) -> DataFrame:
    """Link (`vec_id`, `embedding`) rows whose double-precision cosine similarity is at least `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links`, `component_id` (the smallest id in the connected component)
    and `kept` (true for the component's first vector). There are no false positives. Each split assigns a vector to at
    most `probes` cells, and a link is missed only if its two vectors end up with no cell in common. A split targets
    `cell_rows` rows per cell, is fitted on a sample of up to about `sample_values` vector elements, and assigns every
    row. A dense cluster of near-duplicates stays in one cell regardless of size, since almost all its pairs are links.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, have no links. Only vectors of
    the same dimension are compared. Null ids sort last. Duplicate rows link to each other and get the same result.
    """
    if probes < 1 or cell_rows < 1:
        raise ValueError("A vector needs a cell, and a cell needs a row")
    ship_package(vectors.sparkSession)
    max_abs = F.greatest(
        F.abs(F.array_max("embedding")), F.abs(F.array_min("embedding"))
    )
    is_valid = (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (F.size(F.array_compact("embedding")) == F.size("embedding"))
    )
    digest = F.when(
        is_valid,
        F.struct(*(F.xxhash64(F.lit(seed), "embedding").alias(seed) for seed in "ab")),
    )
    rows = vectors.select(
        "vec_id",
        build_row_key("vec_id", "embedding"),
        digest.alias("digest"),
        "embedding",
    )
    distinct = collapse_duplicates(
        rows.withColumn("length", F.size("embedding")), "embedding", "length"
    )
    nodes = checkpoint(distinct.select("digest", "node", "copies"))

    rows_per_pass = max(MIN_WAVE_ROWS, PASS_SIZE_FACTOR * nodes.count())
    settings = _SearchConfig(
        min_cosine, probes, cell_rows, sample_values, rows_per_pass
    )
    root_columns = {
        "group": F.col("length").cast("long"),
        "earlier": F.array().cast("array<int>"),
    }
    links = union_by_name(
        _search_cells(
            distinct.drop("digest").withColumns(root_columns),
            distinct,
            settings,
            depth=0,
        )
    )
    return assign_components(rows.drop("embedding"), nodes, links).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _search_cells(
    members: DataFrame, stored: DataFrame, settings: _SearchConfig, depth: int
) -> Iterator[DataFrame]:
    """Yield the `find_links` results for each cell, recursively splitting oversized cells.

    In `members`, `group` identifies the cell and `earlier` lists the preceding cells the vector was also assigned to.
    `stored` is the materialized DataFrame backing `members`, and is discarded as soon as the last pass has read it.
    """
    cell_sizes = checkpoint(
        members.groupBy("group", "length").agg(F.count("*").alias("size"))
    )
    size = F.col("size")
    # Assuming balanced cells, a split reduces the comparisons to a fraction of `probes * cell_rows / size`.
    oversized_cells = cell_sizes.filter(
        size
        > (settings.probes * settings.cell_rows / MAX_COMPARED_FRACTION if depth else 1)
    )
    if oversized_cells.isEmpty():
        yield from _compare_within_cells(members, cell_sizes, settings)
        discard(stored, cell_sizes)
        return

    centroids = _fit_centroids(members, oversized_cells, settings, depth)
    divided = checkpoint(
        cell_sizes.join(centroids.filter(F.col("number") == 0), "group", "left_semi")
    )
    leaf_cells = cell_sizes.filter(size > 1).join(divided, "group", "left_anti")
    if not leaf_cells.isEmpty():
        yield from _compare_within_cells(
            lookup(members, divided.select("group"), "group", "left_anti"),
            leaf_cells,
            settings,
        )
    pass_filters = (
        [] if divided.isEmpty() else _build_pass_filters(divided, size, settings)
    )
    for pass_filter in pass_filters:
        assigned = _assign(
            members.filter(pass_filter),
            divided.filter(pass_filter),
            centroids,
            settings,
            depth,
        )
        if pass_filter is pass_filters[-1]:
            discard(stored)
        yield from _search_cells(
            _explode_cell_assignments(assigned), assigned, settings, depth + 1
        )
    discard(stored, cell_sizes, centroids, divided)


def _compare_within_cells(
    members: DataFrame, cell_sizes: DataFrame, settings: _SearchConfig
) -> Iterator[DataFrame]:
    for pass_filter in _build_pass_filters(
        cell_sizes, F.col("size") * F.ceil(F.col("size") / TILE_ROWS), settings
    ):
        yield find_links(
            members.filter(pass_filter),
            F.lit(1 / TILE_ROWS),
            partial(_linker, settings.min_cosine),
        )


def _build_pass_filters(
    cell_sizes: DataFrame, shuffled_rows: Column, settings: _SearchConfig
) -> list[Column]:
    """Return filter conditions that partition the cells into one or more passes."""
    total_rows, num_cells = cell_sizes.agg(
        F.sum(F.least(shuffled_rows, F.lit(settings.wave_rows))), F.count("*")
    ).first()
    num_passes = min(get_num_shards(total_rows, settings.wave_rows), max(num_cells, 1))
    return [F.pmod("group", F.lit(num_passes)) == i for i in range(num_passes)]


def _fit_centroids(
    members: DataFrame, oversized_cells: DataFrame, settings: _SearchConfig, depth: int
) -> DataFrame:
    """Fit centroids for each oversized cell that is worth splitting. `label` identifies a centroid's child cell."""
    centroid_limit = F.greatest(
        F.floor(settings.sample_values / SAMPLES_PER_CENTROID / F.col("length")),
        F.lit(1),
    )
    num_centroids = F.least(
        F.ceil(F.col("size") * settings.probes / settings.cell_rows),
        centroid_limit,
        F.lit(MAX_CENTROIDS),
    )
    hashed = lookup(
        members,
        oversized_cells.select("group", "size", num_centroids.alias("wanted")),
        "group",
    ).withColumn("draw", F.xxhash64("node", "group"))
    sample = hashed.filter(
        F.pmod("draw", "size") < F.col("wanted") * SAMPLES_PER_CENTROID
    )
    by_cell = sample.select("group", "wanted", "draw", "embedding").groupBy("group")
    return checkpoint(
        by_cell.applyInArrow(
            make_grouped_map_fn(_fit_cell_centroids, settings, depth), CENTROID_SCHEMA
        )
    )


def _fit_cell_centroids(
    settings: _SearchConfig, depth: int, sample: pa.Table
) -> pa.Table:
    points = normalize_rows(
        sample.sort_by("draw")["embedding"].combine_chunks()
    ).astype(np.float32)
    cells = Cells.fit(
        points, sample["wanted"][0].as_py(), settings.probes, settings.min_cosine
    )
    num_centroids, dim = cells.centroids.shape
    centroids = pa.table(
        {
            "group": pa.repeat(sample["group"][0], num_centroids),
            "number": np.arange(num_centroids, dtype=np.int32),
            "label": cells.labels.astype(np.int32),
            "centroid": arrays.to_list_array(
                cells.centroids.ravel(),
                arrays.lengths_to_offsets(np.full(num_centroids, dim)),
            ),
        }
    )
    return (
        centroids.slice(0, 0)
        if depth and cells.compared_share(points) > MAX_COMPARED_FRACTION
        else centroids
    )


def _assign(
    members: DataFrame,
    divided: DataFrame,
    centroids: DataFrame,
    settings: _SearchConfig,
    depth: int,
) -> DataFrame:
    """Assign members of the `divided` cells to child `cells`, replicating each cell's centroids to all its shards."""
    shard_counts = divided.select(
        "group", F.ceil(F.col("size") * F.col("length") / SHARD_VALUES).alias("shards")
    )
    sharded = lookup(members, shard_counts, "group").select(
        *members.columns, F.pmod("node.key", "shards").alias("shard")
    )
    replicated = centroids.join(shard_counts, "group").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    schema = sharded.withColumn("cells", F.lit(None).cast("array<int>")).schema
    cogrouped = sharded.groupBy("group", "shard").cogroup(
        replicated.groupBy("group", "shard")
    )
    return checkpoint(
        cogrouped.applyInArrow(
            make_cogrouped_map_fn(_assign_shard_to_cells, settings, depth), schema
        ).drop("shard")
    )


def _assign_shard_to_cells(
    settings: _SearchConfig, depth: int, members: pa.Table, centroids: pa.Table
) -> pa.Table:
    if not len(members):
        return members.append_column("cells", pa.array([], pa.list_(pa.int32())))
    centroids = centroids.sort_by("number")
    unit_centroids = normalize_rows(centroids["centroid"].combine_chunks()).astype(
        np.float32
    )
    cells = Cells(
        unit_centroids,
        centroids["label"].to_numpy(),
        settings.probes,
        settings.min_cosine,
    )
    assignments = cells.joined_by(
        normalize_rows(members["embedding"].combine_chunks()).astype(np.float32)
    )
    is_assigned = assignments != NO_CELL
    # Members of a cell have the same ancestor cells, so depth and label are enough to identify their earlier cells.
    cell_ids = (depth * MAX_CENTROIDS + assignments[is_assigned]).astype(np.int32)
    return members.append_column(
        "cells",
        arrays.to_list_array(
            cell_ids, arrays.lengths_to_offsets(is_assigned.sum(axis=1))
        ),
    )


def _explode_cell_assignments(assigned: DataFrame) -> DataFrame:
    exploded = assigned.select("*", F.posexplode("cells").alias("place", "cell"))
    earlier_cells = F.concat("earlier", F.slice("cells", 1, F.col("place")))
    return exploded.withColumns(
        {"group": F.xxhash64("group", "cell"), "earlier": earlier_cells}
    ).drop("cells", "place", "cell")


def _linker(min_cosine: float, rows: pa.Table):
    embeddings = rows["embedding"].combine_chunks()
    earlier_cells = _to_padded_matrix(rows["earlier"].combine_chunks())

    def compute_link_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_linked = (
            normalize_rows(embeddings.take(left))
            @ normalize_rows(embeddings.take(right)).T
            >= min_cosine
        )
        left_idx, right_idx = np.divmod(np.flatnonzero(is_linked), len(right))
        for left_cells in earlier_cells[left].T:
            has_cell = left_cells[left_idx] != NO_CELL
            left_idx = left_idx[has_cell]
            right_idx = right_idx[has_cell]
            already_compared = (
                left_cells[left_idx, None] == earlier_cells[right[right_idx]]
            ).any(axis=1)
            is_linked[left_idx[already_compared], right_idx[already_compared]] = False
        return is_linked

    return compute_link_mask


def _to_padded_matrix(lists: pa.Array) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=0)), NO_CELL, np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
