import math

import numpy as np

from tests.llm.corpus import collect_by_id, reference_components
from vacantia.llm import embedding_dedup, linking
from vacantia.llm.embedding_dedup import find_near_duplicate_vectors
from vacantia.llm.vector_cells import NO_CELL, Cells


def table(spark, rows, element_type: str = "float"):
    vectors_df = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )
    return vectors_df.selectExpr(
        "*", "vec_id % 3 AS label", "1 AS row", "1 AS digest", "1 AS `group`"
    )


def rotate_vectors(points: np.ndarray, cosines, rng) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to the unit vectors in `points`."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * points + np.sqrt(1 - cosines**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def normalize_vectors(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_high_recall_and_no_false_positives_at_threshold(spark):
    rng = np.random.default_rng(0)
    points = normalize_vectors(rng.normal(size=(4_000, 64)))
    neighbours = rotate_vectors(
        points, np.where(np.arange(4_000) % 2, 0.899, 0.901), rng
    )
    rows = enumerate(np.vstack([points, neighbours]).tolist())
    actual = collect_by_id(
        find_near_duplicate_vectors(table(spark, rows), cell_rows=100),
        "n_links",
        "component_id",
        key="vec_id",
    )
    assert all(actual[4_000 + i] == (0, 4_000 + i) for i in range(1, 4_000, 2))
    assert all(
        actual[4_000 + i] in [(1, i), (0, 4_000 + i)] for i in range(0, 4_000, 2)
    )
    assert np.mean([actual[4_000 + i][0] for i in range(0, 4_000, 2)]) >= 0.95


def test_dense_cluster_across_tiles_matches_brute_force(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 30)
    monkeypatch.setattr(linking, "SLICE_ROWS", 7)
    rng = np.random.default_rng(1)
    points = normalize_vectors(rng.normal(size=(200, 16)))
    cluster = rotate_vectors(
        np.tile(points[0], (100, 1)), rng.uniform(0.93, 0.999, 100), rng
    )
    vectors = rng.permutation(
        np.vstack([points, cluster, np.tile(cluster[0], (40, 1)), 3 * points[:9]])
    )
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    expected = reference_components(
        range(len(vectors)), lambda i, j: cosines[i, j] >= 0.9
    )
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), "double"), cell_rows=200
    )
    assert collect_by_id(result, "component_id", "n_links", key="vec_id") == expected


def reference_link_counts(vectors: np.ndarray) -> np.ndarray:
    return np.array(
        [np.count_nonzero(vectors @ vector >= 0.9) - 1 for vector in vectors]
    )


def collect_link_counts(df) -> np.ndarray:
    return np.array([row.n_links for row in df.orderBy("vec_id").collect()])


def test_splits_oversized_cells_in_batches_without_double_counting_links(
    spark, monkeypatch
):
    depths = []
    original_assign = embedding_dedup._assign
    monkeypatch.setattr(
        embedding_dedup,
        "_assign",
        lambda *args: depths.append(args[-1]) or original_assign(*args),
    )
    monkeypatch.setattr(embedding_dedup, "MIN_WAVE_ROWS", 20_000)
    monkeypatch.setattr(embedding_dedup, "SHARD_VALUES", 2_000)
    rng = np.random.default_rng(2)
    points = normalize_vectors(rng.normal(size=(4_000, 16)))
    vectors = np.vstack([points, rotate_vectors(points, 0.99, rng)])
    input_df = table(spark, enumerate(vectors.tolist()), "double")
    actual = collect_link_counts(
        find_near_duplicate_vectors(
            input_df, probes=3, cell_rows=40, sample_values=40 * 16 * 16
        )
    )
    expected = reference_link_counts(vectors)
    assert depths.count(1) > 1
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()


def test_preserves_links_in_cluster_spanning_many_centroids(spark):
    rng = np.random.default_rng(3)
    points = normalize_vectors(rng.normal(size=(3_000, 64)))
    cluster = rotate_vectors(
        np.tile(points[0], (1_500, 1)), rng.uniform(0.93, 0.99, 1_500), rng
    )
    vectors = np.vstack([points, cluster])
    result = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), "double"), cell_rows=100
    )
    actual = collect_link_counts(result)
    expected = reference_link_counts(vectors)
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()
    assert result.filter("component_id = 0").count() == 1_501


def test_assigns_vector_to_extra_cells_only_near_boundary():
    cells = Cells(np.eye(3), np.arange(3), probes=3, min_cosine=0.9)
    assignments = cells.joined_by(
        normalize_vectors(np.array([[1.0, 0.1, 0.0], [1.0, 0.9, 0.0], [1.0, 1.0, 1.0]]))
    )
    assert [row[row != NO_CELL].tolist() for row in assignments] == [
        [0],
        [0, 1],
        [0, 1, 2],
    ]


def test_partitioning_reduces_comparisons_in_narrow_cone_but_not_for_near_duplicates():
    rng = np.random.default_rng(4)
    axis = np.tile(normalize_vectors(rng.normal(size=(1, 64))), (4_000, 1))
    cone = rotate_vectors(axis, 0.8, rng)
    near_duplicates = rotate_vectors(axis, 0.99, rng)
    assert Cells.fit(cone, 250, 6, 0.9).compared_share(cone) < 0.5
    assert Cells.fit(near_duplicates, 250, 6, 0.9).compared_share(near_duplicates) == 1


def test_does_not_link_invalid_vectors_or_mismatched_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1e200, 1e200],
        [1e-200, 1e-200],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [2.0, 2.0, 0.1],
    ]
    result = find_near_duplicate_vectors(
        table(spark, enumerate(valid_vectors + invalid_vectors), "double")
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in range(19)}
    linked = {0: (1, 0, True), 1: (1, 0, False), 3: (1, 3, True), 4: (1, 3, False)}
    assert (
        collect_by_id(result, "n_links", "component_id", "kept", key="vec_id")
        == singletons | linked
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result = find_near_duplicate_vectors(
        table(spark, [(4, [1.0]), (4, [1.0]), (None, [2.0])])
    ).collect()
    actual = sorted(
        (row.vec_id or 0, row.n_links, row.component_id, row.kept) for row in result
    )
    assert actual == [(0, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True)]
    assert find_near_duplicate_vectors(table(spark, [])).isEmpty()
