import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    documents,
    lowered,
    generate_text,
    split_words,
)
from vacantia.llm import jaccard_join
from vacantia.llm.jaccard_join import (
    JaccardSimilarity,
    join_similar_documents,
    sparse_matmul,
)


def assert_matches_brute_force(
    spark, texts, similarity=JaccardSimilarity(), **join_options
):
    def build_shingles(words: list[str], length: int) -> set:
        return {
            tuple(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        }

    shingle_sets = [
        build_shingles(split_words(lowered(text)), similarity.shingle_words)
        for text in texts
    ]

    def is_similar(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and 100 * overlap >= similarity.min_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    components = reference_components(range(len(shingle_sets)), is_similar)
    expected = {
        doc_id: (len(shingle_sets[doc_id]), root, n_links, root == doc_id)
        for doc_id, (root, n_links) in components.items()
    }
    result = join_similar_documents(
        documents(spark, enumerate(texts)), similarity, **join_options
    )
    assert (
        collect_by_id(result, "n_shingles", "component_id", "n_links", "kept")
        == expected
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(50)}"
    return " ".join(words)


def test_thresholds_transitive_chains_and_edge_cases_match_brute_force(spark):
    base_words = generate_text(1, 104).split()
    long_text = generate_text(3, 300_000)
    threshold_texts = [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
    ]
    chain_words = generate_text(2, 600).split()
    chain_texts = [
        " ".join(chain_words[start : start + 104]) for start in range(480, -1, -10)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *threshold_texts,
            *chain_texts,
            *short_texts,
            long_text,
            f"{long_text} end",
        ],
    )


def test_dense_cluster_and_boilerplate_across_tiles_match_brute_force(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 40)
    near_duplicates = [
        apply_random_edits(generate_text(4, 120), seed, seed % 5) for seed in range(200)
    ]
    boilerplate_texts = [
        f"{generate_text(seed, seed % 40)} {generate_text(5, 80)}"
        for seed in range(10, 110)
    ]
    texts = near_duplicates + boilerplate_texts + [near_duplicates[1]] * 50
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, panels=3)


def test_shared_footer_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_linker = jaccard_join._linker

    def counting_linker(*args):
        link = original_linker(*args)
        return lambda left, right: comparison_count.add(len(left) * len(right)) or link(
            left, right
        )

    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 40)
    monkeypatch.setattr(jaccard_join, "_linker", counting_linker)
    footer = generate_text(0, 100)
    assert_matches_brute_force(
        spark,
        [footer, *(f"{generate_text(seed, 16)} {footer}" for seed in range(1, 301))],
    )
    assert 300 <= comparison_count.value < 1_000


def test_custom_settings_match_brute_force_on_small_vocabulary(spark):
    texts = [generate_text(seed, 3 + seed % 20, vocabulary=5) for seed in range(150)]
    assert_matches_brute_force(
        spark, texts, JaccardSimilarity(shingle_words=2, min_percent=60), panels=1
    )


@pytest.mark.parametrize("columns", [30, 3_000, 100_000])
def test_sparse_matmul_matches_set_intersection_sizes(columns):
    rng = np.random.default_rng(columns)
    left, right = (
        [np.unique(rng.integers(0, columns, 1 + 60 * i)) for i in range(num_rows)]
        for num_rows in (40, 25)
    )
    assert sparse_matmul(left, right).tolist() == [
        [len(np.intersect1d(a, b)) for b in right] for a in left
    ]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text = generate_text(6, 50)
    other_text = generate_text(7, 50)
    rows = [
        (5, text),
        (5, text),
        (None, f"{text} more"),
        (5, other_text),
        (None, generate_text(8, 9)),
        (None, None),
    ]
    result = join_similar_documents(documents(spark, rows)).collect()
    actual = sorted(
        (row.doc_id or 0, row.n_shingles, row.component_id or 0, row.n_links, row.kept)
        for row in result
    )
    assert actual == [
        (0, 0, 0, 0, True),
        (0, 5, 0, 0, True),
        (0, 47, 5, 2, False),
        (5, 46, 5, 0, True),
        (5, 46, 5, 2, True),
        (5, 46, 5, 2, True),
    ]


def test_handles_empty_input(spark):
    assert join_similar_documents(documents(spark, [])).isEmpty()
