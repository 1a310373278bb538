import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from vacantia.llm.substring_dedup import DifferenceCover, remove_repeated_passages


def reference_substring_dedup(rows, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        results[doc_id] = (
            len(words),
            len(removed_positions),
            [word for i, word in enumerate(words) if i not in removed_positions],
        )
    return results


def run_substring_dedup(spark, rows, **settings) -> list:
    return remove_repeated_passages(documents(spark, rows), **settings).collect()


def assert_matches_brute_force(spark, texts, window=20, **settings):
    rows = list(enumerate(texts))
    result = run_substring_dedup(spark, rows, window=window, **settings)
    actual = {
        row.document.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in result
    }
    assert len(result) == len(rows) and actual == reference_substring_dedup(
        rows, window
    )


def test_detects_duplicate_window_at_every_offset_pair(spark):
    texts = []
    for first_offset in range(13):
        for second_offset in range(13):
            for length in (19, 20):
                passage = generate_text(len(texts), length)
                texts += [
                    f"{generate_text(-len(texts) - 1, first_offset)} {passage}",
                    f"{'x ' * second_offset}{passage} y{len(texts)}",
                ]
    assert_matches_brute_force(spark, texts)


def test_handles_edge_case_long_and_self_repeating_texts(spark):
    shared_passage = generate_text(1, 60)
    hot_key_texts = [
        f"{generate_text(seed, seed % 7)} {shared_passage} {generate_text(-seed, 5)}"
        for seed in range(2, 200)
    ]
    long_text = (
        f"{generate_text(0, 400_000)} {shared_passage.upper()} {generate_text(0, 25)}"
    )
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, "go " * 500, "a b c " * 40, long_text, *hot_key_texts]
    )


def test_custom_window_and_cover_on_small_vocabulary(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    assert_matches_brute_force(
        spark, texts, window=9, cover=DifferenceCover(7, (0, 1, 3))
    )


def test_reports_removed_spans_and_preserves_whitespace_and_columns(spark):
    passage = generate_text(3, 22)
    rows = {
        row.document.doc_id: row
        for row in run_substring_dedup(
            spark, [(1, passage), (2, f"Intro:\n{passage}\nBye,\tnow ")]
        )
    }
    assert (rows[1].text, rows[1].removed_spans) == (passage, [])
    assert (rows[2].text, [tuple(span) for span in rows[2].removed_spans]) == (
        "Intro:\nBye,\tnow ",
        [(1, 23)],
    )
    assert rows[2].document.places == "places" and rows[2].document.text.endswith(
        "now "
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(4, 30)
    other_text = generate_text(5, 30)
    result = run_substring_dedup(
        spark,
        [
            (7, text),
            (7, text),
            (None, text),
            (8, other_text),
            (8, f"{other_text} more"),
        ],
    )
    removed_counts = sorted((row.document.doc_id or 0, row.n_removed) for row in result)
    assert removed_counts == [(0, 30), (7, 0), (7, 0), (8, 0), (8, 30)]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="cover"):
        DifferenceCover(13, (0, 1, 2, 3))


def test_scales_to_thousands_of_duplicate_rows(spark):
    text = f"{generate_text(1, 970)} {generate_text(1, 30)}"
    duplicates = spark.range(0, 5_000, 1, 4).select(
        F.lit(7).alias("doc_id"), F.lit(text).alias("text")
    )
    counts = (
        remove_repeated_passages(duplicates).groupBy("n_words", "n_removed").count()
    )
    assert counts.collect() == [(1_000, 30, 5_000)]
