import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from vacantia.llm import queries
from vacantia.llm.documents import is_in_fold
from vacantia.llm.quality import score_quality, train_quality_rules
from vacantia.llm.rules import _fit_lasso_logistic, fit_rules
from vacantia.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values(spark):
    docs = spark.createDataFrame(
        [("Go go 42 go.\n\nGo go 42 go.\n## END",), ("",)], "text string"
    )
    stats, empty_stats = (
        row[0].asDict()
        for row in docs.select(compute_text_statistics(F.col("text"))).collect()
    )
    expected = [
        10,
        2.3,
        1,
        0.3,
        15 / 23,
        5 / 15,
        4 / 23,
        2 / 23,
        0.2,
        0.6,
        0.2,
        2 / 8,
        10 / 3,
        1 / 3,
        2 / 3,
    ]
    assert stats == pytest.approx(dict(zip(STATISTIC_NAMES, expected, strict=True)))
    assert set(empty_stats.values()) == {0}


def test_sparse_rules_learn_conjunction_and_compile_to_native_expressions(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(4_000) for name in "abcd"}
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    noisy_labels = (true_labels ^ (rng.random(4_000) < 0.03)).astype(float)
    rules = fit_rules(
        {name: values[:3_000] for name, values in features.items()},
        noisy_labels[:3_000],
        5e-3,
    )
    scores = spark.createDataFrame(pa.table(features)).select(
        rules.probability(F.struct(*"abcd"))
    )
    assert (
        np.mean((np.ravel(scores.collect()) > 0.5)[3_000:] == true_labels[3_000:])
        > 0.98
    )
    assert len(rules.weights) < 25 and "a > 0.4" in str(rules).replace("0.39", "0.4")
    assert "Python" not in scores._jdf.queryExecution().executedPlan().toString()


def test_lasso_matches_proximal_gradient_descent():
    rng, penalty = np.random.default_rng(1), 0.02
    matrix = np.column_stack([np.ones(600, bool), rng.random((600, 8)) < 0.4])
    labels = (
        rng.random(600)
        < 1 / (1 + np.exp(-(matrix @ [-0.5, 2, -1.5, 1, 0, 0, 0, 0, 0])))
    ).astype(float)
    weights = np.zeros(9)
    for _ in range(3_000):
        weights += (labels - 1 / (1 + np.exp(-(matrix @ weights)))) @ matrix / 600
        weights[1:] = np.sign(weights[1:]) * np.maximum(
            np.abs(weights[1:]) - penalty, 0
        )
    assert 0 < np.count_nonzero(weights[1:]) < 8
    assert _fit_lasso_logistic(matrix, labels, penalty) == pytest.approx(
        weights, abs=2e-3
    )


def test_compiled_rules_match_reference_scores(spark):
    features = dict(
        zip("abc", np.random.default_rng(2).integers(0, 6, (3, 400)).astype(float))
    )
    rules = fit_rules(
        features,
        (features["a"] + features["b"] > 2 * features["c"]).astype(float),
        5e-3,
    )
    assert len(rules.weights) > 3

    def reference_score(row) -> float:
        def matches(rule) -> bool:
            return all(
                (row[feature] > threshold) == above
                for feature, above, threshold in rule
            )

        odds = np.exp(
            rules.intercept
            + sum(weight for rule, weight in rules.weights.items() if matches(rule))
        )
        return odds / (1 + odds)

    rows = (
        spark.createDataFrame(pa.table(features))
        .withColumn("score", rules.probability(F.struct(*"abc")))
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(row) for row in rows]
    )


def test_holdout_accuracy_without_label_leakage(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    docs = queries.read(spark, dataset_dir)
    labels = queries.read(spark, dataset_dir, "labels")
    scores = queries.quality_scores(spark, dataset_dir)
    held_out = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .select("predicted", "quality")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out]) > 0.95

    flipped_label = F.when(
        is_in_fold(*queries.QUALITY_HOLDOUT), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    retrained_scores = queries.predict_document_quality(
        docs.drop("lang", "source"), labels.withColumn("quality", flipped_label)
    )
    assert collect_by_id(
        retrained_scores, "score", key="document.doc_id"
    ) == collect_by_id(scores, "score")


def test_handles_edge_case_rows_and_invalid_labels(spark):
    high_quality = [(doc_id, f"{generate_text(doc_id, 30)}.") for doc_id in range(20)]
    low_quality = [
        (doc_id, generate_text(doc_id, 30) + " #" * 30) for doc_id in range(20, 40)
    ]
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 350_000)], 100),
        (None, None),
        high_quality[0],
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(40)]
    labels += [(0, 1), (104, 0), (104, 1), (2, None), (3, 7), (None, 0), (999, 0)]
    docs = documents(spark, high_quality + low_quality + edge_cases)
    rows = score_quality(
        docs, train_quality_rules(docs, make_labels_df(spark, labels))
    ).collect()
    scores = {row.document.doc_id: row.score for row in rows}
    assert len(rows) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        min(scores[doc_id] for doc_id in range(20))
        > 0.7
        > max(scores[doc_id] for doc_id in range(20, 40))
    )
    assert (
        scores[None] == scores[100] == scores[101] and rows[0].document.score == "score"
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, "b c")])
    rules = train_quality_rules(docs, make_labels_df(spark, labels))
    assert [row.score for row in score_quality(docs, rules).collect()] == [score] * 2


def test_empty_input_returns_no_rows(spark):
    assert queries.predict_document_quality(
        documents(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()
