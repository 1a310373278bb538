"""Tests for weak supervision using simulated voters, small corpora and held-out labels. All abusive text is synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)
from vacantia.llm import queries, toxicity
from vacantia.llm.documents import is_in_fold
from vacantia.llm.label_model import NO_PARENT, fit_label_model
from vacantia.llm.toxicity import (
    FeatureExtractor,
    fit_logistic,
    score_toxicity,
    train_toxicity_model,
)
from vacantia.llm.voters import PUNCTUATION, DEFAULT_VOTERS, LexiconVoter


def generate_text_with_words(seed: int, *words: str, length: int = 120) -> str:
    all_words = generate_text(seed, length, vocabulary=300).split() + list(words)
    random.Random(seed).shuffle(all_words)
    return " ".join(all_words)


def score_texts(spark, model, texts) -> list[float]:
    scores = collect_by_id(
        score_toxicity(documents(spark, enumerate(texts)), model),
        "score",
        key="document.doc_id",
    )
    return [scores[doc_id] for doc_id in range(len(texts))]


def test_label_model_estimates_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(3)
    true_labels = rng.random(60_000) < 0.2
    recalls = np.array([0.8, 0.7, 0.6, 0.9, 0.4])
    false_positive_rates = np.array([0.02, 0.05, 0.01, 0.1, 0.2])
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], recalls, false_positive_rates
    )
    # Add two voters that are highly correlated with the least accurate one.
    votes = np.column_stack(
        [votes, votes[:, [4]] ^ (rng.random((len(true_labels), 2)) < 0.02)]
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.01
    )
    assert model.parents.tolist() == [NO_PARENT] * 5 + [4, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.03
    assert (
        ((model.posterior(votes) > 0.5) == true_labels).mean()
        > 0.96
        > 0.92
        > ((votes.mean(axis=1) > 0.5) == true_labels).mean()
    )


def test_ground_truth_labels_override_voter_agreement():
    votes = np.array([[0, 0, 0], [1, 1, 0], [0, 0, 1]] * 2, bool)
    model = fit_label_model(
        votes,
        np.array([80, 10, 10, 8_000, 1_000, 1_000]),
        np.array([0, 0, 1, *[np.nan] * 3]),
    )
    assert model.posterior(votes[:3]).round().tolist() == [0, 0, 1]


def test_classifier_matches_mllib_weighted_logistic_regression(spark):
    rng = np.random.default_rng(1)
    design_matrix = np.column_stack([np.ones(400), rng.random((400, 3))])
    targets = 1 / (1 + np.exp(-design_matrix @ [-1, 3, -2, 0] + rng.normal(size=400)))
    rows = [
        (Vectors.dense(row[1:]), label, float(weight))
        for row, target in zip(design_matrix, targets)
        for label, weight in ((0.0, 1 - target), (1.0, target))
    ]
    estimator = LogisticRegression(
        regParam=toxicity.RIDGE / 400,
        standardization=False,
        weightCol="weight",
        tol=1e-9,
    )
    reference = estimator.fit(
        spark.createDataFrame(rows, ["features", "label", "weight"]).coalesce(1)
    )
    assert fit_logistic(design_matrix, targets) == pytest.approx(
        [reference.intercept, *reference.coefficients], abs=5e-3
    )


def test_features_match_reference_word_counts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "«Grolk», GROLKIN grolk! zib | école",
        generate_text_with_words(1, "zib", "zibs"),
    ]
    lexicon = LexiconVoter(
        "made up", ("grolk*", "gro*", "zib"), min_words=2, min_share=0.1
    )
    terms = ("zib", "éco*", "w1*")

    def find_matches(text: str, term: str) -> list[str]:
        words = filter(
            None, (word.lower().strip(PUNCTUATION) for word in split_words(text))
        )
        return [
            word
            for word in words
            if word == term or term.endswith("*") and word.startswith(term[:-1])
        ]

    for text, actual in zip(
        texts, FeatureExtractor((lexicon,), terms).of(pa.array(texts))
    ):
        term_frequencies = [
            len(find_matches(text, term)) / max(len(find_matches(text, "*")), 1)
            for term in terms
        ]
        expected = [
            1,
            text.startswith("«"),
            *(
                min(frequency / toxicity.TERM_SHARE_CAP, 1)
                for frequency in term_frequencies
            ),
        ]
        assert actual.tolist() == pytest.approx([float(value) for value in expected])


def test_each_default_pattern_matches_only_its_example_phrase():
    phrases = {
        "name-calling": "You're such a joke.",
        "threat": "I will find you",
        "death wish": "just drop dead",
        "silencing": "Oh, shut up.",
        "masked abuse": "what the f**k",
        "shouting": "GET OUT OF MY WAY NOW",
        "exclaiming": "No!! Never!!",
    }
    pattern_voters = tuple(voter for voter in DEFAULT_VOTERS if voter.name in phrases)
    votes = FeatureExtractor(pattern_voters).of(
        pa.array([phrases[voter.name] for voter in pattern_voters])
    )
    assert votes[:, 1:].tolist() == np.eye(len(phrases)).tolist()


def test_unlabeled_training_follows_voters_and_generalizes_to_unlisted_words(spark):
    rng = random.Random(2)
    insults = ["idiot", "loser", "scum", "bastard"]
    unlisted_words = [[], ["grolk", "grolkin"], ["grolkish", "grolks"]]
    toxic = [
        generate_text_with_words(
            seed, *rng.sample(insults, rng.choice([2, 3])), *unlisted_words[seed % 3]
        )
        for seed in range(90)
    ]
    clean = [generate_text_with_words(seed) for seed in range(100, 500)]
    model = train_toxicity_model(
        documents(spark, enumerate(toxic + clean + EDGE_CASE_TEXTS))
    )

    test_texts = [
        generate_text_with_words(900, "idiot", "scum"),
        generate_text_with_words(901),
        generate_text_with_words(901, "grolk", "grolkin", "grolkest"),
    ]
    toxic_score, clean_score, unlisted_score = score_texts(spark, model, test_texts)
    assert toxic_score > 0.5 > unlisted_score > 3 * clean_score and clean_score < 0.05
    assert "mockery: accuracy 0.9" in str(model)


def test_learns_lexicons_from_labels_and_tolerates_edge_case_rows(spark):
    toxic = [
        (
            seed,
            generate_text_with_words(seed, *(f"Zibbar{seed}x{i}," for i in range(3))),
        )
        for seed in range(30)
    ]
    clean = [(seed, generate_text_with_words(seed)) for seed in range(100, 300)]
    rows = [
        *toxic,
        *clean,
        *clean[:5] * 20,
        (None, "no id"),
        (100, "a namesake"),
        *enumerate(EDGE_CASE_TEXTS, start=400),
    ]
    valid_labels = [(seed, int(seed < 100)) for seed, _ in toxic[:15] + clean[:100]]
    edge_case_labels = [
        (0, 1),
        (20, 1),
        (20, 0),
        (None, 1),
        (250, None),
        (251, 7),
        (9_999, 1),
    ]
    model = train_toxicity_model(
        documents(spark, rows),
        spark.createDataFrame(
            valid_labels + edge_case_labels, "doc_id long, toxic long"
        ),
    )

    text_with_toxic_suffix = generate_text(5, 100_000) + "".join(
        f" zibbar{i}" for i in range(3_000)
    )
    test_texts = [
        generate_text_with_words(700, "zibbaro", "ZIBBARIN!", "zibbaru"),
        text_with_toxic_suffix,
        generate_text_with_words(701, "zibbaro", length=2_000),
    ]
    scores = score_texts(spark, model, test_texts + EDGE_CASE_TEXTS)
    assert [score >= 0.5 for score in scores] == [True, True] + [False] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert scores[3] == scores[4] and all(0 <= score <= 1 for score in scores)


def test_empty_corpus_gives_near_zero_scores_and_too_many_voters_raises(spark):
    empty_docs = documents(spark, [])
    model = train_toxicity_model(
        empty_docs, spark.createDataFrame([], "doc_id long, toxic long")
    )
    assert (
        score_toxicity(empty_docs, model).collect() == []
        and max(score_texts(spark, model, ["hello", None])) < 0.01
    )
    with pytest.raises(ValueError, match="room for"):
        train_toxicity_model(
            empty_docs,
            voters=[replace(DEFAULT_VOTERS[0], name=str(i)) for i in range(30)],
        )


def test_holdout_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs, labels = (
        queries.read(spark, str(data_dir / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    scores = queries.toxicity_scores(spark, str(data_dir / "sf0.1")).cache()
    positive_rates = dict(
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01

    flipped_label = F.when(
        is_in_fold(*queries.TOXICITY_HOLDOUT), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    retrained_scores = collect_by_id(
        queries.toxicity_scores(spark, str(tmp_path)), "score"
    )
    assert retrained_scores == pytest.approx(collect_by_id(scores, "score"), abs=1e-6)
    scores.unpersist()
