import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lowered,
    generate_text,
    split_words,
)
from vacantia.llm import queries
from vacantia.llm.cluster import resolve_vocabulary_path
from vacantia.llm.documents import is_in_fold
from vacantia.llm.lattice import Vocabulary
from vacantia.llm.lm_scoring import score_documents, train_language_model


def enumerate_segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, piece in prefixes
            for rest in enumerate_segmentations(word[len(piece) :], pieces)
        ]
        if word
        else [[]]
    )


def test_forward_backward_sums_over_all_segmentations():
    scores = {"▁": -2, "a": -2.5, "b": -3, "ab": -2.2, "▁a": -1.5, "bab": -4, "é": -5}
    pieces = [{"piece": piece, "score": score} for piece, score in scores.items()]
    model = ModelProto(pieces=pieces, trainer_spec={"model_type": TrainerSpec.UNIGRAM})
    vocabulary = Vocabulary(model.SerializeToString())
    words = ["ababab", "b", "éa?"]
    counts = np.array([2, 1, 5])
    prior = vocabulary.prior
    assert prior[vocabulary.pieces.index(b"ab")] / prior[
        vocabulary.pieces.index(b"b")
    ] == pytest.approx(math.exp(0.8))

    marginals, expected = [], np.zeros(len(prior))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f" {word}".encode(), vocabulary.pieces)
        marginals.append(sum(prior[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected, path, count * prior[path].prod() / marginals[-1])
    encoded = pa.array(words).cast(pa.binary())
    assert vocabulary.log_marginals(encoded, np.log(prior)) == pytest.approx(
        np.log(marginals)
    )
    assert vocabulary.expected_counts(encoded, counts, np.log(prior)) == pytest.approx(
        expected
    )


def test_scores_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The the THE end",
        generate_text(0, 350_000, 3_000),
        *(generate_text(seed, 50, 500) for seed in range(30)),
    ]
    docs = documents(spark, enumerate(texts))
    model = train_language_model(
        docs.filter("doc_id % 3 > 0"),
        resolve_vocabulary_path(queries.PIECE_MODEL_FILE),
        rounds=1,
    )
    weights = dict(zip(model.vocabulary.value.pieces, model.piece_weights, strict=True))
    assert sum(map(math.exp, [*weights.values(), model.end_weight])) == pytest.approx(1)

    @cache
    def compute_log_marginal(word: str) -> float:
        word_bytes = f" {word}".encode()
        forward_log_probs = [0.0]
        for stop in range(1, len(word_bytes) + 1):
            starts = [
                start
                for start in range(max(0, stop - 48), stop)
                if word_bytes[start:stop] in weights
            ]
            forward_log_probs.append(
                np.logaddexp.reduce(
                    [
                        forward_log_probs[start] + weights[word_bytes[start:stop]]
                        for start in starts
                    ]
                )
            )
        return forward_log_probs[-1]

    tokenized_docs = [[*split_words(lowered(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 3
        for token in tokens
    )
    train_tokens = counts.total()
    actual = collect_by_id(
        score_documents(docs, model),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    for doc_id, tokens in enumerate(tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (train_tokens + len(counts) + 1))
            for token in tokens
        )
        score = (
            sum(map(compute_log_marginal, tokens[:-1])) + model.end_weight
        ) / math.log(10)
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id] == pytest.approx(
            (len(tokens), n_known, train_tokens, base_score, score), rel=1e-9
        )


def test_training_improves_held_out_likelihood(spark, data_dir):
    docs = queries.read(spark, str(data_dir / "sf0.001"))
    is_held_out = is_in_fold(*queries.LANGUAGE_MODEL_HOLDOUT)
    path = resolve_vocabulary_path(queries.PIECE_MODEL_FILE)
    models = [
        train_language_model(docs.filter(~is_held_out), path, rounds)
        for rounds in (0, 2)
    ]
    score_before, score_after = (
        sum(
            collect_by_id(
                score_documents(docs.filter(is_held_out), model), "score"
            ).values()
        )
        for model in models
    )
    assert score_before < 1.2 * score_after < 0


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "b")])
    path = resolve_vocabulary_path(queries.PIECE_MODEL_FILE)
    scored_rows = score_documents(
        docs, train_language_model(docs, path, rounds=0)
    ).collect()
    assert sorted(10**row.base_score for row in scored_rows) == pytest.approx(
        [2 * 4 / 100, 3 * 4 / 100, 3 * 4 / 100]
    )
    untrained_model = train_language_model(documents(spark, []), path)
    rows = score_documents(docs, untrained_model).collect()
    assert {(row.n_known, row.train_tokens, row.base_score) for row in rows} == {
        (0, 0, 0)
    }
    assert all(-math.inf < row.score < 0 for row in rows)
    assert score_documents(documents(spark, []), untrained_model).isEmpty()
