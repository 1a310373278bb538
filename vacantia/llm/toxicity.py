"""Train a toxicity classifier with weak supervision, following Ratner et al., "Data Programming", 2016.

1. Lexicon and regex labeling functions (voters) vote on every document. If ground-truth labels are available,
   additional lexicons are mined from them.
2. A label model estimates voter accuracies and correlations from corpus-wide counts of vote combinations, and converts
   each document's votes into a probabilistic label.
3. A logistic regression is trained on these labels. Its features are the votes and the terms correlated with them, so
   words outside the lexicons also contribute to the score, though the votes carry most of the weight.

Document text is never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import checkpoint, ship_package
from vacantia.llm.documents import select_texts, sanitize_text
from vacantia.llm.label_model import LabelModel, fit_label_model, sigmoid
from vacantia.llm.voters import DEFAULT_VOTERS, LexiconVoter, Voter, BagOfWordsBatch
from vacantia.llm.words import slice_batches, text_spans
from vacantia.operators.joins import splittable_join
from vacantia.session import discard

# Bounds the data collected to the driver: the label model is fitted on one count per combination of votes and label.
MAX_VOTERS = 20
# Each (minimum distinct words, minimum share of the text) pair defines one voter over the mined terms.
TERM_MINING_THRESHOLDS = ((1, 0.005), (2, 0.01), (2, 0.015), (3, 0.015))
MAX_MINED_TERMS = 300
STEM_LENGTHS = range(3, 9)
# Minimum share of a text's words that a term must match for the text to count toward its document frequency.
MIN_TERM_SHARE = 0.005
# Smooths each term's mean label by adding this many pseudo-documents with the global mean label.
PRIOR_PSEUDOCOUNT = 2.5
# A term's feature value grows with its share of the text and saturates at this share.
TERM_SHARE_CAP = 0.02
RIDGE, NEWTON_STEPS, TOLERANCE = 1.0, 30, 1e-4


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts classifier features from text: an intercept, one vote per voter, and capped term frequencies."""

    voters: tuple[Voter, ...]
    terms: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return ["constant", *(voter.name for voter in self.voters), *self.terms]

    def of(self, texts: pa.Array) -> np.ndarray:
        bags = BagOfWordsBatch(
            texts,
            [*self.terms, *(term for voter in self.voters for term in voter.terms)],
        )
        text_indices, term_ids, shares = bags.term_shares(bags.find(self.terms))
        term_features = np.zeros((len(texts), len(self.terms)), np.float32)
        term_features[text_indices, term_ids] = np.minimum(shares / TERM_SHARE_CAP, 1)
        return np.column_stack(
            [
                np.ones(len(texts), bool),
                *(voter.vote(bags) for voter in self.voters),
                term_features,
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are `features` times `weights`. `label_model` holds the estimated voter statistics."""

    features: FeatureExtractor
    weights: np.ndarray
    label_model: LabelModel

    def __str__(self) -> str:
        voters = self.features.voters
        label_model = self.label_model
        return "\n".join(
            f"{voter.name}: accuracy {accuracy:.3f}, recall {recall:.3f}"
            + (
                f", correlated with {voters[parent].name} ({correlations[parent]:+.2f})"
                if parent >= 0
                else ""
            )
            for voter, accuracy, recall, parent, correlations in zip(
                voters,
                label_model.accuracies,
                label_model.rates[1],
                label_model.parents,
                label_model.correlations,
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_training_rows: int = 30_000,
) -> ToxicityModel:
    """Train a toxicity model from `voters` and, if provided, the ground-truth labels in `labels.toxic` (0 or 1).

    The label model is fitted on the votes for all documents. `max_training_rows` caps two hash-based samples: the
    ground-truth labels used, and the rows with posterior labels used to fit the classifier.

    Labels are ignored if they are null, are not 0 or 1, match no document, or conflict with each other. Duplicate rows
    each count toward the label model but are deduplicated for the classifier. A model trained on empty input scores
    every text near 0.
    """
    if len(voters) + len(TERM_MINING_THRESHOLDS) > MAX_VOTERS:
        raise ValueError(
            f"There is room for {MAX_VOTERS - len(TERM_MINING_THRESHOLDS)} voters; join some of the lists"
        )
    ship_package(docs.sparkSession)
    texts_df = select_texts(docs).select(
        "doc_id", F.col("row.key").alias("key"), "text"
    )
    if labels is None:
        texts_df, mined_terms = (
            texts_df.withColumn("label", F.lit(None).cast("double")),
            (),
        )
    else:
        texts_df = texts_df.join(
            F.broadcast(_sample_labeled_docs(texts_df, labels, max_training_rows)),
            "doc_id",
            "left",
        )
        mined_terms = mine_terms(texts_df.dropna(subset=["label"]))
    thresholds = TERM_MINING_THRESHOLDS if mined_terms else ()
    voters = (
        *voters,
        *(
            LexiconVoter(
                f"{min_words} mined, {min_share:.1%}", mined_terms, min_words, min_share
            )
            for min_words, min_share in thresholds
        ),
    )

    votes_df = checkpoint(
        texts_df.mapInArrow(
            partial(_compute_votes, voters), "key long, label double, votes int"
        )
    )
    vote_counts = (
        votes_df.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by("label")
        .sort_by("votes")
    )
    votes, known_labels, counts = (
        arrays.to_object_array(column) for column in vote_counts.columns
    )
    label_model = fit_label_model(
        _unpack_votes(votes, len(voters)), counts, known_labels
    )

    @F.arrow_udf("double")
    def posterior(packed_votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_unpack_votes(packed_votes.to_numpy(), len(voters)))
        )

    sample_df = votes_df.distinct().orderBy("key").limit(max_training_rows)
    targets_df = checkpoint(
        sample_df.select("key", F.coalesce("label", posterior("votes")).alias("label"))
    )
    examples_df = texts_df.select("key", "text").join(F.broadcast(targets_df), "key")
    extractor = FeatureExtractor(voters, mine_terms(examples_df))
    weights = _fit_classifier(examples_df, extractor)
    discard(votes_df, targets_df)
    return ToxicityModel(extractor, weights, label_model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `document` (a struct of the unchanged input columns) and `score` (toxicity probability) for each row.

    The score depends only on the text, which is not truncated. Null text is scored as empty. No shuffle is required.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        margins = [
            (model.features.of(texts[span]) * model.weights).sum(axis=1)
            for span in text_spans(texts)
        ]
        return pa.array(sigmoid(np.concatenate([np.zeros(0), *margins])))

    return docs.select(
        F.struct("*").alias("document"), score(sanitize_text()).alias("score")
    )


def mine_terms(examples_df: DataFrame) -> tuple[str, ...]:
    """Return the words and stems in `text` associated with a high `label`, most frequent in toxic texts first.

    Labels may be probabilities. A term qualifies if its smoothed mean label is closer to 1 than to the global mean.
    """
    base_rate = examples_df.agg(F.avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return ()
    counts_df = examples_df.select("text", "label").mapInArrow(
        _count_terms, "term string, texts long, toxic double"
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    totals_df = counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.round(F.sum("toxic"), 6).alias("toxic")
    )
    smoothed_mean = (F.col("toxic") + PRIOR_PSEUDOCOUNT * base_rate) / (
        F.col("texts") + PRIOR_PSEUDOCOUNT
    )
    toxic_terms_df = totals_df.filter(smoothed_mean > (1 + base_rate) / 2).orderBy(
        F.desc("toxic"), "term"
    )
    return tuple(row.term for row in toxic_terms_df.take(MAX_MINED_TERMS))


def fit_logistic(design_matrix: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft labels by Newton's method. Column 0 is the intercept."""
    # A weak prior toward "not toxic" keeps the intercept finite when the targets are all identical or empty.
    penalties = np.full(design_matrix.shape[1], RIDGE)
    prior_mean = np.zeros(design_matrix.shape[1])
    penalties[0], prior_mean[0] = 1e-3, -10

    def compute_loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (np.logaddexp(0, margins) - targets * margins).sum() + penalties @ (
            weights - prior_mean
        ) ** 2 / 2

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        predictions = sigmoid(design_matrix @ weights)
        scaled = (
            design_matrix
            * np.sqrt(predictions * (1 - predictions)).astype(design_matrix.dtype)[
                :, None
            ]
        )
        neg_gradient = (targets - predictions) @ design_matrix - penalties * (
            weights - prior_mean
        )
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), neg_gradient)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() >= TOLERANCE
            and compute_loss(weights + step) > current_loss
        ):
            step /= 2
        weights += step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


def _sample_labeled_docs(
    texts_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    labels_by_doc = labels_df.filter(F.col("toxic").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    consistent_df = labels_by_doc.agg(
        F.avg("toxic").cast("double").alias("label")
    ).filter(F.col("label").isin(0, 1))
    matched_df = splittable_join(
        consistent_df, texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return checkpoint(matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def _compute_votes(voters: tuple[Voter, ...], batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        votes = FeatureExtractor(voters).of(batch["text"])[:, 1:].astype(np.int32)
        packed_votes = (votes << np.arange(len(voters))).sum(axis=1).astype(np.int32)
        yield pa.record_batch(
            {"key": batch["key"], "label": batch["label"], "votes": packed_votes}
        )


def _unpack_votes(packed_votes: np.ndarray, voters: int) -> np.ndarray:
    return (packed_votes[:, None] >> np.arange(voters) & 1).astype(bool)


def _count_terms(batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        bags = BagOfWordsBatch(batch["text"])
        terms, matches = bags.all_terms(STEM_LENGTHS)
        text_indices, term_ids, shares = bags.term_shares(matches)
        is_frequent = shares >= MIN_TERM_SHARE
        doc_counts = np.bincount(term_ids[is_frequent], minlength=len(terms))
        label_sums = np.bincount(
            term_ids[is_frequent],
            batch["label"].to_numpy()[text_indices[is_frequent]],
            len(terms),
        )
        yield pa.record_batch(
            {"term": terms, "texts": doc_counts, "toxic": label_sums.astype(float)}
        ).filter(doc_counts > 0)


def _fit_classifier(examples_df: DataFrame, extractor: FeatureExtractor) -> np.ndarray:
    def extract_features(batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = extractor.of(batch["text"])
            rows, columns = np.nonzero(matrix)
            offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
            sparse = {
                "columns": columns.astype(np.int32),
                "values": matrix[rows, columns],
            }
            list_arrays = {
                name: arrays.to_list_array(values, offsets)
                for name, values in sparse.items()
            }
            yield pa.record_batch(
                {"key": batch["key"], "label": batch["label"], **list_arrays}
            )

    features_df = examples_df.mapInArrow(
        extract_features,
        "key long, label double, columns array<int>, values array<float>",
    )
    sample = features_df.distinct().toArrow().sort_by("key")
    columns, values = arrays.unpack_buckets(sample, "columns", "values")
    rows = arrays.get_segment_ids(
        arrays.lengths_to_offsets(sample["columns"].combine_chunks().value_lengths())
    )
    design_matrix = np.zeros((len(sample), len(extractor.names)), np.float32)
    design_matrix[rows, columns] = values
    return fit_logistic(design_matrix, sample["label"].to_numpy())
