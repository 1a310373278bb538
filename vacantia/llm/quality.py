"""An interpretable quality classifier: a sparse ensemble of weighted rules over text statistics."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.cluster import ship_package
from vacantia.llm.documents import select_texts, sanitize_text
from vacantia.llm.rules import RuleEnsemble, fit_rules
from vacantia.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from vacantia.operators.joins import splittable_join


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    sparsity: float = 0.1,
) -> RuleEnsemble:
    """Train a rule ensemble to predict `labels.quality` (0 or 1) on at most `max_training_rows` labelled documents.

    Rows are sampled by a hash of the id. The limit bounds the data broadcast (ids and labels) and collected
    (statistics). Labels that are null, not 0 or 1, or have no matching document are ignored. Duplicate labels count
    once, and conflicting labels are both kept. If there are no labels, every document scores 1.

    The lasso penalty is `sparsity / sqrt(sample size)`, which keeps rules from overfitting to isolated noisy labels.
    """
    ship_package(docs.sparkSession)
    texts = select_texts(docs)
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int")
    )
    matched_labels = splittable_join(
        valid_labels.distinct(), texts.select("doc_id"), "doc_id", "left_semi"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sampled_labels = matched_labels.orderBy(*sort_keys).limit(max_training_rows)

    stats_df = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "doc_id",
        "quality",
        F.col("row.key").alias("key"),
        compute_text_statistics(F.col("text")).alias("statistics"),
    )
    sample = (
        stats_df.distinct()
        .orderBy(*sort_keys, "key")
        .limit(max_training_rows)
        .select("quality", "statistics.*")
    )
    table = sample.toArrow()
    features = {name: table[name].to_numpy() for name in STATISTIC_NAMES}
    return fit_rules(
        features,
        table["quality"].to_numpy().astype(np.float64),
        sparsity / np.sqrt(max(len(table), 1)),
    )


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Return each input row as a `document` struct along with its `score`, the predicted probability of label 1.

    The score depends only on the text, and null text is treated as empty. No shuffle is required.
    """
    ship_package(docs.sparkSession)
    stats_df = docs.select(
        F.struct("*").alias("document"),
        compute_text_statistics(sanitize_text()).alias("statistics"),
    )
    return stats_df.select(
        "document", rules.probability(F.col("statistics")).alias("score")
    )
