"""Naive Bayes stored as two tables, for models with too many classes to hold in memory. Predictions match Spark ML's.

A class's score is its `prior`, plus a constant `per_term` for each term in the row, plus a `gain` for each term that
occurred with the class in training. Only observed (class, term) pairs are stored, and rows are scored by joining on the
term. Class labels are never collected to the driver.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.frames import count_by, array_literal, union_by_name, total
from vacantia.operators.joins import lookup, salted_join, splittable_join
from vacantia.session import materialize


def fit(
    examples: DataFrame, estimator: NaiveBayes, num_features: int, model_dir: str
) -> None:
    """Fit `truth` on binary `features` using the estimator's smoothing and model type, and save the model tables."""
    smoothing = estimator.getSmoothing()
    training = materialize(examples.select("truth", _feature_indices().alias("terms")))
    classes = training.groupBy("truth").agg(
        F.count("*").alias("examples"), total(F.size("terms")).alias("length")
    )
    counts = count_by(
        training.select("truth", F.explode("terms").alias("term")), "truth", "term"
    )
    if estimator.getModelType() == "complement":
        complement_length = training.agg(total(F.size("terms"))).first()[0] - F.col(
            "length"
        )
        prior = F.lit(0.0)
        per_term = F.log(complement_length + num_features * smoothing)
        term_totals = counts.groupBy("term").agg(
            (F.sum("cnt") + smoothing).alias("everywhere")
        )
        counts = splittable_join(counts, term_totals, "term")
        gain = -F.log1p(-F.col("cnt") / F.col("everywhere"))
    else:
        prior = F.log(F.col("examples") + smoothing)
        per_term = -F.log(F.col("length") + num_features * smoothing)
        gain = F.log1p(F.col("cnt") / smoothing)
    class_struct = F.struct(
        "truth", "examples", prior.alias("prior"), per_term.alias("per_term")
    ).alias("class")
    classes.select(class_struct).write.parquet(f"{model_dir}/classes")
    weights = splittable_join(counts, classes, "truth").select(
        "term", class_struct, gain.alias("gain")
    )
    weights.write.parquet(f"{model_dir}/gains")


def predict(df: DataFrame, model_dir: str, *passthrough_cols: str) -> DataFrame:
    """Classify each row by its `features` and return `passthrough_cols` along with the `prediction`."""
    classes, gains = (
        df.sparkSession.read.parquet(f"{model_dir}/{table}")
        for table in ("classes", "gains")
    )
    row_terms = materialize(
        df.select(*passthrough_cols, _feature_indices().alias("terms"))
    )
    bags = materialize(
        row_terms.select("terms")
        .distinct()
        .select("*", F.monotonically_increasing_id().alias("bag"))
    )
    sized_bags = bags.select("bag", F.size("terms").alias("size"), "terms")

    matched_terms = lookup(
        sized_bags.select("bag", "size", F.explode("terms").alias("term")),
        gains,
        "term",
    )
    class_gains = matched_terms.groupBy("bag", "size", "class").agg(
        F.sum("gain").alias("gain")
    )
    # Gains are positive, so among classes that share no term with a row, only the top scorer for its term count is a
    # candidate. Collecting the distinct term counts is safe because they are bounded by the number of features.
    sizes = array_literal(
        [row[0] for row in sized_bags.select("size").distinct().collect()], "array<int>"
    )
    fallbacks = (
        classes.withColumn("size", F.explode(sizes))
        .groupBy("size")
        .agg(F.min(_class_sort_key(F.lit(0.0))).alias("rank"))
    )
    candidates = [
        class_gains.withColumn("rank", _class_sort_key(F.col("gain"))),
        lookup(sized_bags, fallbacks, "size"),
    ]
    predictions = (
        union_by_name(candidates)
        .groupBy("bag")
        .agg(F.min("rank")["truth"].alias("prediction"))
    )
    return salted_join(row_terms, bags.join(predictions, "bag"), "terms").select(
        *passthrough_cols, "prediction"
    )


def _feature_indices() -> Column:
    return F.unwrap_udt("features")["indices"]


def _class_sort_key(gain: Column) -> Column:
    """Return a key that sorts classes by descending score, breaking ties by higher frequency, then smaller label."""
    score = F.col("class.prior") + F.col("size") * F.col("class.per_term") + gain
    return F.struct(
        (-score).alias("score"),
        (-F.col("class.examples")).alias("examples"),
        "class.truth",
    )
