"""Impute missing yearly pay, experience level and industry for job postings.

Each pipeline trains on 80% of the job ids, saves its model alongside the database's tables, evaluates it on the
remaining 20% and returns one prediction per job. The `<model>_quality` table stores the metrics and references the
saved model, so `score` can apply it to later deliveries.
"""

import logging
import math
import uuid
from typing import Any

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.pay import has_yearly_pay, yearly_pay
from vacantia.models import tabular_bayes
from vacantia.models.features import (
    is_holdout,
    whitespace_terms,
    categorical_terms,
    with_hashed_features,
    word_terms,
)
from vacantia.operators.frames import count_by
from vacantia.operators.joins import salted_join, splittable_join
from vacantia.operators.ranking import first_per_group, desc_with_tiebreakers
from vacantia.plans.links import distinct_job_values, drop_null_keys
from vacantia.session import discard, materialize
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_table

log = logging.getLogger(__name__)

SALARY = "salary"
LEVEL = "experience_level"
INDUSTRY = "industry"
PREDICTION_COLUMNS = {
    SALARY: "predicted_pay",
    LEVEL: "predicted_level",
    INDUSTRY: "predicted_industry",
}

NUM_FEATURES = 2**14

# A classifier has one weight per class and feature. Up to this many classes, the model is held in memory and sent to
# every executor. Above that, the same model is stored as tables and applied with a join.
CLASSES_IN_MEMORY = 512

# Loss on log pay is quadratic up to the threshold and linear beyond it. The first pass uses residuals from the median,
# the second from the first fit. This caps the influence of outliers caused by typos or a wrong pay period.
HUBER_THRESHOLDS = (1.0, 0.3)

# Default salary prediction when no training posting includes pay.
FALLBACK_PAY = 50_000.0


def predict_salary(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Predict each job's yearly pay from its title, company, location, experience level and work type.

    Most postings omit pay. The model is a ridge regression on log pay with Huber loss, fitted to all training rows
    by iteratively reweighted least squares. It is evaluated by the mean absolute error of log pay.
    """
    database = database or Database.scratch(spark)
    postings = drop_null_keys(read_table(spark, source, "job_postings"))
    labelled = postings.filter(has_yearly_pay()).withColumn(
        "label", F.log(yearly_pay())
    )
    training = labelled.filter(~is_holdout())
    num_rows, mean, median = training.agg(
        F.count("*"), F.avg("label"), F.percentile_approx("label", 0.5)
    ).first()

    metadata: dict[str, Any] = {
        "constant": math.exp(mean) if num_rows else FALLBACK_PAY,
        "log_median": median,
    }
    if num_rows:
        metadata["path"] = _save_model(
            database, SALARY, _fit_robust_regression(training, num_rows, median)
        )

    predictions = _store_predictions(database, SALARY, postings, metadata)
    metrics = salted_join(
        labelled.filter(is_holdout()).select("job_id", "label"), predictions, "job_id"
    ).agg(
        F.count("*").alias("held_out"),
        F.avg(F.abs(F.log("predicted_pay") - F.col("label"))).alias("log_error"),
        F.avg(F.abs(F.lit(median).cast("double") - F.col("label"))).alias(
            "baseline_log_error"
        ),
    )
    _publish(database, SALARY, metadata, metrics)
    return predictions


def predict_experience_level(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Predict each job's experience level from its title, work type and description using naive Bayes."""
    database = database or Database.scratch(spark)
    postings = drop_null_keys(read_table(spark, source, "job_postings"))
    labelled = postings.withColumn("truth", F.col("formatted_experience_level")).dropna(
        subset=["truth"]
    )
    metadata = _train_classifier(database, LEVEL, labelled, NaiveBayes(smoothing=0.02))

    predictions = _store_predictions(database, LEVEL, postings, metadata)
    holdout = salted_join(
        labelled.filter(is_holdout()).select("job_id", "truth"), predictions, "job_id"
    )
    correctness = holdout.select(
        *_correctness_columns(F.col(PREDICTION_COLUMNS[LEVEL]), metadata)
    )
    _publish(database, LEVEL, metadata, _compute_accuracy(correctness))
    return predictions


def predict_missing_industry(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Predict each job's industry from its title and company. Jobs without an industry are excluded from three KPIs.

    Uses complement naive Bayes, which best handles the strong class imbalance between industries. A prediction
    is correct if it matches any of the job's industries.
    """
    database = database or Database.scratch(spark)
    postings = drop_null_keys(read_table(spark, source, "job_postings"))
    labels = distinct_job_values(
        read_table(spark, source, "job_industries"), "industry_id", "truth"
    )
    records = postings.select("job_id", "title", "company_name")
    deduplicated = first_per_group(
        records,
        ["job_id"],
        [F.asc_nulls_last("title"), F.asc_nulls_last("company_name")],
    )
    examples = materialize(splittable_join(labels, deduplicated, "job_id"))
    metadata = _train_classifier(
        database, INDUSTRY, examples, NaiveBayes(smoothing=0.2, modelType="complement")
    )

    predictions = _store_predictions(database, INDUSTRY, postings, metadata)
    holdout = splittable_join(examples.filter(is_holdout()), predictions, "job_id")
    correctness = holdout.select(
        "job_id", *_correctness_columns(F.col(PREDICTION_COLUMNS[INDUSTRY]), metadata)
    )
    per_job = correctness.groupBy("job_id").agg(
        *(F.max(name).alias(name) for name in ("hit", "baseline_hit"))
    )
    _publish(database, INDUSTRY, metadata, _compute_accuracy(per_job))

    labelled_jobs = (
        examples.select("job_id").distinct().withColumn("has_industry", F.lit(True))
    )
    return predictions.join(labelled_jobs, "job_id", "left").select(
        "job_id",
        "held_out",
        F.col("has_industry").isNotNull().alias("has_industry"),
        PREDICTION_COLUMNS[INDUSTRY],
    )


def score(database: Database, name: str, postings: DataFrame) -> DataFrame:
    """Apply the saved model `name` ('salary', 'experience_level' or 'industry') to the given postings."""
    return _predict(name, drop_null_keys(postings), load_model_metadata(database, name))


def load_model_metadata(database: Database, name: str) -> dict[str, Any]:
    """Return the model's metadata, including its storage path and its `constant` baseline prediction."""
    metadata = database.properties(f"{name}_quality")
    if not metadata:
        raise LookupError(f"Database {database.name} has no trained {name} model")
    return metadata


def _build_features(postings: DataFrame, name: str) -> DataFrame:
    """Add the model's `features`. Only the level model benefits from the description, so the others never read it."""
    extra_terms = {
        SALARY: [
            categorical_terms(
                "company_name",
                "location",
                "formatted_work_type",
                "formatted_experience_level",
            )
        ],
        LEVEL: [
            categorical_terms("formatted_work_type"),
            whitespace_terms("description"),
        ],
        INDUSTRY: [categorical_terms("company_name")],
    }
    return with_hashed_features(
        postings, [word_terms("title"), *extra_terms[name]], NUM_FEATURES
    )


def _fit_robust_regression(
    training: DataFrame, num_rows: int, median: float
) -> LinearRegressionModel:
    examples = materialize(
        _build_features(training, SALARY).select("features", "label")
    )
    # Spark applies regularization per row; dividing by the row count makes it act like one extra posting per term.
    estimator = LinearRegression(
        regParam=1 / num_rows,
        standardization=False,
        solver="l-bfgs",
        maxIter=20,
        weightCol="weight",
    )
    scored = examples.withColumn("prediction", F.lit(median))
    for threshold in HUBER_THRESHOLDS:
        weight = threshold / F.greatest(
            F.abs(F.col("label") - F.col("prediction")), F.lit(threshold)
        )
        model = estimator.fit(
            scored.select("features", "label", weight.alias("weight"))
        )
        scored = model.transform(examples)
    discard(examples)
    return model


def _train_classifier(
    database: Database, name: str, examples: DataFrame, estimator: NaiveBayes
) -> dict[str, Any]:
    """Train a classifier on all `truth` labels in the non-holdout `examples` and return its metadata."""
    training = examples.filter(~is_holdout())
    class_counts = count_by(training, "truth").orderBy(
        *desc_with_tiebreakers("cnt", "truth")
    )
    classes = [row.truth for row in class_counts.take(CLASSES_IN_MEMORY + 1)]
    metadata: dict[str, Any] = {"constant": classes[0] if classes else None}
    if len(classes) > CLASSES_IN_MEMORY:
        metadata["tables"] = _new_model_path(database, name)
        tabular_bayes.fit(
            _build_features(training, name), estimator, NUM_FEATURES, metadata["tables"]
        )
    elif len(classes) > 1:
        indexed = training.withColumn(
            "label", F.array_position(F.lit(classes), F.col("truth")) - 1
        )
        metadata |= {
            "classes": classes,
            "path": _save_model(
                database, name, estimator.fit(_build_features(indexed, name))
            ),
        }
    return metadata


def _predict(name: str, postings: DataFrame, metadata: dict[str, Any]) -> DataFrame:
    """Return the prediction for each job's most viewed record. Scoring before aggregating avoids shuffling text."""
    if "tables" in metadata:
        scored = tabular_bayes.predict(
            _build_features(postings, name), metadata["tables"], "job_id", "views"
        )
        prediction = F.col("prediction")
    elif "path" not in metadata:
        scored = postings
        prediction = F.lit(metadata["constant"]).cast(
            "double" if name == SALARY else "string"
        )
    elif name == SALARY:
        scored = LinearRegressionModel.load(metadata["path"]).transform(
            _build_features(postings, name)
        )
        prediction = F.exp("prediction")
    else:
        classifier = (
            NaiveBayesModel.load(metadata["path"])
            .setProbabilityCol("")
            .setRawPredictionCol("")
        )
        scored = classifier.transform(_build_features(postings, name))
        prediction = F.get(F.lit(metadata["classes"]), F.col("prediction").cast("int"))
    most_viewed_prediction = F.max(F.struct("views", prediction.alias("answer")))[
        "answer"
    ]
    return scored.groupBy("job_id").agg(
        most_viewed_prediction.alias(PREDICTION_COLUMNS[name])
    )


def _store_predictions(
    database: Database, name: str, postings: DataFrame, metadata: dict[str, Any]
) -> DataFrame:
    predictions = _predict(name, postings, metadata).select(
        "job_id", is_holdout().alias("held_out"), PREDICTION_COLUMNS[name]
    )
    return database.replace(f"{name}_predictions", predictions)


def _new_model_path(database: Database, name: str) -> str:
    return database.folder("models", f"{name}-{uuid.uuid4().hex}")


def _save_model(
    database: Database, name: str, model: NaiveBayesModel | LinearRegressionModel
) -> str:
    path = _new_model_path(database, name)
    model.save(path)
    return path


def _correctness_columns(prediction: Column, metadata: dict[str, Any]) -> list[Column]:
    label = F.col("truth")
    return [
        label.eqNullSafe(prediction).alias("hit"),
        label.eqNullSafe(metadata["constant"]).alias("baseline_hit"),
    ]


def _compute_accuracy(correctness: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of the majority-class baseline."""
    return correctness.agg(
        F.count("*").alias("held_out"),
        F.avg(F.col("hit").cast("int")).alias("accuracy"),
        F.avg(F.col("baseline_hit").cast("int")).alias("baseline_accuracy"),
    )


def _publish(
    database: Database, name: str, metadata: dict[str, Any], metrics: DataFrame
) -> None:
    """Store the metrics and, in the same write, register the new model as the one that `score` uses."""
    stored_metrics = database.replace(f"{name}_quality", metrics, properties=metadata)
    log.info("Quality of the %s model: %s", name, stored_metrics.first().asDict())
