"""Score newly delivered postings with the saved models and monitor model performance."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.pay import yearly_pay
from vacantia.models import predictions
from vacantia.models.predictions import (
    INDUSTRY,
    LEVEL,
    PREDICTION_COLUMNS,
    SALARY,
    load_model_metadata,
    score,
)
from vacantia.operators.frames import union_by_name
from vacantia.operators.joins import lookup, splittable_join
from vacantia.operators.ranking import first_per_group
from vacantia.plans.links import distinct_job_values, drop_null_keys
from vacantia.plans.loading.ledger import new_batch_id
from vacantia.plans.loading.updates import admitted_records
from vacantia.session import discard, materialize, run_concurrently
from vacantia.sources import json_feeds
from vacantia.sources.changes import SEQUENCE_COLUMN, to_table_rows
from vacantia.sources.database import Database
from vacantia.sources.feeds import Archive, FeedSource, open_feed
from vacantia.sources.tables import Source, read_table

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = "delivery_predictions"
QUALITY_TABLE = "delivery_model_quality"


def train_models(spark: SparkSession, source: Source, database: Database) -> None:
    """Train the salary, level and industry models on the source's tables, and save them in the database."""
    jobs = (
        predictions.predict_salary,
        predictions.predict_experience_level,
        predictions.predict_missing_industry,
    )
    run_concurrently(spark, lambda train: train(spark, source, database), jobs)


def score_delivery(
    spark: SparkSession,
    folder: FeedSource,
    database: Database,
    source: Source | None = None,
) -> DataFrame:
    """Overwrite `delivery_predictions` with the predicted yearly pay, level and industry of each new posting.

    A posting is new if its id is not in `source`, which defaults to the database, so run this before applying the
    delivery. The latest record of each posting is scored with the saved models, without retraining.

    Metrics for each model and its baseline on the delivery's labelled postings are written to `delivery_model_quality`.
    """
    models = {name: load_model_metadata(database, name) for name in PREDICTION_COLUMNS}
    postings = _read_new_postings(spark, folder, database, source or database)
    scored = postings.select("job_id", "title")
    for model_predictions in run_concurrently(
        spark, lambda name: score(database, name, postings), models
    ):
        scored = scored.join(model_predictions, "job_id")
    stored_predictions = database.replace(PREDICTIONS_TABLE, scored)

    industry_feed = open_feed(spark, folder, "job_industries")
    industries = json_feeds.shred_documents(
        json_feeds.landed(industry_feed.parsed_documents()), "job_industries"
    )
    metrics = _evaluate_models(
        stored_predictions.drop("title").join(postings, "job_id"), industries, models
    )
    for row in database.replace(QUALITY_TABLE, metrics).collect():
        log.info("Quality on the delivery: %s", row.asDict())
    industry_feed.release()
    discard(postings)
    return stored_predictions


def score_archived_delivery(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Train and save the three models on the source's tables, then score its archived delivery."""
    database = database or Database.scratch(spark)
    train_models(spark, source, database)
    return score_delivery(spark, Archive.of(spark, source), database, source)


def _read_new_postings(
    spark: SparkSession, folder: FeedSource, database: Database, source: Source
) -> DataFrame:
    feed = open_feed(spark, folder, "job_postings")
    with admitted_records(
        database, feed, new_batch_id(), table=PREDICTIONS_TABLE
    ) as records:
        incoming = drop_null_keys(to_table_rows(records, "job_postings"))
        stored_ids = read_table(spark, source, "job_postings").select("job_id")
        matched_ids = lookup(
            stored_ids, incoming.select("job_id").distinct(), "job_id", "left_semi"
        ).distinct()
        new_postings = lookup(incoming, matched_ids, "job_id", "left_anti")
        return materialize(
            first_per_group(new_postings, ["job_id"], [F.desc(SEQUENCE_COLUMN)]).drop(
                SEQUENCE_COLUMN
            )
        )


def _evaluate_models(
    scored: DataFrame, industries: DataFrame, models: dict[str, dict]
) -> DataFrame:
    """Return each `model`'s metric (`measure`, `value`), constant `baseline` metric and sample count (`judged`)."""

    def aggregate_metric(
        df: DataFrame, model_name: str, metric: str, value: Column, baseline: Column
    ) -> DataFrame:
        mean_cols = F.avg(value.cast("double")).alias("value"), F.avg(
            baseline.cast("double")
        ).alias("baseline")
        name_cols = F.lit(model_name).alias("model"), F.lit(metric).alias("measure")
        return df.agg(*name_cols, F.count(value).alias("judged"), *mean_cols)

    def compare_to_label(name: str, label_col: str) -> list[Column]:
        return [
            F.col(label_col) == pred
            for pred in (
                F.col(PREDICTION_COLUMNS[name]),
                F.lit(models[name]["constant"]),
            )
        ]

    log_preds = F.log(PREDICTION_COLUMNS[SALARY]), F.lit(
        models[SALARY].get("log_median")
    ).cast("double")
    labelled = splittable_join(
        distinct_job_values(industries, "industry_id", "truth"), scored, "job_id"
    )
    per_job = (
        labelled.groupBy("job_id")
        .agg(*map(F.bool_or, compare_to_label(INDUSTRY, "truth")))
        .toDF("job_id", "hit", "baseline")
    )
    return union_by_name(
        [
            aggregate_metric(
                scored,
                SALARY,
                "log_error",
                *(F.abs(pred - F.log(yearly_pay())) for pred in log_preds)
            ),
            aggregate_metric(
                scored,
                LEVEL,
                "accuracy",
                *compare_to_label(LEVEL, "formatted_experience_level")
            ),
            aggregate_metric(
                per_job, INDUSTRY, "accuracy", F.col("hit"), F.col("baseline")
            ),
        ]
    )
