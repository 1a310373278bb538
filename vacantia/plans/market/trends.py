"""Posting trends over time. Days and months are in UTC, and rows with unparseable timestamps are dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacantia.functions.numbers import relative_change
from vacantia.functions.text import normalize_name
from vacantia.functions.times import (
    MILLIS_PER_DAY,
    parse_epoch_millis,
    get_previous_month_value,
    to_utc_date,
    to_utc_month,
)
from vacantia.operators.frames import count_by
from vacantia.operators.history import sessionize
from vacantia.operators.joins import splittable_join
from vacantia.plans.links import distinct_job_values, drop_null_keys
from vacantia.sources.tables import Source, read_table, read_tables


def monthly_industry_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count new jobs per industry and month of first listing, with month-over-month growth."""
    postings, links = read_tables(spark, source, "job_postings", "job_industries")
    first_listed = (
        postings.select("job_id", parse_epoch_millis("listed_time").alias("listed"))
        .dropna()
        .groupBy("job_id")
        .agg(to_utc_month(F.min("listed")).alias("month"))
    )
    industry_jobs = splittable_join(
        distinct_job_values(links, "industry_id", "industry"), first_listed, "job_id"
    )
    return (
        count_by(industry_jobs, "industry", "month", name="jobs")
        .withColumn(
            "previous_jobs",
            F.coalesce(get_previous_month_value("jobs", per="industry"), F.lit(0)),
        )
        .withColumn("growth", relative_change(F.col("jobs"), F.col("previous_jobs")))
    )


def open_postings_per_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count open and newly listed postings per day and work type.

    A posting is open from listing until it closes or, with no closing time, expires. The count is a running sum of +1
    on each posting's first day and -1 on the day after its last, so the cost does not grow with posting duration.
    """
    start = parse_epoch_millis("listed_time")
    end = F.coalesce(parse_epoch_millis("closed_time"), parse_epoch_millis("expiry"))
    intervals = (
        read_table(spark, source, "job_postings")
        .select(
            F.col("formatted_work_type").alias("work_type"),
            start.alias("start"),
            end.alias("end"),
        )
        .filter(F.col("start") <= F.col("end"))
    )
    open_event = F.struct(
        to_utc_date(F.col("start")).alias("day"), F.lit(1).alias("change")
    )
    close_event = F.struct(
        F.date_add(to_utc_date(F.col("end")), 1).alias("day"), F.lit(-1).alias("change")
    )
    deltas = (
        intervals.select("work_type", F.inline(F.array(open_event, close_event)))
        .groupBy("work_type", "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
    )
    window = Window.partitionBy("work_type").orderBy("day")
    running_totals = deltas.select(
        "work_type",
        "opened",
        F.col("day").alias("since"),
        F.datediff(F.lead("day").over(window), "day").alias("days"),
        F.sum("change").over(window).alias("open_postings"),
    )
    daily = running_totals.filter(F.col("open_postings") > 0).withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    return daily.select(
        F.date_add("since", F.col("later")).alias("day"),
        "work_type",
        "open_postings",
        F.when(F.col("later") == 0, F.col("opened")).otherwise(0).alias("new_postings"),
    )


def repost_runs(
    spark: SparkSession, source: Source, max_gap_days: int = 30
) -> DataFrame:
    """Find vacancies reposted under new ids: same company, title and location, at most `max_gap_days` apart."""
    vacancy_key = ["company", "title", "location"]
    listings = read_table(spark, source, "job_postings").select(
        normalize_name("company_name").alias("company"),
        normalize_name("title").alias("title"),
        "location",
        "job_id",
        parse_epoch_millis("listed_time").alias("listed"),
    )
    sessions = sessionize(
        listings.dropna(),
        vacancy_key,
        "listed",
        "job_id",
        max_gap_days * MILLIS_PER_DAY,
    )
    return sessions.filter(F.col("items") > 1).select(
        *vacancy_key,
        F.timestamp_millis("first").alias("first_listed"),
        F.timestamp_millis("last").alias("last_listed"),
        F.col("items").alias("postings"),
    )


def time_to_close(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of jobs `still_open`, per industry and duration in whole days.

    A job's duration runs from its earliest listing to its earliest closing. A job with no closing is right-censored at
    its latest expiry: it is `at_risk` until then and counts as `expired`, not `closed`. Duplicate rows have no effect.
    """
    postings, links = read_tables(spark, source, "job_postings", "job_industries")
    closed_at = F.min(parse_epoch_millis("closed_time"))
    duration_ms = F.coalesce(closed_at, F.max(parse_epoch_millis("expiry"))) - F.min(
        parse_epoch_millis("listed_time")
    )
    jobs = (
        drop_null_keys(postings)
        .groupBy("job_id")
        .agg(
            F.floor(duration_ms / MILLIS_PER_DAY).alias("days"),
            closed_at.isNotNull().alias("is_closed"),
        )
        .filter(F.col("days") >= 0)
    )
    event_counts = (
        splittable_join(
            distinct_job_values(links, "industry_id", "industry"), jobs, "job_id"
        )
        .groupBy("industry", "days")
        .agg(
            F.count_if("is_closed").alias("closed"),
            F.count_if(~F.col("is_closed")).alias("expired"),
        )
    )
    # Timestamps have 13 digits, which limits each window partition to 115,741 distinct durations.
    window = Window.partitionBy("industry")
    at_risk = F.sum(F.col("closed") + F.col("expired")).over(
        window.orderBy(F.desc("days"))
    )
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        window.orderBy("days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "industry",
        "days",
        "at_risk",
        "closed",
        "expired",
        still_open.alias("still_open"),
    )
