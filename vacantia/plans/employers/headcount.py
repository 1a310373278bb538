"""Company size over time, from the headcount snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.numbers import relative_change
from vacantia.functions.times import (
    parse_epoch_millis,
    get_previous_month_value,
    to_utc_month,
)
from vacantia.operators.history import as_of_join
from vacantia.operators.joins import materialize_for_reuse, splittable_join
from vacantia.plans.links import (
    company_id_by_name,
    latest_snapshots,
    count_postings_by_name,
    with_company_id,
)
from vacantia.sources.tables import Source, read_table, read_tables

BAND_STARTS = (10, 100, 1_000, 10_000)

# Larger timestamps are either in milliseconds or invalid.
MAX_EPOCH_SECONDS = 9_999_999_999


def postings_by_headcount_band(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per band of their company's latest headcount. The band is null for an unknown company or headcount.

    Unlike the dashboard's count per exact headcount, this counts each posting exactly once.
    """
    postings, companies, snapshots = read_tables(
        spark, source, "job_postings", "companies", "employee_counts"
    )
    posting_counts = count_postings_by_name(postings).join(
        company_id_by_name(companies), "name_key", "left"
    )
    headcount = F.col("employee_count")
    band = F.greatest(
        F.when(headcount.isNotNull(), 0),
        *(F.when(headcount >= start, start) for start in BAND_STARTS),
    )
    return (
        splittable_join(
            posting_counts, latest_snapshots(snapshots), "company_id", "left"
        )
        .groupBy(band.cast("long").alias("band_from"))
        .agg(F.sum("postings").alias("postings"))
    )


def headcount_at_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Join each posting to its company's headcount as of the listing time, to avoid look-ahead bias."""
    postings, companies, snapshots = read_tables(
        spark, source, "job_postings", "companies", "employee_counts"
    )
    listings = with_company_id(
        postings.select("job_id", "listed_time", "company_name"), companies
    )
    timestamped = materialize_for_reuse(
        listings.drop("company_name").withColumn(
            "second", F.floor(parse_epoch_millis("listed_time") / 1000)
        )
    )
    joined = as_of_join(
        timestamped,
        snapshots,
        "company_id",
        at="second",
        recorded="time_recorded",
        value="employee_count",
    )
    return joined.select(
        "job_id", "listed_time", "company_id", "employee_count", "time_recorded"
    )


def headcount_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's last headcount in each UTC month with a snapshot, and its month-over-month growth."""
    month_end_counts = (
        read_table(spark, source, "employee_counts")
        .dropna(subset=["company_id", "employee_count"])
        .filter(F.col("time_recorded").between(0, MAX_EPOCH_SECONDS))
        .groupBy(
            "company_id", to_utc_month(F.col("time_recorded") * 1000).alias("month")
        )
        .agg(
            F.max(F.struct("time_recorded", "employee_count"))["employee_count"].alias(
                "employee_count"
            )
        )
    )
    return month_end_counts.withColumn(
        "previous_count", get_previous_month_value("employee_count", per="company_id")
    ).withColumn(
        "growth", relative_change(F.col("employee_count"), F.col("previous_count"))
    )
