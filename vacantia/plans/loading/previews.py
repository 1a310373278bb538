"""Dry runs that preview each stage of loading an archived delivery, before any table is overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.json import get_json_type
from vacantia.schemas import get_column_names
from vacantia.sources import csv_feeds, json_feeds
from vacantia.sources.database import Database
from vacantia.sources.delivery import (
    read_archived_csv_records,
    read_archived_json_documents,
)
from vacantia.sources.tables import Source, read_table


def preview_csv_feed(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    """Return the rows that a CSV feed would load, each with its source file and record number."""
    parsed = _bind_csv_records(spark, source, feed)
    accepted = csv_feeds.filter_accepted_records(
        parsed, csv_feeds.file_verdicts(parsed)
    )
    return accepted.select("file_name", "record_no", *get_column_names(feed))


def preview_benefits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the benefits that would be loaded, with fields mapped to columns by position."""
    return preview_csv_feed(spark, source, "benefits")


def preview_employee_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the headcount snapshots that would be loaded, with fields cast to the schema's types."""
    return preview_csv_feed(spark, source, "employee_counts")


def preview_job_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the postings that would be loaded, with fields mapped to columns by each file's header."""
    return preview_csv_feed(spark, source, "job_postings")


def ragged_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return posting records with more or fewer fields than their header. They are loaded but should be reviewed."""
    parsed = _bind_csv_records(spark, source, "job_postings")
    ragged_records = parsed.filter(F.col("field_count") != F.size("header"))
    return csv_feeds.filter_accepted_records(
        ragged_records, csv_feeds.file_verdicts(parsed)
    ).select(
        "file_name",
        "record_no",
        F.size("header").cast("long").alias("header_fields"),
        F.col("field_count").cast("long").alias("record_fields"),
        "job_id",
        "title",
    )


def quoted_descriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivered descriptions that contain commas, quotes or line breaks, with CSV quoting removed."""
    postings = _bind_csv_records(spark, source, "job_postings").filter(
        ~F.col("is_header")
    )
    return postings.filter(F.col("description").rlike('[,"\n]')).select(
        "file_name", "record_no", "job_id", "description"
    )


def with_delivered_skills(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Run a trial load: copy job_skills to `job_skills_trial`, append the delivered rows and return the copy."""
    database = database or Database.scratch(spark)
    trial_table = "job_skills_trial"
    database.replace(trial_table, read_table(spark, source, "job_skills"))
    delivered_skills = preview_csv_feed(spark, source, "job_skills").select(
        *get_column_names("job_skills")
    )
    database.append(trial_table, delivered_skills, batch="delivered")
    return database.read(trial_table)


def preview_landed_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each well-formed document as it would be landed, serialized as compact JSON with sorted keys."""
    documents = json_feeds.compact_documents(
        read_archived_json_documents(spark, source)
    )
    return documents.select("file_name", "line_no", "feed", "data")


def document_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per JSON file, the documents that would be landed, skipped as blank or rejected, and their output rows."""
    return json_feeds.count_outcomes_per_file(
        json_feeds.parse_documents(read_archived_json_documents(spark, source))
    )


def document_elements(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per document element, with its JSON type. Non-object elements are loaded as null rows."""
    return json_feeds.flatten(_parse_landing_documents(spark, source)).select(
        "file_name",
        "line_no",
        F.col("element_no").cast("long"),
        get_json_type(F.col("element")).alias("json_type"),
    )


def traced_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies that would be loaded, with their lineage: source file, line number and array index."""
    companies = json_feeds.extract_typed_columns(
        json_feeds.flatten(_parse_landing_documents(spark, source, "companies")),
        "companies",
    )
    return companies.select(
        "file_name",
        "line_no",
        F.col("element_no").cast("long"),
        *get_column_names("companies")
    )


def preview_json_feed(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    """Return the rows that a JSON feed would load."""
    return json_feeds.shred_documents(
        _parse_landing_documents(spark, source, feed), feed
    )


def preview_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the companies that would be loaded."""
    return preview_json_feed(spark, source, "companies")


def preview_company_industries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company industry labels that would be loaded."""
    return preview_json_feed(spark, source, "company_industries")


def preview_company_specialities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company specialities that would be loaded."""
    return preview_json_feed(spark, source, "company_specialities")


def preview_job_industries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the posting-to-industry links that would be loaded."""
    return preview_json_feed(spark, source, "job_industries")


def _bind_csv_records(spark: SparkSession, source: Source, feed: str) -> DataFrame:
    return csv_feeds.parse_records(read_archived_csv_records(spark, source, feed), feed)


def _parse_landing_documents(
    spark: SparkSession, source: Source, *feeds: str
) -> DataFrame:
    return json_feeds.landed(
        json_feeds.parse_documents(read_archived_json_documents(spark, source, *feeds)),
        "feed",
    )
