"""Pre-load data quality checks for an archived delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.json import as_object, get_json_type
from vacantia.operators.frames import count_by, union_by_name
from vacantia.schemas import CSV_FEEDS, JSON_FEEDS, get_column_names
from vacantia.sources import csv_feeds, json_feeds
from vacantia.sources.database import Database
from vacantia.sources.delivery import (
    read_archived_csv_records,
    read_archived_json_documents,
    extract_file_headers,
)
from vacantia.sources.tables import Source, read_table


def csv_load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each CSV file would be rejected on load, with its bad record count and first bad record."""
    return union_by_name(
        csv_feeds.file_verdicts(
            csv_feeds.parse_records(
                read_archived_csv_records(spark, source, feed), feed
            )
        ).select(F.lit(feed).alias("feed"), "*")
        for feed in CSV_FEEDS
    )


def csv_header_audit(
    spark: SparkSession, source: Source, feed: str = "job_postings"
) -> DataFrame:
    """Compare each file's header with the table schema and report 'unknown', 'repeated' and 'missing' columns.

    The load silently drops unknown columns and fills missing ones with nulls, so they would otherwise go unnoticed.
    """
    expected_columns = get_column_names(feed)
    headers = extract_file_headers(
        read_table(spark, source, "csv_records").filter(F.col("feed") == feed)
    )
    file_columns = headers.withColumn(
        "column_name", F.explode(F.array_union("header", F.lit(expected_columns)))
    )
    column_counts = file_columns.withColumn(
        "occurrences",
        F.size(F.filter("header", lambda name: name == F.col("column_name"))).cast(
            "long"
        ),
    )
    problem = (
        F.when(~F.col("column_name").isin(expected_columns), "unknown")
        .when(F.col("occurrences") == 0, "missing")
        .when(F.col("occurrences") > 1, "repeated")
    )
    findings = column_counts.select(
        "file_name", "column_name", problem.alias("problem"), "occurrences"
    )
    return findings.dropna(subset=["problem"])


def json_rejects(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Write malformed JSON documents to `archived_json_rejects` for repair, with their file, line and reason."""
    rejects = json_feeds.rejected(
        json_feeds.parse_documents(read_archived_json_documents(spark, source))
    )
    return (database or Database.scratch(spark)).replace(
        "archived_json_rejects", rejects
    )


def json_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count records per feed, key and JSON type. Flattening silently drops keys not `declared` in the schema."""
    landing = json_feeds.landed(
        json_feeds.parse_documents(read_archived_json_documents(spark, source)), "feed"
    )
    entries = json_feeds.flatten(landing).select(
        "feed", F.explode(as_object(F.col("element"))).alias("json_key", "value")
    )
    profile = count_by(
        entries,
        "feed",
        "json_key",
        get_json_type(F.col("value")).alias("json_type"),
        name="records",
    )
    columns_by_feed = F.create_map(
        *(F.lit(part) for feed in JSON_FEEDS for part in (feed, get_column_names(feed)))
    )
    return profile.withColumn(
        "declared", F.array_contains(columns_by_feed[F.col("feed")], F.col("json_key"))
    )
