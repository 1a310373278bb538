"""Load a source folder into a database. Every load can be rerun, or restarted after an interruption at any point.

Alongside the target tables, loads write audit records for feed maintainers: a load result per file (see `ledger`),
and the malformed JSON documents in `<feed>_rejects`.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import count_by, union_by_name
from vacantia.plans.loading.ledger import judge_files, new_batch_id, record_load_results
from vacantia.schemas import (
    CSV_FEEDS,
    INDUSTRY_LABELS,
    JSON_FEEDS,
    TYPED_TABLES,
    get_column_names,
)
from vacantia.session import discard, materialize, run_concurrently
from vacantia.sources import csv_feeds, json_feeds
from vacantia.sources.buckets import Buckets
from vacantia.sources.changes import to_table_rows
from vacantia.sources.database import Database
from vacantia.sources.delivery import Delivery, FeedFiles, SourceFolder
from vacantia.sources.feeds import Feed, FeedSource, open_feed
from vacantia.sources.json_files import JsonFiles
from vacantia.sources.tables import Source, read_table

log = logging.getLogger(__name__)

# Three of the five KPIs join these tables, so a full refresh buckets them identically.
TABLES_JOINED_BY_JOB = ("job_postings", "job_industries")


def landing_table(feed: str) -> str:
    return f"{feed}_json"


def chunks_table(feed: str) -> str:
    return f"{feed}_json_chunks"


def rejects_table(feed: str) -> str:
    return f"{feed}_rejects"


def parse_and_stage(reader: Feed, file_names: Sequence[str] | None = None) -> DataFrame:
    """Parse and stage a feed's files, so that the load results and the rows come from a single parse."""
    if reader.feed in CSV_FEEDS:
        metadata_columns = (
            "file_name",
            "delivered_at",
            "record_no",
            "is_header",
            "bad",
        )
        parsed = csv_feeds.parse_records(
            reader.csv_records(file_names), reader.feed
        ).select(*metadata_columns, *get_column_names(reader.feed))
    else:
        parsed = reader.parsed_documents(file_names)
    staged = materialize(parsed)
    reader.release()
    return staged


def load_csv_feed(
    spark: SparkSession,
    folder: FeedSource,
    database: Database,
    feed: str,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Overwrite a table with the rows of its feed's valid CSV files and return the stored table."""
    parsed = parse_and_stage(open_feed(spark, folder, feed))
    batch = new_batch_id()
    accepted = csv_feeds.filter_accepted_records(
        parsed, judge_files(database, parsed, feed, batch)
    )
    stored = database.replace(
        feed, to_table_rows(accepted, feed), batch=batch, buckets=buckets
    )
    discard(parsed)
    return stored


def build_auxiliary_tables(
    database: Database, parsed: DataFrame, feed: str
) -> dict[str, DataFrame]:
    """Return a JSON feed's landing, rejects and chunks DataFrames, keyed by table name.

    The chunks table is included only if there are chunks or it already exists.
    """
    rejected_count, chunk_count = parsed.agg(
        F.count_if(F.col("outcome") == "rejected"), F.count_if("chunked")
    ).first()
    if rejected_count:
        log.warning(
            "Set %d malformed document(s) aside in %s.%s",
            rejected_count,
            database.name,
            rejects_table(feed),
        )
    tables = {
        landing_table(feed): json_feeds.to_landing_rows(parsed),
        rejects_table(feed): json_feeds.rejected(parsed),
    }
    if chunk_count or database.has(chunks_table(feed)):
        tables[chunks_table(feed)] = json_feeds.to_chunk_rows(parsed)
    return tables


def read_landed_documents(database: Database, feed: str) -> DataFrame:
    """Read the feed's stored documents. Those too large for the landing table are returned in chunks."""
    landing = database.read(landing_table(feed))
    unchunked = landing.filter(F.col("data").isNotNull()).withColumn(
        "first_element", F.lit(0).cast("long")
    )
    return (
        union_by_name([unchunked, database.read(chunks_table(feed))])
        if database.has(chunks_table(feed))
        else unchunked
    )


def land_json_documents(
    spark: SparkSession,
    folder: FeedSource,
    database: Database,
    feeds: Sequence[str] = JSON_FEEDS,
) -> DataFrame:
    """Write the JSON landing tables and return each document's `kind` and, for arrays, its number of `elements`."""

    def land_feed(feed: str) -> DataFrame:
        parsed = parse_and_stage(open_feed(spark, folder, feed))
        documents = _write_landing_table(database, parsed, feed)
        discard(parsed)
        return json_feeds.describe_documents(documents.withColumn("feed", F.lit(feed)))

    return union_by_name(run_concurrently(spark, land_feed, feeds))


def load_json_feed(
    spark: SparkSession,
    folder: FeedSource,
    database: Database,
    feed: str,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Write a JSON feed's landing table, rebuild the typed table from it and return the stored typed table."""
    parsed = parse_and_stage(open_feed(spark, folder, feed))
    stored = _land_and_flatten(database, parsed, feed, buckets)
    discard(parsed)
    return stored


def load_json_any_layout(
    spark: SparkSession, folder: SourceFolder, database: Database | str
) -> DataFrame:
    """Overwrite the four JSON tables, detecting single-document or JSON Lines files by content rather than by name.

    A file containing one well-formed document has the `layout` 'whole'. Any other file has 'lines', and all of its
    well-formed lines are loaded. Returns, per feed and file, the number of documents `landed` and `rejected`, the
    number of rows `flattened` from them, and the `first_rejected_line`.
    """
    database, delivery = Database.of(spark, database), replace(
        Delivery.of(folder), any_layout=True
    )
    first_rejected_line = F.min(
        F.when(F.col("outcome") == "rejected", F.col("line_no"))
    ).alias("first_rejected_line")

    def load_feed(feed: str) -> DataFrame:
        parsed = parse_and_stage(JsonFiles(spark, delivery, feed))
        _land_and_flatten(database, parsed, feed)
        outcomes = materialize(
            json_feeds.count_outcomes_per_file(
                parsed, F.first("layout").alias("layout"), first_rejected_line
            )
        )
        discard(parsed)
        return outcomes.select(
            "feed",
            "file_name",
            "layout",
            "landed",
            "rejected",
            "flattened",
            "first_rejected_line",
        )

    return union_by_name(run_concurrently(spark, load_feed, JSON_FEEDS))


def load_large_json_arrays(
    spark: SparkSession, folder: SourceFolder, database: Database | str
) -> DataFrame:
    """Overwrite the four JSON tables from single-array files of any size, splitting each file across parallel tasks.

    No landing tables are written. A file that isn't one well-formed array is rejected and adds no rows; its leading
    text and parse error go to `<feed>_rejects`. Returns each element's feed, file and 1-based `position`, with its
    table's first two columns as `id` and `value`.
    """
    database = Database.of(spark, database)

    def load_feed(feed: str) -> DataFrame:
        reader = JsonFiles(spark, folder, feed)
        batch = new_batch_id()
        if arrays := reader.parsed_arrays():
            reader.release()
            _record_array_load_results(database, arrays.files, feed, batch)
        chunks = (
            arrays.chunks if arrays else json_feeds.landed(reader.parsed_documents())
        )
        records = json_feeds.extract_typed_columns(json_feeds.flatten(chunks), feed)
        database.replace(feed, to_table_rows(records, feed), batch=batch)
        report = records.select(
            F.lit(feed),
            "file_name",
            F.col("element_no") + 1,
            *get_column_names(feed)[:2],
        )
        return report.toDF("feed", "file_name", "position", "id", "value")

    return union_by_name(run_concurrently(spark, load_feed, JSON_FEEDS))


def _write_landing_table(database: Database, parsed: DataFrame, feed: str) -> DataFrame:
    auxiliary_tables = build_auxiliary_tables(database, parsed, feed)
    run_concurrently(
        database.spark,
        lambda table: database.replace(table, auxiliary_tables[table]),
        auxiliary_tables,
    )
    return read_landed_documents(database, feed)


def _land_and_flatten(
    database: Database, parsed: DataFrame, feed: str, buckets: Buckets | None = None
) -> DataFrame:
    batch = new_batch_id()
    steps = partial(_write_landing_table, database, parsed, feed), partial(
        judge_files, database, parsed, feed, batch
    )
    documents, _ = run_concurrently(database.spark, call, steps)
    records = json_feeds.extract_typed_columns(json_feeds.flatten(documents), feed)
    return database.replace(
        feed, to_table_rows(records, feed), batch=batch, buckets=buckets
    )


def _record_array_load_results(
    database: Database, files: DataFrame, feed: str, batch: str
) -> None:
    is_malformed = F.col("fault").isNotNull()
    rejects = files.filter(is_malformed).select(
        "file_name", F.lit(1).cast("long"), F.lit(feed), "opening", "fault"
    )
    database.replace(
        rejects_table(feed),
        rejects.toDF("file_name", "line_no", "feed", "document", "reason"),
    )
    load_results = files.select(
        "file_name",
        F.lit(1).cast("long").alias("records"),
        is_malformed.cast("long").alias("bad_records"),
        F.when(is_malformed, 1).cast("long").alias("first_bad_record"),
        "delivered_at",
        F.when(is_malformed, "refused").otherwise("loaded").alias("status"),
    )
    record_load_results(database, load_results, feed, batch)


def write_industries(spark: SparkSession, database: Database) -> DataFrame:
    """Overwrite the industry dimension with its ten manually maintained rows."""
    rows = (
        F.struct(
            F.lit(industry_id).alias("industry_id"), F.lit(label).alias("industry_name")
        )
        for industry_id, label in INDUSTRY_LABELS.items()
    )
    return database.replace(
        "industries", spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    )


def load_industries(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Write the industry dimension and count each id's `links` in the feed, as referential integrity isn't enforced."""
    industries = write_industries(spark, database or Database.scratch(spark))
    matched_links = read_table(spark, source, "job_industries").filter(
        F.col("industry_id").isin(*INDUSTRY_LABELS)
    )
    return industries.join(
        count_by(matched_links, "industry_id", name="links"), "industry_id", "left"
    ).fillna(0, ["links"])


def load_table(
    spark: SparkSession,
    folder: FeedSource,
    database: Database,
    table: str,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Overwrite a typed table by dispatching to the appropriate loader."""
    if table in CSV_FEEDS:
        return load_csv_feed(spark, folder, database, table, buckets)
    if table in JSON_FEEDS:
        return load_json_feed(spark, folder, database, table, buckets)
    if table == "industries":
        return write_industries(spark, database)
    raise ValueError(f"{table!r} is none of {TYPED_TABLES}")


def archive_delivery(
    spark: SparkSession, folder: SourceFolder, database: Database
) -> DataFrame:
    """Archive the raw records in `folder` to `csv_records` and `json_documents`, and return each table's row count.

    No validation or type conversion happens at this stage. The delivery checks and dry runs read these two tables.
    """
    records = (
        FeedFiles(spark, folder, feed).csv_records().withColumn("feed", F.lit(feed))
        for feed in CSV_FEEDS
    )
    archives = {
        "csv_records": union_by_name(records).select(*get_column_names("csv_records")),
        "json_documents": union_by_name(
            JsonFiles(spark, folder, feed).json_documents() for feed in JSON_FEEDS
        ),
    }
    run_concurrently(
        spark, lambda table: database.replace(table, archives[table]), archives
    )
    return row_counts(database, archives)


def full_refresh(
    spark: SparkSession,
    folder: FeedSource,
    database: Database | str,
    bucketed: bool = True,
) -> DataFrame:
    """Rebuild all thirteen tables from the files in `folder` and return each stored table's `row_count`.

    `database` is a name or a Database instance, and is created if it doesn't exist. Feeds load concurrently, and each
    table keeps its old rows until the new ones are fully written. If `bucketed`, postings and their industry links
    are bucketed by job_id on write, so later joins between them need no shuffle.
    """
    database = Database.of(spark, database)
    buckets = (
        Buckets.for_size("job_id", open_feed(spark, folder, "job_postings").size())
        if bucketed
        else None
    )
    bucket_specs = dict.fromkeys(TABLES_JOINED_BY_JOB, buckets)
    run_concurrently(
        spark,
        lambda table: load_table(
            spark, folder, database, table, bucket_specs.get(table)
        ),
        TYPED_TABLES,
    )
    return row_counts(database, (*TYPED_TABLES, *map(landing_table, JSON_FEEDS)))


def row_counts(database: Database, tables: Iterable[str]) -> DataFrame:
    return union_by_name(
        database.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )
