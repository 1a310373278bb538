"""Upsert all of a feed's files into a stored table and report the merge action for each row."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators.frames import empty
from vacantia.operators.joins import lookup
from vacantia.plans.loading.ledger import new_batch_id
from vacantia.plans.loading.updates import admitted_records, merge_changes
from vacantia.schemas import MERGE_KEYS, SCHEMAS
from vacantia.sources.changes import to_table_rows
from vacantia.sources.database import Database
from vacantia.sources.feeds import ArchivedFeed, Feed, FeedSource, open_feed
from vacantia.sources.tables import Source, read_table

MERGEABLE_TABLES = tuple(MERGE_KEYS)


def merge_files(
    spark: SparkSession, folder: FeedSource, database: Database, table: str
) -> DataFrame:
    """Upsert the files in `folder` into the database's `job_postings` or `companies`, and return the full table.

    The latest change per id is kept, including across earlier merges, ordered by delivery time, then file name, then
    position in the file. Each row's `action` is 'kept', 'replaced' or 'inserted'. Rejected files and malformed
    documents are not applied.
    """
    if table not in MERGEABLE_TABLES:
        raise ValueError(
            f"Only {MERGEABLE_TABLES} have an id to merge by, not {table!r}"
        )
    if not database.has(table):
        database.replace(table, empty(spark, SCHEMAS[table]))
    return _merge_feed(database, open_feed(spark, folder, table))


def upsert_job_postings(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Upsert the source's delivered postings into the target table, first copying it from the source if missing."""
    return _upsert_from_archive(
        spark, source, database or Database.scratch(spark), "job_postings"
    )


def upsert_companies(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Upsert the source's delivered companies into the target table, first copying it from the source if missing."""
    return _upsert_from_archive(
        spark, source, database or Database.scratch(spark), "companies"
    )


def _upsert_from_archive(
    spark: SparkSession, source: Source, database: Database, table: str
) -> DataFrame:
    if not database.has(table):
        database.replace(table, read_table(spark, source, table))
    return _merge_feed(database, ArchivedFeed.of(spark, source, table))


def _merge_feed(database: Database, reader: Feed) -> DataFrame:
    table, batch = reader.feed, new_batch_id()
    with admitted_records(database, reader, batch) as records:
        actions = merge_changes(database, table, to_table_rows(records, table), batch)
    merge_key = MERGE_KEYS[table]
    return lookup(
        database.read(table), actions.select(merge_key, "action"), merge_key, "left"
    ).fillna("kept", ["action"])
