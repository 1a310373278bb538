"""Incrementally update stored tables from new files. The cost scales with the volume of incoming data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import empty
from vacantia.operators.joins import lookup
from vacantia.operators.ranking import first_per_group
from vacantia.plans.links import drop_null_keys
from vacantia.plans.loading.ledger import judge_files, new_batch_id, iter_pending_files
from vacantia.plans.loading.loads import (
    parse_and_stage,
    rejects_table,
    build_auxiliary_tables,
)
from vacantia.schemas import CSV_FEEDS, FEEDS, JSON_FEEDS, MERGE_KEYS, SCHEMAS
from vacantia.session import discard, materialize, run_concurrently
from vacantia.sources import csv_feeds, json_feeds
from vacantia.sources.changes import SEQUENCE_COLUMN, to_table_rows
from vacantia.sources.database import Database
from vacantia.sources.feeds import Archive, ArchivedFeed, Feed, FeedSource, open_feed


def apply_files(
    spark: SparkSession,
    source: FeedSource,
    database: Database,
    feeds: Sequence[str] = FEEDS,
) -> None:
    """Load the pending files of `feeds` into the database. Files that were already processed are not opened.

    Postings and companies are upserted by id, unless the stored rows come from a later delivery. The other tables are
    append-only and keep duplicates. Corrupt CSV files are rejected and malformed JSON documents are quarantined.

    The result is therefore independent of file order and of how files are split across runs. Each table commits its
    files independently, and a rerun resumes an interrupted load. Stored files are never rewritten.
    """
    indexes = _build_file_indexes(source, feeds) if isinstance(source, Archive) else {}

    def update_feed(feed: str) -> None:
        files = open_feed(spark, source, feed)
        listing_source = ArchivedFeed(indexes[feed], feed) if feed in indexes else files
        _apply_feed_files(
            database, files, listing_source.listing(), by_id=feed in MERGE_KEYS
        )

    run_concurrently(spark, update_feed, feeds)
    discard(*indexes.values())


def append_new_files(
    spark: SparkSession, source: FeedSource, database: Database, feed: str
) -> DataFrame:
    """Append each of the feed's pending files exactly once and return the full table."""
    files = open_feed(spark, source, feed)
    _apply_feed_files(database, files, files.listing(), by_id=False)
    return database.read(feed)


@contextmanager
def admitted_records(
    database: Database,
    files: Feed,
    batch: str,
    only: Sequence[str] | None = None,
    table: str | None = None,
) -> Iterator[DataFrame]:
    """Yield a feed's accepted, typed records with their lineage columns, to be written as `batch` within the context.

    File validation results are recorded in the load history of `table`, which defaults to the feed's table. JSON
    documents are landed or quarantined first, so the history never refers to documents that were not stored.
    """
    feed = files.feed
    parsed = parse_and_stage(files, only)
    if feed in CSV_FEEDS:
        yield csv_feeds.filter_accepted_records(
            parsed, judge_files(database, parsed, table or feed, batch)
        )
    else:
        for aux_table, aux_df in build_auxiliary_tables(database, parsed, feed).items():
            key_columns = [
                "file_name",
                "line_no",
                "document" if aux_table == rejects_table(feed) else "delivered_at",
            ]
            _append_missing_rows(database, aux_table, aux_df, key_columns, only, batch)
        judge_files(database, parsed, table or feed, batch)
        yield json_feeds.extract_typed_columns(
            json_feeds.flatten(json_feeds.landed(parsed)), feed
        )
    discard(parsed)


def merge_changes(
    database: Database, table: str, changes: DataFrame, batch: str
) -> DataFrame:
    """Upsert the latest change for each id, unless the stored rows are newer, and return the action taken per id.

    `action` is 'inserted', 'replaced' or 'kept'. Changes with a null id are ignored. Only the id and sequence columns
    of the target are read and only effective changes are written, so merging the same changes again writes no rows.
    """
    key = MERGE_KEYS[table]
    latest = materialize(
        first_per_group(drop_null_keys(changes, key), [key], [F.desc(SEQUENCE_COLUMN)])
    )
    target = database.read(table, stamped=True)
    seq_col = (
        F.col(SEQUENCE_COLUMN)
        if SEQUENCE_COLUMN in target.columns
        else F.lit(None).cast(latest.schema[SEQUENCE_COLUMN].dataType)
    )
    matched = (
        lookup(
            target.select(key, seq_col.alias("held")),
            latest.select(key),
            key,
            "left_semi",
        )
        .groupBy(key)
        .agg(F.max("held").alias("held"), F.count("*").alias("rows"))
    )
    target_seq = F.col("held")
    row_count = F.col("rows")
    action = (
        F.when(row_count.isNull(), "inserted")
        .when(target_seq > F.col(SEQUENCE_COLUMN), "kept")
        .otherwise("replaced")
    )
    is_current = (action == "kept") | (
        target_seq.eqNullSafe(F.col(SEQUENCE_COLUMN)) & (row_count == 1)
    )
    actions = materialize(
        latest.select(key, SEQUENCE_COLUMN)
        .join(matched, key, "left")
        .select(key, action.alias("action"), is_current.alias("done"))
    )
    database.revise(
        table,
        lookup(latest, actions.filter("done").select(key), key, "left_anti"),
        key=key,
        batch=batch,
    )
    discard(latest)
    return actions


def _build_file_indexes(archive: Archive, feeds: Sequence[str]) -> dict[str, DataFrame]:
    """Build an index with one row per file for `feeds` that share an archive table, so one scan lists them all."""
    indexes = {}
    for archive_df, table_feeds in (
        (archive.csv_records, CSV_FEEDS),
        (archive.json_documents, JSON_FEEDS),
    ):
        selected_feeds = [feed for feed in feeds if feed in table_feeds]
        if len(selected_feeds) > 1:
            files = archive_df.filter(F.col("feed").isin(selected_feeds)).groupBy(
                "feed", "file_name"
            )
            indexes |= dict.fromkeys(
                selected_feeds,
                materialize(files.agg(F.max("delivered_at").alias("delivered_at"))),
            )
    return indexes


def _apply_feed_files(
    database: Database, files: Feed, listing: DataFrame, by_id: bool
) -> None:
    feed = files.feed
    if not database.has(feed):
        database.replace(feed, empty(database.spark, SCHEMAS[feed]))
    for file_names in iter_pending_files(database, feed, listing):
        batch = new_batch_id()
        with admitted_records(database, files, batch, file_names) as records:
            if by_id:
                discard(
                    merge_changes(database, feed, to_table_rows(records, feed), batch)
                )
            else:
                database.append(feed, to_table_rows(records, feed), batch=batch)


def _append_missing_rows(
    database: Database,
    table: str,
    df: DataFrame,
    key_columns: list[str],
    files: Sequence[str] | None,
    batch: str,
) -> None:
    """Append rows, skipping any that an earlier (possibly interrupted) run already wrote for these `files`."""
    if database.has(table):
        existing = database.read(table)
        existing = (
            existing
            if files is None
            else existing.filter(F.col("file_name").isin(list(files)))
        )
        df = lookup(df, existing.select(*key_columns), key_columns, "left_anti").select(
            *df.columns
        )
    database.append(table, df, batch=batch)
