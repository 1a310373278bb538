"""Persistent record of the files loaded into each table, which gives loads exactly-once semantics per file.

`<table>_load_history` holds one result per file and load. The result is written before the file's rows, and a file
only counts as loaded once the table contains the batch that its result references. The single rename that publishes
the rows therefore commits both, so an interrupted run cannot lose a file or load it twice.
"""

import logging
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.frames import array_literal, union_by_name
from vacantia.operators.ranking import first_per_group
from vacantia.schemas import FEEDS, JSON_FEEDS
from vacantia.sources import csv_feeds, json_feeds
from vacantia.sources.database import Database

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTIONS = 20

# Maximum number of files per batch when processing a backlog. Each batch is committed separately.
FILES_PER_STEP = 10_000


def history_table(table: str) -> str:
    return f"{table}_load_history"


def new_batch_id() -> str:
    return f"load_{uuid.uuid4().hex}"


def judge_files(
    database: Database, parsed: DataFrame, table: str, batch: str
) -> DataFrame:
    """Validate each file in the parsed records or documents for `table`, then record and return the load results."""
    validate_files = (
        json_feeds.file_verdicts if table in JSON_FEEDS else csv_feeds.file_verdicts
    )
    return record_load_results(
        database,
        validate_files(parsed, F.max("delivered_at").alias("delivered_at")),
        table,
        batch,
    )


def record_load_results(
    database: Database, load_results: DataFrame, table: str, batch: str
) -> DataFrame:
    """Append results to the table's load history, log warnings for rejected files and return the stored results."""
    timestamped_results = load_results.withColumns(
        {"batch": F.lit(batch), "judged_at": F.current_timestamp()}
    )
    stored_results = database.append(
        history_table(table), timestamped_results, batch=batch
    )
    for row in (
        stored_results.filter(F.col("status") == "refused")
        .orderBy("file_name")
        .take(MAX_LOGGED_REJECTIONS)
    ):
        log.warning(
            "Refused %s: %d bad record(s), the first is no. %d; %s.%s lists all refused files",
            row.file_name,
            row.bad_records,
            row.first_bad_record,
            database.name,
            history_table(table),
        )
    return stored_results


def iter_pending_files(
    database: Database, table: str, listing: DataFrame
) -> Iterator[list[str]]:
    """Yield the sorted names of the files in `listing` that are still to be loaded, up to FILES_PER_STEP at a time.

    Loaded files are never reprocessed. A rejected file is retried if it was redelivered, since it may have been fixed.
    """
    if database.has(history_table(table)):
        load_results = _effective_load_results(database, table)
        is_processed = (load_results["status"] == "loaded") | (
            load_results["delivered_at"] == listing["delivered_at"]
        )
        listing = listing.join(
            load_results,
            (load_results["file_name"] == listing["file_name"]) & is_processed,
            "left_anti",
        )
    remaining = listing
    while file_names := [
        row.file_name
        for row in remaining.select("file_name")
        .orderBy("file_name")
        .take(FILES_PER_STEP)
    ]:
        yield file_names
        if len(file_names) < FILES_PER_STEP:
            return
        remaining = listing.filter(F.col("file_name") > file_names[-1])


def read_file_statuses(database: Database) -> DataFrame:
    """Return the latest load result per `feed` and file, for all loaded or rejected files of the eight tables."""
    feeds = [feed for feed in FEEDS if database.has(history_table(feed))]
    if not feeds:
        raise LookupError(f"No file was ever offered to database {database.name}")
    load_results = union_by_name(
        _effective_load_results(database, feed).withColumn("feed", F.lit(feed))
        for feed in feeds
    )
    latest_results = first_per_group(
        load_results,
        ["feed", "file_name"],
        [F.col("status") != "loaded", F.desc("judged_at")],
    )
    return latest_results.select(
        "feed",
        "file_name",
        "delivered_at",
        "status",
        "records",
        "bad_records",
        "first_bad_record",
        "judged_at",
    )


def _effective_load_results(database: Database, table: str) -> DataFrame:
    """Return the results for rejected files and for files whose rows were committed and not replaced by a reload."""
    batches = F.explode(
        array_literal(sorted(set(database.absorbed_batches(table))), "array<string>")
    )
    committed_batches = database.spark.range(0, 1, 1, 1).select(
        batches.alias("batch"), F.lit(True).alias("committed")
    )
    load_results = database.read(history_table(table)).join(
        committed_batches, "batch", "left"
    )
    return load_results.filter(F.col("committed") | (F.col("status") == "refused"))
