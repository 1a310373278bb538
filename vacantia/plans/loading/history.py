"""SCD Type 2 history of postings: every version with its validity interval, since a merge keeps only the latest.

`posting_sightings` is append-only and holds one observation of the tracked columns per delivered record.
`posting_history` is derived from it. A late-arriving file can fall between stored observations and split or merge
versions, so all versions of each id in a batch are recomputed and replace the old ones. Other ids aren't rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import empty
from vacantia.operators.history import build_validity_intervals
from vacantia.operators.joins import lookup
from vacantia.operators.ranking import first_per_group
from vacantia.plans.links import most_viewed_first, drop_null_keys
from vacantia.plans.loading.ledger import new_batch_id, iter_pending_files
from vacantia.plans.loading.updates import admitted_records
from vacantia.schemas import SCHEMAS
from vacantia.sources.changes import SEQUENCE_COLUMN
from vacantia.sources.database import Database
from vacantia.sources.feeds import ArchivedFeed, Feed, FeedSource, open_feed
from vacantia.sources.tables import Source, read_table

SIGHTINGS_TABLE = "posting_sightings"
HISTORY_TABLE = "posting_history"
TRACKED_COLUMNS = ("company_name", "title", "max_salary", "closed_time")
LINEAGE_COLUMNS = ("delivered_at", "file_name", "record_no")
INITIAL_BATCH = "stored"


def posting_history(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Build each posting's version history from its stored row and the source's archived delivery.

    A new version starts when the employer, title, salary or closing time changes. It is valid from the delivery time of
    its first observation (null for the stored row) until the next version starts. `sightings` counts its records.
    """
    database = database or Database.scratch(spark)
    initialize_history(database, read_table(spark, source, "job_postings"))
    return _append_to_history(database, ArchivedFeed.of(spark, source, "job_postings"))


def extend_history(
    spark: SparkSession, folder: FeedSource, database: Database | str
) -> DataFrame:
    """Add unprocessed posting files to the history and return the full history. Files may arrive in any order.

    Rejected files add no rows. If no history exists yet, it is initialized from the database's current postings.
    """
    database = Database.of(spark, database)
    postings = (
        database.read("job_postings")
        if database.has("job_postings")
        else empty(spark, SCHEMAS["job_postings"])
    )
    initialize_history(database, postings)
    return _append_to_history(database, open_feed(spark, folder, "job_postings"))


def initialize_history(database: Database, postings: DataFrame) -> None:
    """Seed any missing history table with each id's most viewed row, as an observation preceding all deliveries."""
    if not database.has(SIGHTINGS_TABLE):
        deduplicated = first_per_group(
            drop_null_keys(postings).select("job_id", "views", *TRACKED_COLUMNS),
            ["job_id"],
            most_viewed_first(),
        )
        null_lineage = (
            F.lit(None).cast(SCHEMAS["csv_records"][name].dataType).alias(name)
            for name in LINEAGE_COLUMNS
        )
        observations = deduplicated.select(
            "job_id",
            *TRACKED_COLUMNS,
            *null_lineage,
            F.lit(INITIAL_BATCH).alias("batch")
        )
        database.replace(SIGHTINGS_TABLE, observations, batch=INITIAL_BATCH)
    if not database.has(HISTORY_TABLE):
        one = F.lit(1).cast("long")
        null_timestamp = F.lit(None).cast("timestamp")
        observations = _filter_by_batch(database.read(SIGHTINGS_TABLE), INITIAL_BATCH)
        versions = observations.select(
            "job_id", one, *TRACKED_COLUMNS, null_timestamp, null_timestamp, one
        )
        columns = [
            "job_id",
            "version",
            *TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "sightings",
        ]
        database.replace(HISTORY_TABLE, versions.toDF(*columns), batch=INITIAL_BATCH)


def _append_to_history(database: Database, reader: Feed) -> DataFrame:
    """Append observations from pending files and recompute the versions of the affected ids.

    Both tables use the same batch ids, so comparing them identifies the batches an interrupted run left unfinished.
    """
    for file_names in iter_pending_files(database, SIGHTINGS_TABLE, reader.listing()):
        batch = new_batch_id()
        with admitted_records(
            database, reader, batch, file_names, SIGHTINGS_TABLE
        ) as records:
            observations = drop_null_keys(records).select(
                "job_id",
                *TRACKED_COLUMNS,
                *LINEAGE_COLUMNS,
                F.lit(batch).alias("batch")
            )
            database.append(SIGHTINGS_TABLE, observations, batch=batch)

    observations = database.read(SIGHTINGS_TABLE)
    processed_batches = database.absorbed_batches(HISTORY_TABLE)
    pending_batches = sorted(
        set(database.absorbed_batches(SIGHTINGS_TABLE)) - set(processed_batches)
    )
    for sequence_number, batch in enumerate(
        pending_batches, start=len(processed_batches)
    ):
        affected_rows = lookup(
            observations,
            _filter_by_batch(observations, batch).select("job_id").distinct(),
            "job_id",
            "left_semi",
        )
        versions = build_validity_intervals(
            affected_rows.drop("batch"), "job_id", LINEAGE_COLUMNS, TRACKED_COLUMNS
        )
        sequenced_versions = versions.withColumn(
            SEQUENCE_COLUMN, F.lit(sequence_number).cast("long")
        )
        database.revise(HISTORY_TABLE, sequenced_versions, key="job_id", batch=batch)
    return database.read(HISTORY_TABLE)


def _filter_by_batch(observations: DataFrame, batch: str) -> DataFrame:
    return observations.filter(F.col("batch") == batch)
