"""Off-peak compaction of the batches that loads have added to the tables. Query results are unaffected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import array_literal
from vacantia.operators.joins import input_bytes
from vacantia.plans.loading.history import HISTORY_TABLE, SIGHTINGS_TABLE
from vacantia.plans.loading.ledger import history_table
from vacantia.plans.loading.loads import landing_table, rejects_table
from vacantia.schemas import FEEDS, JSON_FEEDS, get_column_names
from vacantia.session import run_concurrently
from vacantia.sources.buckets import Buckets, measure, unpacked_bytes
from vacantia.sources.database import Database

COMPACTED_BATCH = "compacted"

# Maximum expected compression ratio. Tables are measured with the bucket count they would need at this ratio, so one
# pass gives both the actual bucket count and the size of each bucket. Files with a higher ratio need a second pass.
TIGHTEST_PACKING = 1_024

FEEDS_BUCKETED_BY_JOB = tuple(
    feed for feed in FEEDS if "job_id" in get_column_names(feed)
)
COMPACTED_TABLES = (
    *FEEDS,
    SIGHTINGS_TABLE,
    HISTORY_TABLE,
    *map(history_table, (*FEEDS, SIGHTINGS_TABLE)),
    *(
        get_table_name(feed)
        for feed in JSON_FEEDS
        for get_table_name in (landing_table, rejects_table)
    ),
)


def compact_database(spark: SparkSession, database: Database | str) -> DataFrame:
    """Compact each incrementally loaded table into a small number of files, dropping superseded rows.

    Postings and their child tables are bucketed identically by job_id, so joining them needs no shuffle. The bucket
    count is chosen so that an uncompressed bucket fits in one task. Each table retains its record of loaded files and
    the sequence value of each id. Tables are replaced independently and already compacted ones are skipped, so a rerun
    after an interruption only does the remaining work.

    Returns one row per `table_name` with its previous number of `batches`, whether it was `rewritten`, and its number
    of `buckets`, if any.
    """
    database = Database.of(spark, database)
    tables = [table for table in COMPACTED_TABLES if database.has(table)]
    tables_to_bucket = [table for table in tables if table in FEEDS_BUCKETED_BY_JOB]
    bucket_specs = {table: database.buckets(table) for table in tables_to_bucket}
    unbucketed_dfs = {
        table: database.read(table, stamped=True, weighed=True)
        for table in tables_to_bucket
        if not bucket_specs[table]
    }

    def get_bucket_count(size_bytes: int) -> int:
        return max(
            spec.count
            for spec in (Buckets.for_size("job_id", size_bytes), *bucket_specs.values())
            if spec
        )

    sizing_spec = Buckets(
        "job_id",
        get_bucket_count(
            TIGHTEST_PACKING * max(map(input_bytes, unbucketed_dfs.values()), default=0)
        ),
    )
    bucket_sizes = dict(
        zip(
            unbucketed_dfs,
            run_concurrently(
                spark, lambda df: measure(df, sizing_spec), unbucketed_dfs.values()
            ),
        )
    )
    bucket_count = get_bucket_count(
        max(map(unpacked_bytes, bucket_sizes.values()), default=0)
    )

    def compact_table(table: str) -> dict:
        target_bucket_count = bucket_count if table in tables_to_bucket else None
        current_spec = database.buckets(table)
        batch_count = len(database.batches(table))
        needs_compaction = batch_count > 1 or target_bucket_count != (
            current_spec and current_spec.count
        )
        if needs_compaction:
            df = database.read(table, stamped=True)
            database.replace(
                table,
                df if target_bucket_count else df.hint("rebalance"),
                batch=COMPACTED_BATCH,
                properties=database.properties(table),
                derived=True,
                buckets=target_bucket_count and Buckets("job_id", target_bucket_count),
                loads=bucket_sizes.get(table, ()),
            )
        return {
            "table_name": table,
            "batches": batch_count,
            "rewritten": needs_compaction,
            "buckets": target_bucket_count,
        }

    report_schema = "array<struct<table_name: string, batches: long, rewritten: boolean, buckets: long>>"
    return spark.range(0, 1, 1, 1).select(
        F.inline(
            array_literal(run_concurrently(spark, compact_table, tables), report_schema)
        )
    )
