"""Streaming ingestion of the JSON feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.plans.loading.loads import chunks_table, landing_table
from vacantia.schemas import JSON_FEEDS
from vacantia.session import run_concurrently
from vacantia.sources import json_feeds
from vacantia.sources.database import Database
from vacantia.streaming.runner import (
    Pace,
    append_batch,
    read_result,
    read_stream,
    run_stream,
)

QUARANTINE_TABLE = "json_rejects"
PROGRESS_TABLE = "json_ingest_progress"
OUTCOME_COLUMNS = ("documents", "blank", "landed", "rejected", "flattened")


def stream_json_ingest(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream `json_documents` into each feed's landing and typed tables, quarantining malformed ones in `json_rejects`.

    Returns cumulative document, outcome and output row counts per feed and file.
    Each table's small batches are compacted periodically.
    """
    database = database or Database.scratch(spark)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Persist rather than checkpoint, so partitions lost with an executor are recomputed from the batch's files.
        parsed_df = json_feeds.parse_documents(batch_df).persist()

        def write_target(target: str) -> None:
            if target == QUARANTINE_TABLE:
                append_batch(database, target, json_feeds.rejected(parsed_df), batch_id)
            elif target == PROGRESS_TABLE:
                append_batch(
                    database,
                    target,
                    json_feeds.count_outcomes_per_file(parsed_df),
                    batch_id,
                    _sum_progress_per_file,
                )
            else:
                feed_df = parsed_df.filter(F.col("feed") == target)
                if has_chunks:
                    append_batch(
                        database,
                        chunks_table(target),
                        json_feeds.to_chunk_rows(feed_df),
                        batch_id,
                    )
                append_batch(
                    database,
                    landing_table(target),
                    json_feeds.to_landing_rows(feed_df),
                    batch_id,
                )
                append_batch(
                    database,
                    target,
                    json_feeds.shred_documents(json_feeds.landed(feed_df), target),
                    batch_id,
                )

        try:
            has_chunks = parsed_df.filter("chunked").count() > 0
            run_concurrently(
                spark, write_target, (*JSON_FEEDS, QUARANTINE_TABLE, PROGRESS_TABLE)
            )
        finally:
            parsed_df.unpersist()

    documents_df = read_stream(spark, folder, "json_documents", pace).filter(
        F.col("feed").isin(*JSON_FEEDS)
    )
    run_stream(documents_df, database, "json_ingest", "append", pace, write_batch)
    counters_ddl = ", ".join(f"{name} bigint" for name in OUTCOME_COLUMNS)
    return _sum_progress_per_file(
        read_result(
            database, PROGRESS_TABLE, f"feed string, file_name string, {counters_ddl}"
        )
    )


def _sum_progress_per_file(progress: DataFrame) -> DataFrame:
    return progress.groupBy("feed", "file_name").agg(
        *(F.sum(name).alias(name) for name in OUTCOME_COLUMNS)
    )
