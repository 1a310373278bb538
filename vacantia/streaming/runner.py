"""Helpers for reading tables as streams and writing micro-batches to a database."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vacantia.schemas import SCHEMAS
from vacantia.sources.database import Database

# RocksDB keeps state on executor disks instead of the heap. Changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Minimum number of appended batches before a table is compacted.
COMPACT_AT_BATCHES = 100
COMPACTED_BATCH_NAME = "earlier"


@dataclass(frozen=True)
class Pace:
    """Trigger options. By default a stream processes all available data and stops; the next call resumes from there."""

    every: str | None = None
    """Trigger interval, such as '1 minute'. If set, the stream keeps running and polls for new files."""

    files_per_batch: int = 1_000
    """Maximum files per micro-batch, so that a backlog is processed incrementally."""


def read_stream(spark: SparkSession, folder: str, table: str, pace: Pace) -> DataFrame:
    """Stream existing and newly added files from `<folder>/<table>.parquet` using the declared schema."""
    # The file stream source accepts a single file only through a glob. This one matches only the table itself.
    path_glob = f"{folder}/{{{table}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", pace.files_per_batch)
        .parquet(path_glob)
    )


def run_stream(
    stream_df: DataFrame,
    database: Database,
    name: str,
    mode: str,
    pace: Pace,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Run the stream, calling `write_batch` with each micro-batch and a batch name that is stable across replays."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", database.folder("streams", name))
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{name}_{batch_id}"))
        .trigger(**trigger)
    )
    # Spark copies the session config when a stream starts. Don't override values the caller has set.
    conf = stream_df.sparkSession.conf
    for key in ROCKSDB_STATE_STORE_CONFIG.keys() - conf.getAll.keys():
        conf.set(key, ROCKSDB_STATE_STORE_CONFIG[key])
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_batch(
    database: Database,
    table: str,
    batch_df: DataFrame,
    batch: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite `table` with `merge_fn` applied to the union of its rows and `batch_df`. Idempotent per batch."""
    if batch in database.batches(table):
        # Spark commits a batch's state only after all its rows are read, so consume a replayed batch with a no-op write.
        batch_df.write.format("noop").mode("append").save()
        return
    combined_df = (
        database.read(table).unionByName(batch_df) if database.has(table) else batch_df
    )
    database.replace(table, merge_fn(combined_df), batch=batch)
    database.drop_own_old_versions(table)


def append_batch(
    database: Database,
    table: str,
    batch_df: DataFrame,
    batch: str,
    compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append `batch_df` idempotently and return its stored rows. Periodically compact prior batches with `compact_fn`.

    Compaction waits until the table has as many batches as compacted files. It therefore runs less often as the table
    grows, at an amortized cost of about one rewritten file per batch. Spark never replays batches before `batch`, so
    they are safe to compact.
    """
    existing_batches = database.batches(table)
    if batch not in existing_batches and len(existing_batches) >= max(
        COMPACT_AT_BATCHES, database.file_count(table, COMPACTED_BATCH_NAME)
    ):
        database.replace(
            table, compact_fn(database.read(table)), batch=COMPACTED_BATCH_NAME
        )
        database.drop_own_old_versions(table)
    return database.append(table, batch_df, batch=batch)


def read_result(database: Database, table: str, columns: str) -> DataFrame:
    """Read a stream's result table, or return an empty DataFrame with schema `columns` if it doesn't exist yet."""
    return (
        database.read(table)
        if database.has(table)
        else database.spark.createDataFrame([], columns)
    )
