"""A catalog database of Parquet tables with atomic writes that can be safely interrupted at any point."""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacantia.schemas import MERGE_KEYS
from vacantia.session import new_scratch_dir, write_parquet
from vacantia.sources import catalog, filesystem
from vacantia.sources.buckets import (
    Buckets,
    Load,
    with_size_and_sample_flag,
    write_buckets,
)
from vacantia.sources.changes import SEQUENCE_COLUMN, build_merge_on_read_query

METADATA_FILE = "_table.json"


class BucketedTable(NamedTuple):
    """A table's bucketed base data and the keys written since it was bucketed."""

    layout: Buckets

    by_bucket: DataFrame
    """The base rows read with their bucket spec, so that Spark can assign each bucket to a single task."""

    by_file: DataFrame
    """The same rows read as plain files, which can be split across any number of tasks."""

    later_keys: list[DataFrame]
    """The keys of rows appended or upserted after bucketing; an empty list if there were no such writes."""


class Database:
    """Tables stored as `<location>/<table>/v<version>/<batch>/` and registered in the Spark catalog for SQL users.

    `saveAsTable` drops a table before overwriting it, so a crash in between loses data, and it can't overwrite a table
    it reads from. Here every write goes to a hidden staging directory and is committed by one rename. The directories
    are the source of truth: a session with an empty catalog recovers the tables by opening the same location.

    Upserted rows are stored in `v<version>_changes/<batch>/`; the table is then registered as a merge-on-read view.

    Each table supports one writer at a time. Like streaming checkpoints, this relies on atomic file system renames.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        """Open the database, creating it at `location` (by default in the warehouse directory) if it doesn't exist."""
        self.spark = spark
        self.name = _validate_name(name)
        self._written: dict[str, list[str]] = defaultdict(list)
        location_clause = (
            f" LOCATION {catalog.sql_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location_clause}")
        if location:
            self.location = filesystem.qualify_path(spark, location)
        else:
            self.location = spark.catalog.getDatabase(name).locationUri
        for table in self.tables():
            self._register(table)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Database":
        """Create an empty database in the shared checkpoint directory, for jobs whose caller doesn't provide one."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_dir(spark, "database")
        )

    @classmethod
    def of(cls, spark: SparkSession, database: "Database | str") -> "Database":
        """Open a database by name, or return an existing instance unchanged."""
        return database if isinstance(database, Database) else cls(spark, database)

    def __str__(self) -> str:
        return self.location

    def folder(self, artifact_type: str, name: str) -> str:
        """Return a path alongside the tables for related artifacts, such as streaming checkpoints and models."""
        return f"{self.location}/_{artifact_type}/{name}"

    def tables(self) -> list[str]:
        names = filesystem.children(self.spark, self.location)
        return [name for name in names if name.isidentifier() and self.has(name)]

    def has(self, table: str) -> bool:
        return bool(self._versions(table))

    def read(
        self, table: str, stamped: bool = False, weighed: bool = False
    ) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. `stamped` keeps the sequence column, if any.

        `weighed` adds row sizes and sample flags before merging changes, so that computing table statistics shuffles
        sizes instead of strings.
        """

        def scan(path: str, schema: StructType) -> DataFrame:
            scanned_df = self._scan(path, schema)
            return with_size_and_sample_flag(scanned_df) if weighed else scanned_df

        version_dir = self._current(table)
        if changes_dir := self._changes(version_dir):
            schema = self._schema(changes_dir)
            key = self._description(changes_dir)["key"]
            inputs = {
                "stored": scan(version_dir, schema),
                "changes": scan(changes_dir, schema),
            }
            # Count batches after the scan has listed its files, so that the scan can't include an uncounted batch.
            single_batch = len(filesystem.children(self.spark, changes_dir)) == 1
            columns = inputs["stored"].columns
            query = build_merge_on_read_query(
                "{stored}",
                "{changes}",
                columns,
                key,
                single_batch,
                few_per_key=table in MERGE_KEYS,
            )
            df = self.spark.sql(query, **inputs)
        else:
            df = scan(version_dir, self._schema(version_dir))
        return df if stamped else df.drop(SEQUENCE_COLUMN)

    def buckets(self, table: str) -> Buckets | None:
        """Return the bucket spec if the whole table is bucketed. After later batches, use `read_buckets` instead."""
        bucket_spec = self._description(self._current(table)).get("buckets")
        if not bucket_spec or len(self.batches(table)) > 1:
            return None
        key, num_buckets, skewed_buckets = bucket_spec
        return Buckets(key, num_buckets, tuple(skewed_buckets))

    def read_buckets(self, table: str) -> BucketedTable | None:
        """Return a `BucketedTable` if the last `replace` wrote buckets, regardless of how many batches followed.

        Spark only reads bucketing metadata from its catalog, so the bucketed directory is registered temporarily.
        """
        version_dir = self._current(table)
        metadata = self._description(version_dir)
        schema = _public_schema(self._schema(version_dir))
        batches = filesystem.children(self.spark, version_dir)
        base_batch = batches[0] if len(batches) == 1 else metadata.get("batch")
        if not metadata.get("buckets") or not base_batch:
            return None
        key, num_buckets, skewed_buckets = metadata["buckets"]
        bucket_spec = Buckets(key, num_buckets, tuple(skewed_buckets))
        temp_table = self._entry(f"{table}__{uuid.uuid4().hex}")
        catalog.register_table(
            self.spark, temp_table, f"{version_dir}/{base_batch}", schema, bucket_spec
        )
        try:
            bucketed_df = self.spark.table(temp_table)
        finally:
            catalog.unregister(self.spark, temp_table)
        incremental_dirs = [
            *(f"{version_dir}/{batch}" for batch in batches if batch != base_batch),
            *filter(None, [self._changes(version_dir)]),
        ]
        key_dfs = (
            [self._scan(incremental_dirs, StructType([schema[key]]))]
            if incremental_dirs
            else []
        )
        return BucketedTable(
            bucket_spec,
            bucketed_df,
            self._scan(f"{version_dir}/{base_batch}", schema),
            key_dfs,
        )

    def properties(self, table: str) -> dict[str, Any]:
        """Return the table properties saved by the last `replace`, or an empty dict if the table doesn't exist."""
        return (
            self._description(self._current(table))["properties"]
            if self.has(table)
            else {}
        )

    def batches(self, table: str) -> list[str]:
        """Return the batch names of the table's last `replace` and of every `append` and `revise` since."""
        paths = (
            [self._current(table), f"{self._current(table)}_changes"]
            if self.has(table)
            else []
        )
        return [
            batch for path in paths for batch in filesystem.children(self.spark, path)
        ]

    def file_count(self, table: str, batch: str) -> int:
        """Return the number of files in a batch, or 0 if the batch or table doesn't exist."""
        if not self.has(table):
            return 0
        return len(
            filesystem.children(
                self.spark, f"{self._current(table)}/{_validate_name(batch)}"
            )
        )

    def absorbed_batches(self, table: str) -> list[str]:
        """Return the current `batches` plus those inherited from the versions the table was derived from."""
        inherited = (
            self._description(self._current(table)).get("inherited", [])
            if self.has(table)
            else []
        )
        return [*inherited, *self.batches(table)]

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        batch: str = "all",
        properties: Mapping[str, Any] | None = None,
        derived: bool = False,
        buckets: Buckets | None = None,
        loads: Sequence[Load] = (),
    ) -> DataFrame:
        """Create or replace a table and return the stored rows. `df` may read from the table being replaced.

        `derived` marks the data as derived from the previous version, so that the table keeps its batch history.
        `loads` provides precomputed statistics, avoiding an extra pass over the data before writing `buckets`.
        """
        staging_dir = self._pending(table)
        if buckets:
            temp_table = self._entry(f"{table}__{uuid.uuid4().hex}")
            buckets = write_buckets(
                df, f"{staging_dir}/{_validate_name(batch)}", buckets, temp_table, loads
            )
        else:
            write_parquet(df, f"{staging_dir}/{_validate_name(batch)}")
        version_dir = (
            f"{self.location}/{table}/v{max(self._versions(table), default=0) + 1}"
        )
        self._publish(
            staging_dir,
            version_dir,
            schema=df.schema.jsonValue(),
            properties=dict(properties or {}),
            inherited=self.absorbed_batches(table) if derived else [],
            batch=batch,
            buckets=buckets and astuple(buckets),
        )
        self._written[table].append(version_dir)
        self._register(table)
        return self._scan(version_dir, _public_schema(df.schema))

    def append(self, table: str, df: DataFrame, *, batch: str) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as stored.

        Appends are idempotent per batch name, so a step can be retried after a failure. Changes from `revise` would
        mask appended rows with the same keys, so they are compacted into the table first.
        """
        if not self.has(table):
            self.replace(table, df, batch=batch)
            return self._scan(
                f"{self._current(table)}/{batch}", _public_schema(df.schema)
            )
        if self._changes(self._current(table)):
            self.replace(
                table,
                self.read(table, stamped=True),
                properties=self.properties(table),
                derived=True,
            )

        version_dir = self._current(table)
        metadata = self._description(version_dir)
        batch_dir = f"{version_dir}/{_validate_name(batch)}"
        table_schema = self._matching_schema(table, metadata, df)
        if not filesystem.exists(self.spark, batch_dir):
            if batch in metadata.get("inherited", []):
                return df.drop(SEQUENCE_COLUMN)
            self._add_batch(table, df, batch_dir)
        if metadata.get("buckets"):
            self._register(table)
        self.spark.catalog.refreshTable(self._entry(table))
        return self._scan(batch_dir, table_schema)

    def revise(self, table: str, df: DataFrame, *, key: str, batch: str) -> None:
        """Upsert `df`, replacing all rows with matching keys, without rewriting existing files.

        Keys must not be null. A key's rows must share one sequence value, greater than those of its earlier changes.
        """
        version_dir = self._current(table)
        self._matching_schema(table, self._description(version_dir), df)
        if changes_dir := self._changes(version_dir):
            self._add_batch(table, df, f"{changes_dir}/{_validate_name(batch)}")
        else:
            staging_dir = self._pending(table)
            write_parquet(df, f"{staging_dir}/{_validate_name(batch)}")
            self._publish(
                staging_dir,
                f"{version_dir}_changes",
                schema=df.schema.jsonValue(),
                key=key,
            )
        self._register(table)

    def drop_own_old_versions(self, table: str, keep: int = 3) -> None:
        """Delete all but the latest `keep` versions written by this instance. Other runs' versions are untouched."""
        version_dirs = self._written[table]
        while len(version_dirs) > max(keep, 1):
            filesystem.remove_dir(self.spark, version_dirs.pop(0))

    def _pending(self, table: str) -> str:
        return f"{self.location}/{_validate_name(table)}/_pending-{uuid.uuid4().hex}"

    def _publish(self, staging_dir: str, target_dir: str, **metadata: Any) -> None:
        filesystem.write_text(
            self.spark, f"{staging_dir}/{METADATA_FILE}", json.dumps(metadata)
        )
        filesystem.rename(self.spark, staging_dir, target_dir)

    def _add_batch(self, table: str, df: DataFrame, target_dir: str) -> None:
        staging_dir = self._pending(table)
        write_parquet(df, staging_dir)
        filesystem.rename(self.spark, staging_dir, target_dir)

    def _versions(self, table: str) -> list[int]:
        names = filesystem.children(
            self.spark, f"{self.location}/{_validate_name(table)}"
        )
        return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)]

    def _current(self, table: str) -> str:
        versions = self._versions(table)
        if not versions:
            raise LookupError(f"Database {self.name} has no table {table}")
        return f"{self.location}/{table}/v{max(versions)}"

    def _changes(self, version_dir: str) -> str | None:
        return (
            f"{version_dir}_changes"
            if filesystem.exists(self.spark, f"{version_dir}_changes")
            else None
        )

    def _description(self, path: str) -> dict[str, Any]:
        return json.loads(filesystem.read_text(self.spark, f"{path}/{METADATA_FILE}"))

    def _schema(self, path: str) -> StructType:
        return StructType.fromJson(self._description(path)["schema"])

    @staticmethod
    def _matching_schema(
        table: str, metadata: dict[str, Any], df: DataFrame
    ) -> StructType:
        table_schema = _public_schema(StructType.fromJson(metadata["schema"]))
        input_schema = _public_schema(df.schema)
        if table_schema.simpleString() != input_schema.simpleString():
            raise ValueError(
                f"Table {table} holds {table_schema.simpleString()}, not {input_schema.simpleString()}"
            )
        return table_schema

    def _scan(self, paths: str | list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)

    def _entry(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def _register(self, table: str) -> None:
        """Register the table's current version in the catalog."""
        version_dir = self._current(table)
        schema = _public_schema(self._schema(version_dir))
        backing_tables = [
            self._entry(f"{table}__{part}") for part in ("stored", "changes")
        ]
        if changes_dir := self._changes(version_dir):
            catalog.register_table(self.spark, backing_tables[0], version_dir, schema)
            catalog.register_table(
                self.spark, backing_tables[1], changes_dir, self._schema(changes_dir)
            )
            key = self._description(changes_dir)["key"]
            query = build_merge_on_read_query(
                *backing_tables, schema.names, key, few_per_key=table in MERGE_KEYS
            )
            catalog.register_view(self.spark, self._entry(table), query)
        else:
            catalog.register_table(
                self.spark, self._entry(table), version_dir, schema, self.buckets(table)
            )
            for part in backing_tables:
                catalog.unregister(self.spark, part)


def _public_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.name != SEQUENCE_COLUMN])


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must consist of letters, digits and inner underscores"
        )
    return name
