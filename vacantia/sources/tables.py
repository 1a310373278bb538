"""Readers for the jobs' input tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import union_by_name
from vacantia.operators.joins import fits_broadcast
from vacantia.schemas import SCHEMAS
from vacantia.session import discard, materialize
from vacantia.sources import filesystem
from vacantia.sources.buckets import bucket_filter
from vacantia.sources.database import Database

# A database, or a folder that holds each table as `<table>.parquet` (a file or a folder of files).
Source = Database | str


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    if isinstance(source, Database):
        return source.read(table)
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


class JoinSplit(NamedTuple):
    """All rows of each input table for a subset of the join keys."""

    tables: list[DataFrame]

    colocated: bool
    """Whether the tables share a bucket layout with no skewed buckets, so a plain join needs no shuffle."""


def read_for_join(
    spark: SparkSession, source: Source, join_key: str, *tables: str
) -> list[JoinSplit]:
    """Read tables as splits for an inner join on `join_key`: regular buckets, skewed buckets and changed keys.

    Incremental loads aren't bucketed. Keys they change in any table are removed from all buckets with a broadcast
    anti join, which preserves the bucketing, and form their own split so that only their rows are shuffled. Once the
    changed keys are too large to broadcast, the tables are read as a single split until they are compacted.
    """
    full_dfs = read_tables(spark, source, *tables)
    bucketed_tables = [
        source.read_buckets(table) if isinstance(source, Database) else None
        for table in tables
    ]
    if not all(
        bucketed
        and (bucketed.layout.key, bucketed.layout.count)
        == (join_key, bucketed_tables[0].layout.count)
        for bucketed in bucketed_tables
    ):
        return [JoinSplit(full_dfs, colocated=False)]
    splits = [
        JoinSplit([bucketed.by_bucket for bucketed in bucketed_tables], colocated=True)
    ]
    if skewed_buckets := sorted(
        {
            bucket_id
            for bucketed in bucketed_tables
            for bucket_id in bucketed.layout.crowded
        }
    ):
        splits = [
            JoinSplit(
                [
                    bucketed.by_bucket.filter(~bucket_filter(skewed_buckets))
                    for bucketed in bucketed_tables
                ],
                colocated=True,
            ),
            JoinSplit(
                [
                    bucketed.by_file.filter(bucket_filter(skewed_buckets))
                    for bucketed in bucketed_tables
                ],
                colocated=False,
            ),
        ]
    if not (
        incremental_key_dfs := [
            keys_df for bucketed in bucketed_tables for keys_df in bucketed.later_keys
        ]
    ):
        return splits

    changed_keys_df = materialize(
        union_by_name(incremental_key_dfs).dropna().distinct()
    )
    if not fits_broadcast(changed_keys_df):
        discard(changed_keys_df)
        return [JoinSplit(full_dfs, colocated=False)]

    def join_changed_keys(dfs: list[DataFrame], how: str) -> list[DataFrame]:
        return [df.join(F.broadcast(changed_keys_df), join_key, how) for df in dfs]

    unchanged_splits = [
        JoinSplit(join_changed_keys(dfs, "left_anti"), colocated)
        for dfs, colocated in splits
    ]
    return [
        *unchanged_splits,
        JoinSplit(join_changed_keys(full_dfs, "left_semi"), colocated=False),
    ]


def list_tables(spark: SparkSession, source: Source) -> list[str]:
    if isinstance(source, Database):
        return source.tables()
    entries = set(filesystem.children(spark, source))
    return [table for table in SCHEMAS if f"{table}.parquet" in entries]
