"""Tests for the posting version history (SCD Type 2). The input files are synthetic."""

import math
import random
from datetime import datetime
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    write_dated_files,
    fail_once,
    records,
    write_tables,
)
from vacantia import Database
from vacantia.operators.history import build_validity_intervals
from vacantia.operators.ranking import with_range_partition_id, with_running_totals
from vacantia.plans.loading.compaction import compact_database
from vacantia.plans.loading.history import (
    HISTORY_TABLE,
    extend_history,
    initialize_history,
)
from vacantia.sources.tables import read_table


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_late_arriving_file_splits_version_and_interrupted_update_recovers(
    spark, database, tmp_path, monkeypatch
):
    def ingest_file(day: int, lines: str):
        files = {f"job_postings/{day}.csv": (day, f"job_id,title,views\n{lines}\n")}
        history_df = extend_history(
            spark, write_dated_files(tmp_path / "files", files), database
        )
        return history_df.select(
            "job_id", "version", "title", "valid_from", "valid_to", "sightings"
        )

    initial_rows = records(
        "job_id title views",
        ("1", "Cook", 9),
        ("1", "Trainee", 2),
        ("2", "Nurse", 1),
        (None, "None", 1),
    )
    initialize_history(
        database,
        read_table(
            spark, write_tables(tmp_path, job_postings=initial_rows), "job_postings"
        ),
    )
    nurse_row = ("2", 1, "Nurse", None, None, 1)
    jan_5 = datetime(2025, 1, 5)
    jan_9 = datetime(2025, 1, 9)
    assert_same_rows(
        ingest_file(9, "1,Cook\n1,Cook"), [("1", 1, "Cook", None, None, 3), nurse_row]
    )

    fail_once(monkeypatch, Database, "revise")
    with pytest.raises(InterruptedError):
        ingest_file(5, "1,Chef\n3,Clerk\n3,Typist")
    compact_database(spark, database)
    existing_files = set(database.read(HISTORY_TABLE).inputFiles())
    assert_same_rows(
        ingest_file(7, "1,Refused,many"),
        [
            *(
                ("1", 1, "Cook", None, jan_5, 1),
                ("1", 2, "Chef", jan_5, jan_9, 1),
                ("1", 3, "Cook", jan_9, None, 2),
            ),
            *(
                nurse_row,
                ("3", 1, "Clerk", jan_5, jan_5, 1),
                ("3", 2, "Typist", jan_5, None, 1),
            ),
        ],
    )
    assert existing_files < set(database.read(HISTORY_TABLE).inputFiles())


def test_builds_hot_key_intervals_across_range_partitions(spark, many_ranges):
    rng = random.Random(4)
    values = [None, 1.0, 2.0, math.nan]
    hot_key_values = [
        value
        for value in rng.choices(values, k=40)
        for _ in range(rng.choice([1, 2, 9]))
    ]
    series_by_key = {
        "a": [1.0, None],
        "hot": [*hot_key_values, *[7.0] * 700, *hot_key_values],
        "z": [None],
    }
    rows = [
        (key, time, value)
        for key, series in series_by_key.items()
        for time, value in enumerate(series)
    ]
    observations_df = spark.createDataFrame(rows, "key string, time long, value double")

    expected = []
    for key, series in series_by_key.items():
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(series), lambda observation: repr(observation[1])
            )
        ]
        for version, (run, next_run) in enumerate(zip_longest(runs, runs[1:]), start=1):
            expected.append(
                (
                    key,
                    version,
                    run[0][1],
                    run[0][0],
                    next_run and next_run[0][0],
                    len(run),
                )
            )
    assert_same_rows(
        build_validity_intervals(observations_df, "key", ["time"], ["value"]), expected
    )
    assert (
        with_range_partition_id(observations_df, ["key"], ["time"])
        .groupBy("_range")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )


def test_running_totals_continue_across_range_partitions(spark, many_ranges):
    df = spark.range(0, 900, 1, 3).select(
        "id", F.when(F.col("id") % 9 == 0, "few").alias("group")
    )
    ids_by_group = {
        "few": range(0, 900, 9),
        None: [row_id for row_id in range(900) if row_id % 9],
    }
    expected = [
        (row_id, group, sum(ids[i:]))
        for group, ids in ids_by_group.items()
        for i, row_id in enumerate(ids)
    ]
    assert_same_rows(
        with_running_totals(df, ["group"], [F.desc("id")], total=F.col("id")), expected
    )
