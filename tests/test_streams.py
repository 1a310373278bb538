"""Streams reach the batch result whatever the batches, the order of arrival and the stops in between."""

import random
from itertools import groupby
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    fail_once,
    capture_physical_plans,
    records,
    collect_rows,
    run_duckdb,
    write_part_file,
)
from vacantia import Database
from vacantia.plans.dashboard.sql import POSTINGS_BY_WORK_TYPE
from vacantia.plans.loading.sql import DOCUMENT_OUTCOMES, FLATTENED_COMPANIES
from vacantia.streaming import counts, ingest, runner, sql
from vacantia.streaming.runner import Pace

# Each stream with its tables and its final result.
STREAM_CASES = {
    counts.stream_work_type_counts: (["job_postings"], POSTINGS_BY_WORK_TYPE),
    counts.stream_daily_postings: (["job_postings"], sql.DAILY_POSTINGS),
    counts.stream_latest_headcount: (["employee_counts"], sql.LATEST_HEADCOUNT),
    counts.stream_industry_counts: (
        ["job_postings", "job_industries"],
        sql.INDUSTRY_COUNTS,
    ),
    ingest.stream_json_ingest: (["json_documents"], DOCUMENT_OUTCOMES),
}
FINAL_WRITE_BY_STREAM = {
    ingest.stream_json_ingest: ("append", "companies"),
    counts.stream_latest_headcount: ("append", "live_headcount"),
}
NUM_PARTS = 4


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.__name__)
@pytest.mark.parametrize("stop", ["before a write", "after the writes"])
def test_a_stream_resumes_without_losing_or_doubling_rows(
    spark, tmp_path, database, monkeypatch, stream, stop
):
    monkeypatch.setattr(runner, "COMPACT_AT_BATCHES", 2)
    tables, statement = STREAM_CASES[stream]
    rows = {
        table: random.Random(2).sample(given, len(given))
        for table, given in generate_messy_tables().items()
    }

    def deliver(*parts: int) -> None:
        for table in tables:
            for part in parts:
                write_part_file(
                    tmp_path / f"{table}.parquet" / f"{part}.parquet",
                    table,
                    rows[table][part::NUM_PARTS],
                )

    def run():
        return stream(
            spark,
            str(tmp_path),
            Database(spark, database.name, database.location),
            Pace(files_per_batch=1),
        )

    deliver(0)
    assert_same_rows(run(), run_duckdb(str(tmp_path), statement)[1])

    deliver(1)
    if stop == "before a write":
        last_write = FINAL_WRITE_BY_STREAM.get(stream, ("replace", "live_"))
        fail_once(
            monkeypatch,
            Database,
            last_write[0],
            lambda _, table, *args, **kwargs: table.startswith(last_write[1]),
        )
        with pytest.raises(Exception, match="stopped by the test"):
            run()
    else:
        run()
        # Without its commit mark, Spark takes the batch for unfinished and runs it again.
        commits = next(
            Path(database.location.removeprefix("file:")).glob("_streams/*/commits")
        )
        for mark in (commits / "1", commits / ".1.crc"):
            mark.unlink(missing_ok=True)

    deliver(2, 3)
    assert_same_rows(run(), run_duckdb(str(tmp_path), statement)[1])
    if stream is ingest.stream_json_ingest:
        assert_same_rows(
            database.read("companies"),
            run_duckdb(str(tmp_path), FLATTENED_COMPANIES)[1],
        )
        assert database.read("json_rejects").count() == sum(
            row.rejected for row in run().collect()
        )
        assert all(
            runner.COMPACTED_BATCH_NAME in database.batches(table)
            for table in database.tables()
        )


def test_links_may_arrive_long_before_their_postings(
    spark, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AT_BATCHES", 3)

    def after(table: str, part: str, *rows: dict) -> list[tuple]:
        write_part_file(tmp_path / f"{table}.parquet" / f"{part}.parquet", table, rows)
        return collect_rows(
            counts.stream_industry_counts(spark, str(tmp_path), database)
        )

    link = {"job_id": "1", "industry_id": "IND001"}
    write_part_file(
        tmp_path / "job_postings.parquet" / "none.parquet", "job_postings", []
    )
    assert after("job_industries", "a", link) == []
    assert after("job_postings", "a", {"job_id": "1"}) == [("IND001", 1, None)]
    assert after("job_postings", "b", {"job_id": "1", "max_salary": 10.0}) == [
        ("IND001", 2, 10.0)
    ]
    assert after("job_industries", "b", link) == [("IND001", 4, 10.0)]
    assert database.batches("live_industry_counts_jobs") == [
        "earlier",
        "live_industry_counts_3",
    ]


def test_a_snapshot_is_upserted_without_touching_stored_files(
    spark, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AT_BATCHES", 3)

    def after(part: str, *snapshots: tuple) -> list[tuple]:
        rows = [
            dict(
                zip(("company_id", "employee_count", "time_recorded"), row, strict=True)
            )
            for row in snapshots
        ]
        write_part_file(
            tmp_path / "employee_counts.parquet" / f"{part}.parquet",
            "employee_counts",
            rows,
        )
        return sorted(
            collect_rows(counts.stream_latest_headcount(spark, str(tmp_path), database))
        )

    after("first", ("a", 1, 10), ("b", 2, 10))
    stored = set(database.read("live_headcount").inputFiles())
    assert (
        after("newer", ("a", 5, 20))
        == after("late", ("a", 9, 15))
        == [("a", 5, None, 20), ("b", 2, None, 10)]
    )
    assert stored < set(database.read("live_headcount").inputFiles())

    assert after("other", ("c", 3, 10)) == sorted(
        collect_rows(database.read("live_headcount"))
    )
    assert database.batches("live_headcount") == ["earlier", "live_headcount_3"]


def test_a_larger_table_is_compacted_less_often(spark, database, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_AT_BATCHES", 2)
    database.replace(
        "numbers", spark.range(0, 4, numPartitions=4), batch=runner.COMPACTED_BATCH_NAME
    )
    batches = []
    for number in range(4, 8):
        runner.append_batch(
            database, "numbers", spark.range(number, number + 1), f"batch_{number}"
        )
        batches.append(len(database.batches("numbers")))
    assert batches == [2, 3, 4, 2]
    assert_same_rows(database.read("numbers"), [(number,) for number in range(8)])


@pytest.mark.parametrize(
    "named, pushed", [(2, "In(job_id, [2,4])"), (1, "LessThanOrEqual(job_id,4)")]
)
def test_a_batch_asks_the_parquet_reader_for_its_own_jobs(
    spark, database, monkeypatch, capsys, named, pushed
):
    monkeypatch.setattr(counts, "NAMED_JOBS", named)
    stored = database.replace("sums", spark.range(9).selectExpr("string(id) AS job_id"))
    found = counts.filter_by_job_ids(
        stored, spark.createDataFrame([("2",), ("4",), ("4",)], "job_id string")
    )
    found.explain("formatted")
    assert pushed in capsys.readouterr().out
    assert_same_rows(found, [("2",), ("4",)])


def test_a_late_job_does_not_widen_the_scan_to_all_history(spark, database, capsys):
    stored = database.replace(
        "sums", spark.range(100_000, 200_000).selectExpr("string(id) AS job_id")
    )
    batch = stored.filter("job_id >= '198000' OR job_id = '100007'")
    ranges = counts._compute_job_id_ranges(batch)
    assert len(ranges) <= counts.JOB_RANGES
    assert sum(int(highest) - int(lowest) + 1 for lowest, highest in ranges) == 2_001

    found = counts.filter_by_job_ids(stored, batch)
    found.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(job_id,100007),LessThanOrEqual(job_id,100007))"
        in capsys.readouterr().out
    )
    assert_same_rows(found, collect_rows(batch))


@pytest.mark.parametrize("ranges", [1, 5, 64])
def test_ranges_lose_no_job_whatever_its_id(spark, database, monkeypatch, ranges):
    monkeypatch.setattr(counts, "NAMED_JOBS", 0)
    monkeypatch.setattr(counts, "JOB_RANGES", ranges)
    wanted = [
        (job,) for job in ("", "7", "70", "é", "🙂", "x" * 40 + "1", "x" * 40 + "3")
    ]
    others = [(None,), ("71",), ("x" * 40 + "2",)]
    stored = database.replace(
        "sums", spark.createDataFrame(wanted + others, "job_id string")
    )
    assert_same_rows(
        counts.filter_by_job_ids(
            stored, spark.createDataFrame([*wanted, (None,)], "job_id string")
        ),
        wanted,
    )


@pytest.mark.parametrize("most", [1, 7, 12, 64, 200])
def test_ranges_are_those_of_the_longest_prefix_and_copy_no_id(
    spark, monkeypatch, most
):
    monkeypatch.setattr(counts, "JOB_RANGES", most)
    ids = [
        "",
        "é",
        "é🙂",
        *(f"job-{number}" for number in range(1_000)),
        *["job-7"] * 300,
    ]
    for length in reversed(range(counts.LONGEST_PREFIX + 1)):
        groups = [
            list(group) for _, group in groupby(sorted(ids), lambda job: job[:length])
        ]
        if len(groups) <= most:
            break

    plans = capture_physical_plans(spark, monkeypatch)
    ranges = counts._compute_job_id_ranges(
        spark.createDataFrame([(job,) for job in ids], "job_id string")
    )
    assert sorted(ranges) == [(group[0], group[-1]) for group in groups]
    assert not any(
        "explode" in plan or "hashpartitioning(job_id" in plan for plan in plans
    )


@pytest.mark.parametrize(
    "batch, shuffles",
    [
        ([], 0),
        ([None], 0),
        (["1", "1", None], 0),
        ([*"123456"] * 5, 0),
        ([*["1"] * 30, "2"], 1),
    ],
    ids=["no rows", "no id", "few jobs", "many jobs", "a job behind many repeats"],
)
def test_ids_are_shuffled_to_be_named_only_behind_many_repeats(
    spark, database, monkeypatch, batch, shuffles
):
    monkeypatch.setattr(counts, "NAMED_JOBS", 2)
    stored = database.replace(
        "sums",
        spark.createDataFrame([(job,) for job in (*"11234567", None)], "job_id string"),
    )

    plans = capture_physical_plans(spark, monkeypatch)
    found = counts.filter_by_job_ids(
        stored, spark.createDataFrame([(job,) for job in batch], "job_id string")
    )
    assert sum("hashpartitioning(job_id" in plan for plan in plans) == shuffles
    assert_same_rows(found, [(job,) for job in "11234567" if job in batch])


def test_the_first_batch_looks_for_no_earlier_postings(
    spark, tmp_path, database, monkeypatch
):
    postings = records(
        "job_id max_salary",
        ("1", 10.0),
        ("1", 10.0),
        ("1", None),
        ("2", None),
        (None, 99.0),
    )
    links = records(
        "job_id industry_id",
        ("1", "A"),
        ("1", "A"),
        ("2", None),
        ("3", "B"),
        (None, "A"),
    )
    write_part_file(
        tmp_path / "job_postings.parquet" / "a.parquet", "job_postings", postings
    )
    write_part_file(
        tmp_path / "job_industries.parquet" / "a.parquet", "job_industries", links
    )

    plans = capture_physical_plans(spark, monkeypatch)
    assert_same_rows(
        counts.stream_industry_counts(spark, str(tmp_path), database),
        [("A", 6, 10.0), (None, 1, None)],
    )
    assert sum(plan.count("Join") for plan in plans) == 1
