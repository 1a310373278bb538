"""Tests for loading CSV files from disk. The malformed files are synthetic."""

import gzip
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.messy import format_csv_line
from tests.support import assert_same_rows, fail_once, collect_rows, write_files
from vacantia import Database, Delivery
from vacantia.functions.csv import (
    field_text,
    strip_sentinel,
    is_malformed_record,
    split_fields_with_sentinel,
)
from vacantia.plans.loading import ledger
from vacantia.plans.loading.ledger import history_table
from vacantia.plans.loading.loads import load_csv_feed
from vacantia.plans.loading.merges import merge_files
from vacantia.plans.loading.updates import append_new_files
from vacantia.sources import delivery
from vacantia.sources.delivery import FeedFiles

MESSY_POSTINGS_CSV = 'TITLE, Job_Id ,extra,views,sponsored\n"Dev, ""senior""\nremote",1,x,4.0,1\nNurse,2\nClerk,3,x,7,false,surplus\n'


@pytest.fixture(params=["whole", "in blocks"])
def reading(request):
    """Read each file either in a single task or split into blocks of a few lines."""
    if request.param == "in blocks":
        request.getfixturevalue("read_in_blocks")(50)


def get_load_statuses(database: Database, feed: str) -> set[tuple]:
    return set(
        collect_rows(
            database.read(history_table(feed)).select(
                "file_name", "status", "first_bad_record"
            )
        )
    )


def test_posting_columns_are_mapped_by_each_file_header(
    spark, database, tmp_path, reading
):
    folder = write_files(
        tmp_path,
        {
            "job_postings.csv": MESSY_POSTINGS_CSV,
            "job_postings_2.csv": '﻿"views",job_id,title\r\n2.5,4,"Cook\r\nchef"\r\n"",5,\\',
            "job_postings/a b+c%.csv": "job_id,title\n6, x \n",
            "job_postings/header_only.csv": "job_id\n",
            "job_postingsx.csv": "job_id\nnot this feed\n",
        },
    )
    loaded_df = load_csv_feed(spark, folder, database, "job_postings")
    assert len(loaded_df.columns) == 25
    assert_same_rows(
        loaded_df.select("job_id", "title", "views", "sponsored"),
        [
            ("1", 'Dev, "senior"\nremote', 4, True),
            ("2", "Nurse", None, None),
            ("3", "Clerk", 7, False),
            ("4", "Cook\r\nchef", 3, None),
            ("5", "\\", None, None),
            ("6", " x ", None, None),
        ],
    )
    assert {
        ("a b+c%.csv", "loaded", None),
        ("header_only.csv", "loaded", None),
    } < get_load_statuses(database, "job_postings")


def test_malformed_files_are_fully_rejected_and_logged(
    spark, database, tmp_path, reading, caplog
):
    files = {
        "good": "x\n1,Y,Gym\n1,Y,Gym\n",
        "short": "x\n2,Y,Gym\n2,Y\n",
        "long": "x\n3,Y,Gym,\n",
        "blank_line": "x\n4,Y,Gym\n\n4,N,Eye\n",
        "bad_flag": "x\n5,Y,Gym\n5,Y,Gym\n5,perhaps,Gym\n",
        "stray_quote": 'x\n6,Y,27" screen\n6,Y,32" screen\n',
        "open_quote": 'x\n7,Y,Gym\n7,Y,"Gym\n7,Y,Eye\n',
    }
    folder = write_files(
        tmp_path, {f"benefits/{name}": text for name, text in files.items()}
    )
    assert (
        collect_rows(load_csv_feed(spark, folder, database, "benefits"))
        == [("1", True, "Gym")] * 2
    )
    first_bad_records = {
        "short": 3,
        "long": 2,
        "blank_line": 3,
        "bad_flag": 4,
        "stray_quote": 2,
        "open_quote": 3,
    }
    assert get_load_statuses(database, "benefits") == {
        ("good", "loaded", None),
        *(
            (name, "refused", record_no)
            for name, record_no in first_bad_records.items()
        ),
    }
    assert all(f"Refused {name}:" in caplog.text for name in first_bad_records)


def test_arbitrary_text_round_trips(spark, database, tmp_path, reading):
    rng = random.Random(3)
    rows = [
        tuple(
            "".join(rng.choices('ab,"\n\\ é🙂', k=rng.randrange(9))) for _ in range(2)
        )
        for _ in range(120)
    ]
    lines = [
        format_csv_line(row, quote_all=rng.random() < 0.3)
        for row in [("a", "b"), *rows]
    ]
    folder = write_files(tmp_path, {"job_skills.csv": "\n".join(lines) + "\n"})
    records_df = FeedFiles(spark, folder, "job_skills").csv_records()
    assert collect_rows(
        records_df.orderBy("record_no").select("record_no", "record")
    ) == list(enumerate(lines, start=1))
    assert_same_rows(
        load_csv_feed(spark, folder, database, "job_skills"),
        [(a or None, b or None) for a, b in rows],
    )


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.lists(st.text('a,"\n\r\\ é', max_size=5), min_size=1, max_size=5),
            st.booleans(),
        ),
        min_size=40,
    )
)
def test_parsed_fields_match_written_fields(spark, cases):
    lines_df = spark.createDataFrame(
        [(format_csv_line(*case),) for case in cases], "record string"
    )
    fields_with_sentinel = split_fields_with_sentinel(F.col("record"))
    parsed_df = lines_df.select(
        F.transform(strip_sentinel(fields_with_sentinel), field_text),
        is_malformed_record(fields_with_sentinel),
    )
    assert collect_rows(parsed_df) == [
        ([field or None for field in fields], False) for fields, _ in cases
    ]


def test_detects_misplaced_quotes(spark):
    lines_df = spark.createDataFrame(
        [
            (text,)
            for text in ['"', 'a,"', 'a"b,c', '"a"b,c', 'a,"b', ' "a"', '"a",b"', '"""']
        ],
        "record string",
    )
    assert (
        lines_df.filter(
            ~is_malformed_record(split_fields_with_sentinel(F.col("record")))
        ).collect()
        == []
    )


def test_split_and_compressed_files_are_each_read_as_one_file(
    spark, database, tmp_path
):
    parts = {
        "part-0": 'job_id,title\n1,"cut\n',
        "part-1": "in\n",
        "part-2": 'three"\n2,whole\n',
    }
    folder = write_files(
        tmp_path, {f"job_postings/big.csv/{name}": text for name, text in parts.items()}
    )
    (tmp_path / "job_postings_packed.csv.gz").write_bytes(
        gzip.compress(b"title,job_id\nzipped,3\n")
    )
    loaded_df = load_csv_feed(
        spark, Delivery(folder, split_files=True), database, "job_postings"
    )
    assert_same_rows(
        loaded_df.select("job_id", "title"),
        [("1", "cut\nin\nthree"), ("2", "whole"), ("3", "zipped")],
    )


def test_loads_spark_output_with_header_in_every_part_file(spark, database, tmp_path):
    skills_df = spark.range(0, 4, 1, 2).selectExpr(
        "string(id) AS job_id", "'IT' AS skill_abr"
    )
    skills_df.write.csv(str(tmp_path / "job_skills.csv"), header=True)
    assert_same_rows(
        load_csv_feed(spark, str(tmp_path), database, "job_skills"),
        collect_rows(skills_df),
    )


def test_unclosed_quote_does_not_accumulate_remaining_lines(
    spark, database, tmp_path, as_if_large
):
    folder = write_files(
        tmp_path, {"job_skills.csv": 'a,b\n0,"x\ny"\n1,"open\n' + "2,IT\n" * 50}
    )
    records_df = FeedFiles(spark, folder, "job_skills").csv_records()
    assert_same_rows(
        records_df.select("record_no", "record"),
        [(1, "a,b"), (2, '0,"x\ny"'), (3, '1,"open')],
    )
    assert load_csv_feed(spark, folder, database, "job_skills").isEmpty()


def test_files_in_dated_folders_are_loaded_independently(spark, database, tmp_path):
    def append_postings(files: dict[str, str]):
        folder = write_files(
            tmp_path, {f"job_postings/{name}": text for name, text in files.items()}
        )
        return append_new_files(spark, folder, database, "job_postings").select(
            "job_id", "title"
        )

    initial_files = {
        "2025-01-01/x.csv": "job_id,title\n1,Nurse\n",
        "2025-01-01/y.csv": "title,job_id\nCook,2\n",
    }
    assert_same_rows(append_postings(initial_files), [("1", "Nurse"), ("2", "Cook")])
    late_files = {"2025-01-01/z.csv": "job_id\n3\n", "2025-01-02/x.csv": "job_id\n4\n"}
    assert_same_rows(
        append_postings(late_files),
        [("1", "Nurse"), ("2", "Cook"), ("3", None), ("4", None)],
    )


def test_insert_only_merge_does_not_rewrite_existing_files(spark, database, tmp_path):
    def merge_postings(name: str, content: str) -> list[tuple]:
        folder = write_files(
            tmp_path / name, {f"job_postings/{name}.csv": f"job_id,title\n{content}\n"}
        )
        merged_df = merge_files(spark, folder, database, "job_postings")
        return sorted(collect_rows(merged_df.select("job_id", "title", "action")))

    merge_postings("first", "1,Cook")
    existing_files = set(database.read("job_postings").inputFiles())
    assert merge_postings("new", "2,Nurse") == [
        ("1", "Cook", "kept"),
        ("2", "Nurse", "inserted"),
    ]
    assert existing_files < set(database.read("job_postings").inputFiles())
    assert merge_postings("changed", "1,Chef") == [
        ("1", "Chef", "replaced"),
        ("2", "Nurse", "kept"),
    ]


@pytest.mark.parametrize(
    "changes", ["job_id\n3\n", "job_id\n2\n3\n"], ids=["new ids", "a known id"]
)
def test_merge_preserves_load_history_of_appended_files(
    spark, database, tmp_path, changes
):
    folder = write_files(tmp_path / "daily", {"job_postings/a.csv": "job_id\n1\n2\n"})
    append_new_files(spark, folder, database, "job_postings")
    merge_files(
        spark,
        write_files(tmp_path / "fix", {"job_postings/b.csv": changes}),
        database,
        "job_postings",
    )
    write_files(tmp_path / "daily", {"job_postings/b.csv": changes})
    appended_df = append_new_files(spark, folder, database, "job_postings")
    assert sorted(row.job_id for row in appended_df.collect()) == ["1", "2", "3"]


def test_feed_without_files_returns_empty_table(spark, database, tmp_path):
    assert load_csv_feed(spark, str(tmp_path), database, "benefits").collect() == []
    with pytest.raises(FileNotFoundError):
        load_csv_feed(spark, str(tmp_path / "mistyped"), database, "benefits")


def test_each_file_is_appended_once(spark, database, tmp_path):
    def append_skills(files: dict[str, str]) -> list[str]:
        folder = write_files(
            tmp_path, {f"job_skills/{name}": text for name, text in files.items()}
        )
        return sorted(
            row.skill_abr
            for row in append_new_files(spark, folder, database, "job_skills").collect()
        )

    load_csv_feed(
        spark,
        write_files(tmp_path, {"job_skills/a": "h\n1,A\n"}),
        database,
        "job_skills",
    )
    assert append_skills({"b": "h\n1,B\n", "broken": "h\n1\n"}) == ["A", "B"]
    assert append_skills({}) == ["A", "B"]
    assert append_skills({"b_again": "h\n1,B\n", "broken": "h\n1,C\n"}) == [
        "A",
        "B",
        "B",
        "C",
    ]
    assert append_skills({}) == ["A", "B", "B", "C"]


def test_backlog_is_appended_in_batches(spark, database, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "FILES_PER_STEP", 2)
    files = {
        "a": "h\n1,A\n",
        "b": "h\n1,B\n",
        "c broken": "h\n1\n",
        "d broken": "h\n1\n",
        "e": "h\n1,E\n",
    }
    folder = write_files(
        tmp_path, {f"job_skills/{name}": text for name, text in files.items()}
    )
    assert_same_rows(
        append_new_files(spark, folder, database, "job_skills"),
        [("1", "A"), ("1", "B"), ("1", "E")],
    )
    assert len(database.batches(history_table("job_skills"))) == 3


def test_files_above_and_below_size_limit_load_together(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery, "WHOLE_READ_BYTES", 20)
    files = {"small": 'h\n1,"A\nB"\n', "large": "h\n" + '2,"C\nD"\n' * 9}
    folder = write_files(
        tmp_path, {f"job_skills/{name}": text for name, text in files.items()}
    )
    assert_same_rows(
        load_csv_feed(spark, folder, database, "job_skills"),
        [("1", "A\nB"), *[("2", "C\nD")] * 9],
    )


@pytest.mark.parametrize("stopped_at", ["job_skills_load_history", "job_skills"])
def test_interrupted_append_is_recovered_on_next_run(
    spark, database, tmp_path, monkeypatch, stopped_at
):
    folder = write_files(tmp_path, {"job_skills/a": "h\n1,A\n"})
    append_new_files(spark, folder, database, "job_skills")
    write_files(tmp_path, {"job_skills/b": "h\n1,B\n"})
    fail_once(
        monkeypatch,
        Database,
        "append",
        lambda _, table, *args, **kwargs: table == stopped_at,
    )
    with pytest.raises(InterruptedError):
        append_new_files(spark, folder, database, "job_skills")

    write_files(tmp_path, {"job_skills/c": "h\n1,C\n"})
    restarted_db = Database(spark, f"{database.name}_restarted", database.location)
    assert_same_rows(
        append_new_files(spark, folder, restarted_db, "job_skills"),
        [("1", "A"), ("1", "B"), ("1", "C")],
    )
