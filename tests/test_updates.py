"""Test incremental loads, merge-on-read changes, compaction and bucketing, using synthetic source files."""

import itertools
import json
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    write_dated_files,
    fail_once,
    capture_physical_plans,
    records,
    collect_rows,
    write_tables,
)
from vacantia import Database
from vacantia.operators import joins
from vacantia.plans.dashboard import kpis
from vacantia.plans.dashboard.refresh import apply_delivery
from vacantia.plans.explore.adhoc import run_sql
from vacantia.plans.explore.samples import sample_postings
from vacantia.plans.loading import compaction
from vacantia.plans.loading.compaction import compact_database
from vacantia.plans.loading.ledger import (
    read_file_statuses,
    history_table,
    iter_pending_files,
)
from vacantia.plans.loading.loads import full_refresh
from vacantia.plans.loading.merges import merge_files
from vacantia.plans.loading.updates import append_new_files, apply_files
from vacantia.sources import buckets, filesystem
from vacantia.sources.buckets import Buckets
from vacantia.sources.changes import SEQUENCE_COLUMN
from vacantia.sources.feeds import Archive
from vacantia.sources.tables import read_table

# Maps each file path to (delivery day, contents).
INITIAL_FILES = {
    "job_postings/z.csv": (
        2,
        "job_id,title,company_name\n1,Cook,Acme\n2,Nurse,Acme\n2,Head nurse,Acme\n,No id,\n",
    ),
    "companies/z.jsonl": (2, '[{"company_id": 7, "name": "Old"}]\noops\n'),
    "job_industries/a.jsonl": (
        2,
        '[{"job_id": 1, "industry_id": "A"}, {"job_id": 1, "industry_id": "A"}]\n',
    ),
    "job_skills/a.csv": (2, "a,b\n1,IT\n"),
}
INCREMENTAL_FILES = {
    "job_postings/a.csv": (9, "job_id,title,company_name\n1,Chef,Acme\n"),
    "job_postings/refused.csv": (10, "job_id,title,views\n1,Lost,many\n"),
    "companies/a.jsonl": (
        9,
        '[{"company_id": 7, "name": "Newer"}, {"company_id": 7, "name": "Acme"}]\n',
    ),
    "employee_counts/a.csv": (9, "a,b,c,d\n7,40,,\n"),
    "job_skills/b.csv": (9, "a,b\n1,IT\n"),
}


def collect_titles(df) -> list[tuple]:
    return sorted(collect_rows(df.select("job_id", "title")), key=repr)


def list_parquet_files(database: Database) -> set[Path]:
    return set(Path(database.location.removeprefix("file:")).rglob("*.parquet"))


def get_join_subplans(df) -> list[str]:
    """Return the physical plan subtree rooted at each sort-merge join."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [len(re.match(r"[ :+-]*", line)[0]) for line in lines]

    def get_subtree(start: int) -> str:
        end = next(
            (i for i in range(start + 1, len(lines)) if depths[i] <= depths[start]),
            len(lines),
        )
        return "\n".join(lines[start:end])

    return [get_subtree(i) for i, line in enumerate(lines) if "SortMergeJoin" in line]


def test_incremental_load_handles_out_of_order_files_and_is_idempotent(
    spark, database, tmp_path
):
    apply_files(spark, write_dated_files(tmp_path, INCREMENTAL_FILES), database)
    result_df = apply_delivery(
        spark, write_dated_files(tmp_path, INITIAL_FILES), database
    ).filter("value > 0")
    assert_same_rows(
        result_df.select("kpi", "position", F.coalesce("table_name", "title"), "value"),
        [
            *(
                (0, 2, "companies", 1.0),
                (0, 5, "employee_counts", 1.0),
                (0, 6, "job_industries", 2.0),
            ),
            *((0, 7, "job_postings", 2.0), (0, 8, "job_skills", 2.0)),
            *(
                (1, 1, "Chef", 2.0),
                (3, 1, None, 2.0),
                (4, 1, None, 2.0),
                (5, 1, None, 2.0),
            ),
        ],
    )
    assert not set(result_df.inputFiles()) & set(
        database.read("job_postings").inputFiles()
    )
    assert collect_titles(database.read("job_postings")) == [
        ("1", "Chef"),
        ("2", "Head nurse"),
    ]
    statuses = {
        f"{row.feed}/{row.file_name}": row.status
        for row in read_file_statuses(database).collect()
    }
    assert statuses == {
        name: "refused" if "refused" in name else "loaded"
        for name in INITIAL_FILES | INCREMENTAL_FILES
    }

    files_before = list_parquet_files(database)
    apply_files(spark, str(tmp_path), database)
    assert list_parquet_files(database) == files_before


def january_timestamp(day: int) -> datetime:
    return datetime(2025, 1, day, tzinfo=UTC)


@pytest.mark.parametrize(
    "jobs", [[], ["1", "1", None]], ids=["no postings", "repeated and null ids"]
)
def test_archive_file_listing_scans_each_table_once(
    spark, database, tmp_path, monkeypatch, jobs
):
    input_dir = write_tables(
        tmp_path,
        job_postings=[{"job_id": job_id} for job_id in jobs],
        csv_records=records(
            "feed file_name record_no delivered_at record",
            *(
                ("job_skills", "a.csv", record_no, january_timestamp(record_no), text)
                for record_no, text in ((1, "a,b"), (2, "1,IT"), (2, "1,IT"))
            ),
            *(
                ("benefits", "a.csv", record_no, None, text)
                for record_no, text in ((1, "a,b,c"), (2, ",,"))
            ),
            *(
                (
                    "benefits",
                    "ragged.csv",
                    record_no,
                    january_timestamp(record_no),
                    text,
                )
                for record_no, text in ((1, "a,b,c"), (2, "1"))
            ),
            (None, "stray.csv", 1, january_timestamp(1), None),
        ),
        json_documents=records(
            "feed file_name line_no delivered_at document",
            ("companies", "a", 1, january_timestamp(1), '{"company_id": 7}'),
        ),
    )
    database.replace("job_postings", read_table(spark, input_dir, "job_postings"))
    archive = Archive.of(spark, input_dir)
    row_counts = dict(
        collect_rows(
            apply_delivery(spark, archive, database)
            .filter("kpi = 0")
            .select("table_name", "value")
        )
    )
    assert len(row_counts) == 8
    assert row_counts == dict.fromkeys(row_counts, 0) | dict(
        job_postings=len(jobs), job_skills=2, benefits=1, companies=1
    )

    # Physical plans truncate long paths, so identify the archive scans with a filter that keeps every row.
    plans = capture_physical_plans(spark, monkeypatch)
    marker_filter = F.col("file_name") != "archived"
    apply_files(
        spark,
        Archive(
            archive.csv_records.filter(marker_filter),
            archive.json_documents.filter(marker_filter),
        ),
        database,
    )
    assert sum("= archived" in plan for plan in plans) == 2


def test_pending_file_detection_scans_load_history_once(spark, database, monkeypatch):
    # Maps each file name to (load status, batch of that status, recorded delivery time, current delivery time).
    files = {
        "loaded": ("loaded", "kept", january_timestamp(1), january_timestamp(2)),
        "loaded, undated": ("loaded", "kept", None, None),
        "never committed": (
            "loaded",
            "lost",
            january_timestamp(1),
            january_timestamp(1),
        ),
        "refused": ("refused", "lost", january_timestamp(1), january_timestamp(1)),
        "refused, repaired": (
            "refused",
            "kept",
            january_timestamp(1),
            january_timestamp(2),
        ),
        "refused, undated": ("refused", "kept", None, None),
    }
    history_rows = [(name, *file_info[:3]) for name, file_info in files.items()] * 2
    history_schema = (
        "file_name string, status string, batch string, delivered_at timestamp"
    )
    database.replace(
        history_table("benefits"), spark.createDataFrame(history_rows, history_schema)
    )
    database.replace("benefits", spark.range(0), batch="kept")
    listing_rows = [
        *((name, file_info[3]) for name, file_info in files.items()),
        ("unseen", january_timestamp(1)),
        (None, january_timestamp(1)),
    ]
    listing_df = spark.createDataFrame(
        listing_rows, "file_name string, delivered_at timestamp"
    )

    plans = capture_physical_plans(spark, monkeypatch)
    [pending_files] = iter_pending_files(database, "benefits", listing_df)
    assert pending_files == [
        None,
        "never committed",
        "refused, repaired",
        "refused, undated",
        "unseen",
    ]
    assert [plan.count("FileScan") for plan in plans] == [1]


@pytest.mark.parametrize("table, scans", [("job_postings", 3), ("posting_history", 4)])
def test_latest_changes_need_one_scan_unless_table_allows_multiple_rows_per_key(
    spark, database, monkeypatch, table, scans
):
    unchanged_rows = [("3", "twice"), ("3", "twice"), (None, None)]
    database.replace(table, make_descriptions_df(spark, ("1", "old"), *unchanged_rows))
    for batch_no, changed_rows in enumerate(
        [[("1", "newer"), ("2", None)], [], [("1", "newest")] * 2]
    ):
        sequence_col = F.struct(
            F.lit(None).cast("timestamp").alias("delivered_at"),
            F.lit(batch_no).alias("record_no"),
        )
        database.revise(
            table,
            make_descriptions_df(spark, *changed_rows).withColumn(
                SEQUENCE_COLUMN, sequence_col
            ),
            key="job_id",
            batch=f"no_{batch_no}",
        )

    plans = capture_physical_plans(spark, monkeypatch)
    for df in (database.read(table), spark.table(f"{database.name}.{table}")):
        assert_same_rows(
            df, [("1", "newest"), ("1", "newest"), ("2", None), *unchanged_rows]
        )
    assert [plan.count("FileScan") for plan in plans] == [scans, scans]


@pytest.mark.parametrize("published", range(4))
def test_rerun_recovers_from_failure_between_any_two_writes(
    spark, database, tmp_path, monkeypatch, published
):
    apply_files(spark, str(tmp_path), database, ["companies"])
    input_dir = write_dated_files(tmp_path, INITIAL_FILES)
    rename_counter = itertools.count()
    fail_once(
        monkeypatch,
        filesystem,
        "rename",
        lambda *args: next(rename_counter) == published,
    )
    with pytest.raises(InterruptedError):
        apply_files(spark, input_dir, database, ["companies"])

    restarted_db = Database(spark, f"{database.name}_restarted", database.location)
    apply_files(
        spark,
        write_dated_files(tmp_path, INCREMENTAL_FILES),
        restarted_db,
        ["companies"],
    )
    assert collect_rows(
        spark.table(f"{restarted_db.name}.companies").select("company_id", "name")
    ) == [("7", "Acme")]
    assert [
        restarted_db.read(table).count()
        for table in ("companies_json", "companies_rejects")
    ] == [2, 1]


def test_upsert_keeps_existing_files_and_compaction_preserves_rows_and_sequence(
    spark, database, tmp_path
):
    def load_file(name: str, day: int, csv_body: str) -> None:
        files = {f"job_postings/{name}.csv": (day, f"job_id,title\n{csv_body}\n")}
        apply_files(
            spark, write_dated_files(tmp_path, files), database, ["job_postings"]
        )

    def read_titles() -> list[tuple]:
        catalog_titles = collect_titles(spark.table(f"{database.name}.job_postings"))
        assert catalog_titles == collect_titles(
            run_sql(spark, database, "TABLE raw.job_postings")
        )
        return catalog_titles

    input_dir = write_dated_files(
        tmp_path,
        {
            "job_postings/first.csv": (
                1,
                "job_id,title\n1,Cook\n1,Cook\n2,Nurse\n2,Nurse\n",
            )
        },
    )
    append_new_files(spark, input_dir, database, "job_postings")
    initial_files = set(database.read("job_postings").inputFiles())
    load_file("newer", 5, "1,Sous-chef")
    load_file("newest", 9, "1,Chef")
    expected = [("1", "Chef"), ("2", "Nurse"), ("2", "Nurse")]
    assert read_titles() == expected and initial_files < set(
        database.read("job_postings").inputFiles()
    )
    assert collect_titles(sample_postings(spark, database, fraction=1)) == expected

    assert ("job_postings", 4, True, 8) in collect_rows(
        compact_database(spark, database)
    )
    assert (
        read_titles()
        == expected
        == collect_titles(
            spark.read.parquet(*database.read("job_postings").inputFiles())
        )
    )
    assert compact_database(spark, database).filter("rewritten").isEmpty()
    load_file("overtaken", 7, "1,Kitchen hand\n3,Clerk")
    assert read_titles() == [*expected, ("3", "Clerk")]


def test_merging_older_file_keeps_newer_row_and_appended_rows_stay_visible(
    spark, database, tmp_path
):
    def write_input_dir(day: int, title: str) -> str:
        return write_dated_files(
            tmp_path / title,
            {f"job_postings/{title}.csv": (day, f"job_id,title\n1,{title}\n")},
        )

    merge_files(spark, write_input_dir(9, "new"), database, "job_postings")
    merged_df = merge_files(spark, write_input_dir(2, "old"), database, "job_postings")
    assert collect_rows(merged_df.select("title", "action")) == [("new", "kept")]
    assert collect_titles(
        append_new_files(spark, write_input_dir(3, "more"), database, "job_postings")
    ) == [("1", "more"), ("1", "new")]


def test_full_refresh_enables_shuffle_free_joins_and_tracks_loaded_files(
    spark, database, tmp_path, without_broadcasts
):
    full_refresh(spark, write_dated_files(tmp_path, INITIAL_FILES), database)
    sql_join_df = spark.sql(
        f"FROM {database.name}.job_postings JOIN {database.name}.job_industries USING (job_id)"
    )
    for joined_df in (
        kpis.kpi_top_titles(spark, database),
        kpis.kpi_by_industry(spark, database),
        sql_join_df,
    ):
        [join_plan] = get_join_subplans(joined_df)
        assert "Exchange" not in join_plan
    assert collect_rows(kpis.kpi_top_titles(spark, database)) == [("Cook", "A", 2)]

    apply_files(
        spark,
        write_dated_files(
            tmp_path, {"job_postings/older.csv": (1, "job_id,title\n1,Stale\n")}
        ),
        database,
    )
    assert ("1", "Cook") in collect_titles(
        database.read("job_postings")
    ) and database.read("job_industries").count() == 2


def test_hot_key_is_written_by_multiple_tasks_and_joined_with_salting(
    spark, database, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2_000)
    job_id_col = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("job_id")
    )
    label_col = (F.col("id") % 200).cast("string")
    postings_df = spark.range(0, 30_000, 1, 6).select(
        job_id_col, label_col.alias("title"), F.lit(1.0).alias("max_salary")
    )
    links_df = spark.range(600).select(job_id_col, label_col.alias("industry_id"))
    for table, df in {"job_postings": postings_df, "job_industries": links_df}.items():
        database.replace(table, df, buckets=Buckets("job_id", 8))

    rows_per_file = (
        database.read("job_postings").groupBy("_metadata.file_name").count().collect()
    )
    assert (
        max(row[1] for row in rows_per_file) < 5_000
        and len(database.buckets("job_postings").crowded) == 1
    )
    totals_df = kpis.title_industry_totals(spark, database)
    bucketed_join_plan, salted_join_plan = get_join_subplans(totals_df)
    assert "Exchange" not in bucketed_join_plan and "_salt" in salted_join_plan
    assert totals_df.agg(F.count("*"), F.sum("cnt")).first() == (
        200 * 200,
        10_000 * 200 + 400,
    )


def make_large_text_postings(spark, job_id_col):
    """Build 4,000 synthetic postings with 8 MB of text that compresses to almost nothing in Parquet."""
    return spark.range(0, 4_000, 1, 16).select(
        job_id_col.alias("job_id"), F.lit("word " * 400).alias("description")
    )


def get_max_text_size_per_task(database: Database) -> int:
    task_id_col = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1)
    task_sizes_df = (
        database.read("job_postings")
        .groupBy(task_id_col)
        .agg(F.sum(F.octet_length("description")))
    )
    return max(size for _, size in task_sizes_df.collect())


def test_compaction_derives_bucket_count_from_uncompressed_size(
    spark, database, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 400_000)
    postings_df = make_large_text_postings(spark, F.col("id").cast("string"))
    database.replace("job_postings", postings_df)
    database.replace(
        "job_industries", postings_df.select("job_id", F.lit("A").alias("industry_id"))
    )

    report_df = compact_database(spark, database)
    assert get_max_text_size_per_task(database) <= 400_000
    assert collect_rows(report_df) == [
        ("job_postings", 1, True, 32),
        ("job_industries", 1, True, 32),
    ]
    assert len(database.read("job_postings").inputFiles()) == 32
    assert_same_rows(database.read("job_postings"), collect_rows(postings_df))
    joined_df = spark.sql(
        f"FROM {database.name}.job_postings JOIN {database.name}.job_industries USING (job_id)"
    )
    [join_plan] = get_join_subplans(joined_df)
    assert "Exchange" not in join_plan and joined_df.count() == 4_000
    assert compact_database(spark, database).filter("rewritten").isEmpty()


def make_descriptions_df(spark, *postings: tuple):
    return spark.createDataFrame(list(postings), "job_id string, description string")


@pytest.mark.parametrize(
    "changed",
    [[], [("1", "new"), ("1", "new"), ("3", None)]],
    ids=["no changes", "changes"],
)
def test_compaction_measures_size_once_without_shuffling_text(
    spark, database, monkeypatch, without_broadcasts, changed
):
    unchanged_rows = [
        ("2", "twice"),
        ("2", "twice"),
        ("", ""),
        (None, "no id"),
        (None, None),
    ]
    database.replace(
        "job_postings", make_descriptions_df(spark, ("1", "old"), *unchanged_rows)
    )
    database.revise(
        "job_postings",
        make_descriptions_df(spark, *changed).withColumn(SEQUENCE_COLUMN, F.lit(1)),
        key="job_id",
        batch="a",
    )

    plans = capture_physical_plans(spark, monkeypatch)
    compact_database(spark, database)
    sizing_plan, write_plan = plans
    assert sizing_plan.count("FileScan") == write_plan.count("FileScan") == 3
    assert sizing_plan.index("octet_length") > sizing_plan.index(
        "Exchange hashpartitioning(job_id"
    )
    assert_same_rows(
        database.read("job_postings"), [*unchanged_rows, *(changed or [("1", "old")])]
    )


def test_reads_and_size_estimates_use_only_latest_batch_per_key(spark, database):
    database.replace(
        "job_postings", make_descriptions_df(spark, ("1", "old"), (None, "no id"))
    )
    for sequence_no, changed_rows in enumerate(
        [[("1", "newer"), ("2", "only")], [("1", "newest")] * 2]
    ):
        changes_df = make_descriptions_df(spark, *changed_rows).withColumn(
            SEQUENCE_COLUMN, F.lit(sequence_no)
        )
        database.revise(
            "job_postings", changes_df, key="job_id", batch=f"batch_{sequence_no}"
        )

    expected = [
        ("1", "newest", 31),
        ("1", "newest", 31),
        ("2", "only", 29),
        (None, "no id", 29),
    ]
    assert_same_rows(
        database.read("job_postings", weighed=True).drop("_sampled"), expected
    )
    assert_same_rows(database.read("job_postings"), [row[:2] for row in expected])


@pytest.mark.parametrize(
    "held, count",
    [(None, 32), (48, 48)],
    ids=["files hide too much", "no power of two"],
)
def test_compaction_remeasures_when_size_stats_do_not_match_bucket_count(
    spark, database, monkeypatch, held, count
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 400_000)
    if held:
        database.replace(
            "job_skills",
            make_descriptions_df(spark, ("1", "IT")),
            buckets=Buckets("job_id", held),
        )
    else:
        monkeypatch.setattr(compaction, "TIGHTEST_PACKING", 1)
    postings_df = database.replace(
        "job_postings", make_large_text_postings(spark, F.lit("hot"))
    )

    plans = capture_physical_plans(spark, monkeypatch)
    compact_database(spark, database)
    assert sum("octet_length" in plan for plan in plans) == 2
    [(hot_bucket_id,)] = collect_rows(
        spark.range(1).select(F.pmod(F.hash(F.lit("hot")), F.lit(count)))
    )
    assert database.buckets("job_postings") == Buckets(
        "job_id", count, (hot_bucket_id,)
    )
    assert_same_rows(database.read("job_postings"), collect_rows(postings_df))


def test_fine_grained_size_stats_roll_up_to_coarser_buckets(
    spark, database, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 520_000)
    postings_df = make_large_text_postings(
        spark, F.when(F.col("id") % 2 == 0, F.col("id").cast("string"))
    )
    fine_grained_stats = buckets.measure(
        buckets.with_size_and_sample_flag(postings_df), Buckets("job_id", 64)
    )
    database.replace(
        "measured_before",
        postings_df,
        buckets=Buckets("job_id", 4),
        loads=fine_grained_stats,
    )
    database.replace("measured_now", postings_df, buckets=Buckets("job_id", 4))

    assert (
        database.buckets("measured_before")
        == database.buckets("measured_now")
        != Buckets("job_id", 4)
    )
    assert (
        database.file_count("measured_before", "all")
        == database.file_count("measured_now", "all")
        > 4
    )


@pytest.mark.parametrize("ids", ["distinct", "one", "null"])
def test_oversized_bucket_is_written_by_multiple_tasks(
    spark, database, monkeypatch, without_broadcasts, ids
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 520_000)
    job_id_col = {"distinct": F.col("id"), "one": F.lit(7), "null": F.lit(None)}[
        ids
    ].cast("string")
    postings_df = make_large_text_postings(spark, job_id_col)
    database.replace("job_postings", postings_df, buckets=Buckets("job_id", 4))

    assert get_max_text_size_per_task(database) <= 1.25 * 520_000
    assert len(database.buckets("job_postings").crowded) == (ids != "distinct")
    # Grouping a catalog table by its bucket key relies on every row being in the correct bucket.
    job_counts_df = (
        spark.table(f"{database.name}.job_postings")
        .groupBy("job_id", "description")
        .count()
    )
    assert_same_rows(
        job_counts_df,
        collect_rows(postings_df.groupBy("job_id", "description").count()),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [10_000, 0], ids=["few new ids", "beyond a broadcast"]
)
def test_bucketing_is_preserved_after_incremental_loads(
    spark, database, tmp_path, monkeypatch, without_broadcasts, broadcast_bytes
):
    job_ids = [*"1234", "4", None, *["hot"] * 3_000]
    input_dir = write_tables(
        tmp_path / "stored",
        job_postings=[{"job_id": job_id, "title": "Cook"} for job_id in job_ids],
        job_industries=[
            {"job_id": job_id, "industry_id": "A"} for job_id in (*"12345", None, "hot")
        ],
    )
    for table in ("job_postings", "job_industries"):
        database.replace(
            table, read_table(spark, input_dir, table), buckets=Buckets("job_id", 8)
        )
    # Job 1 changes in both tables, job 2 and the hot key get a new link, job 3 a new title, and job 5 matches an orphaned link.
    links_json = json.dumps(
        [{"job_id": job_id, "industry_id": "B"} for job_id in ("1", "2", "hot", None)]
    )
    files = {
        "job_postings/a.csv": (2, "job_id,title\n1,Chef\n3,Chef\n5,Clerk\n"),
        "job_industries/a.jsonl": (2, links_json),
    }
    apply_files(
        spark,
        write_dated_files(tmp_path / "new", files),
        database,
        ["job_postings", "job_industries"],
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    tables_before = spark.catalog.listTables(database.name)
    totals_df = kpis.title_industry_totals(spark, database).select(
        "title", "industry", "cnt"
    )
    assert ("Exchange hashpartitioning" not in get_join_subplans(totals_df)[0]) == bool(
        broadcast_bytes
    )
    assert_same_rows(
        totals_df,
        [
            ("Cook", "A", 3_003),
            ("Cook", "B", 3_001),
            ("Chef", "A", 2),
            ("Chef", "B", 1),
            ("Clerk", "A", 1),
        ],
    )
    assert spark.catalog.listTables(database.name) == tables_before
