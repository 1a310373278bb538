"""End-to-end tests for the pipeline from delivered files to the dashboard, upserts, and the CLI."""

import logging
import os

import pytest

from tests.support import assert_same_rows, fail_once, collect_rows, write_files
from vacantia import Database, build_session, cli
from vacantia.plans.dashboard.refresh import run_full_pipeline
from vacantia.plans.loading.loads import full_refresh
from vacantia.plans.loading.merges import (
    merge_files,
    upsert_companies,
    upsert_job_postings,
)

DELIVERY_FILES = {
    "job_postings.csv": (
        "Title,job_id,company_name,max_salary,formatted_work_type\nNurse,1,acme,10,Full-time\nNurse,2,,30,\n"
    ),
    "job_postings_refused.csv": "job_id,max_salary\n1,n/a\n",
    "benefits.csv": "a,b,c\n1,1,Gym\n",
    "employee_counts.csv": "a,b,c,d\n1013,40.0,,\n9,5,,\n",
    "job_skills.csv": "a,b\n1,IT\n2,IT\n2,IT\n",
    "companies.json": '[\n{"company_id": 1013.0, "name": "Acme"}\n]',
    "company_industries.jsonl": '[{"company_id": 1013, "industry": "Care"}]\n[]\n',
    "company_specialities.jsonl": "oops\n",
    "job_industries.jsonl": '[{"job_id": 1, "industry_id": "IND002"}, {"job_id": "2", "industry_id": "IND002"}]\n',
}

EXPECTED_ROW_COUNTS = {
    "job_postings": 2,
    "benefits": 1,
    "employee_counts": 2,
    "job_skills": 3,
    "companies": 1,
    "company_industries": 1,
    "company_specialities": 0,
    "job_industries": 2,
    "industries": 10,
    "companies_json": 1,
    "company_industries_json": 2,
    "company_specialities_json": 0,
    "job_industries_json": 1,
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "delivery", DELIVERY_FILES)


def test_full_refresh_recovers_from_failure_and_is_idempotent(
    spark, folder, monkeypatch
):
    fail_once(
        monkeypatch,
        Database,
        "replace",
        lambda _, table, *args, **kwargs: table == "companies",
    )
    with pytest.raises(InterruptedError):
        full_refresh(spark, folder, "refreshed")
    for _ in range(2):
        assert (
            dict(collect_rows(full_refresh(spark, folder, "refreshed")))
            == EXPECTED_ROW_COUNTS
        )
    assert collect_rows(
        spark.table("refreshed.industries").filter("industry_id = 'IND010'")
    ) == [("IND010", "Énergie")]


def test_dashboard_reflects_new_files_on_next_run(spark, folder, database, tmp_path):
    assert_same_rows(
        run_full_pipeline(spark, folder, database),
        [
            (1, 1, "Nurse", "IND002", None, None, 2.0),
            (2, 1, "Nurse", "IND002", None, None, 20.0),
            (3, 1, None, None, 5, None, 0.0),
            (3, 2, None, None, 40, None, 1.0),
            (4, 1, None, "IND002", None, None, 2.0),
            (5, 1, None, None, None, "Full-time", 1.0),
            (5, 2, None, None, None, None, 1.0),
        ],
    )
    write_files(
        tmp_path / "delivery", {"job_postings_more.csv": "job_id,title\n1,Nurse\n"}
    )
    assert (
        run_full_pipeline(spark, folder, database).filter("kpi = 1").first().value == 3
    )


@pytest.mark.parametrize(
    "table, upsert",
    [("job_postings", upsert_job_postings), ("companies", upsert_companies)],
)
def test_upsert_recovers_from_failure_and_is_idempotent(
    spark, messy, database, monkeypatch, table, upsert
):
    original_df = database.replace(
        table, spark.read.parquet(f"{messy}/{table}.parquet")
    )
    fail_once(
        monkeypatch, Database, "revise", lambda _, name, *args, **kwargs: name == table
    )
    with pytest.raises(InterruptedError):
        upsert(spark, messy, database)
    assert_same_rows(database.read(table), collect_rows(original_df))

    expected = collect_rows(upsert(spark, messy).drop("action"))
    for _ in range(2):
        upsert(spark, messy, database)
        assert_same_rows(database.read(table), expected)
    if table == "companies":
        assert (
            database.read("companies_rejects")
            .groupBy("file_name", "line_no")
            .count()
            .filter("count > 1")
            .isEmpty()
        )


def test_merge_keeps_row_from_latest_delivered_file(spark, database, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "job_postings/a.csv": "job_id,title\n1,late\n",
            "job_postings/b.csv": "job_id,title\n1,early\n",
        },
    )
    os.utime(tmp_path / "job_postings/b.csv", (0, 1_000))
    merged_df = merge_files(spark, folder, database, "job_postings")
    assert collect_rows(merged_df.select("job_id", "title", "action")) == [
        ("1", "late", "inserted")
    ]


def test_build_session_preserves_active_session_time_zone(spark):
    assert (
        build_session().conf.get("spark.sql.session.timeZone") == "Pacific/Kiritimati"
    )


def test_cli_loads_data_and_runs_reports_and_queries(
    spark, folder, tmp_path, capsys, caplog
):
    # The CLI sets this log level process-wide; caplog restores the previous level after the test.
    caplog.set_level(logging.INFO, logger="vacantia")

    def run_cli(*args: str) -> str:
        cli.main(
            ["--database", "from_cli", "--location", str(tmp_path / "database"), *args]
        )
        return capsys.readouterr().out

    assert "Nurse" in run_cli("load", "job_postings", folder)
    assert "csv_records" in run_cli("archive", folder)
    assert (
        "refused"
        in run_cli("report", "csv_load_report")
        .split("job_postings_refused.csv")[1]
        .splitlines()[0]
    )
    assert "acme" in run_cli("report", "kpi_top_companies", "k=1", "--reuse")
    run_cli(
        "--output",
        str(tmp_path / "answer"),
        "sql",
        "SELECT sum(max_salary) AS Total FROM job_postings;",
    )
    assert [
        row.asDict() for row in spark.read.parquet(str(tmp_path / "answer")).collect()
    ] == [{"total": 40.0}]
    assert "kpi_top_titles " in run_cli("list")
    assert "job_postings_refused.csv" in run_cli(
        "files"
    ) and "job_postings_load_history" in run_cli("compact")
