"""Tests for the dashboard KPIs, using a dataset small enough to verify by hand, and for the job that stores them."""

import logging

import pytest

from tests.support import (
    assert_same_rows,
    records,
    collect_rows,
    write_part_file,
    write_tables,
)
from vacantia.plans.dashboard import kpis
from vacantia.plans.dashboard.refresh import KPI_MEASURES, dashboard_refresh
from vacantia.sources.results import ResultStore

INPUT_TABLES = {
    "job_postings": records(
        "job_id company_name title max_salary pay_period formatted_work_type",
        ("1", "Acme", "Engineer", 100_000.0, "YEARLY", "Full-time"),
        ("2", " ACME ", "Engineer", 50.0, "HOURLY", "Full-time"),
        ("3", "Bolt", "Engineer", None, None, "Part-time"),
        ("4", "Bolt", "Nurse", 80_000.0, "YEARLY", "Full-time"),
        ("5", None, None, 90_000.0, "YEARLY", None),
        ("6", "Ghost", "Clerk", 30_000.0, "YEARLY", "Internship"),
    ),
    "job_industries": records(
        "job_id industry_id",
        *[("1", "IND001"), ("2", "IND001"), ("3", "IND001"), ("1", "IND003")],
        *[("4", "IND002"), ("4", "IND002"), ("5", "99"), ("7", "IND001")],
    ),
    "companies": records(
        "company_id name company_size",
        ("c1", "Acme", 3),
        ("c2", "Bolt", 1),
        ("c3", "Idle", None),
        ("c4", "bolt", 2),
    ),
    "employee_counts": records(
        "company_id employee_count time_recorded",
        *[("c1", 100, 1), ("c1", 100, 2), ("c1", 120, 3), ("c2", 10, 1)],
        *[("c4", 10, 1), ("c3", 5, 1), ("c3", None, 2), ("c9", 7, 1)],
    ),
    "industries": records(
        "industry_id industry_name",
        ("IND001", "Software"),
        ("IND002", "Care"),
        ("IND003", "Banking"),
    ),
}

EXPECTED_ORDERED_RESULTS = {
    kpis.kpi_top_titles: [
        ("Engineer", "IND001", 3),
        ("Nurse", "IND002", 2),
        ("Engineer", "IND003", 1),
        (None, "99", 1),
    ],
    kpis.kpi_top_salaries: [
        ("Engineer", "IND003", 100_000.0),
        (None, "99", 90_000.0),
        ("Nurse", "IND002", 80_000.0),
        ("Engineer", "IND001", 50_025.0),
    ],
    kpis.kpi_by_employee_count: [
        (5, 0),
        (7, 0),
        (10, 4),
        (100, 4),
        (120, 2),
        (None, 0),
    ],
    kpis.kpi_by_industry: [("IND001", 3), ("IND002", 2), ("99", 1), ("IND003", 1)],
    kpis.kpi_by_work_type: [
        ("Full-time", 3),
        ("Internship", 1),
        ("Part-time", 1),
        (None, 1),
    ],
    kpis.kpi_by_industry_name: [("Software", 3), ("Care", 2), ("Banking", 1)],
    kpis.kpi_top_companies: [("acme", 2), ("bolt", 2), ("ghost", 1)],
    kpis.kpi_by_company_size: [(1, 2), (2, 2), (3, 2), (None, 0)],
}


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path, **INPUT_TABLES)


@pytest.mark.parametrize("kpi", EXPECTED_ORDERED_RESULTS, ids=lambda kpi: kpi.__name__)
def test_kpi_rows_are_sorted_in_chart_order(spark, folder, kpi):
    assert collect_rows(kpi(spark, folder)) == EXPECTED_ORDERED_RESULTS[kpi]


def test_rankings_are_partitioned_by_industry(spark, folder):
    assert_same_rows(
        kpis.kpi_top_titles_per_industry(spark, folder),
        [
            ("99", None, 1, 1),
            ("IND001", "Engineer", 3, 1),
            ("IND002", "Nurse", 2, 1),
            ("IND003", "Engineer", 1, 1),
        ],
    )


def test_last_salary_bin_includes_upper_bound(spark, folder):
    bins_df = kpis.kpi_salary_distribution(spark, folder, low=0, high=100_000, bins=4)
    assert collect_rows(bins_df) == [(1, 0.0, 1), (2, 25_000.0, 1), (4, 75_000.0, 3)]


def test_kpis_are_cached_for_ten_minutes(spark, folder, tmp_path, database, caplog):
    def get_total_at(now_seconds: int) -> float:
        kpis_df = dashboard_refresh(
            spark, folder, ResultStore(database, clock=lambda: now_seconds)
        )
        return sum(row.value for row in kpis_df.filter("kpi = 5").collect())

    with caplog.at_level(logging.INFO, "vacantia"):
        assert get_total_at(0) == 6
    assert "covers 6 postings" in caplog.text
    assert database.tables() == sorted(KPI_MEASURES)

    write_part_file(
        tmp_path / "job_postings.parquet",
        "job_postings",
        INPUT_TABLES["job_postings"] * 2,
    )
    assert (get_total_at(599), get_total_at(600)) == (6, 12)


def test_empty_kpis_log_warnings_without_affecting_others(spark, tmp_path, caplog):
    kpis_df = dashboard_refresh(
        spark, write_tables(tmp_path, job_postings=INPUT_TABLES["job_postings"])
    )
    assert {row.kpi for row in kpis_df.collect()} == {5}
    assert sorted(caplog.messages) == sorted(
        f"{name} has no rows" for name in KPI_MEASURES if name != "kpi_by_work_type"
    )


def test_cache_hit_does_not_read_source(spark, database):
    now = [0]
    store = ResultStore(database, clock=lambda: now[0])
    assert not store.serve(
        "answer", lambda: spark.sql("SELECT 'A' AS Letter")
    ).from_store
    now[0] = 599
    cached = store.serve("answer", lambda: pytest.fail("the source was read"))
    assert (cached.from_store, cached.rows.columns, collect_rows(cached.rows)) == (
        True,
        ["letter"],
        [("A",)],
    )
    now[0] = 601
    assert collect_rows(
        store.serve("answer", lambda: spark.sql("SELECT 'B' AS letter")).rows
    ) == [("B",)]


def test_different_queries_do_not_share_cache_entries(spark, database):
    store = ResultStore(database)
    queries = ["SELECT 1 AS n", "SELECT 2 AS n"]
    results = [
        store.serve_query(query, lambda query=query: spark.sql(query))
        for query in queries * 2
    ]
    assert [
        (result.from_store, collect_rows(result.rows)[0][0]) for result in results
    ] == [(False, 1), (False, 2), (True, 1), (True, 2)]
    assert not store.serve("named", lambda: spark.range(1), definition="one").from_store
    assert not store.serve("named", lambda: spark.range(2), definition="two").from_store
