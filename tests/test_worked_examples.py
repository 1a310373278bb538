"""Test employer, quality and market reports on small synthetic datasets with hand-computed expected results."""

import math
from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, records, collect_rows, write_tables
from vacantia.plans.dashboard.kpis import labelled_title_rankings
from vacantia.plans.employers.directory import TableRequest, company_table
from vacantia.plans.employers.resolution import resolve_employers
from vacantia.plans.market.trends import time_to_close
from vacantia.plans.quality.cleaning import clean_database, validate
from vacantia.plans.quality.drift import delivery_drift


def test_resolve_employers_uses_first_matching_rule(spark, tmp_path):
    companies = records(
        "company_id name url",
        ("10", "Acme", " HTTPS://WWW.Acme.example/about://x "),
        ("10", "Acme", "jobs.acme.example"),
        ("09", " ACME", None),
        ("20", "Bolt", "http://www.www.bolt.example"),
        ("30", "", "http:///"),
        (None, "Boll", "nobody.example"),
        *(
            (f"s{number}", f"Shop {number}", "https://pages.example/shop")
            for number in range(100, 400)
        ),
    )
    # Each case: posting name and domain, then the expected company ID, match rule and candidate count.
    cases = [
        ("acme ", "eu.JOBS.acme.example", "10", "name_and_host", 1),
        ("Acme", "pages.example", "09", "name", 2),
        ("Acme", "notacme.example", "09", "name", 2),
        ("Shop 250", "pages.example", "s250", "name_and_host", 1),
        ("Acne", "a.pages.example", "s100", "host", 300),
        (None, "www.bolt.example", "20", "host", 1),
        ("Acne", "bolt.example", "09", "typo", 2),
        ("Boll", "nobody.example", None, "none", 0),
        (" ", "dot.", None, "none", 0),
        (None, None, None, "none", 0),
    ] * 2
    postings = [
        {"company_name": name, "posting_domain": domain} for name, domain, *_ in cases
    ]
    resolved_df = resolve_employers(
        spark, write_tables(tmp_path, job_postings=postings, companies=companies * 2)
    )
    assert_same_rows(
        resolved_df, [(None, name, *expected) for name, _, *expected in cases]
    )


def test_industry_ids_with_same_label_are_merged_before_ranking(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        job_postings=records(
            "job_id title max_salary",
            ("1", "Cook", 10.0),
            ("2", "Cook", 40.0),
            ("3", None, None),
        ),
        job_industries=records(
            "job_id industry_id",
            ("1", "a"),
            ("1", "b"),
            ("2", "b"),
            ("2", "c"),
            *[("3", "a")] * 2,
            *[("3", "x")] * 9,
        ),
        industries=records(
            "industry_id industry_name", ("a", "Food"), ("b", "Food"), ("c", "Care")
        ),
    )
    assert_same_rows(
        labelled_title_rankings(spark, folder, k=2),
        [
            ("titles", "Food", 1, "Cook", 3.0, 1),
            ("titles", "Food", 2, None, 2.0, 2),
            ("titles", "Care", 1, "Cook", 1.0, None),
            ("salaries", "Care", 1, "Cook", 40.0, 1),
            ("salaries", "Food", 1, "Cook", 20.0, 2),
        ],
    )


def test_company_table_sorts_nulls_last_in_both_directions(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        companies=records(
            "company_id name",
            ("a", None),
            ("b", "La Société"),
            ("c", "100% SOCIÉTÉ"),
            ("d", "Dune"),
        ),
        employee_counts=records(
            "company_id employee_count time_recorded",
            ("b", 5, 1),
            ("c", 9, 1),
            ("d", 5, 1),
        ),
    )
    requests = [
        TableRequest("employee_count"),
        TableRequest("employee_count", descending=True, page=1, size=2),
        {
            "sort": "name",
            "containing": {"name": "sociÉté"},
            "between": {"employee_count": (None, 5)},
        },
        TableRequest(containing={"name": "%"}),
        TableRequest(page=1),
    ]
    assert_same_rows(
        company_table(spark, folder, requests).select(
            "request", "position", "company_id", "matching"
        ),
        [
            *(
                (1, position, company, 4)
                for position, company in enumerate("bdca", start=1)
            ),
            *((2, 3, "d", 4), (2, 4, "a", 4), (3, 1, "b", 1), (4, 1, "c", 1)),
        ],
    )


def test_time_to_close_treats_expired_jobs_as_censored(spark, tmp_path):
    def to_epoch_millis(day: float | None) -> str | None:
        return None if day is None else str(1_700_000_000_000 + int(day * 86_400_000))

    timelines = [
        ("1", 0, 1.9, 30),
        ("1", 1, 5, 30),
        ("2", 0, None, 1),
        ("2", 0, None, 2),
        ("3", 0, 3, None),
    ]
    timelines += [
        ("4", 0, None, 3),
        ("closed before listing", 1, 0.5, 9),
        ("endless", 0, None, None),
    ]
    postings = records(
        "job_id listed_time closed_time expiry",
        *((job, *map(to_epoch_millis, days)) for job, *days in timelines),
    )
    job_industries = [{"job_id": job, "industry_id": "A"} for job, *_ in timelines]
    assert_same_rows(
        time_to_close(
            spark,
            write_tables(
                tmp_path, job_postings=postings, job_industries=job_industries
            ),
        ),
        [("A", 1, 4, 1, 0, 0.75), ("A", 2, 3, 0, 1, 0.75), ("A", 3, 2, 1, 1, 0.375)],
    )


def test_drift_detects_missing_column_and_distribution_shift(spark, tmp_path):
    files = {
        "shifted": ["max_salary,currency", "35,USD", "35,CHF"],
        "lost": ["currency,views", "USD,1"],
        "refused": ["views", "many"],
    }
    delivered_at = datetime(2025, 1, 1, 12, tzinfo=UTC)
    csv_rows = [
        (name, i, "job_postings", delivered_at, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    folder = write_tables(
        tmp_path,
        job_postings=records(
            "max_salary currency",
            (10.0, "USD"),
            (20.0, "USD"),
            (30.0, "EUR"),
            (math.nan, None),
        ),
        csv_records=records("file_name record_no feed delivered_at record", *csv_rows),
    )
    drift_rows = collect_rows(delivery_drift(spark, folder))
    assert len(drift_rows) == 50
    assert_same_rows(
        [row for row in drift_rows if row[1] in ("max_salary", "currency", "views")],
        [
            ("shifted", "max_salary", 2, 0.0, 0.0, 0.75),
            ("shifted", "currency", 2, 0.0, 0.25, 0.5),
            ("shifted", "views", 2, 1.0, 1.0, None),
            ("lost", "max_salary", 1, 1.0, 0.0, None),
            ("lost", "currency", 1, 0.0, 0.25, 1 / 3),
            ("lost", "views", 1, 0.0, 1.0, None),
        ],
    )


def test_cleaning_deduplicates_by_key_and_quarantines_full_rejected_rows(
    spark, database, tmp_path
):
    folder = write_tables(
        tmp_path,
        job_postings=records(
            "job_id views location",
            ("1", 2, "A"),
            ("1", 9, "B"),
            ("1", 9, "B"),
            ("1", 9, None),
            (None, 1, "C"),
        ),
        benefits=records(
            "job_id inferred type",
            ("1", True, "Gym"),
            ("1", False, "Gym"),
            *[("2", True, "Gym")] * 2,
        ),
        job_skills=records("job_id skill_abr", ("2", None)),
    )
    with pytest.raises(ValueError, match="job_postings.*benefits"):
        validate(spark, folder)
    assert_same_rows(
        clean_database(spark, folder, database)
        .filter("value > 0")
        .select("position", "table_name", "outcome", "value"),
        [
            *(
                (2, "benefits", "kept", 1.0),
                (3, "benefits", "orphan", 2.0),
                (4, "benefits", "repeated", 1.0),
            ),
            *(
                (25, "job_postings", "incomplete", 1.0),
                (26, "job_postings", "kept", 1.0),
            ),
            *(
                (28, "job_postings", "repeated", 3.0),
                (29, "job_skills", "incomplete", 1.0),
                (1, None, None, 1.0),
            ),
        ],
    )
    assert collect_rows(database.read("benefits")) == [("1", False, "Gym")]
    assert_same_rows(
        database.read("job_postings_quarantine").select("views", "location", "outcome"),
        [
            (2, "A", "repeated"),
            (9, "B", "repeated"),
            (9, None, "repeated"),
            (1, "C", "incomplete"),
        ],
    )
    with pytest.raises(ValueError, match="database of their own"):
        clean_database(spark, database, database)
