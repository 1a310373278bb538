"""Tests for data quality reports and employer profiles on small synthetic tables with hand-computed results."""

import math
from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, records, collect_rows, write_tables
from vacantia.plans.employers import profiles
from vacantia.plans.quality import deliveries, tables
from vacantia.schemas import get_column_names

DELIVERED_AT = datetime(2025, 1, 2, tzinfo=UTC)


@pytest.fixture(scope="module")
def loaded(tmp_path_factory) -> str:
    """Write tables where job 1 has three rows (two distinct), companies a and b share a name, and ids 9 and z are orphans."""
    return write_tables(
        tmp_path_factory.mktemp("loaded"),
        job_postings=records(
            "job_id company_name title max_salary views",
            ("1", " ACME ", "Cook", math.nan, 5),
            ("1", " ACME ", "Cook", math.nan, 5),
            ("1", "acme", "cook", 0.0, 9),
            ("2", "Bolt", "  ", -0.0, None),
            (None, None, "Café", None, 1),
        ),
        job_industries=records(
            "job_id industry_id",
            ("1", "I1"),
            ("1", "I1"),
            ("1", "I7"),
            ("9", "I1"),
            (None, None),
        ),
        job_skills=records(
            "job_id skill_abr", ("1", "b"), ("1", "Z"), ("1", "b"), ("2", None)
        ),
        benefits=records(
            "job_id inferred type", ("2", True, "Gym"), ("2", False, "Gym")
        ),
        industries=records(
            "industry_id industry_name", ("I1", "Food"), ("I2", "Steel")
        ),
        companies=records(
            "company_id name",
            ("a", "Acme"),
            ("b", "acme "),
            ("b", "Bolt"),
            ("c", None),
            (None, "Bolt"),
        ),
        employee_counts=records(
            "company_id employee_count time_recorded",
            ("a", 50, 1),
            ("a", 7, 2),
            ("a", 8, 2),
            ("a", None, 3),
        ),
        company_industries=records(
            "company_id industry",
            ("a", "Food"),
            ("b", "Food"),
            ("z", "Food"),
            ("z", "Toys"),
        ),
        company_specialities=records(
            "company_id speciality",
            *[
                ("a", "Soup"),
                ("a", " soup"),
                ("b", "SOUP"),
                ("b", "pie"),
                ("b", " "),
                ("z", "jam"),
            ],
        ),
    )


def make_csv_file_rows(file_name: str, feed: str, *lines: str) -> list[dict]:
    rows = (
        (file_name, record_no, feed, DELIVERED_AT, line)
        for record_no, line in enumerate(lines, 1)
    )
    return records("file_name record_no feed delivered_at record", *rows)


def test_orphan_report_separates_orphans_from_null_keys_and_deduplicates_parents(
    spark, loaded
):
    expected = [
        ("job_industries", 5, 1, 1, 1),
        ("job_skills", 4, 0, 0, 0),
        ("benefits", 2, 0, 0, 1),
        ("employee_counts", 4, 0, 0, 2),
        ("company_industries", 4, 0, 2, 1),
        ("company_specialities", 6, 0, 1, 1),
    ]
    assert_same_rows(tables.orphan_report(spark, loaded), expected)


def test_duplicate_report_separates_exact_duplicates_from_key_conflicts(spark, loaded):
    expected = [
        ("job_postings", 5, 4, 3, 1),
        ("job_industries", 5, 4, 4, 0),
        ("job_skills", 4, 3, 3, 0),
        ("benefits", 2, 2, 1, 1),
        ("companies", 5, 5, 4, 1),
        ("employee_counts", 4, 4, 3, 1),
        ("company_industries", 4, 4, 4, 0),
        ("company_specialities", 6, 6, 6, 0),
    ]
    assert_same_rows(tables.duplicate_report(spark, loaded), expected)


def test_column_profile_counts_nan_and_signed_zero_as_one_distinct_value_each(
    spark, loaded
):
    populated_column_stats = {
        "job_id": (1, 0, 2, 1),
        "company_name": (1, 0, 3, 6),
        "title": (0, 1, 4, 4),
        "max_salary": (1, 0, 2, None),
        "views": (1, 0, 3, None),
    }
    expected = [
        (name, *populated_column_stats.get(name, (5, 0, 0, None)))
        for name in get_column_names("job_postings")
    ]
    assert_same_rows(tables.posting_column_profile(spark, loaded), expected)


def test_label_gaps_report_unlabelled_and_unused_ids(spark, loaded):
    gaps_df = tables.industry_label_gaps(spark, loaded).select(
        "industry_id", "industry_name", "links", "jobs", "status"
    )
    expected = [
        ("I1", "Food", 3, 2, "labelled"),
        ("I2", "Steel", 0, 0, "unused"),
        ("I7", None, 1, 1, "unlabelled"),
        (None, None, 1, 0, "unlabelled"),
    ]
    assert_same_rows(gaps_df, expected)


def test_dedupe_keeps_most_viewed_row_per_job(spark, loaded):
    expected = [
        ("1", "acme", "cook", 0.0, 9, None, 3),
        ("2", "Bolt", "  ", 0.0, None, None, 1),
    ]
    assert_same_rows(tables.dedupe_job_postings(spark, loaded), expected)


def test_company_profile_includes_postings_for_all_name_variants(spark, loaded):
    expected = [
        ("a", "Acme", 8, 1, 2, 1),
        ("b", "Bolt", None, 1, 3, 2),
        ("c", None, None, 0, 0, 0),
    ]
    assert_same_rows(profiles.company_profiles(spark, loaded), expected)


def test_posting_profile_lists_distinct_values_in_code_point_order(spark, loaded):
    expected = [
        ("1", title, "a", "Food|I7", "Z|b", "") for title in ("Cook", "Cook", "cook")
    ]
    expected += [("2", "  ", "b", "", "", "Gym"), (None, "Café", None, "", "", "")]
    assert_same_rows(profiles.posting_profiles(spark, loaded), expected)


def test_posting_counts_once_per_industry_when_companies_share_a_name(spark, loaded):
    assert_same_rows(
        profiles.postings_by_company_industry(spark, loaded),
        [("Food", 2, 2), ("Toys", 0, 0)],
    )


def test_top_specialities_count_distinct_companies_ignoring_case(spark, loaded):
    expected = [
        ("Food", "soup", 2, 1),
        ("Food", "jam", 1, 2),
        ("Food", "pie", 1, 3),
        ("Toys", "jam", 1, 1),
    ]
    assert_same_rows(profiles.top_specialities_per_industry(spark, loaded), expected)


def test_salary_of_exactly_ten_times_median_is_not_an_outlier(spark, tmp_path):
    salaries = [
        0.0,
        9.0,
        10.0,
        90.0,
        110.0,
        120.0,
        1_000.0,
        1_001.0,
        math.inf,
        math.nan,
        None,
    ]
    folder = write_tables(
        tmp_path, job_postings=[{"max_salary": salary} for salary in salaries]
    )
    outliers_df = tables.salary_outliers(spark, folder).select(
        "max_salary", "median_salary", "flag"
    )
    assert_same_rows(
        outliers_df,
        [(0.0, 100.0, "not_positive"), (9.0, 100.0, "low"), (1_001.0, 100.0, "high")],
    )


def test_load_report_shows_first_bad_record_per_file(spark, tmp_path):
    csv_rows = [
        *make_csv_file_rows(
            "ragged", "job_postings", "job_id,views", "1", "2,4.0,extra"
        ),
        *make_csv_file_rows(
            "clash", "job_postings", "job_id, JOB_ID ,views", "1,1,n/a", "2,2,n/a"
        ),
        *make_csv_file_rows(
            "flags", "benefits", "a,b,c", "1,Y,Gym", "1,maybe,Gym", "1,t"
        ),
        *make_csv_file_rows("bare", "job_skills", "a,b"),
    ]
    expected = [
        ("job_postings", "ragged", 2, 0, None, "loaded"),
        ("job_postings", "clash", 2, 1, 1, "refused"),
        ("benefits", "flags", 3, 2, 3, "refused"),
        ("job_skills", "bare", 0, 0, None, "loaded"),
    ]
    assert_same_rows(
        deliveries.csv_load_report(spark, write_tables(tmp_path, csv_records=csv_rows)),
        expected,
    )


def test_header_matching_ignores_only_case_and_surrounding_spaces(spark, tmp_path):
    column_names = get_column_names("job_postings")
    changed_header = (
        ",".join(column_names).replace("pay_period", '"Pay Period"') + ", TITLE ,"
    )
    uppercase_header = ",".join(reversed(column_names)).upper()
    csv_rows = make_csv_file_rows(
        "changed", "job_postings", changed_header
    ) + make_csv_file_rows("fine", "job_postings", uppercase_header)
    assert sorted(
        collect_rows(
            deliveries.csv_header_audit(
                spark, write_tables(tmp_path, csv_records=csv_rows)
            )
        )
    ) == [
        ("changed", "", "unknown", 1),
        ("changed", "pay period", "unknown", 1),
        ("changed", "pay_period", "missing", 0),
        ("changed", "title", "repeated", 2),
    ]


def test_json_key_profile_covers_only_top_level_keys_of_valid_records(spark, tmp_path):
    documents = [
        '[{"job_id": 1, "Job_id": {"x": 1}}, 5]',
        '{"job_id": "1"}',
        '[{"job_id": 2.5}]',
    ]
    # These two documents are intentionally malformed.
    documents += ['{"a": 1, "a": 2}', '[{"b": 1}']
    rows = (
        ("links.jsonl", line_no, "job_industries", DELIVERED_AT, document)
        for line_no, document in enumerate(documents, 1)
    )
    folder = write_tables(
        tmp_path,
        json_documents=records("file_name line_no feed delivered_at document", *rows),
    )
    expected = [
        ("job_id", "number", 2, True),
        ("job_id", "string", 1, True),
        ("Job_id", "object", 1, False),
    ]
    assert_same_rows(deliveries.json_key_profile(spark, folder).drop("feed"), expected)
