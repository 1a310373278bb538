"""Test reports on a small dataset with hand-computed results. The malformed source files are synthetic."""

import inspect
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    records,
    collect_rows,
    write_part_file,
    write_tables,
)
from vacantia import cli
from vacantia.operators.joins import many_to_many_join
from vacantia.plans.dashboard import kpis
from vacantia.plans.explore import samples, views
from vacantia.plans.explore.adhoc import run_sql
from vacantia.plans.loading.previews import ragged_postings
from vacantia.schemas import SCHEMAS
from vacantia.session import discard, materialize
from vacantia.sources.tables import read_table

CSV_FILES = {
    "good": ["job_id,views", "1", "2,5"],
    "refused": ["job_id,views", "3", "4,many"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    delivered_at = datetime(2025, 1, 1, 12, tzinfo=UTC)
    csv_rows = [
        (name, record_no, "job_postings", delivered_at, line)
        for name, lines in CSV_FILES.items()
        for record_no, line in enumerate(lines)
    ]
    return write_tables(
        tmp_path_factory.mktemp("few"),
        job_postings=records(
            "job_id company_name title location applies max_salary",
            ("1", "Acme", "Cook", "Lyon", "7", 10.0),
            ("2", " ACME", "Cook", "Oslo", "200+", 30.0),
            (None, "acme", "Nurse", "Oslo", None, None),
            ("3", "Bolt", "Nurse", None, None, 50.0),
            ("4", "Cove", "Nurse", "Bern", None, None),
        ),
        job_industries=records(
            "job_id industry_id", ("1", "A"), ("2", "A"), ("3", "B")
        ),
        industries=records("industry_id industry_name", ("A", "Food")),
        companies=records(
            "company_id name company_size",
            ("a", "Acme", None),
            ("b", "Bolt", 7),
            ("z", "Zinc", 2),
        ),
        csv_records=records("file_name record_no feed delivered_at record", *csv_rows),
    )


def test_sorted_views_return_rows_in_order(spark, folder):
    assert collect_rows(views.postings_by_location(spark, folder)) == [
        ("Oslo", 2),
        ("Bern", 1),
        ("Lyon", 1),
        (None, 1),
    ]
    assert collect_rows(views.companies_by_size(spark, folder)) == [
        (2, 1),
        (7, 1),
        (None, 1),
    ]


def test_null_id_postings_match_by_company_name_but_do_not_count_as_jobs(spark, folder):
    companies_df = views.companies_with_postings(spark, folder)
    assert_same_rows(
        companies_df, [("a", "Acme", 3), ("b", "Bolt", 1), ("z", "Zinc", 0)]
    )
    assert collect_rows(kpis.kpi_by_company_size(spark, folder)) == [
        (2, 0),
        (7, 1),
        (None, 2),
    ]


def test_strict_cast_raises_on_invalid_value(spark, folder):
    with pytest.raises(Exception, match=r"applies is not a valid bigint: 200\+"):
        views.strict_numbers(spark, folder, "applies", whole=True).collect()


def test_ragged_postings_excludes_rejected_files(spark, folder):
    assert collect_rows(ragged_postings(spark, folder)) == [
        ("good", 1, 2, 1, "1", None)
    ]


def test_labelled_rankings_include_industry_names(spark, folder):
    titles_df, salaries_df = (
        kpi(spark, folder, labelled=True)
        for kpi in (kpis.kpi_top_titles, kpis.kpi_top_salaries)
    )
    assert collect_rows(titles_df) == [
        ("Cook", "A", 2, "Food"),
        ("Nurse", "B", 1, None),
    ]
    assert collect_rows(salaries_df) == [
        ("Nurse", "B", 50.0, None),
        ("Cook", "A", 20.0, "Food"),
    ]
    for ranking in (
        kpis.kpi_top_titles_per_industry,
        kpis.kpi_top_salaries_per_industry,
    ):
        assert [
            row.industry_name for row in ranking(spark, folder, labelled=True).collect()
        ] == ["Food", None]


def test_companies_page_supports_sorting_and_filtering(spark, folder):
    assert collect_rows(samples.companies_page(spark, folder, 0, 2)) == [
        (1, "acme", 3),
        (2, "bolt", 1),
    ]
    filtered_df = samples.companies_page(
        spark, folder, 0, 5, order=["cnt", "-company"], where="company <> 'bolt'"
    )
    assert collect_rows(filtered_df) == [(1, "cove", 1), (2, "acme", 3)]


def test_adhoc_sql_supports_comments_qualified_names_and_metadata_commands(
    spark, folder
):
    def run_query(statement: str) -> list[tuple]:
        return collect_rows(run_sql(spark, folder, statement))

    assert run_query("/* it's all */ SELECT count(*) FROM job_postings; -- note") == [
        (5,)
    ]
    qualified_query = (
        "SELECT max(RAW.companies.name), 'raw.companies --;' FROM raw.companies"
    )
    assert run_query(qualified_query) == [("Zinc", "raw.companies --;")]
    with pytest.raises(Exception, match="REQUIRES_SINGLE_PART_NAMESPACE"):
        run_query("TABLE elsewhere.raw.companies")
    assert run_query("DESCRIBE raw.industries;") == [
        ("industry_id", "string", None),
        ("industry_name", "string", None),
    ]
    assert (
        "Scan parquet"
        in run_query("explain formatted SELECT title FROM job_postings")[0][0]
    )
    assert ("companies",) in run_query("SHOW TABLES")
    for write_statement in (
        "DROP TABLE companies",
        "EXPLAIN DROP TABLE companies",
        "INSERT INTO companies TABLE companies",
    ):
        with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
            run_query(write_statement)


def test_same_named_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    for day in range(40):
        rows = [{"job_id": str(i), "title": str(day)} for i in range(20)]
        write_part_file(
            tmp_path / f"job_postings.parquet/day={day}/part-0.parquet",
            "job_postings",
            rows,
        )
    counts_per_position = (
        samples.sample_postings(spark, str(tmp_path))
        .groupBy("job_id")
        .count()
        .collect()
    )
    assert len(counts_per_position) == 20 and all(
        1 < row["count"] < 26 for row in counts_per_position
    )


def test_reports_do_not_modify_loaded_tables(spark, folder, database):
    loaded_tables = [*SCHEMAS, "json_rejects"]
    for table in loaded_tables:
        df = read_table(spark, folder, table if table in SCHEMAS else "json_documents")
        database.replace(table, df, batch="live")
    for name, job in cli.REPORT_JOBS.items():
        if "database" in inspect.signature(job).parameters:
            argv = [
                "--database",
                database.name,
                "--location",
                database.location,
                "report",
                name,
            ]
            cli.run_command(spark, cli.build_parser().parse_args(argv))
    assert {table: database.batches(table) for table in loaded_tables} == dict.fromkeys(
        loaded_tables, ["live"]
    )


def test_high_fanout_join_of_small_inputs_is_spread_across_partitions(spark):
    left_df, right_df = (
        spark.range(400).select(F.lit("hot").alias("job"), F.col("id").alias(name))
        for name in "ab"
    )
    partition_counts = (
        many_to_many_join(left_df, right_df, "job", "a", "b")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 160_000
        and max(row[1] for row in partition_counts) < 80_000
    )


def test_discard_deletes_only_materialized_dataframes(spark, folder):
    source_df = read_table(spark, folder, "companies")
    materialized_df = materialize(spark.range(3))
    discard(source_df, materialized_df)
    assert source_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        materialized_df.collect()
