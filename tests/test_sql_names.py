"""Test qualified and unqualified table name resolution in ad hoc SQL, for directory and database sources."""

import pytest

from tests.support import assert_same_rows, records, collect_rows, write_tables
from vacantia import Database
from vacantia.plans.explore.adhoc import run_sql, stated_benefits
from vacantia.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("benefits"),
        job_postings=records("job_id", ("1",), ("1",), ("2",)),
        benefits=records(
            "job_id inferred type",
            ("1", False, "Gym"),
            ("1", True, "Gym"),
            ("2", None, "Gym"),
            ("2", False, None),
        ),
    )


@pytest.fixture(scope="module", params=["folder", "database"])
def source(request, spark, folder):
    if request.param == "folder":
        return folder
    database = Database.scratch(spark)
    for table in ("job_postings", "benefits"):
        database.replace(table, read_table(spark, folder, table))
    return database


@pytest.mark.parametrize(
    ("statement", "answer"),
    [
        (
            "WITH benefits AS (SELECT * FROM raw.benefits WHERE NOT inferred) SELECT count(*) FROM raw.benefits",
            4,
        ),
        (
            "WITH benefits AS (SELECT * FROM raw.benefits WHERE NOT inferred) SELECT count(*) FROM benefits",
            2,
        ),
        (
            "SELECT count(RAW.Benefits.type) FROM `raw` . /* the table */ `benefits`; -- raw.benefits",
            3,
        ),
        (
            "SELECT sum(raw.benefits) FROM (SELECT 1 AS benefits) raw JOIN (SELECT 5 AS benefits FROM benefits)",
            4,
        ),
    ],
)
def test_identifiers_follow_standard_name_resolution(spark, source, statement, answer):
    assert collect_rows(run_sql(spark, source, statement)) == [(answer,)]


def test_stated_benefits_returns_expected_counts(spark, source):
    assert_same_rows(
        stated_benefits(spark, source),
        [("Gym", 5, 4, "raw.benefits"), (None, 1, 0, "raw.benefits")],
    )


def test_run_sql_preserves_caller_catalog_and_uses_session_config(spark, folder):
    spark.sql("CREATE DATABASE raw")
    spark.range(9).write.saveAsTable("raw.benefits")
    result_df = run_sql(
        spark,
        folder,
        "SELECT count(*), hour(timestamp_seconds(1735689600)) FROM raw.benefits",
    )
    assert collect_rows(result_df) == [(4, 14)]
    assert spark.table("raw.benefits").count() == 9 and not spark.catalog.tableExists(
        "global_temp.benefits"
    )


@pytest.mark.parametrize(
    "statement",
    [
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{}' USING parquet TABLE one",
        "FROM benefits -- ;\nINSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT *",
        "EXPLAIN EXECUTE IMMEDIATE \"INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1\"",
        "SELECT 1; INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT 1",
        "INSERT INTO IDENTIFIER('raw.benefits') SELECT '{}', true, ''",
    ],
)
def test_run_sql_rejects_embedded_write_statements(spark, folder, tmp_path, statement):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        run_sql(spark, folder, statement.format(tmp_path / "written"))
    assert not (tmp_path / "written").exists()
