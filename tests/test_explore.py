"""Tests for ad hoc SQL and for the error bounds of samples and approximate aggregates."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, collect_rows, run_duckdb, write_tables
from vacantia.plans.dashboard.sql import POSTINGS_BY_INDUSTRY
from vacantia.plans.explore import estimates, samples
from vacantia.plans.explore.adhoc import run_sql


@pytest.fixture(scope="module")
def postings() -> list[dict]:
    """Return postings with enough distinct titles to overflow the sketches. A third are duplicates of one row."""
    rng = random.Random(8)
    rows = [
        {
            "job_id": str(i),
            "title": rng.choice(
                [
                    None,
                    "",
                    f"common {int(rng.paretovariate(0.6))}",
                    f"rare {i}",
                    f"rare {i}",
                ]
            ),
            "company_name": rng.choice(
                [None, " ", f"Firm {i % 9000}", f" FIRM {i % 9000}"]
            ),
            "max_salary": rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    -1.0,
                    rng.lognormvariate(10, 1),
                    rng.lognormvariate(10, 1),
                ]
            ),
            "pay_period": rng.choice(["YEARLY", None]),
        }
        for i in range(60_000)
    ]
    return (
        rows
        + [{"job_id": "0", "title": "copy", "max_salary": 5.0, "currency": "USD"}]
        * 30_000
    )


@pytest.fixture(scope="module")
def links() -> list[dict]:
    return [
        {
            "job_id": str(i),
            "industry_id": [None, "big", "big", "big", f"small {i % 7}"][i % 5],
        }
        for i in range(50_000)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, postings, links) -> str:
    return write_tables(
        tmp_path_factory.mktemp("many"), job_postings=postings, job_industries=links
    )


def test_sampling_is_deterministic_and_samples_duplicates_independently(
    spark, folder, postings
):
    def count_sampled_titles(seed: int) -> Counter:
        return Counter(
            row.title
            for row in samples.sample_postings(spark, folder, seed=seed)
            .select("title")
            .collect()
        )

    sampled_counts = count_sampled_titles(1)
    assert not sampled_counts - Counter(row["title"] for row in postings)
    for sample_size, population_size in (
        (sampled_counts.total(), len(postings)),
        (sampled_counts["copy"], 30_000),
    ):
        assert abs(sample_size - 0.3 * population_size) <= 2.5 * math.sqrt(
            population_size
        )

    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        assert count_sampled_titles(1) == sampled_counts != count_sampled_titles(2)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_sampled_industry_counts_are_close_to_exact_counts(spark, folder):
    estimated_counts = dict(
        collect_rows(samples.sampled_industry_estimate(spark, folder))
    )
    for industry, count in run_duckdb(folder, POSTINGS_BY_INDUSTRY)[1]:
        assert abs(estimated_counts[industry] - count) <= 8 * math.sqrt(count)


def test_percentile_rank_error_is_within_one_percent(spark, folder, postings):
    salaries_by_group = defaultdict(list)
    for row in postings:
        if row["max_salary"] is not None and math.isfinite(row["max_salary"]):
            salaries_by_group[row.get("pay_period"), row.get("currency")].append(
                row["max_salary"]
            )
    actual = estimates.approx_salary_percentiles(spark, folder).collect()
    assert len(actual) == len(salaries_by_group)
    for row in actual:
        values = sorted(salaries_by_group[row.pay_period, row.currency])
        assert row.postings == len(values)
        for name, quantile in estimates.PERCENTILES.items():
            assert (
                row[name]
                in values[
                    int((quantile - 0.01) * len(values)) : int(
                        (quantile + 0.01) * len(values)
                    )
                    + 1
                ]
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    _, expected = run_duckdb(
        folder,
        """SELECT industry_id, count(*), count(DISTINCT lower(trim(company_name))), count(DISTINCT title)
           FROM job_postings JOIN job_industries USING (job_id) GROUP BY ALL""",
    )
    actual = {
        industry: counts
        for industry, *counts in collect_rows(
            estimates.approx_distinct_per_industry(spark, folder)
        )
    }
    assert actual == {
        industry: [count, *(pytest.approx(n, rel=0.05) for n in distinct)]
        for industry, count, *distinct in expected
    }


def test_frequent_titles_include_all_heavy_hitters_and_no_rare_titles(
    spark, folder, postings
):
    exact_counts = Counter(row["title"] for row in postings if row["title"] is not None)
    estimated_counts = dict(
        collect_rows(estimates.approx_frequent_titles(spark, folder))
    )
    error_bound = 0.001 * exact_counts.total()
    assert {
        title for title, count in exact_counts.items() if count > 2 * error_bound
    } <= estimated_counts.keys()
    assert all(
        exact_counts[title] >= error_bound
        and abs(count - exact_counts[title]) <= error_bound
        for title, count in estimated_counts.items()
    )


@pytest.mark.parametrize(
    "job",
    [
        samples.sample_postings,
        samples.sampled_industry_estimate,
        estimates.approx_salary_percentiles,
        estimates.approx_distinct_per_industry,
        estimates.approx_frequent_titles,
    ],
)
def test_empty_tables_return_no_estimates(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_sql_preserves_values_and_order_without_leaking_views(spark, messy):
    query = """WITH Names AS (SELECT * FROM Industries)
        SELECT concat('{A}', industry_id) AS ID FROM Names ORDER BY 1 DESC -- end"""
    result_df = run_sql(spark, messy, query)
    assert (result_df.columns, [row.id for row in result_df.collect()]) == (
        ["id"],
        [f"{{A}}IND00{n}" for n in (4, 3, 2, 1)],
    )
    assert_same_rows(run_sql(spark, messy, "SELECT '{}' AS X;"), [("{}",)])
    assert not spark.catalog.tableExists("industries")


@pytest.mark.parametrize(
    "statement",
    ["DROP TABLE {}.industries", "INSERT INTO {}.industries SELECT 1", "SET a = '{}'"],
)
def test_sql_is_read_only(spark, database, statement):
    database.replace("industries", spark.range(1))
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR|TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(spark, database, statement.format(database.name)).collect()
    assert spark.table(f"{database.name}.industries").count() == 1
