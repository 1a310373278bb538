"""Sampling and pagination for charts and tables that would be too slow on the full dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import union_by_name
from vacantia.operators.ranking import desc_with_tiebreakers, page
from vacantia.operators.sampling import sample_by_key, sample_rows
from vacantia.plans.dashboard.kpis import company_counts
from vacantia.plans.links import industry_totals
from vacantia.session import run_concurrently
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_table

SAMPLE_FRACTION = 0.3
PAGE_SIZE = 20

# Tables that join on job_id, mapped to their row count column in the summary.
LINKED_TABLES = {
    "job_postings": "posting_rows",
    "job_industries": "industry_rows",
    "job_skills": "skill_rows",
    "benefits": "benefit_rows",
}


def sample_postings(
    spark: SparkSession,
    source: Source,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Return a random sample of posting rows, deterministic for a given seed and stored table."""
    return sample_rows(
        read_table(spark, source, "job_postings"), "job_postings", fraction, seed
    )


def sample_jobs(
    spark: SparkSession, source: Source, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return all posting rows for a sample of job_ids. The sampled ids are stable across table reloads."""
    return sample_by_key(read_table(spark, source, "job_postings"), "job_id", fraction)


def sample_linked_tables(
    spark: SparkSession,
    source: Source,
    database: Database | None = None,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Sample postings and their child tables by job_id, write each to `<table>_sample`, and count rows per job.

    All samples use the same job_ids, so joins between them are complete. Independent samples would lose matching rows.
    """
    database = database or Database.scratch(spark)

    def write_sample(table: str) -> DataFrame:
        sample = database.replace(
            f"{table}_sample",
            sample_by_key(read_table(spark, source, table), "job_id", fraction),
        )
        return sample.select("job_id", F.lit(table).alias("origin"))

    counts = (
        F.count_if(F.col("origin") == table).alias(name)
        for table, name in LINKED_TABLES.items()
    )
    return (
        union_by_name(run_concurrently(spark, write_sample, LINKED_TABLES))
        .groupBy("job_id")
        .agg(*counts)
    )


def sampled_industry_estimate(
    spark: SparkSession,
    source: Source,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Estimate the posting count per industry from a random sample of postings."""
    totals = industry_totals(
        sample_postings(spark, source, fraction, seed),
        read_table(spark, source, "job_industries"),
    )
    return totals.select("industry", (F.col("cnt") / fraction).alias("est_cnt"))


def postings_page(
    spark: SparkSession,
    source: Source,
    number: int = 1,
    size: int = PAGE_SIZE,
    low: float = 40_000,
    high: float = 150_000,
) -> DataFrame:
    """Return page `number` (zero-based) of postings with a salary between `low` and `high`, highest salary first."""
    postings = (
        read_table(spark, source, "job_postings")
        .filter(F.col("max_salary").between(low, high))
        .select(
            "job_id",
            "title",
            F.col("company_name").alias("company"),
            "location",
            "max_salary",
        )
    )
    return page(
        postings,
        desc_with_tiebreakers("max_salary", "job_id", "title", "company", "location"),
        number,
        size,
    )


def companies_page(
    spark: SparkSession,
    source: Source,
    number: int = 1,
    size: int = PAGE_SIZE,
    order: Sequence[str] | str = "-cnt",
    where: str | None = None,
) -> DataFrame:
    """Return page `number` (zero-based) of employers with their posting counts, highest count first by default.

    `order` accepts the columns `company` and `cnt`, prefixed with "-" for descending. Ties are broken by company name.
    `where` is a SQL predicate on the same columns.
    """
    employers = company_counts(read_table(spark, source, "job_postings"))
    sort_specs = [order] if isinstance(order, str) else order
    sort_keys = [
        F.desc(spec[1:]) if spec.startswith("-") else F.asc(spec)
        for spec in (*sort_specs, "company")
    ]
    return page(
        employers.filter(where) if where else employers, sort_keys, number, size
    )
