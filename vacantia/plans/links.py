"""Shared joins between tables. Keys are not unique, so rows are pre-aggregated or deduplicated before joining."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.text import normalize_name
from vacantia.operators.frames import count_by, union_by_name
from vacantia.operators.joins import (
    is_join_balanced,
    lookup,
    many_to_many_join,
    salted_join,
    splittable_join,
)
from vacantia.sources.tables import Source, read_for_join

SUM_COLUMNS = ("cnt", "salaries", "salary_sum")


def drop_null_keys(df: DataFrame, key: str = "job_id") -> DataFrame:
    return df.filter(F.col(key).isNotNull())


def most_viewed_first() -> list[Column]:
    """Return sort keys that put a job's latest posting row first, since view counts only increase."""
    return [
        *(
            F.desc_nulls_last(column)
            for column in ("views", "closed_time", "max_salary")
        ),
        *(F.asc_nulls_last(column) for column in ("title", "company_name")),
    ]


def distinct_job_values(child_df: DataFrame, column: str, alias: str) -> DataFrame:
    """Return the distinct non-null (job_id, `column`) pairs of a postings child table, renaming `column` to `alias`."""
    return child_df.select("job_id", F.col(column).alias(alias)).dropna().distinct()


def count_industry_links(job_industries: DataFrame) -> DataFrame:
    """Count rows per job_id and `industry` as `links`."""
    return count_by(
        drop_null_keys(job_industries),
        "job_id",
        F.col("industry_id").alias("industry"),
        name="links",
    )


def aggregate_postings(postings: DataFrame, *by: Column | str) -> DataFrame:
    """Compute the row count (`cnt`), non-null salary count (`salaries`) and `salary_sum` per job_id and `by`."""
    return _aggregate_counts_and_salaries(drop_null_keys(postings), "job_id", *by)


def _aggregate_counts_and_salaries(df: DataFrame, *by: Column | str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count("*").alias("cnt"),
        F.count("max_salary").alias("salaries"),
        F.sum("max_salary").alias("salary_sum"),
    )


def rollup_by_industry(
    job_totals: DataFrame, link_counts: DataFrame, *by: str
) -> DataFrame:
    """Sum the output of `aggregate_postings` per `by` and industry, weighted by `count_industry_links`."""
    if by:
        joined = many_to_many_join(job_totals, link_counts, "job_id", by[0], "industry")
    else:
        joined = splittable_join(job_totals, link_counts, "job_id")
    weighted_sums = (
        F.sum(F.col(name) * F.col("links")).alias(name) for name in SUM_COLUMNS
    )
    return joined.groupBy(*by, "industry").agg(*weighted_sums)


def industry_totals(
    postings: DataFrame, job_industries: DataFrame, *by: str, colocated: bool = False
) -> DataFrame:
    """Join postings to industry links on job_id and compute totals per `by` and industry.

    Duplicate keys on both sides fan out. If that would overload a plain join, both sides are pre-aggregated and the
    counts multiplied, so the row pairs are never materialized. `colocated` tables have no such hot keys.
    """
    if colocated or is_join_balanced(postings, job_industries, "job_id"):
        return _aggregate_counts_and_salaries(
            postings.join(job_industries, "job_id"),
            *by,
            F.col("industry_id").alias("industry")
        )
    return rollup_by_industry(
        aggregate_postings(postings, *by), count_industry_links(job_industries), *by
    )


def read_industry_totals(
    spark: SparkSession, source: Source, *by: str, salaried_only: bool = False
) -> DataFrame:
    """Compute `industry_totals` from the source. For bucketed tables, only buckets with hot keys are shuffled."""
    predicate = F.col("max_salary").isNotNull() if salaried_only else F.lit(True)
    totals = [
        industry_totals(postings.filter(predicate), links, *by, colocated=colocated)
        for (postings, links), colocated in read_for_join(
            spark, source, "job_id", "job_postings", "job_industries"
        )
    ]
    if len(totals) == 1:
        return totals[0]
    return (
        union_by_name(totals)
        .groupBy(*by, "industry")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))
    )


def mean_salary() -> Column:
    """Compute `avg_salary` from the output of `industry_totals`; null if there are no salaries."""
    return F.try_divide("salary_sum", "salaries").alias("avg_salary")


def with_industry_name(
    df: DataFrame, industries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `industry_name` for each row's industry_id. Use `how="left"` to keep unmatched rows."""
    return lookup(df, industries, "industry_id", how)


def count_postings_by_name(postings: DataFrame) -> DataFrame:
    """Count posting rows per normalized employer name (`name_key`), their only join key to companies."""
    return count_by(
        postings, normalize_name("company_name").alias("name_key"), name="postings"
    )


def with_posting_counts(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Add a `postings` column counting the posting rows that match each company's name; 0 if there are none."""
    keyed = companies.withColumn("name_key", normalize_name("name"))
    joined = salted_join(keyed, count_postings_by_name(postings), "name_key", "left")
    return joined.select(
        *companies.columns, F.coalesce("postings", F.lit(0)).alias("postings")
    )


def company_id_by_name(companies: DataFrame) -> DataFrame:
    """Return one `company_id` per `name_key`, taking the smallest id when companies share a name."""
    keyed = companies.select(
        normalize_name("name").alias("name_key"), "company_id"
    ).dropna()
    return keyed.groupBy("name_key").agg(F.min("company_id").alias("company_id"))


def with_company_id(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Add a single `company_id` to each posting by normalized employer name; null if there is no match."""
    keyed = postings.withColumn("name_key", normalize_name("company_name"))
    return lookup(keyed, company_id_by_name(companies), "name_key", "left").select(
        *postings.columns, "company_id"
    )


def latest_snapshots(employee_counts: DataFrame) -> DataFrame:
    """Return each company's latest snapshot with a non-null timestamp and employee count.

    Ties are broken by highest employee count, then highest follower count.
    """
    valid_snapshots = employee_counts.dropna(
        subset=["company_id", "time_recorded", "employee_count"]
    )
    latest = F.max(F.struct("time_recorded", "employee_count", "follower_count")).alias(
        "newest"
    )
    return (
        valid_snapshots.groupBy("company_id")
        .agg(latest)
        .select("company_id", "newest.*")
        .select(*employee_counts.columns)
    )
