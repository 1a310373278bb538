"""Denormalized company and posting profiles, and aggregates by self-reported industry and speciality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.text import blank_to_null, join_sorted, normalize_name
from vacantia.operators.frames import count_by, union_by_name
from vacantia.operators.joins import many_to_many_join, salted_join, splittable_join
from vacantia.operators.matching import count_reachable
from vacantia.operators.ranking import desc_with_tiebreakers, top_k_per_group
from vacantia.plans.links import (
    with_industry_name,
    latest_snapshots,
    with_company_id,
    drop_null_keys,
)
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_table, read_tables


def company_profiles(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Store one row per company id with its name, latest headcount, and industry, speciality and posting counts.

    `postings` counts the distinct job_ids under any of the company's names.
    """
    return (database or Database.scratch(spark)).replace(
        "company_profiles", build_company_profiles(spark, source)
    )


def build_company_profiles(spark: SparkSession, tables: Source) -> DataFrame:
    """Build the `company_profiles` DataFrame without storing it."""
    companies, snapshots, industries, specialities, postings = read_tables(
        spark,
        tables,
        "companies",
        "employee_counts",
        "company_industries",
        "company_specialities",
        "job_postings",
    )
    companies = drop_null_keys(companies, "company_id")
    metric_dfs = [
        latest_snapshots(snapshots).select("company_id", "employee_count"),
        count_by(industries.dropna().distinct(), "company_id", name="industry_count"),
        count_by(
            specialities.dropna().distinct(), "company_id", name="speciality_count"
        ),
        _count_jobs_by_names(companies, postings, "company_id"),
    ]
    profiles = companies.groupBy("company_id").agg(F.min("name").alias("name"))
    for metric_df in metric_dfs:
        profiles = profiles.join(metric_df, "company_id", "left")
    return profiles.fillna(0, ["industry_count", "speciality_count", "postings"])


def posting_profiles(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Store every posting with its company id and its industries, skills and benefits as lists, and return a summary.

    The child tables are aggregated to one row per job first, since joining them directly would cause fan-out.
    """
    postings, companies, job_industries, industries, skills, benefits = read_tables(
        spark,
        source,
        "job_postings",
        "companies",
        "job_industries",
        "industries",
        "job_skills",
        "benefits",
    )
    labelled = with_industry_name(job_industries, industries, "left")
    child_tables = {
        "industry_names": labelled.select(
            "job_id", F.coalesce("industry_name", "industry_id").alias("value")
        ),
        "skills": skills.select("job_id", F.col("skill_abr").alias("value")),
        "benefit_types": benefits.select("job_id", F.col("type").alias("value")),
    }
    child_values = union_by_name(
        df.dropna().withColumn("list", F.lit(name)) for name, df in child_tables.items()
    )
    lists_per_job = child_values.groupBy("job_id").agg(
        *(
            join_sorted(
                F.collect_set(F.when(F.col("list") == name, F.col("value")))
            ).alias(name)
            for name in child_tables
        )
    )
    profiles = salted_join(
        with_company_id(postings, companies), lists_per_job, "job_id", "left"
    ).fillna("", list(child_tables))
    stored = (database or Database.scratch(spark)).replace("posting_profiles", profiles)
    return stored.select("job_id", "title", "company_id", *child_tables)


def postings_by_company_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Count companies and their distinct jobs per self-reported company industry."""
    industries, companies, postings = read_tables(
        spark, source, "company_industries", "companies", "job_postings"
    )
    industries = industries.dropna(subset=["industry"]).distinct()
    matched_companies = splittable_join(
        industries, companies.select("company_id").distinct(), "company_id"
    )
    company_names = companies.select("company_id", "name").distinct()
    names_by_industry = many_to_many_join(
        company_names, industries, "company_id", "name", "industry"
    )
    return (
        industries.select("industry")
        .distinct()
        .join(
            count_by(matched_companies, "industry", name="company_count"),
            "industry",
            "left",
        )
        .join(
            _count_jobs_by_names(names_by_industry, postings, "industry"),
            "industry",
            "left",
        )
        .fillna(0, ["company_count", "postings"])
    )


def top_specialities_per_industry(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top `k` specialities per company industry by company count, ignoring case."""
    industries = read_table(spark, source, "company_industries").dropna().distinct()
    specialities = (
        read_table(spark, source, "company_specialities")
        .select(
            "company_id",
            blank_to_null(normalize_name("speciality")).alias("speciality"),
        )
        .dropna()
        .distinct()
    )
    joined = many_to_many_join(
        specialities, industries, "company_id", "speciality", "industry"
    )
    counts = count_by(joined, "industry", "speciality", name="company_count")
    return top_k_per_group(
        counts, ["industry"], desc_with_tiebreakers("company_count", "speciality"), k
    )


def _count_jobs_by_names(
    companies: DataFrame, postings: DataFrame, group: str
) -> DataFrame:
    """Count the distinct job_ids whose employer matches any `name` in each `group`, as `postings`."""
    company_names = companies.select(group, normalize_name("name").alias("name_key"))
    jobs = postings.select(normalize_name("company_name").alias("name_key"), "job_id")
    return count_reachable(
        company_names, jobs, group, "name_key", "job_id"
    ).withColumnRenamed("items", "postings")
