"""Salary metrics in comparable units: grouped by pay period and currency, or annualized in US dollars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.numbers import is_finite
from vacantia.functions.pay import has_yearly_pay, yearly_pay
from vacantia.functions.text import format_money, normalize_name
from vacantia.operators.effects import two_way_effects
from vacantia.operators.frames import count_by
from vacantia.operators.joins import many_to_many_join, splittable_join
from vacantia.operators.quantiles import exact_quantiles
from vacantia.plans.links import distinct_job_values
from vacantia.sources.tables import Source, read_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _read_postings_with_pay(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "job_postings")
        .filter(has_yearly_pay())
        .withColumn("pay", yearly_pay())
    )


def salary_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean salary per title, pay period and currency, with a display `label` such as '85,000'."""
    return (
        read_table(spark, source, "job_postings")
        .filter(is_finite(F.col("max_salary")))
        .groupBy("title", "pay_period", "currency")
        .agg(F.count("*").alias("postings"), F.avg("max_salary").alias("avg_salary"))
        .withColumn("label", format_money("avg_salary"))
    )


def yearly_pay_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean and exact quartiles of yearly pay for each industry."""
    pay_counts = count_by(_read_postings_with_pay(spark, source), "job_id", "pay")
    industries = distinct_job_values(
        read_table(spark, source, "job_industries"), "industry_id", "industry"
    )
    industry_pay = many_to_many_join(
        pay_counts, industries, "job_id", "pay", "industry"
    )
    summary = exact_quantiles(
        industry_pay, "industry", "pay", QUARTILES, weight=F.col("cnt")
    )
    return summary.withColumnsRenamed({"n": "postings", "mean": "avg_pay"})


def skill_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean yearly pay of postings requiring each skill, and its `pay_ratio` to the overall mean."""
    postings = _read_postings_with_pay(spark, source)
    per_job = postings.groupBy("job_id").agg(
        F.count("*").alias("postings"), F.sum("pay").alias("pay")
    )
    skills = distinct_job_values(
        read_table(spark, source, "job_skills"), "skill_abr", "skill"
    )
    return (
        splittable_join(skills, per_job, "job_id")
        .groupBy("skill")
        .agg(
            F.sum("postings").alias("postings"),
            (F.sum("pay") / F.sum("postings")).alias("avg_pay"),
        )
        .withColumn("pay_ratio", F.col("avg_pay") / postings.agg(F.avg("pay")).scalar())
    )


def company_pay_premium(
    spark: SparkSession, source: Source, penalty: float = 5.0
) -> DataFrame:
    """Estimate each company's pay premium, controlling for job title. A `premium` of 1.1 means 10% higher pay.

    Log yearly pay is decomposed into title and company effects. `penalty` shrinks both towards the mean as if each
    had that many additional average postings, so a single high-paying posting does not dominate a company's estimate.
    """
    postings = _read_postings_with_pay(spark, source).select(
        normalize_name("company_name").alias("company"),
        normalize_name("title").alias("title"),
        F.log("pay").alias("log_pay"),
    )
    effects = two_way_effects(
        postings.dropna(subset=["company", "title"]),
        "company",
        "title",
        "log_pay",
        penalty,
    )
    return effects.select(
        "company", F.col("rows").alias("postings"), F.exp("effect").alias("premium")
    )
