"""Skill demand and benefit metrics. Each job is counted once, even if it or its child rows are duplicated."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.numbers import to_number
from vacantia.functions.text import join_sorted
from vacantia.operators.baskets import frequent_itemsets, pair_counts
from vacantia.operators.frames import count_by, total
from vacantia.operators.joins import (
    many_to_many_join,
    materialize_for_reuse,
    splittable_join,
)
from vacantia.operators.ranking import desc_with_tiebreakers, top_k_per_group
from vacantia.plans.links import distinct_job_values, drop_null_keys
from vacantia.sources.tables import Source, read_table, read_tables


def top_skills_per_industry(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top `k` skills by job count in each industry, with their `share` of the industry's jobs."""
    postings, links, skills = read_tables(
        spark, source, "job_postings", "job_industries", "job_skills"
    )
    job_ids = postings.select("job_id").distinct()
    industries = materialize_for_reuse(
        splittable_join(
            distinct_job_values(links, "industry_id", "industry"), job_ids, "job_id"
        )
    )
    industry_skills = many_to_many_join(
        distinct_job_values(skills, "skill_abr", "skill"),
        industries,
        "job_id",
        "skill",
        "industry",
    )
    counts = count_by(industry_skills, "industry", "skill", name="jobs")
    top_skills = top_k_per_group(
        counts, ["industry"], desc_with_tiebreakers("jobs", "skill"), k
    )
    return top_skills.join(count_by(industries, "industry"), "industry").select(
        "industry",
        "skill",
        "jobs",
        (F.col("jobs") / F.col("cnt")).alias("share"),
        "rank",
    )


def skill_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count co-occurring skill pairs. A `lift` above 1 means a pair is more frequent than expected if independent."""
    pairs = pair_counts(read_table(spark, source, "job_skills"), "job_id", "skill_abr")
    return pairs.toDF("skill_a", "skill_b", "jobs", "lift")


def benefit_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the jobs offering each benefit per work type, with their `share` and how many state it explicitly."""
    postings, benefits = read_tables(spark, source, "job_postings", "benefits")
    # Wrap the work type in a struct to make the final join null-safe.
    work_types = materialize_for_reuse(
        drop_null_keys(postings)
        .select("job_id", F.struct("formatted_work_type").alias("kind"))
        .distinct()
    )
    job_benefits = (
        benefits.dropna(subset=["job_id", "type"])
        .groupBy("job_id", F.col("type").alias("benefit"))
        .agg(F.bool_or(F.col("inferred").eqNullSafe(False)).alias("stated"))
    )
    benefit_counts = (
        many_to_many_join(job_benefits, work_types, "job_id", "benefit", "kind")
        .groupBy("kind", "benefit")
        .agg(F.count("*").alias("jobs"), F.count_if("stated").alias("stated_jobs"))
    )
    return splittable_join(benefit_counts, count_by(work_types, "kind"), "kind").select(
        F.col("kind.formatted_work_type").alias("work_type"),
        "benefit",
        "jobs",
        "stated_jobs",
        (F.col("jobs") / F.col("cnt")).alias("share"),
    )


def frequent_benefit_bundles(
    spark: SparkSession, source: Source, min_percent: int = 1
) -> DataFrame:
    """Return the frequent benefit itemsets with a support of at least `min_percent` among jobs with benefits."""
    bundles = frequent_itemsets(
        read_table(spark, source, "benefits"),
        "job_id",
        "type",
        Fraction(min_percent, 100),
    )
    return bundles.select(
        join_sorted("items").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("jobs"),
        "support",
    )


def apply_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute applications per view by application type and sponsorship. Non-numeric values like '200+' count as 0."""
    applies = to_number("applies")
    return (
        read_table(spark, source, "job_postings")
        .groupBy("application_type", "sponsored")
        .agg(
            F.count("*").alias("postings"),
            F.count(applies).alias("numeric_rows"),
            total(applies).alias("total_applies"),
            total("views").alias("total_views"),
        )
        .withColumn("rate", F.try_divide("total_applies", "total_views"))
    )
