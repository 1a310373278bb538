"""Approximate aggregates using sketches whose size is fixed regardless of row count or cardinality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.numbers import is_finite
from vacantia.functions.text import normalize_name
from vacantia.operators.frames import count_by
from vacantia.operators.joins import many_to_many_join
from vacantia.plans.links import count_industry_links, drop_null_keys
from vacantia.sources.tables import Source, read_table, read_tables

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Merge per-task sketches into this many groups first, so that no single task has to merge them all.
MERGE_GROUPS = 256


def approx_salary_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p05, p50 and p95 salary per pay period, currency and experience level, for sliders and box plots."""
    group_keys = ["pay_period", "currency", "experience_level"]
    estimates = F.percentile_approx(
        "max_salary", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        read_table(spark, source, "job_postings")
        .filter(is_finite(F.col("max_salary")))
        .withColumnRenamed("formatted_experience_level", "experience_level")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("postings"), estimates.alias("estimates"))
        .select(
            *group_keys,
            "postings",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def approx_distinct_per_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact posting count and approximate distinct employer and title counts per industry."""
    postings, links = read_tables(spark, source, "job_postings", "job_industries")

    def hash_non_null(value: Column) -> Column:
        """Hash strings to eight bytes to shrink the shuffle. This also stops the sketch from skipping empty strings."""
        return F.when(value.isNotNull(), F.xxhash64(value))

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS)
        ).alias(f"{column}_count")

    company = hash_non_null(normalize_name("company_name")).alias("company")
    title = hash_non_null(F.col("title")).alias("title")
    posting_counts = count_by(drop_null_keys(postings), "job_id", company, title)
    return (
        many_to_many_join(
            posting_counts, count_industry_links(links), "job_id", "title", "industry"
        )
        .groupBy("industry")
        .agg(
            F.sum(F.col("cnt") * F.col("links")).alias("cnt"),
            estimate_distinct("company"),
            estimate_distinct("title"),
        )
    )


def approx_frequent_titles(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return every title above `min_share` of the postings with a non-null title, and none below half that share.

    A frequent-items sketch tracks a fixed number of titles, so the long tail of rare titles is never shuffled. The
    count error is less than `min_share` / 4 of the row count.
    """
    max_tracked = round(20 / min_share)
    titles = read_table(spark, source, "job_postings").select("title").dropna()
    partial_sketches = titles.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part")
    ).agg(
        F.count("*").alias("rows"),
        F.call_function("approx_top_k_accumulate", "title", F.lit(max_tracked)).alias(
            "sketch"
        ),
    )
    # Group by a constant so that an empty table yields no rows; Spark fails when merging zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", "sketch", F.lit(max_tracked)).alias(
            "sketch"
        ),
    )
    top_titles = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(round(2 / min_share))
    )
    return (
        merged_sketch.select("rows", F.inline(top_titles))
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(F.col("item").alias("title"), F.col("count").alias("est_cnt"))
    )
