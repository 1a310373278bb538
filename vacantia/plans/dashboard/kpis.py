"""Dashboard KPIs and their variants.

Rows are not deduplicated: a duplicate posting counts twice, and a posting with two industries counts in both.
With `labelled`, a ranking also includes `industry_name`, which is null for an id without a label.
`max_salary` is averaged regardless of pay period and currency; see `plans.market.pay` for comparable amounts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.text import normalize_name, format_total_label
from vacantia.operators.frames import count_by, histogram, total
from vacantia.operators.joins import lookup, splittable_join
from vacantia.operators.ranking import desc_with_tiebreakers, top_k, top_k_per_group
from vacantia.plans.links import (
    SUM_COLUMNS,
    mean_salary,
    read_industry_totals,
    drop_null_keys,
    with_posting_counts,
)
from vacantia.session import materialize
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_table, read_tables

TOP_K = 10


def title_industry_totals(
    spark: SparkSession, source: Source, salaried_only: bool = False
) -> DataFrame:
    """Return posting and salary totals per title and industry, the base aggregate for most KPIs."""
    return read_industry_totals(spark, source, "title", salaried_only=salaried_only)


def top_by_posting_count(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(
        totals.select("title", "industry", "cnt"),
        desc_with_tiebreakers("cnt", "title", "industry"),
        k,
    )


def top_by_avg_salary(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    avg_salaries = totals.filter(F.col("salaries") > 0).select(
        "title", "industry", mean_salary()
    )
    return top_k(
        avg_salaries, desc_with_tiebreakers("avg_salary", "title", "industry"), k
    )


def work_type_counts(postings: DataFrame) -> DataFrame:
    """Rows per work type. That is the label in formatted_work_type, not the code in the column work_type."""
    return count_by(postings, F.col("formatted_work_type").alias("work_type"))


def _label_ranking(
    df: DataFrame, source: Source, labelled: bool, *order: Column
) -> DataFrame:
    if not labelled:
        return df
    labels = read_table(df.sparkSession, source, "industries").withColumnRenamed(
        "industry_id", "industry"
    )
    return (
        lookup(df, labels, "industry", "left")
        .select(*df.columns, "industry_name")
        .orderBy(*order)
    )


def kpi_top_titles(
    spark: SparkSession, source: Source, k: int = TOP_K, labelled: bool = False
) -> DataFrame:
    """Return the top `k` (job title, industry id) pairs by posting count."""
    ranked = top_by_posting_count(title_industry_totals(spark, source), k)
    return _label_ranking(
        ranked, source, labelled, *desc_with_tiebreakers("cnt", "title", "industry")
    )


def kpi_top_salaries(
    spark: SparkSession, source: Source, k: int = TOP_K, labelled: bool = False
) -> DataFrame:
    """Return the top `k` (job title, industry id) pairs by average maximum salary."""
    ranked = top_by_avg_salary(
        title_industry_totals(spark, source, salaried_only=True), k
    )
    return _label_ranking(
        ranked,
        source,
        labelled,
        *desc_with_tiebreakers("avg_salary", "title", "industry"),
    )


def kpi_by_employee_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per exact headcount, in ascending headcount order and including zeros.

    A posting counts once per snapshot of each company row that matches its employer name. The three tables are
    pre-aggregated and their counts multiplied, because a large employer has thousands of both postings and snapshots.
    """
    snapshots, companies, postings = read_tables(
        spark, source, "employee_counts", "companies", "job_postings"
    )
    posting_counts = (
        with_posting_counts(
            drop_null_keys(companies, "company_id").select("company_id", "name"),
            drop_null_keys(postings),
        )
        .groupBy("company_id")
        .agg(F.sum("postings").alias("postings"))
    )
    snapshot_counts = count_by(
        snapshots, "company_id", "employee_count", name="snapshots"
    )
    return (
        splittable_join(snapshot_counts, posting_counts, "company_id", "left")
        .groupBy("employee_count")
        .agg(total(F.col("snapshots") * F.col("postings")).alias("postings_count"))
        .orderBy(F.asc_nulls_last("employee_count"))
    )


def kpi_by_industry(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per industry id, largest first."""
    return (
        read_industry_totals(spark, source)
        .select("industry", "cnt")
        .orderBy(*desc_with_tiebreakers("cnt", "industry"))
    )


def kpi_by_work_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per work type, largest first."""
    return work_type_counts(read_table(spark, source, "job_postings")).orderBy(
        *desc_with_tiebreakers("cnt", "work_type")
    )


def kpi_top_titles_per_industry(
    spark: SparkSession, source: Source, k: int = TOP_K, labelled: bool = False
) -> DataFrame:
    """Return the top `k` titles per industry by posting count."""
    counts = title_industry_totals(spark, source).select("industry", "title", "cnt")
    ranked = top_k_per_group(
        counts, ["industry"], desc_with_tiebreakers("cnt", "title"), k
    )
    return _label_ranking(ranked, source, labelled, F.asc("industry"), F.asc("rank"))


def kpi_top_salaries_per_industry(
    spark: SparkSession, source: Source, k: int = TOP_K, labelled: bool = False
) -> DataFrame:
    """Return the top `k` titles per industry by average maximum salary."""
    avg_salaries = title_industry_totals(spark, source, salaried_only=True).select(
        "industry", "title", mean_salary()
    )
    ranked = top_k_per_group(
        avg_salaries, ["industry"], desc_with_tiebreakers("avg_salary", "title"), k
    )
    return _label_ranking(ranked, source, labelled, F.asc("industry"), F.asc("rank"))


def labelled_title_rankings(
    spark: SparkSession, source: Source, k: int = TOP_K
) -> DataFrame:
    """Return the top `k` titles per industry label by posting count and by salary, with their overall rank.

    Before ranking, ids without a label are dropped and ids that share one are merged. `value` is the posting count
    in the 'titles' ranking and the average salary in 'salaries'. `overall_rank` is null outside the overall top `k`.
    """
    labels = read_table(spark, source, "industries").withColumnRenamed(
        "industry_id", "industry"
    )
    labelled = splittable_join(title_industry_totals(spark, source), labels, "industry")
    totals = labelled.groupBy("industry_name", "title").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    measures = [
        F.col("cnt").cast("double").alias("titles"),
        mean_salary().alias("salaries"),
    ]
    unpivoted = totals.unpivot(
        ["industry_name", "title"], measures, "ranking", "value"
    ).filter(F.col("value").isNotNull())

    order = desc_with_tiebreakers("value", "title", "industry_name")
    join_keys = ["ranking", "industry_name", "rank"]
    top_per_label = materialize(top_k_per_group(unpivoted, join_keys[:2], order, k))
    # The overall top k is a subset of the per-label top k, so only those rows need ranking.
    top_overall = top_k_per_group(
        top_per_label.withColumnRenamed("rank", "own_rank"), ["ranking"], order, k
    )
    overall_ranks = top_overall.select(*join_keys[:2], "own_rank", "rank").toDF(
        *join_keys, "overall_rank"
    )
    return top_per_label.join(overall_ranks, join_keys, "left")


def kpi_by_industry_name(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per industry label, largest first. Unlabelled ids are dropped; ids sharing a label are summed."""
    industries = read_table(spark, source, "industries")
    per_id = read_industry_totals(spark, source).select(
        F.col("industry").alias("industry_id"), "cnt"
    )
    per_label = (
        per_id.join(industries, "industry_id")
        .groupBy("industry_name")
        .agg(F.sum("cnt").alias("cnt"))
    )
    return per_label.orderBy(*desc_with_tiebreakers("cnt", "industry_name"))


def kpi_salary_distribution(
    spark: SparkSession,
    source: Source,
    low: float = 20_000.0,
    high: float = 300_000.0,
    bins: int = 28,
) -> DataFrame:
    """Return a histogram of maximum salaries from `low` to `high`, the bounds of the dashboard's slider."""
    return histogram(
        read_table(spark, source, "job_postings"),
        "max_salary",
        float(low),
        float(high),
        bins,
    )


def company_counts(postings: DataFrame) -> DataFrame:
    """Count rows per `company`, the employer name normalized for case and surrounding spaces."""
    return count_by(
        postings.filter(F.col("company_name").isNotNull()),
        normalize_name("company_name").alias("company"),
    )


def kpi_top_companies(spark: SparkSession, source: Source, k: int = TOP_K) -> DataFrame:
    """Return the top `k` employers by posting count."""
    return top_k(
        company_counts(read_table(spark, source, "job_postings")),
        desc_with_tiebreakers("cnt", "company"),
        k,
    )


def kpi_by_company_size(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per company size class, smallest class first. A posting counts for every company matching by name."""
    companies, postings = read_tables(spark, source, "companies", "job_postings")
    return (
        with_posting_counts(
            companies.select("name", "company_size"), drop_null_keys(postings)
        )
        .groupBy("company_size")
        .agg(F.sum("postings").alias("postings_count"))
        .orderBy(F.asc_nulls_last("company_size"))
    )


def work_type_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each work type's share of all postings, with the grand total and its display label."""
    counts = work_type_counts(read_table(spark, source, "job_postings"))
    return counts.withColumn("total", counts.agg(total("cnt")).scalar()).select(
        "*",
        (F.col("cnt") / F.col("total")).alias("share"),
        format_total_label(F.col("total")).alias("total_label"),
    )


def dashboard_cube(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Store totals for every combination of the work type, experience and remote filters, so filtering needs no scan.

    `rolled_up` is a bitmask of the omitted dimensions (4, 2 and 1 respectively). Postings are pre-aggregated to one row
    per employer and filter combination, so the cube's eightfold expansion applies only to that small table.
    """
    dimensions = {
        "work_type": F.col("formatted_work_type"),
        "experience_level": F.col("formatted_experience_level"),
        "remote": F.col("remote_allowed").eqNullSafe(1.0),
    }
    per_employer = (
        read_table(spark, source, "job_postings")
        .groupBy(
            *(expr.alias(name) for name, expr in dimensions.items()),
            normalize_name("company_name").alias("company"),
        )
        .agg(
            F.count("*").alias("postings"),
            F.count("views").alias("viewed"),
            F.sum(F.col("views").cast("double")).alias("views"),
        )
    )
    cube = per_employer.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("postings").alias("postings"),
        F.count_distinct("company").alias("company_count"),
        F.try_divide(F.sum("views"), F.sum("viewed")).alias("avg_views"),
    )
    result = cube.select(
        "rolled_up", *dimensions, "postings", "company_count", "avg_views"
    )
    return (database or Database.scratch(spark)).replace("dashboard_cube", result)
