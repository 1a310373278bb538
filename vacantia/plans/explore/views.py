"""Predefined views and summaries for common exploratory analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vacantia.functions.numbers import is_finite, to_number
from vacantia.functions.text import format_money, normalize_name, format_total_label
from vacantia.functions.times import EPOCH_MILLIS_PATTERN
from vacantia.operators.frames import cast_to_schema, count_by, histogram, total
from vacantia.operators.joins import many_to_many_join, salted_join
from vacantia.operators.ranking import desc_with_tiebreakers, top_k, top_k_per_group
from vacantia.plans.dashboard.kpis import work_type_counts
from vacantia.plans.links import (
    count_industry_links,
    with_industry_name,
    drop_null_keys,
    with_posting_counts,
)
from vacantia.schemas import LONG
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_table, read_tables

SALARY_COLUMNS = ("job_id", "title", "max_salary", "pay_period", "currency")


def all_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the postings table as loaded."""
    return read_table(spark, source, "job_postings")


def posting_headlines(spark: SparkSession, source: Source) -> DataFrame:
    """Select the columns shown in a posting list, using the dashboard's column names."""
    return all_postings(spark, source).select(
        "job_id",
        "title",
        F.col("company_name").alias("company"),
        F.col("formatted_work_type").alias("work_type"),
    )


def salaried_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return postings with a non-null salary. The salary KPIs use only these rows."""
    return (
        all_postings(spark, source)
        .filter(F.col("max_salary").isNotNull())
        .select(*SALARY_COLUMNS)
    )


def postings_in_salary_range(
    spark: SparkSession, source: Source, low: float = 40_000, high: float = 150_000
) -> DataFrame:
    """Return postings with a salary between `low` and `high`, inclusive."""
    return (
        all_postings(spark, source)
        .filter(F.col("max_salary").between(low, high))
        .select(*SALARY_COLUMNS)
    )


def postings_with_industries(spark: SparkSession, source: Source) -> DataFrame:
    """Join each job's titles to its industries. `pairs` is the number of times the KPIs count that combination."""
    postings, links = read_tables(spark, source, "job_postings", "job_industries")
    title_counts = count_by(drop_null_keys(postings), "job_id", "title")
    joined = many_to_many_join(
        title_counts, count_industry_links(links), "job_id", "title", "industry"
    )
    return joined.select(
        "job_id", "title", "industry", (F.col("cnt") * F.col("links")).alias("pairs")
    )


def snapshots_with_company(spark: SparkSession, source: Source) -> DataFrame:
    """Add the company's minimum name and row count to each headcount snapshot. Both are null for unknown companies."""
    snapshots, companies = read_tables(spark, source, "employee_counts", "companies")
    company_lookup = companies.groupBy("company_id").agg(
        F.min("name").alias("name"), F.count("*").alias("company_rows")
    )
    return salted_join(snapshots, company_lookup, "company_id", "left")


def companies_with_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company row with its posting count, matched by name ignoring case and surrounding spaces."""
    companies, postings = read_tables(spark, source, "companies", "job_postings")
    return with_posting_counts(companies.select("company_id", "name"), postings)


def labelled_industry_links(
    spark: SparkSession, source: Source, how: str = "inner"
) -> DataFrame:
    """Return job-industry links with their industry names. Use `how="left"` to keep unmatched industry ids."""
    links, industries = read_tables(spark, source, "job_industries", "industries")
    return with_industry_name(links, industries, how).select(
        "job_id", "industry_id", "industry_name"
    )


def postings_by_type_and_level(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per work type and experience level."""
    work_type = F.col("formatted_work_type")
    level = F.col("formatted_experience_level")
    return count_by(
        all_postings(spark, source),
        work_type.alias("work_type"),
        level.alias("experience_level"),
    )


def salaries_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings with a non-null salary per location; 0 for locations with none."""
    return count_by(
        all_postings(spark, source), "location", of="max_salary", name="salaries"
    )


def mean_salary_by_period(spark: SparkSession, source: Source) -> DataFrame:
    """Average salaries per pay period and currency, excluding NaN and infinite values that would corrupt the mean."""
    salaried = all_postings(spark, source).filter(is_finite(F.col("max_salary")))
    return salaried.groupBy("pay_period", "currency").agg(
        F.avg("max_salary").alias("avg_salary")
    )


def labelled_period_means(spark: SparkSession, source: Source) -> DataFrame:
    """Format chart labels for the mean and count of finite salaries per pay period and currency."""
    salaried = all_postings(spark, source).filter(is_finite(F.col("max_salary")))
    return salaried.groupBy("pay_period", "currency").agg(
        format_money(F.avg("max_salary")).alias("salary_label"),
        format_total_label(F.count("*")).alias("total_label"),
    )


def posting_total(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the posting counts across all work types; 0 for an empty table."""
    return work_type_counts(all_postings(spark, source)).agg(
        total("cnt").alias("total")
    )


def views_distribution(
    spark: SparkSession,
    source: Source,
    low: float = 0,
    high: float = 500,
    bins: int = 25,
) -> DataFrame:
    """Return a histogram of page views from `low` to `high`."""
    return histogram(
        all_postings(spark, source), "views", float(low), float(high), bins
    )


def most_viewed_postings(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top `k` posting rows by views."""
    postings = all_postings(spark, source).select("job_id", "title", "views")
    return top_k(postings, desc_with_tiebreakers("views", "job_id", "title"), k)


def most_viewed_per_work_type(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top `k` posting rows by views for each work type."""
    postings = all_postings(spark, source).select(
        F.col("formatted_work_type").alias("work_type"), "job_id", "title", "views"
    )
    return top_k_per_group(
        postings, ["work_type"], desc_with_tiebreakers("views", "job_id", "title"), k
    )


def postings_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per location, highest count first."""
    return count_by(all_postings(spark, source), "location").orderBy(
        *desc_with_tiebreakers("cnt", "location")
    )


def companies_by_size(spark: SparkSession, source: Source) -> DataFrame:
    """Count company rows per size class, sorted by size ascending with nulls last."""
    return count_by(read_table(spark, source, "companies"), "company_size").orderBy(
        F.asc_nulls_last("company_size")
    )


def company_name_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count postings per raw employer name and add its normalized join key, `name_key`."""
    return count_by(all_postings(spark, source), "company_name").withColumn(
        "name_key", normalize_name("company_name")
    )


def listing_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return listing time and expiry as integer epoch milliseconds for postings where both can be parsed."""
    schema = StructType([StructField("listed_time", LONG), StructField("expiry", LONG)])
    is_parseable = F.col("listed_time").rlike(EPOCH_MILLIS_PATTERN) & F.col(
        "expiry"
    ).rlike(EPOCH_MILLIS_PATTERN)
    return cast_to_schema(
        all_postings(spark, source)
        .filter(is_parseable)
        .select("job_id", *schema.names),
        schema,
    )


def strict_numbers(
    spark: SparkSession, source: Source, column: str = "views", whole: bool = False
) -> DataFrame:
    """Cast a postings column to double, or to long if `whole`. An invalid value fails the job with an error naming it."""
    raw_values = all_postings(spark, source).select(
        "job_id", F.col(column).cast("string")
    )
    return cast_to_schema(
        raw_values, StructType([StructField(column, LONG if whole else DoubleType())])
    )


def applies_as_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct `applies` value with its count and parsed `number`, which is null if parsing fails."""
    return count_by(all_postings(spark, source), "applies").withColumn(
        "number", to_number("applies")
    )


def posting_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each posting's views and applications, filling missing or unparseable values with 0 for charting."""
    return (
        all_postings(spark, source)
        .select("job_id", "views", to_number("applies").alias("applies"))
        .fillna(0)
    )


def store_location_counts(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Create or replace `postings_by_location` for tools that only read tables, and return the stored table."""
    return (database or Database.scratch(spark)).replace(
        "postings_by_location", postings_by_location(spark, source)
    )
