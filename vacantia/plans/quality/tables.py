"""Data quality checks on the loaded tables. Loads enforce no primary or foreign keys, and KPI joins hide violations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from vacantia.functions.numbers import is_finite
from vacantia.operators.frames import count_by, union_by_name, total
from vacantia.operators.joins import lookup
from vacantia.operators.quantiles import exact_quantiles
from vacantia.operators.ranking import first_per_group
from vacantia.plans.links import most_viewed_first, drop_null_keys
from vacantia.schemas import SCHEMAS
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_table, read_tables

# Maps each parent table to its join key and the child tables that reference it.
TABLE_RELATIONSHIPS = {
    "job_postings": ("job_id", ("job_industries", "job_skills", "benefits")),
    "companies": (
        "company_id",
        ("employee_counts", "company_industries", "company_specialities"),
    ),
}

# The columns expected to uniquely identify a row in each table.
CANDIDATE_KEYS = {
    "job_postings": ("job_id",),
    "job_industries": ("job_id", "industry_id"),
    "job_skills": ("job_id", "skill_abr"),
    "benefits": ("job_id", "type"),
    "companies": ("company_id",),
    "employee_counts": ("company_id", "time_recorded"),
    "company_industries": ("company_id", "industry"),
    "company_specialities": ("company_id", "speciality"),
}

DIGEST_BYTES = 64
OUTLIER_FACTOR = 10


def orphan_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count total rows, null foreign keys, orphan rows and childless parents for each child table."""
    return union_by_name(
        _referential_integrity_report(spark, source, parent)
        for parent in TABLE_RELATIONSHIPS
    )


def _referential_integrity_report(
    spark: SparkSession, source: Source, parent: str
) -> DataFrame:
    """Check a parent against all its child tables by counting rows per key in one shuffle, not one join per child."""
    key, children = TABLE_RELATIONSHIPS[parent]
    tables = (parent, *children)
    keys_df = union_by_name(
        read_table(spark, source, table).select(key, F.lit(table).alias("member"))
        for table in tables
    )
    counts_df = keys_df.groupBy(key).agg(
        *(F.count_if(F.col("member") == table).alias(table) for table in tables)
    )
    has_id = F.col(key).isNotNull()
    has_parent = F.col(parent) > 0

    def build_metrics(child: str) -> Column:
        return F.struct(
            F.lit(child).alias("child_table"),
            total(child).alias("child_rows"),
            total(F.when(~has_id, F.col(child))).alias("null_id_rows"),
            total(F.when(has_id & ~has_parent, F.col(child))).alias("orphan_rows"),
            F.count_if(has_id & has_parent & (F.col(child) == 0)).alias(
                "childless_parents"
            ),
        )

    return counts_df.agg(
        F.array(*map(build_metrics, children)).alias("findings")
    ).select(F.inline("findings"))


def duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count total rows, distinct rows, distinct keys and keys with conflicting rows for each table."""
    return union_by_name(
        _duplicate_stats(read_table(spark, source, table), table)
        for table in CANDIDATE_KEYS
    )


def _duplicate_stats(df: DataFrame, table: str) -> DataFrame:
    key_cols = CANDIDATE_KEYS[table]
    value_cols = [
        _comparison_key(field).alias(field.name)
        for field in SCHEMAS[table]
        if field.name not in key_cols
    ]
    key_counts_df = (
        count_by(df, *key_cols, *value_cols)
        .groupBy(*key_cols)
        .agg(F.sum("cnt").alias("copies"), F.count("*").alias("versions"))
    )
    return key_counts_df.agg(
        F.lit(table).alias("table_name"),
        total("copies").alias("row_count"),
        total("versions").alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
    )


def _comparison_key(field: StructField) -> Column:
    """Return an expression whose values are equal exactly when the column's values are equal."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return _hash_long_text(value)
    return value + 0.0 if isinstance(field.dataType, DoubleType) else value


def _hash_long_text(text: Column) -> Column:
    """Replace long strings with their SHA-256 digest to reduce shuffle size."""
    return F.when(F.octet_length(text) >= DIGEST_BYTES, F.sha2(text, 256)).otherwise(
        text
    )


def posting_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum string length of each posting column.

    This exposes columns left empty by a header change. All columns are profiled in one scan.
    """
    schema = SCHEMAS["job_postings"]
    text = F.col("text")
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    row_values = F.array(
        *(
            (
                field.name
                if field.name in string_cols
                else _comparison_key(field).cast("string")
            )
            for field in schema
        )
    )
    unpivoted_df = read_table(spark, source, "job_postings").select(
        F.posexplode(row_values).alias("position", "text")
    )
    value_stats_df = unpivoted_df.groupBy(
        "position", _hash_long_text(text).alias("value")
    ).agg(
        F.count("*").alias("rows"),
        F.first(F.trim(text) == "").alias("blank"),
        F.first(F.length(text)).cast("long").alias("length"),
    )
    all_positions_df = spark.range(0, len(schema), 1, 1).select(
        F.col("id").cast("int").alias("position")
    )
    return (
        union_by_name([value_stats_df, all_positions_df])
        .withColumn("column_name", F.get(F.lit(schema.names), "position"))
        .groupBy("column_name")
        .agg(
            total(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
            total(F.when(F.col("blank"), F.col("rows"))).alias("blank_rows"),
            F.count("value").alias("distinct_values"),
            F.max(
                F.when(F.col("column_name").isin(string_cols), F.col("length"))
            ).alias("max_length"),
        )
    )


def industry_label_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each industry id with its label, usage counts and status: 'labelled', 'unused' or 'unlabelled'.

    Unlabelled industries are missing from some charts.
    """
    job_industries_df, industries_df = read_tables(
        spark, source, "job_industries", "industries"
    )
    usage_df = job_industries_df.groupBy("industry_id").agg(
        F.count("*").alias("links"), F.count_distinct("job_id").alias("jobs")
    )
    status = (
        F.when(F.col("industry_name").isNull(), "unlabelled")
        .when(F.col("links") == 0, "unused")
        .otherwise("labelled")
    )
    return (
        industries_df.join(usage_df, "industry_id", "full")
        .fillna(0, ["links", "jobs"])
        .withColumn("status", status)
    )


def dedupe_job_postings(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Deduplicate postings by job_id, write the full rows to `unique_job_postings`, and return a summary of each.

    The most viewed row is kept: views only increase, so it is the latest. `sightings` is the job's original row count.
    """
    postings_df = drop_null_keys(read_table(spark, source, "job_postings"))
    # Break remaining ties with a content hash so that the result doesn't depend on input order.
    sort_order = [*most_viewed_first(), F.xxhash64(*postings_df.columns)]
    counts_df = count_by(postings_df, "job_id", name="sightings")
    deduped_df = first_per_group(postings_df, ["job_id"], sort_order).join(
        counts_df, "job_id"
    )
    stored_df = (database or Database.scratch(spark)).replace(
        "unique_job_postings", deduped_df
    )
    return stored_df.select(
        "job_id",
        "company_name",
        "title",
        "max_salary",
        "views",
        "closed_time",
        "sightings",
    )


def salary_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return salaries flagged 'not_positive', or 'high' or 'low' if over a factor of ten from their group's median.

    Medians are exact, per pay period and currency. A single outlier is enough to top the best-paid ranking.
    """
    salary = F.col("max_salary")
    median = F.col("median_salary")
    output_cols = ["job_id", "title", "pay_period", "currency", "max_salary"]
    # A struct join key is null-safe in its fields, so a null pay period or currency forms its own group.
    salaries_df = (
        read_table(spark, source, "job_postings")
        .filter(is_finite(salary))
        .select(*output_cols, F.struct("pay_period", "currency").alias("kind"))
    )
    medians_df = exact_quantiles(
        salaries_df, "kind", "max_salary", {"median_salary": 0.5}, weight=F.lit(1)
    )
    flag = (
        F.when(salary <= 0, "not_positive")
        .when(salary > OUTLIER_FACTOR * median, "high")
        .when(salary * OUTLIER_FACTOR < median, "low")
    )
    with_median_df = lookup(
        salaries_df, medians_df.select("kind", "median_salary"), "kind"
    )
    return with_median_df.select(*output_cols, median, flag.alias("flag")).dropna(
        subset=["flag"]
    )
