"""Entity resolution. Postings name their employer only in free text, and one employer can have several company ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.text import blank_to_null, normalize_name
from vacantia.operators.frames import count_by
from vacantia.operators.graph import connected_components_by_value
from vacantia.operators.joins import splittable_join
from vacantia.operators.matching import join_one_edit_apart
from vacantia.plans.links import count_postings_by_name, drop_null_keys
from vacantia.sources.tables import Source, read_table, read_tables


def company_name_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each employer name in the postings as 'unmatched', 'unique' or 'ambiguous' by its company matches."""
    postings, companies = read_tables(spark, source, "job_postings", "companies")
    posting_names = (
        count_by(postings.dropna(subset=["company_name"]), "company_name")
        .groupBy(normalize_name("company_name").alias("name_key"))
        .agg(F.sum("cnt").alias("postings"), F.count("*").alias("spellings"))
    )
    company_names = companies.groupBy(normalize_name("name").alias("name_key")).agg(
        F.count_distinct("company_id").alias("company_ids")
    )
    id_count = F.col("company_ids")
    status = (
        F.when(id_count == 0, "unmatched")
        .when(id_count == 1, "unique")
        .otherwise("ambiguous")
    )
    return (
        posting_names.join(company_names, "name_key", "left")
        .fillna(0, ["company_ids"])
        .withColumn("status", status)
    )


def company_name_near_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return all company names at edit distance 1 from each unmatched employer name."""
    postings, companies = read_tables(spark, source, "job_postings", "companies")
    company_names = (
        companies.select(normalize_name("name").alias("name_key"))
        .filter(F.col("name_key") != "")
        .distinct()
    )
    unmatched = (
        count_postings_by_name(postings)
        .filter(F.col("name_key") != "")
        .join(company_names, "name_key", "left_anti")
    )
    return join_one_edit_apart(
        unmatched.withColumnRenamed("name_key", "posting_name"),
        company_names.toDF("company_name"),
        "posting_name",
        "company_name",
    ).select("posting_name", "company_name", "postings")


def company_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group company ids into connected components, linked transitively by a shared name or URL.

    `group_id` is the group's smallest id. Counting groups instead of ids counts each employer once.
    """
    companies = drop_null_keys(read_table(spark, source, "companies"), "company_id")
    # Prefix each key with its column so that a name cannot match an identical URL.
    match_keys = F.array(
        *(
            F.concat(F.lit(f"{column}:"), blank_to_null(normalize_name(column)))
            for column in ("name", "url")
        )
    )
    company_keys = companies.select(
        "company_id", F.explode(match_keys).alias("trait")
    ).dropna()
    components = connected_components_by_value(company_keys, "company_id", "trait")

    members = (
        companies.select("company_id").distinct().join(components, "company_id", "left")
    )
    grouped = members.select(
        "company_id", F.coalesce("root", "company_id").alias("group_id")
    )
    non_root_counts = count_by(components, F.col("root").alias("group_id"))
    group_size = F.coalesce("cnt", F.lit(0)) + 1
    return splittable_join(grouped, non_root_counts, "group_id", "left").select(
        "company_id", "group_id", group_size.alias("group_size")
    )
