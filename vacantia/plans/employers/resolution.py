"""Resolve each posting to one company. A plain name join misses misspelt employers and fans out on shared names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.text import (
    blank_to_null,
    get_domain_suffixes,
    normalize_name,
    extract_url_host,
)
from vacantia.operators.frames import union_by_name
from vacantia.operators.joins import lookup, splittable_join
from vacantia.operators.matching import match_by_rules
from vacantia.plans.employers.identity import company_name_near_matches
from vacantia.plans.links import drop_null_keys
from vacantia.session import discard, materialize
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_tables

# Ordered from highest to lowest confidence.
MATCH_RULES = ("name_and_host", "name", "host", "typo")


def resolve_employers(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Match each posting row to its most likely company and write the result to `posting_employers`.

    `matched_by` is the first rule that matches any company: 'name_and_host', 'name', 'host', 'typo', or else 'none'. A
    host matches if the posting's domain equals it or is a subdomain of it. A typo is an unmatched name one edit away
    from a company's name. `candidates` counts the company ids that match the rule, and `company_id` is the smallest.

    Each distinct (name, domain) pair is resolved once, using only equi-joins. A name or host shared by many companies
    does not fan out the postings.
    """
    postings, companies = read_tables(spark, source, "job_postings", "companies")
    name, domain = (
        blank_to_null(normalize_name(column))
        for column in ("company_name", "posting_domain")
    )
    keyed_postings = postings.select(
        "job_id", "company_name", _match_key(name, domain).alias("employer")
    )
    employers = materialize(keyed_postings.select("employer").distinct())

    employer_keys = _employer_match_keys(
        employers, company_name_near_matches(spark, source)
    )
    matches = match_by_rules(
        employer_keys,
        _company_match_keys(companies),
        "employer",
        "rule",
        "trait",
        "company_id",
    )
    resolved = lookup(keyed_postings, matches, "employer", "left").select(
        "job_id",
        "company_name",
        "company_id",
        F.coalesce(F.get(F.lit(list(MATCH_RULES)), "rule"), F.lit("none")).alias(
            "matched_by"
        ),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )
    stored = (database or Database.scratch(spark)).replace(
        "posting_employers", resolved
    )
    discard(employers)
    return stored


def _match_key(name: Column | None, host: Column | None) -> Column:
    """Build a (name, host) join key. Null struct fields compare equal, so one join covers all rules."""
    return F.struct(
        F.lit(name).cast("string").alias("name"),
        F.lit(host).cast("string").alias("host"),
    )


def _match_keys(name: Column, host: Column) -> Column:
    """Build the match keys for the first three rules, in order. A key is null if a field it requires is missing."""
    has_name = name.isNotNull()
    has_host = host.isNotNull()
    return F.array(
        F.when(has_name & has_host, _match_key(name, host)),
        F.when(has_name, _match_key(name, None)),
        F.when(has_host, _match_key(None, host)),
    )


def _company_match_keys(companies: DataFrame) -> DataFrame:
    keys = blank_to_null(normalize_name("name")).alias("name"), blank_to_null(
        extract_url_host("url")
    ).alias("host")
    normalized = drop_null_keys(companies, "company_id").select("company_id", *keys)
    return normalized.select(
        "company_id",
        F.explode(_match_keys(F.col("name"), F.col("host"))).alias("trait"),
    )


def _employer_match_keys(employers: DataFrame, near_matches: DataFrame) -> DataFrame:
    """Return all candidate match keys (`trait`) for each `employer` and `rule`."""
    name = F.col("employer.name")
    hosts = employers.withColumn(
        "host", F.explode_outer(get_domain_suffixes(F.col("employer.host")))
    )
    exact_keys = hosts.select(
        "employer",
        F.posexplode(_match_keys(name, F.col("host"))).alias("rule", "trait"),
    )
    typo_keys = splittable_join(
        employers.withColumn("posting_name", name), near_matches, "posting_name"
    ).select(
        "employer",
        F.lit(MATCH_RULES.index("typo")).alias("rule"),
        _match_key(F.col("company_name"), None).alias("trait"),
    )
    return union_by_name([exact_keys, typo_keys])
