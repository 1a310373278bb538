"""Ad hoc SQL over the loaded tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators.frames import lowercase_columns
from vacantia.sources.namespace import sql_in_namespace
from vacantia.sources.tables import Source, read_table, list_tables

# Spark logical plan node names of the read-only commands allowed in addition to queries.
METADATA_COMMANDS = (
    "DescribeColumn",
    "DescribeQueryCommand",
    "DescribeRelation",
    "ShowColumns",
    "ShowTables",
)
EXPLAIN = r"(?i)\bEXPLAIN(\s+(EXTENDED|FORMATTED|COST|CODEGEN))?\b"

SKILLS_BY_LOCATION = """
WITH places AS (
    SELECT job_id, location, count(*) AS sightings, sum(views) AS views
    FROM job_postings
    GROUP BY job_id, location
), skills AS (
    SELECT job_id, skill_abr, count(*) AS mentions
    FROM job_skills
    GROUP BY job_id, skill_abr
)
SELECT location AS LOCATION, skill_abr AS SKILL, sum(sightings * mentions) AS POSTINGS, sum(views * mentions) AS VIEWS
FROM places JOIN skills USING (job_id)
GROUP BY location, skill_abr
"""

# The benefits CTE shadows only the unqualified table name, not raw.benefits.
STATED_BENEFITS = """
WITH benefits AS (
    SELECT DISTINCT job_id, type FROM raw.benefits WHERE inferred = false
), jobs AS (
    SELECT job_id, count(*) AS sightings FROM RAW.JOB_POSTINGS GROUP BY job_id
), offers AS (
    SELECT job_id, type, count(*) AS mentions FROM raw.benefits GROUP BY job_id, type
)
SELECT offers.type AS BENEFIT, sum(sightings * mentions) AS PAIRS,
       sum(if(benefits.job_id IS NULL, 0, sightings * mentions)) AS STATED_PAIRS, 'raw.benefits' AS SOURCE
FROM offers
JOIN jobs ON jobs.job_id = offers.job_id
LEFT JOIN benefits ON benefits.job_id = offers.job_id AND benefits.type = offers.type
GROUP BY offers.type; -- one row per kind of benefit
"""

COMPANIES_BY_COUNTRY = """
SELECT country AS Country, count(*) AS COMPANY_ROWS, count(DISTINCT company_id) AS Company_Ids
FROM companies
GROUP BY country
"""


def run_sql(
    spark: SparkSession, source: Source, statement: str, schema: str = "raw"
) -> DataFrame:
    """Run a query, EXPLAIN, DESCRIBE or SHOW TABLES on the source's tables, and lowercase the column names.

    Table names may be unqualified or qualified with `schema`, wherever the tables are stored. The statement is passed
    to Spark unchanged, cannot access other tables and leaves no session state. Statements that could write are
    rejected with a syntax error.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan_type = parser.parsePlan(statement).nodeName()
    if plan_type not in METADATA_COMMANDS:
        # Spark's query grammar rejects semicolons and writes. This copy is only parsed, never executed.
        query = (
            re.sub(EXPLAIN, " ", statement)
            if plan_type == "ExplainCommand"
            else statement
        )
        parser.parseQuery(query.replace(";", " "))

    # Reading a table triggers a file listing, so skip tables that the statement doesn't mention.
    names = [
        name
        for name in list_tables(spark, source)
        if plan_type == "ShowTables" or name.lower() in statement.lower()
    ]
    result = sql_in_namespace(
        spark,
        statement,
        schema,
        {name: read_table(spark, source, name) for name in names},
    )
    if plan_type == "ShowTables":
        return (
            result.select("tableName")
            .distinct()
            .toDF("table_name")
            .orderBy("table_name")
        )
    return lowercase_columns(result)


def sql_query(
    spark: SparkSession, source: Source, statement: str = SKILLS_BY_LOCATION
) -> DataFrame:
    """Run a read-only statement. The default query returns postings and views per location and skill."""
    return run_sql(spark, source, statement)


def stated_benefits(spark: SparkSession, source: Source) -> DataFrame:
    """Count posting-benefit row pairs per benefit type, in total and where the employer states the benefit."""
    return run_sql(spark, source, STATED_BENEFITS)


def companies_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count company rows and distinct company ids per country."""
    return run_sql(spark, source, COMPANIES_BY_COUNTRY)
