"""DuckDB SQL equivalents of the data quality reports."""

from vacantia.plans.dashboard.sql import kpis_with_summary_sql
from vacantia.plans.loading.sql import (
    ELEMENTS,
    JOB_POSTING_RECORDS,
    typed_records_sql,
    json_type_sql,
    split_records_sql,
)
from vacantia.plans.quality.tables import CANDIDATE_KEYS, TABLE_RELATIONSHIPS
from vacantia.plans.sql import ORDER_BY_VIEWS_DESC
from vacantia.schemas import CSV_FEEDS, JSON_FEEDS, SCHEMAS, TEXT, get_column_names

CSV_FILE_VALIDATION = " UNION ALL ".join(f"""
    SELECT feed, file_name, count(*) - 1 AS records,
           CASE WHEN bool_or(is_header AND bad) THEN 1 ELSE count(*) FILTER (bad) END AS bad_records,
           min(record_no) FILTER (bad) AS first_bad_record,
           CASE WHEN bool_or(bad) THEN 'refused' ELSE 'loaded' END AS status
    FROM ({typed_records_sql(feed)})
    GROUP BY feed, file_name
    """ for feed in CSV_FEEDS)

HEADER_PROBLEMS = f"""
WITH headers AS (SELECT file_name, header FROM ({split_records_sql("job_postings")}) WHERE is_header),
given AS (
    SELECT file_name, column_name, count(*) AS times
    FROM (SELECT file_name, unnest(header) AS column_name FROM headers)
    GROUP BY ALL
),
expected AS (SELECT file_name, unnest({get_column_names("job_postings")}) AS column_name, true AS declared FROM headers)
SELECT file_name, column_name,
       CASE WHEN declared IS NULL THEN 'unknown' WHEN times IS NULL THEN 'missing' ELSE 'repeated' END AS problem,
       coalesce(times, 0) AS occurrences
FROM given FULL JOIN expected USING (file_name, column_name)
WHERE declared IS NULL OR times IS DISTINCT FROM 1
"""

JSON_KEY_PROFILE = f"""
SELECT feed, member.key AS json_key, {json_type_sql("member.value")} AS json_type, count(*) AS records,
       (feed, member.key) IN {tuple((feed, name) for feed in JSON_FEEDS for name in get_column_names(feed))} AS declared
FROM (SELECT * FROM ({ELEMENTS}) WHERE json_type(element) = 'OBJECT'), json_each(element) member
GROUP BY ALL
"""

ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, count(*) AS child_rows, count(*) - count({key}) AS null_id_rows,
           (SELECT count({key}) FROM {child} ANTI JOIN {parent} USING ({key})) AS orphan_rows,
           (SELECT count(DISTINCT {key}) FROM {parent} ANTI JOIN {child} USING ({key})) AS childless_parents
    FROM {child}
    """ for parent, (key, children) in TABLE_RELATIONSHIPS.items() for child in children
)

DUPLICATES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           CAST(coalesce(sum(versions), 0) AS BIGINT) AS distinct_rows, count(*) AS distinct_keys,
           count(*) FILTER (versions > 1) AS conflicting_keys
    FROM (SELECT count(*) AS versions FROM (SELECT DISTINCT * FROM {table}) GROUP BY {", ".join(key)})
    """ for table, key in CANDIDATE_KEYS.items())

POSTING_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) - count(value) AS null_rows,
           count(*) FILTER (trim(text, ' ') = '') AS blank_rows, count(DISTINCT value) AS distinct_values,
           max(length(text)) AS max_length
    FROM (SELECT {field.name} AS value, {field.name if field.dataType == TEXT else "NULL::VARCHAR"} AS text
          FROM job_postings)
    """ for field in SCHEMAS["job_postings"])

INDUSTRY_LABEL_GAPS = """
SELECT industry_id, industry_name, count(linked) AS links, count(DISTINCT job_id) AS jobs,
       CASE WHEN industry_name IS NULL THEN 'unlabelled'
            WHEN count(linked) = 0 THEN 'unused' ELSE 'labelled' END AS status
FROM industries FULL JOIN (SELECT *, true AS linked FROM job_industries) USING (industry_id)
GROUP BY industry_id, industry_name
"""

DEDUPLICATED_POSTINGS = f"""
SELECT job_id, company_name, title, max_salary, views, closed_time, count(*) OVER (PARTITION BY job_id) AS sightings
FROM job_postings
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {ORDER_BY_VIEWS_DESC}) = 1
"""

SALARY_OUTLIERS = """
SELECT job_id, title, pay_period, currency, max_salary,
       median(max_salary) OVER (PARTITION BY pay_period, currency) AS median_salary,
       CASE WHEN max_salary <= 0 THEN 'not_positive' WHEN max_salary > 10 * median_salary THEN 'high'
            WHEN max_salary * 10 < median_salary THEN 'low' END AS flag
FROM job_postings
WHERE isfinite(max_salary)
QUALIFY flag IS NOT NULL
"""


def _row_outcomes_query(table: str) -> str:
    key = CANDIDATE_KEYS[table]
    orphan_conditions = [
        f"{name} NOT IN (SELECT {name} FROM {parent} WHERE {name} IS NOT NULL)"
        for parent, (name, children) in TABLE_RELATIONSHIPS.items()
        if table in children
    ]
    priority_order = {
        "job_postings": [ORDER_BY_VIEWS_DESC],
        "employee_counts": [
            "employee_count DESC NULLS LAST, follower_count DESC NULLS LAST"
        ],
    }
    order_by = ", ".join(
        [
            *priority_order.get(table, []),
            *(f'"{name}" NULLS LAST' for name in get_column_names(table)),
        ]
    )
    return f"""
    SELECT *, CASE WHEN {" OR ".join(f"{name} IS NULL" for name in key)} THEN 'incomplete'
                   WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'orphan'
                   WHEN row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY {order_by}) > 1 THEN 'repeated'
                   ELSE 'kept' END AS outcome
    FROM {table}
    """


ROW_OUTCOMES = {table: _row_outcomes_query(table) for table in CANDIDATE_KEYS}

CLEAN_KPIS = kpis_with_summary_sql(
    {
        table: f"SELECT * EXCLUDE (outcome) FROM ({query}) WHERE outcome = 'kept'"
        for table, query in ROW_OUTCOMES.items()
    },
    " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, possible AS outcome, count(outcome) AS value
        FROM unnest(['incomplete', 'orphan', 'repeated', 'kept']) outcomes(possible)
        LEFT JOIN ({query}) ON outcome = possible
        GROUP BY possible
        """ for table, query in ROW_OUTCOMES.items()),
    "table_name",
    "outcome",
)


def _drift_query(name: str) -> str:
    """Build a query comparing a column's distribution (cumulative if numeric) in each file with the stored one."""
    share_diffs = f"""
    SELECT file_name, value,
           (SELECT avg(CAST({name} = value AS INT)) FROM delivered WHERE file_name = files.file_name)
           - (SELECT avg(CAST({name} = value AS INT)) FROM job_postings) AS gap
    FROM (SELECT DISTINCT file_name FROM delivered) files,
         (SELECT {name} AS value FROM delivered UNION SELECT {name} FROM job_postings)
    """
    if name in ("max_salary", "views"):
        cdf_diffs = f"SELECT file_name, sum(gap) OVER (PARTITION BY file_name ORDER BY value) AS gap FROM ({share_diffs})"
        distances = f"SELECT file_name, max(abs(gap)) AS distance FROM ({cdf_diffs}) GROUP BY ALL"
    elif name in (
        "pay_period",
        "currency",
        "formatted_work_type",
        "formatted_experience_level",
    ):
        distances = f"SELECT file_name, sum(abs(gap)) / 2 AS distance FROM ({share_diffs}) GROUP BY ALL"
    else:
        distances = "SELECT '' AS file_name, CAST(NULL AS DOUBLE) AS distance"
    return f"""
    SELECT file_name, '{name}' AS column_name, count(*) AS file_rows, avg(CAST({name} IS NULL AS INT)) AS null_share,
           (SELECT avg(CAST({name} IS NULL AS INT)) FROM job_postings) AS stored_null_share, distance
    FROM delivered LEFT JOIN ({distances}) USING (file_name)
    GROUP BY file_name, distance
    """


FILE_DRIFT = (
    f"WITH delivered AS MATERIALIZED ({JOB_POSTING_RECORDS}) "
    + " UNION ALL ".join(map(_drift_query, get_column_names("job_postings")))
)
