"""DuckDB reference queries for the dashboard, using the direct joins that the Spark jobs avoid."""

from collections.abc import Mapping

from vacantia.plans.sql import POSTING_INDUSTRY_JOIN, normalize_name

TOP_TITLES = f"""
SELECT title, industry_id AS industry, count(*) AS cnt
FROM {POSTING_INDUSTRY_JOIN}
GROUP BY ALL
ORDER BY cnt DESC, title NULLS LAST, industry NULLS LAST
LIMIT 10
"""

TOP_SALARIES = f"""
SELECT title, industry_id AS industry, avg(max_salary) AS avg_salary
FROM {POSTING_INDUSTRY_JOIN}
GROUP BY ALL
HAVING count(max_salary) > 0
ORDER BY avg_salary DESC, title NULLS LAST, industry NULLS LAST
LIMIT 10
"""

POSTINGS_BY_EMPLOYEE_COUNT = f"""
WITH reach AS (
    SELECT company_id, job_id
    FROM companies JOIN job_postings ON {normalize_name("name")} = {normalize_name("company_name")}
)
SELECT employee_count, count(job_id) AS postings_count
FROM employee_counts LEFT JOIN reach USING (company_id)
GROUP BY ALL
ORDER BY employee_count NULLS LAST
"""

POSTINGS_BY_INDUSTRY = f"""
SELECT industry_id AS industry, count(*) AS cnt FROM {POSTING_INDUSTRY_JOIN} GROUP BY ALL ORDER BY cnt DESC, industry NULLS LAST
"""

POSTINGS_BY_WORK_TYPE = """
SELECT formatted_work_type AS work_type, count(*) AS cnt FROM job_postings GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""

TOP_TITLES_PER_INDUSTRY = f"""
SELECT *, row_number() OVER (PARTITION BY industry ORDER BY cnt DESC, title NULLS LAST) AS rank
FROM (SELECT industry_id AS industry, title, count(*) AS cnt FROM {POSTING_INDUSTRY_JOIN} GROUP BY ALL)
QUALIFY rank <= 10
"""

TOP_SALARIES_PER_INDUSTRY = f"""
SELECT *, row_number() OVER (PARTITION BY industry ORDER BY avg_salary DESC, title NULLS LAST) AS rank
FROM (SELECT industry_id AS industry, title, avg(max_salary) AS avg_salary FROM {POSTING_INDUSTRY_JOIN} GROUP BY ALL)
WHERE avg_salary IS NOT NULL
QUALIFY rank <= 10
"""

POSTINGS_BY_INDUSTRY_NAME = f"""
SELECT industry_name, count(*) AS cnt
FROM {POSTING_INDUSTRY_JOIN} JOIN industries USING (industry_id)
GROUP BY ALL
ORDER BY cnt DESC, industry_name
"""

SALARY_DISTRIBUTION = """
SELECT bin, CAST(10000 + bin * 10000 AS DOUBLE) AS bin_from, count(*) AS cnt
FROM range(1, 29) bins(bin) JOIN job_postings
    ON max_salary >= 10000 + bin * 10000 AND (max_salary < 20000 + bin * 10000 OR bin = 28 AND max_salary = 300000)
GROUP BY ALL
ORDER BY bin
"""

TOP_COMPANIES = f"""
SELECT {normalize_name("company_name")} AS company, count(*) AS cnt
FROM job_postings
WHERE company_name IS NOT NULL
GROUP BY ALL
ORDER BY cnt DESC, company
LIMIT 10
"""

POSTINGS_BY_COMPANY_SIZE = f"""
SELECT company_size, count(job_id) AS postings_count
FROM companies LEFT JOIN job_postings ON {normalize_name("name")} = {normalize_name("company_name")}
GROUP BY ALL
ORDER BY company_size NULLS LAST
"""

WORK_TYPE_SHARES = f"""
SELECT *, cnt / total AS share, 'Total' || chr(10) || total AS total_label
FROM (SELECT *, CAST(sum(cnt) OVER () AS BIGINT) AS total FROM ({POSTINGS_BY_WORK_TYPE}))
"""

FILTER_CUBE = f"""
SELECT CAST(grouping(work_type, experience_level, remote) AS INTEGER) AS rolled_up, work_type, experience_level, remote,
       count(*) AS postings, count(DISTINCT company) AS company_count, avg(views) AS avg_views
FROM (
    SELECT formatted_work_type AS work_type, formatted_experience_level AS experience_level,
           coalesce(remote_allowed = 1, false) AS remote, {normalize_name("company_name")} AS company, views
    FROM job_postings
)
GROUP BY CUBE (work_type, experience_level, remote)
HAVING count(*) > 0
"""

# The query, measure and sort order of each KPI.
_KPIS = (
    (TOP_TITLES, "cnt", "cnt DESC, title NULLS LAST, industry NULLS LAST"),
    (
        TOP_SALARIES,
        "avg_salary",
        "avg_salary DESC, title NULLS LAST, industry NULLS LAST",
    ),
    (POSTINGS_BY_EMPLOYEE_COUNT, "postings_count", "employee_count NULLS LAST"),
    (POSTINGS_BY_INDUSTRY, "cnt", "cnt DESC, industry NULLS LAST"),
    (POSTINGS_BY_WORK_TYPE, "cnt", "cnt DESC, work_type NULLS LAST"),
)

STACKED_KPIS = "SELECT kpi, position, title, industry, employee_count, work_type, value FROM ({})".format(
    " UNION ALL BY NAME ".join(
        f"SELECT {kpi} AS kpi, row_number() OVER (ORDER BY {order}) AS position, *, CAST({measure} AS DOUBLE) AS value "
        f"FROM ({query})"
        for kpi, (query, measure, order) in enumerate(_KPIS, start=1)
    )
)

EMPTY_KPIS = " UNION ALL ".join(
    f"SELECT {kpi} AS kpi, count(*) = 0 AS is_empty FROM ({query})"
    for kpi, (query, _, _) in enumerate(_KPIS, start=1)
)

LABELLED_TITLE_RANKINGS = f"""
WITH labelled AS (SELECT industry_name, title, max_salary FROM {POSTING_INDUSTRY_JOIN} JOIN industries USING (industry_id)),
measured AS (
    SELECT 'titles' AS ranking, industry_name, title, CAST(count(*) AS DOUBLE) AS value FROM labelled GROUP BY ALL
    UNION ALL
    SELECT 'salaries', industry_name, title, avg(max_salary) FROM labelled WHERE max_salary IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY ranking ORDER BY value DESC, title NULLS LAST, industry_name) AS place
    FROM measured
)
SELECT ranking, industry_name, row_number() OVER (PARTITION BY ranking, industry_name ORDER BY place) AS rank,
       title, value, CASE WHEN place <= 10 THEN place END AS overall_rank
FROM placed
QUALIFY rank <= 10
"""


def kpis_with_summary_sql(
    table_queries: Mapping[str, str], summary_query: str, *labels: str
) -> str:
    """Build SQL for the combined KPIs over `table_queries`, with the `labels` and values of `summary_query` as kpi 0."""
    ctes = ", ".join(
        f"new_{table} AS MATERIALIZED ({query})"
        for table, query in table_queries.items()
    )
    label_columns = ", ".join(labels)
    return f"""
    WITH {ctes}
    SELECT kpi, position, {label_columns}, title, industry, employee_count, work_type, CAST(value AS DOUBLE) AS value
    FROM (
        SELECT 0 AS kpi, row_number() OVER (ORDER BY {label_columns}) AS position, * FROM ({summary_query})
        UNION ALL BY NAME
        FROM (WITH {", ".join(f"{table} AS (FROM new_{table})" for table in table_queries)} {STACKED_KPIS})
    )
    """
