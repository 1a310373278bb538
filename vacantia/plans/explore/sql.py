"""DuckDB SQL equivalents of the exploration plans that have exact results."""

from vacantia.plans.sql import (
    POSTING_INDUSTRY_JOIN,
    parse_epoch_millis,
    format_money,
    normalize_name,
    parse_number,
)

_SAMPLE_PREDICATE = "left(md5(job_id), 8) < '4ccccccc'"
_APPLIES = parse_number("trim(applies, ' ')")
_MOST_VIEWED_ORDER = "views DESC NULLS LAST, job_id NULLS LAST, title NULLS LAST"

SKILLS_BY_LOCATION = """
SELECT location, skill_abr AS skill, count(*) AS postings, CAST(sum(views) AS BIGINT) AS views
FROM job_postings JOIN job_skills USING (job_id)
GROUP BY ALL
"""

COMPANIES_BY_COUNTRY = """
SELECT country, count(*) AS company_rows, count(DISTINCT company_id) AS company_ids FROM companies GROUP BY ALL
"""

SAMPLED_JOBS = f"SELECT * FROM job_postings WHERE {_SAMPLE_PREDICATE}"

SAMPLED_LINKED_ROWS = f"""
SELECT job_id,
       (SELECT count(*) FROM job_postings WHERE job_id = ids.job_id) AS posting_rows,
       (SELECT count(*) FROM job_industries WHERE job_id = ids.job_id) AS industry_rows,
       (SELECT count(*) FROM job_skills WHERE job_id = ids.job_id) AS skill_rows,
       (SELECT count(*) FROM benefits WHERE job_id = ids.job_id) AS benefit_rows
FROM (
    SELECT job_id FROM job_postings UNION SELECT job_id FROM job_industries
    UNION SELECT job_id FROM job_skills UNION SELECT job_id FROM benefits
) ids
WHERE {_SAMPLE_PREDICATE}
"""

POSTINGS_PAGE = """
SELECT row_number() OVER (
           ORDER BY max_salary DESC, job_id NULLS LAST, title NULLS LAST, company_name NULLS LAST, location NULLS LAST
       ) AS position,
       job_id, title, company_name AS company, location, max_salary
FROM job_postings
WHERE max_salary BETWEEN 40000 AND 150000
QUALIFY position BETWEEN 21 AND 40
ORDER BY position
"""

COMPANIES_PAGE = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, company) AS position, *
FROM (SELECT {normalize_name("company_name")} AS company, count(*) AS cnt FROM job_postings GROUP BY ALL)
WHERE company IS NOT NULL
QUALIFY position BETWEEN 21 AND 40
ORDER BY position
"""

ALL_POSTINGS = "SELECT * FROM job_postings"

POSTING_HEADLINES = "SELECT job_id, title, company_name AS company, formatted_work_type AS work_type FROM job_postings"

SALARIED_POSTINGS = """
SELECT job_id, title, max_salary, pay_period, currency FROM job_postings WHERE max_salary IS NOT NULL
"""

POSTINGS_IN_SALARY_RANGE = (
    f"{SALARIED_POSTINGS} AND max_salary BETWEEN 40000 AND 150000"
)

POSTINGS_WITH_INDUSTRIES = f"SELECT job_id, title, industry_id AS industry, count(*) AS pairs FROM {POSTING_INDUSTRY_JOIN} GROUP BY ALL"

SNAPSHOTS_WITH_COMPANY = """
SELECT *
FROM employee_counts
LEFT JOIN (SELECT company_id, min(name) AS name, count(*) AS company_rows FROM companies GROUP BY ALL)
    USING (company_id)
"""

COMPANIES_WITH_POSTINGS = f"""
SELECT company_id, name,
       (SELECT count(*) FROM job_postings WHERE {normalize_name("company_name")} = {normalize_name("name")}) AS postings
FROM companies
"""

LABELLED_INDUSTRY_LINKS = """
SELECT job_id, industry_id, industry_name FROM job_industries JOIN industries USING (industry_id)
"""

POSTINGS_BY_TYPE_AND_LEVEL = """
SELECT formatted_work_type AS work_type, formatted_experience_level AS experience_level, count(*) AS cnt
FROM job_postings
GROUP BY 1, 2
"""

SALARIES_BY_LOCATION = (
    "SELECT location, count(max_salary) AS salaries FROM job_postings GROUP BY ALL"
)

MEAN_SALARY_BY_PERIOD = """
SELECT pay_period, currency, avg(max_salary) AS avg_salary FROM job_postings WHERE isfinite(max_salary) GROUP BY ALL
"""

LABELLED_PERIOD_MEANS = f"""
SELECT pay_period, currency, {format_money("avg(max_salary)")} AS salary_label,
       'Total' || chr(10) || count(*) AS total_label
FROM job_postings
WHERE isfinite(max_salary)
GROUP BY ALL
"""

POSTING_TOTAL = "SELECT count(*) AS total FROM job_postings"

VIEWS_DISTRIBUTION = """
SELECT least(views // 20, 24) + 1 AS bin, CAST(least(views // 20, 24) * 20 AS DOUBLE) AS bin_from, count(*) AS cnt
FROM job_postings
WHERE views BETWEEN 0 AND 500
GROUP BY ALL
ORDER BY bin
"""

MOST_VIEWED_POSTINGS = f"SELECT job_id, title, views FROM job_postings ORDER BY {_MOST_VIEWED_ORDER} LIMIT 10"

MOST_VIEWED_PER_WORK_TYPE = f"""
SELECT formatted_work_type AS work_type, job_id, title, views,
       row_number() OVER (PARTITION BY formatted_work_type ORDER BY {_MOST_VIEWED_ORDER}) AS rank
FROM job_postings
QUALIFY rank <= 10
"""

POSTINGS_BY_LOCATION = """
SELECT location, count(*) AS cnt FROM job_postings GROUP BY ALL ORDER BY cnt DESC, location NULLS LAST
"""

COMPANIES_BY_SIZE = "SELECT company_size, count(*) AS cnt FROM companies GROUP BY ALL ORDER BY company_size NULLS LAST"

COMPANY_NAME_SPELLINGS = f"""
SELECT company_name, count(*) AS cnt, {normalize_name("company_name")} AS name_key FROM job_postings GROUP BY company_name
"""

LISTING_TIMES = f"""
SELECT * FROM (
    SELECT job_id, {parse_epoch_millis("listed_time")} AS listed_time, {parse_epoch_millis("expiry")} AS expiry FROM job_postings
)
WHERE listed_time IS NOT NULL AND expiry IS NOT NULL
"""

VIEWS_AS_DOUBLES = "SELECT job_id, CAST(views AS DOUBLE) AS views FROM job_postings"

APPLIES_AS_NUMBERS = f"SELECT applies, count(*) AS cnt, {_APPLIES} AS number FROM job_postings GROUP BY applies"

POSTING_ENGAGEMENT = f"SELECT job_id, coalesce(views, 0) AS views, coalesce({_APPLIES}, 0) AS applies FROM job_postings"

STATED_BENEFITS = """
SELECT type AS benefit, count(*) AS pairs, count(*) FILTER (stated AND type IS NOT NULL) AS stated_pairs,
       'raw.benefits' AS source
FROM job_postings
JOIN (SELECT *, bool_or(NOT inferred) OVER (PARTITION BY job_id, type) AS stated FROM benefits) USING (job_id)
GROUP BY ALL
"""
