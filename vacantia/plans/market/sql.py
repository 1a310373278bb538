"""DuckDB SQL equivalents of the labour-market queries."""

from vacantia.plans.sql import (
    parse_epoch_millis,
    format_money,
    normalize_name,
    parse_number,
    to_utc_date,
)

_YEARLY_PAY = """
SELECT job_id, max_salary * periods AS pay
FROM job_postings
JOIN (VALUES ('YEARLY', 1), ('MONTHLY', 12), ('BIWEEKLY', 26), ('WEEKLY', 52), ('HOURLY', 2080))
    year(pay_period, periods)
USING (pay_period)
WHERE currency = 'USD' AND max_salary > 0 AND isfinite(max_salary)
"""

_JOB_INDUSTRIES = "SELECT DISTINCT job_id, industry_id AS industry FROM job_industries WHERE industry_id IS NOT NULL"
_JOB_SKILLS = """
SELECT DISTINCT job_id, skill_abr AS skill FROM job_skills WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL
"""

SALARY_LABELS = f"""
SELECT title, pay_period, currency, count(*) AS postings, avg(max_salary) AS avg_salary,
       {format_money("avg_salary")} AS label
FROM job_postings
WHERE isfinite(max_salary)
GROUP BY title, pay_period, currency
"""

YEARLY_PAY_BY_INDUSTRY = f"""
SELECT industry, count(*) AS postings, avg(pay) AS avg_pay,
       quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75
FROM ({_YEARLY_PAY}) JOIN ({_JOB_INDUSTRIES}) USING (job_id)
GROUP BY ALL
"""

SKILL_PAY = f"""
SELECT skill, count(*) AS postings, avg(pay) AS avg_pay, avg(pay) / (SELECT avg(pay) FROM ({_YEARLY_PAY})) AS pay_ratio
FROM ({_YEARLY_PAY}) JOIN ({_JOB_SKILLS}) USING (job_id)
GROUP BY skill
"""

TOP_SKILLS = f"""
WITH posted AS (
    SELECT *, count(*) OVER (PARTITION BY industry) AS industry_jobs
    FROM ({_JOB_INDUSTRIES}) SEMI JOIN job_postings USING (job_id)
)
SELECT industry, skill, count(*) AS jobs, count(*) / industry_jobs AS share,
       row_number() OVER (PARTITION BY industry ORDER BY count(*) DESC, skill) AS rank
FROM posted JOIN ({_JOB_SKILLS}) USING (job_id)
GROUP BY industry, skill, industry_jobs
QUALIFY rank <= 10
"""

SKILL_PAIRS = f"""
WITH skills AS (SELECT *, count(*) OVER (PARTITION BY skill) AS own FROM ({_JOB_SKILLS}))
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs,
       count(*) * (SELECT count(DISTINCT job_id) FROM skills) / (a.own * b.own) AS lift
FROM skills a JOIN skills b ON a.job_id = b.job_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.own, b.own
"""

BENEFIT_COVERAGE = """
WITH kinds AS (
    SELECT job_id, formatted_work_type AS work_type, count(*) OVER (PARTITION BY formatted_work_type) AS all_jobs
    FROM (SELECT DISTINCT job_id, formatted_work_type FROM job_postings WHERE job_id IS NOT NULL)
)
SELECT work_type, type AS benefit, count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) FILTER (NOT inferred) AS stated_jobs, count(DISTINCT job_id) / all_jobs AS share
FROM kinds JOIN benefits USING (job_id)
WHERE type IS NOT NULL
GROUP BY work_type, type, all_jobs
"""

BENEFIT_BUNDLES = """
WITH RECURSIVE offers AS (SELECT DISTINCT job_id, type FROM benefits WHERE job_id IS NOT NULL AND type IS NOT NULL),
subsets(job_id, types) AS (
    SELECT job_id, [type] FROM offers
    UNION ALL
    SELECT job_id, list_append(types, type) FROM subsets JOIN offers USING (job_id) WHERE type > types[-1]
)
SELECT array_to_string(types, '|') AS bundle, CAST(len(types) AS INTEGER) AS bundle_size, count(*) AS jobs,
       count(*) / (SELECT count(DISTINCT job_id) FROM offers) AS support
FROM subsets
GROUP BY types
HAVING 100 * count(*) >= (SELECT count(DISTINCT job_id) FROM offers)
"""

APPLY_RATES = f"""
SELECT application_type, sponsored, count(*) AS postings, count(applied) AS numeric_rows,
       coalesce(sum(applied), 0) AS total_applies, CAST(coalesce(sum(views), 0) AS BIGINT) AS total_views,
       total_applies / nullif(total_views, 0) AS rate
FROM (SELECT *, {parse_number("trim(applies, ' ')")} AS applied FROM job_postings)
GROUP BY application_type, sponsored
"""

MONTHLY_INDUSTRY_TREND = f"""
WITH first_listed AS (
    SELECT job_id, CAST(date_trunc('month', {to_utc_date(f"min({parse_epoch_millis('listed_time')})")}) AS DATE) AS month
    FROM job_postings
    GROUP BY job_id
),
months AS (
    SELECT industry, month, count(*) AS jobs FROM first_listed JOIN ({_JOB_INDUSTRIES}) USING (job_id)
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, coalesce(before.jobs, 0) AS previous_jobs, (now.jobs - before.jobs) / before.jobs AS growth
FROM months now
LEFT JOIN months before ON before.industry = now.industry AND before.month + INTERVAL 1 MONTH = now.month
"""

OPEN_POSTINGS = f"""
WITH spans AS (
    SELECT formatted_work_type, {parse_epoch_millis("listed_time")} AS opens,
           coalesce({parse_epoch_millis("closed_time")}, {parse_epoch_millis("expiry")}) AS closes
    FROM job_postings
),
days AS (
    SELECT *, unnest(generate_series(opens // 86400000, closes // 86400000)) AS day_no FROM spans WHERE opens <= closes
)
SELECT {to_utc_date("day_no * 86400000")} AS day, formatted_work_type AS work_type, count(*) AS open_postings,
       count(*) FILTER (day_no = opens // 86400000) AS new_postings
FROM days
GROUP BY 1, 2
"""

REPOST_RUNS = f"""
WITH listings AS (
    SELECT job_id, {normalize_name("company_name")} AS company, {normalize_name("title")} AS title, location,
           {parse_epoch_millis("listed_time")} AS listed
    FROM job_postings
),
gaps AS (
    SELECT *, listed - lag(listed) OVER (PARTITION BY company, title, location ORDER BY listed) AS gap
    FROM listings
    WHERE COLUMNS(*) IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30 * 86400000::BIGINT)
              OVER (PARTITION BY company, title, location ORDER BY listed) AS run
    FROM gaps
)
SELECT company, title, location, epoch_ms(min(listed)) AS first_listed, epoch_ms(max(listed)) AS last_listed,
       count(DISTINCT job_id) AS postings
FROM numbered
GROUP BY company, title, location, run
HAVING postings > 1
"""

POSTING_SURVIVAL_RATES = f"""
WITH jobs AS (
    SELECT job_id, min({parse_epoch_millis("listed_time")}) AS listing, min({parse_epoch_millis("closed_time")}) AS closing,
           max({parse_epoch_millis("expiry")}) AS expiring
    FROM job_postings
    GROUP BY ALL
),
lives AS (
    SELECT industry, (coalesce(closing, expiring) - listing) // 86400000 AS days, closing
    FROM jobs JOIN ({_JOB_INDUSTRIES}) USING (job_id)
    WHERE coalesce(closing, expiring) >= listing
),
steps AS (
    SELECT industry, days,
           (SELECT count(*) FROM lives WHERE industry = step.industry AND days >= step.days) AS at_risk,
           count(closing) AS closed, count(*) - count(closing) AS expired
    FROM lives step
    GROUP BY industry, days
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY industry ORDER BY days) AS still_open FROM steps
"""
