"""DuckDB SQL equivalents of the employer plans."""

from vacantia.plans.sql import (
    LATEST_SNAPSHOTS,
    parse_epoch_millis,
    normalize_name,
    to_utc_date,
)

_NAME_MATCH_CONDITION = f"{normalize_name('name')} = {normalize_name('company_name')}"

_POSTINGS_WITH_COMPANY = f"""
SELECT *, (SELECT min(company_id) FROM companies WHERE {_NAME_MATCH_CONDITION}) AS company_id FROM job_postings
"""

NAME_MATCHES = f"""
WITH used AS (
    SELECT {normalize_name("company_name")} AS name_key, count(*) AS postings, count(DISTINCT company_name) AS spellings
    FROM job_postings
    WHERE company_name IS NOT NULL
    GROUP BY ALL
)
SELECT used.*, count(DISTINCT company_id) AS company_ids,
       ['unmatched', 'unique', 'ambiguous'][least(company_ids, 2) + 1] AS status
FROM used LEFT JOIN companies ON {normalize_name("name")} = name_key
GROUP BY name_key, postings, spellings
"""

# DuckDB's levenshtein counts bytes, so it only prefilters pairs; character edit distance is checked explicitly.
NEAR_MATCHES = f"""
WITH known AS (SELECT DISTINCT {normalize_name("name")} AS company_name FROM companies WHERE trim(name, ' ') <> ''),
used AS (SELECT {normalize_name("company_name")} AS posting_name, count(*) AS postings FROM job_postings GROUP BY ALL),
close AS (
    SELECT posting_name, company_name, postings, length(posting_name) AS a, length(company_name) AS b
    FROM used JOIN known ON levenshtein(posting_name, company_name) <= 4
    WHERE posting_name <> '' AND posting_name NOT IN (SELECT company_name FROM known)
)
SELECT posting_name, company_name, postings
FROM close
WHERE abs(a - b) <= 1 AND list_bool_or([
    left(posting_name, cut) = left(company_name, cut)
    AND substr(posting_name, cut + 1 + CAST(a >= b AS INT)) = substr(company_name, cut + 1 + CAST(b >= a AS INT))
    FOR cut IN range(greatest(a, b))
])
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE traits AS (
    SELECT company_id, 'name' AS kind, {normalize_name("name")} AS trait FROM companies
    UNION
    SELECT company_id, 'url', {normalize_name("url")} FROM companies
),
links AS (
    SELECT DISTINCT one.company_id, other.company_id AS neighbour
    FROM traits one JOIN traits other USING (kind, trait)
    WHERE trait <> '' AND other.company_id IS NOT NULL
),
reach(company_id, reached) AS (
    SELECT company_id, company_id FROM companies WHERE company_id IS NOT NULL
    UNION
    SELECT reach.company_id, neighbour FROM reach JOIN links ON links.company_id = reached
)
SELECT company_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

POSTINGS_BY_HEADCOUNT_BAND = f"""
SELECT CAST(CASE WHEN employee_count < 10 THEN 0 WHEN employee_count < 100 THEN 10 WHEN employee_count < 1000 THEN 100
                 WHEN employee_count < 10000 THEN 1000 WHEN employee_count >= 10000 THEN 10000
            END AS BIGINT) AS band_from,
       count(*) AS postings
FROM ({_POSTINGS_WITH_COMPANY}) LEFT JOIN ({LATEST_SNAPSHOTS}) USING (company_id)
GROUP BY ALL
"""

HEADCOUNT_AT_LISTING = f"""
WITH listings AS (SELECT *, {parse_epoch_millis("listed_time")} // 1000 AS second FROM ({_POSTINGS_WITH_COMPANY})),
snapshots AS (
    SELECT company_id, time_recorded, max(employee_count) AS employee_count
    FROM employee_counts
    WHERE employee_count IS NOT NULL AND time_recorded IS NOT NULL
    GROUP BY ALL
)
SELECT job_id, listed_time, listings.company_id, employee_count, time_recorded
FROM listings ASOF LEFT JOIN snapshots ON listings.company_id = snapshots.company_id AND second >= time_recorded
"""

HEADCOUNT_GROWTH = f"""
WITH month_ends AS (
    SELECT company_id, CAST(date_trunc('month', {to_utc_date("time_recorded * 1000")}) AS DATE) AS month,
           first(employee_count ORDER BY time_recorded DESC, employee_count DESC) AS employee_count
    FROM employee_counts
    WHERE company_id IS NOT NULL AND employee_count IS NOT NULL AND time_recorded BETWEEN 0 AND 9999999999
    GROUP BY ALL
)
SELECT now.*, before.employee_count AS previous_count,
       CASE WHEN previous_count > 0 THEN (now.employee_count - previous_count) / previous_count END AS growth
FROM month_ends now
LEFT JOIN month_ends before ON before.company_id = now.company_id AND before.month + INTERVAL 1 MONTH = now.month
"""

COMPANY_PROFILES = f"""
SELECT profile.*,
       (SELECT employee_count FROM ({LATEST_SNAPSHOTS}) WHERE company_id = profile.company_id) AS employee_count,
       (SELECT count(DISTINCT industry) FROM company_industries
        WHERE company_id = profile.company_id) AS industry_count,
       (SELECT count(DISTINCT speciality) FROM company_specialities
        WHERE company_id = profile.company_id) AS speciality_count,
       (SELECT count(DISTINCT job_id)
        FROM companies JOIN job_postings ON {normalize_name("companies.name")} = {normalize_name("company_name")}
        WHERE company_id = profile.company_id) AS postings
FROM (SELECT company_id, min(name) AS name FROM companies WHERE company_id IS NOT NULL GROUP BY ALL) profile
"""


def _listed(value_expr: str, child_table: str) -> str:
    agg_expr = f"string_agg(DISTINCT {value_expr}, '|' ORDER BY {value_expr})"
    return f"(SELECT coalesce({agg_expr}, '') FROM {child_table} WHERE job_id = posting.job_id)"


POSTING_PROFILES = f"""
SELECT job_id, title, company_id,
       {_listed("coalesce(industry_name, industry_id)", "job_industries LEFT JOIN industries USING (industry_id)")}
           AS industry_names,
       {_listed("skill_abr", "job_skills")} AS skills,
       {_listed("type", "benefits")} AS benefit_types
FROM ({_POSTINGS_WITH_COMPANY}) posting
"""

POSTINGS_BY_COMPANY_INDUSTRY = f"""
SELECT industry, count(DISTINCT companies.company_id) AS company_count, count(DISTINCT job_id) AS postings
FROM company_industries
LEFT JOIN companies ON companies.company_id = company_industries.company_id
LEFT JOIN job_postings ON {_NAME_MATCH_CONDITION}
WHERE industry IS NOT NULL
GROUP BY ALL
"""

TOP_SPECIALITIES = f"""
SELECT *, row_number() OVER (PARTITION BY industry ORDER BY company_count DESC, speciality) AS rank
FROM (
    SELECT industry, {normalize_name("speciality")} AS speciality, count(DISTINCT company_id) AS company_count
    FROM company_industries JOIN company_specialities USING (company_id)
    GROUP BY 1, 2
)
WHERE industry IS NOT NULL AND speciality <> ''
QUALIFY rank <= 10
"""

RESOLVED_EMPLOYERS = f"""
WITH candidates AS (
    SELECT company_id, nullif({normalize_name("name")}, '') AS name, {normalize_name("url")} AS place,
           split_part(if(contains(place, '://'), place[strpos(place, '://') + 3:], place), '/', 1) AS site,
           nullif(if(starts_with(site, 'www.'), site[5:], site), '') AS host
    FROM companies
    WHERE company_id IS NOT NULL
),
postings AS MATERIALIZED (
    SELECT job_id, company_name, row_number() OVER () AS number, {normalize_name("company_name")} AS written,
           {normalize_name("posting_domain")} AS domain
    FROM job_postings
),
judged AS (
    SELECT number, company_id, domain = host OR ends_with(domain, '.' || host) AS fits,
           CASE WHEN written = name AND fits THEN 1 WHEN written = name THEN 2 WHEN fits THEN 3
                WHEN posting_name IS NOT NULL THEN 4 END AS rule
    FROM postings CROSS JOIN candidates
    LEFT JOIN ({NEAR_MATCHES}) near ON posting_name = written AND near.company_name = name
),
best AS (
    SELECT number, rule, min(company_id) AS company_id, count(DISTINCT company_id) AS candidates
    FROM judged
    WHERE rule IS NOT NULL
    GROUP BY number, rule
    QUALIFY rule = min(rule) OVER (PARTITION BY number)
)
SELECT job_id, company_name, company_id,
       coalesce(['name_and_host', 'name', 'host', 'typo'][rule], 'none') AS matched_by,
       coalesce(candidates, 0) AS candidates
FROM postings LEFT JOIN best USING (number)
"""

# (filter, sort order, page number) for each default request.
_REQUESTS = (
    ("true", "postings DESC", 0),
    ("contains(lower(name), 'société')", "employee_count", 0),
    ("postings BETWEEN 2 AND 50 AND employee_count >= 100", "name DESC", 1),
)

COMPANY_PAGES = f"WITH profiles AS MATERIALIZED ({COMPANY_PROFILES}) " + " UNION ALL ".join(
    f"""
    SELECT {request_id} AS request, row_number() OVER (ORDER BY {order} NULLS LAST, company_id) AS position, *,
           count(*) OVER () AS matching
    FROM profiles
    WHERE {condition}
    QUALIFY (position - 1) // 10 = {page}
    """ for request_id, (condition, order, page) in enumerate(_REQUESTS, start=1)
)
