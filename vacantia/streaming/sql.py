"""DuckDB SQL for the expected results of the streaming jobs once all input has been processed."""

from vacantia.plans.sql import (
    LATEST_SNAPSHOTS,
    POSTING_INDUSTRY_JOIN,
    parse_epoch_millis,
    to_utc_date,
)

INDUSTRY_COUNTS = f"""
SELECT industry_id AS industry, count(*) AS cnt, avg(max_salary) AS avg_salary FROM {POSTING_INDUSTRY_JOIN} GROUP BY ALL
"""

DAILY_POSTINGS = f"""
SELECT {to_utc_date(parse_epoch_millis("listed_time"))} AS day, formatted_work_type AS work_type, count(DISTINCT job_id) AS jobs
FROM job_postings
WHERE job_id IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2
"""

LATEST_HEADCOUNT = LATEST_SNAPSHOTS
