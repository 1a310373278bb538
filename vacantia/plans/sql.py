"""DuckDB SQL fragments shared by queries in several packages."""

DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def normalize_name(column: str) -> str:
    """Trim spaces and lowercase. The space is explicit as DuckDB's default trim also removes non-breaking spaces."""
    return f"lower(trim({column}, ' '))"


def parse_number(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {DECIMAL_PATTERN}) AND isfinite({value}) THEN {value} END"


def parse_epoch_millis(column: str) -> str:
    return rf"CASE WHEN regexp_full_match({column}, '[0-9]{{13}}(\.0)?') THEN CAST(left({column}, 13) AS BIGINT) END"


def to_utc_date(millis: str) -> str:
    return f"CAST(epoch_ms({millis}) AS DATE)"


def format_money(amount: str) -> str:
    return f"format('{{:,}}', CAST(round_even({amount}, 0) AS BIGINT))"


POSTING_INDUSTRY_JOIN = "job_postings JOIN job_industries USING (job_id)"

LATEST_SNAPSHOTS = """
SELECT company_id, employee_count, follower_count, time_recorded
FROM employee_counts
WHERE company_id IS NOT NULL AND employee_count IS NOT NULL AND time_recorded IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company_id ORDER BY time_recorded DESC, employee_count DESC, follower_count DESC NULLS LAST
) = 1
"""

ORDER_BY_VIEWS_DESC = """
views DESC NULLS LAST, closed_time DESC NULLS LAST, max_salary DESC NULLS LAST,
title NULLS LAST, company_name NULLS LAST
"""
