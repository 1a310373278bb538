"""DuckDB SQL equivalents of the loads and merges, run against an archived delivery."""

from pyspark.sql.types import StructField

from vacantia.plans.sql import (
    DECIMAL_PATTERN,
    ORDER_BY_VIEWS_DESC,
    normalize_name,
    parse_number,
)
from vacantia.schemas import (
    FEEDS_MAPPED_BY_NAME,
    INDUSTRY_LABELS,
    JSON_FEEDS,
    SCHEMAS,
    get_column_names,
)

_FIELDS = """list_transform(
    regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
)"""


def _listed(feed: str) -> str:
    return ", ".join(f'"{name}"' for name in get_column_names(feed))


def _cast_field_sql(expr: str, field: StructField) -> str:
    return {
        "string": expr,
        "double": parse_number(expr),
        "bigint": f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) "
        f"THEN try_cast(round(try_cast({expr} AS DECIMAL(38, 18))) AS BIGINT) END",
        "boolean": f"CASE WHEN lower({expr}) IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN lower({expr}) IN ('false', 'f', 'no', 'n', '0') THEN false END",
    }[field.dataType.simpleString()]


def split_records_sql(feed: str) -> str:
    """Build a query that splits each CSV record into `fields` and adds its file's `header`."""
    return f"""
    SELECT *, record_no = min(record_no) OVER file AS is_header,
           list_transform(first(fields) OVER file, lambda name: {normalize_name("name")}) AS header
    FROM (SELECT *, {_FIELDS} AS fields FROM csv_records WHERE feed = '{feed}')
    WINDOW file AS (PARTITION BY file_name ORDER BY record_no)
    """


def typed_records_sql(feed: str) -> str:
    """Build a query that casts each CSV record to typed columns and flags invalid records as `bad`."""
    map_by_name = feed in FEEDS_MAPPED_BY_NAME
    field_exprs = {
        field: f"nullif(fields[{f'list_position(header, {field.name!r})' if map_by_name else position}], '')"
        for position, field in enumerate(SCHEMAS[feed], start=1)
    }
    columns = ", ".join(
        f'{_cast_field_sql(expr, field)} AS "{field.name}"'
        for field, expr in field_exprs.items()
    )
    cast_failures = [
        f"({expr} IS NOT NULL AND {_cast_field_sql(expr, field)} IS NULL)"
        for field, expr in field_exprs.items()
    ]
    known_columns = (
        f"list_filter(header, lambda name: name IN {tuple(get_column_names(feed))})"
    )
    is_bad_header = (
        f"len({known_columns}) > len(list_distinct({known_columns}))"
        if map_by_name
        else "false"
    )
    is_bad_record = " OR ".join(
        cast_failures
        if map_by_name
        else [*cast_failures, f"len(fields) <> {len(field_exprs)}"]
    )
    return f"""
    SELECT *, {columns}, CASE WHEN is_header THEN {is_bad_header} ELSE {is_bad_record} END AS bad FROM ({split_records_sql(feed)})
    """


def accepted_records_sql(feed: str) -> str:
    return f"""
    SELECT * FROM ({typed_records_sql(feed)}) QUALIFY NOT is_header AND NOT bool_or(bad) OVER (PARTITION BY file_name)
    """


def accepted_rows_sql(feed: str, *lineage_columns: str) -> str:
    return f"SELECT {', '.join([*lineage_columns, _listed(feed)])} FROM ({accepted_records_sql(feed)})"


# DuckDB's parser also accepts NaN, trailing commas and duplicate keys. Detect the first two after masking string
# literals, and detect duplicate keys by checking whether object members outnumber the distinct paths.
PARSED_DOCUMENTS = rf"""
SELECT *, CASE WHEN landed THEN json_type(document) END AS kind,
       CASE kind WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                 WHEN 'OBJECT' THEN [CAST(document AS JSON)] END AS items
FROM (
    SELECT *, trim(document, ' ' || chr(9) || chr(10) || chr(13)) = '' AS blank,
           json_valid(document)
           AND NOT regexp_matches(regexp_replace(document, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]')
           AND (SELECT count(*) = count(DISTINCT (parent, key))
                FROM json_tree(CASE WHEN json_valid(document) THEN document ELSE '0' END)) AS landed
    FROM json_documents
    WHERE feed IN {JSON_FEEDS}
)
"""

ELEMENTS = f"""
SELECT feed, file_name, delivered_at, line_no, unnest(range(len(items))) AS element_no, unnest(items) AS element
FROM ({PARSED_DOCUMENTS})
"""


def json_type_sql(expr: str) -> str:
    return f"""CASE json_type({expr}) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def flatten_json_sql(feed: str, *lineage_columns: str) -> str:
    def extract_field_sql(field: StructField) -> str:
        path = f"'$.{field.name}'"
        raw_expr = f"json_extract_string(element, {path})"
        text_expr = rf"CASE WHEN json_type(element, {path}) = 'DOUBLE' THEN regexp_replace({raw_expr}, '\.0$', '') ELSE {raw_expr} END"
        return f'{_cast_field_sql(text_expr, field)} AS "{field.name}"'

    return f"SELECT {', '.join([*lineage_columns, *map(extract_field_sql, SCHEMAS[feed])])} FROM ({ELEMENTS}) WHERE feed = '{feed}'"


def _merge_sql(table: str, merge_key: str, changes_sql: str, tiebreaker: str) -> str:
    return f"""
    WITH winners AS (
        SELECT {_listed(table)} FROM ({changes_sql}) WHERE {merge_key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {merge_key} ORDER BY delivered_at DESC, file_name DESC, {tiebreaker}) = 1
    )
    SELECT *, 'kept' AS action FROM {table} ANTI JOIN winners USING ({merge_key})
    UNION ALL
    SELECT *, CASE WHEN {merge_key} IN (SELECT {merge_key} FROM {table}) THEN 'replaced' ELSE 'inserted' END FROM winners
    """


BENEFIT_RECORDS = accepted_rows_sql("benefits", "file_name", "record_no")
EMPLOYEE_COUNT_RECORDS = accepted_rows_sql("employee_counts", "file_name", "record_no")
JOB_POSTING_RECORDS = accepted_rows_sql("job_postings", "file_name", "record_no")
SKILLS_WITH_DELIVERY = (
    f"SELECT * FROM job_skills UNION ALL {accepted_rows_sql('job_skills')}"
)

RAGGED_POSTINGS = f"""
SELECT file_name, record_no, len(header) AS header_fields, len(fields) AS record_fields, job_id, title
FROM ({accepted_records_sql("job_postings")})
WHERE len(header) <> len(fields)
"""

QUOTED_DESCRIPTIONS = f"""
SELECT file_name, record_no, job_id, description
FROM ({typed_records_sql("job_postings")})
WHERE NOT is_header AND regexp_matches(description, '[,"' || chr(10) || ']')
"""

DOCUMENT_OUTCOMES = f"""
SELECT feed, file_name, count(*) AS documents, count(*) FILTER (blank) AS blank, count(*) FILTER (landed) AS landed,
       count(*) FILTER (NOT blank AND NOT landed) AS rejected, CAST(coalesce(sum(len(items)), 0) AS BIGINT) AS flattened
FROM ({PARSED_DOCUMENTS})
GROUP BY feed, file_name
"""

DOCUMENT_ELEMENTS = f"SELECT file_name, line_no, element_no, {json_type_sql('element')} AS json_type FROM ({ELEMENTS})"

COMPANIES_WITH_LINEAGE = flatten_json_sql(
    "companies", "file_name", "line_no", "element_no"
)
FLATTENED_COMPANIES = flatten_json_sql("companies")
FLATTENED_COMPANY_INDUSTRIES = flatten_json_sql("company_industries")
FLATTENED_COMPANY_SPECIALITIES = flatten_json_sql("company_specialities")
FLATTENED_JOB_INDUSTRIES = flatten_json_sql("job_industries")

INDUSTRY_LINKS = f"""
SELECT labels.*, count(links.industry_id) AS links
FROM (VALUES {", ".join(map(str, INDUSTRY_LABELS.items()))}) labels(industry_id, industry_name)
LEFT JOIN job_industries links ON links.industry_id = labels.industry_id
GROUP BY ALL
"""

MERGED_JOB_POSTINGS = _merge_sql(
    "job_postings", "job_id", accepted_records_sql("job_postings"), "record_no DESC"
)
MERGED_COMPANIES = _merge_sql(
    "companies",
    "company_id",
    flatten_json_sql("companies", "delivered_at", "file_name", "line_no", "element_no"),
    "line_no DESC, element_no DESC",
)

_TRACKED_COLUMNS = "company_name, title, max_salary, closed_time"

POSTING_VERSIONS = f"""
WITH sightings AS (
    SELECT job_id, {_TRACKED_COLUMNS}, make_timestamp(epoch_us(delivered_at)) AS delivered_at, file_name, record_no
    FROM ({accepted_records_sql("job_postings")})
    UNION ALL
    SELECT job_id, {_TRACKED_COLUMNS}, NULL, NULL, NULL
    FROM job_postings
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {ORDER_BY_VIEWS_DESC}) = 1
),
compared AS (
    SELECT *, row_number() OVER seen AS place, ({_TRACKED_COLUMNS}) IS DISTINCT FROM lag(({_TRACKED_COLUMNS})) OVER seen AS opens
    FROM sightings
    WHERE job_id IS NOT NULL
    WINDOW seen AS (PARTITION BY job_id ORDER BY delivered_at NULLS FIRST, file_name, record_no)
)
SELECT job_id, version, {_TRACKED_COLUMNS}, first(delivered_at ORDER BY place) AS valid_from,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY place) AS version FROM compared)
GROUP BY job_id, version, {_TRACKED_COLUMNS}
"""
