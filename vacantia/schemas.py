"""Explicit schemas for all tables. Types are never inferred from data, and every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
FLAG = BooleanType()
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "job_postings": _build_schema(
        job_id=TEXT,
        company_name=TEXT,
        title=TEXT,
        description=TEXT,
        max_salary=DOUBLE,
        pay_period=TEXT,
        formatted_work_type=TEXT,
        location=TEXT,
        applies=TEXT,
        original_listed_time=TEXT,
        remote_allowed=DOUBLE,
        views=LONG,
        job_posting_url=TEXT,
        application_url=TEXT,
        application_type=TEXT,
        expiry=TEXT,
        closed_time=TEXT,
        formatted_experience_level=TEXT,
        skills_desc=TEXT,
        listed_time=TEXT,
        posting_domain=TEXT,
        sponsored=FLAG,
        work_type=TEXT,
        currency=TEXT,
        compensation_type=TEXT,
    ),
    "benefits": _build_schema(job_id=TEXT, inferred=FLAG, type=TEXT),
    "employee_counts": _build_schema(
        company_id=TEXT, employee_count=LONG, follower_count=LONG, time_recorded=LONG
    ),
    "job_skills": _build_schema(job_id=TEXT, skill_abr=TEXT),
    "companies": _build_schema(
        company_id=TEXT,
        name=TEXT,
        description=TEXT,
        company_size=LONG,
        state=TEXT,
        country=TEXT,
        city=TEXT,
        zip_code=TEXT,
        address=TEXT,
        url=TEXT,
    ),
    "company_industries": _build_schema(company_id=TEXT, industry=TEXT),
    "company_specialities": _build_schema(company_id=TEXT, speciality=TEXT),
    "job_industries": _build_schema(job_id=TEXT, industry_id=TEXT),
    "industries": _build_schema(industry_id=TEXT, industry_name=TEXT),
    "csv_records": _build_schema(
        file_name=TEXT, record_no=LONG, feed=TEXT, delivered_at=INSTANT, record=TEXT
    ),
    "json_documents": _build_schema(
        file_name=TEXT, line_no=LONG, feed=TEXT, delivered_at=INSTANT, document=TEXT
    ),
}

# Each feed is named after its target table.
CSV_FEEDS = ("job_postings", "benefits", "employee_counts", "job_skills")
JSON_FEEDS = (
    "companies",
    "company_industries",
    "company_specialities",
    "job_industries",
)
FEEDS = (*CSV_FEEDS, *JSON_FEEDS)
TYPED_TABLES = (*FEEDS, "industries")

# Tables that are upserted by key. All others are append-only.
MERGE_KEYS = {"job_postings": "job_id", "companies": "company_id"}

# Feeds whose columns are mapped by header name. The others are mapped by position, in schema order.
FEEDS_MAPPED_BY_NAME = ("job_postings",)

# Manually maintained industry dimension: ids and their display labels.
INDUSTRY_LABELS = {
    "IND001": "Technologie",
    "IND002": "Santé",
    "IND003": "Finance",
    "IND004": "Éducation",
    "IND005": "Commerce de détail",
    "IND006": "Construction",
    "IND007": "Transport",
    "IND008": "Services juridiques",
    "IND009": "Médias",
    "IND010": "Énergie",
}


def get_column_names(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()
