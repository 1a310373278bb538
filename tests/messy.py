"""Generate small test tables with dirty data: nulls, duplicates, hot keys, malformed values and inconsistent spellings.

All names, addresses and corrupt files here are synthetic.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime

from vacantia.schemas import get_column_names

SECONDS_PER_DAY = 86_400
START_EPOCH_SECONDS = 1_704_067_200

COMPANY_NAMES = [
    "Acme",
    " ACME ",
    "acme",
    "Acme\t",
    "Acne",
    "Acmé",
    "Bolt",
    "Bolts",
    "olt",
    "ÉOLE",
    "éole ",
    "éol🙂",
    "",
    "  ",
    None,
]
TITLES = [
    "Nurse",
    "nurse ",
    "Cook",
    "Engineer",
    "Zoo keeper",
    "Éditeur",
    "～",
    "🙂",
    "",
    None,
]
SALARIES = [
    None,
    None,
    0.0,
    -0.25,
    -50.0,
    22.5,
    23.5,
    4000.0,
    20_000.0,
    40_000.0,
    89_999.5,
    150_000.0,
    300_000.0,
    9e6,
]
INDUSTRY_IDS = ["IND001", "IND001", "IND002", "IND003", "ind001", "IND999", "", None]


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_job_id() -> str | None:
        return (
            "7"
            if rng.random() < 0.2
            else rng.choice([None, "", " 7", *map(str, range(90))])
        )

    def random_company_id() -> str | None:
        return (
            "c1"
            if rng.random() < 0.3
            else rng.choice([None, "", "C1", *(f"c{n}" for n in range(20))])
        )

    def random_timestamp() -> str | None:
        millis = (
            START_EPOCH_SECONDS
            + rng.randrange(0, 200, 5) * SECONDS_PER_DAY
            + rng.choice([0, 1, SECONDS_PER_DAY - 1])
        ) * 1000
        return rng.choice(
            [
                *[str(millis)] * 6,
                f"{millis}.0",
                f"{millis}\n",
                f"{millis}0",
                "1.71E+12",
                "unknown",
                None,
            ]
        )

    def generate_table(num_rows: int, **columns) -> list[dict]:
        rows = [
            {
                name: spec() if callable(spec) else rng.choice(spec)
                for name, spec in columns.items()
            }
            for _ in range(num_rows)
        ]
        return rows + rng.choices(rows, k=num_rows // 10)

    postings = generate_table(
        300,
        job_id=random_job_id,
        company_name=COMPANY_NAMES,
        title=TITLES,
        description=["x" * 63, "x" * 64, "x" * 64 + "y", "two\nlines", " ", None],
        max_salary=SALARIES,
        pay_period=[
            "YEARLY",
            "YEARLY",
            "HOURLY",
            "MONTHLY",
            "WEEKLY",
            "BIWEEKLY",
            "yearly",
            None,
        ],
        currency=["USD", "USD", "USD", "EUR", None],
        formatted_work_type=[
            "Full-time",
            "Full-time",
            "full-time",
            "Contract",
            "",
            None,
        ],
        work_type=["FULL_TIME", None],
        formatted_experience_level=["Entry", "Senior", None],
        location=["Elm, XA", "elm, xa", None],
        applies=[
            "7",
            "7.0",
            " 3 ",
            "1e2",
            ".5",
            "-2.",
            "NaN",
            "Infinity",
            "1e999",
            "200+",
            "1,204",
            "1d",
            "\t4",
            "",
            None,
        ],
        views=[None, 0, 1, 20, 20, 499, 500, 501],
        remote_allowed=[None, 0.0, -0.0, 1.0, float("nan")],
        sponsored=[None, True, False],
        application_type=["Form", "Quick", None],
        listed_time=random_timestamp,
        expiry=random_timestamp,
        closed_time=lambda: random_timestamp() if rng.random() < 0.3 else None,
    )
    postings += [
        {
            "job_id": "1",
            "title": "Unpaid",
            "max_salary": float("nan"),
            "currency": "USD",
            "pay_period": "YEARLY",
        },
        {
            "job_id": "2",
            "title": "Priceless",
            "max_salary": float("inf"),
            "currency": "USD",
            "pay_period": "YEARLY",
        },
    ]
    return {
        "job_postings": postings,
        "job_industries": generate_table(
            200, job_id=random_job_id, industry_id=INDUSTRY_IDS
        )
        + [
            {"job_id": "1", "industry_id": "IND001"},
            {"job_id": "2", "industry_id": "IND002"},
        ],
        "job_skills": generate_table(
            250,
            job_id=random_job_id,
            skill_abr=[None, "", "ab", "AB", *"cdefghijklmnop"],
        ),
        "benefits": generate_table(
            250,
            job_id=random_job_id,
            inferred=[None, True, False],
            type=[None, "Gym", "gym", "Dental", "Congé", "Eye"],
        ),
        "companies": generate_table(
            25,
            company_id=random_company_id,
            name=[
                name
                for name in COMPANY_NAMES
                if name not in ("Acne", "Bolts", "olt", "éol🙂", "Acme\t")
            ]
            + ["Idle", "Solo"],
            company_size=[None, 1, 2, 7],
            country=["XA", None],
            url=[None, None, None, "", "acme", "a.example", " A.example", "b.example"],
        ),
        "company_industries": generate_table(
            50,
            company_id=random_company_id,
            industry=[None, "", "Care", "care", "Shop"],
        ),
        "company_specialities": generate_table(
            90,
            company_id=random_company_id,
            speciality=[None, " ", "Tax", " TAX", "a, b", *"klmnopqrstuv"],
        ),
        "employee_counts": generate_table(
            150,
            company_id=random_company_id,
            employee_count=[None, -1, 0, 9, 10, 99, 100, 1_000, 10_000, 10**7],
            follower_count=[None, 1, 2],
            time_recorded=lambda: rng.choice(
                [
                    None,
                    -5,
                    10**12,
                    *(
                        START_EPOCH_SECONDS + day * SECONDS_PER_DAY
                        for day in range(0, 200, 10)
                    ),
                ]
            ),
        ),
        "industries": [
            {"industry_id": industry_id, "industry_name": industry_name}
            for industry_id, industry_name in {
                "IND001": "Santé",
                "IND002": "Santé",
                "IND003": "Art, Design",
                "IND004": "Unused",
            }.items()
        ],
        "csv_records": _generate_csv_records(rng, postings),
        "json_documents": _generate_json_documents(rng),
    }


def format_csv_line(fields, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _make_file_rows(
    file_name: str,
    feed: str,
    day: int,
    position_col: str,
    text_col: str,
    start_position: int,
    lines: list[str],
) -> list[dict]:
    delivered_at = datetime(2025, 1, day, tzinfo=UTC)
    return [
        {
            "file_name": file_name,
            "feed": feed,
            "delivered_at": delivered_at,
            position_col: start_position + 2 * index,
            text_col: line,
        }
        for index, line in enumerate(lines)
    ]


def _generate_csv_records(rng: random.Random, postings: list[dict]) -> list[dict]:
    def generate_posting_lines(header: list[str], quote_all: bool = False) -> list[str]:
        lines = [format_csv_line(header, quote_all)]
        for _ in range(12):
            values = rng.choice(postings[:300]) | {
                "job_id": rng.choice(["", "7", "8", "new1", "new2"]),
                "description": rng.choice(
                    ['say "hi", twice\n\nthen \\', '"', '""', ",", "\n", "plain"]
                ),
                "remote_allowed": rng.choice(["", "1.0", "0"]),
                "views": rng.choice(["", "4.0", "2.5", "-2.5", "1e2"]),
                "sponsored": rng.choice(["", "Y", "t", "FALSE", "0"]),
            }
            fields = [values.get(name.strip().lower()) for name in header] + ["surplus"]
            lines.append(
                format_csv_line(
                    fields[: len(header) + rng.choice([0, 0, 0, 1, -1])], quote_all
                )
            )
        return lines

    all_columns = get_column_names("job_postings")
    files = {
        ("p1.csv", "job_postings", 3): generate_posting_lines(all_columns),
        ("p2.csv", "job_postings", 3): generate_posting_lines(
            [f" {name.upper()} " for name in reversed(all_columns)], quote_all=True
        ),
        ("p 3+é.csv", "job_postings", 2): generate_posting_lines(
            ["x", "Title", "", "x", "Pay Period", "job_id", "description"]
        ),
        ("p4.csv", "job_postings", 9): [
            "job_id,title,Title ,views",
            "7,a,b,n/a",
            "8,a,b,1",
        ],
        ("p5.csv", "job_postings", 9): [
            "job_id,max_salary,sponsored",
            "7,1,y",
            '8,"85,000",y',
            "9,NaN,y",
            "9,1,maybe",
        ],
        ("p6.csv", "job_postings", 9): ["job_id"],
        ("b1.csv", "benefits", 1): [
            "anything",
            "1,Y,Gym",
            '"2","","Gym, pool"',
            ",,",
            "3,false, x ",
        ],
        ("b2.csv", "benefits", 1): ["a,b,c", "1,Y,Gym", "2,2,Gym", "3,Y"],
        ("e1.csv", "employee_counts", 2): [
            "a,b,c,d",
            "c1,4.0,6.5,1.7e9",
            'c2,"",-0.5,',
            "c1,4.0,6.5,1.7e9",
        ],
        ("e2.csv", "employee_counts", 20): ["a,b,c,d", "c3,9223372036854775807,+1,.4"],
        ("e3.csv", "employee_counts", 20): [
            "a,b,c,d",
            "c3,1,1,1",
            "c3,9223372036854775808,1,1",
        ],
        ("s1.csv", "job_skills", 1): ["1,IT", "1,IT", '2,"a""b"'],
        ("s2.csv", "job_skills", 1): ["a,b", "1,IT", ""],
        ("s3.csv", "job_skills", 1): ["a,b", "1,IT,"],
        ("other.csv", "something_else", 1): ["a,b", "1,2"],
    }
    return [
        row
        for key, lines in files.items()
        for row in _make_file_rows(
            *key, "record_no", "record", rng.choice([1, 5]), lines
        )
    ]


def _generate_json_documents(rng: random.Random) -> list[dict]:
    edge_cases = [
        "",
        " \t",
        "[]",
        "null",
        '"text"',
        "7",
        "[1, null, [2]]",
        "{}",
        '[{"a": 1}',
        "[{'a': 1}]",
        "<html>",
        "[1] [2]",
    ]
    edge_cases += [
        "1,2",
        "1]",
        '{"a": 1, "a": 2}',
        '[{"a": {"b": 1, "b": 1}}]',
        "[NaN]",
        "[1,]",
        '{"a" 1}',
    ]

    def random_company() -> dict:
        return {
            "company_id": rng.choice([1013, 1013.0, "1013", "c1", "c2", None]),
            rng.choice(["name", "name", "Name"]): rng.choice(
                ['é "q" \\', "1.0", True, None]
            ),
            "company_size": rng.choice([7, 7.0, "7", "7.0", 6.5, -6.5, None]),
            "zip_code": rng.choice([54, "00054", 10.5]),
            "address": rng.choice([{"a": [1, "x"]}, ["x"], ""]),
            "crawl": {"name": "nested"},
        }

    def generate_documents(make_record) -> list[str]:
        return [
            json.dumps(rng.choice([make_record(), [make_record() for _ in range(4)]]))
            for _ in range(6)
        ] + edge_cases

    def make_link_factory(*keys: str):
        return lambda: {
            key: rng.choice([7, 7.0, "7", "IND001", " ", None]) for key in keys
        }

    files = {
        ("c1.jsonl", "companies", 5): generate_documents(random_company),
        ("c2.jsonl", "companies", 5): generate_documents(random_company),
        ("c3.json", "companies", 4): [
            json.dumps([random_company() for _ in range(5)], indent=2)
        ],
        ("ci.jsonl", "company_industries", 1): generate_documents(
            make_link_factory("company_id", "industry")
        ),
        ("cs.jsonl", "company_specialities", 1): [
            *generate_documents(make_link_factory("company_id", "speciality")),
            '[\n{"speciality": "x"}\n]',
        ],
        ("ji.jsonl", "job_industries", 1): generate_documents(
            make_link_factory("job_id", "industry_id")
        ),
        ("other.jsonl", "something_else", 1): ["[{}]", "oops"],
    }
    return [
        row
        for key, lines in files.items()
        for row in _make_file_rows(*key, "line_no", "document", 1, lines)
    ]
