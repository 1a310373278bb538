"""Tests for loading JSON files, with parser strictness compared against Python's. Malformed documents are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, collect_rows, write_files
from vacantia import Delivery
from vacantia.plans.loading.loads import land_json_documents, load_json_feed
from vacantia.plans.loading.previews import preview_landed_documents
from vacantia.plans.quality.deliveries import json_rejects
from vacantia.schemas import JSON_FEEDS
from vacantia.sources import json_feeds
from vacantia.sources.delivery import read_archived_json_documents

COMPANY_JSON_LINES = """[{"company_id": 1009, "name": "Acme", "company_size": "7"}, {"company_id": "c2", "Name": "Bolt"}]
[{"company_id":

[]
[{"company_id": "c3", "name": "Éole", "company_size": 2.5, "unknown": true}]
"""


def parse_strict_json(document: str):
    """Parse a JSON document, raising ValueError if it is not standard JSON or contains duplicate keys."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    return json.loads(
        document,
        object_pairs_hook=reject_duplicate_keys,
        parse_constant=lambda token: int(token),
    )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_load_rejects_malformed_documents_and_keeps_valid_ones(
    spark, database, tmp_path, request, in_blocks
):
    if in_blocks:
        request.getfixturevalue("read_in_blocks")(40)
    multiline_json = '﻿{\n  "company_id": "c4",\n  "company_size": "6.5"\n}\n'
    folder = write_files(
        tmp_path,
        {"companies_1.jsonl": COMPANY_JSON_LINES, "companies.json": multiline_json},
    )

    companies_df = load_json_feed(spark, folder, database, "companies").select(
        "company_id", "name", "company_size"
    )
    assert_same_rows(
        companies_df,
        [("1009", "Acme", 7), ("c2", None, None), ("c3", "Éole", 3), ("c4", None, 7)],
    )
    assert collect_rows(database.read("companies_rejects")) == [
        ("companies_1.jsonl", 2, "companies", '[{"company_id":', "cut off")
    ]
    landing_df = spark.sql(
        f"SELECT line_no, data:[0].unknown::boolean FROM {database.name}.companies_json"
    )
    assert_same_rows(landing_df, [(1, None), (1, None), (4, None), (5, True)])


def test_each_feed_gets_its_own_landing_table(spark, database, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "job_industries/a.jsonl": '[1, 2]\nnull\n{"a": 1}\n',
            "companies/b.json": "[\n]",
        },
    )
    assert_same_rows(
        land_json_documents(spark, folder, database),
        [
            ("a.jsonl", 1, "job_industries", "array", 2),
            ("a.jsonl", 2, "job_industries", "scalar", None),
            ("a.jsonl", 3, "job_industries", "object", None),
            ("b.json", 1, "companies", "array", 0),
        ],
    )
    assert [database.read(f"{feed}_json").count() for feed in JSON_FEEDS] == [
        1,
        0,
        0,
        3,
    ]


def test_numbers_are_normalized_to_plain_decimal_strings(spark, database, tmp_path):
    numbers = [
        "1013",
        "1013.0",
        "1.013e3",
        "1E22",
        "-1.5e-7",
        "10.50",
        "100.00",
        "0e0",
        "-12e1",
        "1e300",
        "0.000000010",
    ]
    lines = [f'{{"job_id": {number}, "industry_id": "{number}"}}' for number in numbers]
    loaded_df = load_json_feed(
        spark,
        write_files(tmp_path, {"job_industries.jsonl": "\n".join(lines)}),
        database,
        "job_industries",
    )
    expected = {number: format(Decimal(number).normalize(), "f") for number in numbers}
    assert {raw: normalized for normalized, raw in collect_rows(loaded_df)} == expected


@pytest.mark.parametrize("size", ['""', '"large"', "true", "[7]"])
def test_non_numeric_company_size_fails_load(spark, database, tmp_path, size):
    folder = write_files(tmp_path, {"companies.jsonl": f'{{"company_size": {size}}}'})
    with pytest.raises(Exception, match="company_size is not a valid bigint"):
        load_json_feed(spark, folder, database, "companies")
    assert not database.has("companies")


def test_every_non_blank_document_is_landed_or_rejected(spark, messy, database):
    valid, malformed = {}, {}
    for row in generate_messy_tables()["json_documents"]:
        if row["feed"] in JSON_FEEDS and row["document"].strip():
            try:
                valid[row["file_name"], row["line_no"]] = parse_strict_json(
                    row["document"]
                )
            except ValueError:
                malformed[row["file_name"], row["line_no"]] = row["document"]

    landed = preview_landed_documents(spark, messy).collect()
    assert {
        (row.file_name, row.line_no): json.loads(row.data) for row in landed
    } == valid
    rejects = json_rejects(spark, messy, database).collect()
    assert {(row.file_name, row.line_no): row.document for row in rejects} == malformed
    reason_prefixes = {row.document: row.reason.split()[0] for row in rejects}
    expected_prefixes = {
        "<html>": "markup",
        "[1] [2]": "more",
        "[{'a': 1}]": "single",
        '[{"a": 1}': "cut",
        '{"a": 1, "a": 2}': "a",
        '{"a" 1}': "syntax",
    }
    assert expected_prefixes.items() <= reason_prefixes.items()


def test_json_file_can_be_read_as_line_delimited(spark, database, tmp_path, caplog):
    folder = write_files(
        tmp_path,
        {"companies.json": '{"company_id": 1}\n{"company_id"\n{"company_id": 2}\n'},
    )
    companies_df = load_json_feed(
        spark, Delivery(folder, line_delimited=["companies"]), database, "companies"
    )
    assert_same_rows(companies_df.select("company_id"), [("1",), ("2",)])
    assert (
        collect_rows(database.read("companies_rejects").select("line_no")) == [(2,)]
        and "Set 1 malformed" in caplog.text
    )


def test_chunking_preserves_parse_outcomes_and_elements(spark, messy, monkeypatch):
    def parse_and_collect() -> tuple:
        parsed_df = json_feeds.parse_documents(
            read_archived_json_documents(spark, messy)
        )
        landing_df = json_feeds.landed(parsed_df, "feed")
        elements_df = json_feeds.flatten(landing_df).selectExpr(
            "file_name", "line_no", "element_no", "to_json(element)"
        )
        output_dfs = (
            json_feeds.count_outcomes_per_file(parsed_df),
            json_feeds.describe_documents(landing_df),
            json_feeds.rejected(parsed_df),
            elements_df,
        )
        per_document_dfs = json_feeds.to_landing_rows(parsed_df).drop(
            "data"
        ), preview_landed_documents(spark, messy)
        return landing_df.count(), [
            collect_rows(df) for df in (*output_dfs, *per_document_dfs)
        ]

    document_count, unchunked_results = parse_and_collect()
    monkeypatch.setattr(json_feeds, "CHUNK_BYTES", 5)
    monkeypatch.setattr(json_feeds, "DOCUMENT_BYTES", 5)
    chunk_count, chunked_results = parse_and_collect()
    assert chunk_count > document_count
    for actual, expected in zip(chunked_results, unchunked_results, strict=True):
        assert_same_rows(actual, expected)


def test_array_over_variant_limit_loads_but_object_fails_with_file_name(
    spark, database, tmp_path
):
    elements = ",".join(
        f'{{"company_id": {i}, "description": "{"x" * 10_000}"}}' for i in range(14_000)
    )
    folder = write_files(tmp_path, {"companies.json": f"[{elements}]"})
    assert (
        load_json_feed(spark, folder, database, "companies")
        .select("company_id")
        .distinct()
        .count()
        == 14_000
    )
    assert database.read("companies_json").count() == 1

    write_files(tmp_path, {"companies.json": f'{{"all": [{elements}]}}'})
    with pytest.raises(
        Exception, match="companies.json, line 1: the document is too large"
    ):
        load_json_feed(spark, folder, database, "companies")
    assert (
        database.read("companies").count()
        == database.read("companies").distinct().count()
        == 14_000
    )
