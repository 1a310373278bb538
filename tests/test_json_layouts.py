"""Tests for JSON layout detection and parallel reads of large arrays. The malformed files are synthetic."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, write_files
from vacantia.plans.loading.loads import (
    load_json_any_layout,
    load_json_feed,
    load_large_json_arrays,
)
from vacantia.sources import delivery, json_feeds, segments
from vacantia.sources.json_files import JsonFiles

JOB_INDUSTRY_RECORDS = [{"job_id": str(i), "industry_id": "A"} for i in range(12)]
ARRAY = json.dumps(JOB_INDUSTRY_RECORDS)
INDENTED = json.dumps(JOB_INDUSTRY_RECORDS, indent=1)
LINE = json.dumps(JOB_INDUSTRY_RECORDS[0])

MALFORMED_ARRAYS = {
    "cut off": ARRAY[:-9],
    "cut off in a string": ARRAY[:-3],
    "comma at the very end": f"{ARRAY},",
    "comma before the bracket": f"{ARRAY[:-1]},]",
    "comma after the bracket": f"[,{ARRAY[1:]}",
    "two commas": ARRAY.replace("}, ", "},, ", 1),
    "two arrays": f"{ARRAY},{ARRAY}",
    "text after it": f"{ARRAY} ok\n",
    "wrong bracket": f"{ARRAY[:-1]}}}",
    "two stray quotes": ARRAY.replace('"2"', '"2').replace('"9"', '"9'),
    "repeated key": ARRAY.replace('"industry_id"', '"job_id"', 1),
    "not a number": f"{ARRAY[:-1]}, NaN]",
    "an object": LINE,
    "blank": " \n",
}


@pytest.fixture(params=["small", "bulky", "beyond a variant"])
def size(request, spark, monkeypatch):
    """Lower the size limits so tiny files exercise the code paths for tens of megabytes and for gigabytes."""
    if request.param != "small":
        monkeypatch.setattr(delivery, "WHOLE_READ_BYTES", 0)
        monkeypatch.setattr(segments, "SEGMENT_BYTES", 50)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    if request.param == "beyond a variant":
        monkeypatch.setattr(json_feeds, "DOCUMENT_BYTES", 200)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_layout_is_detected_from_content_only(spark, database, tmp_path, size):
    # File name -> (content, (layout, landed documents, rejected documents, rows, first rejected line)).
    files = {
        "two good lines": (f'{LINE}\n{{"job_id"\n{LINE}\n', ("lines", 2, 1, 2, 2)),
        "broken first line": (
            '[{"job_id": "1\n\n' + f"[{LINE}, {LINE}]\r\n" * 9,
            ("lines", 9, 1, 18, 1),
        ),
        "scalars": ("1234567\n" * 40, ("lines", 40, 0, 0, None)),
        "indented": (f"{INDENTED}\n", ("whole", 1, 0, 12, None)),
        "one line": (f"﻿{ARRAY}", ("whole", 1, 0, 12, None)),
        "lone object": ('\n{\n"job_id": 1\n}\n\n', ("whole", 1, 0, 1, None)),
        "cut off line": (f"{ARRAY[:-5]}\n", ("lines", 0, 1, 0, 1)),
        "array with a broken line": (
            "[\n" + f"{LINE},\n" * 8 + f"oops,\n{LINE}\n]\n",
            ("lines", 1, 11, 1, 1),
        ),
        "blank": ("\n \n", ("lines", 0, 0, 0, None)),
    }
    folder = write_files(
        tmp_path,
        {f"job_industries/{name}.json": text for name, (text, _) in files.items()},
    )
    assert_same_rows(
        load_json_any_layout(spark, folder, database),
        [
            ("job_industries", f"{name}.json", *expected)
            for name, (_, expected) in files.items()
        ],
    )
    tables = ("job_industries", "job_industries_json", "job_industries_rejects")
    assert [database.read(table).count() for table in tables] == [46, 55, 14]
    assert database.has("job_industries_json_chunks") == (size == "beyond a variant")


def test_default_load_accepts_json_lines_but_rejects_entire_malformed_multiline_document(
    spark, tmp_path, size
):
    files = {
        "lines.json": f'{LINE}\n{{"job_id"\n' + f"{LINE}\n" * 9,
        "damaged.json": f"[\n{ARRAY}\n{ARRAY}\n",
    }
    folder = write_files(
        tmp_path, {f"job_industries/{name}": text for name, text in files.items()}
    )
    parsed_df = JsonFiles(spark, folder, "job_industries").parsed_documents()
    assert_same_rows(
        parsed_df.groupBy("file_name", "outcome").count(),
        [
            ("lines.json", "landed", 10),
            ("lines.json", "rejected", 1),
            ("damaged.json", "rejected", 1),
        ],
    )


@pytest.mark.parametrize("size", ["small", "bulky"], indirect=True)
def test_ignores_delimiters_inside_strings_and_rejects_malformed_files(
    spark, database, tmp_path, size
):
    rng = random.Random(6)

    def random_text() -> str:
        return "".join(rng.choices('[]{},,""\\\\ \né🙂', k=rng.randrange(12)))

    elements = [
        {
            "job_id": random_text(),
            "industry_id": random_text(),
            "more": [[random_text(), {}], 1],
        }
        for _ in range(25)
    ]
    elements += [None, 7, [1, [2, 3]], "a, b", {"job_id": "," * 150}]
    valid_files = {
        "packed.json": json.dumps(elements, separators=(",", ":"), ensure_ascii=False),
        "indented.json": f"﻿ \n{json.dumps(elements, indent=1)}\n\n",
        "empty.json": "[ ]",
    }
    folder = write_files(
        tmp_path,
        {
            f"job_industries/{name}": text
            for name, text in (valid_files | MALFORMED_ARRAYS).items()
        },
    )
    (tmp_path / "job_industries/packed.json.gz").write_bytes(
        gzip.compress(valid_files["packed.json"].encode())
    )

    loaded_df = load_large_json_arrays(spark, folder, database)
    objects = (element if isinstance(element, dict) else {} for element in elements)
    expected_rows = [(obj.get("job_id"), obj.get("industry_id")) for obj in objects]
    file_names = ("packed.json", "indented.json", "packed.json.gz")
    assert_same_rows(
        loaded_df.drop("feed"),
        [
            (name, i, *row)
            for name in file_names
            for i, row in enumerate(expected_rows, start=1)
        ],
    )
    assert_same_rows(database.read("job_industries"), expected_rows * 3)
    assert {
        row.file_name for row in database.read("job_industries_rejects").collect()
    } == MALFORMED_ARRAYS.keys()
    assert database.read("companies").isEmpty()


def test_array_within_variant_size_limit_is_stored_as_one_document(
    spark, database, tmp_path
):
    elements = ",".join(
        f'{{"company_id": {i}, "description": "{"x" * 10_000}"}}' for i in range(1_800)
    )
    load_json_feed(
        spark,
        write_files(tmp_path, {"companies.json": f"[{elements}]"}),
        database,
        "companies",
    )
    assert collect_rows(
        database.read("companies_json").select(F.expr("data:[1799].company_id::int"))
    ) == [(1_799,)]
