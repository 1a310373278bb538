"""Tests that evaluate models on held-out postings and clustering on rows with known groups."""

import math
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    records,
    collect_rows,
    write_files,
    write_tables,
)
from vacantia.functions.pay import PERIODS_PER_YEAR
from vacantia.models import predictions, scoring
from vacantia.models.segments import company_segments
from vacantia.models.titles import title_families
from vacantia.plans.market.pay import company_pay_premium

PREDICTION_JOBS = [
    predictions.predict_salary,
    predictions.predict_experience_level,
    predictions.predict_missing_industry,
]


def held_out(row: dict) -> bool:
    return row["job_id"].endswith(("0", "1"))


@pytest.fixture(scope="module")
def sample(data_dir) -> dict[str, list[dict]]:
    tables = {
        name: pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        for name in ("job_postings", "job_industries")
    }
    return {
        name: [row for row in table.to_pylist() if row["job_id"] is not None]
        for name, table in tables.items()
    }


def test_salary_model_beats_median_baseline_and_saved_model_matches(
    spark, data_dir, sample, database
):
    predicted = {
        job_id: pay
        for job_id, _, pay in collect_rows(
            predictions.predict_salary(spark, str(data_dir / "sf0.01"), database)
        )
    }
    assert predicted.keys() == {row["job_id"] for row in sample["job_postings"]}
    labeled = [
        (row, math.log(row["max_salary"] * PERIODS_PER_YEAR[row["pay_period"]]))
        for row in sample["job_postings"]
        if row["currency"] == "USD"
        and row["pay_period"] in PERIODS_PER_YEAR
        and (row["max_salary"] or 0) > 0
    ]
    median = statistics.median(log_pay for row, log_pay in labeled if not held_out(row))
    log_mae = statistics.mean(
        abs(math.log(predicted[row["job_id"]]) - log_pay)
        for row, log_pay in labeled
        if held_out(row)
    )
    assert log_mae <= 0.65 * statistics.mean(
        abs(median - log_pay) for row, log_pay in labeled if held_out(row)
    )
    assert database.read("salary_quality").first().log_error == pytest.approx(log_mae)

    postings_df = spark.read.parquet(str(data_dir / "sf0.01" / "job_postings.parquet"))
    assert_same_rows(
        predictions.score(database, "salary", postings_df), predicted.items()
    )


def test_experience_level_model_beats_majority_class_baseline(
    spark, data_dir, sample, database
):
    result_df = predictions.predict_experience_level(
        spark, str(data_dir / "sf0.01"), database
    )
    predicted = {job_id: level for job_id, _, level in collect_rows(result_df)}
    labeled = [
        (row, row["formatted_experience_level"])
        for row in sample["job_postings"]
        if row["formatted_experience_level"]
    ]
    majority_class = statistics.mode(
        level for row, level in labeled if not held_out(row)
    )
    accuracy = statistics.mean(
        predicted[row["job_id"]] == level for row, level in labeled if held_out(row)
    )
    assert accuracy >= 0.25 + statistics.mean(
        level == majority_class for row, level in labeled if held_out(row)
    )
    assert database.read("experience_level_quality").first().accuracy == pytest.approx(
        accuracy
    )


def test_industry_model_beats_majority_class_baseline(
    spark, data_dir, sample, database
):
    labels = defaultdict(set)
    for row in sample["job_industries"]:
        labels[row["job_id"]] |= {row["industry_id"]} - {None}
    results = predictions.predict_missing_industry(
        spark, str(data_dir / "sf0.01"), database
    ).collect()
    assert all(
        row.has_industry == bool(labels[row.job_id]) and row.predicted_industry
        for row in results
    )
    majority_class = statistics.mode(
        label for row in results if not row.held_out for label in labels[row.job_id]
    )
    holdout_rows = [row for row in results if row.held_out and row.has_industry]
    accuracy = statistics.mean(
        row.predicted_industry in labels[row.job_id] for row in holdout_rows
    )
    assert accuracy >= 0.25 + statistics.mean(
        majority_class in labels[row.job_id] for row in holdout_rows
    )
    assert database.read("industry_quality").first().accuracy == pytest.approx(accuracy)


@pytest.mark.parametrize("job", PREDICTION_JOBS, ids=lambda job: job.__name__)
def test_held_out_labels_do_not_leak_into_predictions(spark, sample, tmp_path, job):
    wrong_labels = {
        "max_salary": 7.0,
        "pay_period": "HOURLY",
        "currency": "USD",
        "industry_id": "wrong",
    }
    if job is predictions.predict_experience_level:
        wrong_labels["formatted_experience_level"] = "wrong"
    tables = {table: rows[:800] for table, rows in sample.items()}
    corrupted_tables = {
        table: [row | wrong_labels if held_out(row) else row for row in rows]
        for table, rows in tables.items()
    }
    original_df, corrupted_df = (
        job(spark, write_tables(tmp_path / name, **input_tables)).drop("has_industry")
        for name, input_tables in (("a", tables), ("b", corrupted_tables))
    )
    assert {row[0]: row[-1] for row in original_df.collect()} == pytest.approx(
        {row[0]: row[-1] for row in corrupted_df.collect()}
    )


@pytest.mark.parametrize("job", PREDICTION_JOBS, ids=lambda job: job.__name__)
def test_every_job_id_gets_a_prediction_on_messy_data(spark, messy, job):
    results = job(spark, messy).collect()
    job_ids = {
        row.job_id
        for row in spark.read.parquet(f"{messy}/job_postings.parquet").collect()
    } - {None}
    assert sorted(row.job_id for row in results) == sorted(job_ids)
    assert all(
        row[-1] is not None and row.held_out == held_out(row.asDict())
        for row in results
    )


def test_only_salary_has_a_fallback_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        job_postings=[
            {"job_id": "10", "formatted_experience_level": "Entry"},
            {"job_id": "12"},
        ],
    )
    assert [
        {row[-1] for row in job(spark, folder).collect()} for job in PREDICTION_JOBS
    ] == [{predictions.FALLBACK_PAY}, {None}, {None}]


def test_company_pay_premium_controls_for_job_title(spark, tmp_path):
    def compute_premiums(scale: float) -> dict[str, float]:
        postings = [
            ("Fair", "Surgeon", 200.0),
            ("Fair", "Porter", 20.0),
            (" RICH", "porter ", 30.0),
            ("Elite", "Surgeon", 200.0),
        ]
        rows = [
            (name, title, scale * pay, "HOURLY", "USD")
            for name, title, pay in postings * 200 + [(None, "Porter", 1.0)]
        ]
        folder = write_tables(
            tmp_path / str(scale),
            job_postings=records(
                "company_name title max_salary pay_period currency", *rows
            ),
        )
        return {
            row.company: row.premium
            for row in company_pay_premium(spark, folder).collect()
        }

    premiums = compute_premiums(1)
    assert premiums["rich"] / premiums["fair"] == pytest.approx(1.5, rel=0.1)
    assert premiums["elite"] / premiums["fair"] == pytest.approx(1.0, rel=0.1)
    assert compute_premiums(2) == pytest.approx(premiums)


def test_title_normalization_removes_seniority_location_and_typos(spark, tmp_path):
    expected_occupations = {
        "Ward Nurse": "ward nurse",
        "  SR. WARD NURSE II ": "ward nurse",
        "Lead Ward Nurse (m/f/d) - Elm Falls #4711": "ward nurse",
        'Ward Nurse "Flex", Weekends ★': "ward nurse",
        "Ward Nurze / 担当": "ward nurse",
        "Junior Nurse – Bilingual": "nurse",
        "Café Cook": "café cook",
        "Associate": "associate",
        "#1 Back-End Engineer": "back end engineer",
        "1234": None,
    }
    titles = [*expected_occupations, *["Ward Nurse"] * 30, None]
    rows_by_title = {
        row.title: row
        for row in title_families(
            spark, write_tables(tmp_path, job_postings=[{"title": t} for t in titles])
        ).collect()
    }
    assert {
        title: row.occupation for title, row in rows_by_title.items()
    } == expected_occupations
    assert tuple(rows_by_title["Ward Nurse"])[2:] == ("nurse", 31, 35, 36)


def test_segments_separate_companies_by_industry_and_size(spark, tmp_path):
    profiles = [
        ("Care", "ward nursing", 7, 90_000),
        ("Care", "ward nursing", 1, 2),
        ("Software", "cloud hosting", 1, 2),
    ]
    companies = [
        (f"{group}-{n}", *profiles[group]) for group in range(3) for n in range(12)
    ]
    rows = records(
        "company_id industry speciality company_size employee_count", *companies
    )
    timestamped_rows = [row | {"time_recorded": 1} for row in rows]
    folder = write_tables(
        tmp_path,
        companies=rows,
        company_industries=rows,
        company_specialities=rows,
        employee_counts=timestamped_rows,
    )
    results = company_segments(spark, folder, segments=3).collect()
    segment_counts = Counter(
        (
            row.company_id[0],
            row.segment,
            row.segment_companies,
            row.segment_industry,
            row.segment_headcount,
        )
        for row in results
    )
    assert sorted(key[:1] + key[2:] for key in segment_counts) == [
        ("0", 12, "Care", 90_000),
        ("1", 12, "Care", 2),
        ("2", 12, "Software", 2),
    ]


def test_every_company_gets_one_segment(spark, messy):
    company_ids = {
        row.company_id
        for row in spark.read.parquet(f"{messy}/companies.parquet").collect()
    } - {None}
    assert sorted(
        row.company_id for row in company_segments(spark, messy).collect()
    ) == sorted(company_ids)


@pytest.mark.parametrize(
    "job",
    [*PREDICTION_JOBS, title_families, company_segments, company_pay_premium],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


def test_classifier_predicts_rarest_of_many_classes(spark, tmp_path):
    def encode_as_letters(number: int) -> str:
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    postings = [
        {
            "job_id": f"{level}-{suffix}",
            "title": f"{encode_as_letters(level)} {encode_as_letters(level + 1000)}",
            "formatted_experience_level": str(level),
        }
        for level in range(600)
        for suffix in ((0, 2) if level == 599 else (0, 2, 3))
    ]
    result_df = predictions.predict_experience_level(
        spark, write_tables(tmp_path, job_postings=postings)
    )
    assert collect_rows(
        result_df.filter("job_id = '599-0'").select("held_out", "predicted_level")
    ) == [(True, "599")]


def test_salary_model_ignores_outliers_but_learns_consistently_high_pay(
    spark, tmp_path
):
    salaries = (
        [("Cook", 30_000.0)] * 200
        + [("Cook", 3_000_000.0)] * 4
        + [("Star", 2_000_000.0)] * 40
    )
    postings = [
        {
            "job_id": f"{i}-5",
            "title": title,
            "max_salary": pay,
            "pay_period": "YEARLY",
            "currency": "USD",
        }
        for i, (title, pay) in enumerate(salaries)
    ]
    result_df = predictions.predict_salary(
        spark, write_tables(tmp_path, job_postings=postings)
    )
    predicted = dict(collect_rows(result_df.select("job_id", "predicted_pay")))
    assert (predicted["0-5"], predicted["243-5"]) == (
        pytest.approx(30_000, rel=0.05),
        pytest.approx(2e6, rel=0.15),
    )


@pytest.mark.parametrize("job", PREDICTION_JOBS[1:])
def test_table_backed_classifier_matches_in_memory_classifier(
    spark, data_dir, monkeypatch, job
):
    in_memory_rows = collect_rows(job(spark, str(data_dir / "sf0.001")))
    monkeypatch.setattr(predictions, "CLASSES_IN_MEMORY", 1)
    assert_same_rows(job(spark, str(data_dir / "sf0.001")), in_memory_rows)


def test_classifier_keeps_all_features_with_ten_thousand_classes(
    spark, tmp_path, database
):
    def make_title(level: int) -> str:
        return " ".join(
            prefix + "".join(chr(ord("a") + int(digit)) for digit in str(level))
            for prefix in "xy"
        )

    postings = [
        {
            "job_id": f"{level}-{suffix}",
            "title": make_title(level),
            "formatted_experience_level": str(level),
        }
        | {"description": make_title(level), "formatted_work_type": make_title(level)}
        for level in range(10_000)
        for suffix in (0, 2)
    ]
    predictions.predict_experience_level(
        spark, write_tables(tmp_path, job_postings=postings), database
    )
    assert database.read("experience_level_quality").select(
        "held_out", "accuracy"
    ).first() == (10_000, 1.0)


def test_saved_models_score_new_postings_in_delivery(spark, tmp_path, database):
    labels_by_title = {
        "Cook": (30_000.0, "Entry", "FOOD"),
        "Surgeon": (300_000.0, "Senior", "CARE"),
    }
    training_rows = [
        (f"{i}-5", title, *labels_by_title[title])
        for i, title in enumerate(["Cook", "Cook", "Surgeon"] * 20)
    ]
    tables_dir = write_tables(
        tmp_path,
        job_postings=[
            row | {"pay_period": "YEARLY", "currency": "USD"}
            for row in records(
                "job_id title max_salary formatted_experience_level industry_id",
                *training_rows,
            )
        ],
        job_industries=records(
            "job_id title max_salary level industry_id", *training_rows
        ),
    )
    header = "job_id,title,max_salary,formatted_experience_level,pay_period,currency"
    files = {
        "job_postings/a.csv": f"{header}\n0-5,Known\nnew,Cook\nnew,Surgeon,300000,Senior,YEARLY,USD\nblank\n",
        "job_postings/refused.csv": f"{header}\nlost,Cook,n/a\n",
        "job_industries/a.jsonl": '[{"job_id": "new", "industry_id": "X"}, {"job_id": "new", "industry_id": "CARE"}]\n',
    }
    delivery_dir = write_files(tmp_path / "delivery", files)
    with pytest.raises(LookupError, match="no trained"):
        scoring.score_delivery(spark, delivery_dir, database, tables_dir)

    scoring.train_models(spark, tables_dir, database)
    metadata_before = [
        predictions.load_model_metadata(database, name)
        for name in predictions.PREDICTION_COLUMNS
    ]
    blank_row, new_row = sorted(
        collect_rows(scoring.score_delivery(spark, delivery_dir, database, tables_dir))
    )
    assert (
        new_row == ("new", "Surgeon", pytest.approx(300_000, rel=0.2), "Senior", "CARE")
        and None not in blank_row[2:]
    )
    assert metadata_before == [
        predictions.load_model_metadata(database, name)
        for name in predictions.PREDICTION_COLUMNS
    ]
    metrics = {
        row.model: row[2:] for row in database.read(scoring.QUALITY_TABLE).collect()
    }
    expected_salary_metrics = (
        1,
        pytest.approx(0, abs=0.2),
        pytest.approx(math.log(10)),
    )
    assert metrics == {
        "salary": expected_salary_metrics,
        "experience_level": (1, 1.0, 0.0),
        "industry": (1, 1.0, 0.0),
    }
