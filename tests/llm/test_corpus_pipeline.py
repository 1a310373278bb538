import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text
from vacantia.llm.cluster import checkpoint

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)
CLEAN_DOCS = [(doc_id, f"{generate_text(doc_id, 60)}.") for doc_id in range(20)]
LOW_QUALITY_DOCS = [(doc_id, "### " * doc_id) for doc_id in range(20, 40)]
DUPLICATE_DOCS = [
    (40, CLEAN_DOCS[0][1].replace("w", "W", 1)),
    (41, f"{CLEAN_DOCS[1][1]} Indeed."),
    (42, f"{generate_text(42, 40)}\n{generate_text(2, 30)}\nend."),
    (43, f"{generate_text(3, 25)} {generate_text(4, 25)}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS, "doc_id long, text string"
    )
    tables = {
        "documents": docs.selectExpr(
            "*",
            "'en' AS lang",
            "string(NULL) AS source",
            "bigint(length(text)) AS n_chars",
        ),
        "labels": docs.selectExpr(
            "doc_id", "int(doc_id NOT BETWEEN 20 AND 39) AS quality"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        previous_df, docs = docs, checkpoint(stage(spark, docs, folder))
        assert docs.dtypes == previous_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in previous_df.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [set(range(20, 40)), {0}, {41}, {43}]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert all(rows_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS[1:])
    assert (rows_by_id[42].text, rows_by_id[42].n_chars) == (
        f"{generate_text(42, 40)}\nend.",
        len(generate_text(42, 40)) + 5,
    )
    assert {
        row.doc_id for row in corpus_pipeline.run_pipeline(spark, folder).collect()
    } == rows_by_id.keys()


@pytest.mark.parametrize(
    ("name", "rows"),
    [("exact_dedup", 4), ("ngram_jaccard_join", 5), ("substring_dedup", 6)],
)
def test_dedup_handles_edge_case_rows_and_colliding_columns(spark, folder, name, rows):
    docs = documents(
        spark,
        [
            CLEAN_DOCS[0],
            CLEAN_DOCS[0],
            (0, CLEAN_DOCS[1][1]),
            (None, CLEAN_DOCS[2][1]),
            (5, None),
            (6, ""),
        ],
    )
    result = STAGES[name](spark, docs, folder)
    output_rows = result.collect()
    assert (
        result.dtypes == docs.dtypes
        and len(output_rows) == rows
        and set(output_rows) <= set(docs.collect())
    )


def test_quality_filter_preserves_colliding_columns(spark, folder):
    docs = documents(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, CLEAN_DOCS[0], (None, CLEAN_DOCS[1][1])]
    )
    output_rows = STAGES["quality_classifier"](spark, docs, folder).collect()
    assert len(output_rows) == 22 and set(output_rows) <= set(docs.collect())


@pytest.mark.parametrize("name", STAGES)
def test_handles_empty_input(spark, folder, name):
    assert STAGES[name](spark, documents(spark, []), folder).isEmpty()


def test_quality_filter_treats_null_text_as_empty(spark, folder):
    docs = documents(spark, [CLEAN_DOCS[0], (50, None), (51, "")])
    assert {
        row.doc_id
        for row in STAGES["quality_classifier"](spark, docs, folder).collect()
    } in ({0}, {0, 50, 51})


@pytest.mark.parametrize(
    "name", ["exact_dedup", "ngram_jaccard_join", "substring_dedup"]
)
def test_deduplicates_long_text_without_truncation(spark, folder, name):
    text = generate_text(0, 200_000)
    assert [
        row.text
        for row in STAGES[name](
            spark, documents(spark, [(1, text), (2, text)]), folder
        ).collect()
    ] == [text]


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, folder):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(0, 200_000)),
        *[(4, "again")] * 2,
    ]
    totals_df = (
        STAGES["packing"](spark, documents(spark, rows), folder)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    stats_by_id = {
        doc_id: (n_tokens, total / n_tokens)
        for doc_id, n_tokens, total in totals_df.collect()
    }
    assert {doc_id: n_copies for doc_id, (_, n_copies) in stats_by_id.items()} == {
        1: 1,
        2: 1,
        None: 1,
        3: 1,
        4: 2,
    }
    assert stats_by_id[1][0] == stats_by_id[2][0] == 1 and stats_by_id[3][0] > 200_000
