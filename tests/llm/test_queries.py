import hashlib
import zlib

import duckdb
import pytest

from tests.support import assert_same_rows
from vacantia.llm import queries, sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    dataset_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{dataset_dir / table}.parquet'"
            )
        expected = connection.sql(statement)
        result = query(spark, str(dataset_dir))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_digests_and_folds_match_hand_computed_values(spark, tmp_path):
    rows = [(doc_id, "Hello world" if doc_id else None) for doc_id in range(8)] + [
        (8, "a " * 4_097)
    ]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run_query(query) -> dict:
        return {row.doc_id: row for row in query(spark, str(tmp_path)).collect()}

    encoded = run_query(queries.byte_bpe_round_trip)
    assert encoded[1][1:] == (
        2,
        hashlib.sha256(b"15496 995").hexdigest(),
        hashlib.sha256(b"Hello world").hexdigest(),
    )
    assert encoded[0][1:] == (0, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert [
        doc_id
        for doc_id, row in run_query(queries.token_counts).items()
        if row.over_limit
    ] == [8]
    assert run_query(queries.packed_sequences)[0].ids_crc32 == zlib.crc32(
        b"\x01\x00\x00\x00"
    )
    held_out = {
        doc_id: row.held_out
        for doc_id, row in run_query(queries.language_model_scores).items()
    }
    assert held_out == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(9)
    }
