"""Tests that heavily duplicated rows are spread across tasks to avoid skew, and that every duplicate still counts."""

from collections import Counter

import pytest

from tests.llm.corpus import documents, generate_text
from vacantia.llm import cluster, lm_scoring, packing, queries, warc
from vacantia.llm import documents as reading

NUM_DUPLICATES = 900
ROWS = [
    *[(7, generate_text(7, 300))] * NUM_DUPLICATES,
    *[(8, "twice")] * 2,
    (None, None),
    (9, generate_text(9, 50)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return cluster.checkpoint(documents(spark, ROWS))


def test_only_skewed_duplicates_get_distinct_stable_keys(docs):
    keyed_texts, corpus_bytes = reading.select_keyed_texts(docs)
    rows = keyed_texts.collect()
    assert corpus_bytes == reading.estimate_corpus_bytes(docs) and Counter(
        rows
    ) == Counter(keyed_texts.collect())
    assert Counter((row.doc_id, row.text or None) for row in rows) == Counter(ROWS)
    assert Counter(row.doc_id for row in set(rows)) == {
        7: NUM_DUPLICATES,
        8: 1,
        9: 1,
        None: 1,
    }


def test_packing_distributes_duplicates_across_shards(docs, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TEXT_BYTES", 200_000)
    pieces = (
        queries.build_training_pieces(docs)
        .filter("doc_id = 7")
        .select("sequence_id", "length", "doc_tokens")
        .collect()
    )
    assert (
        sum(piece.length for piece in pieces) == NUM_DUPLICATES * pieces[0].doc_tokens
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        < len(pieces) / 5
    )


def test_duplicates_score_the_same_as_deduplicated_rows(docs):
    model = lm_scoring.train_language_model(
        docs, cluster.resolve_vocabulary_path(queries.PIECE_MODEL_FILE), rounds=0
    )
    expected = {
        row.doc_id: row
        for row in lm_scoring.score_documents(docs.distinct(), model).collect()
    }
    scored = lm_scoring.score_documents(docs, model).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert all(row[1:] == pytest.approx(expected[row.doc_id][1:]) for row in scored)


def test_duplicate_pages_span_multiple_archives_and_share_one_response(
    spark, docs, tmp_path
):
    pages = docs.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html", "key"
    )
    archives = warc.write_archives(
        pages, str(tmp_path), archive_bytes=200_000
    ).collect()
    assert max(row.records for row in archives) < NUM_DUPLICATES / 5
    chunks = warc.read_chunks(spark, str(tmp_path))
    assert chunks.select("record_id").distinct().count() == len(ROWS)
    records = (
        warc.describe_records(chunks)
        .filter("page_id = 7")
        .select("record_type", "refers_to")
        .collect()
    )
    assert Counter(map(tuple, records)) == {
        ("response", None): 1,
        ("revisit", 7): NUM_DUPLICATES - 1,
    }


def test_filter_kept_documents_shuffles_text_once(docs):
    def count_document_shuffles(plan) -> int:
        children = plan.children()
        is_document_shuffle = (
            plan.nodeName() == "Exchange" and "document" in plan.schema().simpleString()
        )
        return is_document_shuffle + sum(
            count_document_shuffles(children.apply(i)) for i in range(children.size())
        )

    keep_flags = cluster.checkpoint(
        reading.select_texts(docs).selectExpr("row", "doc_id < 9 AS kept")
    )
    docs.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        filtered_docs = reading.filter_kept_documents(docs, keep_flags)
        assert (
            count_document_shuffles(
                filtered_docs._jdf.queryExecution().executedPlan().initialPlan()
            )
            == 1
        )
        assert sorted(row.doc_id for row in filtered_docs.collect()) == [7, 8]
    finally:
        docs.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_overlapping_checkpoints_preserve_and_restore_session_config(spark):
    session = spark.newSession()
    session.conf.set(cluster.EXCLUDED_RULES_KEY, "SomeRule")
    first_context = cluster._shuffle_cleanup_enabled(session)
    second_context = cluster._shuffle_cleanup_enabled(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert (
            session.conf.get(cluster.EXCLUDED_RULES_KEY)
            == f"SomeRule,{cluster.PROPAGATE_EMPTY_RELATION_RULE}"
        )
    assert session.conf.get(cluster.EXCLUDED_RULES_KEY) == "SomeRule"
    assert session.conf.get(cluster.SHUFFLE_CLEANUP_KEY, None) is None
