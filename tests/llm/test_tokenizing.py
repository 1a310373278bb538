import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from vacantia.llm import byte_bpe, token_counts
from vacantia.llm.cluster import resolve_vocabulary_path
from vacantia.llm.queries import BYTE_RANKS_FILE, PIECE_MODEL_FILE
from vacantia.llm.words import TokenCache

CHARACTER_STRATEGY = st.sampled_from("ath e\n'sé▁語1.") | st.characters(codec="utf-8")
TEXTS_STRATEGY = st.lists(st.text(CHARACTER_STRATEGY), max_size=8)


def vocabulary(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary(name).splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def texts(data_dir) -> list:
    sample = pq.read_table(data_dir / "sf0.001/documents.parquet")["text"].to_pylist()
    return [*EDGE_CASE_TEXTS, generate_text(0, 350_000), *sample]


@pytest.fixture(scope="module")
def counters():
    return token_counts.PairMerger(
        vocabulary(PIECE_MODEL_FILE)
    ), SentencePieceProcessor(model_proto=vocabulary(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def codecs():
    model = byte_bpe.serialize_model(vocabulary(BYTE_RANKS_FILE))
    return byte_bpe.ByteCodec(model, byte_bpe.SPLIT_PATTERN), load_tiktoken_encoding(
        BYTE_RANKS_FILE
    )


def test_token_counts_match_sentencepiece(spark, texts, counters):
    counts = token_counts.count_tokens(
        documents(spark, enumerate(texts)), resolve_vocabulary_path(PIECE_MODEL_FILE)
    )
    expected = [
        (len((text or "").encode()), len(counters[1].encode(text or "")))
        for text in texts
    ]
    assert collect_by_id(counts, "n_bytes", "n_tokens") == dict(enumerate(expected))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_vectorized_merge_matches_sentencepiece_on_arbitrary_text(counters, batch):
    merger, reference = counters
    assert merger.count(pa.array(batch, pa.string())).tolist() == [
        len(reference.encode(text)) for text in batch
    ]


@pytest.mark.parametrize("longest", [0, 10**6])
def test_heap_and_vectorized_merges_match_sentencepiece(counters, monkeypatch, longest):
    monkeypatch.setattr(token_counts, "LONGEST_IN_STEP", longest)
    merger, reference = counters
    batch = EDGE_CASE_TEXTS[1:]
    assert merger.count(pa.array(batch)).tolist() == [
        len(reference.encode(text)) for text in batch
    ]


def test_megabyte_word_is_split_and_merged_without_heap_fallback(counters, monkeypatch):
    merger, reference = counters
    monkeypatch.delattr(token_counts.PairMerger, "_merge_by_heap")
    word = base64.b64encode(random.Random(0).randbytes(750_000)).decode()
    assert merger.count(pa.array([word])).tolist() == [len(reference.encode(word))]


def test_rejects_model_without_byte_fallback():
    model = ModelProto.FromString(vocabulary(PIECE_MODEL_FILE))
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="fall back to bytes"):
        token_counts.PairMerger(model.SerializeToString())


@pytest.mark.parametrize("ranks", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, texts, ranks):
    reference = load_tiktoken_encoding(ranks)
    path = resolve_vocabulary_path(ranks)
    encoded = byte_bpe.encode_documents(
        documents(spark, enumerate(texts)), path, decode=True
    )
    expected = [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_by_id(encoded, "ids", "decoded") == dict(enumerate(expected))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_encoding_matches_tiktoken_on_arbitrary_text(codecs, batch):
    codec, reference = codecs
    ids = codec.encode(pa.array(batch, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in batch]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in batch]


def test_pre_tokenization_matches_tiktoken_across_code_points(codecs):
    """A contraction is a separate pre-token after a letter or digit; any other symbol absorbs its apostrophe."""
    codec, reference = codecs
    code_point_ranges = (range(0xD800), range(0xE000, 0x40000))
    batch = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points)
        for code_points in code_point_ranges
    ]
    assert codec.encode(pa.array(batch)).to_pylist() == [
        reference.encode_ordinary(text) for text in batch
    ]


def test_decodes_stored_ids_that_end_mid_character(spark, codecs):
    ids = codecs[1].encode_ordinary("🧪")
    ids_df = spark.createDataFrame(
        [(1, ids), (2, ids[:1]), (3, None), (4, [])], "doc_id long, ids array<int>"
    )
    decoded = collect_by_id(
        byte_bpe.decode_documents(ids_df, resolve_vocabulary_path(BYTE_RANKS_FILE)),
        "decoded",
    )
    assert decoded == {
        1: "🧪".encode(),
        2: codecs[1].decode_bytes(ids[:1]),
        3: b"",
        4: b"",
    }


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(TokenCache, "REMEMBERED_BYTES", 50)
    cache = TokenCache(
        lambda words: pa.array([len(word).to_bytes(4, "little") for word in words])
    )
    for words in (["a", "bb", "a"], ["ccc", "dddd"], ["e" * 99, "bb"], ["a", "ccc"]):
        ids, _ = cache.token_ids(pa.array(words).dictionary_encode(), [0, len(words)])
        assert ids.tolist() == list(map(len, words))


def test_handles_duplicate_rows_null_ids_invalid_utf8_and_empty_input(spark):
    # The last text is deliberately invalid UTF-8.
    invalid_utf8_df = documents(spark, [(2, "")]).selectExpr(
        "doc_id", "cast(x'61ff' AS string) AS text"
    )
    docs = (
        documents(spark, [(1, "a"), (1, "a"), (None, "a")])
        .select("doc_id", "text")
        .union(invalid_utf8_df)
    )
    counts = token_counts.count_tokens(docs, resolve_vocabulary_path(PIECE_MODEL_FILE))
    assert sorted((row.doc_id or 0, row.n_bytes) for row in counts.collect()) == [
        (0, 1),
        (1, 1),
        (1, 1),
        (2, 4),
    ]
    encoded = byte_bpe.encode_documents(
        docs, resolve_vocabulary_path(BYTE_RANKS_FILE), decode=True
    )
    assert sorted(row.decoded.decode() for row in encoded.collect()) == [
        "a",
        "a",
        "a",
        "a�",
    ]
    assert token_counts.count_tokens(
        documents(spark, []), resolve_vocabulary_path(PIECE_MODEL_FILE)
    ).isEmpty()
    assert byte_bpe.encode_documents(
        documents(spark, []), resolve_vocabulary_path(BYTE_RANKS_FILE)
    ).isEmpty()
