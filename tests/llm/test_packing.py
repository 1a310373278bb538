import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from vacantia.llm import packing
from vacantia.llm.cluster import resolve_vocabulary_path
from vacantia.llm.packing import (
    Piece,
    TextEncoder,
    balance_steps,
    pack_into_tiers,
    pack_documents,
)
from vacantia.llm.queries import PACKING_TOKENIZER_FILE


def group_pieces(pieces, group_by: str, order_by: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_by]):
        groups[piece[group_by]].append(piece)
    return groups


def is_contiguous(pieces, offset_col: str) -> bool:
    return [piece[offset_col] for piece in pieces] == np.cumsum(
        [0, *(piece.length for piece in pieces[:-1])]
    ).tolist()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(packing, "SHARD_TEXT_BYTES", 300_000)
    sample_texts = pq.read_table(data_dir / "sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 20_000), *sample_texts]
    pieces = pack_documents(
        documents(spark, enumerate(texts)), resolve_vocabulary_path(name), end_id=1
    ).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        expected, doc_pieces = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ], pieces_by_doc[doc_id]
        assert (
            np.frombuffer(b"".join(piece.ids for piece in doc_pieces), "<u4").tolist()
            == expected
        )
        assert is_contiguous(doc_pieces, "start") and {
            piece.doc_tokens for piece in doc_pieces
        } == {len(expected)}

    sequences = group_pieces(pieces, "sequence_id", "offset").values()
    padding = [
        sequence[0].tier - sum(piece.length for piece in sequence)
        for sequence in sequences
    ]
    shards = {piece.sequence_id >> 32 for piece in pieces}
    assert all(is_contiguous(sequence, "offset") for sequence in sequences)
    assert min(padding) == 0 and 1 < len(shards) >= np.count_nonzero(padding)
    for step in group_pieces(pieces, "step_id", "offset").values():
        assert (
            len({piece.tier for piece in step}) == 1
            and sum(piece.length for piece in step) <= 32_768
        )


@pytest.fixture(scope="module")
def encoders():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    )
    return TextEncoder(tokenizer.to_str()), tokenizer


# The alphabet includes characters that Unicode normalization composes, decomposes, reorders or maps to spaces.
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            "aeA's \n1.\u0301\u0323\u0344\u0958\u1100\u1161\u11a8\u212b\u0130\xa0\u2000<\u0338\U0001d160"
        )
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_fills_gaps_from_shorter_tiers_before_splitting_pieces():
    assert pack_into_tiers([6, 2, 3, 3, 10], [4, 8]) == {
        8: [[Piece(8, 4, 0)], [Piece(6, 0, 0), Piece(2, 4, 8)]],
        4: [[Piece(3, 3, 0), Piece(1, 1, 0)], [Piece(3, 2, 0), Piece(1, 1, 1)]],
    }


@given(st.lists(st.integers(1, 70), max_size=40))
def test_at_most_one_sequence_needs_padding(lengths):
    sequences_by_tier = pack_into_tiers(lengths, [4, 8, 16])
    padding = [
        tier - sum(piece.length for piece in sequence)
        for tier, sequences in sequences_by_tier.items()
        for sequence in sequences
    ]
    pieces = [
        piece
        for sequences in sequences_by_tier.values()
        for sequence in sequences
        for piece in sequence
    ]
    tokens = sorted(
        (piece.document, piece.start + i)
        for piece in pieces
        for i in range(piece.length)
    )
    assert tokens == [
        (doc_idx, i) for doc_idx, length in enumerate(lengths) for i in range(length)
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_steps_group_sequences_of_similar_cost():
    one_piece = [Piece(8, 0, 0)]
    two_pieces = [Piece(4, 1, 0), Piece(4, 2, 0)]
    assert list(
        balance_steps({8: [one_piece, two_pieces, one_piece, two_pieces]}, 16)
    ) == [(8, (one_piece, one_piece)), (8, (two_pieces, two_pieces))]


def test_output_is_independent_of_input_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, 40 * doc_id)) for doc_id in range(30)]
    path = resolve_vocabulary_path(PACKING_TOKENIZER_FILE)
    single_partition, multi_partition = (
        sorted(
            pack_documents(documents(spark, rows, num_partitions), path, 1).collect()
        )
        for num_partitions in (1, 5)
    )
    assert single_partition == multi_partition


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    path = resolve_vocabulary_path(PACKING_TOKENIZER_FILE)
    pieces = pack_documents(
        documents(spark, [(1, "a"), (1, "a"), (None, None)]), path, 1
    ).collect()
    assert sorted((piece.doc_id or 0, piece.length) for piece in pieces) == [
        (0, 1),
        (1, 2),
        (1, 2),
    ]
    assert pack_documents(documents(spark, []), path, 1).isEmpty()
