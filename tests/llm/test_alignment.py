"""Test token alignment against a reference that encodes whole texts with both libraries and compares byte spans."""

import base64
import hashlib
import json
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows
from vacantia.llm import alignment, queries
from vacantia.llm.alignment import align_documents, count_links
from vacantia.llm.cluster import resolve_vocabulary_path
from vacantia.llm.tokenizer_pair import TokenizerPair

TEXT_FRAGMENTS = [
    "a",
    "The",
    "ing",
    "é",
    "語",
    "🙂",
    "'s",
    "7",
    ".",
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    " ",
    "　",
    "”",
]


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def libraries() -> tuple[Tokenizer, dict[int, bytes], SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(str(vocabulary_file(queries.BYTE_TOKENIZER_FILE)))
    tokenizer_a.encode_special_tokens = True
    ranks = map(
        bytes.split, vocabulary_file(queries.BYTE_RANKS_FILE).read_bytes().splitlines()
    )
    tokenizer_b = SentencePieceProcessor(
        model_file=str(vocabulary_file(queries.PIECE_MODEL_FILE))
    )
    return (
        tokenizer_a,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
        tokenizer_b,
    )


@cache
def tokenizer_pair() -> TokenizerPair:
    byte_level_path, sentencepiece_path = map(
        vocabulary_file, (queries.BYTE_TOKENIZER_FILE, queries.PIECE_MODEL_FILE)
    )
    return TokenizerPair(byte_level_path.read_text(), sentencepiece_path.read_bytes())


def reference_tokenize(text: str | None) -> list[list[tuple[int, bytes]]]:
    tokenizer_a, token_bytes_a, tokenizer_b = libraries()

    def get_token_bytes_b(token: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token)
            else piece.replace("▁", " ").encode()
        )

    if not text:
        return [[], []]
    encodings = [
        [
            (token, token_bytes_a[token])
            for token in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ],
        [(token, get_token_bytes_b(token)) for token in tokenizer_b.encode(text)],
    ]
    return (
        encodings
        if all(
            b"".join(data for _, data in encoding) == f" {text}".encode()
            for encoding in encodings
        )
        else [[], []]
    )


def reference_alignment(text: str | None) -> tuple[int, int, list[str], Counter]:
    """Return both tokenizers' token counts, the alignment groups, and the link count for each token id pair."""
    tokens_a, tokens_b = encodings = reference_tokenize(text)
    byte_to_token = (
        [idx for idx, (_, data) in enumerate(encoding) for _ in data]
        for encoding in encodings
    )
    links = Counter(
        (tokens_a[idx_a][0], tokens_b[idx_b][0])
        for idx_a, idx_b in set(zip(*byte_to_token))
    )
    end_offsets = [
        list(accumulate(len(data) for _, data in encoding)) for encoding in encodings
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups_per_encoding = (
        "".join(
            f"{token}{' ' if end in shared_boundaries else ','}"
            for (token, _), end in zip(encoding, ends)
        ).split()
        for encoding, ends in zip(encodings, end_offsets)
    )
    return (
        len(tokens_a),
        len(tokens_b),
        list(map("|".join, zip(*groups_per_encoding))),
        links,
    )


def run_alignment(spark, rows):
    paths = (
        resolve_vocabulary_path(name)
        for name in (queries.BYTE_TOKENIZER_FILE, queries.PIECE_MODEL_FILE)
    )
    return align_documents(documents(spark, rows), *paths)


@pytest.mark.parametrize(
    "frequent_share",
    [alignment.FREQUENT_SHARE, 1 / 300],
    ids=["all broadcast", "most shuffled"],
)
def test_query_matches_brute_force(spark, tmp_path, monkeypatch, frequent_share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", frequent_share)
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60)))
            for _ in range(150)
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, "No id here."),
        *[(900, "A repeated row.")] * 3,
        (900, "Its namesake."),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    reference_rows = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pair_counts = sum((links for *_, links in reference_rows), Counter())
    max_counts = Counter()
    for (_, token_b), count in pair_counts.items():
        max_counts[token_b] = max(max_counts[token_b], count)
    expected = [
        (
            *(doc_id, n_a, n_b, len(groups), links.total()),
            sum(
                n
                for pair, n in links.items()
                if pair_counts[pair] == max_counts[pair[1]]
            ),
            sum(n * pair_counts[pair] for pair, n in links.items()),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, n_a, n_b, groups, links in reference_rows
    ]
    assert_same_rows(queries.aligned_tokens(spark, str(tmp_path)), expected)


def test_groups_and_links_match_hand_computed_values(spark):
    # Tokenizer A encodes " 42" and " 43" as single tokens; tokenizer B emits one for the space and one per digit.
    result = run_alignment(spark, [(1, "42 42"), (2, "43"), (3, "a ▁ mark"), (4, None)])
    groups = ["5433|28705,28781,28750;5433|28705,28781,28750", "5946|28705,28781,28770"]
    assert_same_rows(
        result.drop("links"),
        [
            (1, 2, 6, 2, groups[0]),
            (2, 1, 3, 1, groups[1]),
            (3, 0, 0, 0, ""),
            (4, 0, 0, 0, ""),
        ],
    )
    links_for_42 = [(5433, piece, 2, True) for piece in (28705, 28781, 28750)]
    assert_same_rows(
        count_links(result),
        [
            *links_for_42,
            (5946, 28705, 1, False),
            (5946, 28781, 1, False),
            (5946, 28770, 1, True),
        ],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_handles_corpus_without_links(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.aligned_tokens(spark, str(tmp_path)),
        [(doc_id, *[0] * 6, "") for doc_id, _ in rows],
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "▁", "\x85", " "])).map("".join),
        min_size=1,
    )
)
def test_cached_chunk_encoding_matches_whole_text_encoding(texts):
    expected = [reference_tokenize(text) for text in texts]
    for tokenizer_idx, actual in enumerate(tokenizer_pair().encode(pa.array(texts))):
        expected_tokens = [
            (doc_idx, token)
            for doc_idx, encodings in enumerate(expected)
            for token, _ in encodings[tokenizer_idx]
        ]
        assert list(zip(actual.documents, actual.ids)) == expected_tokens


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            json.dumps({"normalizer": {"type": "Lowercase"}, "pre_tokenizer": None}),
            b"",
        )
