import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    lowered,
    generate_text,
)
from vacantia.llm.exact_dedup import find_exact_duplicates
from vacantia.llm.quotient_filter import CountingQuotientFilter


@given(st.data(), st.sampled_from([1, 6, 20, 60]))
def test_quotient_filters_of_any_size_merge_losslessly(data, bits):
    partitions = data.draw(
        st.lists(
            st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=60),
            min_size=1,
            max_size=4,
        )
    )
    filters = [
        CountingQuotientFilter.build(
            np.array(partition), np.ones(len(partition), int), bits
        )
        for partition in partitions
    ]
    fingerprints, counts = CountingQuotientFilter.merge(filters, bits).items()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


@pytest.mark.parametrize("bits", [60, 3])
def test_groups_are_exact_even_when_fingerprints_collide(spark, as_if_large, bits):
    long_text = generate_text(0, 350_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "Same",
        "sAME",
        "same ",
        long_text,
        long_text.upper(),
        *["hot"] * 60,
        *map(str, range(40)),
    ]
    keep_ids = {lowered(text): doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(map(lowered, texts))
    expected = {
        doc_id: (
            keep_ids[text],
            group_sizes[text],
            keep_ids[text] == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(map(lowered, texts))
    }
    result = find_exact_duplicates(
        documents(spark, enumerate(texts)), fingerprint_bits=bits
    )
    assert (
        collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256")
        == expected
    )


def test_keeps_exactly_one_row_on_ties(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (2, "A"),
        (None, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
    ]
    result = find_exact_duplicates(documents(spark, rows)).collect()
    assert sorted(
        (row.group_size, row.doc_id or 0, row.keep_id or 0, row.kept) for row in result
    ) == [
        (1, 2, 2, True),
        (2, 0, 0, False),
        (2, 0, 0, True),
        (4, 0, 2, False),
        (4, 2, 2, False),
        (4, 2, 2, False),
        (4, 2, 2, True),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
