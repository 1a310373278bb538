"""Test the prefix trie against a brute-force dictionary of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, lower_size_limits
from vacantia.llm import prefix_trie, queries
from vacantia.llm.prefix_trie import build_prefix_trie


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {
            name: F.lit(name)
            for name in ("place", "band", "size", "cnt", "moment", "_range")
        }
    )


def reference_trie_nodes(rows, empty_conv_ids=()) -> list[tuple]:
    conversations = {conv_id: [] for conv_id in empty_conv_ids}
    normalized_rows = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in ids_by_prefix if node)

    def build_node_row(node: tuple) -> tuple:
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        )
        return (
            *(
                ids_by_prefix[node][0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids_by_prefix[node]),
                child_counts[node],
            ),
            sum(not child_counts[prefix] for prefix in subtree),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return list(map(build_node_row, ids_by_prefix))


def test_trie_matches_hand_computed_values(spark):
    rows = [
        (3, 0, "user", "Hi🙂"),
        (3, 1, "bot", "Yes?"),
        (1, 0, "user", "Hi🙂"),
        (2, 5, "user", "Hi🙂"),
    ]
    trie = build_prefix_trie(
        make_turns_df(spark, [*rows, (2, 7, "bot", "Yes?"), (4, 0, "bot", "Hi🙂")])
    )
    assert_same_rows(
        trie.nodes,
        [
            (1, 0, None, 4, 2, 2, 10),
            (1, 1, 1, 3, 1, 1, 10),
            (2, 2, 1, 2, 0, 1, 4),
            (4, 1, 1, 1, 0, 1, 0),
        ],
    )
    endings_df = trie.endings.select("conv_id", "depth", F.explode("ending"))
    assert_same_rows(endings_df, [(1, 1, 1), (2, 2, 2), (2, 2, 3), (4, 1, 4)])


@pytest.mark.parametrize(
    ("band_turns", "shard_rows"),
    [(prefix_trie.BAND_TURNS, prefix_trie.SHARD_ROWS), (2, 25)],
)
def test_trie_is_independent_of_band_and_shard_sizes(
    spark, monkeypatch, band_turns, shard_rows
):
    monkeypatch.setattr(prefix_trie, "BAND_TURNS", band_turns)
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    if band_turns == 2:
        lower_size_limits(monkeypatch)
        monkeypatch.setattr(queries, "IDS_PER_PIECE", 3)
    rng = random.Random(band_turns)
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [None, 0]),
            rng.choice(["user"] * 6 + ["", None]),
            text,
        )
        for conv_id in range(-5, 120)
        for turn, text in enumerate(
            rng.choices(["a", "a", "a", "bé", "", None], k=rng.randrange(8))
        )
    ]
    duplicate_convs = [
        (conv_id, turn, "user", "a")
        for conv_id in range(990, 1_060)
        for turn in range(4)
    ]
    long_convs = [
        (200 + length, turn, "user", "a")
        for length in (15, 16, 17, 32, 50)
        for turn in range(length)
    ]
    late_branch_conv = [
        (300, turn, "user", "x" * 100_000 if turn == 40 else "a") for turn in range(45)
    ]
    edge_case_rows = [
        (400, 0, "ab", "c"),
        (401, 0, "a", "bc"),
        (None, 0, "user", "of nobody"),
    ]
    rows += [
        *rows[:10],
        *duplicate_convs,
        *long_convs,
        *late_branch_conv,
        *edge_case_rows,
    ]

    conv_ids_df = spark.range(-7, 0).toDF("conv_id")
    assert_same_rows(
        queries.shared_prefixes(make_turns_df(spark, rows), conv_ids_df),
        reference_trie_nodes(rows, range(-7, 0)),
    )


def test_duplicate_conversations_are_spread_across_shards(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 5_000)
    duplicates_df = spark.range(40_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    trie = build_prefix_trie(duplicates_df)
    assert_same_rows(
        trie.nodes,
        [(0, 0, None, 40_000, 1, 1, 79_998), (0, 1, 0, 40_000, 0, 1, 79_998)],
    )
    assert trie.endings.agg(F.max(F.size("ending"))).first()[0] < 10_000


def test_empty_input_produces_no_nodes(spark):
    assert queries.shared_prefixes(make_turns_df(spark, [])).collect() == []
