"""Tests that compare each operator with a brute-force reference on data with hot keys, duplicates and nulls."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, make_file_backed_df
from vacantia.functions.text import format_money
from vacantia.operators import joins
from vacantia.operators.baskets import frequent_itemsets, pair_counts
from vacantia.operators.effects import two_way_effects
from vacantia.operators.frames import histogram
from vacantia.operators.graph import connected_components_by_value
from vacantia.operators.history import as_of_join, sessionize
from vacantia.operators.matching import count_reachable, join_one_edit_apart
from vacantia.operators.quantiles import exact_quantiles
from vacantia.operators.ranking import page


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def frame(spark, tmp_path):
    dir_ids = itertools.count()

    def make_df(columns: str, rows):
        return make_file_backed_df(
            spark,
            tmp_path / str(next(dir_ids)),
            **dict(zip(columns.split(), map(list, zip(*rows)))),
        )

    return make_df


@pytest.fixture
def conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", joins.LEFT_PRESERVING_JOINS)
@pytest.mark.parametrize(
    "join", [joins.salted_join, joins.splittable_join, joins.lookup]
)
def test_skew_safe_joins_match_plain_join(frame, rng, as_if_large, join, how):
    left = frame(
        "key a",
        [
            (rng.choice([1, 1, 1, 2, 2, None, rng.randrange(30)]), rng.randrange(3))
            for _ in range(200)
        ],
    )
    right = frame(
        "key b",
        [(1, "x"), (1, "y"), (None, "z"), *((key, "w") for key in range(3, 20))],
    )
    left = left.repartition(6)
    assert_same_rows(
        join(left, right, "key", how).select(left.join(right, "key", how).columns),
        collect_rows(left.join(right, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, frame, as_if_large, conf):
    conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    hot_key_df = spark.range(0, 1200, 1, 24).select(F.lit("hot").alias("key"))
    joined_df = joins.salted_join(hot_key_df, frame("key b", [("hot", 1)]), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1200 and max(partition_sizes) <= 600


def test_many_to_many_join_spreads_hot_key_across_partitions(frame, conf, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    unskewed_rows = [(key, item) for key in (None, *range(1, 9)) for item in (None, 1)]
    left = frame(
        "key a", [*((0, item) for item in (None, *range(99))), *unskewed_rows, (9, 1)]
    )
    right = frame(
        "key b", [*((0, item) for item in range(200)), *unskewed_rows, (10, 1)]
    )

    results = collect_rows(
        joins.many_to_many_join(left, right, "key", "a", "b").withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(row[:-1] for row in results) == Counter(
        collect_rows(left.join(right, "key"))
    )
    assert max(Counter(row[-1] for row in results).values()) < len(results) / 2


def test_splittable_join_enables_aqe_skew_handling_against_aggregate(spark, conf):
    conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        "id", F.when(F.col("id") > 100, 0).otherwise(F.col("id")).alias("key")
    )
    counts_df = spark.range(200).groupBy((F.col("id") % 100).alias("key")).count()

    def get_final_plan(df) -> str:
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()

    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key"))
    assert "skew=true" in get_final_plan(
        joins.splittable_join(skewed_df, counts_df, "key")
    )


def test_is_small_sums_sizes_of_all_plan_inputs(frame, tmp_path, monkeypatch):
    left = frame("key", [(1,)])
    right = frame("key text", [(1, "x")])
    monkeypatch.setattr(
        joins,
        "SMALL_INPUT_BYTES",
        max(file.stat().st_size for file in tmp_path.glob("*/*.parquet")),
    )
    assert joins.is_small(left) and joins.is_small(right.groupBy("key").count())
    assert not joins.is_small(left.join(right, "key"))


def test_lookup_broadcasts_only_when_measured_size_is_small(frame, as_if_large, conf):
    conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = frame("key", [(key,) for key in range(20)])
    for text, expected_strategy in (
        ("x", "BroadcastHashJoin"),
        ("x" * 500, "SortMergeJoin"),
    ):
        joined_df = joins.lookup(facts_df, frame("key text", [(1, text)]), "key")
        assert (
            expected_strategy
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("deep", [False, True])
def test_pagination_has_no_overlaps_or_gaps(frame, rng, request, conf, deep):
    if deep:
        request.getfixturevalue("as_if_large")
        conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [rng.randrange(20) for _ in range(70)]
    df = frame("value", [(value,) for value in values])
    paged_rows = [
        row
        for page_number in range(4)
        for row in collect_rows(page(df, [F.desc("value")], page_number, 30))
    ]
    assert paged_rows == list(enumerate(sorted(values, reverse=True), start=1))


def test_histogram_bins_include_lower_edge(frame):
    edges = [0.1 + index * ((0.8 - 0.1) / 7) for index in range(7)]
    values = [
        *edges,
        *(np.nextafter(edge, 0).item() for edge in edges),
        0.8,
        float("nan"),
        None,
    ]
    assert collect_rows(
        histogram(frame("x", [(x,) for x in values]), "x", 0.1, 0.8, 7)
    ) == [(n + 1, edges[n], 2) for n in range(7)]


def test_format_money(frame):
    expected = {
        1234567.5: "1,234,568",
        2.5: "2",
        -0.4: "0",
        -0.5: "0",
        -1500.5: "-1,500",
        999.5: "1,000",
    }
    assert (
        dict(
            collect_rows(
                frame("x", [(x,) for x in expected]).select("x", format_money("x"))
            )
        )
        == expected
    )


def test_quantiles_are_exact(frame, rng):
    samplers = {
        "spread": lambda: rng.uniform(-1e6, 1e6),
        "one bucket": lambda: 5 + rng.random() * 1e-9,
        "ties": lambda: rng.choice([-1.0, -0.0, 0.0, 5e-324, 2.0]),
    }
    rows = [
        (group, sampler(), rng.randrange(1, 4))
        for group, sampler in samplers.items()
        for _ in range(101)
    ] + [("alone", 3.0, 1)]
    probabilities = {"least": 0.0, "q1": 0.25, "half": 0.5, "odd": 0.937, "most": 1.0}
    results = exact_quantiles(
        frame("group x copies", rows), "group", "x", probabilities, F.col("copies")
    ).collect()
    assert len(results) == 4
    for row in results:
        values = [
            x for group, x, weight in rows if group == row.group for _ in range(weight)
        ]
        assert (row.n, row.mean) == (len(values), pytest.approx(np.mean(values)))
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-14
        )


def test_as_of_join_looks_back_across_time_buckets(frame, rng, as_if_large):
    def generate_rows(size: int) -> list[tuple]:
        timestamps = [None, *range(-3000, 20_000, 500)]
        return [
            (
                rng.choice(["a", "a", "b", "c", None]),
                rng.choice(timestamps),
                rng.choice([None, 1, 2, 3]),
            )
            for _ in range(size)
        ]

    history = generate_rows(30)
    facts = generate_rows(150)

    def get_latest_as_of(key, timestamp) -> tuple:
        candidates = [
            (t, v)
            for k, t, v in history
            if None not in (k, t, v, timestamp) and k == key and t <= timestamp
        ]
        return max(candidates, default=(None, None))

    result_df = as_of_join(
        frame("key at note", facts),
        frame("key since value", history),
        "key",
        "at",
        "since",
        "value",
    )
    assert_same_rows(
        result_df,
        [
            (key, timestamp, note, *get_latest_as_of(key, timestamp))
            for key, timestamp, note in facts
        ],
    )


def test_sessionize_splits_only_when_gap_exceeds_limit(frame, rng):
    events = [
        (rng.choice("ab"), rng.randrange(-200, 400), rng.randrange(6))
        for _ in range(90)
    ] + [("c", 0, 1), ("c", 10, 2), ("c", 21, 3)]
    expected = []
    for key in "abc":
        sessions = []
        for _, time, item in sorted(event for event in events if event[0] == key):
            if not sessions or time - sessions[-1][-1][0] > 10:
                sessions.append([])
            sessions[-1].append((time, item))
        expected += [
            (key, session[0][0], session[-1][0], len({item for _, item in session}))
            for session in sessions
        ]
    assert_same_rows(
        sessionize(frame("key time item", events), ["key"], "time", "item", 10),
        expected,
    )


@pytest.mark.parametrize("shape", ["sorted chain", "shuffled chain", "random"])
def test_connected_components_follow_chains_of_any_length(frame, rng, shape):
    nodes = list(range(300))
    if shape == "random":
        node_values = [
            (rng.choice(nodes), rng.choice([0, *range(250)])) for _ in range(400)
        ]
    else:
        ordered_nodes = (
            rng.sample(nodes, len(nodes)) if shape == "shuffled chain" else nodes
        )
        node_values = [
            (node, index + offset)
            for index, node in enumerate(ordered_nodes)
            for offset in (0, 1)
        ]

    components = {node: {node} for node in nodes}
    for (node_a, value_a), (node_b, value_b) in itertools.combinations(node_values, 2):
        if value_a == value_b and components[node_a] is not components[node_b]:
            merged = components[node_a] | components[node_b]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components_by_value(
            frame("node value", node_values), "node", "value"
        ),
        expected,
    )


def test_fuzzy_join_finds_all_pairs_at_edit_distance_one(frame):
    texts = [
        "".join(letters)
        for size in range(4)
        for letters in itertools.product("aé🙂", repeat=size)
    ]

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    result_df = join_one_edit_apart(
        frame("a", [(text,) for text in texts]),
        frame("b", [(text,) for text in texts]),
        "a",
        "b",
    )
    assert_same_rows(
        result_df,
        [pair for pair in itertools.product(texts, texts) if is_one_edit_apart(*pair)],
    )


def test_count_reachable_counts_distinct_items(frame, rng):
    group_keys = [
        (rng.randrange(15), rng.choice([0, 0, None, *range(12)])) for _ in range(45)
    ]
    key_items = [
        (rng.choice([0, 0, 0, None, *range(10)]), rng.choice([None, *range(40)]))
        for _ in range(150)
    ]
    items_by_group = defaultdict(set)
    for (group, left_key), (right_key, item) in itertools.product(
        group_keys, key_items
    ):
        if left_key == right_key and None not in (left_key, item):
            items_by_group[group].add(item)
    result_df = count_reachable(
        frame("g key", group_keys), frame("key item", key_items), "g", "key", "item"
    )
    assert dict(collect_rows(result_df)) == {
        group: len(items) for group, items in items_by_group.items()
    }


def group_into_baskets(rows) -> list[set]:
    baskets = defaultdict(set)
    for basket, item in rows:
        if None not in (basket, item):
            baskets[basket].add(item)
    return list(baskets.values())


@pytest.mark.parametrize("shelved", [False, True])
def test_pair_counts(frame, rng, request, shelved):
    if shelved:
        request.getfixturevalue("as_if_large")
    rows = [
        (rng.choice([0, 0, 0, None, *range(40)]), rng.choice([None, *"abcdefghij"]))
        for _ in range(200)
    ]
    baskets = group_into_baskets(rows)
    item_counts = Counter(item for basket in baskets for item in basket)
    cooccurrences = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, count * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), count in cooccurrences.items()
    ]
    assert_same_rows(
        pair_counts(frame("basket item", rows), "basket", "item"), expected
    )


def test_frequent_itemsets_min_support_is_inclusive(frame, rng):
    rows = [
        (basket, item)
        for basket in range(700)
        for item in rng.sample("abcdef", rng.randrange(1, 4))
    ]
    rows += [(basket, "just enough") for basket in range(7)] + [
        (basket, "too few") for basket in range(6)
    ]
    itemset_counts = Counter(
        itemset
        for basket in group_into_baskets(rows)
        for size in range(1, 6)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    result_df = frequent_itemsets(
        frame("basket item", rows * 2), "basket", "item", Fraction(1, 100)
    )
    assert {
        tuple(sorted(items)): (count, support)
        for items, count, support in collect_rows(result_df)
    } == {
        itemset: (count, count / 700)
        for itemset, count in itemset_counts.items()
        if count >= 7
    }


def test_two_way_effects_match_closed_form_ridge_regression(frame, rng):
    rows = [
        (
            rng.choice([0, 0, 0, *range(12)]),
            rng.choice([0, 0, *range(20)]),
            rng.gauss(11, 1),
        )
        for _ in range(300)
    ]
    rows += [(12, 20, 14.0)]
    design = np.zeros((len(rows), 13 + 21))
    for index, (firm, role, _) in enumerate(rows):
        design[index, [firm, 13 + role]] = 1
    outcome = np.array([y for *_, y in rows])
    expected_effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(34), design.T @ (outcome - outcome.mean())
    )

    results = (
        two_way_effects(frame("firm role y", rows), "firm", "role", "y", penalty=5.0)
        .orderBy("firm")
        .collect()
    )
    assert [row.rows for row in results] == design[:, :13].sum(axis=0).tolist()
    assert [row.effect for row in results] == pytest.approx(
        expected_effects[:13], abs=1e-9
    )
