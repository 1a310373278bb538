"""Skew-aware equi-joins that spread hot keys across tasks.

- `is_join_balanced` checks whether a join can safely skip skew handling.
- `splittable_join` is for aggregated or deduplicated rows. It needs no extra pass over the data.
- `many_to_many_join` is for the same kind of input, where a key can have many distinct rows on both sides.
- `salted_join` is for raw rows, where a key can have any number of duplicates. It detects hot keys first.
- `lookup` joins raw rows to a dimension table that is usually small. If it is, the rows aren't shuffled at all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.frames import array_literal, union_by_name, total
from vacantia.session import materialize

SMALL_INPUT_BYTES = 32 * 2**20
BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 500_000
SAMPLED_ROWS_PER_TASK = 500
PARTNERS_PER_SAMPLED = 16
ROWS_PER_SAMPLED_ROW = 64
MAX_JOIN_FANOUT = 8
MAX_SALTED_KEYS = 10_000
TASKS_PER_CORE = 2
LEFT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the inputs to `rows`, based on the file listings Spark already has."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the combined inputs to `rows` are small enough for a single task."""
    return input_bytes(rows) <= SMALL_INPUT_BYTES


def materialize_for_reuse(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for repeated reads, unless the input is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def is_join_balanced(left: DataFrame, right: DataFrame, key: str) -> bool:
    """Return whether a plain inner join is safe: no key exceeds the per-task row limit, and overall fan-out is low.

    This is estimated from a sample of each side's keys, so it must only affect the plan, never the result.
    """
    sampled = union_by_name(
        side.select(key)
        .dropna()
        .sample(1 / ROWS_PER_SAMPLED_ROW, seed << 32)
        .select(F.xxhash64(key).alias("_hash"), F.lit(seed).alias("_side"))
        for seed, side in enumerate((left, right))
    )
    num_left, num_right = (
        F.count_if(F.col("_side") == side) * float(ROWS_PER_SAMPLED_ROW)
        for side in range(2)
    )
    stats = sampled.groupBy("_hash").agg(
        (num_left * num_right).alias("pairs"), (num_left + num_right).alias("rows")
    )
    max_load, pairs, rows = stats.agg(
        F.max(F.col("pairs") + F.col("rows")), total("pairs"), total("rows")
    ).collect()[0]
    return (
        max_load or 0
    ) <= ROWS_PER_TASK and pairs <= ROWS_PER_TASK + MAX_JOIN_FANOUT * rows


def splittable_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left` and `right` so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits them only if both sides come directly from a shuffle, but Spark skips the shuffle for a side that was
    just grouped by the join key. Adding the key's hash to the join keys restores that shuffle. It also speeds up the
    sort, because IDs with a common prefix are compared as a single long instead of byte by byte.
    """
    keys = _normalize_join_keys(on, how)
    left, right = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, left_item: str, right_item: str
) -> DataFrame:
    """Inner join rows that are unique per key and item, such as a job's titles with its industries.

    A key with many items on both sides has far more output than input rows, so its partition doesn't look skewed.
    Each key is therefore salted by `left_item`, with about one salt per item in `right`, capped so that the replicated
    rows fit in one task. A key with even more items is large enough for AQE to split. The cost is driven by output
    size, so salting applies even to small inputs.
    """
    # Hash-based sampling is deterministic and only affects partitioning. The limit bounds the collected list.
    sampled = right.filter(
        F.pmod(F.xxhash64(key, right_item), F.lit(PARTNERS_PER_SAMPLED)) == 0
    )
    fanout = F.col("count") * PARTNERS_PER_SAMPLED
    high_fanout_keys = (
        sampled.groupBy(F.xxhash64(key).alias("_hash"))
        .count()
        .filter(F.col("count") > 2)
        .orderBy(F.desc("count"), "_hash")
        .limit(MAX_SALTED_KEYS)
        .select(
            "_hash", F.least(fanout, F.ceil(ROWS_PER_TASK / fanout)).alias("_salts")
        )
    )
    salt_counts = [row.asDict() for row in high_fanout_keys.collect()]
    if not salt_counts:
        return splittable_join(left, right, key)
    entries = array_literal(
        salt_counts, f"array<{high_fanout_keys.schema.simpleString()}>"
    )
    hot_keys = left.sparkSession.range(0, 1, 1, 1).select(F.inline(entries))
    # Pin the partition count for small inputs, since AQE coalesces by byte size and would undo the salting.
    num_partitions = (
        left.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
        if is_small(left)
        else None
    )
    return _salted_join(
        left, right, [key], "inner", hot_keys, F.xxhash64(left_item), num_partitions
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `left` and `right`, salting each hot key in `left` across as many tasks as it needs.

    The salt is derived from the input partition ID, which is stable across task retries and separates even identical
    rows. Matching rows in `right` are replicated once per salt; all other rows are joined unsalted.
    """
    keys = _normalize_join_keys(on, how)
    hot_keys = None if is_small(left) else _find_hot_keys(left, keys)
    if hot_keys is None or hot_keys.isEmpty():
        return splittable_join(left, right, keys, how)
    return _salted_join(left, right, keys, how, hot_keys, F.spark_partition_id())


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension table that is usually, but not always, small.

    The dimension is materialized and measured. It is broadcast if within the size limit; otherwise the join is salted.
    """
    keys = _normalize_join_keys(on, how)
    if is_small(facts):
        return facts.join(dimension, keys, how)
    dimension = materialize(dimension)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    return salted_join(facts, dimension, keys, how)


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether the measured size of a materialized DataFrame is within the broadcast limit."""
    return (
        stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def _normalize_join_keys(on: str | Sequence[str], how: str) -> list[str]:
    if how not in LEFT_PRESERVING_JOINS:
        raise ValueError(
            f"The join must be one of {LEFT_PRESERVING_JOINS}, not {how!r}"
        )
    return [on] if isinstance(on, str) else list(on)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
    salt_expr: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join with each hot key's left rows salted by `salt_expr` mod `_salts` and its right rows replicated per salt."""

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return side.withColumn("_hash", F.xxhash64(*keys)).join(
            F.broadcast(hot_keys), "_hash", "left"
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = (
        with_salt_counts(left)
        .withColumn("_salt", F.pmod(salt_expr, num_salts))
        .drop("_salts")
    )
    replicated = (
        with_salt_counts(right)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_salts")
    )
    if num_partitions:
        salted = salted.repartition(num_partitions, "_hash", *keys, "_salt")
    return salted.join(replicated, ["_hash", *keys, "_salt"], how).drop(
        "_hash", "_salt"
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the `_hash` and salt count (`_salts`) of each key estimated to exceed the per-task row limit.

    Sampling only affects partitioning, never the join result. The output is materialized so that both sides see the
    same keys, and is bounded to MAX_SALTED_KEYS rows of two longs. A key beyond that limit accounts for less than
    1 / MAX_SALTED_KEYS of the rows and is joined unsalted.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK)
    sampled = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_hash"))
        .count()
    )
    salt_counts = sampled.select(
        "_hash", F.ceil(F.col("count") / (fraction * ROWS_PER_TASK)).alias("_salts")
    )
    return materialize(
        salt_counts.filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
