"""Top-k selection, pagination, row numbering and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.operators.joins import lookup
from vacantia.session import materialize

# Pages within this many rows use a top-k query: each task keeps only its top rows, which avoids a full sort.
SHALLOW_PAGE_ROWS = 10_000


def desc_with_tiebreakers(measure: str, *ties: str) -> list[Column]:
    """Return a total ordering: `measure` descending, then `ties` ascending by code point, all with nulls last."""
    return [
        F.desc_nulls_last(measure),
        *(F.asc_nulls_last(tiebreaker) for tiebreaker in ties),
    ]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so a skewed group receives at most `k` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    ranked = df.withColumn("rank", row_number).filter(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def first_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return top_k_per_group(df, groups, order, 1).drop("rank")


def with_global_row_number(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Prepend `position`, a 1-based global row number in `order`, without moving all rows to one partition.

    Rows are range-sorted and numbered within each partition; only the partition sizes go through a single task.
    """
    sorted_df = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    partition_sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    offsets = partition_sizes.select(
        "_range", (preceding_rows - F.col("_first") + 1).alias("_shift")
    )
    return lookup(sorted_df, offsets, "_range").select(
        (F.col("_id") + F.col("_shift")).alias("position"), *df.columns
    )


def with_range_partition_id(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by `groups` and then `order`, and add the partition id as `_range`.

    This bounds a window over `_range` and `groups` regardless of group size, and at most one group spans each
    partition boundary. Ties may also be split. The boundaries come from sampling, so the result is materialized.
    """
    partitioned = df.withColumn("_range", F.spark_partition_id()).repartitionByRange(
        *groups, *order, "_range"
    )
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a running total of each amount per group, without moving a large group to one partition.

    Amounts must not be null. Null keys form their own group, and ties in `order` are broken arbitrarily.
    """
    partitioned = with_range_partition_id(df, groups, order).withColumn(
        "_stretch", F.struct("_range", *groups)
    )
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", *groups)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            F.struct("_range", *groups).alias("_stretch"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ),
        )
        .dropna()
    )
    running_window = (
        Window.partitionBy("_range", *groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (
            F.sum(amount).over(running_window) + F.coalesce(f"_{name}_before", F.lit(0))
        ).alias(name)
        for name, amount in amounts.items()
    )
    return lookup(partitioned, offsets, "_stretch", "left").select(*df.columns, *totals)


def page(df: DataFrame, order: Sequence[Column], number: int, size: int) -> DataFrame:
    """Return page `number` (0-based) of `df` sorted by `order`, with the global `position` as the first column."""
    if number < 0 or size < 1:
        raise ValueError("A page needs a number from 0 and a size from 1")
    first = number * size + 1
    last = (number + 1) * size
    if last <= SHALLOW_PAGE_ROWS:
        position = F.row_number().over(Window.orderBy(*order)).cast("long")
        numbered = top_k(df, order, last).select(
            position.alias("position"), *df.columns
        )
    else:
        numbered = with_global_row_number(df, order)
    return numbered.filter(F.col("position").between(first, last)).orderBy("position")
