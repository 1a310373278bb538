"""Exact quantiles for groups of any size."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.operators.joins import materialize_for_reuse

# Log-scale buckets per power of two, giving each bucket a relative width of about 0.02%.
BUCKETS_PER_DOUBLING = 4096
MIN_EXPONENT = -1075


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: Mapping[str, float],
    weight: Column,
) -> DataFrame:
    """Compute `n`, `mean` and linearly interpolated quantiles of the finite `value` column per non-null `group`.

    `weight` is each row's frequency. Spark's built-in `percentile` holds an entire group in one task's memory, so
    values are instead counted in narrow buckets first, and only the buckets containing a target rank are sorted.
    """
    counts = materialize_for_reuse(
        df.groupBy(group, F.col(value).alias("_value"))
        .agg(F.sum(weight).alias("_copies"))
        .withColumn("_bucket", _bucket_index(F.col("_value")))
    )
    group_window = Window.partitionBy(group)
    buckets = (
        counts.groupBy(group, "_bucket")
        .agg(
            F.sum("_copies").alias("_held"),
            F.sum(F.col("_value") * F.col("_copies")).alias("_sum"),
        )
        .select(
            group,
            "_bucket",
            "_held",
            (
                F.sum("_held").over(group_window.orderBy("_bucket")) - F.col("_held")
            ).alias("_before"),
            F.sum("_held").over(group_window).alias("n"),
            (
                F.sum("_sum").over(group_window) / F.sum("_held").over(group_window)
            ).alias("mean"),
        )
    )

    positions = {
        name: (F.col("n") - 1) * probability
        for name, probability in probabilities.items()
    }
    target_ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets = buckets.filter(
        reduce(
            or_, (_range_contains("_before", "_held", rank) for rank in target_ranks)
        )
    )
    bucket_window = Window.partitionBy(group, "_bucket").orderBy("_value")
    ranked = counts.join(target_buckets, [group, "_bucket"]).withColumn(
        "_start",
        F.col("_before") + F.sum("_copies").over(bucket_window) - F.col("_copies"),
    )

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(
                F.when(
                    _range_contains("_start", "_copies", round_fn(position)),
                    F.col("_value"),
                )
            )
            for round_fn in (F.floor, F.ceil)
        )
        fraction = F.max(position - F.floor(position))
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    quantiles = (
        interpolate(position).alias(name) for name, position in positions.items()
    )
    return ranked.groupBy(group).agg(
        F.max("n").alias("n"), F.max("mean").alias("mean"), *quantiles
    )


def _bucket_index(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in `value`."""
    magnitude = F.floor((F.log2(F.abs(value)) - MIN_EXPONENT) * BUCKETS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _range_contains(start: str, length: str, position: Column) -> Column:
    return (position >= F.col(start)) & (position < F.col(start) + F.col(length))
