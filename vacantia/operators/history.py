"""Per-key temporal operations: as-of joins, sessionization and validity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.operators.joins import (
    lookup,
    salted_join,
    materialize_for_reuse,
    splittable_join,
)
from vacantia.operators.ranking import with_range_partition_id
from vacantia.session import discard, materialize

# Integer timestamps per time slice of an as-of join, which bounds the rows sorted in one window partition.
SLICE_LENGTH = 2**18


def as_of_join(
    facts: DataFrame, history: DataFrame, key: str, at: str, recorded: str, value: str
) -> DataFrame:
    """Add to each fact the `recorded` time and `value` of its key's latest history row at or before `at`.

    Ties resolve to the larger value, and both columns are null if no row matches. Facts and history are unioned into
    one timeline to avoid a range join. The timeline is split into slices to spread a hot key across tasks.
    """
    observations = history.select(key, F.col(recorded).alias("_time"), value).dropna()
    fact_times = facts.select(
        key, F.col(at).alias("_time"), F.lit(True).alias("_asked")
    ).dropna()
    timeline = materialize_for_reuse(
        observations.unionByName(fact_times, allowMissingColumns=True)
        .groupBy(key, "_time")
        .agg(F.max(value).alias(value), F.max("_asked").alias("_asked"))
        .select(
            key,
            "_time",
            "_asked",
            F.floor(F.col("_time") / SLICE_LENGTH).alias("_slice"),
            F.when(
                F.col(value).isNotNull(),
                F.struct(F.col("_time").alias(recorded), value),
            ).alias("_seen"),
        )
    )
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(key, "_slice")
        .agg(F.max("_seen").alias("_last"))
        .select(
            key, "_slice", F.max("_last").over(prior_slices_window).alias("_carried")
        )
    )
    forward_fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.withColumn("_seen", F.max("_seen").over(forward_fill_window))
        .filter("_asked")
        .join(carried_forward, [key, "_slice"])
        .select(
            key,
            F.col("_time").alias(at),
            F.coalesce("_seen", "_carried").alias("_seen"),
        )
    )
    return salted_join(facts, matches, [key, at], "left").select(
        *facts.columns, "_seen.*"
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time: str, item: str, max_gap: int
) -> DataFrame:
    """Group each key's events into sessions in which consecutive events are at most `max_gap` apart.

    Returns the keys with each session's `first` and `last` times and its number of distinct `items`. Events in a time
    bucket of width `max_gap` always share a session, so only one row per bucket is sorted, even for a hot key.
    """
    bucket_keys = [*keys, "_stretch"]
    bucketed_events = materialize_for_reuse(
        events.groupBy(
            *keys, F.floor(F.col(time) / max_gap).alias("_stretch"), item
        ).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    window = Window.partitionBy(*keys).orderBy("_stretch")
    is_session_start = F.coalesce(
        F.col("first") - F.lag("last").over(window) > max_gap, F.lit(True)
    )
    bucket_sessions = (
        bucketed_events.groupBy(*bucket_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("_opened", F.when(is_session_start, F.col("first")))
        .select(*bucket_keys, F.max("_opened").over(window).alias("_run"))
    )
    return (
        splittable_join(bucketed_events, bucket_sessions, bucket_keys)
        .groupBy(*keys, F.col("_run").alias("first"))
        .agg(F.max("last").alias("last"), F.count_distinct(item).alias("items"))
    )


def build_validity_intervals(
    df: DataFrame, key: str, order: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions per key by merging consecutive rows, ascending by `order`, with equal `tracked` values.

    Returns the key, `version` (from 1), the tracked columns, `valid_from` (the first `order` column of the version's
    first row), `valid_to` (the next version's `valid_from`, or null) and the row count (`sightings`). Comparisons are
    null-safe, and NaN equals NaN.

    Hot keys are range-partitioned and each range is processed independently. Only one row per key and range is then
    sorted, to merge versions that span a range boundary and to offset the version numbers.
    """
    values = F.col("_values")
    row_num = F.col("_place")
    partitioned = with_range_partition_id(
        df.select(key, *order, F.struct(*tracked).alias("_values")), [key], order
    )
    range_window = Window.partitionBy(key, "_range")
    order_window = range_window.orderBy(*order)
    row_num_window = range_window.orderBy("_place")
    numbered = partitioned.withColumns(
        {
            "_place": F.row_number().over(order_window),
            "_rows": F.count("*").over(range_window),
            "_same": values.eqNullSafe(F.lag(values).over(order_window)),
        }
    )
    segments = materialize(
        numbered.filter(~F.col("_same")).select(
            key,
            "_range",
            F.struct(values, F.col(order[0]).alias("valid_from")).alias("_start"),
            F.row_number().over(row_num_window).alias("_piece"),
            (
                F.coalesce(F.lead(row_num).over(row_num_window), F.col("_rows") + 1)
                - row_num
            ).alias("sightings"),
        )
    )
    discard(partitioned)

    boundaries = segments.groupBy(key, "_range").agg(
        F.min_by("_start._values", "_piece").alias("_first"),
        F.max_by("_start._values", "_piece").alias("_last"),
        F.count("*").alias("_pieces"),
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    continues_previous = (
        F.col("_first").eqNullSafe(F.lag("_last").over(key_window)).cast("long")
    )
    version_offsets = (
        boundaries.withColumn("_new", F.col("_pieces") - continues_previous)
        .select(
            key,
            "_range",
            (F.sum("_new").over(key_window) - F.col("_pieces")).alias("_shift"),
        )
        .filter(F.col("_shift") != 0)
    )
    versions = (
        lookup(segments, version_offsets, [key, "_range"], "left")
        .groupBy(
            key, (F.col("_piece") + F.coalesce("_shift", F.lit(0))).alias("version")
        )
        .agg(
            F.min_by("_start", "_range").alias("_start"),
            F.sum("sightings").alias("sightings"),
        )
    )
    next_versions = versions.select(
        key, F.col("version") - 1, "_start.valid_from"
    ).toDF(key, "version", "valid_to")
    return versions.join(next_versions, [key, "version"], "left").select(
        key, "version", "_start._values.*", "_start.valid_from", "valid_to", "sightings"
    )
