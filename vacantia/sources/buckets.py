"""Tables that are hash-bucketed by a key, so that they can be joined on it without a shuffle.

Spark assigns each bucket to one task regardless of size. Buckets with a hot key are therefore recorded as skewed
(`Buckets.crowded`): they are written by multiple tasks, and joins handle them separately.

Sizes are estimated from the rows, since tasks sort uncompressed data and file compression ratios vary widely.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from vacantia.operators import joins
from vacantia.operators.frames import array_literal, total

BUCKET_BYTES = 256 * 2**20
# Fixed in-memory size of each value, excluding variable-length data and nested fields.
VALUE_BYTES = 8
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16
# A key with about this many rows marks its bucket as skewed. Below it, the key's two-table join output fits one task.
HOT_KEY_MIN_ROWS = 512
SAMPLE_FRACTION = 1 / 64
BUCKET_ID_PATTERN = r"_([0-9]+)(?:\..*)?\z"


@dataclass(frozen=True)
class Buckets:
    key: str
    count: int
    crowded: tuple[int, ...] = ()

    @classmethod
    def for_size(cls, key: str, size: int) -> "Buckets":
        """Return a bucket spec for a table of `size` bytes. The count is a power of two, so it rarely changes."""
        target_count = min(max(size / BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)
        return cls(key, 2 ** math.ceil(math.log2(target_count)))


class Load(NamedTuple):
    """Estimated statistics for one bucket: its uncompressed size in bytes and the row count of its hot keys."""

    size: int = 0
    hot_rows: float = 0


def bucket_filter(bucket_ids: list[int]) -> Column:
    """Return a predicate that selects the given buckets and prunes all other files without opening them."""
    return (
        F.regexp_extract("_metadata.file_name", BUCKET_ID_PATTERN, 1)
        .cast("int")
        .isin(bucket_ids)
    )


def with_size_and_sample_flag(df: DataFrame) -> DataFrame:
    """Add the columns that `measure` needs besides the key: the uncompressed row `_size` and a `_sampled` flag."""
    return df.withColumns(
        {"_size": _estimate_row_bytes(df), "_sampled": F.rand(seed=0) < SAMPLE_FRACTION}
    )


def measure(weighed: DataFrame, buckets: Buckets) -> list[Load]:
    """Collect per-bucket statistics from the output of `with_size_and_sample_flag`.

    The results can be summed to get the statistics for any divisor of the bucket count.
    """
    loads = [Load()] * buckets.count
    for bucket_id, size, hot_rows in _compute_bucket_stats(
        weighed, buckets.key, _bucket_id(buckets)
    ).collect():
        loads[bucket_id] = Load(size, hot_rows)
    return loads


def unpacked_bytes(loads: Sequence[Load]) -> int:
    """Return the estimated total in-memory size of the measured rows, regardless of file compression."""
    return sum(stats.size for stats in loads)


def write_buckets(
    df: DataFrame,
    folder: str,
    buckets: Buckets,
    temp_table: str,
    loads: Sequence[Load] = (),
) -> Buckets:
    """Write one sorted file per bucket (several if too large for a task) and return the spec with skewed buckets set.

    Salting spreads a bucket's keys across its write tasks, and a hot key's rows by input partition id, which is stable
    across task retries. Spark only writes buckets through its catalog, so `temp_table` is registered temporarily. It
    is an external table, so dropping it keeps the files.

    Bucket statistics are computed first, unless `loads` provides them for a multiple of the bucket count.
    """
    key = buckets.key
    num_buckets = buckets.count
    number = _bucket_id(buckets)
    if not loads or len(loads) % num_buckets:
        loads = measure(with_size_and_sample_flag(df), buckets)
    task_counts, skewed_buckets = [], []
    for bucket_id in range(num_buckets):
        bucket_stats = loads[bucket_id::num_buckets]
        hot_rows = sum(stats.hot_rows for stats in bucket_stats)
        task_counts.append(
            math.ceil(
                max(
                    unpacked_bytes(bucket_stats) / BUCKET_BYTES,
                    hot_rows / joins.ROWS_PER_TASK,
                    1,
                )
            )
        )
        if hot_rows:
            skewed_buckets.append(bucket_id)

    task_offset, num_salts = (
        array_literal(values, "array<int>")[number]
        for values in ([0, *accumulate(task_counts)], task_counts)
    )
    salt = F.pmod(
        F.pmod(F.xxhash64(key), num_salts) + F.spark_partition_id(), num_salts
    )
    repartitioned_df = (
        df.withColumn("_task", (task_offset + salt).cast("int"))
        .repartitionById(sum(task_counts), "_task")
        .drop("_task")
    )
    repartitioned_df.write.bucketBy(num_buckets, key).sortBy(key).saveAsTable(
        temp_table, format="parquet", path=folder
    )
    df.sparkSession.sql(f"DROP TABLE {temp_table}")
    return replace(buckets, crowded=tuple(skewed_buckets))


def _bucket_id(buckets: Buckets) -> Column:
    return F.pmod(F.hash(buckets.key), F.lit(buckets.count))


def _compute_bucket_stats(weighed: DataFrame, key: str, number: Column) -> DataFrame:
    """Estimate the uncompressed `size` and the hot key row count (`hot_rows`) of each `bucket`.

    Key sampling only affects how work is distributed, never the results.
    """
    sampled_key_hash = F.when(F.col("_sampled"), F.xxhash64(key))
    sizes_df = weighed.select(
        number.alias("bucket"), sampled_key_hash.alias("sampled"), "_size"
    )
    key_stats_df = sizes_df.groupBy("bucket", "sampled").agg(
        F.sum("_size").alias("size"), F.count("sampled").alias("cnt")
    )
    estimated_rows = F.col("cnt") / SAMPLE_FRACTION
    hot_rows = total(F.when(estimated_rows >= HOT_KEY_MIN_ROWS, estimated_rows))
    return key_stats_df.groupBy("bucket").agg(
        F.sum("size").alias("size"), hot_rows.alias("hot_rows")
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(
        _estimate_value_bytes(
            F.col(f"`{field.name.replace('`', '``')}`"), field.dataType
        )
        for field in df.schema
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    fixed_bytes = F.lit(VALUE_BYTES).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            fixed_bytes,
        )
    if isinstance(kind, StringType | BinaryType | ArrayType | MapType | VariantType):
        return fixed_bytes + F.coalesce(F.octet_length(value.cast("string")), F.lit(0))
    return fixed_bytes
