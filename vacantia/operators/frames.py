"""DataFrame helpers shared across jobs."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.functions.numbers import convert_or_fail


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def array_literal(value: object, data_type: str) -> Column:
    """Build an array literal of any length. It is sent to the JVM as one JSON string and needs no Python worker."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once, preventing the optimizer from inlining `value` into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns listed in `schema` to their declared types. An invalid value fails the job."""
    return df.withColumns(
        {
            field.name: convert_or_fail(F.col(field.name), field.dataType, field.name)
            for field in schema
        }
    )


def count_by(
    df: DataFrame, *keys: Column | str, of: str = "*", name: str = "cnt"
) -> DataFrame:
    """Count rows per group, or the non-null values of column `of`. Null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(of).alias(name))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def histogram(
    df: DataFrame, column: str, low: float, high: float, num_bins: int
) -> DataFrame:
    """Count values from `low` to `high` in equal-width bins numbered from 1. The last bin includes `high`."""
    if not low < high or num_bins < 1:
        raise ValueError("A histogram needs low < high and at least one bin")
    value = F.col(column)
    width = (high - low) / num_bins
    # Floating-point division can put a value near an edge in the adjacent bin, so check against the bin edges.
    approx = F.floor((value - low) / width)
    index = F.when(value < low + approx * width, approx - 1).when(
        value >= low + (approx + 1) * width, approx + 1
    )
    bin_number = F.least(F.coalesce(index, approx) + 1, F.lit(num_bins))
    counts = count_by(df.filter(value.between(low, high)), bin_number.alias("bin"))
    return counts.select(
        "bin", (low + (F.col("bin") - 1) * width).alias("bin_from"), "cnt"
    ).orderBy("bin")
