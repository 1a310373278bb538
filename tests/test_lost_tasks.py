"""Tests that retrying a task that failed after emitting rows neither drops nor duplicates rows."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from vacantia.operators.joins import many_to_many_join, salted_join
from vacantia.operators.ranking import with_global_row_number


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("lost by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def make_skewed_df(spark, value_col: str) -> DataFrame:
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(0, 90, 1, 3).select(key.alias("key"), row_id.alias(value_col))


def test_retried_writes_store_each_row_exactly_once(spark, database):
    df = make_skewed_df(spark, "a")
    database.replace("numbers", inject_task_failures(df))
    database.append("numbers", inject_task_failures(df), batch="again")
    assert_same_rows(database.read("numbers"), collect_rows(df) * 2)


def test_salted_joins_match_plain_join_after_retries(spark, as_if_large):
    left = make_skewed_df(spark, "a")
    right = make_skewed_df(spark, "b")
    expected = collect_rows(left.join(right, "key"))
    assert_same_rows(
        salted_join(inject_task_failures(left), inject_task_failures(right), "key"),
        expected,
    )
    assert_same_rows(
        many_to_many_join(
            inject_task_failures(left), inject_task_failures(right), "key", "a", "b"
        ),
        expected,
    )


def test_global_row_numbers_have_no_gaps_after_retries(spark):
    numbered_df = with_global_row_number(
        inject_task_failures(make_skewed_df(spark, "a")), [F.asc("a")]
    )
    assert_same_rows(
        numbered_df.select("position", "a"), [(i + 1, i) for i in range(90)]
    )
