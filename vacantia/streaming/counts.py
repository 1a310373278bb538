"""Streaming KPIs for job postings. Late data is always accepted, so none of the queries uses a watermark."""

from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.times import parse_epoch_millis, to_utc_date
from vacantia.operators.frames import count_by, union_by_name
from vacantia.operators.joins import lookup
from vacantia.plans.dashboard.kpis import work_type_counts
from vacantia.plans.links import (
    count_industry_links,
    latest_snapshots,
    mean_salary,
    rollup_by_industry,
    aggregate_postings,
)
from vacantia.session import run_concurrently
from vacantia.sources.database import Database
from vacantia.streaming.runner import (
    COMPACTED_BATCH_NAME,
    Pace,
    append_batch,
    merge_batch,
    read_result,
    read_stream,
    run_stream,
)

SUM_COLUMNS = ("cnt", "salaries", "salary_sum")
HEADCOUNT_TABLE = "live_headcount"

# Maximum job IDs per batch to push down to Parquet as an IN filter. Larger sets use range filters.
NAMED_JOBS = 1_000
JOB_RANGES, LONGEST_PREFIX = 64, 16


def stream_work_type_counts(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain posting counts per work type in the `live_work_type_counts` table."""
    database, table = database or Database.scratch(spark), "live_work_type_counts"

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("work_type").agg(F.sum("cnt").alias("cnt"))

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        merge_batch(database, table, work_type_counts(batch_df), batch, sum_counts)

    postings_df = read_stream(spark, folder, "job_postings", pace).select(
        "formatted_work_type"
    )
    run_stream(postings_df, database, table, "append", pace, write_batch)
    return read_result(database, table, "work_type string, cnt bigint")


def stream_latest_headcount(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert snapshots into the `live_headcount` table and return the result of `read_latest_headcount`.

    Each batch appends its latest snapshot per company without reading existing rows. Compaction drops superseded
    rows later. Reads deduplicate across all batches, so a late-arriving snapshot never replaces a newer one.
    """
    database = database or Database.scratch(spark)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        append_batch(
            database,
            HEADCOUNT_TABLE,
            latest_snapshots(batch_df),
            batch,
            latest_snapshots,
        )

    run_stream(
        read_stream(spark, folder, "employee_counts", pace),
        database,
        HEADCOUNT_TABLE,
        "append",
        pace,
        write_batch,
    )
    return read_latest_headcount(database)


def read_latest_headcount(database: Database) -> DataFrame:
    """Return the latest snapshot per company written by `stream_latest_headcount`."""
    schema = "company_id string, employee_count bigint, follower_count bigint, time_recorded bigint"
    return latest_snapshots(read_result(database, HEADCOUNT_TABLE, schema))


def stream_daily_postings(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain distinct job counts per UTC listing date and work type in the `live_daily_postings` table.

    Spark's state store tracks the first and last batch timestamp for each job, and only new jobs increment the daily
    count. Unlike `dropDuplicates`, this aggregation combines duplicates map-side, before the shuffle.
    """
    database, table = database or Database.scratch(spark), "live_daily_postings"
    seen_jobs_df = (
        read_stream(spark, folder, "job_postings", pace)
        .select(
            to_utc_date(parse_epoch_millis("listed_time")).alias("day"),
            F.col("formatted_work_type").alias("work_type"),
            "job_id",
            # In a stream this is the batch timestamp, which Spark logs and reuses on replay.
            F.current_timestamp().alias("seen"),
        )
        .dropna(subset=["day", "job_id"])
        .groupBy("day", "work_type", "job_id")
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("day", "work_type").agg(F.sum("jobs").alias("jobs"))

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        merge_batch(
            database,
            table,
            count_by(batch_df.filter("is_new"), "day", "work_type", name="jobs"),
            batch,
            sum_counts,
        )

    run_stream(seen_jobs_df, database, table, "update", pace, write_batch)
    return read_result(database, table, "day date, work_type string, jobs bigint")


def stream_industry_counts(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain posting counts and mean salary per industry in the `live_industry_counts` table from two streams.

    Either side may arrive first, with unbounded delay. A stream-stream join would keep every row in state and emit
    every pair. Instead, each side is pre-aggregated by job and joined incrementally: new postings with all links,
    and previous postings with new links. The aggregates are stored sorted by job ID, so a batch can skip files and
    pages that cannot contain its jobs.
    """
    database, table = database or Database.scratch(spark), "live_industry_counts"
    job_table = f"{table}_jobs"
    link_table = f"{table}_links"
    postings_df = read_stream(spark, folder, "job_postings", pace).select(
        "job_id", "max_salary", F.lit(False).alias("is_link")
    )
    links_df = read_stream(spark, folder, "job_industries", pace).withColumn(
        "is_link", F.lit(True)
    )

    def merge_aggregates(aggregates_df: DataFrame) -> DataFrame:
        return (
            aggregates_df.groupBy("industry")
            .agg(*(F.sum(column).alias(column) for column in SUM_COLUMNS))
            .withColumn("avg_salary", mean_salary())
        )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        aggregates_by_table = {
            job_table: aggregate_postings(batch_df.filter(~F.col("is_link"))),
            link_table: count_industry_links(batch_df.filter("is_link")),
        }

        def append_aggregates(target_table: str) -> DataFrame:
            aggregates_df = (
                aggregates_by_table[target_table]
                .withColumn("batch", F.lit(batch))
                .sortWithinPartitions("job_id")
            )
            return append_batch(
                database, target_table, aggregates_df, batch, _aggregate_by_job
            )

        new_jobs_df, new_links_df = run_concurrently(
            spark, append_aggregates, aggregates_by_table
        )
        delta_dfs = [
            rollup_by_industry(
                new_jobs_df, filter_by_job_ids(database.read(link_table), new_jobs_df)
            )
        ]
        if database.batches(job_table) != [batch]:
            previous_jobs_df = database.read(job_table).filter(F.col("batch") != batch)
            delta_dfs.append(
                rollup_by_industry(
                    filter_by_job_ids(previous_jobs_df, new_links_df), new_links_df
                )
            )
        merge_batch(
            database,
            table,
            union_by_name(delta_dfs).withColumn("avg_salary", mean_salary()),
            batch,
            merge_aggregates,
        )

    run_stream(
        union_by_name([postings_df, links_df]),
        database,
        table,
        "append",
        pace,
        write_batch,
    )
    schema = "industry string, cnt bigint, avg_salary double"
    return read_result(database, table, schema).select("industry", "cnt", "avg_salary")


def filter_by_job_ids(stored: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter `stored` to the job IDs in `new_df`, using Parquet predicate pushdown."""
    job_ids_df = new_df.select("job_id").dropna()
    probed_ids = _probe_job_ids(job_ids_df)
    if len(probed_ids) <= NAMED_JOBS:
        return stored.filter(F.col("job_id").isin(probed_ids))
    range_filter = reduce(
        or_,
        (
            F.col("job_id").between(min_id, max_id)
            for min_id, max_id in _compute_job_id_ranges(job_ids_df)
        ),
    )
    return lookup(
        stored.filter(range_filter), job_ids_df.distinct(), "job_id", "left_semi"
    )


def _probe_job_ids(job_ids_df: DataFrame) -> list[str]:
    """Return all distinct job IDs, or a subset larger than NAMED_JOBS.

    Reading the first rows is enough unless they are mostly duplicates.
    """
    sample_size = 4 * (NAMED_JOBS + 1)
    rows = job_ids_df.take(sample_size)
    if len(rows) == sample_size and len(set(rows)) <= NAMED_JOBS:
        rows = job_ids_df.distinct().take(NAMED_JOBS + 1)
    return sorted({row.job_id for row in rows})


def _compute_job_id_ranges(job_ids_df: DataFrame) -> list[tuple[str, str]]:
    """Return at most JOB_RANGES inclusive (min, max) ranges that cover all IDs in `job_ids_df`.

    IDs are grouped by the longest prefix that stays within this limit. A late-arriving job then gets its own range
    instead of widening the range of recent jobs across the full history.

    Approximate distinct counts rule out prefix lengths with far too many groups without shuffling the IDs. The ranges
    are exact: they are computed for the longest remaining length, then merged by shorter prefixes to meet the limit.
    """
    prefixes = [
        F.substring("job_id", 1, length) for length in range(LONGEST_PREFIX + 1)
    ]
    approx_counts = job_ids_df.agg(*map(F.approx_count_distinct, prefixes)).first()
    prefix_length = max(
        length
        for length, group_count in enumerate(approx_counts)
        if group_count <= 2 * JOB_RANGES
    )
    bounds = (
        job_ids_df.groupBy(prefixes[prefix_length])
        .agg(F.min("job_id"), F.max("job_id"))
        .collect()
    )
    ranges = sorted((min_id, max_id) for _, min_id, max_id in bounds)
    while len(ranges) > JOB_RANGES:
        prefix_length -= 1
        groups = [
            list(group)
            for _, group in groupby(
                ranges, lambda id_range: id_range[0][:prefix_length]
            )
        ]
        ranges = [(group[0][0], group[-1][1]) for group in groups]
    return ranges


def _aggregate_by_job(stored: DataFrame) -> DataFrame:
    """Sum the per-job aggregates across batches, sorted so that each file covers a range of job IDs."""
    group_keys = [
        column for column in stored.columns if column in ("job_id", "industry")
    ]
    sum_exprs = [
        F.sum(column).alias(column)
        for column in stored.columns
        if column not in (*group_keys, "batch")
    ]
    return (
        stored.groupBy(*group_keys)
        .agg(*sum_exprs)
        .withColumn("batch", F.lit(COMPACTED_BATCH_NAME))
        .orderBy(*group_keys)
    )
