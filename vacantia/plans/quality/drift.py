"""Detect data drift in files that load successfully, such as a dropped column or a shifted distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.distances import kolmogorov_smirnov, total_variation
from vacantia.operators.frames import count_by, union_by_name
from vacantia.plans.loading.loads import parse_and_stage
from vacantia.schemas import get_column_names
from vacantia.session import run_concurrently
from vacantia.sources import csv_feeds
from vacantia.sources.feeds import ArchivedFeed
from vacantia.sources.tables import Source, read_table

# Distance metric for each column group. A group is counted in one pass, so its columns must have the same type.
DRIFT_METRICS = {
    ("max_salary",): kolmogorov_smirnov,
    ("views",): kolmogorov_smirnov,
    (
        "pay_period",
        "currency",
        "formatted_work_type",
        "formatted_experience_level",
    ): total_variation,
}


def delivery_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure per-column drift between each archived posting file and the stored postings, skipping rejected files.

    `null_share` is reported alongside `stored_null_share`, which is null for an empty table. `distance` (0 to 1)
    compares non-null values, using Kolmogorov-Smirnov for salary and views and total variation for the four
    categorical columns. It is null for all other columns and when either side has no values.
    """
    parsed = parse_and_stage(ArchivedFeed.of(spark, source, "job_postings"))
    delivered = csv_feeds.filter_accepted_records(
        parsed, csv_feeds.file_verdicts(parsed)
    )
    stored = read_table(spark, source, "job_postings")
    columns = get_column_names("job_postings")

    def compute_distances(column_group: Sequence[str]) -> DataFrame:
        values = union_by_name([delivered, stored]).unpivot(
            "file_name", list(column_group), "column_name", "value"
        )
        counts = count_by(
            values.filter(F.col("value").isNotNull()),
            "column_name",
            "file_name",
            "value",
        )
        return DRIFT_METRICS[column_group](counts, "column_name", "file_name")

    null_shares = F.array(
        *(F.try_divide(F.count("*") - F.count(name), F.count("*")) for name in columns)
    )
    per_file = delivered.groupBy("file_name").agg(
        F.count("*").alias("file_rows"), null_shares.alias("shares")
    )
    null_stats = per_file.select(
        "*", F.posexplode("shares").alias("place", "null_share")
    ).select(
        "file_name",
        F.get(F.lit(columns), "place").alias("column_name"),
        "file_rows",
        "null_share",
        F.get(stored.agg(null_shares).scalar(), "place").alias("stored_null_share"),
    )
    return null_stats.join(
        union_by_name(run_concurrently(spark, compute_distances, DRIFT_METRICS)),
        ["file_name", "column_name"],
        "left",
    )
