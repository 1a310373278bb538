"""Compute the five dashboard KPIs together and store them as tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import union_by_name, total
from vacantia.operators.ranking import (
    desc_with_tiebreakers,
    with_global_row_number,
    page,
)
from vacantia.plans.dashboard import kpis
from vacantia.plans.links import drop_null_keys
from vacantia.plans.loading.loads import full_refresh, row_counts
from vacantia.plans.loading.updates import apply_files
from vacantia.schemas import FEEDS
from vacantia.session import discard, materialize, run_concurrently
from vacantia.sources.database import Database
from vacantia.sources.feeds import FeedSource
from vacantia.sources.results import ResultStore
from vacantia.sources.tables import Source, read_tables

log = logging.getLogger(__name__)

# Result tables in dashboard order, each mapped to the column that its chart shows.
KPI_MEASURES = {
    "kpi_top_titles": "cnt",
    "kpi_top_salaries": "avg_salary",
    "kpi_by_employee_count": "postings_count",
    "kpi_by_industry": "cnt",
    "kpi_by_work_type": "cnt",
}
KPIS_FROM_TITLE_INDUSTRY_TOTALS = (
    "kpi_top_titles",
    "kpi_top_salaries",
    "kpi_by_industry",
)


def dashboard_refresh(
    spark: SparkSession, source: Source, results: ResultStore | None = None
) -> DataFrame:
    """Store each of the five KPIs as a table, unless a fresh one exists, and return their union.

    Logs a warning for each empty KPI, and the total posting count. The join of postings and industries is
    computed once and shared by the three KPIs that need it.
    """
    results = results or ResultStore(Database.scratch(spark))
    definition = str(source)
    pairs = None
    if not all(
        results.is_fresh(name, definition) for name in KPIS_FROM_TITLE_INDUSTRY_TOTALS
    ):
        pairs = materialize(kpis.title_industry_totals(spark, source))

    def get_or_compute_kpi(name: str) -> DataFrame:
        df = results.serve(
            name, lambda: _kpi_with_position(spark, source, name, pairs), definition
        ).rows
        if df.isEmpty():
            log.warning("%s has no rows", name)
        return df

    kpi_tables = dict(
        zip(KPI_MEASURES, run_concurrently(spark, get_or_compute_kpi, KPI_MEASURES))
    )
    if pairs is not None:
        discard(pairs)
    log.info(
        "The dashboard covers %d postings",
        kpi_tables["kpi_by_work_type"].agg(total("cnt")).first()[0],
    )
    combined = union_by_name(
        kpi_tables[name].withColumns(
            {"kpi": F.lit(kpi_number), "value": F.col(measure).cast("double")}
        )
        for kpi_number, (name, measure) in enumerate(KPI_MEASURES.items(), start=1)
    )
    return combined.select(
        "kpi", "position", "title", "industry", "employee_count", "work_type", "value"
    )


def _kpi_with_position(
    spark: SparkSession, source: Source, name: str, pairs: DataFrame | None
) -> DataFrame:
    """Compute a KPI with a `position` column, since stored tables do not preserve row order."""

    def get_totals() -> DataFrame:
        return kpis.title_industry_totals(spark, source) if pairs is None else pairs

    if name == "kpi_top_titles":
        return page(
            kpis.top_by_posting_count(get_totals()),
            desc_with_tiebreakers("cnt", "title", "industry"),
            0,
            kpis.TOP_K,
        )
    if name == "kpi_top_salaries":
        return page(
            kpis.top_by_avg_salary(get_totals()),
            desc_with_tiebreakers("avg_salary", "title", "industry"),
            0,
            kpis.TOP_K,
        )
    if name == "kpi_by_employee_count":
        return with_global_row_number(
            kpis.kpi_by_employee_count(spark, source),
            [F.asc_nulls_last("employee_count")],
        )
    if name == "kpi_by_industry":
        per_industry = get_totals().groupBy("industry").agg(F.sum("cnt").alias("cnt"))
        return with_global_row_number(
            per_industry, desc_with_tiebreakers("cnt", "industry")
        )
    return with_global_row_number(
        kpis.kpi_by_work_type(spark, source), desc_with_tiebreakers("cnt", "work_type")
    )


def force_refresh_dashboard(spark: SparkSession, database: Database) -> DataFrame:
    """Run `dashboard_refresh` after the tables have changed, treating cached results as stale regardless of age."""
    return dashboard_refresh(spark, database, ResultStore(database, max_age_seconds=0))


def with_summary(dashboard: DataFrame, summary: DataFrame, *labels: str) -> DataFrame:
    """Prepend a job's summary counts to the combined KPIs as kpi 0, each with its `position`, `labels` and `value`."""
    return union_by_name(
        [summary.select(F.lit(0).alias("kpi"), "position", *labels, "value"), dashboard]
    ).select("kpi", "position", *labels, *dashboard.columns[2:])


def run_full_pipeline(
    spark: SparkSession, folder: FeedSource, database: Database | str
) -> DataFrame:
    """Rebuild the database from the delivered files in `folder`, then store and return its KPIs."""
    database = Database.of(spark, database)
    full_refresh(spark, folder, database)
    return force_refresh_dashboard(spark, database)


def apply_delivery(
    spark: SparkSession, folder: FeedSource, database: Database | str
) -> DataFrame:
    """Run the daily incremental load: apply the new files in `folder` to the database, then store and return its KPIs.

    See `apply_files` for the rules. The KPIs are refreshed even with no new files, since a previous run may have stopped
    before refreshing them. Eight additional rows with kpi 0 hold the row count of each `table_name` as `value`.
    """
    database = Database.of(spark, database)
    tables = sorted(FEEDS)
    apply_files(spark, folder, database)
    dashboard = force_refresh_dashboard(spark, database)
    # Reuse the dashboard's posting count to avoid merging the postings with their changes again.
    posting_count = database.read("kpi_by_work_type").agg(
        F.lit("job_postings").alias("table_name"), total("cnt").alias("row_count")
    )
    other_counts = row_counts(
        database, (table for table in tables if table != "job_postings")
    )
    table_counts = union_by_name([posting_count, other_counts]).withColumns(
        {
            "position": F.array_position(F.lit(tables), F.col("table_name")),
            "value": F.col("row_count"),
        }
    )
    return with_summary(dashboard, table_counts, "table_name")


def empty_result_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each of the five KPIs would be empty, without computing them."""
    postings, job_industries, snapshots = read_tables(
        spark, source, "job_postings", "job_industries", "employee_counts"
    )
    salary_counts = (
        drop_null_keys(postings)
        .groupBy("job_id")
        .agg(F.count("max_salary").alias("salaries"))
    )
    matched_totals = salary_counts.join(
        job_industries.select("job_id").distinct(), "job_id"
    ).agg(F.count("*").alias("jobs"), total("salaries").alias("salaries"))

    def explode_flags(empty_flags: dict[int, Column]) -> Column:
        return F.inline(
            F.array(
                *(
                    F.struct(F.lit(kpi).alias("kpi"), flag.alias("is_empty"))
                    for kpi, flag in empty_flags.items()
                )
            )
        )

    no_jobs = F.col("jobs") == 0
    no_rows = F.count("*") == 0
    return union_by_name(
        [
            matched_totals.select(
                explode_flags({1: no_jobs, 2: F.col("salaries") == 0, 4: no_jobs})
            ),
            snapshots.limit(1).agg(F.lit(3).alias("kpi"), no_rows.alias("is_empty")),
            postings.limit(1).agg(F.lit(5).alias("kpi"), no_rows.alias("is_empty")),
        ]
    )
