"""Compare every job that has an exact result with its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_same_rows,
    lower_size_limits,
    collect_rows,
    run_duckdb,
    write_tables,
)
from vacantia.plans.dashboard import kpis, refresh
from vacantia.plans.dashboard import sql as dashboard_sql
from vacantia.plans.employers import (
    directory,
    headcount,
    identity,
    profiles,
    resolution,
)
from vacantia.plans.employers import sql as employers_sql
from vacantia.plans.explore import adhoc, samples, views
from vacantia.plans.explore import sql as explore_sql
from vacantia.plans.loading import history, loads, merges, previews
from vacantia.plans.loading import sql as loading_sql
from vacantia.plans.market import demand, pay, trends
from vacantia.plans.market import sql as market_sql
from vacantia.plans.quality import cleaning, deliveries, drift, tables
from vacantia.plans.quality import sql as quality_sql
from vacantia.streaming import counts, ingest
from vacantia.streaming import sql as streaming_sql

REFERENCE_SQL_BY_JOB = {
    loads.load_industries: loading_sql.INDUSTRY_LINKS,
    merges.upsert_job_postings: loading_sql.MERGED_JOB_POSTINGS,
    merges.upsert_companies: loading_sql.MERGED_COMPANIES,
    history.posting_history: loading_sql.POSTING_VERSIONS,
    previews.preview_benefits: loading_sql.BENEFIT_RECORDS,
    previews.preview_job_postings: loading_sql.JOB_POSTING_RECORDS,
    previews.ragged_postings: loading_sql.RAGGED_POSTINGS,
    previews.quoted_descriptions: loading_sql.QUOTED_DESCRIPTIONS,
    previews.preview_employee_counts: loading_sql.EMPLOYEE_COUNT_RECORDS,
    previews.with_delivered_skills: loading_sql.SKILLS_WITH_DELIVERY,
    previews.document_outcomes: loading_sql.DOCUMENT_OUTCOMES,
    previews.document_elements: loading_sql.DOCUMENT_ELEMENTS,
    previews.traced_companies: loading_sql.COMPANIES_WITH_LINEAGE,
    previews.preview_companies: loading_sql.FLATTENED_COMPANIES,
    previews.preview_company_industries: loading_sql.FLATTENED_COMPANY_INDUSTRIES,
    previews.preview_company_specialities: loading_sql.FLATTENED_COMPANY_SPECIALITIES,
    previews.preview_job_industries: loading_sql.FLATTENED_JOB_INDUSTRIES,
    refresh.dashboard_refresh: dashboard_sql.STACKED_KPIS,
    refresh.empty_result_check: dashboard_sql.EMPTY_KPIS,
    kpis.kpi_top_titles: dashboard_sql.TOP_TITLES,
    kpis.kpi_top_salaries: dashboard_sql.TOP_SALARIES,
    kpis.kpi_by_employee_count: dashboard_sql.POSTINGS_BY_EMPLOYEE_COUNT,
    kpis.kpi_by_industry: dashboard_sql.POSTINGS_BY_INDUSTRY,
    kpis.kpi_by_work_type: dashboard_sql.POSTINGS_BY_WORK_TYPE,
    kpis.kpi_top_titles_per_industry: dashboard_sql.TOP_TITLES_PER_INDUSTRY,
    kpis.kpi_top_salaries_per_industry: dashboard_sql.TOP_SALARIES_PER_INDUSTRY,
    kpis.labelled_title_rankings: dashboard_sql.LABELLED_TITLE_RANKINGS,
    kpis.kpi_by_industry_name: dashboard_sql.POSTINGS_BY_INDUSTRY_NAME,
    kpis.kpi_salary_distribution: dashboard_sql.SALARY_DISTRIBUTION,
    kpis.kpi_top_companies: dashboard_sql.TOP_COMPANIES,
    kpis.kpi_by_company_size: dashboard_sql.POSTINGS_BY_COMPANY_SIZE,
    kpis.work_type_shares: dashboard_sql.WORK_TYPE_SHARES,
    kpis.dashboard_cube: dashboard_sql.FILTER_CUBE,
    deliveries.csv_load_report: quality_sql.CSV_FILE_VALIDATION,
    deliveries.csv_header_audit: quality_sql.HEADER_PROBLEMS,
    deliveries.json_key_profile: quality_sql.JSON_KEY_PROFILE,
    tables.orphan_report: quality_sql.ORPHANS,
    tables.duplicate_report: quality_sql.DUPLICATES,
    tables.posting_column_profile: quality_sql.POSTING_COLUMN_PROFILE,
    tables.industry_label_gaps: quality_sql.INDUSTRY_LABEL_GAPS,
    tables.dedupe_job_postings: quality_sql.DEDUPLICATED_POSTINGS,
    tables.salary_outliers: quality_sql.SALARY_OUTLIERS,
    cleaning.clean_database: quality_sql.CLEAN_KPIS,
    drift.delivery_drift: quality_sql.FILE_DRIFT,
    resolution.resolve_employers: employers_sql.RESOLVED_EMPLOYERS,
    directory.company_table: employers_sql.COMPANY_PAGES,
    identity.company_name_match_audit: employers_sql.NAME_MATCHES,
    identity.company_name_near_matches: employers_sql.NEAR_MATCHES,
    identity.company_identity_groups: employers_sql.IDENTITY_GROUPS,
    headcount.postings_by_headcount_band: employers_sql.POSTINGS_BY_HEADCOUNT_BAND,
    headcount.headcount_at_listing: employers_sql.HEADCOUNT_AT_LISTING,
    headcount.headcount_monthly_growth: employers_sql.HEADCOUNT_GROWTH,
    profiles.company_profiles: employers_sql.COMPANY_PROFILES,
    profiles.posting_profiles: employers_sql.POSTING_PROFILES,
    profiles.postings_by_company_industry: employers_sql.POSTINGS_BY_COMPANY_INDUSTRY,
    profiles.top_specialities_per_industry: employers_sql.TOP_SPECIALITIES,
    pay.salary_labels: market_sql.SALARY_LABELS,
    pay.yearly_pay_by_industry: market_sql.YEARLY_PAY_BY_INDUSTRY,
    pay.skill_pay: market_sql.SKILL_PAY,
    demand.top_skills_per_industry: market_sql.TOP_SKILLS,
    demand.skill_pairs: market_sql.SKILL_PAIRS,
    demand.benefit_coverage: market_sql.BENEFIT_COVERAGE,
    demand.frequent_benefit_bundles: market_sql.BENEFIT_BUNDLES,
    demand.apply_rates: market_sql.APPLY_RATES,
    trends.monthly_industry_trend: market_sql.MONTHLY_INDUSTRY_TREND,
    trends.open_postings_per_day: market_sql.OPEN_POSTINGS,
    trends.repost_runs: market_sql.REPOST_RUNS,
    trends.time_to_close: market_sql.POSTING_SURVIVAL_RATES,
    adhoc.stated_benefits: explore_sql.STATED_BENEFITS,
    adhoc.sql_query: explore_sql.SKILLS_BY_LOCATION,
    adhoc.companies_by_country: explore_sql.COMPANIES_BY_COUNTRY,
    samples.sample_jobs: explore_sql.SAMPLED_JOBS,
    samples.sample_linked_tables: explore_sql.SAMPLED_LINKED_ROWS,
    samples.postings_page: explore_sql.POSTINGS_PAGE,
    samples.companies_page: explore_sql.COMPANIES_PAGE,
    views.all_postings: explore_sql.ALL_POSTINGS,
    views.store_location_counts: explore_sql.POSTINGS_BY_LOCATION,
    views.posting_headlines: explore_sql.POSTING_HEADLINES,
    views.salaried_postings: explore_sql.SALARIED_POSTINGS,
    views.postings_in_salary_range: explore_sql.POSTINGS_IN_SALARY_RANGE,
    views.postings_with_industries: explore_sql.POSTINGS_WITH_INDUSTRIES,
    views.snapshots_with_company: explore_sql.SNAPSHOTS_WITH_COMPANY,
    views.companies_with_postings: explore_sql.COMPANIES_WITH_POSTINGS,
    views.labelled_industry_links: explore_sql.LABELLED_INDUSTRY_LINKS,
    views.postings_by_type_and_level: explore_sql.POSTINGS_BY_TYPE_AND_LEVEL,
    views.salaries_by_location: explore_sql.SALARIES_BY_LOCATION,
    views.mean_salary_by_period: explore_sql.MEAN_SALARY_BY_PERIOD,
    views.posting_total: explore_sql.POSTING_TOTAL,
    views.views_distribution: explore_sql.VIEWS_DISTRIBUTION,
    views.most_viewed_postings: explore_sql.MOST_VIEWED_POSTINGS,
    views.most_viewed_per_work_type: explore_sql.MOST_VIEWED_PER_WORK_TYPE,
    views.postings_by_location: explore_sql.POSTINGS_BY_LOCATION,
    views.companies_by_size: explore_sql.COMPANIES_BY_SIZE,
    views.company_name_spellings: explore_sql.COMPANY_NAME_SPELLINGS,
    views.strict_numbers: explore_sql.VIEWS_AS_DOUBLES,
    views.listing_times: explore_sql.LISTING_TIMES,
    views.applies_as_numbers: explore_sql.APPLIES_AS_NUMBERS,
    views.posting_engagement: explore_sql.POSTING_ENGAGEMENT,
    views.labelled_period_means: explore_sql.LABELLED_PERIOD_MEANS,
    ingest.stream_json_ingest: loading_sql.DOCUMENT_OUTCOMES,
    counts.stream_work_type_counts: dashboard_sql.POSTINGS_BY_WORK_TYPE,
    counts.stream_industry_counts: streaming_sql.INDUSTRY_COUNTS,
    counts.stream_daily_postings: streaming_sql.DAILY_POSTINGS,
    counts.stream_latest_headcount: streaming_sql.LATEST_HEADCOUNT,
}


@pytest.fixture(
    scope="module", params=["sample", "messy", "messy as if large", "empty"]
)
def outcomes(request, spark, data_dir, messy, tmp_path_factory):
    """Return the input directory and a future per job. Jobs run concurrently because their runtime is mostly latency."""
    if request.param == "sample":
        input_dir = str(data_dir / "sf0.001")
    else:
        input_dir = (
            write_tables(tmp_path_factory.mktemp("empty"))
            if request.param == "empty"
            else messy
        )

    def run_job(job):
        result_df = job(spark, input_dir)
        return result_df.columns, collect_rows(result_df)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        if request.param.endswith("large"):
            lower_size_limits(monkeypatch)
        futures = {job: pool.submit(run_job, job) for job in REFERENCE_SQL_BY_JOB}
    return input_dir, futures


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcomes, job):
    input_dir, futures = outcomes
    columns, rows = futures[job].result()
    expected_columns, expected_rows = run_duckdb(input_dir, REFERENCE_SQL_BY_JOB[job])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
