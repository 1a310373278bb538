"""Filtering, sorting and pagination for the dashboard's company table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import union_by_name
from vacantia.operators.ranking import page
from vacantia.plans.employers.profiles import build_company_profiles
from vacantia.sources.database import Database
from vacantia.sources.results import ResultStore
from vacantia.sources.tables import Source


@dataclass(frozen=True)
class TableRequest:
    """Sort, page and filter settings. A row must pass all filters, and a null fails any filter on its column."""

    sort: str = "postings"
    descending: bool = False
    page: int = 0
    size: int = 10

    containing: Mapping[str, str] = field(default_factory=dict)
    """Case-insensitive substring filter per text column. Matched literally, with no wildcards."""

    between: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    """Inclusive lower and upper bounds per numeric column. None leaves that side unbounded."""

    def condition(self) -> Column:
        predicates = [
            F.lower(column).contains(F.lower(F.lit(text)))
            for column, text in self.containing.items()
        ]
        predicates += [F.col(column).isNotNull() for column in self.between]
        predicates += [
            F.col(column) >= low
            for column, (low, _) in self.between.items()
            if low is not None
        ]
        predicates += [
            F.col(column) <= high
            for column, (_, high) in self.between.items()
            if high is not None
        ]
        return reduce(and_, predicates, F.lit(True))

    def order(self) -> list[Column]:
        """Return the sort order, always with nulls last. The id breaks ties, so pages neither overlap nor skip rows."""
        return [
            (F.desc_nulls_last if self.descending else F.asc_nulls_last)(self.sort),
            F.asc("company_id"),
        ]


# Employers with the most postings, the smallest companies of one legal form, and larger ones with few postings.
STANDARD_REQUESTS = (
    TableRequest("postings", descending=True),
    TableRequest("employee_count", containing={"name": "SOCIÉTÉ"}),
    TableRequest(
        "name",
        descending=True,
        page=1,
        between={"postings": (2, 50), "employee_count": (100, None)},
    ),
)


def company_table(
    spark: SparkSession,
    source: Source,
    requests: Sequence[TableRequest | Mapping] = STANDARD_REQUESTS,
    results: ResultStore | None = None,
) -> DataFrame:
    """Return one page of company profiles for each of the `requests`, which may also be given as dictionaries.

    `request` is the 1-based request number, `position` the row number across pages, and `matching` the total match count.
    The profiles are cached for ten minutes, so paging doesn't rescan the postings.
    """
    results = results or ResultStore(Database.scratch(spark))
    profiles = results.serve(
        "company_directory", lambda: build_company_profiles(spark, source), str(source)
    ).rows

    def get_page(request_number: int, request: TableRequest) -> DataFrame:
        filtered = profiles.filter(request.condition())
        match_count = filtered.agg(F.count("*")).scalar().alias("matching")
        page_df = page(filtered, request.order(), request.page, request.size)
        return page_df.select(F.lit(request_number).alias("request"), "*", match_count)

    table_requests = (
        request if isinstance(request, TableRequest) else TableRequest(**request)
        for request in requests
    )
    return union_by_name(
        get_page(number, request)
        for number, request in enumerate(table_requests, start=1)
    )
