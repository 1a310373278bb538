"""Cache query results as tables with a TTL, so that all viewers of a dashboard share one computation."""

import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from vacantia.operators.frames import lowercase_columns
from vacantia.sources.database import Database

MAX_AGE_SECONDS = 600


class QueryResult(NamedTuple):
    rows: DataFrame
    from_store: bool


@dataclass(frozen=True)
class ResultStore:
    """A cache that stores each result in its own table, along with its query definition and refresh time."""

    database: Database
    max_age_seconds: float = MAX_AGE_SECONDS
    clock: Callable[[], float] = time.time

    def is_fresh(self, name: str, definition: str = "") -> bool:
        properties = self.database.properties(name)
        if properties.get("definition") != definition:
            return False
        return 0 <= self.clock() - properties["refreshed_at"] < self.max_age_seconds

    def serve(
        self, name: str, compute: Callable[[], DataFrame], definition: str = ""
    ) -> QueryResult:
        """Return the cached result if it is fresh; otherwise recompute and replace it. Hits don't extend the TTL.

        `compute` isn't called on a cache hit, so the source is never opened. `definition` distinguishes queries with
        the same name, for example by their input or parameters.
        """
        if self.is_fresh(name, definition):
            return QueryResult(self.database.read(name), from_store=True)
        properties = {"definition": definition, "refreshed_at": self.clock()}
        result_df = self.database.replace(
            name, lowercase_columns(compute()), properties=properties
        )
        return QueryResult(result_df, from_store=False)

    def serve_query(
        self, definition: str, compute: Callable[[], DataFrame]
    ) -> QueryResult:
        """Like `serve`, but for unnamed queries: the table is named by a hash of `definition`, such as the SQL text."""
        return self.serve(
            f"result_{hashlib.sha256(definition.encode()).hexdigest()[:24]}",
            compute,
            definition,
        )
