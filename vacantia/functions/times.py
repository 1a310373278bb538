"""Convert epoch timestamps to UTC dates using only arithmetic, so results don't depend on the session time zone."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60
MILLIS_PER_DAY = SECONDS_PER_DAY * 1000

# Postings store epoch milliseconds as strings, sometimes with a '.0' suffix added by a spreadsheet.
EPOCH_MILLIS_PATTERN = r"\A[0-9]{13}(?:\.0)?\z"


def parse_epoch_millis(column: str) -> Column:
    """Parse a posting's time column as epoch milliseconds. Other values, like '1.71E+12' or 'unknown', become null."""
    return F.when(
        F.col(column).rlike(EPOCH_MILLIS_PATTERN),
        F.substring(column, 1, 13).try_cast("long"),
    )


def to_utc_date(millis: Column) -> Column:
    return F.date_from_unix_date(F.floor(millis / MILLIS_PER_DAY).cast("int"))


def to_utc_month(millis: Column) -> Column:
    """Truncate epoch milliseconds to the first day of the UTC month."""
    return F.trunc(to_utc_date(millis), "month")


def get_previous_month_value(column: str, per: str) -> Column:
    """Return the value of `column` for the previous calendar month, or null if that month has no row.

    Expects one row per `per` (the partition column) and `month`.
    """
    window = Window.partitionBy(per).orderBy("month")
    return F.when(
        F.lag("month").over(window) == F.add_months("month", -1),
        F.lag(column).over(window),
    )
