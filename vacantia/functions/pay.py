"""Annualize salaries across pay periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.numbers import is_finite

PAY_CURRENCY = "USD"
PERIODS_PER_YEAR = {
    "YEARLY": 1,
    "MONTHLY": 12,
    "BIWEEKLY": 26,
    "WEEKLY": 52,
    "HOURLY": 2080,
}


def has_yearly_pay() -> Column:
    """Check whether a posting has a positive USD salary and a known pay period. Other currencies aren't converted."""
    salary = F.col("max_salary")
    is_known_period = F.col("pay_period").isin(*PERIODS_PER_YEAR)
    return (
        (F.col("currency") == PAY_CURRENCY)
        & is_known_period
        & (salary > 0)
        & is_finite(salary)
    )


def yearly_pay() -> Column:
    """Return a posting's annualized maximum salary, or null unless `has_yearly_pay` is true."""
    periods_per_year = F.create_map(
        *(F.lit(value) for entry in PERIODS_PER_YEAR.items() for value in entry)
    )
    return F.when(
        has_yearly_pay(), F.col("max_salary") * periods_per_year[F.col("pay_period")]
    )
