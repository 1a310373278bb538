"""Cast raw strings to typed values. Invalid input becomes null unless otherwise noted."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType

# Spark's casts also accept 'NaN', '1d' and hexadecimal floats, so validate the format first.
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Uses a range predicate so it can be pushed down to the Parquet scan."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def to_double(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def to_long(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, rounding half away from zero: '4.0' gives 4 and '6.5' gives 7."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(19,0)").try_cast("long")
    )


def to_boolean(text: Column) -> Column:
    lowercased = F.lower(text)
    return F.when(lowercased.isin(*TRUE_STRINGS), True).when(
        lowercased.isin(*FALSE_STRINGS), False
    )


def to_number(text: Column | str) -> Column:
    """Trim a free-text column and parse it as a double. Values such as '200+' and 'NaN' become null."""
    return to_double(F.trim(text))


_CONVERTERS_BY_TYPE = {
    DoubleType: to_double,
    LongType: to_long,
    BooleanType: to_boolean,
    StringType: lambda text: text,
}


def convert(text: Column, data_type: DataType) -> Column:
    return _CONVERTERS_BY_TYPE[type(data_type)](text)


def convert_or_fail(text: Column, data_type: DataType, column_name: str) -> Column:
    """Cast like `convert`, but fail the job on an invalid value and include that value in the error message."""
    if isinstance(data_type, StringType):
        return text
    error_message = F.concat(
        F.lit(f"{column_name} is not a valid {data_type.simpleString()}: "), text
    )
    return F.coalesce(
        convert(text, data_type), F.when(text.isNotNull(), F.raise_error(error_message))
    )


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of `previous`, or null if `previous` is not positive."""
    return F.when(previous > 0, (current.cast("double") - previous) / previous)
