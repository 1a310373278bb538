"""Parse CSV records: comma-separated fields, optionally double-quoted, with embedded quotes escaped by doubling.

`from_csv` requires a fixed number of columns and treats a missing field as an empty one. The loaders must distinguish
the two and accept headers of any width, so they work on an array of fields instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.text import normalize_name

QUOTE = '"'

# Matches everything up to the next unquoted line feed.
RECORD_PATTERN = r'(?!\z)((?:[^"\n]++|"[^"]*+"?+)*+)(?:\n|\z)'

# Anchored at the previous match; captures the sentinel, the contents of a quoted field, or an unquoted field.
FIELD_PATTERN = r'\G,(?:"(?!\z))?+((?<=,)"\z|(?<=")(?:[^"]++|"")*+(?=")|(?<=,)[^,"]*+(?=,))"?+(?=,|\z)'


def split_records(text: Column) -> Column:
    """Split the contents of a CSV file into an array of records."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)


def split_fields_with_sentinel(record: Column) -> Column:
    """Split a record into fields followed by a sentinel: a lone quote, which is never a valid raw field.

    A misplaced quote stops the split early, so malformed records have no trailing sentinel.
    """
    with_sentinel = F.concat(record, F.lit("," + QUOTE))
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), with_sentinel), F.lit(FIELD_PATTERN), 1
    )
    return F.when(record.contains(QUOTE), regex_fields).otherwise(
        F.split(with_sentinel, ",")
    )


def is_malformed_record(fields_with_sentinel: Column) -> Column:
    return ~F.try_element_at(fields_with_sentinel, F.lit(-1)).eqNullSafe(QUOTE)


def strip_sentinel(fields_with_sentinel: Column) -> Column:
    return F.array_remove(fields_with_sentinel, QUOTE)


def field_text(field: Column) -> Column:
    """Return the unescaped field value, or null if the field is empty (quoted or not)."""
    return F.when(field != "", F.replace(field, F.lit(QUOTE * 2), F.lit(QUOTE)))


def parse_header_names(record: Column) -> Column:
    """Parse a header record into column names, lowercased and trimmed for matching."""
    fields = strip_sentinel(split_fields_with_sentinel(record))
    return F.transform(
        fields, lambda field: normalize_name(F.coalesce(field_text(field), F.lit("")))
    )


def get_column_positions(header: Column, columns: Sequence[str]) -> Column:
    """Return the zero-based index of each of `columns` in the header, or -1 if it is missing."""
    return F.transform(
        F.lit(list(columns)),
        lambda name: (F.array_position(header, name) - 1).cast("int"),
    )
