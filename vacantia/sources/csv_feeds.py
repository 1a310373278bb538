"""Parsing of CSV records into typed rows. Each file is accepted or rejected as a whole, to prevent partial loads."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vacantia.functions.csv import (
    field_text,
    strip_sentinel,
    is_malformed_record,
    split_fields_with_sentinel,
)
from vacantia.functions.numbers import convert
from vacantia.operators.frames import with_column_no_inline
from vacantia.operators.joins import lookup
from vacantia.schemas import FEEDS_MAPPED_BY_NAME, SCHEMAS


def parse_records(records_df: DataFrame, feed: str) -> DataFrame:
    """Parse each record into the feed's typed columns, adding a `field_count` and a `bad` record flag.

    A feed mapped by name ignores unknown columns and extra fields, and fills missing ones with null; its header
    is bad if it has duplicate column names. A feed mapped by position ignores its header and requires the exact number
    of fields. In both cases, a failed type conversion or a misplaced quote marks a record as bad.
    """
    schema = SCHEMAS[feed]
    map_by_name = feed in FEEDS_MAPPED_BY_NAME
    fields_with_sentinel = F.col("marked")
    fields = F.col("fields")
    split_df = with_column_no_inline(
        records_df, "marked", split_fields_with_sentinel(F.col("record"))
    ).withColumn("fields", strip_sentinel(fields_with_sentinel))
    if map_by_name:
        # Use one transform for all columns: per-column expressions generate a method too large for the JVM to compile.
        split_df = split_df.withColumn(
            "texts", F.transform("positions", lambda i: field_text(F.get(fields, i)))
        )
        strings_df = split_df.withColumns(
            {name: F.get("texts", i) for i, name in enumerate(schema.names)}
        ).drop("texts")
    else:
        strings_df = split_df.withColumns(
            {name: field_text(F.get(fields, i)) for i, name in enumerate(schema.names)}
        )
    typed_cols = {
        field.name: convert(F.col(field.name), field.dataType)
        for field in schema
        if field.dataType != StringType()
    }
    is_malformed = is_malformed_record(fields_with_sentinel)
    error_conditions = [
        is_malformed,
        *(
            F.col(name).isNotNull() & value.isNull()
            for name, value in typed_cols.items()
        ),
    ]
    if map_by_name:
        is_bad_header = is_malformed | F.col("repeats_column")
    else:
        error_conditions.append(F.size(fields) != len(schema))
        is_bad_header = F.lit(False)
    is_bad = F.when(F.col("is_header"), is_bad_header).otherwise(
        reduce(or_, error_conditions)
    )
    return strings_df.withColumns(
        {**typed_cols, "field_count": F.size(fields), "bad": is_bad}
    ).drop("marked", "fields")


def file_verdicts(bound: DataFrame, *further: Column) -> DataFrame:
    """Return each file's data `records` and `bad_records` counts, `first_bad_record` and `status` ('loaded'/'refused').

    Fields can't be mapped when the header is bad, so in that case only the header counts as a bad record.
    """
    is_bad = F.col("bad")
    is_header = F.col("is_header")
    return (
        bound.groupBy("file_name")
        .agg(
            F.count_if(~is_header).alias("records"),
            F.when(F.bool_or(is_header & is_bad), 1)
            .otherwise(F.count_if(is_bad))
            .alias("bad_records"),
            F.min(F.when(is_bad, F.col("record_no"))).alias("first_bad_record"),
            *further,
        )
        .withColumn(
            "status", F.when(F.col("bad_records") > 0, "refused").otherwise("loaded")
        )
    )


def filter_accepted_records(bound: DataFrame, file_status_df: DataFrame) -> DataFrame:
    """Return the data records of the files that were not rejected."""
    rejected_files_df = file_status_df.filter(F.col("status") == "refused").select(
        "file_name"
    )
    return lookup(
        bound.filter(~F.col("is_header")), rejected_files_df, "file_name", "left_anti"
    )
