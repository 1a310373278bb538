"""Merge-on-read support: changed rows are stored alongside the base table and merged with it at read time.

A change is all rows of one key that share a `SEQUENCE_COLUMN` value, which orders that key's changes. The latest change
replaces the key's base rows. The sequence column is stored even after compaction, but is hidden from readers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.schemas import CSV_FEEDS, MERGE_KEYS, get_column_names

SEQUENCE_COLUMN = "_stamp"


def delivery_sequence(feed: str) -> Column:
    """Build the sequence column that orders a feed's records by delivery time, file name and position in the file."""
    record_no, element_no = (
        (F.col("record_no"), F.lit(0))
        if feed in CSV_FEEDS
        else (F.col("line_no"), F.col("element_no"))
    )
    position_cols = record_no.alias("record_no"), element_no.cast("long").alias(
        "element_no"
    )
    return F.struct("delivered_at", "file_name", *position_cols).alias(SEQUENCE_COLUMN)


def to_table_rows(records_df: DataFrame, feed: str) -> DataFrame:
    """Select the columns of the feed's target table, plus the sequence column if the table has a merge key."""
    return records_df.select(
        *get_column_names(feed),
        *([delivery_sequence(feed)] if feed in MERGE_KEYS else []),
    )


def build_merge_on_read_query(
    base_table: str,
    changes_table: str,
    columns: Sequence[str],
    key: str,
    single_batch: bool = False,
    few_per_key: bool = False,
) -> str:
    """Build the SQL query for a table's current rows, so that the catalog view and the library share one definition.

    While the changes are small, Spark broadcasts their keys and the base table isn't shuffled. Changes from a
    `single_batch` can't supersede each other, so they aren't deduplicated. With `few_per_key`, a window finds each
    key's latest change in one scan. Otherwise it takes two scans and a join, which Spark can split on a skewed key.
    """
    select_list = ", ".join(f"`{name}`" for name in columns)
    if single_batch:
        latest_changes = changes_table
    elif few_per_key:
        window_query = f"SELECT *, max({SEQUENCE_COLUMN}) OVER (PARTITION BY `{key}`) AS _newest FROM {changes_table}"
        latest_changes = f"({window_query}) WHERE {SEQUENCE_COLUMN} = _newest"
    else:
        max_sequence_query = f"SELECT `{key}`, max({SEQUENCE_COLUMN}) AS {SEQUENCE_COLUMN} FROM {changes_table} GROUP BY `{key}`"
        latest_changes = f"{changes_table} LEFT SEMI JOIN ({max_sequence_query}) USING (`{key}`, {SEQUENCE_COLUMN})"
    return f"""
    SELECT {select_list} FROM {base_table} LEFT ANTI JOIN {changes_table} USING (`{key}`)
    UNION ALL
    SELECT {select_list} FROM {latest_changes}
    """
