"""Read source files into one row per CSV record or JSON document, with its file name and position.

A feed's files are either under `<folder>/<feed>/` at any depth, or directly in the folder and prefixed with the feed
name, such as `benefits.csv` or `benefits_20250101.csv`. A file is identified by its path relative to that location.

Spark's multi-line CSV reader assigns a whole file to one task regardless of size, and its readers don't number records.
Here a small file is split within one task without a shuffle, and a large file is read in parallel segments.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.csv import (
    parse_header_names,
    get_column_positions,
    split_records,
)
from vacantia.operators.frames import empty
from vacantia.operators.joins import input_bytes, lookup
from vacantia.schemas import JSON_FEEDS, SCHEMAS, get_column_names
from vacantia.session import discard, materialize
from vacantia.sources import filesystem
from vacantia.sources.scanning import CSV_RECORDS, Syntax
from vacantia.sources.segments import Segments
from vacantia.sources.tables import Source, read_table

WHOLE_READ_BYTES = 32 * 2**20
PART_DIR_PATTERN = r"(?i:\.(?:csv|json|jsonl|ndjson))(?=/)"
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
BYTE_ORDER_MARK = "\ufeff"
HEADER_LAYOUT_COLUMNS = ("header", "positions", "repeats_column")


@dataclass(frozen=True)
class Delivery:
    """A source folder and the read options that can't be inferred from its file names."""

    folder: str

    line_delimited: Collection[str] = ()
    """Feeds whose files are always read as JSON Lines, regardless of extension."""

    any_layout: bool = False
    """Whether to infer the layout of all other JSON files from content: one document if valid, else JSON Lines."""

    split_files: bool = False
    """Whether to read a folder named like a file, such as `big.csv`, as one file with one header. Its parts must be
    split at line boundaries and are read in name order. Otherwise each part is a separate file, as in Spark output."""

    @classmethod
    def of(cls, source: "Delivery | str") -> "Delivery":
        return source if isinstance(source, Delivery) else cls(source)


# A plain path is shorthand for a delivery with the default options.
SourceFolder = Delivery | str


class FeedFiles:
    """Reader for one feed's files in a source folder. A file's modification time is used as its delivery time."""

    def __init__(self, spark: SparkSession, source: SourceFolder, feed: str):
        self.spark = spark
        self.feed = feed
        self.delivery = Delivery.of(source)
        folder = filesystem.qualify_path(spark, self.delivery.folder).rstrip("/")
        if not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"There is no source folder {folder}")
        self._patterns = [
            p
            for p in (f"{folder}/{feed}", f"{folder}/{feed}[._-]*")
            if filesystem.glob_exists(spark, p)
        ]
        self._depth = len(
            [segment for segment in folder.split(":", 1)[1].split("/") if segment]
        )
        self._releases: list[Callable[[], None]] = []

    @property
    def exist(self) -> bool:
        return bool(self._patterns)

    def listing(self) -> DataFrame:
        """List each `file_name` and its `delivered_at` timestamp without reading file contents."""
        parts = (
            self._parts() if self.exist else empty(self.spark, SCHEMAS["csv_records"])
        )
        return parts.groupBy("file_name").agg(
            F.max("delivered_at").alias("delivered_at")
        )

    def size(self) -> int:
        return input_bytes(self._listed) if self.exist else 0

    def csv_records(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the records of `file_names` (default: all files), with the same schema as `with_headers`."""
        if not self.exist:
            return with_headers(empty(self.spark, SCHEMAS["csv_records"]), self.feed)
        file_filter = self._chosen(file_names)
        is_large = self._bulky(file_names)
        if is_large is None:
            return _split_whole_files(self._read(file_filter, whole=True), self.feed)
        small_df = _split_whole_files(
            self._read(file_filter & ~is_large, whole=True), self.feed
        )
        return small_df.unionByName(
            _split_chunks(
                self._segments(file_filter & is_large, CSV_RECORDS).chunks(), self.feed
            )
        )

    def release(self) -> None:
        """Free the temporary storage used by previous reads. Call only after their rows are stored elsewhere."""
        while self._releases:
            self._releases.pop()()

    @cached_property
    def _listed(self) -> DataFrame:
        return (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._patterns)
        )

    def _parts(self) -> DataFrame:
        return self._listed.select(
            self._file_name().alias("file_name"),
            F.col("_metadata.file_path").alias("path"),
            F.xxhash64("_metadata.file_path").alias("part"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.when(
                ~F.col("_metadata.file_name").rlike(COMPRESSED_SUFFIX_PATTERN),
                F.col("_metadata.file_size"),
            ).alias("file_size"),
            _is_oversized().alias("oversized"),
        )

    def _chosen(self, file_names: Collection[str] | None) -> Column:
        return (
            F.lit(True)
            if file_names is None
            else self._file_name().isin(list(file_names))
        )

    def _has_any(self, file_filter: Column) -> bool:
        return not self._listed.filter(file_filter).isEmpty()

    def _bulky(self, file_names: Collection[str] | None) -> Column | None:
        """Return a filter for files that need a segmented read, or None if no selected file does.

        Size and compression are available from file metadata, so only multi-part folders are matched by name.
        """
        parts = (
            self._parts()
            if file_names is None
            else self._parts().filter(F.col("file_name").isin(list(file_names)))
        )
        files = parts.groupBy("file_name").agg(
            F.count("*").alias("parts"), F.bool_or("oversized").alias("oversized")
        )
        folders = F.collect_list(F.when(F.col("parts") > 1, F.col("file_name")))
        multipart_names, any_oversized = files.agg(
            folders, F.bool_or("oversized")
        ).first()
        return (
            _is_oversized() | self._file_name().isin(multipart_names)
            if multipart_names or any_oversized
            else None
        )

    def _file_name(self) -> Column:
        """Return the path relative to the source or feed folder. Filters on it prune files without opening them."""
        name_pattern = (
            f".*?{PART_DIR_PATTERN}|.*" if self.delivery.split_files else ".*"
        )
        pattern = (
            rf"\A[^:]*:(?:/+[^/]+){{{self._depth}}}/(?:{self.feed}/)?({name_pattern})"
        )
        encoded = F.regexp_extract("_metadata.file_path", pattern, 1)
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    def _read(self, file_filter: Column, whole: bool) -> DataFrame:
        """Read matching files as `text`, whole or line by line, with the file `block` each row came from."""
        text = self.spark.read.text(
            self._patterns, wholetext=whole, lineSep="\n", recursiveFileLookup=True
        )
        return text.filter(file_filter).select(
            self._file_name().alias("file_name"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
                "block"
            ),
            F.col("value").alias("text"),
        )

    def _segments(self, file_filter: Column, syntax: Syntax) -> Segments:
        text = self.spark.read.text(
            self._patterns, lineSep=syntax.separator, recursiveFileLookup=True
        )
        pieces = text.filter(file_filter).select(
            F.xxhash64("_metadata.file_path").alias("part"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("value").cast("binary").alias("text"),
        )
        segments = Segments(pieces, self._parts(), syntax)
        self._releases.append(segments.discard)
        return segments

    def _stage(self, df: DataFrame) -> DataFrame:
        materialized = materialize(df)
        self._releases.append(partial(discard, materialized))
        return materialized


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return each file's first record number as `header_no` and its column names as `header`."""
    return records.groupBy("file_name").agg(
        F.min("record_no").alias("header_no"),
        parse_header_names(F.min_by("record", "record_no")).alias("header"),
    )


def with_headers(records: DataFrame, feed: str) -> DataFrame:
    """Flag each file's first record with `is_header` and join the file's header layout to every record."""
    headers = _with_header_layout(extract_file_headers(records), feed)
    is_header = F.col("record_no") == F.col("header_no")
    return lookup(records, headers, "file_name").select(
        "file_name",
        "delivered_at",
        "record_no",
        "record",
        is_header.alias("is_header"),
        *HEADER_LAYOUT_COLUMNS,
    )


def read_archived_csv_records(
    spark: SparkSession, source: Source, feed: str
) -> DataFrame:
    """Read a feed's records from the `csv_records` archive table."""
    return with_headers(
        read_table(spark, source, "csv_records").filter(F.col("feed") == feed), feed
    )


def read_archived_json_documents(
    spark: SparkSession, source: Source, *feeds: str
) -> DataFrame:
    """Read the documents of `feeds` (default: all JSON feeds) from the `json_documents` archive table."""
    return read_table(spark, source, "json_documents").filter(
        F.col("feed").isin(*(feeds or JSON_FEEDS))
    )


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def _is_oversized() -> Column:
    """Check if a file may be too large to read whole. Compressed files always match, as their full size is unknown."""
    return (F.col("_metadata.file_size") > WHOLE_READ_BYTES) | F.col(
        "_metadata.file_name"
    ).rlike(COMPRESSED_SUFFIX_PATTERN)


def _split_whole_files(files: DataFrame, feed: str) -> DataFrame:
    """Split each file's text into records. The header is in the same row, so no shuffle is needed."""
    split_df = files.withColumns(
        {"records": split_records(strip_bom(F.col("text"))), "first_item": F.lit(1)}
    )
    return _explode_records(
        _with_header_layout(_with_header_from_first_record(split_df), feed)
    )


def _split_chunks(chunks: DataFrame, feed: str) -> DataFrame:
    """Split the chunks of large files into records.

    If the last record has an unclosed quote, only its first line is kept, which causes the file to be rejected.
    """
    text = F.col("text")
    first_item = F.col("first_item")
    truncated = F.when(
        F.col("unclosed") & (first_item == F.col("last_item")),
        F.substring_index(text, "\n", 1),
    )
    df = chunks.filter(first_item > 0).withColumn(
        "records", split_records(truncated.otherwise(F.concat(text, F.lit("\n"))))
    )
    headers = _with_header_layout(
        _with_header_from_first_record(df.filter(first_item == 1)), feed
    ).select("file_name", *HEADER_LAYOUT_COLUMNS)
    return _explode_records(lookup(df, headers, "file_name"))


def _with_header_from_first_record(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "header", parse_header_names(_strip_carriage_return(F.get("records", 0)))
    )


def _explode_records(df: DataFrame) -> DataFrame:
    record_no = (F.col("first_item") + F.col("pos")).cast("long")
    # posexplode_outer stops the optimizer from inferring a non-empty filter that would evaluate the split twice more.
    exploded = df.select(
        "file_name",
        "delivered_at",
        "first_item",
        *HEADER_LAYOUT_COLUMNS,
        F.posexplode_outer("records"),
    )
    return exploded.filter(F.col("pos").isNotNull()).select(
        "file_name",
        "delivered_at",
        record_no.alias("record_no"),
        _strip_carriage_return(F.col("col")).alias("record"),
        (record_no == 1).alias("is_header"),
        *HEADER_LAYOUT_COLUMNS,
    )


def _with_header_layout(files: DataFrame, feed: str) -> DataFrame:
    """Find the positions of the table's columns in `header` and flag duplicates among them, once per file."""
    columns = get_column_names(feed)
    known_columns = F.filter("header", lambda name: name.isin(columns))
    return files.withColumns(
        {
            "positions": get_column_positions(F.col("header"), columns),
            "repeats_column": F.size(known_columns)
            > F.size(F.array_distinct(known_columns)),
        }
    )


def _strip_carriage_return(record: Column) -> Column:
    """Strip the trailing carriage return left by Windows (CRLF) line endings."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
