"""Read documents from a JSON feed's files, regardless of layout or size.

A file's layout is 'whole' (one document) or 'lines' (one document per line). A `.jsonl` file is read by line.
A `.json` file is read whole if it is one well-formed value; otherwise it is read by line, unless it starts like a
pretty-printed document, in which case it is quarantined as one document. `Delivery` options override these rules.

File size only affects how the layout is detected. Large files are scanned in segments first, so that neither a large
JSON Lines file nor a large array has to be processed by a single task.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vacantia.functions.json import as_array, parse_with_checksum, unwrap_document
from vacantia.operators.frames import empty, union_by_name, with_column_no_inline
from vacantia.operators.joins import lookup
from vacantia.schemas import SCHEMAS, TEXT, get_column_names
from vacantia.session import materialize
from vacantia.sources import json_feeds
from vacantia.sources.delivery import COMPRESSED_SUFFIX_PATTERN, FeedFiles, strip_bom
from vacantia.sources.scanning import JSON_ELEMENTS
from vacantia.sources.segments import Segments

WHOLE_DOCUMENT_SUFFIX = ".json"
# Matches text whose first non-blank line contains only opening brackets.
PRETTY_PRINTED_PATTERN = r"\A\s*+[\[{][ \t\[{]{0,60}+\r?\n"
# Maximum size of a single string value in a Spark table.
MAX_CELL_BYTES = 2**31 - 16


class ParsedArrays(NamedTuple):
    chunks: DataFrame
    """Chunks of the well-formed arrays, each starting at `first_element`, with the schema of `json_feeds.landed`."""

    files: DataFrame
    """One row per file, with its `elements` count if it is a well-formed array, or the error in `fault` otherwise."""


class JsonFiles(FeedFiles):
    """Reader for the files of a JSON feed."""

    def json_documents(self) -> DataFrame:
        """Return rows for the `json_documents` table, with each document as a single unchunked string."""
        documents, chunks = self._documents(None, MAX_CELL_BYTES)
        if chunks is not None and (
            oversized_file := chunks.select("file_name").first()
        ):
            raise ValueError(
                json_feeds.OVERSIZED_DOCUMENT_ERROR % (oversized_file.file_name, 1)
            )
        return documents.select(*get_column_names("json_documents"))

    def parsed_documents(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Apply `json_feeds.parse_documents` to `file_names` (default: all files), including each file's `layout`."""
        documents, chunks = self._documents(file_names, json_feeds.DOCUMENT_BYTES)
        parsed = json_feeds.parse_documents(documents)
        if chunks is None:
            return parsed
        constants = {
            "feed": F.lit(self.feed),
            "layout": F.lit("whole"),
            "outcome": F.lit("landed"),
        }
        return union_by_name([parsed, chunks.withColumns(constants)])

    def parsed_arrays(self) -> ParsedArrays | None:
        """Parse each file as one array, regardless of name or size. Return None if the feed has no files."""
        if not self.exist:
            return None
        segments = self._segments(F.lit(True), JSON_ELEMENTS)
        return _parse_arrays(segments, materialize(segments.files()), materialize)

    def _documents(
        self, file_names: Collection[str] | None, max_bytes: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return raw documents and the chunks of well-formed arrays over `max_bytes` (None if no candidates exist)."""
        if not self.exist:
            return (
                empty(
                    self.spark,
                    StructType(list(SCHEMAS["json_documents"])).add("layout", TEXT),
                ),
                None,
            )
        file_filter = self._chosen(file_names)
        is_large = self._bulky(file_names)
        chunks = None
        dfs = [
            self._split(
                self._read(
                    file_filter if is_large is None else file_filter & ~is_large,
                    whole=True,
                )
            )
        ]
        if is_large is not None:
            may_be_whole = self._may_be_whole(self._file_name())
            is_line_delimited = ~may_be_whole
            if self._has_any(file_filter & is_large & may_be_whole):
                segments = self._segments(
                    file_filter & is_large & may_be_whole, JSON_ELEMENTS
                )
                large_file_dfs, chunks, line_delimited_names = self._sort_out(
                    segments, max_bytes
                )
                dfs += large_file_dfs
                is_line_delimited |= self._file_name().isin(line_delimited_names)
            if self._has_any(file_filter & is_large & is_line_delimited):
                lines = self._read(
                    file_filter & is_large & is_line_delimited, whole=False
                )
                dfs.append(
                    _assign_line_numbers(
                        self._stage(
                            lines.withColumn("id", F.monotonically_increasing_id())
                        )
                    )
                )
        return union_by_name(dfs).withColumn("feed", F.lit(self.feed)), chunks

    def _sort_out(
        self, segments: Segments, max_bytes: int
    ) -> tuple[list[DataFrame], DataFrame | None, list[str]]:
        """Classify large files of unknown layout. Return raw documents, array chunks and JSON Lines file names."""
        files = self._stage(segments.files())
        head = F.col("opening")
        is_single_value = F.col("single")
        exceeds_limit = F.col("size") > max_bytes
        is_array = head.startswith("[")
        is_unsplittable = F.col("one_line") | self._stays_whole(head)
        is_oversized_value = exceeds_limit & (F.col("one_line") | head.startswith("{"))
        has_oversized_value = F.when(
            is_array, F.col("longest_item") > max_bytes
        ).otherwise(is_oversized_value)
        if oversized_file := files.filter(
            is_single_value & has_oversized_value
        ).first():
            raise ValueError(
                json_feeds.OVERSIZED_DOCUMENT_ERROR % (oversized_file.file_name, 1)
            )

        read_whole = ~exceeds_limit & (is_single_value | is_unsplittable)
        dfs = (
            []
            if files.filter(read_whole).isEmpty()
            else [self._split(segments.whole_texts(files.filter(read_whole)))]
        )
        remaining, chunks = files.filter(~read_whole), None
        if not remaining.filter(is_single_value & is_array).isEmpty():
            chunks, validated = _parse_arrays(segments, remaining, self._stage)
            remaining = validated.filter(F.col("fault").isNotNull())
        malformed = remaining.filter(is_unsplittable).select(
            "file_name",
            "delivered_at",
            F.lit("lines" if self.delivery.any_layout else "whole").alias("layout"),
            F.lit(1).cast("long").alias("line_no"),
            F.format_string("%s... (%d bytes in all)", head, "size").alias("document"),
        )
        # Collecting the names is safe: Spark already keeps its listing of these files on the driver.
        return (
            [*dfs, malformed],
            chunks,
            [
                row[0]
                for row in remaining.filter(~is_unsplittable)
                .select("file_name")
                .collect()
            ],
        )

    def _may_be_whole(self, file_name: Column) -> Column:
        has_json_suffix = F.regexp_replace(
            F.lower(file_name), COMPRESSED_SUFFIX_PATTERN, ""
        ).endswith(WHOLE_DOCUMENT_SUFFIX)
        return F.lit(self.feed not in self.delivery.line_delimited) & (
            F.lit(self.delivery.any_layout) | has_json_suffix
        )

    def _stays_whole(self, head: Column) -> Column:
        return F.lit(not self.delivery.any_layout) & head.rlike(PRETTY_PRINTED_PATTERN)

    def _split(self, files: DataFrame) -> DataFrame:
        """Split each file's `text` into documents, parsing it only if the layout isn't clear from how it starts."""
        text = F.col("text")
        trimmed = files.withColumn(
            "text", F.regexp_replace(strip_bom(text), r"\n\z", "")
        )
        is_one_line = F.lit(not self.delivery.any_layout) & ~text.contains("\n")
        is_one_document = (
            self._stays_whole(text) | is_one_line | json_feeds.is_well_formed(text)
        )
        layout = F.when(
            self._may_be_whole(F.col("file_name")) & is_one_document, "whole"
        ).otherwise("lines")
        documents = F.when(F.col("layout") == "whole", F.array(text)).otherwise(
            F.split(text, "\n")
        )
        file_columns = ["file_name", "delivered_at", "layout"]
        return (
            with_column_no_inline(trimmed, "layout", layout)
            .select(*file_columns, F.posexplode(documents))
            .select(
                *file_columns,
                (F.col("pos") + 1).cast("long").alias("line_no"),
                F.col("col").alias("document"),
            )
        )


def _parse_arrays(
    segments: Segments, files: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> ParsedArrays:
    """Wrap each chunk in brackets and parse it as a standalone array with Spark.

    A file is a well-formed array if and only if every chunk parses to an array of the expected length. The scan only
    proposes split points, so it can't cause a malformed file to pass validation.
    """
    error = (
        F.when(~F.col("opening").startswith("["), "it doesn't begin with an array")
        .when(~F.col("single"), "it is cut off, or more text follows the array")
        .when(
            F.col("longest_item") > json_feeds.DOCUMENT_BYTES,
            "an element is too large to be held",
        )
    )
    files = files.withColumn("fault", error)
    first_item = F.col("first_item")
    last_item = F.col("last_item")
    item_count = F.col("items")
    document = F.col("document")
    array_text = F.concat_ws(
        "",
        F.when(first_item > 0, "["),
        "text",
        F.when(first_item + item_count <= last_item, "]"),
    )
    raw_chunks = segments.chunks(files.filter(error.isNull())).withColumn(
        "document", array_text
    )
    data = F.col("data")
    parsed = stage(
        with_column_no_inline(raw_chunks, "fenced", parse_with_checksum(document))
        .withColumn("data", unwrap_document(F.col("fenced"), document))
        .select(
            "file_name",
            "delivered_at",
            first_item,
            last_item,
            item_count,
            data,
            F.array_size(as_array(data)).alias("found"),
        )
    )
    is_valid = F.col("found").eqNullSafe(item_count) | (
        F.col("found").eqNullSafe(0) & (last_item == 0)
    )
    file_stats = parsed.groupBy("file_name").agg(
        F.sum("found").alias("elements"),
        F.min(F.when(~is_valid, first_item + 1)).alias("first_bad"),
    )
    parse_error = F.concat(F.lit("it is malformed at or after element "), "first_bad")
    validated = stage(
        files.join(file_stats, "file_name", "left").withColumn(
            "fault", F.coalesce("fault", parse_error)
        )
    )
    chunks = lookup(
        parsed,
        validated.filter(F.col("fault").isNull()).select("file_name"),
        "file_name",
        "left_semi",
    )
    lineage = [
        "file_name",
        "delivered_at",
        F.lit(1).cast("long").alias("line_no"),
        first_item.alias("first_element"),
    ]
    return ParsedArrays(
        chunks.select(*lineage, F.lit(True).alias("chunked"), data), validated
    )


def _assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each file's lines using cumulative block line counts. `id` must be consecutive within a block."""
    blocks = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"),
        F.min("id").alias("first_id"),
        F.max("delivered_at").alias("delivered_at"),
    )
    window = Window.partitionBy("file_name")
    offset = F.sum("lines").over(window.orderBy("block")) - F.col("lines")
    block_offsets = blocks.select(
        "block",
        F.max("delivered_at").over(window).alias("delivered_at"),
        (offset - F.col("first_id")).alias("shift"),
    )
    return lookup(lines.drop("delivered_at"), block_offsets, "block").select(
        "file_name",
        "delivered_at",
        F.lit("lines").alias("layout"),
        (F.col("id") + F.col("shift") + 1).alias("line_no"),
        F.col("text").alias("document"),
    )
