"""Split files of any size into chunks of complete CSV records or JSON elements without loading a file into one task.

1. Spark's text reader splits the file on every separator, so it is read in parallel even if it has no line breaks.
2. Each task stores its byte range as segments of about 1 MB, each with summary statistics (see `scanning`).
3. Cumulative sums over a file's summaries give the quote state and nesting depth at the start of each segment. These
   determine which separators are item boundaries, and the index of each item.
4. Items between a segment's first and last boundary need no shuffle. Only items that span segments are shuffled and
   reassembled.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vacantia.operators.frames import union_by_name
from vacantia.operators.joins import lookup
from vacantia.session import discard, materialize
from vacantia.sources import scanning

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(scanning)

SEGMENT_BYTES = 2**20
BYTE_ORDER_MARK_BYTES = 3


class Segments:
    """File segments materialized in the shared scratch space.

    `pieces` holds the `text` between separators, with its `part` and the `start` offset of its byte range. `parts_df`
    holds each part's `file_name`, `path`, `delivered_at` and, for uncompressed parts, `file_size`.
    """

    def __init__(self, pieces: DataFrame, parts_df: DataFrame, syntax: scanning.Syntax):
        scanned_df = pieces.mapInArrow(
            partial(scanning.scan, syntax, SEGMENT_BYTES),
            from_arrow_schema(scanning.SEGMENT_SCHEMA),
        )
        self._stored = materialize(
            scanned_df.withColumn("segment", F.monotonically_increasing_id()),
            large_rows=True,
        )
        self._placed = materialize(
            _place(self._stored.drop("text").join(parts_df, "part"), syntax)
        )

    def files(self) -> DataFrame:
        """Return statistics per `file_name`: `size` and `longest_item` in bytes, `opening` and the `one_line` flag.

        `single` marks a JSON file that could be one value: its quotes and brackets are balanced, and the top level
        closes at most once.
        """
        is_closed = (
            ~F.bool_or("unclosed") & (F.sum("depth") == 0) & (F.sum("closings") <= 1)
        )
        # The reader drops a byte order mark, as well as a separator in the last byte of a part.
        dropped_bytes = F.sum(
            F.when((F.col("start") == 0) & (F.col("number") == 0), F.col("file_size"))
        ) - F.sum("size")
        file_stats_df = self._placed.groupBy("file_name", "delivered_at").agg(
            F.sum("size").alias("size"),
            (is_closed & ~(dropped_bytes % BYTE_ORDER_MARK_BYTES).eqNullSafe(1)).alias(
                "single"
            ),
            F.coalesce(
                F.min_by("opening", F.when(F.col("opening") != "", F.col("place"))),
                F.lit(""),
            ).alias("opening"),
            (F.sum("line_feeds") == F.max_by("ends_line", "place").cast("int")).alias(
                "one_line"
            ),
        )
        fragments_df = self._placed.select("file_name", _boundary_fragments())
        item_sizes_df = fragments_df.groupBy("file_name", "item").agg(
            F.sum("bytes").alias("bytes")
        )
        return file_stats_df.join(
            item_sizes_df.groupBy("file_name").agg(
                F.max("bytes").alias("longest_item")
            ),
            "file_name",
        )

    def chunks(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return chunks of complete items for the files in `files_df`, or for all files by default.

        Each chunk's `text` holds `items` items starting at `first_item`. Items are indexed from 0 to the file's
        `last_item`. In an `unclosed` file, the last item has an unterminated quote and would consume the rest of the
        file, so it is truncated.
        """
        file_columns = ["file_name", "delivered_at", "last_item", "unclosed"]
        segments_df = self._texts(
            files_df,
            *file_columns,
            "place",
            "before",
            "cuts",
            "first_cut",
            "last_cut",
            "size",
        )
        text = F.col("text")
        first_boundary = F.col("first_cut")
        last_boundary = F.col("last_cut")
        contained_df = segments_df.where(F.col("cuts") > 1).select(
            *file_columns,
            (F.col("before") + 1).alias("first_item"),
            (F.col("cuts") - 1).alias("items"),
            text.substr(first_boundary + 2, last_boundary - first_boundary - 1)
            .cast("string")
            .alias("text"),
        )
        in_unclosed_item = F.col("unclosed") & (F.col("before") == F.col("last_item"))
        spanning_df = (
            segments_df.where(~in_unclosed_item)
            .select(*file_columns, "place", "text", _boundary_fragments())
            .withColumn("text", text.substr(F.col("skipped") + 1, F.col("bytes")))
            .groupBy(*file_columns, F.col("item").alias("first_item"))
            .agg(F.lit(1).cast("long").alias("items"), _concat_text())
        )
        return union_by_name([contained_df, spanning_df])

    def whole_texts(self, files_df: DataFrame) -> DataFrame:
        """Return the full `text` of each file in `files_df`. Each file must fit in one task's memory."""
        file_columns = ["file_name", "delivered_at"]
        return (
            self._texts(files_df, *file_columns, "place")
            .repartition(*file_columns)
            .groupBy(*file_columns)
            .agg(_concat_text())
        )

    def discard(self) -> None:
        discard(self._stored, self._placed)

    def _texts(self, files_df: DataFrame | None, *columns: str) -> DataFrame:
        metadata_df = (
            self._placed
            if files_df is None
            else self._placed.join(files_df, "file_name", "left_semi")
        )
        return lookup(
            self._stored.select("segment", "text"),
            metadata_df.select("segment", *columns),
            "segment",
        )


def _place(summaries_df: DataFrame, syntax: scanning.Syntax) -> DataFrame:
    """Resolve each segment's quote state and count the item boundaries within it (`cuts`) and preceding it (`before`)."""
    file_window = Window.partitionBy("file_name")
    running_window = file_window.orderBy("path", "start", "number").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(running_window) - F.col(column)

    resolved_summary = F.when(
        sum_preceding("quotes") % 2 == 1, F.col("inside")
    ).otherwise(F.col("outside"))
    return (
        summaries_df.withColumn("reading", resolved_summary)
        .select("*", "reading.*")
        .drop("outside", "inside", "reading")
        .withColumns(
            {
                "cuts": F.when(
                    sum_preceding("depth") + F.col("level") == syntax.depth,
                    F.col("cuts"),
                ).otherwise(0),
                "closings": F.when(
                    sum_preceding("depth") + F.col("floor") <= 0, F.col("closings")
                ).otherwise(0),
            }
        )
        .withColumns(
            {
                "place": F.row_number().over(running_window),
                "before": sum_preceding("cuts"),
                "last_item": F.sum("cuts").over(file_window),
                "unclosed": F.sum("quotes").over(file_window) % 2 == 1,
                "delivered_at": F.max("delivered_at").over(file_window),
            }
        )
    )


def _boundary_fragments() -> Column:
    """Explode a segment into the fragments before its first item boundary and after its last.

    Each fragment has an `item` index, an offset (`skipped`) and a length (`bytes`).
    """
    size = F.col("size")
    boundary_count = F.col("cuts")
    tail_offset = F.col("last_cut") + 1

    def build_fragment(
        item_offset: Column, byte_offset: Column, length: Column
    ) -> Column:
        item_index = F.col("before") + item_offset
        return F.struct(
            item_index.alias("item"),
            byte_offset.alias("skipped"),
            length.cast("int").alias("bytes"),
        )

    head_and_tail = F.array(
        build_fragment(F.lit(0), F.lit(0), F.col("first_cut")),
        build_fragment(boundary_count, tail_offset, size - tail_offset),
    )
    return F.inline(
        F.when(boundary_count > 0, head_and_tail).otherwise(
            F.array(build_fragment(F.lit(0), F.lit(0), size))
        )
    )


def _concat_text() -> Column:
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("place", F.col("text").cast("string").alias("text")))
    )
    return F.array_join(sorted_fragments["text"], "").alias("text")
