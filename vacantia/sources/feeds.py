"""Open a feed from either a source folder or a record-level archive."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.joins import input_bytes
from vacantia.schemas import CSV_FEEDS
from vacantia.sources.delivery import FeedFiles, SourceFolder, with_headers
from vacantia.sources.json_feeds import parse_documents
from vacantia.sources.json_files import JsonFiles
from vacantia.sources.tables import Source, read_table, read_tables


@dataclass(frozen=True)
class Archive:
    """A delivery stored by `archive_delivery`. Pass it to a load instead of a folder to replay the delivery."""

    csv_records: DataFrame
    json_documents: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> "Archive":
        return cls(*read_tables(spark, source, "csv_records", "json_documents"))


FeedSource = SourceFolder | Archive


class ArchivedFeed:
    """Reader for one archived feed, with the same interface as the file-based readers."""

    def __init__(self, archive_df: DataFrame, feed: str):
        self.feed = feed
        self._rows = archive_df.filter(F.col("feed") == feed)

    @classmethod
    def of(cls, spark: SparkSession, source: Source, feed: str) -> "ArchivedFeed":
        return cls(
            read_table(
                spark, source, "csv_records" if feed in CSV_FEEDS else "json_documents"
            ),
            feed,
        )

    def listing(self) -> DataFrame:
        return self._rows.groupBy("file_name").agg(
            F.max("delivered_at").alias("delivered_at")
        )

    def size(self) -> int:
        return input_bytes(self._rows)

    def csv_records(self, file_names: Collection[str] | None = None) -> DataFrame:
        return with_headers(self._chosen(file_names), self.feed)

    def parsed_documents(self, file_names: Collection[str] | None = None) -> DataFrame:
        return parse_documents(self._chosen(file_names))

    def release(self) -> None:
        """No-op: archives are read in place and use no temporary storage."""

    def _chosen(self, file_names: Collection[str] | None) -> DataFrame:
        return (
            self._rows
            if file_names is None
            else self._rows.filter(F.col("file_name").isin(list(file_names)))
        )


Feed = FeedFiles | JsonFiles | ArchivedFeed


def open_feed(spark: SparkSession, source: FeedSource, feed: str) -> Feed:
    if isinstance(source, Archive):
        return ArchivedFeed(
            source.csv_records if feed in CSV_FEEDS else source.json_documents, feed
        )
    return (FeedFiles if feed in CSV_FEEDS else JsonFiles)(spark, source, feed)
