"""Helpers for reading documents that tolerate null or duplicate ids, null text and extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.joins import lookup
from vacantia.operators.ranking import first_per_group
from vacantia.session import materialize

ROW_KEY_TYPE = "struct<id: long, key: long>"
# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1
# Estimated size of a row excluding its text, so that large numbers of empty rows are still sharded.
ROW_OVERHEAD_BYTES = 64
# Maximum number of bytes that duplicates of one row may add to a task before their key is salted.
SKEW_THRESHOLD_BYTES = 2**20


def build_row_key(id_column: str = "doc_id", *content_columns: str) -> Column:
    """Build `row`, a non-null, sortable struct of the id and a hash of id and content. Only duplicates share a key."""
    row_id = F.col(id_column).cast("long")
    key = F.xxhash64(row_id, *(content_columns or ["text"]))
    return F.struct(
        F.coalesce(row_id, F.lit(NULL_ID_SENTINEL)).alias("id"), key.alias("key")
    ).alias("row")


def extract_id(row_key: Column) -> Column:
    return F.nullif(row_key["id"], F.lit(NULL_ID_SENTINEL))


def sanitize_text(column: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, the `row` key and a non-null `text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        build_row_key(),
        sanitize_text().alias("text"),
    )


def estimate_corpus_bytes(docs: DataFrame, column: str = "text") -> int:
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length(column), F.lit(0)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def salt_skewed_keys(df: DataFrame, column: str = "text") -> tuple[DataFrame, int]:
    """Salt skewed values of the content hash `key`, and return the rows with the estimated size of `column` in bytes.

    If a row has enough duplicates to skew its shard, each duplicate gets a unique key. The salt is a nondeterministic
    generated id, so salted rows are materialized to ensure that all consumers and task retries see the same keys.
    """
    row_bytes = F.octet_length(column) + ROW_OVERHEAD_BYTES
    key_sizes = df.groupBy("key").agg(
        F.sum(row_bytes).alias("load"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = key_sizes.agg(
        F.sum("load"), F.max("repeated")
    ).first()
    if (max_duplicate_bytes or 0) <= SKEW_THRESHOLD_BYTES:
        return df, total_bytes or 0
    skewed_keys = materialize(
        key_sizes.filter(F.col("repeated") > SKEW_THRESHOLD_BYTES).select("key")
    )
    salted_key = F.xxhash64("key", F.monotonically_increasing_id())
    salted = materialize(
        lookup(df, skewed_keys, "key", "left_semi").withColumn("key", salted_key),
        large_rows=True,
    )
    return lookup(df, skewed_keys, "key", "left_anti").unionByName(salted), total_bytes


def select_keyed_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return rows of `key` (salted if skewed), `doc_id` and non-null `text`, along with the corpus size in bytes."""
    return salt_skewed_keys(
        select_texts(docs).select(F.col("row.key").alias("key"), "doc_id", "text")
    )


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def filter_kept_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents whose `row` is marked `kept` in `results`, deduplicated and with all their columns.

    Text is shuffled only once: each task drops its duplicates map-side, and the join reuses the window's partitioning.
    """
    keyed = docs.select(build_row_key(), F.struct("*").alias("document")).select(
        "row.*", "document"
    )
    deduplicated = first_per_group(
        keyed, ["key", "id"], [F.to_json(F.col("document").dropFields("text"))]
    )
    return deduplicated.join(
        results.filter("kept").select("row.*").distinct(), ["key", "id"]
    ).select("document.*")
