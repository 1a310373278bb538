"""Write pages to WARC files and read WARC files into a DataFrame of payload chunks.

Executors stream the files through PyArrow file systems, so the folder URI must be accessible from every executor.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacantia.llm import arrays, warc_format
from vacantia.llm.cluster import get_num_buckets, checkpoint, ship_package
from vacantia.llm.documents import salt_skewed_keys, sanitize_text
from vacantia.operators.joins import salted_join
from vacantia.session import discard
from vacantia.sources import filesystem

CHUNK_BYTES = 64 * 2**10
BATCH_BYTES = 4 * 2**20
# Estimated header overhead per record, so that empty pages also count toward file and batch size limits.
HEADER_BYTES = 512
PAGE_ID_FIELD = "Page-ID"

# Maps chunk table columns to the WARC header fields they are read from.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
}
CHUNK_SCHEMA = (
    "chunk_no long, is_last boolean, data binary, bytes_so_far long, sha1_so_far string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    archive_bytes: int = 256 * 2**20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to an empty folder and return `archive` and `records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id becomes a response
    and the rest become revisit records with no body. There is exactly one response even if that row is duplicated, and
    null ids sort lowest. Null html is written as empty and a null url as `about:blank`. Other columns are ignored.

    Each file holds up to roughly `archive_bytes` of html and is renamed to its final path only when complete. A retried
    task writes the same records to the same path, so executor loss causes no missing or duplicate records. Heavily
    duplicated rows are salted to spread them across files.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = filesystem.qualify_path(spark, folder)
    if filesystem.children(spark, folder):
        raise FileExistsError(f"{folder} isn't empty")
    filesystem.make_dir(spark, folder)

    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    salted, _ = salt_skewed_keys(
        payloads.withColumn("key", F.xxhash64("page_id", "url", "payload")), "payload"
    )
    hashed = salted.withColumns(
        {"sha1": F.sha1("payload"), "size": F.octet_length("payload")}
    )
    keyed = hashed.withColumn(
        "name", F.md5(F.to_json(F.struct("page_id", "url", "sha1", "key")))
    ).drop("key")
    metadata = checkpoint(keyed.select("name", "page_id", "sha1", "size"))
    large_pages = metadata.where(F.col("size") >= min_revisit_bytes)
    canonical = large_pages.groupBy("sha1").agg(
        F.max(F.struct("page_id", "name")).alias("owner"), F.count("*").alias("rows")
    )
    duplicates = salted_join(large_pages, canonical.where(F.col("rows") > 1), "sha1")
    responses = duplicates.select(
        "name", F.col("owner.name").alias("response")
    ).distinct()

    total_bytes = metadata.agg(F.sum(F.col("size") + HEADER_BYTES)).first()[0]
    # With fewer files than shuffle partitions, the join would shuffle the pages a second time.
    num_files = get_num_buckets(spark, total_bytes, archive_bytes)
    records = (
        keyed.repartition(num_files, "name")
        .join(responses, "name", "left")
        .sortWithinPartitions("name")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = checkpoint(
        records.mapInArrow(
            partial(_write_archive, folder, date), "archive string, records long"
        )
    )
    discard(metadata)
    return manifest


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder into one row per payload chunk.

    Returns `archive`, the HEADER_COLUMNS, a zero-based `chunk_no`, `is_last`, `data`, and the cumulative `bytes_so_far`
    and `sha1_so_far`, which cover the full payload in a record's last chunk. Each task buffers one batch of chunks,
    regardless of record size. A corrupt file fails the job with an error that names the file.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )
    header_ddl = ", ".join(f"{name} string" for name in HEADER_COLUMNS)
    schema = StructType.fromDDL(f"archive string, {header_ddl}, {CHUNK_SCHEMA}")
    chunks = files.mapInArrow(
        partial(_read_archives, to_arrow_schema(schema), chunk_bytes), schema
    )
    return chunks.withColumn("page_id", F.col("page_id").try_cast("long"))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per response or revisit record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. A revisit takes
    its length, digest and `refers_to` page id from the referenced response, or nulls if that response is missing.
    """
    last_chunks = chunks.where(
        F.col("is_last") & F.col("record_type").isin("response", "revisit")
    )
    records = checkpoint(
        last_chunks.drop("data").withColumnsRenamed({"bytes_so_far": "payload_bytes"})
    )
    payload_cols = ["payload_bytes", F.col("sha1_so_far").alias("payload_digest")]
    responses = records.where(F.col("record_type") == "response")
    targets = responses.select(
        F.col("record_id").alias("target"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = records.where(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "url", F.col("refers_to_record").alias("target")
    )
    response_rows = responses.select(
        "page_id",
        *payload_cols,
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
        "url",
    )
    return response_rows.unionByName(
        salted_join(revisits, targets, "target", "left").drop("target")
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _make_record_id(name: str, occurrence: int = 0) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}/{occurrence}').urn}>"


def _iter_pages(batches) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each row with a zero-copy view of its payload."""
    for batch in batches:
        data, offsets = arrays.to_ragged_bytes(batch["payload"])
        yield from zip(
            batch.drop_columns("payload").to_pylist(), np.split(data, offsets[1:-1])
        )


def _write_archive(folder: str, date: str, batches) -> Iterator[pa.RecordBatch]:
    pages = _iter_pages(batches)
    if (first_page := next(pages, None)) is None:
        return
    task, (fs, root) = TaskContext.get(), _resolve_filesystem(folder)
    filename = f"part-{task.partitionId():06d}.warc.gz"
    temp_path = f"{root}/_{filename}.{task.taskAttemptId()}"
    previous_name = None
    occurrence = 0
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for page, payload in chain([first_page], pages):
            previous_name, occurrence = page["name"], (
                occurrence + 1 if page["name"] == previous_name else 0
            )
            _write_page(archive, page, payload, occurrence, date)
            num_records += 1
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{folder}/{filename}"], "records": [num_records]}
    )


def _write_page(
    archive, page: dict, payload: np.ndarray, occurrence: int, date: str
) -> None:
    is_revisit = page["response"] is not None and (page["response"], 0) != (
        page["name"],
        occurrence,
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["name"], occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": warc_format.format_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = page["page_id"]
    if is_revisit:
        headers["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(page["response"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    warc_format.write_record(
        archive,
        headers,
        http_header.encode(),
        b"" if is_revisit else payload,
        CHUNK_BYTES,
    )


def _read_archives(
    schema: pa.Schema, chunk_bytes: int, batches
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for chunk in _read_archive(uri, chunk_bytes):
            rows.append(
                (uri, *map(chunk.headers.get, HEADER_COLUMNS.values()), *chunk[1:])
            )
            buffered_bytes += len(chunk.data) + HEADER_BYTES
            if buffered_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[warc_format.PayloadChunk]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=raw, mode="rb") if path.endswith(".gz") else raw,
            2**18,
        )
        try:
            yield from warc_format.read_chunks(stream, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error}") from error
