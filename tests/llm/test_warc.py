import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from vacantia.llm import warc, warc_format


def write_and_read_archive(spark, output_dir: Path, rows, **write_options):
    pages = spark.createDataFrame(list(rows), "page_id long, url string, html string")
    pages_with_conflicting_columns = pages.selectExpr(
        "*", "1 AS name", "1 AS sha1", "1 AS payload"
    )
    archives = warc.write_archives(
        pages_with_conflicting_columns, str(output_dir), **write_options
    )
    assert sum(row.records for row in archives.collect()) == pages.count()
    return warc.read_chunks(spark, str(output_dir), chunk_bytes=700)


def test_round_trip_with_revisit_records(spark, tmp_path, as_if_large):
    # One page body looks like a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        fake_boundary,
        generate_text(0, 50_000),
        "y" * 1_400,
        *["x" * 999] * 2,
        *["é" * 500] * 40,
    ]
    rows = [
        (page_id, [None, f"http://example.org/é {page_id}\r\nX: y"][page_id % 2], html)
        for page_id, html in enumerate(bodies)
    ]
    chunks = write_and_read_archive(
        spark, tmp_path / "web archive", rows, archive_bytes=30_000
    )

    payloads = [(html or "").encode() for html in bodies]
    last_id = len(bodies) - 1
    revisit_ids = range(len(bodies) - 40, last_id)
    expected = {
        page_id: (
            len(body),
            hashlib.sha1(body).hexdigest(),
            *(("revisit", last_id) if page_id in revisit_ids else ("response", None)),
        )
        for page_id, body in enumerate(payloads)
    }
    records = warc.describe_records(chunks)
    assert (
        collect_by_id(
            records,
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            key="page_id",
        )
        == expected
    )
    assert (
        collect_by_id(records, "url", key="page_id")[1]
        == "http://example.org/%C3%A9%201%0D%0AX:%20y"
    )

    reassembled = dict.fromkeys(expected, b"")
    for chunk in chunks.orderBy("chunk_no").collect():
        body = reassembled[chunk.page_id] = reassembled[chunk.page_id] + chunk.data
        assert len(chunk.data) <= 700
        assert (chunk.bytes_so_far, chunk.sha1_so_far) == (
            len(body),
            hashlib.sha1(body).hexdigest(),
        )
    assert reassembled == {
        page_id: b"" if page_id in revisit_ids else body
        for page_id, body in enumerate(payloads)
    }


def test_duplicate_rows_and_null_ids_share_one_response_record(spark, tmp_path):
    rows = (
        [(3, "u", "z" * 1_000)] * 3
        + [(None, "u", "z" * 1_000)]
        + [(1, "u", "small")] * 2
    )
    chunks = write_and_read_archive(spark, tmp_path, rows)
    records = warc.describe_records(chunks).collect()
    actual = sorted(
        (row.page_id or 0, row.record_type, row.refers_to) for row in records
    )
    assert actual == [
        (0, "revisit", 3),
        *[(1, "response", None)] * 2,
        (3, "response", None),
        *[(3, "revisit", 3)] * 2,
    ]
    assert chunks.select("record_id").distinct().count() == 6


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    assert warc.describe_records(write_and_read_archive(spark, tmp_path, [])).isEmpty()
    (tmp_path / "old.warc").write_bytes(b"")
    with pytest.raises(FileExistsError):
        write_and_read_archive(spark, tmp_path, [])


def test_reads_external_files_skips_temp_files_and_rejects_truncated_files(
    spark, tmp_path
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    (tmp_path / "_part-000000.warc.gz.7").write_bytes(gzip.compress(record)[:20])
    rows = (
        warc.read_chunks(spark, str(tmp_path))
        .select("record_type", "url", "data", "page_id")
        .collect()
    )
    assert list(map(tuple, rows)) == [("resource", "a b", b"abc", None)] * 2

    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record[:-6]))
    with pytest.raises(Exception, match="cut.warc.gz is damaged"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_payload_digest_mismatch_raises():
    buffer = io.BytesIO()
    headers = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": warc_format.format_digest("00" * 20),
    }
    warc_format.write_record(buffer, headers, b"", b"body", 2)
    with pytest.raises(ValueError, match="digest"):
        list(warc_format.read_chunks(io.BytesIO(gzip.decompress(buffer.getvalue())), 2))


def test_large_record_is_streamed_with_bounded_memory():
    buffer = io.BytesIO()
    payload = memoryview(bytes(50 * 2**20))
    tracemalloc.start()
    warc_format.write_record(
        buffer, {"WARC-Type": "resource"}, b"", payload, warc.CHUNK_BYTES
    )
    buffer.seek(0)
    chunks = warc_format.read_chunks(
        gzip.GzipFile(fileobj=buffer, mode="rb"), warc.CHUNK_BYTES
    )
    bytes_read = sum(len(chunk.data) for chunk in chunks)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == len(payload) and peak_bytes < 2 * 2**20
