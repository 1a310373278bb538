"""Exact deduplication using counting quotient filters to find candidates and byte comparison to verify them.

Each partition counts its fingerprints in one filter per shard of the fingerprint space, so duplicates are
pre-aggregated into one slot before the shuffle. One task merges each shard's filters. Texts whose fingerprint occurs
once are unique. Only the rest are grouped by content, so a fingerprint collision never merges different texts.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.cluster import (
    get_num_buckets,
    checkpoint,
    make_grouped_map_fn,
    ship_package,
)
from vacantia.llm.documents import select_texts
from vacantia.llm.quotient_filter import FILTER_SCHEMA, CountingQuotientFilter
from vacantia.operators.joins import salted_join, splittable_join

FINGERPRINTS_PER_SHARD = 1_000_000
# 15 hex digits of the digest fit in a signed long.
MAX_FINGERPRINT_BITS = 60


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = MAX_FINGERPRINT_BITS
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and keep the row with the largest id in each group.

    Returns one row per input row with `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the lowercased text)
    and the `row` key for `filter_kept_documents`. Null and empty texts form one group. Exactly one row per group is
    kept, even if its id is duplicated; a null id is kept only if the group has no non-null id. Lowering
    `fingerprint_bits` produces more candidates to verify but never changes the result.
    """
    if not 1 <= fingerprint_bits <= MAX_FINGERPRINT_BITS:
        raise ValueError(f"A fingerprint has 1 to {MAX_FINGERPRINT_BITS} bits")
    ship_package(docs.sparkSession)
    texts = select_texts(docs)
    digests = checkpoint(
        texts.select(
            "doc_id",
            "row",
            F.arrow_udf(_compute_digests, "string")("text").alias("text_sha256"),
        )
    )
    prefix = F.conv(
        F.substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10
    ).cast("long")
    digests = digests.withColumn(
        "fingerprint", F.shiftright(prefix, MAX_FINGERPRINT_BITS - fingerprint_bits)
    )

    shards = get_num_buckets(docs.sparkSession, digests.count(), FINGERPRINTS_PER_SHARD)
    build_fn = partial(_build_filters, fingerprint_bits, shards)
    merge_fn = make_grouped_map_fn(_merge_filters, fingerprint_bits)
    filters = digests.select("fingerprint").mapInArrow(
        build_fn, f"shard int, {FILTER_SCHEMA}"
    )
    duplicate_fingerprints = checkpoint(
        filters.groupBy("shard").applyInArrow(merge_fn, "fingerprint long")
    )

    unique = salted_join(
        digests, duplicate_fingerprints, "fingerprint", "left_anti"
    ).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    candidates = salted_join(
        digests, duplicate_fingerprints, "fingerprint", "left_semi"
    ).select("row")
    verified = _verify_candidates(
        splittable_join(texts, candidates, "row", "left_semi")
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "row"]
    return unique.select(columns).union(verified.select(columns))


def _ascii_lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts)


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.to_ragged_bytes(_ascii_lower(texts))
    return pa.array(
        [hashlib.sha256(text).hexdigest() for text in np.split(data, offsets[1:-1])],
        pa.string(),
    )


def _build_filters(bits: int, shards: int, batches) -> Iterator[pa.RecordBatch]:
    """Build one filter per shard. Sharding on the low bits keeps the quotients uniformly distributed."""
    fingerprints = np.concatenate(
        [np.zeros(0, np.int64), *(batch["fingerprint"].to_numpy() for batch in batches)]
    )
    fingerprints = fingerprints[arrays.argsort_small_ints(fingerprints % shards)]
    if len(fingerprints):
        chunks = np.split(
            fingerprints, arrays.get_run_offsets(fingerprints % shards)[1:-1]
        )
        filters = [
            CountingQuotientFilter.build(chunk, np.ones_like(chunk), bits)
            for chunk in chunks
        ]
        remainder_bits, *tables = zip(*filters, strict=True)
        int_columns = [
            pa.array(column, pa.int32())
            for column in ([chunk[0] % shards for chunk in chunks], remainder_bits)
        ]
        yield pa.record_batch(
            [*int_columns, *map(pa.array, tables)],
            ["shard", *CountingQuotientFilter._fields],
        )


def _merge_filters(bits: int, shard: pa.Table) -> pa.Table:
    filters = (
        CountingQuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist()
    )
    fingerprints, counts = CountingQuotientFilter.merge(filters, bits).items()
    return pa.table({"fingerprint": fingerprints[counts > 1]})


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by their full text, using map-side aggregation and a salted join to handle skew."""
    lowercased = F.arrow_udf(_ascii_lower, "string")("text").alias("text")
    # The generated id breaks ties between duplicate rows. Checkpoint it so that both consumers see the same values.
    sort_key = F.struct(
        "doc_id", "row.key", F.monotonically_increasing_id().alias("serial")
    ).alias("standing")
    checkpointed = checkpoint(
        candidates.select("doc_id", "row", lowercased).select("*", sort_key)
    )
    groups = checkpointed.groupBy("text").agg(
        F.count("*").alias("group_size"), F.max("standing").alias("keeper")
    )
    return salted_join(
        checkpointed, groups.withColumn("text_sha256", F.sha2("text", 256)), "text"
    ).withColumns(
        {
            "keep_id": F.col("keeper.doc_id"),
            "kept": F.col("standing") == F.col("keeper"),
        }
    )
