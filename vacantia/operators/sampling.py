"""Deterministic sampling, independent of cluster size and file splits."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.ranking import with_running_totals

HASH_RANGE = 2**32


def _hash_threshold(fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError("A sampling fraction lies between 0 and 1")
    return int(fraction * HASH_RANGE)


def sample_rows(
    table: DataFrame, table_name: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each row of a stored Parquet table independently, by hashing the seed, file path and row index.

    Paths are relative to the table directory, since file names alone repeat across partition directories.
    Tables with uncompacted changes have no file metadata, so their rows use a content hash and duplicate index instead.
    """
    try:
        metadata, df = table.metadataColumn("_metadata"), table
        relative_path = F.regexp_replace(
            metadata["file_path"], rf"\A.*/{table_name}(?:\.parquet)?(?=/|\z)", ""
        )
        row_key = [relative_path, metadata["row_index"]]
    except AnalysisException:
        hashed, row_key = table.withColumn("_content", F.xxhash64(*table.columns)), [
            "_content",
            "_copy",
        ]
        df = with_running_totals(hashed, ["_content"], ["_content"], _copy=F.lit(1))
    row_hash = F.xxhash64(F.lit(seed), *row_key)
    return df.filter(
        F.pmod(row_hash, F.lit(HASH_RANGE)) < _hash_threshold(fraction)
    ).select(*table.columns)


def sample_by_key(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Keep all rows for a fraction of the keys, selected by MD5 alone so that every table samples the same keys."""
    key_hash = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return df.filter(key_hash < _hash_threshold(fraction))
