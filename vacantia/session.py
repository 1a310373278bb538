"""SparkSession setup, shared scratch storage and concurrent job submission."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

from vacantia.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# These settings only improve performance or reduce output noise; they don't affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet is read in batches of thousands of rows. A batch never spans row groups, so small ones cap its memory use.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 32,
}

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. `master` defaults to the one passed to spark-submit.

    An active session keeps its existing configuration, such as its time zone, unless overridden in `settings`.
    """
    defaults = {} if SparkSession.getActiveSession() else SESSION_DEFAULTS
    builder = SparkSession.builder.appName("vacantia").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vacantia-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, large_rows: bool = False) -> None:
    """Write Parquet to a new directory, using small row groups for large rows.

    Rows with a variant column always count as large, since each may hold a whole document.
    """
    large_rows |= any(isinstance(field.dataType, VariantType) for field in rows.schema)
    rows.write.options(**(SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(path)


def materialize(rows: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write `rows` to the shared scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_dir(rows.sparkSession, "rows")
    write_parquet(rows, path, large_rows)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_dirs[materialized_df] = path
    return materialized_df


def discard(*frames: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in frames:
        if path := _materialized_dirs.pop(df, None):
            filesystem.remove_dir(df.sparkSession, path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent job per item concurrently, so that short stages don't leave the cluster idle."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
