"""Cluster utilities for distributing code and models to executors, checkpointing and sizing shards."""

import io
import math
import os
import threading
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vacantia.session import materialize, new_scratch_dir
from vacantia.sources import filesystem

PACKAGE_DIR = Path(__file__).resolve().parents[1]

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
EXCLUDED_RULES_KEY = "spark.sql.adaptive.optimizer.excludedRules"
# If one side of a join is empty, this AQE rule finishes the query early and leaves the other side's stages running.
# Those stages then fail to fetch the deleted shuffle files, which Spark treats as a lost executor.
PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)

_shipped_app_ids: set[str] = set()
_conf_lock = threading.Lock()
_running_checkpoints: Counter[SparkSession] = Counter()
_original_confs: dict[SparkSession, dict[str, str | None]] = {}


def ship_package(spark: SparkSession) -> None:
    """Ship this package to Python workers. Skipped when run from an archive, which spark-submit already shipped."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(PACKAGE_DIR.parent))
    path = filesystem.qualify_path(
        spark, f"{new_scratch_dir(spark, PACKAGE_DIR.name)}.zip"
    )
    filesystem.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the local path in TOKENIZER_DIR."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its shuffle files immediately, so disk usage does not accumulate across phases."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Threads share the session config, so the first to enter applies the overrides and the last to exit reverts them.
    """
    with _conf_lock:
        if not _running_checkpoints[spark]:
            original = {
                key: spark.conf.get(key, None)
                for key in (SHUFFLE_CLEANUP_KEY, EXCLUDED_RULES_KEY)
            }
            spark.conf.set(
                EXCLUDED_RULES_KEY,
                ",".join(
                    filter(
                        None,
                        [original[EXCLUDED_RULES_KEY], PROPAGATE_EMPTY_RELATION_RULE],
                    )
                ),
            )
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _original_confs[spark] = original
        _running_checkpoints[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _running_checkpoints[spark] -= 1
            if not _running_checkpoints[spark]:
                del _running_checkpoints[spark]
                for key, value in _original_confs.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def make_grouped_map_fn(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the leading arguments of `func`. `partial` cannot be used because `applyInArrow` inspects the signature."""

    def apply(group: pa.Table) -> pa.Table:
        return func(*args, group)

    return apply


def make_cogrouped_map_fn(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda left, right: func(*args, left, right)


def get_num_shards(total_size: float | None, target_size: float) -> int:
    """Return the number of shards of about `target_size` needed, so memory per shard stays bounded as data grows."""
    return max(1, math.ceil((total_size or 0) / target_size))


def get_num_buckets(
    spark: SparkSession, total_size: float | None, target_size: float
) -> int:
    """Like `get_num_shards`, but return at least the number of shuffle partitions."""
    return max(
        get_num_shards(total_size, target_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
