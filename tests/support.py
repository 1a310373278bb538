"""Test helpers for building small tables and files and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from vacantia.operators import baskets, history, joins, ranking
from vacantia.plans.loading import ledger
from vacantia.schemas import SCHEMAS
from vacantia.sources import delivery, segments


def write_part_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the table's schema. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to `folder` and return its path. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_part_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_dated_files(folder: Path, files: Mapping[str, tuple[int, str]]) -> str:
    """Write files and set their modification times to the given days of January 2025."""
    write_files(folder, {name: text for name, (_, text) in files.items()})
    for name, (day, _) in files.items():
        os.utime(folder / name, (0, datetime(2025, 1, day, tzinfo=UTC).timestamp()))
    return str(folder)


def records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_file_backed_df(spark, folder: Path, **columns: list) -> DataFrame:
    """Return a DataFrame backed by a Parquet file, like real job inputs."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), folder / "rows.parquet")
    return spark.read.parquet(str(folder))


def run_duckdb(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC to match DuckDB."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows are equal as multisets. Floats are compared with a tolerance, since summation order can vary."""

    def sort_key(row: tuple) -> str:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(
            (
                non_floats,
                [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            )
        )

    def with_tolerance(value):
        needs_tolerance = isinstance(value, float) and not math.isinf(value)
        return pytest.approx(value, rel=1e-9, nan_ok=True) if needs_tolerance else value

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    assert sorted(actual, key=sort_key) == [
        tuple(map(with_tolerance, row)) for row in sorted(expected, key=sort_key)
    ]


def capture_physical_plans(spark, monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of every DataFrame collected or written after this call."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


def lower_size_limits(monkeypatch) -> None:
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(joins, "PARTNERS_PER_SAMPLED", 1)
    monkeypatch.setattr(delivery, "WHOLE_READ_BYTES", 0)
    monkeypatch.setattr(segments, "SEGMENT_BYTES", 30)
    monkeypatch.setattr(ledger, "FILES_PER_STEP", 2)
    monkeypatch.setattr(ranking, "SHALLOW_PAGE_ROWS", 0)
    monkeypatch.setattr(baskets, "SHELF_ITEMS", 2)
    monkeypatch.setattr(history, "SLICE_LENGTH", 1000)


def fail_once(
    monkeypatch, target, name: str, predicate=lambda *args, **kwargs: True
) -> None:
    """Make the first matching call to `target.name` raise, simulating a job interrupted just before that call."""
    original, failed = getattr(target, name), []

    def wrapper(*args, **kwargs):
        if not failed and predicate(*args, **kwargs):
            failed.append(True)
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
