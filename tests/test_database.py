"""Tests that stored tables survive interrupted writes and that data written by other runs is never deleted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import fail_once
from vacantia import Database
from vacantia.session import SCRATCH_DIR_CONFIG_KEY, new_scratch_dir
from vacantia.sources import filesystem


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_table_can_be_replaced_from_itself(spark, database):
    original_df = database.replace("numbers", spark.range(2))
    database.replace(
        "numbers", database.read("numbers").withColumn("id", F.col("id") + 10)
    )
    assert (
        ids(database.read("numbers"))
        == ids(spark.table(f"{database.name}.numbers"))
        == [10, 11]
    )
    assert ids(original_df) == [0, 1]


def test_catalog_reflects_appends_and_schema_changes(spark, database):
    database.append("numbers", spark.range(1), batch="a")
    assert ids(spark.table(f"{database.name}.numbers")) == [0]
    database.append("numbers", spark.range(5, 6), batch="b")
    assert ids(spark.table(f"{database.name}.numbers")) == [0, 5]
    database.replace("numbers", spark.range(1).withColumn("odd name", F.lit("x")))
    assert spark.table(f"{database.name}.numbers").columns == ["id", "odd name"]


def test_append_is_idempotent_per_batch(spark, database):
    for batch in ("a", "b", "a", "b"):
        assert ids(database.append("numbers", spark.range(2), batch=batch)) == [0, 1]
    assert (ids(database.read("numbers")), database.batches("numbers")) == (
        [0, 0, 1, 1],
        ["a", "b"],
    )


def test_append_rejects_schema_mismatch(spark, database):
    database.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        database.append("numbers", spark.range(1).toDF("other"), batch="b")


def test_failed_and_interrupted_writes_leave_table_unchanged(
    spark, database, monkeypatch
):
    database.replace("numbers", spark.range(2))
    with pytest.raises(Exception, match="broken row"):
        database.replace(
            "numbers",
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "broken row").isNull()
            ),
        )
    for write in (database.replace, database.append):
        fail_once(monkeypatch, filesystem, "rename")
        with pytest.raises(InterruptedError):
            write("numbers", spark.range(9), batch="stopped")
    assert (
        ids(database.read("numbers"))
        == ids(spark.table(f"{database.name}.numbers"))
        == [0, 1]
    )


def test_tables_are_rediscovered_without_catalog(spark, tmp_path):
    location = str(tmp_path / "it's a folder")
    Database(spark, "before_restart", location).replace(
        "numbers", spark.range(2), properties={"note": "kept"}
    )
    reopened_db = Database(spark, "after_restart", location)
    assert (reopened_db.tables(), reopened_db.properties("numbers")) == (
        ["numbers"],
        {"note": "kept"},
    )
    assert (
        ids(reopened_db.read("numbers"))
        == ids(spark.table("after_restart.numbers"))
        == [0, 1]
    )


def test_database_location_is_optional(spark):
    Database(spark, "only_a_name").replace("numbers", spark.range(1))
    assert ids(Database(spark, "only_a_name").read("numbers")) == [0]


def test_drops_only_old_versions_written_by_current_run(spark, tmp_path):
    Database(spark, "earlier_run", str(tmp_path)).replace("numbers", spark.range(1))
    database = Database(spark, "this_run", str(tmp_path))
    for num_rows in (2, 3, 4):
        database.replace("numbers", spark.range(num_rows))
    database.drop_own_old_versions("numbers", keep=1)
    assert sorted(path.name for path in Path(tmp_path, "numbers").iterdir()) == [
        "v1",
        "v4",
    ]


def test_table_created_outside_library_is_not_overwritten(spark, database):
    spark.range(3).write.saveAsTable(f"{database.name}.theirs")
    with pytest.raises(ValueError, match="not made by this library"):
        database.replace("theirs", spark.range(1))
    assert ids(spark.table(f"{database.name}.theirs")) == [0, 1, 2]


@pytest.mark.parametrize("name", ["../up", "a.b", "_hidden", ""])
def test_rejects_unsafe_table_names(spark, database, name):
    with pytest.raises(ValueError):
        database.replace(name, spark.range(1))


def test_scratch_dir_is_under_configured_path(spark):
    assert new_scratch_dir(spark, "rows").startswith(
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY)
    )
