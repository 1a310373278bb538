import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import lower_size_limits, write_tables
from vacantia import Database, build_session
from vacantia.session import materialize
from vacantia.sources import delivery, segments


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset so that jobs relying on the session time zone produce incorrect dates.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    # Allow two attempts per task so that tests can fail the first and exercise retries.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    lower_size_limits(monkeypatch)


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def read_in_blocks(spark, monkeypatch, as_if_large):
    """Yield a function that sets a tiny split size for text input, while Parquet is read with one task per file.

    Splits that small would turn each intermediate Parquet file into a hundred tasks, all but one of them empty.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    file_counts = []

    def set_split_size(split_bytes: int) -> None:
        def materialize_with_splits(df, **options):
            if all(path.endswith(".parquet") for path in df.inputFiles()):
                return materialize(df, **options)
            spark.conf.set(conf_key, split_bytes)
            materialized_df = materialize(df, **options)
            spark.conf.set(conf_key, "1m")
            file_counts.append(len(materialized_df.inputFiles()))
            return materialized_df

        spark.conf.set(conf_key, "1m")
        for reader in (delivery, segments):
            monkeypatch.setattr(reader, "materialize", materialize_with_splits)

    yield set_split_size
    spark.conf.unset(conf_key)
    assert max(file_counts) > 1, "No text was read in several blocks"
