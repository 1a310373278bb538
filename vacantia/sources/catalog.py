"""Table registration in the Spark catalog. Entries are external tables or views, so changing them deletes no data."""

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructType

from vacantia.sources.buckets import Buckets

VIEW_COMMENT = "A table together with the changes that are stored beside it"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    buckets: Buckets | None = None,
) -> None:
    """Create or update the external table `name` to point at the Parquet files currently under `path`."""
    comment = f"In {buckets.count} buckets by {buckets.key}" if buckets else ""
    entry = _get_owned_entry(spark, name)
    if entry and entry.tableType == "EXTERNAL" and (entry.description or "") == comment:
        if spark.table(name).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(path)}")
            return
    _drop_entry(spark, name, entry)
    columns_ddl = ", ".join(
        f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}"
        for field in schema
    )
    bucket_clause = buckets and (
        f"CLUSTERED BY (`{buckets.key}`) SORTED BY (`{buckets.key}`) INTO {buckets.count} BUCKETS "
        f"COMMENT {sql_literal(comment)}"
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup true) {bucket_clause or ''} "
        f"LOCATION {sql_literal(path)}"
    )


def register_view(spark: SparkSession, name: str, query: str) -> None:
    entry = _get_owned_entry(spark, name)
    if entry and entry.tableType != "VIEW":
        _drop_entry(spark, name, entry)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {sql_literal(VIEW_COMMENT)} AS {query}"
    )


def unregister(spark: SparkSession, name: str) -> None:
    _drop_entry(spark, name, _get_owned_entry(spark, name))


def _get_owned_entry(spark: SparkSession, name: str) -> Table | None:
    if not spark.catalog.tableExists(name):
        return None
    entry = spark.catalog.getTable(name)
    if entry.tableType != "EXTERNAL" and (entry.tableType, entry.description) != (
        "VIEW",
        VIEW_COMMENT,
    ):
        raise ValueError(f"{name} was not made by this library and is left as it is")
    return entry


def _drop_entry(spark: SparkSession, name: str, entry: Table | None) -> None:
    if entry:
        spark.sql(f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {name}")
