"""Resolve a SQL statement's table names against a namespace of views isolated from the caller's session.

Global temporary views are the only views that can be created from any DataFrame and qualified with a database name,
and that name is a static config. Names are therefore resolved in a separate session with an empty catalog and the
requested namespace as its global temp database. The resolved plan then runs in the caller's session. If the caller has
a database with the same name, it is neither read nor modified.
"""

import threading
from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_resolution_lock = threading.Lock()
# A session with its own catalog lives as long as the application, so each is created once and cached.
_root_sessions: dict[tuple[str, str], JavaObject] = {}


def sql_in_namespace(
    spark: SparkSession, statement: str, namespace: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run `spark.sql(statement)` with only `tables` in scope, either unqualified or qualified with `namespace`."""
    as_dataset = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows
    with _resolution_lock:
        session = _new_session(spark, namespace)
        try:
            for name, df in tables.items():
                view = as_dataset(session, df._jdf.logicalPlan())
                view.createTempView(f"`{name}`")
                view.createGlobalTempView(f"`{name}`")
            resolved_plan = session.sql(statement).logicalPlan()
        finally:
            for name in tables:
                session.catalog().dropGlobalTempView(name)
    return DataFrame(as_dataset(spark._jsparkSession, resolved_plan), spark)


def _new_session(spark: SparkSession, namespace: str) -> JavaObject:
    """Create a session with no views and a copy of the caller's runtime config, such as its time zone."""
    key = spark.sparkContext.applicationId, namespace.lower()
    if key not in _root_sessions:
        builder = spark._jvm.org.apache.spark.sql.classic.SparkSession.builder()
        builder.config("spark.sql.catalogImplementation", "in-memory").config(
            "spark.sql.globalTempDatabase", key[1]
        )
        _root_sessions[key] = builder.create()
    session = _root_sessions[key].newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf().set(name, value)
    return session
