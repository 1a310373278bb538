"""Clean the loaded tables by enforcing key uniqueness and referential integrity."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.frames import count_by, union_by_name
from vacantia.operators.joins import lookup, splittable_join
from vacantia.operators.ranking import first_per_group
from vacantia.plans.dashboard.refresh import force_refresh_dashboard, with_summary
from vacantia.plans.links import most_viewed_first
from vacantia.plans.quality.tables import CANDIDATE_KEYS, TABLE_RELATIONSHIPS
from vacantia.schemas import get_column_names
from vacantia.session import discard, materialize, run_concurrently
from vacantia.sources.database import Database
from vacantia.sources.tables import Source, read_table

OUTCOMES = ("incomplete", "kept", "orphan", "repeated")
PARENT_BY_CHILD = {
    child: (parent, key)
    for parent, (key, children) in TABLE_RELATIONSHIPS.items()
    for child in children
}


def quarantine_table(table: str) -> str:
    return f"{table}_quarantine"


def clean_database(
    spark: SparkSession, source: Source, clean: Database | str | None = None
) -> DataFrame:
    """Overwrite the eight tables of the `clean` database with the source's valid rows, and store its five KPIs.

    Each row gets the first matching outcome: 'incomplete' if its key contains a null, 'orphan' if it references a
    missing posting or company, 'repeated' if it is not the first row for its key, otherwise 'kept'. Rejected rows are
    written in full to `<table>_quarantine`. The clean tables are validated after writing; the source is not modified.

    Returns the stacked KPIs, preceded by one row (kpi 0) per `table_name` and `outcome` with the row count as `value`.
    """
    clean, tables = (
        Database.of(spark, clean) if clean else Database.scratch(spark)
    ), sorted(CANDIDATE_KEYS)
    if str(clean) == str(source):
        raise ValueError(
            "The clean tables need a database of their own, or they would replace the loaded ones"
        )
    run_concurrently(
        spark, lambda table: _clean_table(spark, source, clean, table), tables
    )
    validate(spark, clean)

    outcomes = union_by_name(
        _outcome_counts(clean, table, index * len(OUTCOMES))
        for index, table in enumerate(tables)
    )
    return with_summary(
        force_refresh_dashboard(spark, clean), outcomes, "table_name", "outcome"
    )


def validate(spark: SparkSession, source: Source) -> None:
    """Raise ValueError if any of the eight tables has duplicate keys or orphan rows."""
    samples = run_concurrently(
        spark,
        lambda table: _find_invalid_keys(spark, source, table).first(),
        CANDIDATE_KEYS,
    )
    if violations := {
        table: key.asDict() for table, key in zip(CANDIDATE_KEYS, samples) if key
    }:
        raise ValueError(f"These keys repeat or have no parent: {violations}")


def _find_invalid_keys(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Return the table's non-null keys that are duplicated or have no parent, with an `orphan` flag."""
    key = CANDIDATE_KEYS[table]
    key_counts = count_by(read_table(spark, source, table).dropna(subset=key), *key)
    is_orphan = F.lit(False)
    if table in PARENT_BY_CHILD:
        parent, parent_key = PARENT_BY_CHILD[table]
        parents = count_by(
            read_table(spark, source, parent), parent_key, name="parents"
        )
        key_counts = splittable_join(key_counts, parents, parent_key, "left")
        is_orphan = F.col("parents").isNull()
    return key_counts.filter((F.col("cnt") > 1) | is_orphan).select(
        *key, is_orphan.alias("orphan")
    )


def _clean_table(
    spark: SparkSession, source: Source, clean: Database, table: str
) -> None:
    """Split a table into clean and quarantined rows. Only the few rows with invalid keys are staged and sorted."""
    key = CANDIDATE_KEYS[table]
    columns = get_column_names(table)
    is_orphan = F.col("orphan")
    invalid_keys = materialize(_find_invalid_keys(spark, source, table))
    df = lookup(read_table(spark, source, table), invalid_keys, key, "left")
    is_incomplete = reduce(or_, (F.col(name).isNull() for name in key))
    is_flagged = is_incomplete | is_orphan.isNotNull()

    # Row ids distinguish exact duplicates. Materialize them so both output tables see the same ids.
    flagged = materialize(
        df.filter(is_flagged).withColumn("number", F.monotonically_increasing_id())
    )
    deduplicated = materialize(
        first_per_group(flagged.filter(~is_orphan), key, _dedup_ordering(table))
    )
    outcome = (
        F.when(is_incomplete, "incomplete")
        .when(is_orphan, "orphan")
        .otherwise("repeated")
        .alias("outcome")
    )
    quarantined = lookup(flagged, deduplicated.select("number"), "number", "left_anti")
    clean.replace(quarantine_table(table), quarantined.select(*columns, outcome))
    clean.replace(
        table, union_by_name([df.filter(~is_flagged), deduplicated]).select(*columns)
    )
    discard(invalid_keys, flagged, deduplicated)


def _dedup_ordering(table: str) -> list[Column]:
    """Return the sort order for duplicates: latest posting snapshot or largest headcount first, then by all columns."""
    priority_order = {
        "job_postings": most_viewed_first(),
        "employee_counts": [
            F.desc_nulls_last("employee_count"),
            F.desc_nulls_last("follower_count"),
        ],
    }
    return [
        *priority_order.get(table, []),
        *map(F.asc_nulls_last, get_column_names(table)),
    ]


def _outcome_counts(clean: Database, table: str, offset: int) -> DataFrame:
    df = union_by_name(
        [
            clean.read(table).select(F.lit("kept").alias("outcome")),
            clean.read(quarantine_table(table)),
        ]
    )
    counts = df.agg(
        F.array(
            *(F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES)
        ).alias("counts")
    )
    return counts.select(F.posexplode("counts").alias("place", "value")).select(
        (F.col("place") + offset + 1).alias("position"),
        F.lit(table).alias("table_name"),
        F.get(F.lit(list(OUTCOMES)), "place").alias("outcome"),
        "value",
    )
