"""Distributed ridge regression on two categorical variables, each with too many levels to fit in one process."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators import joins
from vacantia.operators.joins import splittable_join
from vacantia.session import discard, materialize

MAX_STEPS = 500
# A residual norm below this fraction of the initial norm is floating-point noise.
RELATIVE_PRECISION = 1e-14


def two_way_effects(
    df: DataFrame,
    factor: str,
    control: str,
    outcome: str,
    penalty: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each `factor` level's row count (`rows`) and its `effect` on the outcome, adjusted for `control`.

    The effects minimize the sum of squares of (outcome - overall mean - factor effect - control effect) plus `penalty`
    times the sum of squared effects. Each is within `tolerance` of the optimum, or as close as double precision allows.

    The control effects are eliminated from the normal equations, leaving one unknown per factor level. The system is
    solved with the Chronopoulos and Gear (1989) variant of preconditioned conjugate gradients, which needs one pass
    per iteration. All vectors are DataFrames; only three sums per iteration are collected to the driver. The matrix
    is shuffled once by each key, after which only vectors and partial sums are shuffled.
    """
    cells = _aggregate_cells(df, factor, control, outcome, penalty)
    with _cache_partitioned_cells(
        cells, "factor", "control"
    ) as by_factor, _cache_partitioned_cells(cells, "control", "factor") as by_control:
        solution = _solve_effects(by_factor, by_control, penalty, tolerance)
    discard(cells)
    return solution.select(F.col("factor").alias(factor), "rows", "effect")


def _solve_effects(
    by_factor: DataFrame, by_control: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    state = checkpoint = materialize(
        by_factor.groupBy("factor", "factor_salts").agg(
            F.sum("n").alias("rows"),
            (penalty + F.sum(F.col("n") * (1 - F.col("share")))).alias("diagonal"),
            F.sum("unexplained").alias("residual"),
            *(F.lit(0.0).alias(vector) for vector in ("effect", "direction", "image")),
        )
    )
    residual = F.col("residual")
    preconditioned = F.col("residual") / F.col("diagonal")
    step_size = previous_rho = initial_error = None
    for _ in range(MAX_STEPS):
        state = materialize(
            _with_product(state, by_factor, by_control, preconditioned, penalty)
        )
        discard(checkpoint)
        checkpoint = state
        error, rho, curvature = state.agg(
            F.sum(residual * residual),
            F.sum(residual * preconditioned),
            F.sum(F.col("product") * preconditioned),
        ).first()
        error = math.sqrt(error or 0.0)
        initial_error = initial_error or error
        # Every eigenvalue is at least `penalty`, so the residual norm bounds the distance from the exact solution.
        if error <= max(tolerance * penalty, RELATIVE_PRECISION * initial_error):
            return state

        beta = rho / previous_rho if previous_rho else 0.0
        step_size = rho / (
            curvature - beta * rho / step_size if step_size else curvature
        )
        previous_rho = rho
        direction = preconditioned + beta * F.col("direction")
        direction_product = F.col("product") + beta * F.col("image")
        state = state.withColumns(
            {
                "direction": direction,
                "image": direction_product,
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        ).drop("product")
    raise RuntimeError(f"The effects did not converge in {MAX_STEPS} steps")


def _aggregate_cells(
    df: DataFrame, factor: str, control: str, outcome: str, penalty: float
) -> DataFrame:
    """Aggregate the input to one cell per (factor, control) pair.

    Each cell has its row count `n`, its `share` of the control level's penalized count, and the residual after
    adjusting for the control (`unexplained`). `factor_salts` and `control_salts` give the tasks needed per level.
    """
    sums = materialize(
        df.groupBy(F.col(factor).alias("factor"), F.col(control).alias("control")).agg(
            F.count("*").alias("n"), F.sum(outcome).alias("outcome")
        )
    )
    mean = sums.agg(F.try_divide(F.sum("outcome"), F.sum("n"))).first()[0] or 0.0
    centered = F.col("outcome") - mean * F.col("n")
    num_salts = F.ceil(F.count("*") / joins.ROWS_PER_TASK)
    factors = sums.groupBy("factor").agg(num_salts.alias("factor_salts"))
    controls = sums.groupBy("control").agg(
        (F.sum("n") + penalty).alias("weight"),
        F.sum(centered).alias("overall"),
        num_salts.alias("control_salts"),
    )
    share = F.col("n") / F.col("weight")
    cells = materialize(
        splittable_join(splittable_join(sums, controls, "control"), factors, "factor")
        .withColumns(
            {"share": share, "unexplained": centered - share * F.col("overall")}
        )
        .drop("outcome", "weight", "overall")
    )
    discard(sums)
    return cells


@contextmanager
def _cache_partitioned_cells(
    cells: DataFrame, key: str, other: str
) -> Iterator[DataFrame]:
    """Cache the cells, partitioned and sorted by `key` and `salt`. Lost partitions are recomputed from `cells`."""
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = cells.withColumn("salt", F.pmod(F.xxhash64(other), F.col(f"{key}_salts")))
    partitioned = (
        salted.repartition(num_partitions, key, "salt")
        .sortWithinPartitions(key, "salt")
        .persist()
    )
    try:
        # Populate the cache first, since the planner only uses its partitioning once it is materialized.
        partitioned.count()
        yield partitioned
    finally:
        partitioned.unpersist()


def _join_vector(
    partitioned_cells: DataFrame, vector: DataFrame, key: str, value: Column
) -> DataFrame:
    """Join the vector's `value` to each cell by `key`, replicating it across that key's salts."""
    salt = F.explode(F.sequence(F.lit(0), F.col(f"{key}_salts") - 1)).alias("salt")
    return partitioned_cells.join(
        vector.select(key, salt, value.alias("value")), [key, "salt"]
    )


def _with_product(
    state: DataFrame,
    by_factor: DataFrame,
    by_control: DataFrame,
    vector: Column,
    penalty: float,
) -> DataFrame:
    """Add a `product` column: the matrix of the reduced normal equations multiplied by `vector`."""
    per_control = (
        _join_vector(by_factor, state, "factor", vector)
        .groupBy("control", "control_salts")
        .agg(F.sum(F.col("share") * F.col("value")).alias("absorbed"))
    )
    per_factor = (
        _join_vector(by_control, per_control, "control", F.col("absorbed"))
        .groupBy("factor")
        .agg(F.sum(F.col("n") * F.col("value")).alias("absorbed"))
    )
    product = (F.col("rows") + penalty) * vector - F.col("absorbed")
    return (
        state.join(per_factor, "factor").withColumn("product", product).drop("absorbed")
    )
