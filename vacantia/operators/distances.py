"""Statistical distances between many sample distributions and one population, computed without a cross join.

Both functions take row counts (`cnt`) per `variable`, `sample` and non-null `value`. A null sample name identifies the
population. They return a `distance` from 0 to 1 for each variable and sample where both the sample and the population
have values. Each sample is joined to the population only on the values observed in that sample.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.frames import union_by_name, total
from vacantia.operators.joins import lookup, splittable_join
from vacantia.operators.ranking import with_running_totals
from vacantia.session import materialize


def total_variation(counts: DataFrame, variable: str, sample: str) -> DataFrame:
    """Compute the total variation distance: half the sum of absolute differences in relative frequency.

    Both distributions sum to 1, so this equals the sum of the positive differences (sample minus population).
    """
    counts = materialize(counts)
    excess = F.greatest(
        F.col("cnt") / F.col("size")
        - F.coalesce("usual", F.lit(0)) / F.col("usual_size"),
        F.lit(0.0),
    )
    baseline = counts.filter(F.col(sample).isNull()).select(
        variable, "value", F.col("cnt").alias("usual")
    )
    joined = splittable_join(
        _with_sample_sizes(counts, counts, variable, sample),
        baseline,
        [variable, "value"],
        "left",
    )
    return joined.groupBy(variable, sample).agg(F.sum(excess).alias("distance"))


def kolmogorov_smirnov(counts: DataFrame, variable: str, sample: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic: the maximum absolute difference between the two empirical CDFs.

    Between consecutive sample values, the sample CDF is constant and the population CDF is non-decreasing, so the
    maximum occurs at or just below a sample value. NaN sorts as the highest value.
    """
    counts = materialize(counts)
    is_population = F.col(sample).isNull()
    # Zero-fill the population so that it has a row for every value observed in any sample.
    population = counts.groupBy(variable, "value").agg(
        total(F.when(is_population, F.col("cnt"))).alias("cnt")
    )
    combined = union_by_name([counts.filter(~is_population), population])
    cumulative = materialize(
        with_running_totals(
            combined, [variable, sample], ["value"], reached=F.col("cnt")
        )
    )
    baseline = cumulative.filter(is_population).select(
        variable, "value", "cnt", "reached"
    )
    joined = splittable_join(
        _with_sample_sizes(cumulative, counts, variable, sample),
        baseline.toDF(variable, "value", "usual", "usual_reached"),
        [variable, "value"],
    )
    size = F.col("size")
    baseline_size = F.col("usual_size")
    diff_at = F.col("reached") / size - F.col("usual_reached") / baseline_size
    diff_below = (F.col("reached") - F.col("cnt")) / size - (
        F.col("usual_reached") - F.col("usual")
    ) / baseline_size
    return joined.groupBy(variable, sample).agg(
        F.max(F.greatest(F.abs(diff_at), F.abs(diff_below))).alias("distance")
    )


def _with_sample_sizes(
    df: DataFrame, counts: DataFrame, variable: str, sample: str
) -> DataFrame:
    """Return the sample rows of `df` with their sample size (`size`) and the population size (`usual_size`)."""
    sizes = counts.groupBy(variable, sample).agg(F.sum("cnt").alias("size"))
    baseline_sizes = sizes.filter(F.col(sample).isNull()).select(
        variable, F.col("size").alias("usual_size")
    )
    return lookup(df, sizes.join(baseline_sizes, variable), [variable, sample])
