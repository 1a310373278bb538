"""Market basket analysis of co-occurring items, such as the skills or benefits of a posting."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.frames import count_by, empty, total
from vacantia.operators.joins import lookup, materialize_for_reuse, splittable_join
from vacantia.session import materialize

# Approximate number of distinct items per hash bucket, which bounds the size of each collected set.
SHELF_ITEMS = 512


def pair_counts(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Return each co-occurring item pair (`first` < `second`) with its basket count (`both`) and `lift`.

    Identical itemsets are aggregated first, and each is expanded into weighted pairs only once. The cost of pair
    generation therefore scales with the number of distinct itemsets rather than the number of baskets.
    """
    df = df.select(basket, item).dropna()
    num_buckets = max(1, math.ceil(df.select(item).distinct().count() / SHELF_ITEMS))
    itemsets = materialize_for_reuse(
        df.groupBy(
            basket, F.pmod(F.xxhash64(item), F.lit(num_buckets)).alias("shelf")
        ).agg(F.sort_array(F.collect_set(item)).alias("items"))
    )
    blocks = count_by(itemsets, "items", name="weight").withColumn(
        "partners", F.col("items")
    )
    counts = (
        blocks.select(F.explode("items").alias(item), "weight")
        .groupBy(item)
        .agg(total("weight").alias("own"))
    )
    if num_buckets > 1:
        other_itemsets = itemsets.select(
            basket,
            F.col("shelf").alias("other_shelf"),
            F.col("items").alias("partners"),
        )
        cross_bucket = splittable_join(itemsets, other_itemsets, basket).filter(
            F.col("shelf") != F.col("other_shelf")
        )
        blocks = blocks.unionByName(
            count_by(cross_bucket, "items", "partners", name="weight")
        )

    pairs = (
        blocks.select(F.explode("items").alias("first"), "partners", "weight")
        .select("first", F.explode("partners").alias("second"), "weight")
        .filter(F.col("first") < F.col("second"))
        .groupBy("first", "second")
        .agg(F.sum("weight").alias("both"))
    )
    for side in ("first", "second"):
        pairs = lookup(pairs, counts.toDF(side, f"{side}_own"), side)
    num_baskets = itemsets.agg(F.count_distinct(basket)).scalar()
    lift = (
        F.col("both").cast("double")
        * num_baskets
        / (F.col("first_own").cast("double") * F.col("second_own"))
    )
    return pairs.select("first", "second", "both", lift.alias("lift"))


def frequent_itemsets(
    df: DataFrame, basket: str, item: str, min_share: Fraction
) -> DataFrame:
    """Return each itemset (`items`) with a `support` of at least `min_share`, and its basket count (`baskets`).

    Infrequent items can't belong to a frequent itemset, so they are filtered out before `collect_list`. This keeps
    the arrays small even for a basket with millions of rows.
    """
    basket_items = materialize_for_reuse(df.select(basket, item).dropna().distinct())
    num_baskets = basket_items.select(basket).distinct().count()
    min_count = max(1, math.ceil(num_baskets * min_share))
    frequent_items = (
        count_by(basket_items, item).filter(F.col("cnt") >= min_count).select(item)
    )
    baskets = materialize(
        lookup(basket_items, frequent_items, item)
        .groupBy(basket)
        .agg(F.collect_list(item).alias("items"))
        .drop(basket)
    )

    num_retained = baskets.count()
    if num_retained == 0:
        itemsets = empty(
            df.sparkSession, baskets.withColumn("freq", F.lit(0).cast("long")).schema
        )
    else:
        # Subtract 0.5 so that floating-point error can't raise the minimum count by one.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / num_retained,
            numPartitions=df.sparkSession.sparkContext.defaultParallelism,
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        "items",
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(num_baskets)).alias("support"),
    )
