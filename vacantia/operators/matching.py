"""Fuzzy and rule-based matching without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.operators.frames import count_by, union_by_name
from vacantia.operators.joins import (
    lookup,
    many_to_many_join,
    materialize_for_reuse,
    splittable_join,
)
from vacantia.session import materialize


def join_one_edit_apart(
    left: DataFrame, right: DataFrame, left_text: str, right_text: str
) -> DataFrame:
    """Join rows whose strings have a Levenshtein distance of exactly 1 (one insertion, deletion or substitution).

    Such strings share the prefix before the edit and the suffix after it. Each string gets a blocking key from the
    prefix and suffix around every character and insertion point, so joining on these keys yields few false positives.
    Only hashes are shuffled with the blocking keys; the strings are joined back to the candidate pairs.

    Both sides may have additional columns. The strings on each side must be unique.
    """
    left = materialize_for_reuse(left.withColumn("_left", F.xxhash64(left_text)))
    right = materialize_for_reuse(right.withColumn("_right", F.xxhash64(right_text)))
    left_keys = _with_edit_keys(left, left_text).select("_site", "_left")
    right_keys = _with_edit_keys(right, right_text).select("_site", "_right")
    candidates = (
        splittable_join(left_keys, right_keys, "_site")
        .select("_left", "_right")
        .distinct()
    )
    matched = splittable_join(
        splittable_join(candidates, left, "_left"), right, "_right"
    )
    columns = [
        name
        for name in (*left.columns, *right.columns)
        if name not in ("_left", "_right")
    ]
    return matched.filter(F.levenshtein(left_text, right_text, 1) == 1).select(columns)


def _with_edit_keys(df: DataFrame, column: str) -> DataFrame:
    text, position = F.col(column), F.col("_cut")

    def build_edit_key(skip_chars: int) -> Column:
        return F.xxhash64(
            position,
            text.substr(F.lit(1), position),
            F.substr(text, position + skip_chars + 1),
        )

    positions = df.withColumn("_cut", F.explode(F.sequence(F.lit(0), F.length(text))))
    return positions.withColumn(
        "_site", F.explode(F.array(build_edit_key(0), build_edit_key(1)))
    ).drop("_cut")


def match_by_rules(
    rule_keys: DataFrame,
    item_keys: DataFrame,
    group: str,
    rule: str,
    key: str,
    item: str,
) -> DataFrame:
    """Run a waterfall match: for each `group`, find the lowest `rule` with a key that matches an item.

    `rule_keys` has (group, rule, key) rows and `item_keys` has (key, item) rows; null keys never match. Returns the
    group, that rule, its smallest matching item and its number of matching items (`candidates`). Unmatched groups are
    omitted. Rules are joined to one aggregated row per key, avoiding fan-out on keys shared by many groups and items.
    """
    item_keys = materialize(item_keys.select(key, item).dropna().distinct())
    min_items = item_keys.groupBy(key).agg(F.min(item).alias(item))
    matches = materialize(
        splittable_join(rule_keys.select(group, rule, key).dropna(), min_items, key)
    )
    best = materialize(
        matches.groupBy(group)
        .agg(F.min(F.struct(rule, item)).alias("_best"))
        .select(group, "_best.*")
    )
    best_rule_keys = materialize(
        splittable_join(matches, best.drop(item), [group, rule], "left_semi")
    )
    counts = count_reachable(best_rule_keys, item_keys, group, key, item)
    return best.join(counts.withColumnRenamed("items", "candidates"), group)


def count_reachable(
    group_keys: DataFrame, item_keys: DataFrame, group: str, key: str, item: str
) -> DataFrame:
    """Count the distinct `items` linked to each `group` through any of its keys. Groups with no items are omitted.

    `group_keys` has (group, key) rows and `item_keys` has (key, item) rows. A direct join would pair all of a hot key's
    groups with all of its items. Nearly all items have a single key and can't be double-counted, so they are
    pre-aggregated per key and the counts are summed.
    """
    group_keys = materialize_for_reuse(
        group_keys.select(group, key).dropna().distinct()
    )
    item_keys = materialize_for_reuse(item_keys.select(key, item).dropna().distinct())
    multi_key_items = count_by(item_keys, item).filter(F.col("cnt") > 1).select(item)
    overlapping = materialize_for_reuse(
        lookup(item_keys, multi_key_items, item, "left_semi")
    )

    signed = union_by_name(
        [
            item_keys.withColumn("items", F.lit(1)),
            overlapping.withColumn("items", F.lit(-1)),
        ]
    )
    single_key_counts = (
        signed.groupBy(key)
        .agg(F.sum("items").alias("items"))
        .filter(F.col("items") > 0)
    )
    counts = [
        splittable_join(group_keys, single_key_counts, key).select(group, "items"),
        _count_overlapping(group_keys, overlapping, group, key, item),
    ]
    return union_by_name(counts).groupBy(group).agg(F.sum("items").alias("items"))


def _count_overlapping(
    group_keys: DataFrame, item_keys: DataFrame, group: str, key: str, item: str
) -> DataFrame:
    """Return partial counts (`items`) that sum to each group's distinct item count when its keys may share items.

    The count for each group's largest key is used directly. Only the other keys are expanded into items, which are
    deduplicated and anti-joined against the largest key's items.
    """
    key_counts = materialize_for_reuse(
        splittable_join(group_keys, count_by(item_keys, key, name="items"), key)
    )
    largest = key_counts.groupBy(group).agg(
        F.max(F.struct("items", key)).alias("_largest")
    )
    main_key = F.col(f"_largest.{key}")
    other_keys = splittable_join(key_counts, largest, group).filter(
        F.col(key) != main_key
    )
    candidates = many_to_many_join(
        item_keys,
        other_keys.select(key, group, main_key.alias("_main")),
        key,
        item,
        group,
    )
    distinct_items = candidates.select(
        group, F.col("_main").alias(key), item
    ).distinct()
    additional_items = distinct_items.join(item_keys, [key, item], "left_anti")
    return largest.select(group, "_largest.items").unionByName(
        count_by(additional_items, group, name="items")
    )
