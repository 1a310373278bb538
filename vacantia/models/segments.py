"""Cluster companies into peer groups."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.models.features import words
from vacantia.operators.frames import count_by, union_by_name
from vacantia.operators.joins import materialize_for_reuse, splittable_join
from vacantia.operators.ranking import first_per_group, desc_with_tiebreakers
from vacantia.plans.links import latest_snapshots, drop_null_keys
from vacantia.session import materialize
from vacantia.sources.tables import Source, read_table, read_tables

# Words are hashed into this many buckets, which bounds the feature vector's length regardless of vocabulary size.
NUM_HASH_BUCKETS = 2**15

# Weight of each size feature (size class and headcount), relative to the unit-length text feature vector.
SIZE_WEIGHT = 0.5
MAX_SIZE_CLASS = 7
LARGE_HEADCOUNT = 100_000


def company_segments(
    spark: SparkSession, source: Source, segments: int = 24, seed: int = 0
) -> DataFrame:
    """Assign each company id to one of at most `segments` clusters, using k-means on industries, specialities and size.

    Each row also includes its segment's company count, most common industry and median headcount.
    """
    companies, snapshots, industries = read_tables(
        spark, source, "companies", "employee_counts", "company_industries"
    )
    sizes = (
        drop_null_keys(companies, "company_id")
        .groupBy("company_id")
        .agg(F.max("company_size").alias("company_size"))
    )
    headcounts = latest_snapshots(snapshots).select("company_id", "employee_count")
    profiles = materialize(
        _with_features(
            sizes.join(headcounts, "company_id", "left"),
            _hash_company_words(spark, source),
        )
    )

    if profiles.isEmpty() or segments < 2:
        clustered = profiles.withColumn("segment", F.lit(0))
    else:
        # Unlike the block solver, the row solver handles having fewer distinct companies than segments.
        estimator = KMeans(
            k=segments, seed=seed, maxIter=12, solver="row", predictionCol="segment"
        )
        clustered = estimator.fit(profiles).transform(profiles)
    members = materialize(
        clustered.select("company_id", "segment", "company_size", "employee_count")
    )

    summary = members.groupBy("segment").agg(
        F.count("*").alias("segment_companies"),
        F.percentile_approx("employee_count", 0.5).alias("segment_headcount"),
    )
    labelled = splittable_join(industries.dropna().distinct(), members, "company_id")
    top_industries = first_per_group(
        count_by(labelled, "segment", "industry"),
        ["segment"],
        desc_with_tiebreakers("cnt", "industry"),
    )
    segment_stats = summary.join(
        top_industries.select("segment", F.col("industry").alias("segment_industry")),
        "segment",
        "left",
    )
    # Safe to broadcast: there is one row per segment, so at most `segments` rows.
    return members.join(F.broadcast(segment_stats), "segment").select(
        *members.columns, "segment_companies", "segment_industry", "segment_headcount"
    )


def _hash_company_words(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct hash buckets (`slot`) of the words in each company's industries and specialities."""
    texts = union_by_name(
        read_table(spark, source, table).select(
            "company_id", F.col(column).alias("text")
        )
        for table, column in (
            ("company_industries", "industry"),
            ("company_specialities", "speciality"),
        )
    )
    company_words = texts.dropna().select(
        "company_id", F.explode(words("text")).alias("word")
    )
    bucket = F.pmod(F.xxhash64("word"), F.lit(NUM_HASH_BUCKETS)).cast("string")
    return materialize_for_reuse(
        company_words.select("company_id", bucket.alias("slot")).distinct()
    )


def _with_features(companies: DataFrame, hashed_words: DataFrame) -> DataFrame:
    """Add a `features` vector of the company's IDF-weighted words, followed by its size class and headcount.

    If only one size feature is known, it is used for both. If neither is known, both default to the midpoint.
    """
    doc_freqs = dict(sorted(count_by(hashed_words, "slot").collect())) or {"": 1}
    idf_weights = Vectors.dense(
        [math.log1p(max(doc_freqs.values()) / count) for count in doc_freqs.values()]
    )
    words_by_company = hashed_words.groupBy("company_id").agg(
        F.collect_list("slot").alias("words")
    )

    size = F.col("company_size")
    headcount = F.col("employee_count")
    scaled_size = F.when(
        size.between(1, MAX_SIZE_CLASS), (size - 1) / (MAX_SIZE_CLASS - 1)
    )
    scaled_headcount = F.when(
        headcount > 0, F.log1p(headcount) / math.log1p(LARGE_HEADCOUNT)
    )
    df = companies.join(words_by_company, "company_id", "left").withColumns(
        {
            "words": F.coalesce("words", F.array().cast("array<string>")),
            "by_class": SIZE_WEIGHT
            * F.coalesce(scaled_size, scaled_headcount, F.lit(0.5)),
            "by_headcount": SIZE_WEIGHT
            * F.coalesce(scaled_headcount, scaled_size, F.lit(0.5)),
        }
    )
    stages = (
        CountVectorizerModel.from_vocabulary(
            list(doc_freqs), inputCol="words", outputCol="used"
        ),
        ElementwiseProduct(
            scalingVec=idf_weights, inputCol="used", outputCol="weighted"
        ),
        Normalizer(inputCol="weighted", outputCol="activity"),
    )
    for stage in stages:
        df = stage.transform(df)
    # Set the vector size in the column metadata, or VectorAssembler would compute a row just to infer it.
    df = df.withMetadata("activity", {"ml_attr": {"num_attrs": len(doc_freqs)}})
    assembler = VectorAssembler(
        inputCols=["activity", "by_class", "by_headcount"], outputCol="features"
    )
    return assembler.transform(df).select(*companies.columns, "features")
