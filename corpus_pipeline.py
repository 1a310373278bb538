"""Turn raw documents into packed training sequences: quality filtering, three deduplication stages, then packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns, regardless of their names. Edge-case
rows are handled as described in `vacantia.llm`, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.cluster import checkpoint
from vacantia.llm.documents import filter_kept_documents
from vacantia.llm.exact_dedup import find_exact_duplicates
from vacantia.llm.jaccard_join import join_similar_documents
from vacantia.llm.queries import predict_document_quality, read, build_training_pieces
from vacantia.llm.substring_dedup import remove_repeated_passages
from vacantia.session import discard


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the classifier trained on the `labels` table. Null text is treated as empty."""
    return (
        predict_document_quality(docs, read(spark, sf_dir, "labels"))
        .filter(F.col("predicted") == 1)
        .select("document.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. If that row is duplicated, only one copy is kept."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return filter_kept_documents(docs, join_similar_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and update `n_chars`. Drop documents whose words are all removed.

    Rows without repeated passages are returned unchanged.
    """
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_removed") == 0
    remaining_df = remove_repeated_passages(docs).filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining_df.select(
        F.when(is_unchanged, F.col("document")).otherwise(updated_doc).alias("result")
    ).select("result.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece in a training sequence, with its token ids. Empty text yields one EOS token."""
    return build_training_pieces(docs)


PIPELINE_STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        previous_df = docs
        docs = checkpoint(stage(spark, docs, sf_dir))
        discard(previous_df)
    return docs
