"""Feature extraction and the train/holdout split for job postings."""

from collections.abc import Iterable

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import normalize_name

WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"


def is_holdout() -> Column:
    """Flag the 20% of jobs held out from training. Splitting by id keeps all records of a job in the same split."""
    return F.right("job_id", F.lit(1)).isin("0", "1")


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def word_terms(column: str) -> Column:
    """Return the column's distinct words, prefixed with its name to keep terms from different columns separate."""
    return F.transform(
        F.array_distinct(words(column)),
        lambda word: F.concat(F.lit(f"{column}:"), word),
    )


def whitespace_terms(column: str) -> Column:
    """Split long text on spaces and newlines, keeping punctuation. Several times faster than regex extraction."""
    return F.split(
        F.replace(F.coalesce(column, F.lit("")), F.lit("\n"), F.lit(" ")), " "
    )


def categorical_terms(*columns: str) -> Column:
    """Return one `column=value` term per column. Missing values also produce a term."""
    return F.array(
        *(F.concat_ws("=", F.lit(column), normalize_name(column)) for column in columns)
    )


def with_hashed_features(
    df: DataFrame, terms: Iterable[Column], num_features: int
) -> DataFrame:
    """Hash the terms into a fixed-length `features` vector, avoiding a vocabulary that grows with the data."""
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df.withColumn("terms", F.concat(*terms))).drop("terms")
