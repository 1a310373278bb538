"""Normalize free-text job titles into occupations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.text import blank_to_null
from vacantia.models.features import words
from vacantia.operators.frames import count_by
from vacantia.operators.joins import lookup, materialize_for_reuse, splittable_join
from vacantia.operators.matching import join_one_edit_apart
from vacantia.sources.tables import Source, read_table

# Words that indicate seniority rather than occupation.
SENIORITY_WORDS = (
    "apprentice",
    "trainee",
    "intern",
    "graduate",
    "entry",
    "junior",
    "jr",
    "associate",
    "mid",
    "level",
    "experienced",
    "senior",
    "sr",
    "staff",
    "lead",
    "principal",
    "head",
    "chief",
    "of",
    "i",
    "ii",
    "iii",
    "iv",
)

# Annotations are bracketed or quoted. A suffix starts at a comma, a hash, or a space-delimited dash, slash or pipe.
ANNOTATION_PATTERN = r'\([^)]*\)|\[[^\]]*\]|"[^"]*"'
SUFFIX_PATTERN = r"(?s)(?<=\p{L})[^\p{L}]*?(?:[,#]|\s[-–—/|]\s).*"

# Treat an occupation as misspelled if another at edit distance 1 is at least this many times as frequent.
MISSPELLING_RATIO = 20
MIN_CORRECTION_LENGTH = 6


def title_families(spark: SparkSession, source: Source) -> DataFrame:
    """Map each title to an `occupation` and a `family`, and count postings at all three levels.

    'Sr. Ward Nurse (Remote) - Elm Falls' and 'ward nurse II' both map to the occupation 'ward nurse' in the family
    'nurse'. Seniority, annotations and locations are stripped by rule, and typos are corrected by spelling frequency.
    Both columns are null for titles that contain no letters.
    """
    titles = count_by(
        read_table(spark, source, "job_postings").dropna(subset=["title"]),
        "title",
        name="postings",
    )
    titles = materialize_for_reuse(
        titles.withColumn("written", extract_occupation(F.col("title")))
    )
    corrected = lookup(titles, _find_spelling_corrections(titles), "written", "left")
    occupation = F.coalesce("correct", "written")
    classified = materialize_for_reuse(
        corrected.select(
            "title",
            occupation.alias("occupation"),
            F.substring_index(occupation, " ", -1).alias("family"),
            "postings",
        )
    )
    result = classified
    for level in ("occupation", "family"):
        posting_counts = classified.groupBy(level).agg(
            F.sum("postings").alias(f"{level}_postings")
        )
        result = splittable_join(result, posting_counts, level, "left")
    return result.select(*classified.columns, "occupation_postings", "family_postings")


def extract_occupation(title: Column) -> Column:
    """Strip seniority, annotations and suffixes from a title, falling back to less stripping if nothing remains."""
    core_words = words(
        F.regexp_replace(
            F.regexp_replace(title, ANNOTATION_PATTERN, " "), SUFFIX_PATTERN, ""
        )
    )
    candidates = (
        F.filter(core_words, lambda word: ~word.isin(*SENIORITY_WORDS)),
        core_words,
        words(title),
    )
    return F.coalesce(
        *(blank_to_null(F.array_join(candidate, " ")) for candidate in candidates)
    )


def _find_spelling_corrections(titles: DataFrame) -> DataFrame:
    """Map each misspelled occupation (`written`) to the most frequent spelling at edit distance 1 (`correct`)."""
    spellings = materialize_for_reuse(
        titles.filter(F.length("written") >= MIN_CORRECTION_LENGTH)
        .groupBy("written")
        .agg(F.sum("postings").alias("uses"))
    )
    frequent_spellings = spellings.filter(F.col("uses") >= MISSPELLING_RATIO).toDF(
        "correct", "correct_uses"
    )
    return (
        join_one_edit_apart(spellings, frequent_spellings, "written", "correct")
        .filter(F.col("correct_uses") >= MISSPELLING_RATIO * F.col("uses"))
        .groupBy("written")
        .agg(F.max(F.struct("correct_uses", "correct"))["correct"].alias("correct"))
    )
