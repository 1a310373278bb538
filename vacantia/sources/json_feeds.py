"""Parse JSON documents into typed rows. Malformed documents are quarantined while the rest of the file still loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.json import (
    as_array,
    as_object,
    extract_records,
    is_blank,
    is_container,
    has_valid_checksum,
    get_field_as_string,
    parse_array_elements,
    parse_with_checksum,
    get_rejection_reason,
    unwrap_document,
)
from vacantia.operators.frames import cast_to_schema, with_column_no_inline
from vacantia.schemas import SCHEMAS, get_column_names

LINEAGE_COLUMNS = ("file_name", "delivered_at", "line_no")

# Maximum size of a variant. Larger arrays are parsed in chunks of CHUNK_BYTES of text,
# which always fit.
DOCUMENT_BYTES = 128 * 2**20
CHUNK_BYTES = 16 * 2**20
# Above this size, a document that looks well-formed but fails to parse is assumed to exceed the variant limit.
OVERSIZED_DOCUMENT_BYTES = 64 * 2**20
OVERSIZED_DOCUMENT_ERROR = "%s, line %d: the document is too large to be held"


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into the variant `data` and add its `outcome`: 'landed', 'blank' or 'rejected'.

    An array too large for a variant is `chunked` into several rows with the same file and line, each an array of
    complete elements starting at `first_element`. Any other document yields one row with `first_element` 0; if it is
    too large, the job fails with its file name and line. The raw text is kept only for blank and rejected documents.
    """
    document = F.col("document")
    data = F.col("data")
    elements = F.col("listed")
    size = F.octet_length(document)
    is_too_large = (
        ~_is_large_array(document)
        & (size > OVERSIZED_DOCUMENT_BYTES)
        & is_container(document)
    )
    outcome = (
        F.when(data.isNotNull(), "landed")
        .when(is_blank(document), "blank")
        .when(
            is_too_large,
            F.raise_error(
                F.format_string(OVERSIZED_DOCUMENT_ERROR, "file_name", "line_no")
            ),
        )
        .otherwise("rejected")
    )
    chunk_size = F.ceil(F.array_size(elements) / F.ceil(size / CHUNK_BYTES)).cast("int")

    def build_chunk(offset: Column) -> Column:
        return _document_part_struct(
            offset,
            True,
            F.to_variant_object(F.slice(elements, offset + 1, chunk_size)),
            F.lit("landed"),
            F.lit(None),
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.array_size(elements) - 1, chunk_size), build_chunk
    )
    unchunked = F.array(
        _document_part_struct(
            F.lit(0), False, data, outcome, F.when(data.isNull(), document)
        )
    )
    other_columns = [name for name in documents.columns if name != "document"]
    return _with_parsed_json(documents).select(
        *other_columns,
        F.inline(F.when(elements.isNotNull(), chunks).otherwise(unchunked)),
    )


def is_well_formed(document: Column) -> Column:
    """Check whether `parse_documents` would mark the document as 'landed'."""
    is_valid_large_array = (
        _is_large_array(document) & parse_array_elements(document).isNotNull()
    )
    return (
        has_valid_checksum(_parse_whole_document(document), document)
        | is_valid_large_array
    )


def compact_documents(documents: DataFrame) -> DataFrame:
    """Return the well-formed documents, each serialized in full to `data` as compact JSON with sorted keys."""
    serialized = _with_parsed_json(documents).withColumn(
        "data", F.coalesce(F.to_json("data"), F.to_json("listed"))
    )
    return (
        with_column_no_inline(serialized, "data", F.col("data"))
        .dropna(subset=["data"])
        .drop("document", "listed")
    )


def _with_parsed_json(documents: DataFrame) -> DataFrame:
    """Parse well-formed documents into the variant `data`, falling back to the elements in `listed` for large arrays."""
    document = F.col("document")
    parsed = with_column_no_inline(documents, "fenced", _parse_whole_document(document))
    parsed = parsed.withColumn("data", unwrap_document(F.col("fenced"), document))
    elements = F.when(
        F.col("data").isNull() & _is_large_array(document),
        parse_array_elements(document),
    )
    return with_column_no_inline(parsed.drop("fenced"), "listed", elements)


def _parse_whole_document(document: Column) -> Column:
    return F.when(
        (F.octet_length(document) <= DOCUMENT_BYTES) | ~_is_large_array(document),
        parse_with_checksum(document),
    )


def _is_large_array(document: Column) -> Column:
    return (F.octet_length(document) > CHUNK_BYTES) & document.rlike(
        r"\A\s*+\[\s*+[^\]]"
    )


def _document_part_struct(
    first_element: Column,
    chunked: bool,
    data: Column,
    outcome: Column,
    document: Column,
) -> Column:
    chunk_fields = first_element.cast("long").alias("first_element"), F.lit(
        chunked
    ).alias("chunked")
    return F.struct(
        *chunk_fields,
        data.alias("data"),
        outcome.alias("outcome"),
        document.cast("string").alias("document"),
    )


def landed(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each well-formed document or chunk as `data`, with its lineage columns."""
    return parsed.filter(F.col("outcome") == "landed").select(
        *extra_columns, *LINEAGE_COLUMNS, "first_element", "chunked", "data"
    )


def to_landing_rows(parsed: DataFrame) -> DataFrame:
    """Return one landing table row per well-formed document. `data` is null for chunked arrays."""
    unchunked_data = F.when(~F.col("chunked"), F.col("data"))
    return (
        landed(parsed)
        .filter(F.col("first_element") == 0)
        .select(*LINEAGE_COLUMNS, unchunked_data.alias("data"))
    )


def to_chunk_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows for a landing table's companion chunk table, which stores arrays too large for a variant."""
    return landed(parsed).filter("chunked").drop("chunked")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return quarantine table rows: each malformed document's raw text, with its lineage and rejection `reason`."""
    return parsed.filter(F.col("outcome") == "rejected").select(
        "file_name",
        "line_no",
        "feed",
        "document",
        get_rejection_reason(F.col("document")).alias("reason"),
    )


def describe_documents(landing_df: DataFrame) -> DataFrame:
    """Return each landed document's `kind` ('array', 'object' or 'scalar') and, for arrays, its `elements` count."""
    data = F.col("data")
    kind = (
        F.when(F.col("elements").isNotNull(), "array")
        .when(as_object(data).isNotNull(), "object")
        .otherwise("scalar")
    )
    counts = landing_df.withColumn(
        "elements", F.array_size(as_array(data)).cast("long")
    )
    return counts.groupBy("file_name", "line_no", "feed", kind.alias("kind")).agg(
        F.sum("elements").alias("elements")
    )


def flatten(landing_df: DataFrame) -> DataFrame:
    """Explode documents into one row per `element` with a zero-based `element_no`. A single object is one element."""
    other_columns = [name for name in landing_df.columns if name != "data"]
    exploded = landing_df.select(
        *other_columns,
        F.posexplode(extract_records(F.col("data"))).alias("element_no", "element"),
    )
    return exploded.withColumn(
        "element_no", F.col("first_element") + F.col("element_no")
    ).drop("first_element")


def extract_typed_columns(flattened: DataFrame, feed: str) -> DataFrame:
    """Replace each `element` with the feed's typed columns, read from the keys of the same name.

    A value that can't be cast to a numeric column fails the job: the document is valid JSON, so the problem is in the
    declared schema or the supplier's data, and a null would hide it.
    """
    strings_df = flattened.withColumns(
        {
            name: get_field_as_string(F.col("element"), name)
            for name in get_column_names(feed)
        }
    )
    return cast_to_schema(strings_df.drop("element"), SCHEMAS[feed])


def shred_documents(landing_df: DataFrame, feed: str) -> DataFrame:
    """Convert `landed` documents into typed rows for the feed's table."""
    return extract_typed_columns(flatten(landing_df), feed).select(
        *get_column_names(feed)
    )


def file_verdicts(parsed: DataFrame, *further: Column) -> DataFrame:
    """Return each file's load status as for CSV, with documents as records. It is 'refused' only if none landed."""
    is_rejected = F.col("outcome") == "rejected"
    is_file_rejected = F.bool_or(is_rejected) & ~F.bool_or(F.col("outcome") == "landed")
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("first_element") == 0).alias("records"),
        F.count_if(is_rejected).alias("bad_records"),
        F.min(F.when(is_rejected, F.col("line_no"))).alias("first_bad_record"),
        *further,
        F.when(is_file_rejected, "refused").otherwise("loaded").alias("status"),
    )


def count_outcomes_per_file(parsed: DataFrame, *further: Column) -> DataFrame:
    """Count total, blank, landed and rejected documents, plus `flattened` rows, per feed and file."""
    is_first_chunk = F.col("first_element") == 0
    counts = (
        F.count_if(is_first_chunk & (F.col("outcome") == name)).alias(name)
        for name in ("blank", "landed", "rejected")
    )
    row_count = F.coalesce(F.array_size(extract_records(F.col("data"))), F.lit(0))
    return parsed.groupBy("feed", "file_name").agg(
        F.count_if(is_first_chunk).alias("documents"),
        *counts,
        F.sum(row_count).alias("flattened"),
        *further,
    )
