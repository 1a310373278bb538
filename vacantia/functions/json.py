"""Strict JSON parsing and typed access to the resulting variant values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_PATTERN = r"\A[ \t\r\n]*+\z"
SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)([0-9]+)\.([0-9]+)(?:E(-?[0-9]+))?\z"


def is_blank(document: Column) -> Column:
    return document.rlike(BLANK_PATTERN)


def parse_with_checksum(document: Column) -> Column:
    """Parse the document wrapped as `[document, checksum]`. Use `unwrap_document` to extract it.

    Spark's parser stops after the first value and ignores trailing content. The checksum is the second element only
    if the document is exactly one value, since a document is very unlikely to contain its own checksum.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            document,
            F.lit(","),
            F.xxhash64(document).cast("string"),
            F.lit("]"),
        )
    )


def has_valid_checksum(wrapped: Column, document: Column) -> Column:
    return F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(
        F.xxhash64(document).cast("string")
    )


def unwrap_document(wrapped: Column, document: Column) -> Column:
    """Return the document as a variant, or null unless it is a single standard JSON value with no duplicate keys."""
    return F.when(
        has_valid_checksum(wrapped, document), F.variant_get(wrapped, "$[0]", "variant")
    )


def parse_array_elements(document: Column) -> Column:
    """Parse a JSON array into one variant per element, as strictly as `unwrap_document`; null for other documents."""
    checksum = F.xxhash64(document).cast("string")
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped_json = F.concat(F.lit("["), document, F.lit(",["), checksum, F.lit("]]"))

    def unwrap_elements(wrapped: Column) -> Column:
        parsed_checksum = F.try_variant_get(F.get(F.get(wrapped, 1), 0), "$", "string")
        return F.when(
            (F.array_size(wrapped) == 2) & (parsed_checksum == checksum),
            F.get(wrapped, 0),
        )

    return F.transform(
        F.array(F.from_json(wrapped_json, "array<array<variant>>", strict_options)),
        unwrap_elements,
    )[0]


def is_container(document: Column) -> Column:
    """Check whether the document leniently parses as an array or object, without materializing its value."""
    return (
        F.json_array_length(document).isNotNull()
        | F.json_object_keys(document).isNotNull()
    )


def get_rejection_reason(document: Column) -> Column:
    """Return the likely reason a document is malformed, as a troubleshooting hint."""
    return (
        F.when(
            document.rlike(r"\A\s*<"), "markup instead of JSON, probably an error page"
        )
        .when(
            F.try_parse_json(document).isNotNull(),
            "more text follows the first JSON value",
        )
        .when(document.rlike(r"\A[\s\[{]*'"), "single quotes instead of double quotes")
        .when(
            F.regexp_count(document, F.lit(r"[\[{]"))
            > F.regexp_count(document, F.lit(r"[\]}]")),
            "cut off",
        )
        .when(
            F.get_json_object(document, "$").isNotNull(),
            "a key is repeated in an object, or a string is malformed",
        )
        .otherwise("syntax error")
    )


def as_array(value: Column) -> Column:
    """Cast a variant to an array of variants, or return null if it is not a JSON array."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object(value: Column) -> Column:
    """Cast a variant to a map of variants, or return null if it is not a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def extract_records(document: Column) -> Column:
    """Return a document's records as an array: an array's elements, a single object, or null for a scalar."""
    return F.coalesce(
        as_array(document), F.when(as_object(document).isNotNull(), F.array(document))
    )


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = F.create_map(
        *(F.lit(text) for entry in type_names.items() for text in entry)
    )
    return F.coalesce(
        F.try_element_at(type_by_prefix, F.substring(F.schema_of_variant(value), 1, 4)),
        F.lit("number"),
    )


def get_field_as_string(record: Column, key: str) -> Column:
    """Return the value of a case-sensitive key as a string.

    The result is null if the key is missing, the value is JSON null, or `record` is not an object.
    Numbers are formatted as plain decimals, so 1013, 1013.0 and 1.013e3 all match the ID '1013' from a CSV file.
    Booleans, arrays and objects are serialized as compact JSON.
    """
    path = f"$['{key}']"
    text = F.variant_get(record, path, "string")
    is_float = text.contains(".") & (
        F.schema_of_variant(F.variant_get(record, path, "variant")) == "DOUBLE"
    )
    # A lambda keeps this rarely needed conversion out of the generated code, which would be too large to compile.
    expanded = F.transform(F.array(text), _expand_scientific_notation)[0]
    return F.when(
        is_float & text.rlike(SCIENTIFIC_NOTATION_PATTERN), expanded
    ).otherwise(text)


def _expand_scientific_notation(number: Column) -> Column:
    """Convert a string such as '1.5E-7' to plain decimal notation by zero-padding it and shifting the decimal point."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, SCIENTIFIC_NOTATION_PATTERN, group)
        for group in range(1, 5)
    )
    padding = 330
    digits = F.concat(
        F.repeat(F.lit("0"), padding),
        integer_part,
        fraction,
        F.repeat(F.lit("0"), padding),
    )
    point_position = (
        padding
        + F.length(integer_part)
        + F.coalesce(exponent.try_cast("int"), F.lit(0))
    )
    padded = F.overlay(digits, F.lit("."), point_position + 1, 0)
    return F.concat(
        sign, F.regexp_replace(padded, r"\A0+(?=[0-9])|\.0*+\z|(?<=[1-9])0++\z", "")
    )
