"""Normalize strings for matching and format display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim surrounding spaces for matching. Tabs and accents are preserved."""
    return F.lower(F.trim(name))


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def join_sorted(values: Column | str) -> Column:
    """Sort an array of strings in ascending code point order and join them with '|'."""
    return F.array_join(F.sort_array(values), "|")


def format_money(amount: Column | str) -> Column:
    """Round an amount to a whole number (half to even) and format it with commas as thousands separators."""
    # Small negative amounts round to -0.0; adding zero normalizes that to 0.0.
    return F.format_number(F.rint(amount) + F.lit(0.0), 0)


def format_total_label(total: Column) -> Column:
    """Format the two-line label shown in the middle of a share chart."""
    return F.concat(F.lit("Total\n"), total.cast("string"))


def extract_url_host(url: Column | str) -> Column:
    """Extract the lowercase host: the text after the first '://' (if any) up to the next '/', minus one 'www.'."""
    return F.regexp_extract(
        normalize_name(url), r"(?s)\A(?:.*?://)?(?:www\.)?([^/]*)", 1
    )


def get_domain_suffixes(domain: Column) -> Column:
    """The domain and all that it lies below: 'jobs.acme.example' also gives 'acme.example' and 'example'."""
    label_counts = F.sequence(F.lit(1), F.regexp_count(domain, F.lit(r"\.")) + 1)
    return F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", domain, F.lit("."), -count),
    )
