"""Mappings from source system codes to report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from starmill.functions.text import ascii_upper, scrub_whitespace

UNKNOWN = "n/a"

# Labels keyed by uppercase source system code.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITEDKINGDOM": "United Kingdom",
    "": UNKNOWN,
}


def decode(
    code: Column, labels: Mapping[str, str], default: Column | str = UNKNOWN
) -> Column:
    """Look up the label for `code` case-insensitively, returning `default` for null or unmapped codes."""
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return coalesce(try_element_at(label_map, ascii_upper(code)), lit(default))


def decode_marital_status(code: Column) -> Column:
    """Map a CRM marital status code to its label."""
    return decode(trim(code), MARITAL_STATUSES)


def decode_gender(code: Column) -> Column:
    """Map a CRM gender code to its label. The CRM only uses single-letter codes, so full words map to `UNKNOWN`."""
    return decode(trim(code), CRM_GENDERS)


def decode_product_line(code: Column) -> Column:
    """Map a product line code to its label."""
    return decode(trim(code), PRODUCT_LINES)


def normalize_gender(text: Column) -> Column:
    """Normalize an ERP gender value, which may be a single letter or a full word and may contain extra whitespace."""
    return decode(scrub_whitespace(text), ERP_GENDERS)


def normalize_country(text: Column, aliases: Mapping[str, str] = COUNTRIES) -> Column:
    """Normalize a country name or code, preserving nulls.

    Whitespace cleanup also removes spaces between words, and a space is only restored for names starting with "United".
    To fix other multi-word names, extend `aliases`, e.g. {**COUNTRIES, "NEWZEALAND": "New Zealand"}.
    """
    name = scrub_whitespace(text)
    fallback = when(
        name.rlike("(?i)^united"), regexp_replace(name, "(?i)united", "United ")
    ).otherwise(name)
    return decode(name, aliases, default=fallback)


def coalesce_known(primary: Column, fallback: Column) -> Column:
    """Return `primary` unless it is null or `UNKNOWN`; otherwise return `fallback`, defaulting to `UNKNOWN`."""
    return coalesce(nullif(primary, lit(UNKNOWN)), fallback, lit(UNKNOWN))
