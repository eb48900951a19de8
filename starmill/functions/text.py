"""String cleaning and normalization of the join keys shared by the source systems."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substr, substring, translate, when

# Whitespace that ERP exports leave in values: space, tab, line feed and carriage return.
WHITESPACE_CHARS = " \t\n\r"

# A raw product key consists of a five-character category ID, a dash and the product number.
CATEGORY_LENGTH = 5
PRODUCT_NUMBER_START = 7

# The prefix and separator that the two ERP extracts add to a CRM customer number.
DEMOGRAPHICS_PREFIX = "NAS"
LOCATION_SEPARATOR = "-"


def ascii_upper(text: Column) -> Column:
    """Uppercase only ASCII letters, so that non-ASCII characters cannot accidentally match a code."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def scrub_whitespace(text: Column) -> Column:
    """Remove leading, trailing and embedded whitespace."""
    return translate(text, WHITESPACE_CHARS, "")


def strip_prefix(text: Column, prefix: str = DEMOGRAPHICS_PREFIX) -> Column:
    """Remove one leading `prefix`, ignoring case."""
    has_prefix = ascii_upper(substring(text, 1, len(prefix))) == prefix.upper()
    return when(has_prefix, substr(text, lit(len(prefix) + 1))).otherwise(text)


def strip_separator(text: Column, separator: str = LOCATION_SEPARATOR) -> Column:
    """Remove all occurrences of `separator`."""
    return replace(text, lit(separator), lit(""))


def category_id(raw_key: Column) -> Column:
    """Extract the category ID from a raw product key, formatted to match the ERP category table."""
    return replace(substring(raw_key, 1, CATEGORY_LENGTH), lit("-"), lit("_"))


def product_number(raw_key: Column) -> Column:
    """Extract the product number that order lines reference, or an empty string if the raw key is too short."""
    return substr(raw_key, lit(PRODUCT_NUMBER_START))
