"""Decoding, masking and escaping text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    replace,
    right,
    rlike,
    upper,
)

# HTML special characters. The ampersand comes first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_not_blank(text: Column | str) -> Column:
    """Check that the text contains a non-whitespace character. Never returns null."""
    return coalesce(rlike(text, lit(r"\S")), lit(False))


def full_name() -> Column:
    """Join a cardholder's non-null first and last names with a space; empty if both are null."""
    return concat_ws(" ", "first_name", "last_name")


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase regardless of locale. A Turkish JVM would otherwise use a dotted I."""
    return upper(replace(text, lit("i"), lit("I")))


def normalize_id(text: Column | str) -> Column:
    """Remove all spaces from an id and convert it to uppercase."""
    return upper(replace(text, lit(" ")))


def mask_card_number(card_number: Column | str) -> Column:
    """Mask a card number as four asterisks followed by its last four characters."""
    return concat(lit("****"), right(card_number, lit(4)))


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML element or attribute."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
