"""String expressions for diagnosing malformed ids and dates."""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, lit, reverse, substr, translate, trim


def normalize_id(text: Column) -> Column:
    """Trim surrounding spaces from an id and uppercase its ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def to_format_mask(text: Column) -> Column:
    """Replace every ASCII digit with ``9`` and every ASCII letter with ``a``."""
    return translate(
        text, digits + ascii_letters, "9" * len(digits) + "a" * len(ascii_letters)
    )


def remove_character(text: Column, position: Column) -> Column:
    """Remove the character at a 1-based position."""
    return concat(left(text, position - 1), substr(text, position + 1))


def swap_characters(text: Column, position: Column) -> Column:
    """Swap the character at a 1-based position with the next one."""
    pair = substr(text, position, lit(2))
    return concat(left(text, position - 1), reverse(pair), substr(text, position + 2))
