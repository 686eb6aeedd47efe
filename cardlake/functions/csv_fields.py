"""Strict parsing of individual CSV lines.

``from_csv`` requires one schema for all rows and silently repairs invalid quoting. Each delivery has its
own header and malformed lines must be detected, so lines are split with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_and,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from cardlake.functions.dates import parse_date

# Tokens that represent a missing value in delivered files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# One RFC 4180 field. Possessive quantifiers keep matching time linear in the field length.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
INTEGER_PATTERN = r"\A-?[0-9]++\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column) -> Column:
    """Unquote a field, returning null for quoted or unquoted missing-value tokens."""
    null_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    return when(~field.isin(null_tokens), unquote(field))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint. Return null on overflow or any other format."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double. Return null otherwise."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def infer_narrowest_type(text: Column) -> Column:
    """Build an aggregate returning the first of BIGINT, DOUBLE, DATE and STRING that fits all non-null values."""

    def all_parsed(parsed: Column) -> Column:
        return bool_and(when(text.isNotNull(), parsed.isNotNull()))

    return (
        when(all_parsed(parse_integer(text)), "BIGINT")
        .when(bool_and(text.rlike(NUMBER_PATTERN)), "DOUBLE")
        .when(all_parsed(parse_date(text)), "DATE")
        .otherwise("STRING")
    )
