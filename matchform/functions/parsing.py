"""Parsers for scraped or user-entered text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_round_number(label: Column) -> Column:
    """Extract the first sequence of digits as an integer: ``Matchweek 12`` gives 12."""
    return regexp_extract(label, "[0-9]+", 0).try_cast("int")


def parse_kickoff_hour(kickoff: Column) -> Column:
    """Extract the hour from the first ``HH:MM`` match: ``20:00 (02:00)`` gives 20."""
    return regexp_extract(kickoff, "([0-9]{2}):[0-9]{2}", 1).try_cast("int")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 32 bits."""
    return _cast_if_matches(text, "[+-]?[0-9]+", "int")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a double. Scientific notation is not accepted."""
    return _cast_if_matches(text, r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", "double")


def parse_form_integer(text: Column) -> Column:
    """Parse an integer form field: an optional sign and one to nine digits, ignoring surrounding spaces."""
    return _cast_if_matches(trim(text), "[+-]?[0-9]{1,9}", "int")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace into one space and trim. Return null if the result is empty."""
    return nullif(trim(regexp_replace(text, r"\p{IsWhite_Space}+", " ")), lit(""))
