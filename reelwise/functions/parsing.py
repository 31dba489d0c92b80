"""Strict string parsers. Spark's built-in casts also accept input such as ``' 7'``, ``'3d'`` and ``'NaN'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, regexp_extract, regexp_replace, split, when

from reelwise.functions.predicates import is_finite

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
CSV_FIELD_PATTERN = r'(?:[^,"]++|"[^"]*+"?)*+'


def parse_id(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer. Return null for any other input."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces. Return null for any other input."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A *{DECIMAL_PATTERN} *\z") & is_finite(number), number)


def split_csv_fields(line: Column, n_fields: int) -> Column:
    """Split a line on unquoted commas. The returned array starts with the first ``n_fields`` fields."""
    fields = [
        regexp_extract(
            line, rf"\A(?:{CSV_FIELD_PATTERN},){{{index}}}({CSV_FIELD_PATTERN})", 1
        )
        for index in range(n_fields)
    ]
    return when(line.contains('"'), array(*fields)).otherwise(
        split(line, ",", n_fields + 1)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing pair of double quotes from a field, if present."""
    return when(
        field.startswith('"'), regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
    ).otherwise(field)
