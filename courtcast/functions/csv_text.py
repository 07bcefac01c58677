"""Expressions for parsing CSV text stored in a column.

`from_csv` maps fields by position, needs one schema for all rows and tolerates stray quotes. Each input file has
its own header and malformed lines must be detected, so the text is parsed with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

# A quoted field with inner quotes escaped by doubling. Possessive quantifiers avoid backtracking on long fields.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'


def split_lines(text: Column | str) -> Column:
    """Split file contents into lines, stripping the byte order mark and line endings. Null yields one empty line."""
    return split(regexp_replace(coalesce(text, lit("")), r"\A\x{FEFF}", ""), r"\r?\n")


def has_stray_quotes(line: Column) -> Column:
    """Return whether a line has a quote that neither encloses a field nor is escaped inside a quoted field."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. A field with stray quotes is read verbatim up to the next comma."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(field)


def parse_integer(expression: str, data_type: DataType) -> str:
    """Build SQL that parses ASCII digits with an optional minus as `data_type`; null if invalid or on overflow."""
    return rf"if({expression} RLIKE r'\A-?[0-9]++\z', try_cast({expression} AS {data_type.simpleString()}), NULL)"
