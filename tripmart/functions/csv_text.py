"""Strict CSV line parsing and type casting using built-in expressions.

Spark's CSV reader repairs stray quotes and accepts values such as ``NaN``, ``1e3`` or ``+5``, and
which records it flags as malformed depends on the columns a query selects. Raw lines must validate
the same way for every downstream query, so the format is defined explicitly here.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, when
from pyspark.sql.types import DataType

from tripmart.schemas import BIGINT, DOUBLE, INT, TIME

# Possessive quantifiers keep matching linear and avoid stack overflows on long malformed lines.
_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED}"|{_UNQUOTED})'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED}|{_UNQUOTED})"?,'

_INTEGER = r"-?\d++"
_DECIMAL = r"-?(?:\d++\.?\d*+|\.\d++)"
_TIME = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_TYPE_PATTERNS = {INT: _INTEGER, BIGINT: _INTEGER, DOUBLE: _DECIMAL, TIME: _TIME}
# A decimal number of at most this length can't overflow a double.
_FINITE_DIGITS = 308


def is_blank(line_col: str) -> Column:
    """Check whether a line is null, empty or only spaces."""
    return expr(f"`{line_col}` IS NULL OR ltrim(`{line_col}`) = ''")


def split_fields(line_col: str) -> Column:
    """Split a line into fields and strip enclosing quotes; null if the quoting is malformed.

    Escaped quotes stay doubled until ``field_text`` extracts the field.
    """
    return expr(f"""CASE
            WHEN NOT contains(`{line_col}`, '"') THEN split(`{line_col}`, ',')
            WHEN `{line_col}` RLIKE r'{_VALID_LINE}'
                THEN regexp_extract_all(`{line_col}` || ',', r'{_FIELD_CONTENT}', 1)
        END""")


def field_text(fields_col: str, index: int) -> Column:
    """Return the unescaped field at a zero-based index, or null if it is empty or missing."""
    return expr(f"""replace(nullif(get(`{fields_col}`, {index}), ''), '""', '"')""")


def matches_type_format(col_name: str, dtype: DataType) -> Column:
    """Check whether a string matches the integer, decimal or timestamp format for ``dtype``."""
    return col(col_name).rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")


def all_match_type_formats(column_types: Mapping[str, DataType]) -> Column:
    """Check whether every column is empty or satisfies ``matches_type_format``.

    Assumes each non-empty value passes ``try_cast_value``. The cast rejects misplaced signs and
    decimal points, so numbers only need checking for invalid characters. This lets a single cheap
    regex match validate the whole record.
    """
    timestamp_cols = [
        concat(name, lit(",")) for name, dtype in column_types.items() if dtype == TIME
    ]
    numeric_cols = [name for name, dtype in column_types.items() if dtype != TIME]
    pattern = f"(?:{_TIME}|)," * len(timestamp_cols) + "[-.0123456789]*"
    return concat(*timestamp_cols, *numeric_cols).rlike(rf"\A{pattern}\z")


def try_cast_value(col_name: str, dtype: DataType) -> Column:
    """Cast a well-formed string to ``dtype``; null if it is empty or out of range for the type."""
    cast_sql = f"try_cast(`{col_name}` AS {dtype.simpleString()})"
    condition = f"`{col_name}` <> ''"
    if dtype == DOUBLE:
        condition += f" AND (octet_length(`{col_name}`) <= {_FINITE_DIGITS} OR abs({cast_sql}) < double('inf'))"
    return expr(f"IF({condition}, {cast_sql}, NULL)")


def parse_typed_value(col_name: str, dtype: DataType) -> Column:
    """Parse a string as ``dtype``; null if it is malformed or out of range for the type."""
    return when(matches_type_format(col_name, dtype), try_cast_value(col_name, dtype))
