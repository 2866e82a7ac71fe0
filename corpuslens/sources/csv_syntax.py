"""Spark expressions for parsing the CSV dialect of the exports.

Commas separate fields, and LF or CRLF ends a record. A field that starts with a double quote may
contain commas, line breaks and doubled quotes; if unterminated, it runs to the end of the file.
Quotes elsewhere and all backslashes are treated as literals. Whitespace is not trimmed.

Spark's multi-line CSV reader is not used because it reads each file in a single task, rewrites
line breaks inside posts, accepts values such as ``1d`` as numbers and cannot read from a column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.functions.columns import ColumnOrName, as_column

# Use possessive quantifiers so Java's regex engine matches in linear time and without recursion.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED_START = rf'(?:"{_QUOTED_TEXT}"?)?+'
_FIELD = rf"{_QUOTED_START}(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_FIELD = rf'(?s)"({_QUOTED_TEXT})"?(.*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"

_INTEGER = r"[+-]?\d+"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|NaN",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

# The supported column types, narrowest first.
DATA_TYPES = (*_TYPE_PATTERNS, "string")


def extract_records(content: ColumnOrName) -> Column:
    """Split ``content`` into an array of raw records, skipping empty lines."""
    return F.array_remove(
        F.regexp_extract_all(content, F.lit(rf"({_RECORD})(?:\r?\n|\z)")), ""
    )


def extract_first_record(content: ColumnOrName) -> Column:
    """Return the first raw record in ``content``, or null if there is none."""
    return F.nullif(
        F.regexp_extract(content, rf"\A(?:\r?\n)*+({_RECORD})", 1), F.lit("")
    )


def trim_to_complete_records(content: ColumnOrName, first_only: bool = False) -> Column:
    """Truncate ``content`` after its last record terminator, or its first if ``first_only``."""
    quantifier = "?+" if first_only else "*+"
    return F.regexp_extract(content, rf"\A(?:{_RECORD}\r?\n){quantifier}", 0)


def extract_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted field values. Empty fields, quoted or not, become null."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        value = F.when(field.startswith('"'), unquoted).otherwise(field)
        return F.when(~field.isin("", '"', '""'), value)

    field_pattern = F.lit(f",({_QUOTED_START}[^,]*+)")
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), field_pattern), unquote
    )


def parse_value(value: ColumnOrName, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if it is malformed. Timestamps are in UTC."""
    value = as_column(value)
    if data_type not in DATA_TYPES:
        raise ValueError(
            f"a CSV column must be one of {', '.join(DATA_TYPES)}, not {data_type}"
        )
    if data_type == "string":
        return value
    text = F.concat(value, F.lit("Z")) if data_type == "timestamp" else value
    return F.when(
        value.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
