"""Strict RFC 4180 CSV parsing for a column that contains whole files.

Spark's CSV reader accepts an unterminated quote at end of file, does not number records and can only
fail the entire job. A load must identify the malformed file and continue with the other athletes'
files, so files are validated and split into records with regular expressions before calling
``from_csv``. Possessive quantifiers keep matching to linear time and constant stack for any file size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftlake.functions.keys import any_of
from liftlake.schemas import ColumnTypes, to_ddl

NULL_TEXT = "\\N"
# Spark CSV options for exports: quotes are escaped by doubling, and the null marker is non-empty
# so that a quoted empty string ("") can be distinguished from an empty field.
FIELD_OPTIONS = {"quote": '"', "escape": '"', "nullValue": NULL_TEXT}
# Characters that Spark's CSV parser treats as internal markers rather than data.
_RESERVED_CHARS = ("\N{NULL}", "\N{BYTE ORDER MARK}", chr(0xFFFF))

_BOM = r"\x{FEFF}"
_LINE_END = r"(?:\r?+\n)"
# An escaped (doubled) quote matches as two adjacent quoted segments.
_QUOTED = r'"[^"]*"'
_FIELD = rf'(?>(?:{_QUOTED})++|[^",\r\n]*)'
_RECORD = rf'(?!\A{_BOM})(?=[^\r\n])[^"\r\n]*(?:{_QUOTED}[^"\r\n]*)*+'


def is_well_quoted(content: Column) -> Column:
    """Check that all quotes are closed and enclose entire fields."""
    return content.rlike(rf"\A{_BOM}?+{_FIELD}(?:(?:,|{_LINE_END}){_FIELD})*+\z")


def has_header(content: Column) -> Column:
    """Check that the first record exists and is correctly quoted. Later records are not validated."""
    return content.rlike(
        rf"\A{_BOM}?+{_LINE_END}*+(?!\z){_FIELD}(?:,{_FIELD})*+(?:{_LINE_END}|\z)"
    )


def is_well_formed(content: Column, num_fields: int) -> Column:
    """Check that the file is correctly quoted and every record after the header has ``num_fields`` fields."""
    header_pattern = rf"{_FIELD}(?:,{_FIELD})*+"
    record_pattern = rf"{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}+"
    return content.rlike(
        rf"\A{_BOM}?+{_LINE_END}*+{header_pattern}(?:{_LINE_END}++{record_pattern})*+{_LINE_END}*+\z"
    )


def extract_data_records(content: Column) -> Column:
    """Split a correctly quoted file into unparsed records, skipping the header and empty lines."""
    return F.slice(
        F.regexp_extract_all(content, F.lit(_RECORD), 0), 2, F.octet_length(content)
    )


def parse_header(content: Column) -> Column:
    """Return the column names from a correctly quoted file's first record, or null if there is none."""
    return F.transform(
        _extract_raw_fields(F.regexp_substr(content, F.lit(_RECORD))), _unquote
    )


def find_column_index(header: Column, name: str | Column) -> Column:
    """Return the zero-based index of the last column with this name, or null if there is none."""
    reverse_position = F.array_position(F.reverse(header), name).cast("int")
    return F.when(reverse_position > 0, F.size(header) - reverse_position)


def record_values(record: Column) -> Column:
    """Parse a record with any number of fields into an array of values."""
    return F.transform(_extract_raw_fields(record), field_value)


def extract_raw_field(record: Column, index: Column) -> Column:
    """Return the raw field at the zero-based ``index``, without scanning the rest of the record."""
    pattern = F.concat(
        F.lit(rf"\A(?:{_FIELD},){{"), index.cast("string"), F.lit(rf"}}+({_FIELD})")
    )
    return F.call_function("regexp_extract", record, pattern, F.lit(1))


def field_value(field: Column) -> Column:
    """Unquote a raw field. Unquoted empty fields and ``NULL_TEXT`` become null."""
    return F.when(~field.isin("", NULL_TEXT, f'"{NULL_TEXT}"'), _unquote(field))


def parse_record(record: Column, schema: ColumnTypes) -> Column:
    """Parse a record into a struct with the all-string ``schema``. The field counts must match.

    The rare records that contain a reserved character fall back to regex parsing, which is exact but slower.
    """

    def to_struct(values: Column) -> Column:
        return F.struct(
            *[F.get(values, index).alias(name) for index, name in enumerate(schema)]
        )

    # Passing the values through a lambda splits the record once rather than once per field.
    regex_parsed = F.transform(F.array(record_values(record)), to_struct)[0]
    has_reserved_char = any_of(record.contains(char) for char in _RESERVED_CHARS)
    return F.when(has_reserved_char, regex_parsed).otherwise(
        F.from_csv(record, to_ddl(schema), FIELD_OPTIONS)
    )


def serialize_record(columns: Iterable[str]) -> Column:
    """Serialize string columns as a CSV record, quoting every value and writing nulls as empty fields."""
    quote = F.lit('"')
    quoted = (
        F.concat(quote, F.replace(name, quote, F.lit('""')), quote) for name in columns
    )
    return F.concat_ws(",", *[F.coalesce(field, F.lit("")) for field in quoted])


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field.cast("binary"), 2, F.octet_length(field) - 2).cast(
        "string"
    )
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
