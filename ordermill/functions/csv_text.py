"""Regex-based parsing of the shop's CSV dialect, for whole-file strings and single records.

Fields are separated by commas and records by LF or CRLF; empty lines are skipped. A field that
starts with a double quote may contain commas, line breaks and doubled quotes. Spark's CSV reader
silently repairs malformed quoting and assumes one header for all files, whereas a load must reject
malformed quoting and use each file's own header.

The patterns never backtrack into a matched field, which avoids stack growth and rescanning on large
files. A quoted field is matched as adjacent quoted segments, which also handles doubled quotes.
"""

from collections.abc import Sequence

from ordermill.functions.sql import literal, full_match

_UNQUOTED_TEXT = r"(?>[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+)"
_WELL_FORMED_FIELD = rf'(?>(?:"[^"]*")++|(?!"){_UNQUOTED_TEXT})'
# Also matches text after a closing quote, and an unclosed quote up to the end of the file.
_ANY_FIELD = rf'(?:"[^"]*"?)*+{_UNQUOTED_TEXT}'
# Matches the next record, even if malformed, skipping empty lines. Same in Python and Java regex.
NEXT_RECORD = rf"(?:\r?\n)*+(?=[\s\S])({_ANY_FIELD}(?:,{_ANY_FIELD})*+)"
_RECORD = rf"\G{NEXT_RECORD}"
_MAX_ARRAY_LENGTH = 2**31 - 16


def extract_data_records(content: str) -> str:
    """Extract the raw text of each record after the file's header."""
    return f"slice(regexp_extract_all({content}, {literal(_RECORD)}, 1), 2, {_MAX_ARRAY_LENGTH})"


def extract_first_record(content: str) -> str:
    """Extract the raw text of a file's first record; null if there is none."""
    return f"nullif(regexp_extract({content}, {literal(_RECORD)}, 1), '')"


def has_second_record(content: str) -> str:
    """Check whether anything other than line breaks follows a file's first record."""
    pattern = rf"\A{_RECORD}[\r\n]*+(?!\z)"
    return f"({content} RLIKE {literal(pattern)})"


def is_well_formed_record(record: str) -> str:
    """Check whether every quoted field in a record is closed and ends at its closing quote."""
    return full_match(record, f"{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+")


def is_well_formed_file(content: str, field_count: str) -> str:
    """Check that all records are well-formed and their length equals the ``field_count`` column."""
    prefix = rf"\A(?:\r?\n|{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD}){{"
    suffix = r"}+(?:\r?\n|\z))*+\z"
    return f"({content} RLIKE concat({literal(prefix)}, {field_count} - 1, {literal(suffix)}))"


def split_fields(record: str) -> str:
    """Split a well-formed record into fields, preserving their quotes."""
    return f"regexp_extract_all(concat({record}, ','), {literal(rf'\G({_WELL_FORMED_FIELD}),')}, 1)"


def parse_header(header: str) -> str:
    """Parse a header into an array of column names; empty if the header is null or malformed."""
    names = f"transform({split_fields(header)}, name -> {unquote('name')})"
    return f"if({is_well_formed_record(header)}, {names}, array())"


def find_column_positions(columns: Sequence[str], header_names: str) -> str:
    """Find the zero-based position of each column in the header; -1 if it is missing."""
    positions = (
        f"int(array_position({header_names}, {literal(name)})) - 1" for name in columns
    )
    return f"array({', '.join(positions)})"


def extract_column_values(
    columns: Sequence[str], positions: str, fields: str
) -> dict[str, str]:
    """Extract column values from :func:`split_fields` and :func:`find_column_positions` output."""
    return {
        name: unquote(f"get({fields}, {positions}[{i}])")
        for i, name in enumerate(columns)
    }


def unquote(field: str) -> str:
    """If a field is quoted, strip its enclosing quotes and unescape doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
