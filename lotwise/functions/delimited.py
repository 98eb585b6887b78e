"""Parse and format semicolon-delimited text in a column.

A field that starts with a double quote extends to the closing quote and may contain separators, line breaks and
escaped (doubled) quotes. A quote anywhere else is a literal character. Text without quotes uses a plain split.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    flatten,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

SEPARATOR = ";"
LINE_END = r"\r?\n"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long text.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_PREFIX_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_FIELD_PATTERN = rf"{_QUOTED_PREFIX_PATTERN}(?:[^;\r\n]++|\r(?!\n))*+"

# Matches one record in text with LF line endings.
RECORD_PATTERN = (
    rf"{_QUOTED_PREFIX_PATTERN}[^;\n]*+(?:;{_QUOTED_PREFIX_PATTERN}[^;\n]*+)*+"
)


def join_quoted_lines(lines: Column) -> Column:
    """Merge each multiline quoted record into its first line, padding with empty lines to preserve line numbers."""
    text = concat(lit("\n"), array_join(lines, "\n"))
    records = regexp_extract_all(text, lit(rf"\n({RECORD_PATTERN})"), 1)

    def pad_record(record: Column) -> Column:
        return concat(
            array(record), array_repeat(lit(""), regexp_count(record, lit("\n")))
        )

    return flatten(transform(records, pad_record))


def split_records(text: Column) -> Column:
    """Split file content into records, dropping line terminators and empty lines."""
    regex_records = regexp_extract_all(
        text, lit(rf"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"), 0
    )
    return array_remove(
        when(text.contains('"'), regex_records).otherwise(split(text, LINE_END)), ""
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them, without trimming whitespace."""
    raw_fields = regexp_extract_all(
        concat(lit(SEPARATOR), record), lit(rf";({_QUOTED_PREFIX_PATTERN}[^;]*+)"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, SEPARATOR)
    )


def quote_field(text: Column) -> Column:
    """Format text as a field, quoting it only when necessary. Null becomes an empty field."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[;"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def find_header_index(header: Column, *names: str) -> Column:
    """Return the zero-based index of the first of `names` found in the header, or null if none is found."""
    positions = (nullif(array_position(header, name), lit(0)) for name in names)
    return (coalesce(*positions) - 1).cast("int")


def _unquote_field(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
