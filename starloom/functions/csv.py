"""Column expressions for parsing the CSV dialect used by the exports.

Spark's CSV reader applies one header to all files and only reads from a file system. Here each
file has its own header and may arrive as a row in a table or stream.

Fields are comma-delimited, and records end with LF or CRLF. A quoted field may contain commas, line
breaks and escaped (doubled) quotes. A quote that doesn't start a field, or is never closed, is
treated as a literal. Empty lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import word_array_literal

# Missing-value markers written by export tools. A cell is null if it matches one exactly.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive, so matching takes linear time and constant stack space.
_QUOTED = r'"(?:[^"]++|"")*+"'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n|\z))++'
_LINE_ENDS = r"(?:\r?\n)*+"

# Accepted format for each declared type. Integers are counts, so they are unsigned by default.
_FORMATS = {
    "timestamp": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "bigint": r"\A[0-9]{1,18}\z",
    "double": r"\A-?[0-9]++(\.[0-9]++)?\z",
}
_SIGNED_INTEGER = r"\A-?[0-9]{1,18}\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def first_record(text: Column) -> Column:
    """Extract the first record from CSV text."""
    return F.regexp_extract(text, rf"\A{_LINE_ENDS}({_RECORD})", 1)


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping the line terminators."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_LINE_ENDS}({_RECORD})"), 1)


def split_blocks(text: Column, max_records: int) -> Column:
    """Split CSV text into blocks of up to `max_records` complete records."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G(?:{_LINE_ENDS}{_RECORD}){{1,{max_records}}}+"), 0
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:[^"]++|(?<![^,]){_QUOTED}|(?<=[^,])")*+"')


def can_close_quotes(line: Column | str) -> Column:
    """Check whether a line contains an unescaped quote, which would close an open quoted field."""
    return F.replace(line, F.lit('""')).contains('"')


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""

    def unquote(field: Column) -> Column:
        content = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    terminated = F.concat(record, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(rf"((?:{_QUOTED})?+[^,]*+),"), 1)
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def filled(cell: Column) -> Column:
    """Return the cell's text, or null if it is a null marker."""
    exceeds_marker_length = F.octet_length(cell) > max(map(len, NULL_MARKERS))
    return F.when(
        exceeds_marker_length
        | ~F.array_contains(word_array_literal(NULL_MARKERS), cell),
        cell,
    )


def cell_named(name: str) -> Column:
    """Look up a value in `cells` by its column name in `header`; null if missing."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)


def cast_text(text: Column, sql_type: str) -> Column:
    """Cast well-formed text to `sql_type`, interpreting timestamps as UTC."""
    return (F.concat(text, F.lit("Z")) if sql_type == "timestamp" else text).try_cast(
        sql_type
    )


def parse_cell(cell: Column, sql_type: str, signed: bool = False) -> Column:
    """Parse a cell as `sql_type`, returning null for null markers and malformed values."""
    if sql_type == "string":
        return filled(cell)
    pattern = _SIGNED_INTEGER if signed and sql_type == "bigint" else _FORMATS[sql_type]
    return F.when(cell.rlike(pattern), cast_text(cell, sql_type))
