"""Parse CSV text stored in a string column.

``from_csv`` parses a single record against a fixed schema. Uploaded files contain many records
and have their own headers, so they are split with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record ends at the next unquoted line break. A leading byte order mark is skipped.
_RECORD_PATTERN = r'(?!\A\x{FEFF})(?:[^"\r\n]+|"[^"]*"|\r(?!\n))++'
_CELL_PATTERN = r'((?:[^",]+|"[^"]*")*+),'


def records(text: Column) -> Column:
    """Split a file into records, header first, skipping empty and blank lines."""
    lines = F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    return F.filter(lines, lambda line: line.rlike(r"[^ \t]"))


def split_raw_cells(record: Column) -> Column:
    """Split a record into cells without unquoting them."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def has_unbalanced_quotes(text: Column) -> Column:
    """Return whether the number of double quotes is odd."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1
