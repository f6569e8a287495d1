"""Strict CSV parsing for delivered files.

Spark's CSV reader is too permissive for validation: it accepts `1d` and `NaN` as numbers,
repairs stray quotes and checks only the columns that a query uses.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from gridprep.functions.numbers import finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{0}]*+)'
_WELL_QUOTED_PATTERN = rf"\A{_CELL_PATTERN}(?:{{0}}{_CELL_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_BOM_PATTERN = r"\A\x{FEFF}"


def is_well_quoted(line: Column, separator: str = ",") -> Column:
    """Check that each cell either has no quotes or is fully quoted with inner quotes doubled."""
    return line.rlike(_WELL_QUOTED_PATTERN.format(separator))


def split_cells(line: Column, separator: str = ",") -> Column:
    """Split a line on commas, semicolons or tabs into unquoted cells; null for invalid quoting."""
    cell_pattern = lit(f"{separator}({_CELL_PATTERN.format(separator)})")
    unquoted_cells = transform(
        regexp_extract_all(concat(lit(separator), line), cell_pattern), _unquote
    )
    fast_path = when(~line.contains('"'), split(line, separator))
    return fast_path.when(is_well_quoted(line, separator), unquoted_cells)


def join_cells(cells: Column) -> Column:
    """Join cells into a non-empty, comma-separated line; the inverse of `split_cells`."""

    def quote(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        needs_quotes = cell.contains('"') | cell.contains(",") | (cell == "")
        return when(needs_quotes, quoted).otherwise(cell)

    return array_join(transform(cells, quote), ",")


def _unquote(cell: Column) -> Column:
    return replace(regexp_replace(cell, r'\A"|"\z', ""), lit('""'), lit('"'))


def strip_bom(line: Column) -> Column:
    """Remove the byte-order mark from a file's first line."""
    return regexp_replace(line, _BOM_PATTERN, "")


def header_labels(line: Column) -> Column:
    """Return a header's column names, or an empty array if it is null, empty or misquoted."""
    text = strip_bom(line)
    return coalesce(when(text != "", split_cells(text)), array())


def is_blank(cell: Column) -> Column:
    """Check whether a cell is empty or contains only spaces, which represents null."""
    return trim(cell) == ""


def parse_integer(cell: Column) -> Column:
    """Parse a cell as a 64-bit integer; return null for invalid input like `1.0` or `1_000`."""
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("long"))


def parse_number(cell: Column) -> Column:
    """Parse a cell as a finite double; return null for invalid input like `NaN`, `1d`, `1e999`."""
    return when(cell.rlike(_NUMBER_PATTERN), finite_or_null(cell.try_cast("double")))


def matches_type(cell: Column, declared_type: Column) -> Column:
    """Check whether a cell is blank or valid for the declared type."""
    return is_blank(cell) | (
        when(declared_type == "integer", parse_integer(cell).isNotNull())
        .when(declared_type == "number", parse_number(cell).isNotNull())
        .otherwise(True)
    )
