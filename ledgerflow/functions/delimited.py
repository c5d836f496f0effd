"""Split CSV records (RFC 4180) into cells.

Spark's CSV reader binds columns by position and does not distinguish empty cells from missing
ones. That is unsuitable for exports: column order varies by file, and a truncated record is
malformed while one with an empty cell is valid. The patterns use possessive quantifiers to avoid
backtracking and stack overflows on long input.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def split_cells(record: Column | str, separator: str) -> Column:
    """Split a record into cells without their enclosing quotes. Read them with :func:`cell_at`."""
    sep_pattern = re.escape(separator)
    cell_pattern = (
        rf'"?((?<="){_QUOTED_TEXT_PATTERN}|[^{sep_pattern}]*+)"?{sep_pattern}'
    )
    extracted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(cell_pattern)
    )
    return F.when(F.contains(record, F.lit('"')), extracted_cells).otherwise(
        F.split(record, sep_pattern)
    )


def cell_at(cells: Column | str, index: Column | str) -> Column:
    """Return the unescaped cell at the zero-based ``index``, or null if out of bounds."""
    return F.replace(F.get(cells, index), F.lit('""'), F.lit('"'))


def encode_cell(text: Column) -> Column:
    """Escape the quotes in ``text`` to match the output of :func:`split_cells`."""
    return F.replace(text, F.lit('"'), F.lit('""'))
