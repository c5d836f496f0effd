"""Read CSV records from any byte offset, so that file splits can be processed in parallel.

A record ends at an unquoted CRLF, LF or CR, and all its other bytes are preserved. A quote opens a
quoted cell only at the start of a cell, and only if it is closed within ``MAX_QUOTED_CELL_BYTES``
bytes. Any other quote is treated as a literal, so an unmatched one cannot consume the rest of the
file.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import cache

import pyarrow as pa

from ledgerflow.filesystem import resolve_arrow_path

MAX_QUOTED_CELL_BYTES = 1024**2
# Files with these extensions are decompressed on read, so they are not splittable.
COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|gz|lz4|zst)$"

_QUOTED_CELL_TAIL_PATTERN = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')


def open_file(location: str | None) -> pa.NativeFile:
    """Open a file for reading. Raise ``OSError`` if ``location`` is None (the listing failed)."""
    if location is None:
        raise OSError("The path could not be listed.")
    filesystem, path = resolve_arrow_path(location)
    if re.search(COMPRESSED_SUFFIX_PATTERN, path):
        return filesystem.open_input_stream(path)
    return filesystem.open_input_file(path)


def iter_records(
    location: str | None, separator: str | None, start: int = 0, in_quotes: bool = False
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record that begins at or after byte ``start``.

    ``in_quotes`` indicates whether the first line at or after ``start`` begins inside a quoted
    cell. If ``separator`` is None, quoting is disabled and every line is a record.
    """
    # Each state is (quote_aware, quote_open). All but the last only skip a partial record.
    quoting = separator is not None
    states = (
        [(False, False)] * (start > 0) + [(True, True)] * in_quotes + [(quoting, False)]
    )
    with open_file(location) as file:
        buffer_offset, buffer, pos, eof = max(start - 1, 0), b"", 0, False
        if buffer_offset:
            file.seek(buffer_offset)
        while pos < len(buffer) or not eof:
            quote_aware, quote_open = states[0]
            end, next_pos = _find_record_end(
                buffer, pos, separator if quote_aware else None, quote_open
            )
            if not eof and next_pos + MAX_QUOTED_CELL_BYTES >= len(buffer):
                chunk = file.read(max(2 * MAX_QUOTED_CELL_BYTES, len(buffer) - pos))
                buffer_offset, buffer, eof = (
                    buffer_offset + pos,
                    buffer[pos:] + chunk,
                    not chunk,
                )
                pos = (
                    len(BOM_UTF8)
                    if buffer_offset == 0 and buffer.startswith(BOM_UTF8)
                    else 0
                )
                continue
            if len(states) > 1:
                del states[0]
            else:
                yield buffer_offset + pos, buffer[pos:end]
            pos = next_pos


def ends_inside_quotes(
    location: str, separator: str, start: int, end: int, in_quotes: bool
) -> bool:
    """Return whether the first line at or after ``end`` begins inside a quoted cell.

    ``in_quotes`` is the quote state of the first line at or after ``start``.
    """
    offsets = (
        offset for offset, _ in iter_records(location, separator, start, in_quotes)
    )
    next_record_offset = next((offset for offset in offsets if offset >= end), None)
    next_line_offset, _ = next(iter_records(location, None, end), (None, None))
    return next_record_offset != next_line_offset


def _find_record_end(
    buffer: bytes, pos: int, separator: str | None, quote_open: bool
) -> tuple[int, int]:
    """Return the end offset of the record at ``pos`` and the start offset of the next record."""
    pattern = _boundary_pattern(separator)
    if separator is None:
        return pattern.search(buffer, pos).span()
    if not quote_open and buffer.startswith(b'"', pos):
        pos, quote_open = pos + 1, True
    while True:
        limit = pos + MAX_QUOTED_CELL_BYTES
        tail_match = quote_open and _QUOTED_CELL_TAIL_PATTERN.match(buffer, pos, limit)
        boundary = pattern.search(
            buffer, tail_match.end() if tail_match and tail_match.end() < limit else pos
        )
        if not boundary[1]:
            return boundary.span()
        pos, quote_open = boundary.end(), True


@cache
def _boundary_pattern(separator: str | None) -> re.Pattern:
    """Compile a regex matching a line end or, in group 1, a separator and an opening quote."""
    opening_quote = f'|({re.escape(separator)}")' if separator else ""
    return re.compile(rf"\r\n?|\n|\Z{opening_quote}".encode())
