"""Map the cells of raw CSV records to fields, using the header of each record's file."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.delimited import encode_cell, cell_at, split_cells
from ledgerflow.functions.text import or_default, strip_bom
from ledgerflow.operators.columns import with_columns_no_pushdown
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.partitions import size_in_bytes
from ledgerflow.session import materialize
from ledgerflow.sources.layouts import GENERIC_LAYOUT, ExportFormat
from ledgerflow.sources.outcome import UNREADABLE_FILE
from ledgerflow.sources.registry import is_eligible_file, join_enabled_sources

# Input size at which a separate pass over the headers is cheaper than parsing one per record.
LOCATE_PER_FILE_BYTES = 32 * 1024**2
_FILE_KEY = ("source_id", "file_path", "header_text")


def scan_exports(
    records: DataFrame, registry: DataFrame, exports: ExportFormat
) -> DataFrame:
    """Return the records of all eligible files, with a ``<field>_cell`` column for each field.

    Cells are unquoted but not trimmed. A cell is null if the layout or the file has no such
    column, in which case its position ``<field>_at`` is also null, or if the record has too few
    cells. In the latter case the record is flagged ``is_short``, unless the field is optional.

    Each record includes its header, so files with different column orders are parsed in a single
    pass. For a large stored table, field positions are first resolved once per file and then
    joined to the records along with the source metadata.
    """
    split_exprs, position_exprs, cell_exprs = _column_mapping_steps(exports)
    is_stored = not records.isStreaming and "fault" not in records.columns
    if is_stored and size_in_bytes(records) >= LOCATE_PER_FILE_BYTES:
        keyed_df = records.withColumn("_file", F.struct(*_FILE_KEY)).drop(*_FILE_KEY)
        files_df = keyed_df.select("_file").distinct().select("_file", "_file.*")
        headers_df = filter_eligible_files(files_df, registry, exports).withColumn(
            "_header", split_exprs["_header"]
        )
        file_metadata_df = materialize(
            headers_df.withColumns(position_exprs).drop("_header", *_FILE_KEY)
        )
        mapped_df = with_columns_no_pushdown(
            _join_file_metadata(keyed_df, file_metadata_df),
            _cells=split_exprs["_cells"],
        )
    else:
        split_df = filter_eligible_files(records, registry, exports).withColumns(
            split_exprs
        )
        mapped_df = with_columns_no_pushdown(
            split_df, _cells=F.col("_cells"), **position_exprs
        )
    return mapped_df.withColumns(cell_exprs).drop(*split_exprs, "_file")


def filter_eligible_files(
    df: DataFrame, registry: DataFrame, exports: ExportFormat
) -> DataFrame:
    """Keep rows from eligible files, adding source metadata and the expected ``header_names``."""
    # Fill in the built-in header names after the join to keep the registry side small.
    sources_df = registry.withColumn(
        "header_names", _custom_header_names(exports)
    ).drop("headers")
    eligible_df = join_enabled_sources(df, sources_df, exports.kind).filter(
        is_eligible_file()
    )
    return eligible_df.withColumn(
        "header_names", F.coalesce("header_names", _layout_header_names(exports))
    )


def cell_columns(exports: ExportFormat) -> list[str]:
    """Return the names of the cell columns added by :func:`scan_exports`."""
    return [f"{field}_cell" for field in exports.fields]


def missing_headers(exports: ExportFormat) -> Column:
    """Return the ``header_names`` that are missing from ``header_text``."""
    return F.array_except(F.array_compact("header_names"), _header_cells(exports))


def record_rejection_rules() -> dict[str, Column]:
    """Return the rejection rules that apply regardless of cell values, in order of precedence."""
    return {
        UNREADABLE_FILE: F.isnull("record_text"),
        "bad_encoding": F.contains("record_text", F.lit("\N{REPLACEMENT CHARACTER}")),
        "short_row": F.col("is_short"),
    }


def _join_file_metadata(records: DataFrame, file_metadata_df: DataFrame) -> DataFrame:
    """Join on the ``_file`` struct, then flatten it, so each record carries its header only once.

    With too many files to broadcast, the join needs a sort. A hash as the leading join key avoids
    comparing long strings during that sort.
    """
    left_df, right_df = (
        df.withColumn("_lead", F.xxhash64("_file"))
        for df in (records, file_metadata_df)
    )
    return (
        lookup_join(left_df, right_df, ["_lead", "_file"])
        .select("*", "_file.*")
        .drop("_lead")
    )


@lru_cache
def _column_mapping_steps(exports: ExportFormat) -> tuple[dict[str, Column], ...]:
    """Build the expressions that split record and header, find field positions and extract cells."""
    split_exprs = {
        "_cells": split_cells("record_text", exports.separator),
        # Reverse the header so that a duplicate column name resolves to its last occurrence.
        "_header": F.reverse(_header_cells(exports)),
    }
    position_exprs = {}
    for index, field in enumerate(exports.fields):
        position_from_end = F.array_position("_header", F.get("header_names", index))
        position_exprs[f"{field}_at"] = F.size("_header") - F.nullifzero(
            position_from_end
        )
    cell_exprs = {
        f"{field}_cell": cell_at("_cells", f"{field}_at") for field in exports.fields
    }
    required_positions = [
        f"{field}_at" for field in exports.fields if field not in exports.optional
    ]
    cell_exprs["is_short"] = F.greatest(*required_positions, F.lit(-1)) >= F.size(
        "_cells"
    )
    return split_exprs, position_exprs, cell_exprs


def _header_cells(exports: ExportFormat) -> Column:
    return split_cells(strip_bom("header_text"), exports.separator)


@lru_cache
def _custom_header_names(exports: ExportFormat) -> Column:
    """Return each field's header name from the source's ``headers``, or null if it has none."""
    headers = F.col("headers")
    header_names = F.array(*(encode_cell(headers[field]) for field in exports.fields))
    return F.when(F.isnotnull(headers), header_names)


@lru_cache
def _layout_header_names(exports: ExportFormat) -> Column:
    """Return each field's header name from the source's ``layout``, with null for unmapped fields."""
    names_by_layout = {
        layout: F.lit([headers.get(field) for field in exports.fields])
        for layout, headers in exports.layouts.items()
    }
    source_layout = or_default("layout", exports.default_layout)
    layout_cases = [
        F.when(source_layout == layout, names_by_layout[layout])
        for layout in names_by_layout
        if layout != GENERIC_LAYOUT
    ]
    return F.coalesce(*layout_cases, names_by_layout[GENERIC_LAYOUT])
