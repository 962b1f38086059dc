"""Readers: delimited landing files, text lines, file listings, tables and ranges."""

from lakeload.sources.files import (
    CORRUPT_COLUMN,
    SOURCE_COLUMN,
    decoded_file_path,
    feed_paths,
    feed_records,
    file_manifest,
    list_files,
    file_name_of,
    period_of,
    read_delimited,
    read_drop_malformed,
    read_for_table,
    read_json_records,
    read_archive,
    read_records,
    read_text_lines,
    read_untyped,
    read_with_options,
    relative_to,
    table_read_schema,
)
from lakeload.sources.tables import range_source, scan_partitions, sql_query

__all__ = [
    "CORRUPT_COLUMN",
    "SOURCE_COLUMN",
    "decoded_file_path",
    "feed_paths",
    "feed_records",
    "file_manifest",
    "list_files",
    "file_name_of",
    "period_of",
    "range_source",
    "read_delimited",
    "read_drop_malformed",
    "read_for_table",
    "read_json_records",
    "read_archive",
    "read_records",
    "read_text_lines",
    "read_untyped",
    "read_with_options",
    "relative_to",
    "scan_partitions",
    "sql_query",
    "table_read_schema",
]
