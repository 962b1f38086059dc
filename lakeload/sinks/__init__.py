"""Writers for tables, folders, archives and quarantine."""

from lakeload.sinks.writes import (
    RUN_COLUMN,
    append_rows,
    archive_raw_lines,
    archive_valid_rows,
    conform_to_table,
    partition_columns,
    export_files,
    export_repartitioned,
    overwrite_dynamic,
    overwrite_partition,
    quarantine_invalid_rows,
    rewrite_table,
)

__all__ = [
    "RUN_COLUMN",
    "append_rows",
    "archive_raw_lines",
    "archive_valid_rows",
    "conform_to_table",
    "partition_columns",
    "export_files",
    "export_repartitioned",
    "overwrite_dynamic",
    "overwrite_partition",
    "quarantine_invalid_rows",
    "rewrite_table",
]
