"""Row filters and projections over parsed records and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.sources.files import CORRUPT_COLUMN


def valid_rows(records: DataFrame, marker: str = CORRUPT_COLUMN) -> DataFrame:
    """Records that parsed, without the corrupt-record marker. Empty fields are valid."""
    return records.where(F.col(marker).isNull()).drop(marker)


def invalid_rows(records: DataFrame, marker: str = CORRUPT_COLUMN) -> DataFrame:
    """Only the raw text of records that failed to parse."""
    return records.where(F.col(marker).isNotNull()).select(marker)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The configured columns, in the configured order; an unknown name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the data: {missing}")
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the literal exactly (nulls never match)."""
    return df.where(F.col(column) == F.lit(value))


def filter_year(df: DataFrame, year: str, date_column: str = "dat_ref") -> DataFrame:
    """Rows whose date text begins with the four-digit ``year``.

    Written as a prefix test so that Parquet receives it as a pushed filter; for a
    four-digit year it equals comparing the first four characters.
    """
    if not (len(year) == 4 and year.isascii() and year.isdigit()):
        raise ValueError(f"year must be four digits: {year!r}")
    return df.where(F.col(date_column).startswith(year))
