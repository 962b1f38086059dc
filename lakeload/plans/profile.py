"""Yearly profile jobs: one year, every year, or only the years touched by recent loads.

The profile table holds one row per (name, cpf, style, year) and is partitioned by year
(``dat_partition`` unless the caller names another column). A job replaces only the partitions it
computes.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.catalog import create_table
from lakeload.operators.profile import DEFAULT_BANDS, Bands, all_years_profile, touched_years, yearly_profile
from lakeload.session import now_utc, shared_work_dir
from lakeload.sinks.writes import overwrite_dynamic, overwrite_partition

log = logging.getLogger(__name__)

PROFILE_PARTITION = "dat_partition"
PROFILE_SCHEMA = (
    "name string, cpf string, style string, number_all_music_by_style double, "
    "number_playlist_used_by_style bigint, perfil string, time_stamp timestamp, year_month string"
)

SUCCESS = 0
FAILURE = 1


def ensure_profile_table(
    spark: SparkSession, table: str, location: str | None = None, partition_column: str = PROFILE_PARTITION
) -> None:
    schema = T.StructType.fromDDL(PROFILE_SCHEMA).add(partition_column, T.StringType())
    create_table(spark, table, schema, partition_by=[partition_column], location=location)


def _valid_year(year) -> bool:
    return isinstance(year, str) and len(year) == 4 and year.isascii() and year.isdigit()


def run_yearly_profile(
    spark: SparkSession,
    people: DataFrame,
    playlists: DataFrame,
    table: str,
    year: str,
    as_of: datetime | None = None,
    bands: Bands = DEFAULT_BANDS,
    clean_ids: bool = False,
    partition_column: str = PROFILE_PARTITION,
) -> int:
    """Replace partition ``partition_column = year`` of ``table`` with that year's profile.

    Returns 0 on success and 1 on bad arguments or a failed write. A year without rows
    leaves its partition empty; a rerun leaves the same rows.
    """
    if not _valid_year(year) or not isinstance(table, str) or not table.strip():
        log.error("bad arguments: table=%r year=%r", table, year)
        return FAILURE
    try:
        ensure_profile_table(spark, table, partition_column=partition_column)
        rows = yearly_profile(people, playlists, year, as_of or now_utc(), bands, clean_ids=clean_ids)
        overwrite_partition(spark, rows.drop(PROFILE_PARTITION), table, partition_column, year)
    except Exception:
        log.exception("yearly profile %s for %s failed", year, table)
        return FAILURE
    return SUCCESS


def run_profile_backfill(
    spark: SparkSession,
    people: DataFrame,
    playlists: DataFrame,
    table: str,
    as_of: datetime | None = None,
    bands: Bands = DEFAULT_BANDS,
    partition_column: str = PROFILE_PARTITION,
) -> None:
    """Profile every four-digit year of the playlists in one job, one partition per year.

    Partitions of years absent from the playlists survive.
    """
    ensure_profile_table(spark, table, partition_column=partition_column)
    overwrite_dynamic(spark, all_years_profile(people, playlists, as_of or now_utc(), bands), table)


def refresh_touched_years(
    spark: SparkSession,
    people: DataFrame,
    playlists: DataFrame,
    table: str,
    loaded_since: str,
    as_of: datetime | None = None,
    bands: Bands = DEFAULT_BANDS,
    work_dir: str | None = None,
    partition_column: str = PROFILE_PARTITION,
) -> list[str]:
    """Rebuild only the years that received playlist rows loaded at or after ``loaded_since``.

    Each touched year is recomputed over all rows, not only the new ones. The rows are
    staged in the shared work folder first, so that touched years left without rows can be
    emptied too, and the table writes read a fixed result. Returns the touched years.
    """
    ensure_profile_table(spark, table, partition_column=partition_column)
    years = touched_years(playlists, loaded_since)
    # At most 10,000 four-digit years exist, so this list is small by construction.
    year_list = sorted(r["year"] for r in years.collect())
    if not year_list:
        return []
    as_of = as_of or now_utc()
    stage = f"{work_dir or shared_work_dir(spark)}/profile-refresh-{uuid.uuid4().hex}"
    all_years_profile(people, playlists, as_of, bands, years=year_list).write.parquet(stage)
    staged = spark.read.parquet(stage)
    overwrite_dynamic(spark, staged, table)
    written = {r[PROFILE_PARTITION] for r in staged.select(PROFILE_PARTITION).distinct().collect()}
    empty = staged.limit(0).drop(PROFILE_PARTITION)
    for year in year_list:
        if year not in written:
            overwrite_partition(spark, empty, table, partition_column, year)
    return year_list


def read_profile_year(spark: SparkSession, table: str, year: str, partition_column: str = PROFILE_PARTITION) -> DataFrame:
    return spark.table(table).where(F.col(partition_column) == year)
