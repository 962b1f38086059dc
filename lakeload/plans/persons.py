"""Jobs about single persons: their history, directory entry and year, and their erasure."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeload import operators as ops
from lakeload.catalog import create_table
from lakeload.functions.cleansing import digits_only
from lakeload.plans.reports import read_table
from lakeload.session import shared_work_dir
from lakeload.sinks.writes import overwrite_dynamic, overwrite_partition, partition_columns


def person_history(spark: SparkSession, folder: str) -> DataFrame:
    """The name and age versions of every person in a folder's person table."""
    return ops.person_history(read_table(spark, folder, "people"))


def contact_book(spark: SparkSession, folder: str) -> DataFrame:
    """A directory entry for every tax ID in a folder's contact table."""
    return ops.contact_book(read_table(spark, folder, "contacts"), read_table(spark, folder, "people"))


def styles_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """The styles of each age group and year, most listeners first."""
    return ops.styles_by_age(read_table(spark, folder, "people"), read_table(spark, folder, "playlists"))


def shareable_profile(spark: SparkSession, folder: str, salt: str = "sal-2024", fewest: int = 5) -> DataFrame:
    """Profiles to hand to outside analysts. Pass a secret salt of your own for a real release."""
    people, playlists = read_table(spark, folder, "people"), read_table(spark, folder, "playlists")
    return ops.shareable_profile(people, playlists, salt, fewest, "ano")


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many playlist rows the yearly profiles use, and why they leave out the rest."""
    return ops.profile_coverage(read_table(spark, folder, "people"), read_table(spark, folder, "playlists"))


def run_year_in_review(
    spark: SparkSession, people: DataFrame, playlists: DataFrame, table: str, partition_column: str = "year"
) -> None:
    """Write every person's years into ``table``, replacing the partitions of the years found.

    The table is created if absent, partitioned by ``partition_column``. Other years stay.
    """
    rows = ops.year_in_review(people, playlists, partition_column)
    create_table(spark, table, rows.schema, partition_by=[partition_column])
    overwrite_dynamic(spark, rows, table)


def _erase(spark: SparkSession, table: str, id_column: str, digits: list[str]) -> tuple[int, int]:
    """Delete the rows of the IDs from one table; returns how many there were and how many are left."""
    rows = spark.table(table)
    parts = partition_columns(spark, table)
    if len(parts) > 1:
        raise ValueError(f"{table} has more than one partition column")
    listed = F.coalesce(digits_only(id_column).isin(digits), F.lit(False))
    # One row per partition; the driver knows all partitions anyway.
    counts = rows.groupBy(*parts).agg(F.count_if(listed).alias("removed"), F.count("*").alias("n")).collect()
    touched = [row for row in counts if row.removed]
    removed = sum(row.removed for row in touched)
    if touched and parts:
        _rewrite_partitions(spark, table, rows.where(~listed), parts[0], touched)
    elif touched:
        # An unpartitioned table cannot be read while it is overwritten, so the remaining rows are written aside first.
        aside = f"{shared_work_dir(spark)}/erase-{uuid.uuid4().hex}"
        rows.where(~listed).write.parquet(aside)
        overwrite_dynamic(spark, spark.read.schema(rows.schema).parquet(aside), table)
    return removed, sum(row.n for row in counts) - removed


def _rewrite_partitions(spark: SparkSession, table: str, left: DataFrame, part: str, touched: list[Row]) -> None:
    """Replace the touched partitions by the rows ``left`` of them.

    The table may be read meanwhile: old files go only when all new ones have been written.
    """
    values = [row[0] for row in touched if row.removed < row.n]
    if values:
        known = F.col(part).isin([v for v in values if v is not None])
        left_there = left.where(known | F.col(part).isNull() if None in values else known)
        # The rows of a partition already lie together in its files, so they need no shuffle.
        overwrite_dynamic(spark, left_there, table, rebalance=False)
    nothing = spark.createDataFrame([], left.drop(part).schema)
    for row in touched:
        if row.removed == row.n:
            overwrite_partition(spark, nothing, table, part, row[0])


def erase_persons(spark: SparkSession, tables: Mapping[str, str], ids: Sequence[str]) -> DataFrame:
    """Delete all rows of the given persons from stored tables, however their tax ID is written.

    ``tables`` names each table with its ID column. IDs are compared by their digits, leading zeros
    included; an ID without digits matches nothing. Only partitions that hold such rows are written
    anew, all others keep their files. A run that broke off can be repeated: it removes what is left.
    Returns ``table_name``, ``removed`` and ``kept`` (rows left) for every table.
    """
    digits = sorted({"".join(c for c in i if c in "0123456789") for i in ids} - {""})
    found = [(table, *_erase(spark, table, column, digits)) for table, column in tables.items()]
    return spark.createDataFrame(found, "table_name string, removed long, kept long")


# Expected rows of the reports, in DuckDB SQL over the same tables registered as views under their
# names. The tests compare each report with its statement.

_DIGITS = "regexp_replace({}, '[^0-9]', '', 'g')"

PERSON_HISTORY_SQL = f"""
WITH dated AS (
  SELECT {_DIGITS.format("cpf")} AS cpf, name, age, timestamp_ing,
         coalesce(CASE WHEN regexp_full_match(replace(dat_ref, '-', ''), '[0-9]{{8}}')
                       THEN CAST(try_strptime(replace(dat_ref, '-', ''), '%Y%m%d') AS DATE) END,
                  CAST(timestamp_ing AT TIME ZONE 'UTC' AS DATE)) AS day
  FROM people),
daily AS (
  SELECT * FROM dated WHERE cpf <> ''
  QUALIFY row_number() OVER (PARTITION BY cpf, day
                             ORDER BY timestamp_ing DESC, name DESC NULLS LAST, age DESC NULLS LAST) = 1),
versions AS (
  SELECT * FROM daily WINDOW w AS (PARTITION BY cpf ORDER BY day)
  QUALIFY lag(day) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name OR lag(age) OVER w IS DISTINCT FROM age)
SELECT cpf, name, age, day AS valid_from, lead(day) OVER (PARTITION BY cpf ORDER BY day) - 1 AS valid_to FROM versions
"""

CONTACT_BOOK_SQL = f"""
WITH digits AS (
  SELECT {_DIGITS.format("cpf")} AS cpf, dat_ref, {_DIGITS.format("telefone")} AS d FROM contacts),
cleaned AS (
  SELECT cpf, dat_ref, nullif(CASE WHEN length(d) > 11 THEN z[1:2] || ltrim(z[3:], '0') ELSE z END, '') AS phone
  FROM (SELECT *, ltrim(d, '0') AS z FROM digits) WHERE cpf <> '')
SELECT c.cpf, any_value(h.name) AS name,
       coalesce(list_sort(list(DISTINCT phone) FILTER (phone IS NOT NULL)), []) AS phones,
       first(phone ORDER BY dat_ref DESC, phone DESC) FILTER (phone IS NOT NULL) AS latest_phone
FROM cleaned c LEFT JOIN ({PERSON_HISTORY_SQL}) h ON h.cpf = c.cpf AND h.valid_to IS NULL
GROUP BY c.cpf
"""

YEAR_IN_REVIEW_SQL = f"""
WITH once AS (
  SELECT DISTINCT {_DIGITS.format("user_id")} AS cpf, list_name, style, dat_ref, number_music FROM playlists),
counted AS (
  SELECT cpf, dat_ref[1:4] AS ano, lower(trim(style)) AS style, TRY_CAST(trim(number_music) AS DOUBLE) AS songs
  FROM once WHERE cpf <> '' AND regexp_full_match(dat_ref[1:4], '[0-9]{{4}}')),
years AS (SELECT cpf, ano, count(*) AS playlists, sum(songs) AS songs FROM counted GROUP BY cpf, ano),
favourites AS (
  SELECT cpf, ano, style FROM counted WHERE style <> '' GROUP BY cpf, ano, style HAVING sum(songs) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cpf, ano ORDER BY sum(songs) DESC, style) = 1)
SELECT y.cpf, h.name, y.playlists, y.songs, f.style AS favourite_style, b.songs AS songs_before, y.ano
FROM years y JOIN ({PERSON_HISTORY_SQL}) h ON h.cpf = y.cpf AND h.valid_to IS NULL
LEFT JOIN favourites f ON f.cpf = y.cpf AND f.ano = y.ano
LEFT JOIN years b ON b.cpf = y.cpf AND CAST(b.ano AS INT) = CAST(y.ano AS INT) - 1
"""

_AGE_FROM = """CASE WHEN regexp_full_match(trim(age), '[0-9]{1,3}') AND TRY_CAST(trim(age) AS INT) <= 120
                    THEN TRY_CAST(trim(age) AS INT) // 10 * 10 END"""
_HEARD = f"""
SELECT row_number() OVER () AS id, cpf, dat_ref, lower(trim(style)) AS style, TRY_CAST(trim(number_music) AS DOUBLE) AS songs
FROM (SELECT DISTINCT {_DIGITS.format("user_id")} AS cpf, list_name, style, dat_ref, number_music FROM playlists)
WHERE cpf <> '' AND trim(style) <> ''
"""

STYLES_BY_AGE_SQL = f"""
WITH heard AS (
  SELECT *, CASE WHEN regexp_full_match(replace(dat_ref, '-', ''), '[0-9]{{8}}')
                 THEN CAST(try_strptime(replace(dat_ref, '-', ''), '%Y%m%d') AS DATE) END AS day
  FROM ({_HEARD})),
aged AS (
  SELECT h.*, {_AGE_FROM} AS age_from FROM heard h JOIN ({PERSON_HISTORY_SQL}) v ON v.cpf = h.cpf
  WHERE h.day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY CASE WHEN valid_from <= day THEN valid_from END DESC NULLS LAST, valid_from) = 1)
SELECT year(day) AS year, age_from, style, count(DISTINCT cpf) AS listeners, sum(songs) AS songs,
       rank() OVER (PARTITION BY year(day), age_from ORDER BY count(DISTINCT cpf) DESC) AS place
FROM aged GROUP BY year(day), age_from, style
"""

SHAREABLE_PROFILE_SQL = f"""
WITH profiles AS (
  SELECT h.cpf, {_AGE_FROM} AS age_from, style, count(*) AS playlists, sum(songs) AS songs, dat_ref[1:4] AS ano
  FROM ({_HEARD}) h JOIN ({PERSON_HISTORY_SQL}) v ON v.cpf = h.cpf AND v.valid_to IS NULL
  WHERE regexp_full_match(dat_ref[1:4], '[0-9]{{4}}') GROUP BY ALL)
SELECT sha256('sal-2024' || cpf) AS listener, age_from, style, playlists, songs, ano FROM profiles
QUALIFY count(*) OVER (PARTITION BY ano, age_from, style) >= 5
"""

PROFILE_COVERAGE_SQL = f"""
WITH judged AS (
  SELECT CASE WHEN regexp_full_match(dat_ref[1:4], '[0-9]{{4}}') THEN dat_ref[1:4] END AS year, user_id,
         {_DIGITS.format("user_id")} AS digits, (SELECT count(*) FROM people WHERE cpf = user_id) AS times
  FROM playlists),
named AS (
  SELECT *, CASE WHEN year IS NULL THEN 'no_year' WHEN times > 0 THEN 'counted' WHEN coalesce(digits, '') = '' THEN 'no_id'
                 WHEN digits IN (SELECT {_DIGITS.format("cpf")} FROM people WHERE cpf IS NOT NULL) THEN 'spelling'
                 ELSE 'unknown' END AS outcome
  FROM judged)
SELECT year, outcome, count(*) AS playlists, sum(CASE WHEN outcome = 'counted' THEN times ELSE 0 END) AS times_used
FROM named GROUP BY year, outcome
"""
