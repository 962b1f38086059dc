"""Jobs over a folder of Parquet tables (``<folder>/<table>.parquet``).

Each takes the session and the folder and returns the result as a DataFrame; nothing is
collected. They read the person, playlist and contact tables (and, for the order profile,
an order schema) and apply the library's operators to the whole tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import operators as ops
from lakeload.catalog import staged_view as _staged_view
from lakeload.functions import cleansing as fn
from lakeload.functions.cleansing import register_regex_replace
from lakeload.plans.cleanse import cleansed_contacts
from lakeload.session import now_utc
from lakeload.sources.tables import range_source as _range_source
from lakeload.sources.tables import sql_query as _sql_query

# The fixed load instant that the load-time stamp report writes.
REPORT_AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def totals_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Total and count of songs per person, style and playlist year, all years."""
    return ops.totals_by_category(read_table(spark, folder, "people"), read_table(spark, folder, "playlists"))


def label_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The per-year totals with their band sentence."""
    return ops.label_bands(totals_by_category(spark, folder)).select(
        "name", "cpf", "style", "year", "total", "perfil"
    )


def join_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every person paired with each of their playlist rows (raw-text tax ID match)."""
    return ops.join_user_activity(read_table(spark, folder, "people"), read_table(spark, folder, "playlists"))


def yearly_profile_rows(spark: SparkSession, folder: str, year: str = "2022", as_of: datetime | None = None) -> DataFrame:
    """The rows the yearly profile writes for ``year``."""
    return ops.yearly_profile(
        read_table(spark, folder, "people"), read_table(spark, folder, "playlists"), year, as_of or now_utc()
    )


def yearly_profile_clean_ids(spark: SparkSession, folder: str, year: str = "2022") -> DataFrame:
    """The yearly profile with both tax IDs reduced to digits before they are matched."""
    return ops.yearly_profile(
        read_table(spark, folder, "people"), read_table(spark, folder, "playlists"), year, now_utc(), clean_ids=True
    )


def yearly_profile_orders(spark: SparkSession, folder: str, year: int = 1997) -> DataFrame:
    """The profile on the order schema: customers, order lines by part type, one year."""
    return ops.order_profile(
        read_table(spark, folder, "customer"),
        read_table(spark, folder, "orders"),
        read_table(spark, folder, "lineitem"),
        read_table(spark, folder, "part"),
        year,
    )


def profile_year_changes(
    spark: SparkSession, folder: str, year: str = "2024", loaded_since: str = "20240601"
) -> DataFrame:
    """What loads since ``loaded_since`` changed in a year's profile: the profile from
    rows loaded before the cutoff against the profile from all rows, per group."""
    people, playlists = read_table(spark, folder, "people"), read_table(spark, folder, "playlists")
    return ops.profile_changes_since(people, playlists, year, loaded_since)


def filter_year(spark: SparkSession, folder: str, year: str = "2022") -> DataFrame:
    return ops.filter_year(read_table(spark, folder, "playlists"), year)


def filter_equals(spark: SparkSession, folder: str, column: str = "age", value: str = "40") -> DataFrame:
    return ops.filter_equals(read_table(spark, folder, "people"), column, value)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.project_columns(read_table(spark, folder, "people"), ["name", "age", "cpf", "dat_ref", "timestamp_ing"])


def stamp_load_time(spark: SparkSession, folder: str, as_of: datetime | None = REPORT_AS_OF) -> DataFrame:
    rows = read_table(spark, folder, "playlists").select("user_id", "style", "dat_ref")
    return ops.stamp_load_time(rows, "load_time", as_of)


def stamp_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ops.stamp_date_keys(read_table(spark, folder, "playlists").select("timestamp_ing"))


def clean_tax_id(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts").select("cpf", fn.clean_tax_id("cpf").alias("cpf_tratado"))


def strip_tax_id_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts").select(
        "cpf", fn.strip_tax_id_punctuation("cpf").alias("cpf_tratado")
    )


def strip_phone_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts").select(
        "telefone", fn.strip_phone_punctuation("telefone").alias("telefone_tratado")
    )


def clean_phone_bounded(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts").select(
        "telefone", fn.clean_phone_bounded("telefone").alias("telefone_tratado")
    )


def clean_phone(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts").select("telefone", fn.clean_phone("telefone").alias("telefone_tratado"))


def cleanse_contacts_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every contact with digits-only tax ID and the default phone rule."""
    return cleansed_contacts(read_table(spark, folder, "contacts"), "default", keep_partition=False)


def regex_replace(spark: SparkSession, folder: str) -> DataFrame:
    """People's names with every run of white space collapsed by the SQL-registered
    ``regex_replace`` function."""
    name = register_regex_replace(spark)
    people = read_table(spark, folder, "people").select("name")
    return _sql_query(spark, f"SELECT name, {name}(name, '\\\\s+', ' ') AS name_clean FROM {{people}}", people=people)


def sql_query(spark: SparkSession, folder: str, style: str = "rock") -> DataFrame:
    """Playlists of one style, by a SQL statement with a bound parameter."""
    playlists = read_table(spark, folder, "playlists")
    return _sql_query(
        spark,
        "SELECT user_id, style, number_music FROM {playlists} WHERE style = :style",
        args={"style": style},
        playlists=playlists,
    )


def staged_view(spark: SparkSession, folder: str, view: str = "playlists_2024") -> DataFrame:
    """Playlists loaded in 2024, named as a session view and queried through SQL."""
    recent = read_table(spark, folder, "playlists").where(F.col("dt_ing").startswith("2024"))
    _staged_view(recent, view)
    return spark.sql(f"SELECT user_id, style, dt_ing FROM `{view}`")


def range_source(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """One id per person row, 0 to n - 1, spread over ``partitions`` partitions."""
    n = read_table(spark, folder, "people").count()
    return _range_source(spark, n, partitions)


# Expected rows of the reports, in DuckDB SQL over the same tables registered as views
# under their names. The tests compare each report with its statement.

DIGITS_SQL = "regexp_replace({c}, '[^0-9]', '', 'g')"
BAND_SQL = (
    "CASE WHEN {t} BETWEEN 1 AND 30 THEN 'Nesse estilo você é do tipo que se conecta com as músicas que você escuta' "
    "WHEN {t} > 31 THEN 'Nesse estilo você é do tipo, quanto mais variedade melhor' ELSE '----' END"
)

TOTALS_BY_CATEGORY_SQL = """
SELECT p.name, p.cpf, l.style, substring(l.dat_ref, 1, 4) AS year,
       sum(TRY_CAST(trim(l.number_music) AS DOUBLE)) AS total,
       count(l.number_music) AS playlists
FROM people p JOIN playlists l ON p.cpf = l.user_id
GROUP BY p.name, p.cpf, l.style, substring(l.dat_ref, 1, 4)
"""

LABEL_BANDS_SQL = f"""
SELECT name, cpf, style, year, total, {BAND_SQL.format(t="total")} AS perfil
FROM ({TOTALS_BY_CATEGORY_SQL}) t
"""

JOIN_USER_ACTIVITY_SQL = """
SELECT p.name, p.cpf, l.style, l.dat_ref, l.number_music
FROM people p JOIN playlists l ON p.cpf = l.user_id
"""

FILTER_YEAR_SQL = "SELECT * FROM playlists WHERE substring(dat_ref, 1, 4) = '2022'"

FILTER_EQUALS_SQL = "SELECT * FROM people WHERE age = '40'"

PROJECT_COLUMNS_SQL = "SELECT name, age, cpf, dat_ref, timestamp_ing FROM people"

STAMP_LOAD_TIME_SQL = (
    "SELECT user_id, style, dat_ref, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS load_time FROM playlists"
)

STAMP_DATE_KEYS_SQL = """
SELECT timestamp_ing,
       strftime(timestamp_ing AT TIME ZONE 'UTC', '%Y-%m-%d') AS day_dash,
       strftime(timestamp_ing AT TIME ZONE 'UTC', '%Y%m%d') AS day,
       strftime(timestamp_ing AT TIME ZONE 'UTC', '%Y%m') AS month,
       strftime(timestamp_ing AT TIME ZONE 'UTC', '%Y%m%dT%H%M%S') AS stamp
FROM playlists
"""

CLEAN_TAX_ID_SQL = f"SELECT cpf, {DIGITS_SQL.format(c='cpf')} AS cpf_tratado FROM contacts"

STRIP_TAX_ID_PUNCTUATION_SQL = "SELECT cpf, translate(cpf, '-.', '') AS cpf_tratado FROM contacts"

STRIP_PHONE_PUNCTUATION_SQL = "SELECT telefone, translate(telefone, '-. ()', '') AS telefone_tratado FROM contacts"

_PHONE_BOUNDED = (
    "CASE WHEN length(d) > 11 THEN substring(d, 1, 2) || regexp_replace(substring(d, 3, 11), '^0+', '') "
    "ELSE regexp_replace(d, '^0+', '') END"
)
_PHONE_DEFAULT = (
    "CASE WHEN length(d) > 11 THEN substring(z, 1, 2) || regexp_replace(substring(z, 3), '^0+', '') ELSE z END"
)

CLEAN_PHONE_BOUNDED_SQL = f"""
SELECT telefone, {_PHONE_BOUNDED} AS telefone_tratado
FROM (SELECT telefone, {DIGITS_SQL.format(c='telefone')} AS d FROM contacts)
"""

CLEAN_PHONE_SQL = f"""
SELECT telefone, {_PHONE_DEFAULT} AS telefone_tratado
FROM (SELECT telefone, d, regexp_replace(d, '^0+', '') AS z
      FROM (SELECT telefone, {DIGITS_SQL.format(c='telefone')} AS d FROM contacts))
"""

CLEANSE_CONTACTS_DEFAULT_SQL = f"""
SELECT cpf, {DIGITS_SQL.format(c='cpf')} AS cpf_tratado, telefone, {_PHONE_DEFAULT} AS telefone_tratado
FROM (SELECT cpf, telefone, d, regexp_replace(d, '^0+', '') AS z
      FROM (SELECT cpf, telefone, {DIGITS_SQL.format(c='telefone')} AS d FROM contacts))
"""

REGEX_REPLACE_SQL = r"SELECT name, regexp_replace(name, '[ \t\n\x0B\f\r]+', ' ', 'g') AS name_clean FROM people"

SQL_QUERY_SQL = "SELECT user_id, style, number_music FROM playlists WHERE style = 'rock'"

STAGED_VIEW_SQL = "SELECT user_id, style, dt_ing FROM playlists WHERE dt_ing LIKE '2024%'"

RANGE_SOURCE_SQL = "SELECT unnest(generate_series(0, (SELECT count(*) - 1 FROM people))) AS id"

YEARLY_PROFILE_ORDERS_SQL = f"""
SELECT c.c_name AS name, c.c_custkey AS custkey, p.p_type AS style,
       sum(l.l_quantity) AS total, count(l.l_quantity) AS lines,
       {BAND_SQL.format(t="sum(l.l_quantity)")} AS perfil, '1997' AS year_month
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN part p ON l.l_partkey = p.p_partkey
JOIN customer c ON c.c_custkey = o.o_custkey
WHERE o.o_orderdate >= DATE '1997-01-01' AND o.o_orderdate < DATE '1998-01-01'
GROUP BY c.c_name, c.c_custkey, p.p_type
"""

YEARLY_PROFILE_CLEAN_IDS_SQL = f"""
SELECT p.name, {DIGITS_SQL.format(c='p.cpf')} AS cpf, l.style,
       sum(TRY_CAST(trim(l.number_music) AS DOUBLE)) AS number_all_music_by_style,
       count(l.number_music) AS number_playlist_used_by_style,
       {BAND_SQL.format(t="sum(TRY_CAST(trim(l.number_music) AS DOUBLE))")} AS perfil,
       '2022' AS year_month, '2022' AS dat_partition
FROM people p JOIN playlists l
  ON {DIGITS_SQL.format(c='p.cpf')} = {DIGITS_SQL.format(c='l.user_id')} AND {DIGITS_SQL.format(c='p.cpf')} <> ''
WHERE l.dat_ref LIKE '2022%'
GROUP BY p.name, {DIGITS_SQL.format(c='p.cpf')}, l.style
"""

_PROFILE_2024 = """
SELECT p.name, p.cpf, l.style, substring(l.dat_ref, 1, 4) AS year_month,
       sum(TRY_CAST(trim(l.number_music) AS DOUBLE)) AS total, count(l.number_music) AS n,
       {band} AS perfil
FROM (SELECT * FROM people {where}) p JOIN (SELECT * FROM playlists {where}) l ON p.cpf = l.user_id
WHERE l.dat_ref LIKE '2024%'
GROUP BY p.name, p.cpf, l.style, substring(l.dat_ref, 1, 4)
"""

PROFILE_YEAR_CHANGES_SQL = f"""
WITH b AS ({_PROFILE_2024.format(band=BAND_SQL.format(t="sum(TRY_CAST(trim(l.number_music) AS DOUBLE))"),
                                   where="WHERE dt_ing < '20240601'")}),
     a AS ({_PROFILE_2024.format(band=BAND_SQL.format(t="sum(TRY_CAST(trim(l.number_music) AS DOUBLE))"), where="")}),
     j AS (
       SELECT coalesce(b.name, a.name) AS name, coalesce(b.cpf, a.cpf) AS cpf,
              coalesce(b.style, a.style) AS style, coalesce(b.year_month, a.year_month) AS year_month,
              CASE WHEN b.year_month IS NULL THEN 'new' WHEN a.year_month IS NULL THEN 'gone'
                   WHEN NOT ((b.total IS NOT DISTINCT FROM a.total
                              OR abs(b.total - a.total) <= greatest(abs(b.total), abs(a.total)) * 1e-9)
                             AND b.n = a.n AND b.perfil = a.perfil) THEN 'changed' END AS change,
              b.total AS total_before, a.total AS total_after, b.n AS playlists_before, a.n AS playlists_after,
              b.perfil AS perfil_before, a.perfil AS perfil_after
       FROM b FULL OUTER JOIN a
         ON b.name IS NOT DISTINCT FROM a.name AND b.cpf IS NOT DISTINCT FROM a.cpf
        AND b.style IS NOT DISTINCT FROM a.style AND b.year_month = a.year_month)
SELECT * FROM j WHERE change IS NOT NULL
"""
