"""One view of each person from rows that are delivered again and again.

Tax IDs are compared by their digits, so different spellings are one person; rows whose ID has
no digits belong to nobody. Every operator first reduces the rows with partial aggregation, so
an account that owns a large share of them never puts its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.cleansing import calendar_day, clean_phone, digits_only, read_number, utc_day
from lakeload.operators.profile import is_four_digit_year, year_of
from lakeload.sources.files import SOURCE_COLUMN


def _by_day(people: DataFrame) -> DataFrame:
    """Person rows with the digits of their ID and the day they speak of: the reference date if it
    is a real day, else the day of the load."""
    day = F.coalesce(calendar_day(F.replace("dat_ref", F.lit("-"), F.lit(""))), utc_day("timestamp_ing"))
    rows = people.select(digits_only("cpf").alias("cpf"), day.alias("day"), F.struct("timestamp_ing", "name", "age").alias("row"))
    return rows.where("cpf <> ''")


def person_history(people: DataFrame) -> DataFrame:
    """Which name and age each person had from when to when.

    Per person and day the row loaded last counts (then the greatest name, then the greatest age).
    A new version starts on the first day and whenever name or age differ from the day before it
    in the data; text is compared exactly. ``valid_to`` is the day before the next version and null
    for the last one, so versions of a person neither overlap nor leave gaps.
    """
    daily = _by_day(people).groupBy("cpf", "day").agg(F.max("row").alias("row")).select("cpf", "day", "row.name", "row.age")
    in_order = Window.partitionBy("cpf").orderBy("day")
    content = F.struct("name", "age")
    before = F.lag(content).over(in_order)
    versions = daily.withColumn("_opens", before.isNull() | ~before.eqNullSafe(content)).where("_opens")
    return versions.select(
        "cpf", "name", "age", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to")
    )


def current_persons(people: DataFrame) -> DataFrame:
    """Each person's name and age in the last version of :func:`person_history`, without building it."""
    last = _by_day(people).groupBy("cpf").agg(F.max(F.struct("day", "row")).alias("last"))
    return last.select("cpf", "last.row.name", "last.row.age")


def contact_book(contacts: DataFrame, people: DataFrame) -> DataFrame:
    """One entry per tax ID: current name, all distinct phone numbers and the latest of them.

    Phones are cleaned by the default rule. ``phones`` is sorted and empty for an ID without any.
    The latest phone is that of the greatest ``dat_ref`` (then the greatest number). Companies and
    others that ``people`` does not know have no name.
    """
    phone = clean_phone("telefone")
    rows = contacts.select(digits_only("cpf").alias("cpf"), F.when(phone != "", phone).alias("phone"), "dat_ref").where("cpf <> ''")
    # One row per number first: the lists below then hold no repeats.
    numbers = rows.groupBy("cpf", "phone").agg(F.max("dat_ref").alias("dat_ref"))
    entries = numbers.groupBy("cpf").agg(
        F.sort_array(F.collect_list("phone")).alias("phones"),
        F.max(F.when(F.col("phone").isNotNull(), F.struct("dat_ref", "phone")))["phone"].alias("latest_phone"),
    )
    return entries.join(current_persons(people).select("cpf", "name"), "cpf", "left").select("cpf", "name", "phones", "latest_phone")


def playlists_once(playlists: DataFrame) -> DataFrame:
    """Playlists with their owner's digits as ``cpf``; those delivered again (same owner, name, style,
    date and size) count once, those without an owner not at all."""
    rows = playlists.select(digits_only("user_id").alias("cpf"), "list_name", "style", "dat_ref", "number_music")
    return rows.where("cpf <> ''").distinct()


def lost_persons(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """Persons who were delivered but are missing from the loaded table, with the files that name them.

    ``delivered`` holds the valid records of all files with their ``source_file``, ``loaded`` the
    table. A person is lost if other files replaced theirs, or if theirs had no period. ``paths`` is
    sorted and has no repeats.
    """
    known = loaded.select(digits_only("cpf").alias("cpf"))
    named = delivered.select(digits_only("cpf").alias("cpf"), SOURCE_COLUMN).where("cpf <> ''").distinct()
    return named.join(known, "cpf", "left_anti").groupBy("cpf").agg(F.sort_array(F.collect_list(SOURCE_COLUMN)).alias("paths"))


def _greatest_first(value: str) -> list[Column]:
    """Keys whose ascending order is the descending one of a number, NaN before all others."""
    return [~F.isnan(value), -F.col(value)]


def year_in_review(people: DataFrame, playlists: DataFrame, year_column: str = "year") -> DataFrame:
    """Each known person's year: playlists, songs, favourite style and the songs of the year before.

    Playlists delivered again (same owner, name, style, date and size) count once. ``songs`` sums
    the sizes that read as numbers and is null if none does. The favourite style, trimmed and in
    lower case, has the most songs (ties: the smaller text); ``songs_before`` is null unless the
    person has playlists in the preceding calendar year. The year is the last column.
    """
    rows = playlists_once(playlists).where(is_four_digit_year(year_of(F.col("dat_ref"))))
    styles = rows.groupBy("cpf", year_of(F.col("dat_ref")).alias("_year"), F.lower(F.trim("style")).alias("style")).agg(
        F.count("*").alias("playlists"), F.sum(read_number("number_music")).alias("songs")
    )
    competes = (F.col("style") != "") & F.col("songs").isNotNull()
    years = styles.groupBy("cpf", "_year").agg(
        F.sum("playlists").alias("playlists"), F.sum("songs").alias("songs"),
        F.min(F.when(competes, F.struct(*_greatest_first("songs"), "style")))["style"].alias("favourite_style"),
    )
    number = F.col("_year").cast("int")
    last = F.lag(F.struct(number.alias("year"), "songs")).over(Window.partitionBy("cpf").orderBy("_year"))
    years = years.withColumn("songs_before", F.when(last["year"] == number - 1, last["songs"]))
    return years.join(current_persons(people).select("cpf", "name"), "cpf").select(
        "cpf", "name", "playlists", "songs", "favourite_style", "songs_before", F.col("_year").alias(year_column)
    )
