"""What persons listen to: styles by age, profiles fit for sharing, and what the profile leaves out.

Playlists are first reduced to one row per person and group with partial aggregation, so an account
that owns a large share of them never meets the people row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.cleansing import calendar_day, digits_only, read_number
from lakeload.operators.persons import current_persons, person_history, playlists_once
from lakeload.operators.profile import is_four_digit_year, year_of

OLDEST = 120


def age_group(age: str) -> Column:
    """An age held as text, rounded down to tens; null unless it is a whole number up to 120."""
    text = F.trim(age)
    years = F.when(text.rlike(r"^[0-9]{1,3}\z"), text.try_cast("int"))
    return F.when(years <= OLDEST, F.floor(years / 10).cast("int") * 10)


def _style() -> Column:
    return F.lower(F.trim("style")).alias("style")


def styles_by_age(people: DataFrame, playlists: DataFrame) -> DataFrame:
    """Rank the styles of each age group per year by their number of listeners.

    The age is that of the person's version valid on the playlist's day; days before the first
    version take the first. Persons without a readable age form a group of their own (null).
    Redelivered playlists count once; those without a real day, a style or a known person drop out.
    Styles with equally many listeners share a ``place``.
    """
    day = calendar_day(F.replace("dat_ref", F.lit("-"), F.lit("")))
    heard = playlists_once(playlists).select("cpf", day.alias("day"), _style(), read_number("number_music").alias("songs"))
    heard = heard.where("day IS NOT NULL AND style <> ''").groupBy("cpf", "day", "style").agg(F.sum("songs").alias("songs"))

    first = F.lag("valid_from").over(Window.partitionBy("cpf").orderBy("valid_from")).isNull()
    versions = person_history(people).select(
        F.col("cpf").alias("_cpf"), age_group("age").alias("age_from"), F.when(~first, F.col("valid_from")).alias("_from"), "valid_to"
    )
    valid = (F.col("_from").isNull() | (F.col("day") >= F.col("_from"))) & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    group = ["year", "age_from", "style"]
    aged = heard.join(versions, (F.col("cpf") == F.col("_cpf")) & valid).withColumn("year", F.year("day"))
    listeners = aged.groupBy(*group, "cpf").agg(F.sum("songs").alias("songs"))
    styles = listeners.groupBy(*group).agg(F.count("*").alias("listeners"), F.sum("songs").alias("songs"))
    return styles.withColumn("place", F.rank().over(Window.partitionBy("year", "age_from").orderBy(F.desc("listeners"))))


def shareable_profile(people: DataFrame, playlists: DataFrame, salt: str, fewest: int, year_column: str = "year") -> DataFrame:
    """Listening profiles per person, style and year without names or tax IDs.

    ``listener`` is the SHA-256 of ``salt`` and the ID's digits: the same for one person everywhere,
    and traceable by anyone who knows the salt, so keep that secret. Rows are withheld where fewer
    than ``fewest`` persons share the year, age group and style. Redelivered playlists count once.
    """
    rows = playlists_once(playlists).select("cpf", year_of(F.col("dat_ref")).alias("_year"), _style(), read_number("number_music").alias("songs"))
    rows = rows.where(is_four_digit_year(F.col("_year")) & (F.col("style") != ""))
    totals = rows.groupBy("cpf", "_year", "style").agg(F.count("*").alias("playlists"), F.sum("songs").alias("songs"))
    profiles = totals.join(current_persons(people).select("cpf", age_group("age").alias("age_from")), "cpf")
    # Counted by a partial aggregation and joined back: a window would gather a common group in one task.
    # Every profile passes this test. It names both totals because Spark would otherwise leave them out here,
    # and then read and shuffle the playlists a second time instead of using the same totals twice.
    listened = (F.col("playlists") > 0) | F.col("songs").isNotNull()
    group = [F.col("_year").alias("_y"), F.col("age_from").alias("_a"), F.col("style").alias("_s")]
    common = profiles.groupBy(*group).agg(F.count_if(listened).alias("listeners")).where(F.col("listeners") >= fewest).select("_y", "_a", "_s")
    same = (F.col("_year") == F.col("_y")) & F.col("age_from").eqNullSafe(F.col("_a")) & (F.col("style") == F.col("_s"))
    # One row per year, age group and style: so few, however many profiles there are, that these need not be shuffled.
    return profiles.join(F.broadcast(common), same, "left_semi").select(
        F.sha2(F.concat(F.lit(salt), "cpf"), 256).alias("listener"), "age_from", "style", "playlists", "songs", F.col("_year").alias(year_column)
    )


def profile_coverage(people: DataFrame, playlists: DataFrame) -> DataFrame:
    """Account for every playlist row: whether the yearly profiles use it, how often, and why not.

    Outcomes, the first that applies: ``no_year`` (the date names none), ``counted`` (a person has
    exactly this ID), ``no_id`` (no digits), ``spelling`` (a person has the same digits, written
    otherwise) and ``unknown``. ``times_used`` exceeds ``playlists`` where person rows are repeated.
    """
    year = year_of(F.col("dat_ref"))
    rows = playlists.select(F.when(is_four_digit_year(year), year).alias("year"), "user_id")
    used = F.when(F.col("year").isNotNull(), F.col("user_id")).alias("user_id")
    rows = rows.groupBy("year", used).agg(F.count("*").alias("n")).withColumn("_digits", digits_only("user_id"))
    exact = people.groupBy(F.col("cpf").alias("_cpf")).agg(F.count("*").alias("_times"))
    alike = people.select(digits_only("cpf").alias("_known")).where("_known <> ''").distinct()
    found = rows.join(exact, F.col("user_id") == F.col("_cpf"), "left").join(alike, F.col("_digits") == F.col("_known"), "left")
    outcome = (
        F.when(F.col("year").isNull(), "no_year").when(F.col("_times").isNotNull(), "counted")
        .when(F.coalesce("_digits", F.lit("")) == "", "no_id").when(F.col("_known").isNotNull(), "spelling").otherwise("unknown")
    )
    return found.groupBy("year", outcome.alias("outcome")).agg(
        F.sum("n").alias("playlists"), F.sum(F.coalesce(F.col("n") * F.col("_times"), F.lit(0))).alias("times_used")
    )
