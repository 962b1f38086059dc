"""The yearly activity profile: join people to their playlists, total, count and label.

Skew: one shared account may own a large share of all playlist rows, and repeated person
rows multiply matches. The activity side is therefore aggregated per (user key, style,
year) *before* the join, with map-side partial aggregation, and the person side is reduced
to one row per (name, key) with its multiplicity. The join then meets at most one row per
group on each side, so no task receives a hot key's raw rows, and the results equal those
of joining first and aggregating after (a person row seen ``k`` times contributes each
matching playlist ``k`` times).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.cleansing import digits_only, read_number

# Band sentences written in the profile, low band first, then high band, then the
# placeholder for totals in neither band.
LOW_BAND_LABEL = "Nesse estilo você é do tipo que se conecta com as músicas que você escuta"
HIGH_BAND_LABEL = "Nesse estilo você é do tipo, quanto mais variedade melhor"
NO_BAND_LABEL = "----"

#: Rows of one key and side that a single task pairs with as many of the other side.
ROWS_PER_BLOCK = 2_000


@dataclass(frozen=True)
class Bands:
    """Band bounds and labels: ``low_min <= t <= low_max`` is low, ``t > high_above`` high.

    Totals between ``low_max`` and ``high_above`` (by default (30, 31]), below ``low_min``
    or null get the placeholder. NaN sorts above every number in Spark, so it is high.
    """

    low_min: float = 1
    low_max: float = 30
    high_above: float = 31
    low_label: str = LOW_BAND_LABEL
    high_label: str = HIGH_BAND_LABEL
    other_label: str = NO_BAND_LABEL


DEFAULT_BANDS = Bands()


def band_of(total: Column, bands: Bands = DEFAULT_BANDS) -> Column:
    return (
        F.when(total.between(bands.low_min, bands.low_max), F.lit(bands.low_label))
        .when(total > bands.high_above, F.lit(bands.high_label))
        .otherwise(F.lit(bands.other_label))
    )


def label_bands(
    df: DataFrame, total_column: str = "total", out: str = "perfil", bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """Add the band sentence of each total."""
    return df.withColumn(out, band_of(F.col(total_column), bands))


def year_of(date_text: Column) -> Column:
    """The first four characters of a date held as text (null stays null)."""
    return F.substring(date_text, 1, 4)


def is_four_digit_year(year: Column) -> Column:
    return year.rlike("^[0-9]{4}$")


def _block_counts(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Into how many blocks the rows of each frequent key are dealt."""
    counts = rows.groupBy(F.col(key).alias("_frequent")).agg(F.count("*").alias("_rows")).where(F.col("_rows") > ROWS_PER_BLOCK)
    return counts.select("_frequent", F.ceil(F.col("_rows") / ROWS_PER_BLOCK).alias(out))


def _in_blocks(rows: DataFrame, key: str, counts: DataFrame, own: str, other: str) -> DataFrame:
    """Give each row one block ``own`` of its key, and repeat it for every block ``other`` that it has to meet."""
    # The block follows from the row's values, so that a repeated task deals its rows as before.
    block = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1)))
    others = F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)
    return rows.join(F.broadcast(counts), F.col(key) == F.col("_frequent"), "left").select(
        *rows.columns, block.alias(own), F.explode(others).alias(other)
    )


def join_user_activity(
    people: DataFrame,
    playlists: DataFrame,
    person_key: str = "cpf",
    activity_key: str = "user_id",
) -> DataFrame:
    """Each person paired with each of their playlist rows, keys compared as raw text.

    Null and unmatched keys drop out; a person seen ``k`` times and a playlist seen ``m``
    times give ``k * m`` rows. A key that is frequent on both sides, such as an empty one, gives
    far more pairs than rows. Its rows are therefore dealt into blocks, and each pair of
    blocks is joined on its own, so that the pairs of one key are made by many tasks.
    """
    p = people.select("name", F.col(person_key).alias("cpf")).where("cpf IS NOT NULL")
    a = playlists.select(F.col(activity_key).alias("_key"), "style", "dat_ref", "number_music").where("_key IS NOT NULL")
    counts = _block_counts(p, "cpf", "_people").join(_block_counts(a, "_key", "_activity"), "_frequent", "full")
    p = _in_blocks(p, "cpf", counts, own="_people", other="_activity")
    a = _in_blocks(a, "_key", counts, own="_activity", other="_people").withColumnRenamed("_key", "cpf")
    return p.join(a, ["cpf", "_people", "_activity"]).select("name", "cpf", "style", "dat_ref", "number_music")


def _keys(clean_ids: bool, person_key: str, activity_key: str) -> tuple[Column, Column]:
    if clean_ids:
        return digits_only(person_key), digits_only(activity_key)
    return F.col(person_key), F.col(activity_key)


def totals_by_category(
    people: DataFrame,
    playlists: DataFrame,
    year: str | None = None,
    clean_ids: bool = False,
    four_digit_years_only: bool = False,
    person_key: str = "cpf",
    activity_key: str = "user_id",
    measure: str = "number_music",
) -> DataFrame:
    """Total and non-null count of the text measure per (name, cpf, style, year).

    ``year`` keeps only playlists whose date text starts with it. The year of a row is the
    first four characters of its date (null for a null date). The total sums the measure
    read as a number (unreadable text adds nothing; null when nothing reads); the count
    counts every non-null measure, readable or not. With ``clean_ids`` both join keys are
    reduced to their digits, empty keys never match, and ``cpf`` is the digits-only key.
    """
    pkey, akey = _keys(clean_ids, person_key, activity_key)
    act = playlists
    if year is not None:
        act = act.where(F.col("dat_ref").startswith(year))
    act = act.select(
        akey.alias("_key"),
        "style",
        year_of(F.col("dat_ref")).alias("year"),
        read_number(measure).alias("_value"),
        F.col(measure).alias("_raw"),
    )
    if four_digit_years_only:
        act = act.where(is_four_digit_year(F.col("year")))
    if clean_ids:
        act = act.where(F.col("_key") != "")
    per_key = act.groupBy("_key", "style", "year").agg(
        F.sum("_value").alias("_sum"), F.count("_raw").alias("_count")
    )
    persons = people.select("name", pkey.alias("_key"))
    if clean_ids:
        persons = persons.where(F.col("_key") != "")
    per_person = persons.groupBy("name", "_key").agg(F.count(F.lit(1)).alias("_times"))
    joined = per_person.join(per_key, "_key", "inner")
    return joined.select(
        "name",
        F.col("_key").alias("cpf"),
        "style",
        "year",
        (F.col("_sum") * F.col("_times")).alias("total"),
        (F.col("_count") * F.col("_times")).alias("playlists"),
    )


def profile_rows(totals: DataFrame, as_of: datetime, bands: Bands = DEFAULT_BANDS) -> DataFrame:
    """Shape totals as rows of the profile table, partitioned by year."""
    return totals.select(
        "name",
        "cpf",
        "style",
        F.col("total").cast("double").alias("number_all_music_by_style"),
        F.col("playlists").cast("bigint").alias("number_playlist_used_by_style"),
        band_of(F.col("total"), bands).alias("perfil"),
        F.lit(as_of).cast("timestamp").alias("time_stamp"),
        F.col("year").alias("year_month"),
        F.col("year").alias("dat_partition"),
    )


def yearly_profile(
    people: DataFrame,
    playlists: DataFrame,
    year: str,
    as_of: datetime,
    bands: Bands = DEFAULT_BANDS,
    clean_ids: bool = False,
) -> DataFrame:
    """Profile rows of one year: one per (name, cpf, style) with total, count and band."""
    return profile_rows(totals_by_category(people, playlists, year=year, clean_ids=clean_ids), as_of, bands)


def all_years_profile(
    people: DataFrame,
    playlists: DataFrame,
    as_of: datetime,
    bands: Bands = DEFAULT_BANDS,
    years: Sequence[str] | None = None,
) -> DataFrame:
    """Profile rows of every four-digit year in the playlists, in one pass.

    ``years`` restricts the result to those years, with a filter that reaches the scan.
    """
    act = playlists
    if years is not None:
        act = act.where(reduce(Column.__or__, [F.col("dat_ref").startswith(y) for y in years], F.lit(False)))
    totals = totals_by_category(people, act, four_digit_years_only=True)
    return profile_rows(totals, as_of, bands)


def touched_years(playlists: DataFrame, loaded_since: str, load_partition: str = "dt_ing") -> DataFrame:
    """Distinct four-digit years of the playlist rows loaded at or after ``loaded_since``."""
    year = year_of(F.col("dat_ref"))
    return (
        playlists.where(F.col(load_partition) >= loaded_since)
        .select(year.alias("year"))
        .where(is_four_digit_year(F.col("year")))
        .distinct()
    )


def order_profile(
    customer: DataFrame,
    orders: DataFrame,
    lineitem: DataFrame,
    part: DataFrame,
    year: int,
    bands: Bands = DEFAULT_BANDS,
) -> DataFrame:
    """The yearly profile on an order schema: customers, order lines and part types.

    Order lines of orders dated in ``year`` are totalled per (customer key, part type)
    before meeting the customers, as in :func:`totals_by_category`.
    """
    o = orders.where(
        (F.col("o_orderdate") >= F.lit(date(year, 1, 1))) & (F.col("o_orderdate") < F.lit(date(year + 1, 1, 1)))
    ).select("o_orderkey", "o_custkey")
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity")
    p = part.select("p_partkey", "p_type")
    act = li.join(o, li["l_orderkey"] == o["o_orderkey"]).join(p, li["l_partkey"] == p["p_partkey"])
    per_key = act.groupBy("o_custkey", "p_type").agg(
        F.sum("l_quantity").alias("_sum"), F.count("l_quantity").alias("_count")
    )
    per_customer = customer.groupBy("c_name", "c_custkey").agg(F.count(F.lit(1)).alias("_times"))
    joined = per_customer.join(per_key, per_customer["c_custkey"] == per_key["o_custkey"])
    total = (F.col("_sum") * F.col("_times")).cast("double")
    return joined.select(
        F.col("c_name").alias("name"),
        F.col("c_custkey").cast("bigint").alias("custkey"),
        F.col("p_type").alias("style"),
        total.alias("total"),
        (F.col("_count") * F.col("_times")).cast("bigint").alias("lines"),
        band_of(total, bands).alias("perfil"),
        F.lit(str(year)).alias("year_month"),
    )


# Relative tolerance under which two totals of one group count as equal: the same
# numbers summed in another order may differ in the last bits.
TOTAL_TOLERANCE = 1e-9


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Profile groups that differ between two profiles of the same years.

    Both inputs have profile rows (``name``, ``cpf``, ``style``, ``year_month``, the total,
    the count and ``perfil``). One full outer join on the group keys classifies each group
    as ``new`` (only after), ``gone`` (only before) or ``changed`` (total, count or band
    differ); unchanged groups are left out. Both sides are already one row per group, so
    the join meets at most one row per key on each side.
    """
    keys = ["name", "cpf", "style", "year_month"]
    cols = ["number_all_music_by_style", "number_playlist_used_by_style", "perfil"]
    b = before.select(
        *[F.col(k).alias(k + "_b") for k in keys],
        *[F.col(c).alias(c + "_before") for c in cols],
        F.lit(True).alias("_in_before"),
    )
    a = after.select(
        *[F.col(k).alias(k + "_a") for k in keys],
        *[F.col(c).alias(c + "_after") for c in cols],
        F.lit(True).alias("_in_after"),
    )
    joined = b.join(a, [F.col(k + "_b").eqNullSafe(F.col(k + "_a")) for k in keys], "full_outer")
    key_cols = [F.coalesce(F.col(k + "_b"), F.col(k + "_a")).alias(k) for k in keys]
    return _classified(joined.select(*key_cols, *[c + side for c in cols for side in ("_before", "_after")], "_in_before", "_in_after"))


def profile_changes_since(
    people: DataFrame, playlists: DataFrame, year: str, loaded_since: str, load_partition: str = "dt_ing", bands: Bands = DEFAULT_BANDS
) -> DataFrame:
    """What the loads since ``loaded_since`` changed in a year's profile, per group.

    The result is that of :func:`profile_changes` between the profile of earlier rows and that of all
    rows, but each table is read and reduced once, with the earlier rows counted beside all rows.
    """
    old = F.col(load_partition) < loaded_since
    value = read_number("number_music")
    per_key = playlists.where(F.col("dat_ref").startswith(year)).groupBy(F.col("user_id").alias("_key"), "style").agg(
        F.sum(value).alias("_sum"), F.count("number_music").alias("_count"), F.count_if(old).alias("_old_rows"),
        F.sum(F.when(old, value)).alias("_old_sum"), F.count(F.when(old, F.col("number_music"))).alias("_old_count"),
    )
    per_person = people.groupBy("name", "cpf").agg(F.count("*").alias("_times"), F.count_if(old).alias("_old_times"))
    existed = (F.col("_old_rows") > 0) & (F.col("_old_times") > 0)
    before, after = F.col("_old_sum") * F.col("_old_times"), F.col("_sum") * F.col("_times")
    joined = per_person.join(per_key, F.col("cpf") == F.col("_key")).select(
        "name", "cpf", "style", F.lit(year).alias("year_month"),
        F.when(existed, before).alias("number_all_music_by_style_before"), after.alias("number_all_music_by_style_after"),
        F.when(existed, F.col("_old_count") * F.col("_old_times")).alias("number_playlist_used_by_style_before"),
        (F.col("_count") * F.col("_times")).alias("number_playlist_used_by_style_after"),
        F.when(existed, band_of(before, bands)).alias("perfil_before"), band_of(after, bands).alias("perfil_after"),
        F.when(existed, True).alias("_in_before"), F.lit(True).alias("_in_after"),
    )
    return _classified(joined)


def _classified(joined: DataFrame) -> DataFrame:
    """Groups with their values on both sides: name the kind of change and leave out equal ones."""
    tb, ta = F.col("number_all_music_by_style_before"), F.col("number_all_music_by_style_after")
    same_total = tb.eqNullSafe(ta) | (F.abs(tb - ta) <= F.greatest(F.abs(tb), F.abs(ta)) * TOTAL_TOLERANCE)
    same = (
        same_total
        & F.col("number_playlist_used_by_style_before").eqNullSafe(F.col("number_playlist_used_by_style_after"))
        & F.col("perfil_before").eqNullSafe(F.col("perfil_after"))
    )
    change = (
        F.when(F.col("_in_before").isNull(), F.lit("new"))
        .when(F.col("_in_after").isNull(), F.lit("gone"))
        .when(~F.coalesce(same, F.lit(False)), F.lit("changed"))
    )
    return joined.select(
        "name", "cpf", "style", "year_month",
        change.alias("change"),
        tb.alias("total_before"),
        ta.alias("total_after"),
        F.col("number_playlist_used_by_style_before").alias("playlists_before"),
        F.col("number_playlist_used_by_style_after").alias("playlists_after"),
        F.col("perfil_before"),
        F.col("perfil_after"),
    ).where(F.col("change").isNotNull())
