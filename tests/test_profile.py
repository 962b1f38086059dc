import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeload.operators import (
    HIGH_BAND_LABEL,
    LOW_BAND_LABEL,
    NO_BAND_LABEL,
    Bands,
    band_of,
    join_user_activity,
    label_bands,
    order_profile,
    totals_by_category,
    yearly_profile,
)
from lakeload.operators import profile
from lakeload.plans import reports
from lakeload.plans.profile import (
    read_profile_year,
    refresh_touched_years,
    run_profile_backfill,
    run_yearly_profile,
)
from lakeload.session import conf_override

AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)
# Made-up people and playlists for the tests; the tax IDs are invented.
PEOPLE = [
    ("Otto Quill", "61", "90817263545", "20230310"),
    ("Wanda Frost", "19", "70605040302", "20230311"),
    ("Ivo Marsh", "47", "08642097531", "20240102"),
]
PLAYLISTS = [
    ("90817263545", "Night shift", "jazz", "20230402", "7"),
    ("90817263545", "Slow trains", "jazz", "20230519", "8.5"),
    ("90817263545", "Kitchen", "polka", "20230601", "31"),
    ("70605040302", "Rowing", "techno", "20231224", "640"),
    ("70605040302", "Rowing II", "techno", "20231231", "12"),
    ("70605040302", "Attic", "jazz", "20240117", "2"),
    ("08642097531", "Sunday", "polka", "20240218", "18"),
    ("08642097531", "Monday", "polka", "20240219", "18"),
    ("08642097531", "Blank", "choir", "20240301", "none"),
]
PEOPLE_SCHEMA = "name string, age string, cpf string, dat_ref string"
PLAYLIST_SCHEMA = "user_id string, list_name string, style string, dat_ref string, number_music string"

EXPECTED = {
    ("2023", "Otto Quill", "jazz"): (15.5, 2, "low"),
    ("2023", "Otto Quill", "polka"): (31.0, 1, "none"),
    ("2023", "Wanda Frost", "techno"): (652.0, 2, "high"),
    ("2024", "Wanda Frost", "jazz"): (2.0, 1, "low"),
    ("2024", "Ivo Marsh", "polka"): (36.0, 2, "high"),
    ("2024", "Ivo Marsh", "choir"): (None, 1, "none"),
}
LABEL = {"high": HIGH_BAND_LABEL, "low": LOW_BAND_LABEL, "none": NO_BAND_LABEL}


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)


@pytest.fixture()
def playlists(spark):
    return spark.createDataFrame(PLAYLISTS, PLAYLIST_SCHEMA)


@pytest.mark.parametrize("year", ["2023", "2024"])
def test_profile_matches_fixture(people, playlists, year):
    rows = yearly_profile(people, playlists, year, AS_OF).collect()
    got = {
        (r["year_month"], r["name"], r["style"]): (r["number_all_music_by_style"], r["number_playlist_used_by_style"], r["perfil"])
        for r in rows
    }
    want = {k: (t, c, LABEL[b]) for k, (t, c, b) in EXPECTED.items() if k[0] == year}
    assert got == want
    assert {r["dat_partition"] for r in rows} == {year}
    assert {r["time_stamp"] for r in rows} == {AS_OF.replace(tzinfo=None)}


def test_year_without_rows_is_empty(people, playlists):
    assert yearly_profile(people, playlists, "2019", AS_OF).count() == 0


def test_band_edges(spark):
    totals = [0.0, 1.0, 30.0, 30.5, 31.0, 31.5, 32.0, None, float("nan"), -5.0]
    df = spark.createDataFrame([(t,) for t in totals], "total double")
    got = [r["perfil"] for r in label_bands(df).collect()]
    low, high, none = LOW_BAND_LABEL, HIGH_BAND_LABEL, NO_BAND_LABEL
    assert got == [none, low, low, none, none, high, high, none, high, none]


def test_bands_are_parameters(spark):
    df = spark.createDataFrame([(5.0,), (50.0,)], "total double")
    bands = Bands(low_min=0, low_max=10, high_above=10, low_label="L", high_label="H", other_label="-")
    assert [r[0] for r in df.select(band_of(F.col("total"), bands)).collect()] == ["L", "H"]


def test_measure_text_rules(spark):
    people = spark.createDataFrame([("Ana", "1", "01", "x")], PEOPLE_SCHEMA)
    measures = [" 12 ", "12.5", "1e3", "doze", "", None, "-2"]
    playlists = spark.createDataFrame(
        [("01", "l", "rock", "20220101", m) for m in measures], PLAYLIST_SCHEMA
    )
    row = totals_by_category(people, playlists).first()
    assert row["total"] == pytest.approx(12 + 12.5 + 1000 - 2)
    # Every non-null measure counts, readable or not.
    assert row["playlists"] == 6


def test_nothing_readable_gives_null_and_nan_is_high(spark):
    people = spark.createDataFrame([("Ana", "1", "01", "x"), ("Bia", "1", "02", "x")], PEOPLE_SCHEMA)
    playlists = spark.createDataFrame(
        [("01", "l", "rock", "2022", "doze"), ("02", "l", "rock", "2022", "NaN")], PLAYLIST_SCHEMA
    )
    rows = {r["name"]: r for r in yearly_profile(people, playlists, "2022", AS_OF).collect()}
    assert rows["Ana"]["number_all_music_by_style"] is None
    assert rows["Ana"]["perfil"] == NO_BAND_LABEL
    assert math.isnan(rows["Bia"]["number_all_music_by_style"])
    assert rows["Bia"]["perfil"] == HIGH_BAND_LABEL


def test_repeated_people_multiply_and_null_or_unmatched_keys_drop(spark):
    people = spark.createDataFrame(
        [("Ana", "1", "01", "x"), ("Ana", "1", "01", "x"), ("ana", "1", "01", "x"), ("Nul", "1", None, "x"),
         ("Empty", "1", "", "x")],
        PEOPLE_SCHEMA,
    )
    playlists = spark.createDataFrame(
        [("01", "l", "rock", "2022", "10"), ("01", "l", "rock", "2022", "5"), (None, "l", "rock", "2022", "7"),
         ("09", "l", "rock", "2022", "3"), ("", "l", "rock", "2022", "4"), (" 01", "l", "rock", "2022", "8")],
        PLAYLIST_SCHEMA,
    )
    got = {(r["name"], r["cpf"]): (r["total"], r["playlists"]) for r in totals_by_category(people, playlists).collect()}
    assert got == {("Ana", "01"): (30.0, 4), ("ana", "01"): (15.0, 2), ("Empty", ""): (4.0, 1)}
    pairs = join_user_activity(people, playlists).collect()
    assert len(pairs) == 3 * 2 + 1


def test_pairs_of_a_frequent_key_are_made_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_BLOCK", 10)
    people = spark.range(95).selectExpr("concat('P', id) AS name", "if(id < 90, '', if(id < 93, 'a', null)) AS cpf")
    playlists = spark.range(330).selectExpr(
        "if(id < 300, '', if(id < 325, 'a', null)) AS user_id", "concat('s', id) AS style", "'20240101' AS dat_ref", "'1' AS number_music"
    )
    with conf_override(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), conf_override(spark, "spark.sql.adaptive.enabled", "false"):
        pairs = join_user_activity(people, playlists).withColumn("task", F.spark_partition_id()).collect()
    assert len(pairs) == len({(r.name, r.style) for r in pairs}) == 90 * 300 + 3 * 25
    assert max(Counter(r.task for r in pairs).values()) < 0.6 * len(pairs)


def test_clean_ids_join_on_digits(spark):
    people = spark.createDataFrame([("Ana", "1", "012.345.678-90", "x"), ("Sem", "1", "abc", "x")], PEOPLE_SCHEMA)
    playlists = spark.createDataFrame(
        [(" 01234567890 ", "l", "rock", "2022", "10"), ("", "l", "rock", "2022", "5"), ("x", "l", "rock", "2022", "1")],
        PLAYLIST_SCHEMA,
    )
    rows = yearly_profile(people, playlists, "2022", AS_OF, clean_ids=True).collect()
    assert [(r["name"], r["cpf"], r["number_all_music_by_style"]) for r in rows] == [("Ana", "01234567890", 10.0)]


def test_profile_job_replaces_only_its_year(spark, people, playlists):
    table = "profile_job_test"
    assert run_yearly_profile(spark, people, playlists, table, "2024", AS_OF) == 0
    assert run_yearly_profile(spark, people, playlists, table, "2023", AS_OF) == 0
    assert run_yearly_profile(spark, people, playlists, table, "2023", AS_OF) == 0
    assert read_profile_year(spark, table, "2023").count() == 3
    assert read_profile_year(spark, table, "2024").count() == 3
    empty = playlists.where("false")
    assert run_yearly_profile(spark, people, empty, table, "2024", AS_OF) == 0
    assert read_profile_year(spark, table, "2024").count() == 0
    assert read_profile_year(spark, table, "2023").count() == 3
    assert run_yearly_profile(spark, people, playlists, table, "22", AS_OF) == 1
    assert run_yearly_profile(spark, people, playlists, " ", "2023", AS_OF) == 1


def test_backfill_and_refresh(spark, people, playlists):
    table = "profile_backfill_test"
    run_profile_backfill(spark, people, playlists, table, AS_OF)
    assert sorted(r[0] for r in spark.table(table).select("dat_partition").distinct().collect()) == ["2023", "2024"]
    loads = playlists.withColumn("dt_ing", F.when(F.col("list_name") == "Attic", "20240701").otherwise("20220101"))
    later = datetime(2025, 3, 1, tzinfo=timezone.utc)
    years = refresh_touched_years(spark, people, loads, table, "20240601", later)
    assert years == ["2024"]
    stamps = {r["dat_partition"]: r["time_stamp"] for r in spark.table(table).collect()}
    assert stamps["2024"] == later.replace(tzinfo=None)
    assert stamps["2023"] == AS_OF.replace(tzinfo=None)


def _duck(data_dir, names):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    return con


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) and v == v else ("nan" if isinstance(v, float) else v) for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize(
    "report,sql,tables",
    [
        (reports.totals_by_category, reports.TOTALS_BY_CATEGORY_SQL, ["people", "playlists"]),
        (reports.label_bands, reports.LABEL_BANDS_SQL, ["people", "playlists"]),
        (reports.join_user_activity, reports.JOIN_USER_ACTIVITY_SQL, ["people", "playlists"]),
        (reports.yearly_profile_orders, reports.YEARLY_PROFILE_ORDERS_SQL, ["customer", "orders", "lineitem", "part"]),
        (reports.profile_year_changes, reports.PROFILE_YEAR_CHANGES_SQL, ["people", "playlists"]),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_match_their_sql(spark, data_dir, report, sql, tables, scale):
    folder = f"{data_dir}/{scale}"
    got = _norm(tuple(r) for r in report(spark, folder).collect())
    want = _norm(_duck(folder, tables).execute(sql).fetchall())
    assert got == want


def test_clean_ids_report_matches_its_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    cols = ["name", "cpf", "style", "number_all_music_by_style", "number_playlist_used_by_style", "perfil",
            "year_month", "dat_partition"]
    got = _norm(tuple(r) for r in reports.yearly_profile_clean_ids(spark, folder).select(*cols).collect())
    want = _norm(_duck(folder, ["people", "playlists"]).execute(reports.YEARLY_PROFILE_CLEAN_IDS_SQL).fetchall())
    assert got == want


def test_order_profile_bands_at_small_scale(spark, data_dir):
    rows = reports.yearly_profile_orders(spark, f"{data_dir}/sf0.001").groupBy("perfil").count().collect()
    counts = {r["perfil"]: r["count"] for r in rows}
    assert counts == {LOW_BAND_LABEL: 171, HIGH_BAND_LABEL: 279, NO_BAND_LABEL: 14}


def test_order_profile_handles_null_quantities(spark):
    customer = spark.createDataFrame([(1, "C1")], "c_custkey bigint, c_name string")
    orders = spark.createDataFrame(
        [(10, 1, datetime(1997, 3, 1)), (11, 1, datetime(1998, 1, 1))], "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"
    )
    lineitem = spark.createDataFrame(
        [(10, 100, None), (10, 100, None), (11, 100, 5.0)], "l_orderkey bigint, l_partkey bigint, l_quantity double"
    )
    part = spark.createDataFrame([(100, "T")], "p_partkey bigint, p_type string")
    row = order_profile(customer, orders, lineitem, part, 1997).first()
    assert row["total"] is None and row["lines"] == 0 and row["perfil"] == NO_BAND_LABEL


def test_profile_changes_classify_groups(spark):
    from lakeload.operators import profile_changes

    cols = "name string, cpf string, style string, year_month string, number_all_music_by_style double, " \
           "number_playlist_used_by_style bigint, perfil string"
    nan = float("nan")
    before = spark.createDataFrame(
        [
            ("A", "1", "rock", "2024", 10.0, 1, "L"),
            ("B", "2", "pop", "2024", 5.0, 1, "L"),
            ("C", None, "pop", "2024", None, 1, "-"),
            ("D", "4", "mpb", "2024", nan, 1, "H"),
            ("E", "5", "mpb", "2024", 0.1 + 0.2, 2, "-"),
            ("F", "6", "mpb", "2024", 7.0, 1, "L"),
        ],
        cols,
    )
    after = spark.createDataFrame(
        [
            ("A", "1", "rock", "2024", 40.0, 2, "H"),
            ("C", None, "pop", "2024", None, 1, "-"),
            ("D", "4", "mpb", "2024", nan, 1, "H"),
            ("E", "5", "mpb", "2024", 0.3, 2, "-"),
            ("F", "6", "mpb", "2024", 7.0, 2, "L"),
            ("G", "7", "rock", "2024", 3.0, 1, "L"),
        ],
        cols,
    )
    got = {r["name"]: r["change"] for r in profile_changes(before, after).collect()}
    assert got == {"A": "changed", "B": "gone", "F": "changed", "G": "new"}


def test_changes_in_one_pass_equal_two_profiles(spark, data_dir):
    from lakeload import operators as ops

    people, playlists = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("people", "playlists"))
    as_of, cutoff = datetime(2025, 1, 1), F.col("dt_ing") < "20240601"
    before = ops.yearly_profile(people.where(cutoff), playlists.where(cutoff), "2024", as_of)
    want = ops.profile_changes(before, ops.yearly_profile(people, playlists, "2024", as_of))
    got = ops.profile_changes_since(people, playlists, "2024", "20240601")
    keys = ["name", "cpf", "style", "change", "playlists_before", "playlists_after", "perfil_before", "perfil_after"]
    assert got.count() == want.count() > 0
    assert got.select(keys).exceptAll(want.select(keys)).count() == 0


def test_refresh_empties_a_touched_year_left_without_rows(spark, people, playlists):
    table = "profile_refresh_empty_test"
    run_profile_backfill(spark, people, playlists, table, AS_OF)
    assert read_profile_year(spark, table, "2024").count() == 3
    # A late load touches 2021, but none of its owners is a known person any more.
    orphans = playlists.where(F.col("dat_ref").startswith("2024")).withColumn("user_id", F.lit("99999999999"))
    loads = playlists.where(F.col("dat_ref").startswith("2023")).withColumn("dt_ing", F.lit("20220101")).unionByName(
        orphans.withColumn("dt_ing", F.lit("20240701"))
    )
    years = refresh_touched_years(spark, people, loads, table, "20240601", AS_OF)
    assert years == ["2024"]
    assert read_profile_year(spark, table, "2024").count() == 0
    assert read_profile_year(spark, table, "2023").count() == 3


def test_partition_column_has_the_name_that_the_caller_gives(spark):
    people = spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)
    playlists = spark.createDataFrame(PLAYLISTS, PLAYLIST_SCHEMA)
    assert run_yearly_profile(spark, people, playlists, "profile_by_ano", "2023", AS_OF, partition_column="ano") == 0
    assert refresh_touched_years(spark, people, playlists.withColumn("dt_ing", F.lit("2")), "profile_by_ano", "1", partition_column="ano") == ["2023", "2024"]
    assert spark.table("profile_by_ano").columns[-1] == "ano"
    assert read_profile_year(spark, "profile_by_ano", "2024", "ano").count() == 3
