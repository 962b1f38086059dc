"""Person history, contact book, year in review and erasure."""

import glob
import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeload import catalog
from lakeload import operators as ops
from lakeload.plans import persons
from lakeload.session import conf_override, shared_work_dir
from lakeload.sinks import overwrite_dynamic

PEOPLE = "name string, age string, cpf string, dat_ref string, timestamp_ing timestamp"


def loaded(day, hour=0):
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)


def bag(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        return tuple(v) if isinstance(v, list) else v

    return Counter(tuple(norm(v) for v in r) for r in rows)


def tables(con, folder):
    con.execute("SET TimeZone = 'UTC'")
    for name in ("people", "playlists", "contacts"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_reports_match_their_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = tables(duckdb.connect(), folder)
    assert bag(persons.person_history(spark, folder).collect()) == bag(con.execute(persons.PERSON_HISTORY_SQL).fetchall())
    assert bag(persons.contact_book(spark, folder).collect()) == bag(con.execute(persons.CONTACT_BOOK_SQL).fetchall())
    assert bag(persons.styles_by_age(spark, folder).collect()) == bag(con.execute(persons.STYLES_BY_AGE_SQL).fetchall())
    assert bag(persons.shareable_profile(spark, folder).collect()) == bag(con.execute(persons.SHAREABLE_PROFILE_SQL).fetchall())
    assert bag(persons.profile_coverage(spark, folder).collect()) == bag(con.execute(persons.PROFILE_COVERAGE_SQL).fetchall())
    people, playlists = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("people", "playlists"))
    persons.run_year_in_review(spark, people, playlists, "reviews", "ano")
    assert bag(spark.table("reviews").collect()) == bag(con.execute(persons.YEAR_IN_REVIEW_SQL).fetchall())


def test_history_has_no_gaps_and_agrees_with_the_current_person(spark, data_dir):
    people = spark.read.parquet(f"{data_dir}/sf0.01/people.parquet")
    history = ops.person_history(people)
    found = {}
    for r in sorted(history.collect(), key=lambda r: (r.cpf, r.valid_from)):
        found.setdefault(r.cpf, []).append(r)
    for versions in found.values():
        assert [(b.valid_from - a.valid_to).days for a, b in zip(versions, versions[1:])] == [1] * (len(versions) - 1)
        assert versions[-1].valid_to is None
        assert all((a.name, a.age) != (b.name, b.age) for a, b in zip(versions, versions[1:]))
    assert {r.cpf: (r.name, r.age) for r in ops.current_persons(people).collect()} == {k: (v[-1].name, v[-1].age) for k, v in found.items()}


def test_history_of_odd_rows(spark):
    # Made-up persons: spellings of one ID, days that do not exist, redeliveries and nulls.
    rows = [
        ("Ana", "30", "123.456", "20240110", loaded(1)), ("Ana", "30", "123456", "2024-01-20", loaded(2)),
        ("Ana B", "30", "12-3456", "20240120", loaded(3)), ("Zoe", "1", "123456", "20240120", loaded(2, 5)),
        ("Ana B", None, "123456", "20240230", loaded(5, 23)), ("Ana B", None, " 123456", None, loaded(6)),
        ("Nobody", "1", None, "20240101", loaded(1)), ("Nobody", "1", "x", "20240101", loaded(1)),
    ]
    found = ops.person_history(spark.createDataFrame(rows * 2, PEOPLE)).orderBy("valid_from").collect()
    assert [tuple(r) for r in found] == [
        ("123456", "Ana", "30", date(2024, 1, 10), date(2024, 1, 19)),
        ("123456", "Ana B", "30", date(2024, 1, 20), date(2024, 3, 4)),
        ("123456", "Ana B", None, date(2024, 3, 5), None),
    ]
    assert ops.person_history(spark.createDataFrame([], PEOPLE)).collect() == []


def test_other_years_of_the_review_survive(spark):
    people = spark.createDataFrame([("Ana", "30", "1", "20240110", loaded(1))], PEOPLE)
    schema = "user_id string, list_name string, style string, dat_ref string, number_music string"
    # Made-up playlists; the second run brings another year only.
    first = spark.createDataFrame([("1", "a", "Rock ", "20221231", "5"), ("1", "a", "rock", "20221231", "NaN")], schema)
    second = spark.createDataFrame([("1", "b", "pop", "20230101", "7"), ("1", "b", "pop", "20230101", "7"), ("1", "c", "", "20230101", "x")], schema)
    persons.run_year_in_review(spark, people, first, "reviews_kept")
    persons.run_year_in_review(spark, people, first.limit(0).union(second), "reviews_kept")
    assert bag(spark.table("reviews_kept").collect()) == bag([
        ("1", "Ana", 2, float("nan"), "rock", None, "2022"), ("1", "Ana", 2, 7.0, "pop", None, "2023"),
    ])


PLAYLISTS = "user_id string, list_name string, style string, dat_ref string, number_music string"


def test_listening_of_odd_rows(spark):
    # Made-up persons: one who turns 20 between two playlists, one without a readable age, one unknown.
    people = spark.createDataFrame(
        [("Ana", "19", "1-1", "20240110", loaded(1)), ("Ana", " 20 ", "11", "20240201", loaded(1)), ("Bia", "121", "22", "20240101", loaded(1)), ("X", "5", "", None, loaded(1))] * 2,
        PEOPLE,
    )
    playlists = spark.createDataFrame(
        [
            ("11", "a", "Rock", "20230101", "1"), ("1.1", "a", "Rock", "20230101", "1"), ("11", "b", " rock", "2023-01-31", "x"),
            ("11", "c", "rock", "20240201", "2"), ("22", "d", "rock", "20240201", "4"), ("22", "d", "pop", "20240230", "4"),
            ("33", "e", "rock", "20240201", "8"), ("22", "f", None, "20240201", "8"), (None, "g", "rock", "20240201", "8"),
            ("", "h", "rock", "2024", "8"), ("22", "i", "rock", None, "8"), ("x", "j", "rock", "2024", "8"),
        ],
        PLAYLISTS,
    )
    assert bag(ops.styles_by_age(people, playlists).collect()) == bag(
        [(2023, 10, "rock", 1, 1.0, 1), (2024, 20, "rock", 1, 2.0, 1), (2024, None, "rock", 1, 4.0, 1)]
    )
    assert bag(ops.profile_coverage(people, playlists).collect()) == bag([
        ("2023", "counted", 2, 4), ("2023", "spelling", 1, 0), ("2024", "counted", 5, 10), ("2024", "unknown", 1, 0),
        ("2024", "no_id", 2, 0), (None, "no_year", 1, 0),
    ])
    assert ops.shareable_profile(people, playlists, "made-up salt", 2).collect() == []
    shared = ops.shareable_profile(people, playlists, "made-up salt", 1)
    assert bag(shared.drop("listener").collect()) == bag(
        [(20, "rock", 2, 1.0, "2023"), (20, "rock", 1, 2.0, "2024"), (None, "rock", 1, 4.0, "2024"), (None, "pop", 1, 4.0, "2024")]
    )
    assert shared.select("listener").distinct().count() == 2
    for operator in (ops.styles_by_age, ops.profile_coverage):
        assert operator(people.limit(0), playlists.limit(0)).collect() == []


def test_shared_profiles_take_their_totals_once(spark, scratch):
    # Made-up persons: two share a group although the sizes of one do not read, one is alone, one has no ID.
    people = [("Ana", "31", "1-1", "20240110", loaded(1)), ("Bia", "39", "22", "20240110", loaded(1)), ("Caio", None, "33", "20240110", loaded(1)), ("X", "31", None, None, loaded(1))]
    playlists = [("11", "a", "rock", "20240101", "1"), ("22", "b", "Rock ", "20240102", "x"), ("22", "b", None, "20240102", "2"), ("33", "c", "rock", "20240103", "4"), (None, "d", "rock", "20240103", "8")]
    spark.createDataFrame(people * 2, PEOPLE).write.parquet(f"{scratch}/people.parquet")
    spark.createDataFrame(playlists * 2, PLAYLISTS).write.parquet(f"{scratch}/playlists.parquet")
    with conf_override(spark, "spark.sql.adaptive.enabled", "false"), conf_override(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shared = persons.shareable_profile(spark, scratch, "made-up salt", 2)
        assert bag(shared.drop("listener").collect()) == bag([(30, "rock", 1, 1.0, "2024"), (30, "rock", 1, None, "2024")])
        plan = shared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2, plan


def test_lost_persons(spark):
    delivered = [("1-2", "b"), ("12", "a"), ("1.2", "a"), ("3", "a"), ("03", "c"), (None, "a"), ("x", "a")]
    stored = spark.createDataFrame([("0-3",), (None,)], "cpf string")
    found = ops.lost_persons(spark.createDataFrame(delivered, "cpf string, source_file string"), stored).collect()
    assert sorted(map(tuple, found)) == [("12", ["a", "b"]), ("3", ["a"])]


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


@pytest.mark.parametrize("partition", [["day"], []])
def test_erasure_touches_only_what_it_must(spark, scratch, partition):
    # Made-up IDs; the third day holds nobody else.
    rows = [("1-2", "a", "d1"), ("34", "b", "d1"), ("34", "c", "d2"), (None, "d", "d2"), ("012", "e", "d2"), ("12", "f", "d3"), ("x", "g", None), ("12", "h", None)]
    name = f"erased_{len(partition)}"
    catalog.create_table(spark, name, "id string, note string, day string", partition_by=partition, location=f"{scratch}/{name}")
    overwrite_dynamic(spark, spark.createDataFrame(rows, "id string, note string, day string"), name)
    before = files_of(f"{scratch}/{name}")
    aside = set(glob.glob(f"{shared_work_dir(spark)}/erase-*"))
    found = persons.erase_persons(spark, {name: "id"}, ["1.2", "777", "-"]).collect()
    assert [tuple(r) for r in found] == [(name, 3, 5)]
    if partition:
        assert set(glob.glob(f"{shared_work_dir(spark)}/erase-*")) == aside, "the remaining rows were copied first"
    assert {r.note for r in spark.table(name).collect()} == set("bcdeg")
    after = files_of(f"{scratch}/{name}")
    if partition:
        kept = {f for f in before if "day=d2" in f}
        assert kept and kept == {f for f in after if "day=d2" in f} and all(before[f] == after[f] for f in kept)
        assert not any("day=d3" in f for f in after)
    assert [tuple(r) for r in persons.erase_persons(spark, {name: "id"}, ["12"]).collect()] == [(name, 0, 5)]
    assert files_of(f"{scratch}/{name}") == after


@pytest.mark.parametrize("partition", [["day"], []])
def test_erasure_keeps_repeats_and_empties_tables(spark, scratch, partition):
    name = f"erased_all_{len(partition)}"
    schema = "id string, note string, day string"
    catalog.create_table(spark, name, schema, partition_by=partition, location=f"{scratch}/{name}")
    assert [tuple(r) for r in persons.erase_persons(spark, {name: "id"}, ["12"]).collect()] == [(name, 0, 0)]
    # Made-up IDs; rows come twice, and one has no ID.
    rows = [("1-2", "a", None), ("3", "b", None), ("3", None, "d1"), (None, "c", "d1"), ("12", "d", "d1")] * 2
    overwrite_dynamic(spark, spark.createDataFrame(rows, schema), name)
    assert [tuple(r) for r in persons.erase_persons(spark, {name: "id"}, ["12"]).collect()] == [(name, 4, 6)]
    assert bag(spark.table(name).collect()) == bag([r for r in rows if r[0] in ("3", None)])
    overwrite_dynamic(spark, spark.createDataFrame([("3", "b", "d1"), ("3", "b", None)], schema), name)
    assert [tuple(r) for r in persons.erase_persons(spark, {name: "id"}, ["3"]).collect()] == [(name, 2, 0)]
    assert spark.table(name).collect() == []


def test_gaps_between_usable_deliveries(spark):
    files = [
        ("a", "20231230", 3), ("a", "20240102", 1), ("a", "20240101", 0), ("a", "20240103", 1), ("a", "202401", 9), ("a", None, 9),
        ("a", "20240231", 9), ("a", "20240302", 1), ("a", "20240302", 2), ("b", "20240101", 1), ("b", "20240102", 1),
    ]
    found = ops.feed_gaps(spark.createDataFrame(files, "feed string, period string, valid_rows long")).orderBy("gap_from").collect()
    assert [tuple(r) for r in found] == [("a", date(2023, 12, 31), date(2024, 1, 1), 2), ("a", date(2024, 1, 4), date(2024, 3, 1), 58)]
