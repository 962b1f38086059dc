"""Rebuilding from the archive and loading by arrival, on made-up deliveries."""

from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeload import catalog
from lakeload.plans import restore
from lakeload.plans.ingest import ingest_directory
from lakeload.plans.restore import apply_corrections, open_quarantine, rebuild_from_archive, undo_load
from lakeload.session import conf_override
from lakeload.streaming.arrival import start_arrival_stream
from tests.conftest import write_file
from tests.test_ingest import FIVE, HEADER, TARGET, build_landing, make_spec, table_rows


def test_archive_alone_rebuilds_the_table(spark, scratch):
    spec = make_spec(spark, scratch, "people_lost")
    build_landing(spec.landing_root)
    # A file that several tasks read, whose header comes back as a record, and with a blank line.
    many = [f"P{i};{i};{i:011d};20220101" for i in range(900)]
    write_file(spec.landing_root, "cadastro/2022/person_feed_20220901.csv", [HEADER, *many, HEADER, "  ", ""])
    with conf_override(spark, "spark.sql.files.maxPartitionBytes", "8000"):
        ingest_directory(spark, spec, as_of=datetime(2025, 1, 1, tzinfo=timezone.utc))
    write_file(spec.landing_root, "cadastro/2022/person_feed_20220813.csv", [HEADER, "Corrected;1;2;3"])
    ingest_directory(spark, spec, as_of=datetime(2025, 1, 2, tzinfo=timezone.utc))
    loaded = table_rows(spark, spec.table)
    assert len([r for r in loaded if r[4] == "20220901"]) == 901
    assert [r for r in loaded if r[4] == "20220813"] == [("Corrected", "1", "2", "3", "20220813")]
    again = replace(spec, table="people_rebuilt", landing_root=scratch + "/gone", audit_table="never_made")
    catalog.create_table(spark, again.table, TARGET, partition_by=["dt_ing"])
    for _ in range(2):
        rebuild_from_archive(spark, again)
        assert table_rows(spark, again.table) == loaded
    assert not spark.catalog.tableExists("never_made")


def test_undone_load_gives_back_earlier_rows(spark, scratch):
    spec = make_spec(spark, scratch, "people_undone")
    days = [datetime(2025, 1, d, tzinfo=timezone.utc) for d in range(1, 5)]

    def rows():
        return sorted(map(tuple, spark.table(spec.table).select("name", "dt_ing", F.day("timestamp_ing")).collect()))

    # Made-up deliveries: the second load replaces d1, resends d2, fills d4 and leaves d3 alone.
    for name, line in (("a/person_feed_d1", "Old;1;1;1"), ("a/person_feed_d2", "First;1;1;1"), ("b/person_feed_d3", "Stays;1;1;1")):
        write_file(spec.landing_root, name + ".csv", [HEADER, line, line])
    ingest_directory(spark, spec, "first", days[0])
    before = rows()
    for name, line in (("b/person_feed_d1", "New;1;1;1"), ("a/person_feed_d2", "Resent;1;1;1"), ("a/person_feed_d3", "Loses;1;1;1"), ("a/person_feed_d4", "Only;1;1;1"), ("a/person_feed_d5", "Bad;1;1;1")):
        write_file(spec.landing_root, name + ".csv", [HEADER, line])
    ingest_directory(spark, spec, "second", days[1])
    write_file(spec.landing_root, "b/person_feed_d5.csv", [HEADER, "Later;1;1;1"])
    ingest_directory(spark, spec, "third", days[2])
    assert ("New", "d1", 2) in rows() and ("Later", "d5", 3) in rows()
    untouched = spark.table(spec.table).where("dt_ing IN ('d3', 'd5')").select("_metadata.file_path", "_metadata.file_modification_time")
    files = sorted(map(tuple, untouched.collect()))
    for _ in range(2):
        undo_load(spark, spec, "second")
        assert rows() == sorted([*before, ("Later", "d5", 3)])
        assert sorted(map(tuple, untouched.collect())) == files
    again = replace(spec, table="people_after_undo")
    catalog.create_table(spark, again.table, TARGET, partition_by=["dt_ing"])
    rebuild_from_archive(spark, again)
    assert table_rows(spark, again.table) == table_rows(spark, spec.table)
    # The undone files are pending again.
    assert ingest_directory(spark, spec, "fourth", days[3]).audit.count() == 5


def test_corrected_lines_join_their_file(spark, scratch):
    spec = make_spec(spark, scratch, "people_corrected")
    # Made-up deliveries: b/d1 fills its period, a/d1 does not, b/d2 has no valid record until corrected.
    bad = "Bad;1;1;1;extra"
    for name, lines in (
        ("a/person_feed_d1", ["Hidden;1;1;1", bad]), ("b/person_feed_d1", ["Good;1;1;1", bad, bad, "short"]),
        ("a/person_feed_d2", ["Earlier;1;1;1"]), ("b/person_feed_d2", [bad]), ("a/person_feed_d3", ["Stays;1;1;1", "short"]),
    ):
        write_file(spec.landing_root, name + ".csv", [HEADER, *lines])
    ingest_directory(spark, spec, as_of=datetime(2025, 1, 1, tzinfo=timezone.utc))
    files = [f"{folder}/person_feed_{day}.csv" for folder in "ab" for day in ("d1", "d2", "d3")]
    given = [(f, bad, "Bad;1;1;1") for f in files] + [("b/person_feed_d1.csv", "short", "still short"), (None, bad, "x"), ("c", None, None)]
    corrections = spark.createDataFrame(given * 2, "source_file string, line string, corrected string")
    untouched = spark.table(spec.table).where("dt_ing = 'd3'").select("_metadata.file_path", "_metadata.file_modification_time")
    before = sorted(map(tuple, untouched.collect()))
    for _ in range(2):
        apply_corrections(spark, spec, corrections)
        assert [(r[0], r[4]) for r in table_rows(spark, spec.table)] == [("Bad", "d1"), ("Bad", "d1"), ("Bad", "d2"), ("Good", "d1"), ("Stays", "d3")]
        waiting = [(r.source_file, r.value) for r in open_quarantine(spark, spec).collect()]
        assert sorted(waiting) == [("a/person_feed_d3.csv", "short"), ("b/person_feed_d1.csv", "short")]
        assert sorted(map(tuple, untouched.collect())) == before
    counts = {r.path: (r.valid_rows, r.invalid_rows, r.status) for r in spark.table(spec.audit_table).collect()}
    assert counts["b/person_feed_d1.csv"] == (3, 1, 0) and counts["b/person_feed_d2.csv"] == (1, 0, 0) and counts["a/person_feed_d3.csv"] == (1, 1, 0)


def test_corrected_periods_stay_whole_over_several_writes(spark, scratch, monkeypatch):
    monkeypatch.setattr(restore, "PERIODS_PER_WRITE", 1)
    spec = make_spec(spark, scratch, "people_corrected_in_groups")
    # Made-up deliveries, each with a valid and a rejected line.
    files = [f"a/person_feed_{day}.csv" for day in ("d1", "d2", "d3")]
    for name in files:
        write_file(spec.landing_root, name, [HEADER, "Good;1;1;1", "Bad;1;1;1;extra"])
    ingest_directory(spark, spec, as_of=datetime(2025, 1, 1, tzinfo=timezone.utc))
    given = [(f, "Bad;1;1;1;extra", "Bad;1;1;1") for f in files]
    apply_corrections(spark, spec, spark.createDataFrame(given, "source_file string, line string, corrected string"))
    assert sorted((r[0], r[4]) for r in table_rows(spark, spec.table)) == [(name, day) for name in ("Bad", "Good") for day in ("d1", "d2", "d3")]


@pytest.mark.parametrize("groups", [[[0, 1, 2, 3, 4, 5]], [[3, 1], [0, 5], [4, 2]]])
def test_latest_arrival_wins_in_any_grouping(spark, scratch, groups):
    spec = make_spec(spark, scratch, f"people_arrived_{len(groups)}")
    day = [datetime(2024, 5, d, tzinfo=timezone.utc) for d in range(1, 9)]
    arrivals = [
        ("z/person_feed_20240101.csv", day[0]), ("a/person_feed_20240101.csv", day[6]), ("b/person_feed_20240101.csv", day[7]),
        ("a/person_feed_20240102.csv", day[2]), ("b/person_feed_20240102.csv", day[2]), ("missing/person_feed_20240103.csv", day[1]),
    ]
    for path, lines in zip([p for p, _ in arrivals], ([HEADER, FIVE[0]], [HEADER, FIVE[1], FIVE[1], "bad"], [HEADER, "bad"], [HEADER, FIVE[2]], [HEADER, FIVE[4]])):
        write_file(spec.landing_root, path, lines)
    for group in groups:
        notices = spark.createDataFrame([arrivals[i] for i in group], "path string, arrived_at timestamp")
        notices.coalesce(1).write.mode("append").parquet(scratch + "/notices")
        stream = spark.readStream.schema(notices.schema).parquet(scratch + "/notices")
        start_arrival_stream(spark, spec, stream, scratch + "/checkpoint").awaitTermination()
    assert [(r[0], r[4]) for r in table_rows(spark, spec.table)] == [("Bruno", "20240101")] * 2 + [("Élida Ñ", "20240102")]
    audit = {r.path: r.status for r in spark.table(spec.audit_table).collect()}
    assert audit == {path: 2 if path[0] in "m" or path == "b/person_feed_20240101.csv" else 0 for path, _ in arrivals}
