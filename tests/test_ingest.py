import gzip
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeload import catalog
from lakeload.plans import ingest
from lakeload.plans.ingest import LoadSpec, ingest_directory, ingest_file, ingest_file_list, ingest_files
from lakeload.sinks import overwrite_dynamic
from lakeload.sources import file_manifest, read_archive
from lakeload.streaming.ingest import start_ingest_stream
from tests.conftest import write_file

TARGET = "name string, age string, cpf string, dat_ref string, timestamp_ing timestamp, dt_ing string"
HEADER = "name;age;cpf;dat_ref"
# Made-up person rows for the tests.
FIVE = [
    "Ana Souza;30;01234567890;20220101",
    "Bruno;;00011122233;20220202",
    " Carla  ;41;99988877766;2022-03-03",
    'Davi;"22; parte 2";55566677788;20220404',
    "Élida Ñ;19;00000000001;20220505",
]
AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def build_landing(root):
    write_file(root, "cadastro/2022/person_feed_20220812.csv", [HEADER] + FIVE)
    write_file(root, "cadastro/v2.1/person_feed_20220812.csv", [HEADER, "Fabi;20;1;2", "Gui;21;2;3"])
    write_file(root, "cadastro/2022/person_feed_20220813.csv", [HEADER] + FIVE[:4] + ["", "Hugo;30;12345678901"])
    write_file(root, "cadastro/2022/person_feed_20220814.csv", [HEADER])
    write_file(root, "cadastro/2022/person_feed_20220815.csv", [HEADER, "Iris", "Joao;1;2;3;4"])
    write_file(root, "cadastro/person_feed/reenvio.csv", [HEADER] + FIVE[:1])
    write_file(root, "playlists/playlist_feed_20220812.csv", ["user_id;list_name;style;dat_ref;number_music", "1;a;b;c;d"])


def make_spec(spark, scratch, name):
    root = os.path.join(scratch, "landing")
    catalog.create_table(spark, name, TARGET, partition_by=["dt_ing"])
    return LoadSpec(
        table=name,
        landing_root=root,
        file_match="person_feed",
        archive_root=os.path.join(scratch, "archive"),
        error_root=os.path.join(scratch, "error"),
        audit_table=name + "_audit",
        work_root=os.path.join(scratch, "work"),
        job_name=name,
    )


def table_rows(spark, name):
    return sorted(
        (tuple(r) for r in spark.table(name).drop("timestamp_ing").collect()), key=repr
    )


def statuses(result):
    return {r["path"]: r["status"] for r in result.audit.collect()}


def test_directory_load(spark, scratch):
    spec = make_spec(spark, scratch, "people_load")
    build_landing(spec.landing_root)
    overwrite_dynamic(
        spark, spark.createDataFrame([("Old", "1", "9", "x", AS_OF, "20200101")], TARGET), spec.table
    )
    result = ingest_directory(spark, spec, run_id="run-a", as_of=AS_OF)
    assert result.status == 0 and result.failed_files == 1
    assert statuses(result) == {
        "cadastro/2022/person_feed_20220812.csv": 0,
        "cadastro/v2.1/person_feed_20220812.csv": 0,
        "cadastro/2022/person_feed_20220813.csv": 0,
        "cadastro/2022/person_feed_20220814.csv": 2,
        "cadastro/2022/person_feed_20220815.csv": 2,
        "cadastro/person_feed/reenvio.csv": 1,
    }
    counts = {r["path"]: (r["total_rows"], r["valid_rows"], r["invalid_rows"]) for r in result.audit.collect()}
    assert counts["cadastro/2022/person_feed_20220813.csv"] == (5, 4, 1)
    assert counts["cadastro/2022/person_feed_20220814.csv"] == (0, 0, 0)
    rows = table_rows(spark, spec.table)
    assert ("Old", "1", "9", "x", "20200101") in rows
    assert sorted(r for r in rows if r[4] == "20220812") == [("Fabi", "20", "1", "2", "20220812"), ("Gui", "21", "2", "3", "20220812")]
    assert len([r for r in rows if r[4] == "20220813"]) == 4
    assert ("Davi", "22; parte 2", "55566677788", "20220404", "20220813") in rows
    assert (" Carla  ", "41", "99988877766", "2022-03-03", "20220813") in rows
    assert ("Bruno", None, "00011122233", "20220202", "20220813") in rows
    assert {r["timestamp_ing"] for r in spark.table(spec.table).where("dt_ing = '20220813'").collect()} == {AS_OF.replace(tzinfo=None)}

    quarantine = read_archive(spark, spec.error_root, result.audit)
    assert sorted((r["source_file"], r["value"]) for r in quarantine.collect()) == [
        ("cadastro/2022/person_feed_20220813.csv", "Hugo;30;12345678901"),
        ("cadastro/2022/person_feed_20220815.csv", "Iris"),
        ("cadastro/2022/person_feed_20220815.csv", "Joao;1;2;3;4"),
    ]
    raw = read_archive(spark, spec.raw_lines_root, result.audit)
    per_file = {r["source_file"]: r["n"] for r in raw.groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert per_file == {
        "cadastro/2022/person_feed_20220812.csv": 6,
        "cadastro/v2.1/person_feed_20220812.csv": 3,
        "cadastro/2022/person_feed_20220813.csv": 7,
        "cadastro/2022/person_feed_20220814.csv": 1,
        "cadastro/2022/person_feed_20220815.csv": 3,
    }
    archived = read_archive(spark, spec.valid_rows_root, result.audit, "name string, age string, cpf string, dat_ref string", "csv")
    assert archived.count() == 5 + 2 + 4
    assert archived.where(F.col("name") == "Carla").count() == 2
    assert archived.where(F.col("age") == "22; parte 2").count() == 2
    assert os.path.exists(os.path.join(spec.landing_root, "cadastro/2022/person_feed_20220812.csv"))

    # A rerun with the same run id rewrites the same outputs, not a second copy.
    again = ingest_directory(spark, spec, run_id="run-a", as_of=AS_OF)
    assert again.status == 0
    assert table_rows(spark, spec.table) == rows
    assert read_archive(spark, spec.error_root, again.audit).count() == 3

    # A later run retries only files that did not load and loads nothing new.
    later = ingest_directory(spark, spec, run_id="run-b", as_of=AS_OF)
    assert set(statuses(later)) == {
        "cadastro/2022/person_feed_20220814.csv",
        "cadastro/2022/person_feed_20220815.csv",
        "cadastro/person_feed/reenvio.csv",
    }
    assert later.status == 1
    assert table_rows(spark, spec.table) == rows

    # A rewritten losing file does not beat the earlier winner; a greater path does.
    write_file(spec.landing_root, "cadastro/2022/person_feed_20220812.csv", [HEADER] + FIVE + ["Kai;5;5;5"])
    write_file(spec.landing_root, "cadastro/w/person_feed_20220813.csv", [HEADER, "Lia;9;9;9"])
    third = ingest_directory(spark, spec, run_id="run-c", as_of=AS_OF)
    assert statuses(third)["cadastro/2022/person_feed_20220812.csv"] == 0
    after = table_rows(spark, spec.table)
    assert sorted(r for r in after if r[4] == "20220812") == [("Fabi", "20", "1", "2", "20220812"), ("Gui", "21", "2", "3", "20220812")]
    assert [r for r in after if r[4] == "20220813"] == [("Lia", "9", "9", "9", "20220813")]
    audit_runs = {r[0] for r in spark.table(spec.audit_table).select("run_id").distinct().collect()}
    assert audit_runs == {"run-a", "run-b", "run-c"}


def test_unreadable_files_fail_alone(spark, scratch):
    spec = make_spec(spark, scratch, "people_unreadable")
    build_landing(spec.landing_root)
    bad = os.path.join(spec.landing_root, "cadastro/2022/person_feed_20220816.csv.gz")
    with open(bad, "wb") as fh:
        # Made-up bytes: a compressed stream cut short, so it cannot be decoded.
        fh.write(gzip.compress(("\n".join([HEADER] + FIVE * 20)).encode())[:30])
    result = ingest_directory(spark, spec, run_id="run-u", as_of=AS_OF)
    got = {r["path"]: (r["status"], r["error"] is not None) for r in result.audit.collect()}
    assert got["cadastro/2022/person_feed_20220816.csv.gz"] == (1, True)
    assert got["cadastro/2022/person_feed_20220813.csv"] == (0, False)
    assert result.status == 0 and result.failed_files == 2
    assert spark.table(spec.table).where("dt_ing = '20220813'").count() == 4


def test_empty_and_unmatched_roots(spark, scratch):
    spec = make_spec(spark, scratch, "people_empty")
    assert ingest_directory(spark, spec, as_of=AS_OF).status == 2
    write_file(spec.landing_root, "x/other_20220101.csv", [HEADER] + FIVE)
    assert ingest_directory(spark, spec, as_of=AS_OF).status == 1
    assert spark.table(spec.table).count() == 0


def test_single_file_load(spark, scratch):
    spec = make_spec(spark, scratch, "people_one")
    build_landing(spec.landing_root)
    one = ingest_file(spark, spec, os.path.join(spec.landing_root, "cadastro/2022/person_feed_20220813.csv"))
    assert one.status == 0
    none = ingest_file(spark, spec, os.path.join(spec.landing_root, "cadastro/2022/person_feed_20220814.csv"))
    assert none.status == 2
    bad = ingest_file(spark, spec, os.path.join(spec.landing_root, "cadastro/person_feed/reenvio.csv"))
    assert bad.status == 1
    assert [r[0] for r in spark.table(spec.table).select("dt_ing").distinct().collect()] == ["20220813"]


def test_stream_equals_batch_across_restarts(spark, scratch):
    batch_dir = os.path.join(scratch, "batch")
    batch = make_spec(spark, batch_dir, "people_batch")
    build_landing(batch.landing_root)
    ingest_directory(spark, batch, as_of=AS_OF)

    stream_dir = os.path.join(scratch, "stream")
    spec = make_spec(spark, stream_dir, "people_stream")
    checkpoint = os.path.join(stream_dir, "checkpoint")
    first = ["cadastro/2022/person_feed_20220812.csv", "cadastro/2022/person_feed_20220813.csv"]
    staging = os.path.join(scratch, "all")
    build_landing(staging)
    for group in (first, None):
        for dirpath, _, files in os.walk(staging):
            for f in files:
                rel = os.path.relpath(os.path.join(dirpath, f), staging)
                if (group is None or rel in group) and not os.path.exists(os.path.join(spec.landing_root, rel)):
                    with open(os.path.join(dirpath, f), encoding="utf-8") as fh:
                        write_file(spec.landing_root, rel, fh.read().split("\n")[:-1])
        start_ingest_stream(spark, spec, checkpoint, max_files_per_trigger=2).awaitTermination()
    assert table_rows(spark, spec.table) == table_rows(spark, batch.table)
    audit = spark.table(spec.audit_table).where(F.col("path").isNotNull())
    assert audit.count() == audit.select("path").distinct().count() == 6


def _jobs_of_load(spark, spec, group):
    spark.sparkContext.setJobGroup(group, group)
    try:
        ingest_directory(spark, spec, run_id=group, as_of=AS_OF)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_file_count(spark, scratch):
    few = make_spec(spark, os.path.join(scratch, "few"), "people_few")
    many = make_spec(spark, os.path.join(scratch, "many"), "people_many")
    for i in range(3):
        write_file(few.landing_root, f"d/person_feed_2022010{i}.csv", [HEADER] + FIVE + ["bad"])
    for i in range(12):
        write_file(many.landing_root, f"d/person_feed_202201{i:02d}.csv", [HEADER] + FIVE + ["bad"])
    assert _jobs_of_load(spark, few, "load-few") == _jobs_of_load(spark, many, "load-many")


def test_command_line_returns_the_run_status(spark, scratch):
    from lakeload.plans.ingest import main

    spec = make_spec(spark, scratch, "people_cli")
    build_landing(spec.landing_root)
    args = [
        "--table", spec.table, "--landing-root", spec.landing_root, "--file-match", "person_feed",
        "--archive-root", spec.archive_root, "--error-root", spec.error_root,
        "--audit-table", spec.audit_table, "--work-root", spec.work_root,
    ]
    assert main(args) == 0
    assert main(args) == 1
    assert spark.table(spec.table).count() == 6


def test_quarantine_summary_agrees_with_the_audit(spark, scratch):
    from lakeload.operators import quarantine_summary

    spec = make_spec(spark, scratch, "people_quarantine")
    build_landing(spec.landing_root)
    ingest_directory(spark, spec, run_id="run-q", as_of=AS_OF)
    rows = quarantine_summary(read_archive(spark, spec.error_root, spark.table(spec.audit_table)), spark.table(spec.audit_table)).collect()
    got = {r["source_file"]: (r["rejected_lines"], r["total_rows"], r["matches_audit"], r["rejected_share"]) for r in rows}
    assert got == {
        "cadastro/2022/person_feed_20220813.csv": (1, 5, True, 0.2),
        "cadastro/2022/person_feed_20220815.csv": (2, 2, True, 1.0),
    }


def test_failures_that_are_not_file_reads_are_raised(spark, scratch):
    from lakeload.plans.ingest import _is_file_read_failure

    assert _is_file_read_failure(RuntimeError("[FAILED_READ_FILE.NO_HINT] Encountered error while reading file x"))
    assert not _is_file_read_failure(RuntimeError("[DIVIDE_BY_ZERO] Division by zero"))
    spec = make_spec(spark, scratch, "people_broken_spec")
    build_landing(spec.landing_root)
    broken = LoadSpec(**{**spec.__dict__, "quote": "<>"})
    with pytest.raises(Exception):
        ingest_directory(spark, broken, as_of=AS_OF)


def test_a_missing_file_is_no_data_and_lost_staging_is_an_error(spark, scratch, monkeypatch):
    spec = make_spec(spark, scratch, "missing_t")
    assert ingest_file(spark, spec, os.path.join(scratch, "landing", "person_feed_20220901.csv")).status == 2
    build_landing(os.path.join(scratch, "landing"))
    monkeypatch.setattr(ingest, "_stage_records", lambda *a: {})
    with pytest.raises(Exception, match="PATH_NOT_FOUND|UNABLE_TO_INFER"):
        ingest_directory(spark, spec)


def test_long_paths_and_repaired_files(spark, scratch):
    spec = make_spec(spark, scratch, "people_repair")
    path = "/".join(["d" * 100] * 3) + "/person_feed_20220101.csv"
    write_file(spec.landing_root, path, [HEADER, "Ana;1;2;3", "cut;short"])
    first = ingest_directory(spark, spec, run_id="same", as_of=AS_OF)
    lines = read_archive(spark, spec.error_root, first.audit).collect()
    assert [(r["value"], r["run_id"], r["source_file"]) for r in lines] == [("cut;short", "same", path)]
    write_file(spec.landing_root, path, [HEADER, "Ana;1;2;3", "no;longer;cut;short"])
    again = ingest_directory(spark, spec, run_id="same", as_of=AS_OF)
    assert read_archive(spark, spec.error_root, again.audit).count() == 0
    assert read_archive(spark, spec.raw_lines_root, again.audit).count() == 3


def test_listed_files_are_all_accounted_for(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "FILES_PER_SCAN", 2)
    spec = make_spec(spark, scratch, "people_list")
    build_landing(spec.landing_root)
    empty = "cadastro/a b+c/person_feed_20220901.csv"
    os.makedirs(os.path.join(spec.landing_root, "cadastro/a b+c"))
    open(os.path.join(spec.landing_root, empty), "w").close()
    manifest = {r["path"]: r for r in file_manifest(spark, spec.landing_root, "person_feed").collect()}
    assert manifest[empty]["length"] == 0 and manifest[empty]["matched"] and manifest[empty]["modified"] is not None
    assert len(manifest) == 8
    paths = [
        empty, "gone/person_feed_20991231.csv", "cadastro/person_feed/reenvio.csv", "cadastro/2022/person_feed_20220812.csv",
        "cadastro/2022/person_feed_20220813.csv", "cadastro/2022/person_feed_20220814.csv",
    ]
    result = ingest_file_list(spark, spec, paths * 2, as_of=AS_OF)
    rows = [(r["path"], r["total_rows"], r["status"]) for r in result.audit.collect()]
    assert sorted(rows) == sorted(zip(paths, [0, 0, 1, 5, 5, 0], [2, 2, 1, 0, 0, 2]))
    assert spark.table(spec.table).count() == 9


def test_json_feed(spark, scratch):
    name = "json_feed"
    spec = make_spec(spark, scratch, name)
    catalog.create_table(spark, name + "_typed", "who string, songs bigint, timestamp_ing timestamp, dt_ing string", partition_by=["dt_ing"])
    spec = LoadSpec(**{**spec.__dict__, "table": name + "_typed", "format": "json", "options": {"pathGlobFilter": "*.json"}})
    bad = ['{"who": "b", "songs": "many"}', "who;songs", '["a", 1]', "null", " 7"]
    write_file(spec.landing_root, "x/person_feed_20220101.json", ['{"who": " a ", "songs": 12}', "", '{"songs": null}', *bad])
    result = ingest_directory(spark, spec, as_of=AS_OF)
    assert [(r["total_rows"], r["valid_rows"], r["status"]) for r in result.audit.collect()] == [(7, 2, 0)]
    assert sorted(table_rows(spark, spec.table), key=repr) == [(" a ", 12, "20220101"), (None, None, "20220101")]
    assert sorted(r["value"] for r in read_archive(spark, spec.error_root, result.audit).collect()) == sorted(bad)


def test_typed_feed(spark, scratch):
    # Made-up records; the third number has digits of another script.
    spec = make_spec(spark, scratch, "typed_feed")
    catalog.create_table(spark, "typed_target", "who string, day date, songs int, timestamp_ing timestamp, dt_ing string", partition_by=["dt_ing"])
    spec = LoadSpec(**{**spec.__dict__, "table": "typed_target", "options": {"dateFormat": "yyyyMMdd"}})
    bad = ["b;20240101;1.0", "c;20240101; 1", "d;20240101;\u0663", "e;20240230;1", "f;2024-01-01;1", "g;20240101;2147483648", "h;20240101"]
    write_file(spec.landing_root, "x/person_feed_20220101.csv", ["who;day;songs", "a;20240131;+7", ";;", "z;20240101;-2147483648", *bad])
    result = ingest_directory(spark, spec, as_of=AS_OF)
    assert {(r.who, str(r.day), r.songs) for r in spark.table("typed_target").collect()} == {("a", "2024-01-31", 7), (None, "None", None), ("z", "2024-01-01", -(2**31))}
    assert sorted(r["value"] for r in read_archive(spark, spec.error_root, result.audit).collect()) == sorted(bad)


def test_fields_over_several_lines(spark, scratch):
    spec = make_spec(spark, scratch, "multi_feed")
    spec = LoadSpec(**{**spec.__dict__, "options": {"multiLine": "true"}})
    write_file(spec.landing_root, "x/person_feed_20220101.csv", [HEADER, 'Ana;"two', 'lines; one field";1;2', "", 'Bo;"cut', 'short"', " C;;3;4"])
    result = ingest_directory(spark, spec, as_of=AS_OF)
    assert [(r["total_rows"], r["valid_rows"]) for r in result.audit.collect()] == [(3, 2)]
    assert table_rows(spark, spec.table) == [(" C", None, "3", "4", "20220101"), ("Ana", "two\nlines; one field", "1", "2", "20220101")]
    assert {r["value"] for r in read_archive(spark, spec.error_root, result.audit).collect()} == {'Bo;"cut', 'short"'}


def test_a_lost_folder_fails_the_run_not_its_files(spark, scratch):
    spec = make_spec(spark, scratch, "outage")
    gone = os.path.join(scratch, "unmounted/person_feed_20220101.csv")
    files = spark.createDataFrame([("person_feed_20220101.csv", gone, 5, AS_OF)], "path string, file_path string, length long, modified timestamp")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest_files(spark, spec, files, "run-o", AS_OF)
    assert spark.table(spec.audit_table).count() == 0


def test_the_stream_tries_unreadable_files_again(spark, scratch):
    spec = make_spec(spark, scratch, "people_again")
    checkpoint = os.path.join(scratch, "checkpoint")
    late = os.path.join(spec.landing_root, "x/person_feed_20220102.csv.gz")
    write_file(spec.landing_root, "x/person_feed_20220101.csv", [HEADER, "Ana;1;2;3"])
    whole = gzip.compress(f"{HEADER}\nBo;1;2;3\n".encode())
    for content in (whole[:20], whole):
        with open(late, "wb") as fh:
            fh.write(content)
        start_ingest_stream(spark, spec, checkpoint).awaitTermination()
        write_file(spec.landing_root, "x/other.csv", ["beside the feed"])
    assert {r[0] for r in spark.table(spec.table).select("name").collect()} == {"Ana", "Bo"}


def test_stream_batches_are_planned_as_adaptively_as_batch_loads(spark, scratch, monkeypatch):
    spec = make_spec(spark, scratch, "people_adaptive")
    build_landing(spec.landing_root)
    seen = []
    monkeypatch.setattr(
        "lakeload.streaming.ingest.ingest_files", lambda session, *_: seen.append(session.conf.get("spark.sql.adaptive.enabled"))
    )
    start_ingest_stream(spark, spec, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert seen == [spark.conf.get("spark.sql.adaptive.enabled")] == ["true"]
