import os

import pytest
from pyspark.sql import functions as F

from lakeload.operators import invalid_rows, valid_rows
from lakeload.sources import (
    feed_records,
    file_manifest,
    read_delimited,
    read_drop_malformed,
    read_for_table,
    read_records,
    read_text_lines,
    read_untyped,
    read_with_options,
    scan_partitions,
    sql_query,
    range_source,
)
from tests.conftest import write_file

PERSON = "name string, age string, cpf string, dat_ref string"
HEADER = "name;age;cpf;dat_ref"
# Made-up person rows for the tests.
GOOD = [
    "Ana Souza;30;01234567890;20220101",
    "Bruno;;00011122233;20220202",
    " Carla  ;41;99988877766;2022-03-03",
    'Davi;"22; parte 2";55566677788;20220404',
    "Élida Ñ;19;00000000001;20220505",
]
BAD = [
    "Fabio;30;12345678901",
    "Gil;30;12345678901;20220101;extra",
    "Hugo;30;12345678901;20220101;",
    "Iris",
]


@pytest.fixture()
def landing(scratch):
    root = os.path.join(scratch, "landing")
    write_file(root, "feed/person_feed_20220812.csv", [HEADER] + GOOD)
    write_file(root, "feed/person_feed_20220813.csv", [HEADER] + GOOD[:2] + ["", BAD[0]] + BAD[1:])
    write_file(root, "feed/person_feed_20220814.csv", [HEADER])
    write_file(root, "other/playlist_feed_20220812.csv", ["user_id;list_name;style;dat_ref;number_music", "1;a;rock;2022;3"])
    return root


def test_records_split_valid_and_invalid(spark, landing):
    recs = feed_records(spark, landing, "person_feed", PERSON)
    assert recs.count() == 5 + 2 + 4
    bad = sorted(r[0] for r in invalid_rows(recs).collect())
    assert bad == sorted(BAD)
    good = valid_rows(recs)
    assert good.count() == 7
    assert {r["age"] for r in good.where(F.col("name") == "Davi").collect()} == {"22; parte 2"}
    assert good.where(F.col("name") == " Carla  ").count() == 1
    assert good.where(F.col("name") == "Bruno").first()["age"] is None


def test_split_does_not_depend_on_projection(spark, landing):
    recs = feed_records(spark, landing, "person_feed", PERSON)
    full = valid_rows(recs).count()
    assert valid_rows(recs).select("name").count() == full
    assert len(valid_rows(recs).select("cpf").collect()) == full
    assert invalid_rows(recs).count() == len(BAD)
    dropped = read_drop_malformed(spark, landing + "/feed", PERSON)
    assert dropped.count() == len(dropped.collect()) == len(dropped.select("name").collect()) == full


def test_malformed_records_keep_their_first_fields(spark, landing):
    recs = read_records(spark, landing + "/feed/person_feed_20220813.csv", PERSON)
    short = recs.where(F.col("name") == "Fabio").first()
    assert (short["cpf"], short["dat_ref"], short["_corrupt_record"]) == ("12345678901", None, BAD[0])
    long = recs.where(F.col("name") == "Gil").first()
    assert long["dat_ref"] == "20220101" and long["_corrupt_record"] == BAD[1]


def test_source_file_is_relative_and_decoded(spark, scratch):
    root = os.path.join(scratch, "land ing")
    write_file(root, "v2.1/a b+c/person_feed x_20220101.csv", [HEADER, GOOD[0]])
    recs = read_records(spark, [root], PERSON, root=root, with_source=True)
    assert [r["source_file"] for r in recs.collect()] == ["v2.1/a b+c/person_feed x_20220101.csv"]
    files = file_manifest(spark, root, "person_feed").collect()
    assert [(f["path"], f["matched"]) for f in files] == [("v2.1/a b+c/person_feed x_20220101.csv", True)]


def test_manifest_lists_sizes_and_marks_matches(spark, landing):
    rows = {r["path"]: r for r in file_manifest(spark, landing, "person_feed").collect()}
    assert set(rows) == {
        "feed/person_feed_20220812.csv", "feed/person_feed_20220813.csv", "feed/person_feed_20220814.csv",
        "other/playlist_feed_20220812.csv",
    }
    assert rows["feed/person_feed_20220814.csv"]["length"] == len(HEADER) + 1
    assert rows["other/playlist_feed_20220812.csv"]["matched"] is False
    assert rows["feed/person_feed_20220812.csv"]["modified"] is not None


def test_manifest_of_missing_root_is_empty(spark, scratch):
    assert file_manifest(spark, os.path.join(scratch, "absent"), "x").count() == 0


def test_read_with_options_overrides_failfast(spark, landing):
    df = read_with_options(
        spark, landing + "/feed", PERSON, {"sep": ";", "header": "true", "mode": "FAILFAST", "encoding": "UTF-8"}
    )
    assert df.columns == ["name", "age", "cpf", "dat_ref", "_corrupt_record"]
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == 4
    assert df.count() == 11


def test_read_with_options_passes_other_csv_options(spark, scratch):
    root = os.path.join(scratch, "na")
    write_file(root, "f.csv", ["a,b", "NA,1", "x,2,3"])
    df = read_with_options(spark, root, "a string, b string", {"header": "true", "nullValue": "NA"})
    rows = sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows == sorted([(None, "1", None), ("x", "2", "x,2,3")], key=repr)


def test_read_with_options_json_lines(spark, scratch):
    root = os.path.join(scratch, "json")
    # Made-up records, one of them deliberately broken JSON.
    write_file(root, "f.json", ['{"a": "x", "b": 1}', "", '{"a": "y", "b": ', '{"a": "z"}'])
    df = read_with_options(spark, root, "a string, b int", {"mode": "FAILFAST"}, fmt="json")
    assert df.columns == ["a", "b", "_corrupt_record"]
    assert df.count() == 3
    assert [r[0] for r in df.where(F.col("_corrupt_record").isNotNull()).select("_corrupt_record").collect()] == [
        '{"a": "y", "b": '
    ]
    assert len(df.where(F.col("_corrupt_record").isNull()).select("a").collect()) == 2


def test_read_delimited_and_untyped(spark, landing):
    typed = read_delimited(spark, landing + "/feed", PERSON)
    assert typed.columns == ["name", "age", "cpf", "dat_ref"] and typed.count() == 11
    assert typed.where(F.col("name") == "Fabio").first()["dat_ref"] is None
    untyped = read_untyped(spark, landing + "/feed")
    assert untyped.columns == ["name", "age", "cpf", "dat_ref"]
    assert all(f.dataType.simpleString() == "string" for f in untyped.schema.fields)
    assert untyped.where(F.col("name") == "Ana Souza").first()["cpf"] == "01234567890"


def test_read_for_table_takes_the_catalog_schema(spark, landing):
    spark.sql(
        "CREATE TABLE IF NOT EXISTS people_for_read (name string, age string, cpf string, dat_ref string, "
        "timestamp_ing timestamp, dt_ing string) USING parquet PARTITIONED BY (dt_ing)"
    )
    df = read_for_table(spark, landing + "/feed", "people_for_read", "dt_ing", "timestamp_ing")
    assert df.columns == ["name", "age", "cpf", "dat_ref", "_corrupt_record"]
    assert df.where(F.col("_corrupt_record").isNull()).count() == 7


def test_read_text_lines_keeps_header_and_empty_lines(spark, landing):
    lines = [r[0] for r in read_text_lines(spark, landing + "/feed/person_feed_20220813.csv").collect()]
    assert lines == [HEADER] + GOOD[:2] + ["", BAD[0]] + BAD[1:]


def test_sql_query_binds_values(spark):
    df = spark.createDataFrame([("1", "rock"), ("2", "Rock"), ("3", " rock"), ("4", None)], "user_id string, style string")
    got = sql_query(spark, "SELECT user_id FROM {t} WHERE style = :style", args={"style": "rock"}, t=df).collect()
    assert [r[0] for r in got] == ["1"]
    injected = sql_query(spark, "SELECT user_id FROM {t} WHERE style = :style", args={"style": "x' OR '1'='1"}, t=df)
    assert injected.count() == 0


def test_scan_partitions(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS scan_test (v string, p string) USING parquet PARTITIONED BY (p)")
    spark.sql("INSERT OVERWRITE scan_test SELECT * FROM VALUES ('a', '007'), ('b', '7'), ('c', '20240101') AS t(v, p)")
    got = scan_partitions(spark, "scan_test", ["v", "p"], "p", ["007", "19990101"])
    assert [tuple(r) for r in got.collect()] == [("a", "007")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [p#" in plan and "IN (007,19990101)" in plan
    assert scan_partitions(spark, "scan_test", ["v"], "p", None).count() == 3
    assert scan_partitions(spark, "scan_test", ["v"], "p", []).count() == 0
    assert scan_partitions(spark, "scan_test", ["v"], "v", ["a", "c"]).count() == 2


def test_range_source(spark):
    df = range_source(spark, 1000, 8)
    assert df.rdd.getNumPartitions() == 8
    assert sorted(r[0] for r in df.collect()) == list(range(1000))


def test_scan_partitions_converts_values_to_the_column_type(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS scan_int (v string, p int) USING parquet PARTITIONED BY (p)")
    spark.sql("INSERT OVERWRITE scan_int SELECT * FROM VALUES ('a', 7), ('b', 8) AS t(v, p)")
    got = scan_partitions(spark, "scan_int", ["v", "p"], "p", ["007", "x", 9])
    assert [tuple(r) for r in got.collect()] == [("a", 7)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "p=7" in plan


def test_a_line_with_a_nul_is_judged_as_a_whole(spark, scratch):
    lines = ["a;b", "1;2", "3;4\0tail;5", "6;7\0"]
    records = read_records(spark, write_file(scratch, "feed.csv", lines), "a string, b string").collect()
    assert [(r["a"], r["b"]) for r in records if r["_corrupt_record"] is None] == [("1", "2"), ("6", "7\0")]
    assert [r["_corrupt_record"] for r in records if r["_corrupt_record"]] == ["3;4\0tail;5"]


def test_text_lines_keep_carriage_returns(spark, scratch):
    path = write_file(scratch, "raw.txt", ["one\rtwo", "three\r", ""])
    assert [r["value"] for r in read_text_lines(spark, path).collect()] == ["one\rtwo", "three\r", ""]
