import glob
import os

import pytest
from pyspark.sql import functions as F

from lakeload import catalog
from lakeload.plans.cleanse import cleanse_contacts_table, strip_contacts_table
from lakeload.session import dynamic_partition_overwrite
from lakeload.sinks import (
    append_rows,
    export_files,
    export_repartitioned,
    overwrite_dynamic,
    overwrite_partition,
    rewrite_table,
)

SCHEMA = "v string, n int, p string"


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


@pytest.fixture()
def table(spark):
    name = "sink_t"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    catalog.create_table(spark, name, SCHEMA, partition_by=["p"])
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], SCHEMA)
    overwrite_dynamic(spark, rows, name)
    return name


def test_overwrite_partition_keeps_the_others(spark, table):
    src = spark.createDataFrame([("d", 4, "ignored"), ("d", 4, "ignored")], SCHEMA)
    overwrite_partition(spark, src, table, "p", "y")
    overwrite_partition(spark, src, table, "p", "y")
    assert _rows(spark, table) == [("a", 1, "x"), ("c", 3, "z"), ("d", 4, "y"), ("d", 4, "y")]
    overwrite_partition(spark, src.limit(0), table, "p", "y")
    assert _rows(spark, table) == [("a", 1, "x"), ("c", 3, "z")]
    overwrite_partition(spark, src, table, "p", "007")
    overwrite_partition(spark, src, table, "p", "2024-01-02")
    assert {r[0] for r in spark.table(table).select("p").collect()} == {"x", "z", "007", "2024-01-02"}


def test_overwrite_dynamic_replaces_only_written_partitions(spark, table):
    src = spark.createDataFrame([("e", 5, "y"), ("f", 6, "w")], SCHEMA)
    overwrite_dynamic(spark, src, table)
    overwrite_dynamic(spark, src, table)
    assert _rows(spark, table) == [("a", 1, "x"), ("c", 3, "z"), ("e", 5, "y"), ("f", 6, "w")]


def test_overwrite_dynamic_on_unpartitioned_table_replaces_it(spark):
    spark.sql("DROP TABLE IF EXISTS flat_t")
    catalog.create_table(spark, "flat_t", SCHEMA)
    overwrite_dynamic(spark, spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], SCHEMA), "flat_t")
    overwrite_dynamic(spark, spark.createDataFrame([("c", 3, "z")], SCHEMA), "flat_t")
    assert _rows(spark, "flat_t") == [("c", 3, "z")]


def test_session_mode_is_restored(spark, table):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    overwrite_dynamic(spark, spark.createDataFrame([("e", 5, "y")], SCHEMA), table)
    assert spark.conf.get(key) == before


def test_rewrite_routes_by_last_column(spark, table):
    rewrite_table(spark, spark.sql("VALUES ('q', 9, 'x') AS t(v, n, p)"), table)
    assert _rows(spark, table) == [("b", 2, "y"), ("c", 3, "z"), ("q", 9, "x")]


def test_append_keeps_rows(spark, table):
    append_rows(spark, spark.createDataFrame([("a", 1, "x")], SCHEMA), table)
    assert _rows(spark, table) == [("a", 1, "x"), ("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")]


def test_positional_write_casts_explicitly(spark, table):
    src = spark.createDataFrame([("g", "7", "x")], "a string, b string, c string")
    overwrite_dynamic(spark, src, table)
    assert ("g", 7, "x") in _rows(spark, table)


def test_export_files_refuses_existing_directory(spark, scratch):
    df = spark.createDataFrame([(" 007 ", None, "é")], "a string, b string, c string")
    path = os.path.join(scratch, "out")
    export_files(df, path)
    with pytest.raises(Exception):
        export_files(spark.createDataFrame([("x", "y", "z")], "a string, b string, c string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(" 007 ", None, "é")]


def test_export_repartitioned_counts_files(spark, scratch):
    lines = spark.createDataFrame([(f"line {i}",) for i in range(100)] + [("",)], "value string")
    export_repartitioned(lines, os.path.join(scratch, "even"), 8, shuffle=True)
    export_repartitioned(lines.repartition(3), os.path.join(scratch, "merged"), 8, shuffle=False)
    assert len(glob.glob(os.path.join(scratch, "even", "part-*"))) == 8
    assert len(glob.glob(os.path.join(scratch, "merged", "part-*"))) <= 8
    for sub in ("even", "merged"):
        assert sorted(r[0] for r in spark.read.text(os.path.join(scratch, sub)).collect()) == sorted(
            r[0] for r in lines.collect()
        )


def test_database_lifecycle(spark, scratch):
    catalog.create_database(spark, "life_db", location=os.path.join(scratch, "db"))
    catalog.create_table(spark, "life_db.t", SCHEMA, partition_by=["p"])
    append_rows(spark, spark.createDataFrame([("a", 1, "x")], SCHEMA), "life_db.t")
    assert spark.table("life_db.t").count() == 1
    catalog.drop_database(spark, "life_db", cascade=True)
    assert not spark.catalog.databaseExists("life_db")


def test_external_table_and_dropped_partitions_keep_files(spark, scratch):
    location = os.path.join(scratch, "ext")
    spark.sql("DROP TABLE IF EXISTS ext_t")
    catalog.create_table(spark, "ext_t", SCHEMA, partition_by=["p"], location=location)
    overwrite_dynamic(spark, spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], SCHEMA), "ext_t")
    assert {"p=x", "p=y"} <= set(os.listdir(location))
    catalog.drop_partitions(spark, "ext_t", "p", ["y", "absent"])
    assert _rows(spark, "ext_t") == [("a", 1, "x")]
    assert glob.glob(os.path.join(location, "p=y", "*.parquet"))
    spark.sql("DROP TABLE ext_t")
    assert glob.glob(os.path.join(location, "p=x", "*.parquet"))


def test_list_partitions_includes_emptied_ones(spark, table):
    overwrite_partition(spark, spark.createDataFrame([], SCHEMA), table, "p", "y")
    got = sorted(r[0] for r in catalog.list_partitions(spark, table).collect())
    assert got == ["p=x", "p=y", "p=z"]


def test_cleansed_view_is_persistent_and_live(spark):
    # Made-up tax IDs and phones for the tests.
    spark.sql("DROP VIEW IF EXISTS contacts_view")
    spark.sql("DROP TABLE IF EXISTS contacts_src")
    catalog.create_table(spark, "contacts_src", "cpf string, telefone string, dat_ref string", partition_by=["dat_ref"])
    append_rows(spark, spark.createDataFrame([("111.111.111-11", "(13) 0933-3333", "20240101")], "a string, b string, c string"), "contacts_src")
    view = catalog.create_cleansed_view(spark, "contacts_view", "contacts_src")
    assert [tuple(r) for r in view.collect()] == [("111.111.111-11", "11111111111", "(13) 0933-3333", "1309333333", "20240101")]
    assert spark.sql("SHOW VIEWS").where(F.col("viewName") == "contacts_view").where(~F.col("isTemporary")).count() == 1
    append_rows(spark, spark.createDataFrame([(None, "null", "20240108")], "a string, b string, c string"), "contacts_src")
    assert spark.table("contacts_view").count() == 2


def test_staged_view(spark):
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    catalog.staged_view(df, "stage_v")
    assert spark.sql("SELECT count(*) FROM stage_v").first()[0] == 2
    catalog.staged_view(df.limit(1), "stage_v")
    assert spark.sql("SELECT count(*) FROM stage_v").first()[0] == 1


def test_contact_table_jobs(spark):
    # Made-up tax IDs and phones for the tests.
    contacts = spark.createDataFrame(
        [
            ("00.111.222/0001-33", "(44)0000000000000098232-1239", "20240101"),
            (None, "null", "20240108"),
            ("  222.222.    222-22", None, "20240108"),
        ],
        "cpf string, telefone string, dat_ref string",
    )
    for name in ("contacts_clean_t", "contacts_strip_t"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    cleanse_contacts_table(spark, contacts, "contacts_clean_t")
    strip_contacts_table(spark, contacts, "contacts_strip_t")
    clean = sorted((tuple(r) for r in spark.table("contacts_clean_t").collect()), key=repr)
    assert clean == sorted(
        [
            ("00.111.222/0001-33", "00111222000133", "(44)0000000000000098232-1239", "44", "20240101"),
            (None, None, "null", "", "20240108"),
            ("  222.222.    222-22", "22222222222", None, None, "20240108"),
        ],
        key=repr,
    )
    strip = {r["dat_ref"] for r in spark.table("contacts_strip_t").collect()}
    assert strip == {"20240101", "20240108"}
    assert spark.table("contacts_strip_t").where(F.col("cpf_tratado") == "00111222/000133").count() == 1


def test_overlapping_writes_keep_the_other_partitions(spark, table):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    first, second = dynamic_partition_overwrite(spark), dynamic_partition_overwrite(spark)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    spark.createDataFrame([("new", 9, "x")], SCHEMA).write.insertInto(table, overwrite=True)
    second.__exit__(None, None, None)
    assert _rows(spark, table) == [("b", 2, "y"), ("c", 3, "z"), ("new", 9, "x")]
    assert spark.conf.get(key) == before
