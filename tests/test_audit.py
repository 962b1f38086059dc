from datetime import datetime

import pytest

from lakeload.operators import (
    file_status,
    partition_from_path,
    pending_files,
    run_status,
    select_period_winners,
)

FOLD = [
    ([], 1),
    ([0], 0),
    ([1], 1),
    ([2], 2),
    ([0, 1], 0),
    ([0, 2], 0),
    ([1, 2], 1),
    ([0, 1, 2], 0),
    ([7], 1),
    ([None], 1),
    ([1, 1, 0], 0),
]


@pytest.mark.parametrize("statuses,expected", FOLD)
def test_run_status_fold(spark, statuses, expected):
    rows = [("r", s) for s in statuses] or [("r", None)]
    got = run_status(spark.createDataFrame(rows, "run_id string, status int")).first()
    assert got["status"] == expected
    assert got["failed_files"] == sum(1 for s in statuses if s == 1)


def test_period_from_file_name(spark):
    paths = [
        ("a/x_20220211.csv", "20220211"),
        ("a/x_202202.csv", "202202"),
        ("v2.1/x_20200204.csv", "20200204"),
        ("x_20191027_empty.csv", "empty"),
        ("a/reenvio00.csv", None),
        ("a.b_c/person feed_20191028.txt.csv", "20191028"),
        ("a/person_feed-part00.csv", "feed-part00"),
    ]
    df = spark.createDataFrame([(p,) for p, _ in paths], "path string")
    got = {r["path"]: (r["file_name"], r["period"]) for r in partition_from_path(df).collect()}
    for path, period in paths:
        assert got[path] == (path.rsplit("/", 1)[-1], period)


def test_file_status(spark):
    rows = [
        ("a_20220101.csv", "20220101", 3, None),
        ("b_20220101.csv", "20220101", 0, None),
        ("noperiod.csv", None, 4, None),
        ("c_20220102.csv.gz", "20220102", 0, "cannot read"),
    ]
    df = spark.createDataFrame(rows, "path string, period string, valid_rows bigint, error string")
    got = {r["path"]: r["status"] for r in file_status(df).collect()}
    assert got == {"a_20220101.csv": 0, "b_20220101.csv": 2, "noperiod.csv": 1, "c_20220102.csv.gz": 1}


def test_pending_files(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    manifest = spark.createDataFrame(
        [("a", 10, t1, True), ("b", 10, t1, True), ("c", 10, t1, True), ("d", 10, t1, True), ("x", 1, t1, False)],
        "path string, length bigint, modified timestamp, matched boolean",
    )
    audit = spark.createDataFrame(
        [("a", 10, t1, 0), ("b", 9, t1, 0), ("c", 10, t1, 2), ("d", 10, t2, 0)],
        "path string, length bigint, modified timestamp, status int",
    )
    assert sorted(r["path"] for r in pending_files(manifest, audit).collect()) == ["b", "c", "d"]
    assert pending_files(manifest, None).count() == 4


def test_period_winner_is_greatest_path_with_valid_rows(spark):
    rows = [
        ("landing/a/x_20220101.csv", "20220101", 2),
        ("landing/v2.1/x_20220101.csv", "20220101", 1),
        ("landing/z/x_20220101.csv", "20220101", 0),
        ("landing/a/x_20220102.csv", "20220102", 0),
        ("landing/a/y.csv", None, 5),
    ]
    df = spark.createDataFrame(rows, "path string, period string, valid_rows bigint")
    got = {r["period"]: r["path"] for r in select_period_winners(df).collect()}
    assert got == {"20220101": "landing/v2.1/x_20220101.csv"}


def test_load_history(spark):
    from lakeload.operators import load_history

    rows = [
        ("r1", "a", 0, 5, 4, 1),
        ("r1", "b", 2, 1, 0, 1),
        ("r1", "c", 1, 0, 0, 0),
        ("r2", None, 2, 0, 0, 0),
    ]
    audit = spark.createDataFrame(
        rows, "run_id string, path string, status int, total_rows bigint, valid_rows bigint, invalid_rows bigint"
    )
    got = {r["run_id"]: tuple(r)[1:] for r in load_history(audit).collect()}
    assert got == {"r1": (0, 3, 1, 1, 1, 6, 4, 2), "r2": (2, 0, 0, 0, 0, 0, 0, 0)}
