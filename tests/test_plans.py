"""The physical plans keep the properties the jobs rely on at scale."""

from datetime import datetime, timezone

import pytest

from lakeload.plans import reports

AS_OF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_profile_aggregates_before_joining_and_pushes_the_year(spark, folder):
    plan = plan_of(reports.yearly_profile_rows(spark, folder, "2022", AS_OF))
    assert "StringStartsWith(dat_ref,2022)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Partial aggregation happens below every exchange of the activity side.
    assert plan.count("partial_sum") == 1 and plan.count("partial_count") == 2
    assert "ReadSchema: struct<user_id:string,style:string,dat_ref:string,number_music:string>" in plan


def test_order_profile_pushes_the_date_range(spark, folder):
    plan = plan_of(reports.yearly_profile_orders(spark, folder))
    assert "GreaterThanOrEqual(o_orderdate,1997-01-01T00:00)" in plan
    assert "LessThan(o_orderdate,1998-01-01T00:00)" in plan
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint,l_quantity:double>" in plan
    assert "CartesianProduct" not in plan


def test_cleansing_reads_only_its_columns_without_shuffle(spark, folder):
    plan = plan_of(reports.cleanse_contacts_default(spark, folder))
    assert "ReadSchema: struct<cpf:string,telefone:string>" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_filters_reach_the_scan(spark, folder):
    assert "StringStartsWith(dat_ref,2022)" in plan_of(reports.filter_year(spark, folder))
    assert "EqualTo(age,40)" in plan_of(reports.filter_equals(spark, folder))
    assert "EqualTo(style,rock)" in plan_of(reports.sql_query(spark, folder))


def test_records_are_parsed_once_per_line(spark, scratch):
    import os

    from lakeload.operators import invalid_rows, valid_rows
    from lakeload.sources import read_records
    from tests.conftest import write_file

    root = os.path.join(scratch, "once")
    write_file(root, "f.csv", ["a;b", "1;2", "3"])
    recs = read_records(spark, [root], "a string, b string", with_source=True, root=root)
    for df in (valid_rows(recs).select("a"), invalid_rows(recs), recs):
        assert plan_of(df).count("from_csv(") == 1
    assert [tuple(r) for r in valid_rows(recs).collect()] == [("1", "2", "f.csv")]
    assert [r[0] for r in invalid_rows(recs).collect()] == ["3"]
