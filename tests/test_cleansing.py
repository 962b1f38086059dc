import pytest
from pyspark.sql import functions as F

from lakeload.functions import (
    clean_phone,
    clean_phone_bounded,
    clean_tax_id,
    read_number,
    register_regex_replace,
    strip_phone_punctuation,
    strip_tax_id_punctuation,
)

# Made-up tax IDs and phone numbers for the tests.
CASES = [
    (clean_tax_id, "111.111.111-11", "11111111111"),
    (clean_tax_id, "00.111.222/0001-33", "00111222000133"),
    (clean_tax_id, "  222.222.    222-22", "22222222222"),
    (clean_tax_id, "null", ""),
    (clean_tax_id, None, None),
    (strip_tax_id_punctuation, "00.111.222/0001-33", "00111222/000133"),
    (strip_tax_id_punctuation, "111.111.111-11     ", "11111111111     "),
    (strip_tax_id_punctuation, None, None),
    (strip_phone_punctuation, "(13) 093333-3333", "130933333333"),
    (strip_phone_punctuation, "+55 (10) 91234-5678", "+5510912345678"),
    (strip_phone_punctuation, "(10) 91234-5678 ramal 123", "10912345678ramal123"),
    (strip_phone_punctuation, "null", "null"),
    (strip_phone_punctuation, "\t0(1)é", "\t01é"),
    (clean_phone_bounded, "(13) 093333-3333", "13933333333"),
    (clean_phone_bounded, "0955555555", "955555555"),
    (clean_phone_bounded, "null", ""),
    (clean_phone_bounded, "(44)0000000000000098232-1239", "44"),
    (clean_phone_bounded, "0000000", ""),
    (clean_phone_bounded, None, None),
    (clean_phone, "(44)0000000000000098232-1239", "44982321239"),
    (clean_phone, "0(44)0000000000000098232-1239", "44982321239"),
    (clean_phone, "0000000000000098232-1239", "982321239"),
    (clean_phone, "(33)0933333-3339", "339333333339"),
    (clean_phone, "(10) 91111-1119", "10911111119"),
    (clean_phone, "(44)232-33239", "4423233239"),
    (clean_phone, "00000000000000000000(44)0000000000000098232-1239", "44982321239"),
    (clean_phone, "(22)092222-2229", "22922222229"),
    (clean_phone, "", ""),
    (clean_phone, "sem telefone", ""),
    (clean_phone, None, None),
]


@pytest.mark.parametrize("rule,value,expected", CASES)
def test_rule_examples(spark, rule, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(rule("v").alias("r")).first()["r"] == expected


def strip0(s):
    return s.lstrip("0")


def phone_default(t):
    if t is None:
        return None
    d = "".join(ch for ch in t if "0" <= ch <= "9")
    z = strip0(d)
    return z[:2] + strip0(z[2:]) if len(d) > 11 else z


def phone_bounded(t):
    if t is None:
        return None
    d = "".join(ch for ch in t if "0" <= ch <= "9")
    return d[:2] + strip0(d[2:13]) if len(d) > 11 else strip0(d)


def test_phone_rules_match_a_plain_python_version(spark, data_dir):
    contacts = spark.read.parquet(f"{data_dir}/sf0.01/contacts.parquet")
    rows = contacts.select(
        "telefone", clean_phone("telefone").alias("a"), clean_phone_bounded("telefone").alias("b")
    ).collect()
    assert rows
    for r in rows:
        assert r["a"] == phone_default(r["telefone"]), r
        assert r["b"] == phone_bounded(r["telefone"]), r


def test_non_ascii_digits_are_not_digits(spark):
    # Arabic-Indic digits are not ASCII 0-9 and must be removed.
    df = spark.createDataFrame([("١٢-34",)], "v string")
    assert df.select(clean_tax_id("v")).first()[0] == "34"


def test_read_number(spark):
    values = [" 12 ", "12.5", "1e3", "NaN", "doze", "", None, "-3", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(read_number("v")).collect()]
    assert got[:3] == [12.0, 12.5, 1000.0]
    assert got[3] != got[3]
    assert got[4:7] == [None, None, None]
    assert got[7:] == [-3.0, 0.0]


def test_regex_replace_is_callable_from_sql(spark):
    name = register_regex_replace(spark)
    df = spark.createDataFrame([("  Ana \t  Maria ",), (None,), ("José",)], "name string")
    df.createOrReplaceTempView("names_for_regex")
    got = spark.sql(f"SELECT {name}(name, '\\\\s+', ' ') AS c FROM names_for_regex").collect()
    assert [r["c"] for r in got] == [" Ana Maria ", None, "José"]
    plan = spark.sql(f"SELECT {name}(name, 'a', 'b') FROM names_for_regex")._jdf.queryExecution().executedPlan().toString()
    assert "regexp_replace" in plan and "Python" not in plan


def test_cleansing_stays_in_code_generation(spark):
    df = spark.createDataFrame([("(13) 093333-3333",)], "t string")
    plan = df.select(clean_phone("t"), clean_phone_bounded("t"))._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_only_plain_numbers_are_read(spark):
    texts = ["12", " -3.5 ", "1e3", ".5", "7.", "NaN", "12d", "12F", "inf", "-Infinity", "0x1", "1 2", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(read_number("t")).collect()
    found = [r[0] for r in rows]
    assert found[:5] == [12.0, -3.5, 1000.0, 0.5, 7.0] and found[5] != found[5] and found[6:] == [None] * 8
