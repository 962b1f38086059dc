"""Property checks: the Spark rules against plain-Python versions on generated input."""

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeload.functions import (
    clean_phone,
    clean_phone_bounded,
    clean_tax_id,
    strip_phone_punctuation,
    strip_tax_id_punctuation,
)
from lakeload.sources import read_records
from tests.conftest import write_file

SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])

TEXT = st.one_of(st.none(), st.text(alphabet=list("0000123456789-.() /aZé\t+"), max_size=40))


def digits(t):
    return "".join(ch for ch in t if "0" <= ch <= "9")


def phone_default(t):
    if t is None:
        return None
    d = digits(t)
    z = d.lstrip("0")
    return z[:2] + z[2:].lstrip("0") if len(d) > 11 else z


def phone_bounded(t):
    if t is None:
        return None
    d = digits(t)
    return d[:2] + d[2:13].lstrip("0") if len(d) > 11 else d.lstrip("0")


def strip(chars):
    def rule(t):
        return None if t is None else "".join(ch for ch in t if ch not in chars)

    return rule


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=300))
def test_cleansing_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        clean_phone("v"),
        clean_phone_bounded("v"),
        clean_tax_id("v"),
        strip_tax_id_punctuation("v"),
        strip_phone_punctuation("v"),
    ).collect()
    for r in rows:
        v = r[0]
        assert r[1] == phone_default(v)
        assert r[2] == phone_bounded(v)
        assert r[3] == (None if v is None else digits(v))
        assert r[4] == strip("-.")(v)
        assert r[5] == strip("-. ()")(v)


PLAIN = st.text(alphabet=list("abc é1 0,"), max_size=8)
QUOTED = st.text(alphabet=list("ab; 1"), max_size=8).map(lambda s: f'"{s}"')
FIELD = st.one_of(PLAIN, QUOTED)
LINE = st.lists(FIELD, min_size=1, max_size=6).filter(lambda fs: ";".join(fs).strip() != "")


def value(field):
    v = field[1:-1] if field.startswith('"') else field
    return None if v == "" else v


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=60))
def test_record_split_matches_field_counts(spark, scratch, lines):
    root = os.path.join(scratch, uuid.uuid4().hex)
    write_file(root, "f_20240101.csv", ["a;b;c;d"] + [";".join(fs) for fs in lines])
    got = read_records(spark, [root], "a string, b string, c string, d string").collect()
    want = []
    for fs in lines:
        vals = [value(f) for f in fs[:4]] + [None] * max(0, 4 - len(fs))
        want.append(tuple(vals) + ((None,) if len(fs) == 4 else (";".join(fs),)))
    assert sorted((tuple(r) for r in got), key=repr) == sorted((tuple(w) for w in want), key=repr)
