"""Rule vectors for the per-row cleaning rules and the code maps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pharmacdm.functions import rules, vocab


def evaluate(spark, rows, schema, expr_fn):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr_fn(*[F.col(c) for c in df.columns]).alias("out")).collect()]


AGE = [
    ("45", "45"), (".5", "0.5"), ("0.5", "0.5"), ("-3", None), ("045", "45"), ("007", "07"),
    (" 45", "45"), ("45Y", None), ("4,5", None), ("04Y", "4Y"), (None, None),
]


def test_clean_age(spark):
    got = evaluate(spark, [(a,) for a, _ in AGE], "age string", rules.clean_age)
    assert got == [e for _, e in AGE]


REPAIR = [
    ("20130501", "20130501"), ("30130501", "20130501"), ("10130501", "20130501"),
    ("00130501", "20130501"), ("02130501", "20130501"), ("21030501", "20030501"),
    ("052013", "201305"), ("022013", "202013"), ("012013", "012013"),
    ("20230501", "20130501"), ("18991231", None), ("19991231", "19991231"), (None, None),
    (",0130501", "20130501"),
]


def test_repair_event_date(spark):
    got = evaluate(spark, [(a,) for a, _ in REPAIR], "d string", rules.repair_event_date)
    assert got == [e for _, e in REPAIR]


DATES = [
    ("20130517", dt.date(2013, 5, 17)), ("201305", dt.date(2013, 5, 1)), ("2013", dt.date(2013, 1, 1)),
    ("20130500", dt.date(2013, 5, 1)), ("20120229", dt.date(2012, 2, 29)), (None, None),
    ("20130230", None), ("202013", None), ("UNK", None), ("00000101", None), (" 2013", None),
    ("2013050", None), ("20130001", dt.date(2013, 1, 1)),
]


def test_parse_report_date(spark):
    got = evaluate(spark, [(a,) for a, _ in DATES], "d string", rules.parse_report_date)
    assert got == [e for _, e in DATES]


BIRTH = [
    ("20130501", "45", "YR", 1968), ("20130501", "6", "DEC", 1953), ("20130501", "6.5", "DEC", 1953),
    ("20130501", "5", "MON", 2012), ("20130501", "4", "MON", 2013), ("20130110", "2", "WK", 2012),
    ("20130101", "1", "DY", 2012), ("20130101", "1", "HR", 2012), ("2013", ".5", "YR", 2013),
    ("20230501", "45", "YR", 1968), ("20130501", "45", "DAY", None), (None, "45", "YR", None),
    ("20130501", "yr", "YR", None), ("20130501", "45", "yr", None),
]


def test_birth_year(spark):
    def expr(d, age, cod):
        date = rules.parse_report_date(rules.repair_event_date(d))
        return rules.birth_year(rules.clean_age(age), cod, date)

    got = evaluate(spark, [r[:3] for r in BIRTH], "d string, age string, cod string", expr)
    assert got == [r[3] for r in BIRTH]


WEIGHT = [
    ("70", 70), (".5", 0.5), ("-70", None), ("070", 70), (" 70", 70), ("70KG", None), ("70,5", None),
    ("70.", 70), ("70-80", None), ("~70", None), ("70`", None), ("70/80", None), ("70.5 1", 70.5),
    ("7 0", None), (None, None), ("070KG", None), (">70", None),
]


def test_clean_weight(spark):
    got = evaluate(spark, [(a,) for a, _ in WEIGHT], "wt string", rules.clean_weight)
    assert got == [None if e is None else Decimal(str(e)).quantize(Decimal("0.000001")) for _, e in WEIGHT]


DAYS = [
    ("2", "YEARS", 730), ("1", "Y", 365), ("3", " MONTHS ", 90), ("2", "WEEKS", 14), ("2", "weeks", None),
    ("10", "DAYS", None), ("10", "D", None), ("36", "HOURS", 2), ("60", "HR", 3), ("5", "HR", 0),
    ("720", "MIN", 1), ("30", "SEC", 0), (">2", "YR", 730), ("<1", "MON", 30), (">>2", "YR", None),
    ("\t4", "WK", 28), ("2-3", "WK", 18), ("6-12", "MON", 270), ("10-14", "WK", 84), ("1.5-2", "YR", 639),
    ("1-1.5", "MON", 38), ("0-1", "YR", None), (" 2-3", "WK", None), ("100-200", "HR", None), (None, "YR", None),
]


def test_duration_days(spark):
    def expr(value, unit):
        return rules.duration_days(rules.resolve_duration_range(value), rules.normalize_duration_unit(unit))

    got = evaluate(spark, [r[:2] for r in DAYS], "dur string, cod string", expr)
    assert got == [r[2] for r in DAYS]


def test_duration_steps(spark):
    rows = [(">>2",), ("<\t3 ",), ("0-1",), (" 2-3",), ("2-3",), (None,)]
    assert evaluate(spark, rows, "d string", rules.clean_duration) == [">2", "3", "0-1", "2-3", "2-3", None]
    assert evaluate(spark, rows, "d string", rules.resolve_duration_range) == [">2", "3", ".50", "2-3", "2.50", None]


UNITS = [
    ("Y", "YR"), ("YEARS", "YR"), ("YR", "YR"), ("MON", "MON"), ("MONTHS", "MON"), (" MONTHS ", "MON"),
    ("WEEKS", "WK"), ("WK", "WK"), ("weeks", "weeks"), ("D", "DAY"), ("DAYS", "DAY"), ("HOURS", "HR"),
    ("HR", "HR"), ("MIN", "MIN"), ("SEC", "SEC"), ("XYZ", "XYZ"), (None, None),
]


def test_normalize_duration_unit(spark):
    got = evaluate(spark, [(a,) for a, _ in UNITS], "u string", rules.normalize_duration_unit)
    assert got == [e for _, e in UNITS]


def test_source_key(spark):
    rows = [("1001", "12"), ("10011", "2"), (None, "1"), ("1001", None), ("10a", "1"), ("9" * 19, "9")]
    got = evaluate(spark, rows, "p string, s string", rules.source_key)
    assert got == [100112, 100112, None, None, None, None]


@pytest.mark.parametrize(
    "table,fn",
    [
        (vocab.GENDER_CONCEPTS, vocab.map_gender),
        (vocab.OUTCOME_CONCEPTS, vocab.map_outcome),
        (vocab.WEIGHT_UNIT_CONCEPTS, vocab.map_weight_unit),
        (dict(vocab.ROUTE_SPELLINGS), vocab.map_route),
    ],
)
def test_code_maps(spark, table, fn):
    keys = list(table) + [None, "oral", "ORAL ", "f", "INTRALESIONAL", "xx"]
    got = evaluate(spark, [(k,) for k in keys], "k string", fn)
    assert got == [table.get(k) if k is not None else None for k in keys]


def test_route_table_size():
    assert len(vocab.ROUTE_SPELLINGS) == 91
    assert len(set(c for _, c in vocab.ROUTE_SPELLINGS)) == 46


def test_fold_route_case(spark):
    from pharmacdm.options import Options

    routes = [("oral",), ("ORAL ",), ("Intralesional",)]
    opts = Options(fold_route_case=True, trim_routes=True)
    assert evaluate(spark, routes, "r string", lambda r: vocab.map_route(r, opts)) == [4128794, 4128794, 4157758]
    opts = Options(fold_route_case=True)
    assert evaluate(spark, routes, "r string", lambda r: vocab.map_route(r, opts)) == [4128794, None, 4157758]
