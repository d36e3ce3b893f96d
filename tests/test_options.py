"""Each rule switch: the default behaviour and the switched one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pharmacdm.functions import rules
from pharmacdm.options import Options
from pharmacdm.plans import links, transform
from pharmacdm.plans.load import CdmTarget
from pharmacdm.plans.standardize import overlay_demographics
from tests.golden import frame


def values(df, col):
    """One column of ``df``, by name or position."""
    name = df.columns[col] if isinstance(col, int) else col
    return [r[0] for r in df.select(name).collect()]


def test_day_unit(spark):
    df = spark.createDataFrame([("10", "DAYS")], "dur string, dur_cod string")
    default = transform.with_duration_fields(df)
    switched = transform.with_duration_fields(df, Options(convert_day_unit=True))
    assert values(default, "dur_days") == [None]
    assert values(switched, "dur_days") == [10]


def test_2020s(spark):
    df = spark.createDataFrame([("20230501",)], "d string")
    assert values(df.select(rules.repair_event_date(F.col("d"))), 0) == ["20130501"]
    assert values(df.select(rules.repair_event_date(F.col("d"), Options(keep_2020s=True))), 0) == ["20230501"]


def test_small_midpoints(spark):
    df = spark.createDataFrame([("0-1", "YR")], "dur string, dur_cod string")
    assert values(transform.with_duration_fields(df), "dur_days") == [None]
    assert values(transform.with_duration_fields(df, Options(keep_small_midpoints=True)), "dur_days") == [183]


def test_overlay_missing_only(spark):
    demo = frame(spark, "demo", ["primaryid", "caseid", "age", "sex", "_ingest_seq"], [("11", "1", "40", "F", 1)])
    casedemo = frame(spark, "unique_all_casedemo", ["primaryid", "caseid", "age", "sex"], [("11", "1", None, "M")])
    default = overlay_demographics(demo, casedemo).collect()[0]
    switched = overlay_demographics(demo, casedemo, Options(overlay_missing_only=True)).collect()[0]
    assert (default["age"], default["sex"]) == (None, "M")
    assert (switched["age"], switched["sex"]) == ("40", "F")


def test_negative_supply(spark):
    df = spark.createDataFrame([(dt.date(2013, 5, 10), dt.date(2013, 5, 1), None)], "s date, e date, f int")
    assert values(df.select(transform.days_supply("s", "e", "f")), 0) == [-8]
    assert values(df.select(transform.days_supply("s", "e", "f", Options(null_negative_supply=True))), 0) == [None]


def test_repair_all_dates(spark):
    demo = frame(spark, "demo", ["primaryid", "caseid", "event_dt", "wt", "_ingest_seq"], [("11", "1", "30140110", "70", 1)])
    assert values(transform.build_measurement(demo), "measurement_date") == [dt.date(3014, 1, 10)]
    assert values(transform.build_measurement(demo, Options(repair_all_dates=True)), "measurement_date") == [dt.date(2014, 1, 10)]


def test_colliding_source_keys(spark):
    drugs = spark.createDataFrame(
        [(1, "1001", "12", 100112), (2, "10011", "2", 100112)],
        "drug_exposure_id bigint, primaryid string, drug_seq string, drug_exposure_source_id bigint",
    )
    conds = spark.createDataFrame(
        [(1, "1001", "12", 100112)],
        "condition_occurrence_id bigint, primaryid string, indi_drug_seq string, condition_occurrence_source_id bigint",
    )
    exact = links.link_drug_indications(drugs, conds).filter("domain_concept_id_1 = 13").collect()
    by_key = links.link_drug_indications(drugs, conds, Options(join_on_source_key=True)).filter("domain_concept_id_1 = 13").collect()
    assert sorted(r["fact_id_1"] for r in exact) == [1]
    assert sorted(r["fact_id_1"] for r in by_key) == [1, 2]


def test_offset_by_count(spark, workdir):
    target = CdmTarget(spark, f"{workdir}/target")
    rows = spark.createDataFrame([(3, "US"), (7, "CA")], "location_id bigint, location_source_value string")
    target.write("location", rows, "old")
    assert target.offsets("new")["location"] == 7
    assert target.offsets("new", Options(offset_by_count=True))["location"] == 2
    assert target.offsets("old")["location"] == 0
