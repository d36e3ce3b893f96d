"""Checks of loaded tables, duplicate cases, reporter countries and the shape of staged rows."""

from __future__ import annotations

import datetime as dt
import random

from pharmacdm.plans.analytics import reporter_country_by_drug
from pharmacdm.plans.checks import check_cdm
from pharmacdm.plans.duplicates import find_duplicate_cases
from pharmacdm.plans.standardize import dedupe_drug
from pharmacdm.plans.transform import conform_to_cdm_schema
from pharmacdm.schemas import CDM_SCHEMAS, CDM_TABLES
from tests.golden import frame

UNKNOWN = dt.date(1, 1, 1)


def _table(spark, name, rows):
    schema = CDM_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def test_planted_faults_are_counted(spark):
    day = dt.date(2014, 5, 1)

    def exposure(i, person, start=day, end=day, concept=5):
        return {"drug_exposure_id": i, "person_id": person, "drug_concept_id": concept, "drug_exposure_start_date": start, "drug_exposure_end_date": end}

    tables = {name: _table(spark, name, []) for name in CDM_TABLES}
    tables["person"] = _table(spark, "person", [{"person_id": p, "year_of_birth": y} for p, y in ((1, 1980), (1, 0), (2, 2015), (3, 0))])
    tables["death"] = _table(spark, "death", [{"person_id": p, "death_date": d} for p, d in ((1, dt.date(2014, 4, 1)), (1, UNKNOWN), (9, day))])
    tables["drug_exposure"] = _table(spark, "drug_exposure", [
        exposure(1, 1), exposure(2, 2), exposure(3, 3), exposure(4, 4), exposure(5, 3, end=dt.date(2014, 4, 30)),
        exposure(6, 3, start=UNKNOWN), exposure(7, 3, end=UNKNOWN, concept=0), exposure(8, 9, start=dt.date(2014, 5, 2)),
    ])
    tables["observation"] = _table(spark, "observation", [{"observation_id": 1, "person_id": 3, "observation_concept_id": 7, "observation_date": day}])
    edge = ["domain_concept_id_1", "fact_id_1", "domain_concept_id_2", "fact_id_2"]
    edges = [(13, 1, 27, 1), (27, 1, 13, 1), (13, 9, 27, 1), (27, 13, 13, 1), (19, 1, 13, 1)]
    tables["fact_relationship"] = _table(spark, "fact_relationship", [dict(zip(edge, e)) for e in edges])
    found = {(r["table_name"], r["check_name"]): (r["n_rows"], r["n_failed"]) for r in check_cdm(tables).collect()}
    failed = {key: n for key, (_, n) in found.items() if n}
    assert failed == {
        ("person", "repeated_person"): 2, ("death", "repeated_person"): 2, ("death", "no_person"): 1, ("death", "no_date"): 1,
        ("drug_exposure", "no_person"): 2, ("drug_exposure", "after_death"): 2, ("drug_exposure", "before_birth"): 1,
        ("drug_exposure", "no_date"): 1, ("drug_exposure", "end_before_start"): 2, ("drug_exposure", "no_concept"): 1,
        ("fact_relationship", "no_endpoint"): 3,
    }
    assert len(found) == 26 and found[("measurement", "no_date")] == (0, 0)


def test_duplicate_cases_equal_brute_force(spark):
    rng = random.Random(7)
    days = ["20140501"] * 6 + ["20140502", "201405", "20140500", "20149901", None]
    reports = [(f"{100 + i}", str(100 + i // 2), rng.choice(days), rng.choice(["F", "F", "M", None])) for i in range(90)]
    drugs = {p: {rng.randrange(12) for _ in range(rng.randrange(4))} for p, *_ in reports}
    reactions = {p: {rng.randrange(50, 60) for _ in range(rng.randrange(4))} for p, *_ in reports}
    expected = []
    for p, case, day, sex in reports:
        for q, other, same_day, same_sex in reports:
            d, r = drugs[p] & drugs[q], reactions[p] & reactions[q]
            if p < q and case != other and day == same_day in ("20140501", "20140502") and sex and sex == same_sex and d and r:
                expected.append((p, q, len(d), len(r), (len(d) + len(r)) / (len(drugs[p] | drugs[q]) + len(reactions[p] | reactions[q]))))
    demo = spark.createDataFrame(reports + reports[:3], "primaryid string, caseid string, event_dt string, sex string")
    drug = spark.createDataFrame([(p, d) for p, ds in drugs.items() for d in [*ds, *ds, None]], "primaryid string, standard_concept_id int")
    outcome = spark.createDataFrame([(p, r) for p, rs in reactions.items() for r in rs], "primaryid string, outcome_concept_id int")
    assert expected and sorted(map(tuple, find_duplicate_cases(demo, drug, outcome).collect())) == sorted(expected)


def test_reporter_countries(spark):
    exposures = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (3, 5), (None, 5), (1, None)], "person_id bigint, drug_concept_id int")
    demo = spark.createDataFrame([("1", "US"), ("1", "us"), ("01", "US"), ("2", None), ("x", "FR")], "caseid string, reporter_country string")
    found = {(r["reporter_country"]): r["n_persons"] for r in reporter_country_by_drug(exposures, demo).collect()}
    assert found == {"US": 1, "us": 1, None: 2}


def test_staged_shape_keeps_values(spark):
    rows = spark.createDataFrame([("12", "x" * 5000, 3)], "person_id string, drug_source_value string, extra int")
    shaped = conform_to_cdm_schema(rows, CDM_SCHEMAS["drug_exposure"])
    assert shaped.schema.simpleString() == CDM_SCHEMAS["drug_exposure"].simpleString()
    row = shaped.first().asDict()
    assert (row.pop("person_id"), row.pop("drug_source_value")) == (12, "x" * 5000) and set(row.values()) == {None}


def test_drug_rows_without_a_sequence_all_stay(spark):
    columns = ["primaryid", "drug_seq", "drugname", "_ingest_seq"]
    drug = frame(spark, "drug", columns, [("1", "1", "a", 1), ("1", "1", "b", 2), ("1", None, "c", 3), ("1", None, "c", 4), ("2", "1", "d", 5)])
    cases = spark.createDataFrame([("1",), ("1",)], "primaryid string")
    kept = dedupe_drug(drug, cases)
    assert sorted(r["drugname"] for r in kept.collect()) == ["b", "c", "c"] and kept.columns == drug.columns
