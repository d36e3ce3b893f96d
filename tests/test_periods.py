"""Drug eras and observation periods against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from pharmacdm.plans.periods import DRUG_ERAS_SQL, OBSERVED_DATES, build_drug_eras, build_observation_periods, observed_spans
from pharmacdm.schemas import STAGED_SCHEMAS

DAY = dt.date(2014, 1, 1)


def _exposures(spark, rows):
    schema = "person_id bigint, drug_concept_id int, drug_exposure_start_date date, drug_exposure_end_date date, days_supply int"
    return spark.createDataFrame(rows, schema)


def _eras(rows):
    """Eras by covered days: those of one era are at most 31 days apart."""
    groups = {}
    for person, drug, start, end, days in rows:
        if None not in (person, drug, start):
            last = end if end and end >= start else start + dt.timedelta(max(days or 0, 1) - 1)
            groups.setdefault((person, drug), []).append((start, last))
    found = []
    for key, spans in sorted(groups.items()):
        covered = sorted({start + dt.timedelta(i) for start, last in spans for i in range((last - start).days + 1)})
        cuts = [0] + [i for i in range(1, len(covered)) if (covered[i] - covered[i - 1]).days > 30] + [len(covered)]
        for low, high in zip(cuts, cuts[1:]):
            first, last = covered[low], covered[high - 1]
            found.append((*key, first, last, sum(first <= s <= last for s, _ in spans), (last - first).days + 1 - (high - low)))
    return [(i, *era) for i, era in enumerate(found, 1)]


def test_eras_equal_covered_days_and_sql(spark):
    rng = random.Random(4)

    def day():
        return rng.choice((None, *[DAY + dt.timedelta(rng.randrange(400))] * 6))

    rows = [(rng.choice((None, 1, 2, 3, 4, 5)), rng.choice((None, 10, 11)), day(), day(), rng.choice((None, -3, 0, 1, 20))) for _ in range(300)]
    rows = [(p, d, s, e if e is None or s is None or (e - s).days < 60 else s, n) for p, d, s, e, n in rows] + rows[:5]
    # Gaps of exactly 30 and 31 days.
    rows += [(9, 1, DAY, DAY, None), (9, 1, DAY + dt.timedelta(30), None, None), (9, 1, DAY + dt.timedelta(61), None, None)]
    found = sorted(map(tuple, build_drug_eras(_exposures(spark, rows)).collect()))
    assert found == _eras(rows)
    names = ["person_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date", "days_supply"]
    table = pd.DataFrame(rows, columns=names).astype({"person_id": "Int64", "drug_concept_id": "Int64", "days_supply": "Int32"})
    with duckdb.connect() as db:
        db.register("loaded", table)
        db.execute("CREATE TABLE drug_exposure AS SELECT person_id, drug_concept_id, CAST(drug_exposure_start_date AS DATE) AS drug_exposure_start_date, "
                   "CAST(drug_exposure_end_date AS DATE) AS drug_exposure_end_date, days_supply FROM loaded")
        assert sorted(db.execute(DRUG_ERAS_SQL).fetchall()) == found
    assert build_drug_eras(_exposures(spark, [])).count() == 0


def test_observation_periods(spark):
    def table(name, rows):
        names = ["person_id", *OBSERVED_DATES.get(name, [])]
        schema = STAGED_SCHEMAS[name]
        return spark.createDataFrame([tuple(dict(zip(names, row)).get(c) for c in schema.fieldNames()) for row in rows], schema)

    later = DAY + dt.timedelta(9)
    staged = {
        "person": table("person", [(1,), (1,), (2,), (3,), (None,)]),
        "condition_occurrence": table("condition_occurrence", [(1, None), (None, DAY)]),
        "drug_exposure": table("drug_exposure", [(1, later, DAY), (1, later, DAY), (2, None, later)]),
        "observation": table("observation", [(4, DAY), (3, None)]),
        "measurement": table("measurement", []),
        "death": table("death", [(2, DAY)]),
    }
    assert sorted(map(tuple, build_observation_periods(staged).collect())) == [(1, 1, DAY, later, None), (2, 2, DAY, later, None)]


def test_observed_dates_are_reduced_in_one_aggregation(spark):
    day = F.date_add(F.lit(DAY), F.col("id").cast("int"))
    staged = {name: spark.range(9).select(F.col("id").alias("person_id"), *(day.alias(c) for c in dates)) for name, dates in OBSERVED_DATES.items()}
    spans = observed_spans(staged)
    assert spans._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    assert spans.count() == 9
