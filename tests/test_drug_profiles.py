"""Drug profiles, death odds and treatment pathways against plain versions on made-up persons."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from pharmacdm.plans.drug_profiles import adjusted_death_odds, similar_drug_profiles
from pharmacdm.plans.pathways import treatment_pathways


def test_similar_profiles(spark):
    rng = random.Random(3)
    rows = [
        (drug, reaction, rng.randrange(3, 40), rng.randrange(60), rng.randrange(60), rng.randrange(200, 900))
        for drug in range(40)
        for reaction in {0, *rng.sample(range(1, 12), rng.randrange(1, 7))}
    ]
    profiles = defaultdict(dict)
    for drug, reaction, a, b, c, d in rows:
        if a * (a + b + c + d) > (a + b) * (a + c):
            profiles[drug][reaction] = math.log(a * (a + b + c + d) / ((a + b) * (a + c)))
    expected = {}
    for one, two in combinations(sorted(profiles), 2):
        x, y = profiles[one], profiles[two]
        cosine = sum(x[r] * y[r] for r in x.keys() & y) / math.hypot(*x.values()) / math.hypot(*y.values())
        if cosine >= 0.5:
            expected[one, two] = (len(x.keys() & y), pytest.approx(cosine))
    signals = spark.createDataFrame(rows, "drug_concept_id int, reaction_concept_id int, a bigint, b bigint, c bigint, d bigint")
    found = {tuple(r[:2]): tuple(r[2:]) for r in similar_drug_profiles(signals).collect()}
    assert found == expected and 20 < len(found) < 700
    assert similar_drug_profiles(signals.limit(0)).count() == 0
    in_blocks = {tuple(r[:2]): tuple(r[2:]) for r in similar_drug_profiles(signals, block_drugs=7).collect()}
    assert in_blocks == expected


def _exact_odds(persons, deaths):
    """Newton's method on the penalised likelihood."""
    drugs = sorted({d for taken in persons.values() for d in taken})
    x = np.array([[1.0] + [d in taken for d in drugs] for taken in persons.values()], dtype=float)
    y = np.array([p in deaths for p in persons], dtype=float)
    penalty = np.diag([0.0] + [1.0] * len(drugs))
    w = np.zeros(len(drugs) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return dict(zip(drugs, np.exp(w[1:])))


def test_death_odds(spark):
    rng = random.Random(8)
    persons = {p: set(rng.sample(range(1, 9), rng.randrange(1, 5))) for p in range(400)}
    for p in range(0, 400, 7):
        persons[p] |= {20, 21}  # always taken together
    deaths = {p for p, taken in persons.items() if rng.random() < (0.5 if 3 in taken else 0.1)}
    exposures = [(p, d) for p, taken in persons.items() for d in taken] * 2 + [(None, 1), (5000, None)]
    exposure = spark.createDataFrame(exposures, "person_id bigint, drug_concept_id int")
    death = spark.createDataFrame([(p,) for p in [*deaths, *deaths, 9999, None]], "person_id bigint")
    found = {r[0]: r[1:] for r in adjusted_death_odds(exposure, death).collect()}
    assert {d: r[2] for d, r in found.items()} == pytest.approx(_exact_odds(persons, deaths), rel=0.001)
    assert all(r[:2] == (sum(d in t for t in persons.values()), sum(d in persons[p] for p in deaths)) for d, r in found.items())
    assert found[3][2] > 3 and found[20][2] == pytest.approx(found[21][2])
    for nobody_or_all in (death.limit(0), exposure.select("person_id")):
        assert {r.odds_ratio for r in adjusted_death_odds(exposure, nobody_or_all).collect()} == {1.0}
    assert adjusted_death_odds(exposure.limit(0), death).count() == 0


def test_pathways(spark):
    rng = random.Random(4)
    lines = [
        (str(p), str(i), rng.choice([p, p, p, p, None]), rng.choice([None, 7, 12, 30, 100]), rng.choice([None, *(date(2015, 1, d) for d in (1, 2, 3))]))
        for p in range(150)
        for i in range(rng.randrange(6))
    ]
    indications = [(p, i, rng.choice([1, 1, 2, None])) for p, i, *_ in lines for _ in range(rng.randrange(3))]
    starts = defaultdict(dict)
    for p, i, person, drug, start in lines:
        for report, line, condition in indications:
            if (report, line) == (p, i) and None not in (person, drug, start, condition):
                first = starts[condition, person]
                first[drug] = min(first.get(drug, start), start)
    pathways = Counter()
    for (condition, _), first in starts.items():
        days = [sorted(d for d, s in first.items() if s == day) for day in sorted(set(first.values()))]
        pathways[condition, ">".join("+".join(map(str, day)) for day in days)] += 1
    treated = Counter(condition for condition, _ in starts)
    exposure = spark.createDataFrame(
        lines, "primaryid string, drug_seq string, person_id bigint, drug_concept_id int, drug_exposure_start_date date"
    )
    condition = spark.createDataFrame(indications, "primaryid string, indi_drug_seq string, condition_concept_id int")
    found = {tuple(r[:2]): tuple(r[2:]) for r in treatment_pathways(exposure, condition).collect()}
    assert found == {key: (n, pytest.approx(n / treated[key[0]])) for key, n in pathways.items()}
    assert any("+" in path and ">" in path for _, path in found)
