"""Signals against plain versions that count every group of persons anew."""

from __future__ import annotations

import random
from itertools import combinations

from pharmacdm.functions import vocab
from pharmacdm.plans.signals import drug_interaction_signals, first_signal_quarter

DATES = {"2013Q1": "20130105", "2013Q2": "20130630", "2013Q4": "20131001", "2014Q1": "20140301"}


def _frames(spark, persons):
    """Tables of made-up persons: id, quarter, drugs, reactions."""
    drugs = [(p, d) for p, _, taken, _ in persons for d in taken]
    reactions = [(p, r, vocab.REACTION_QUALIFIER) for p, _, _, had in persons for r in had]
    demo = [(str(p), DATES.get(q)) for p, q, _, _ in persons] + [(str(p), "20150101") for p, _, _, _ in persons[:9]]
    return (
        spark.createDataFrame(drugs, "person_id bigint, drug_concept_id int"),
        spark.createDataFrame(reactions, "person_id bigint, observation_concept_id int, qualifier_concept_id int"),
        spark.createDataFrame(demo, "caseid string, fda_dt string"),
    )


def _expected(persons):
    population = [(q or "2015Q1", set(d), set(r)) for i, (_, q, d, r) in enumerate(persons) if d and r and (q or i < 9)]
    found = {}
    for end in sorted({q for q, _, _ in population}):
        now = [(d, r) for q, d, r in population if q <= end]
        for pair in {(d, r) for taken, had in now for d in taken for r in had} - set(found):
            a = sum(pair[0] in d and pair[1] in r for d, r in now)
            b = sum(pair[0] in d for d, _ in now) - a
            c = sum(pair[1] in r for _, r in now) - a
            d = len(now) - a - b - c
            margins = (a + b) * (c + d) * (a + c) * (b + d)
            if a >= 3 and a * (c + d) >= 2 * c * (a + b) and margins and len(now) * (a * d - b * c) ** 2 >= 4 * margins:
                found[pair] = (end, a, b, c, d)
    return sorted((*pair, *row) for pair, row in found.items())


def test_first_signals(spark):
    rng = random.Random(12)
    persons = []
    for p in range(160):
        drugs = rng.sample(range(1, 9), rng.randrange(4))
        reactions = [20 + d for d in drugs if rng.random() < 0.5] + rng.sample(range(20, 30), rng.randrange(3))
        persons.append((p, rng.choice([None, *DATES]), drugs * 2, reactions))
    # Pair 50, 60 has its persons at once; it becomes a signal when others without it arrive.
    persons += [(200 + i, "2012Q4", [50], [60]) for i in range(3)]
    DATES["2012Q4"] = "20121115"
    found = sorted(map(tuple, first_signal_quarter(*_frames(spark, persons)).collect()))
    assert found == _expected(persons) and len({row[2] for row in found}) > 2
    assert next(row[2] for row in found if row[:2] == (50, 60)) == "2013Q1"


def test_no_persons(spark):
    drugs, reactions, demo = _frames(spark, [(1, "2013Q1", [1], [2])])
    assert first_signal_quarter(drugs.limit(0), reactions, demo).count() == 0


def _interactions(persons):
    """Every two drugs and reaction that three persons share, by looking at all persons each time."""
    population = [(set(d), set(r)) for _, _, d, r in persons if d and r]
    found = []
    for one, two in combinations(sorted({d for taken, _ in population for d in taken}), 2):
        groups = [[r for d, r in population if (one in d, two in d) == of] for of in ((True, True), (True, False), (False, True))]
        for reaction in {r for had in groups[0] for r in had}:
            counts = [(len(group), sum(reaction in had for had in group)) for group in groups]
            if counts[0][1] >= 3:
                alone = max((hits / size for size, hits in counts[1:] if size), default=0)
                ratio = counts[0][1] / counts[0][0] / alone if alone else None
                found.append((one, two, reaction, *counts[0], *counts[1], *counts[2], ratio and round(ratio, 9)))
    return sorted(found, key=lambda row: row[:3])


def test_interactions(spark):
    rng = random.Random(5)
    persons = [(p, None, rng.sample(range(1, 8), rng.randrange(5)) * 2, rng.sample(range(20, 26), rng.randrange(4))) for p in range(120)]
    persons += [(200 + i, None, [50, 51], [60, 20]) for i in range(3)]  # nobody takes one of these alone
    persons += [(300 + i, None, [52, 53][: 2 - i // 3], [61][: 1 - i // 3]) for i in range(5)]  # alone without the reaction
    persons.append((400, None, list(range(1, 1500)), list(range(20, 30))))  # more drugs than one part holds
    drugs, reactions, _ = _frames(spark, persons)
    rows = drug_interaction_signals(drugs, reactions).collect()
    found = sorted(((*row[:-1], row.ratio and round(row.ratio, 9)) for row in rows), key=lambda row: row[:3])
    small = [(p, q, [d for d in taken if d < 100], had) for p, q, taken, had in persons]
    assert found == _interactions(small) and {row[-1] for row in found if row[0] >= 50} >= {None}
    assert drug_interaction_signals(drugs.limit(0), reactions).count() == 0
