"""Invariants of the staged CDM tables and analytics on the smallest test tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pharmacdm.jobs import analytics, context
from pharmacdm.operators.relational import assign_dense_ids
from pharmacdm.plans import analytics as an


@pytest.fixture(scope="module")
def staged(spark, data_dir):
    return context.staged(spark, os.path.join(data_dir, "sf0.001"))


@pytest.mark.parametrize(
    "table,id_col",
    [("location", "location_id"), ("condition_occurrence", "condition_occurrence_id"), ("drug_exposure", "drug_exposure_id"),
     ("observation", "observation_id"), ("measurement", "measurement_id")],
)
def test_ids_are_one_to_n(staged, table, id_col):
    ids = sorted(r[0] for r in staged[table].select(id_col).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_edges_have_reverse_and_count_law(staged):
    edges = [tuple(r) for r in staged["fact_relationship"].drop("unlinked").collect()]
    forward = Counter((d1, f1, d2, f2) for d1, f1, d2, f2, _ in edges)
    backward = Counter((d2, f2, d1, f1) for d1, f1, d2, f2, _ in edges)
    assert forward == backward
    drugs = Counter(r[0] for r in staged["drug_exposure"].filter("person_id is not null").select("person_id").collect())
    reactions = Counter(
        r[0] for r in staged["observation"].filter("qualifier_concept_id = 44788367 and person_id is not null").select("person_id").collect()
    )
    pairs = sum(n * reactions[p] for p, n in drugs.items())
    assert sum(1 for e in edges if e[4] in (45754811, 45754810)) == 2 * pairs


def test_pair_counts_against_brute_force(spark, staged):
    de = staged["drug_exposure"].select("drug_exposure_id", "person_id", "drug_concept_id").collect()
    ob = staged["observation"].filter("qualifier_concept_id = 44788367").select("observation_id", "person_id", "observation_concept_id").collect()
    drug_of = {r[0]: (r[1], r[2]) for r in de}
    obs_of = {r[0]: (r[1], r[2]) for r in ob}
    persons, links = defaultdict(set), Counter()
    for e in staged["fact_relationship"].filter("relationship_concept_id = 45754811").collect():
        (p, dc), (_, rc) = drug_of[e["fact_id_1"]], obs_of[e["fact_id_2"]]
        if dc is not None and rc is not None:
            persons[(dc, rc)].add(p)
            links[(dc, rc)] += 1
    got = {(r[0], r[1]): (r[2], r[3]) for r in an.drug_reaction_pair_counts(staged["drug_exposure"], staged["observation"]).collect()}
    assert got == {k: (len(v), links[k]) for k, v in persons.items()}
    top = an.top_reactions_per_drug(staged["drug_exposure"], staged["observation"]).collect()
    by_drug = defaultdict(list)
    for (dc, rc), v in persons.items():
        by_drug[dc].append((-len(v), rc))
    expected = sorted((dc, i + 1, rc, -n) for dc, lst in by_drug.items() for i, (n, rc) in enumerate(sorted(lst)[:10]))
    assert sorted(tuple(r) for r in top) == expected


def test_disproportionality_cells_sum_to_population(staged):
    rows = an.disproportionality_signals(staged["drug_exposure"], staged["observation"], min_persons=1).collect()
    totals = {r["a"] + r["b"] + r["c"] + r["d"] for r in rows}
    assert len(totals) == 1
    for r in rows:
        if r["b"] and r["c"]:
            assert r["ror"] == pytest.approx(r["a"] * r["d"] / (r["b"] * r["c"]))


def test_approximations_within_bounds(spark, data_dir, staged):
    source = os.path.join(data_dir, "sf0.001")
    exact = {r["drug_concept_id"]: r["n_persons"] for r in analytics.drug_exposure_summary(spark, source).collect()}
    approx = {r["drug_concept_id"]: r["n_persons_est"] for r in analytics.approx_distinct_persons_per_drug(spark, source).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    values = defaultdict(list)
    for r in staged["drug_exposure"].filter("days_supply is not null").select("route_concept_id", "days_supply").collect():
        values[r[0]].append(r[1])
    for r in analytics.approx_days_supply_quantiles(spark, source).collect():
        v = sorted(values[r["route_concept_id"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks)


def test_dense_ids_do_not_depend_on_partitioning(spark, staged):
    base = staged["observation"].select("observation_source_value", "person_id").withColumnRenamed("person_id", "p")
    one = assign_dense_ids(base.repartition(1), ["p", "observation_source_value"], "i")
    many = assign_dense_ids(base.repartition(7, "observation_source_value"), ["p", "observation_source_value"], "i")

    def key(r):
        return (r["p"] is None, r["p"] or 0, r["observation_source_value"] or "")

    a = sorted((key(r), r["i"]) for r in one.collect())
    b = sorted((key(r), r["i"]) for r in many.collect())
    assert [x[0] for x in a] == [x[0] for x in b]
    assert sorted(x[1] for x in a) == list(range(1, len(a) + 1))
    ranks_a = {}
    for k, i in a:
        ranks_a.setdefault(k, set()).add(i)
    ranks_b = {}
    for k, i in b:
        ranks_b.setdefault(k, set()).add(i)
    assert ranks_a == ranks_b


def test_lookups_keep_row_counts(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    t = context.inputs(spark, source)
    std = context.standard(spark, source)
    assert std["standard_reac"].count() == t["standard_case_outcome"].count()
    assert std["standard_indi"].count() == t["standard_case_indication"].count()
    assert std["standard_outc"].count() == t["standard_case_outcome_category"].count()
    survivors = t["demo"].join(t["unique_all_case"].select("primaryid").distinct(), "primaryid", "left_semi")
    assert std["standard_demo"].count() == survivors.select("primaryid").distinct().count()
    assert std["standard_demo"].groupBy("primaryid").count().filter(F.col("count") > 1).count() == 0
