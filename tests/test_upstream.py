"""Choosing cases and coding names from raw tables, against plain versions on made-up reports."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pharmacdm.plans.upstream import choose_surviving_reports, code_names_by_precedent, convert_without_upstream
from pharmacdm.sources import read_inputs

DEMO = "caseid string, primaryid string, caseversion string, _ingest_seq bigint, event_dt string, age string, sex string, reporter_country string"
NAMES = {"Aspirin": "ASPIRIN", " aspirin  20 mg": "ASPIRIN", "ASPIRIN (Bayer) 5 MG": "ASPIRIN", "Ibu\tprofen": "IBU PROFEN", None: None, " ": None, "(x)": None, "20 mg": "20 MG"}


def _expected(demo, drug, reac):
    versions = defaultdict(list)
    for case, report, version, seq, *values in demo:
        versions[case].append(((version.isdigit(), int(version) if version.isdigit() else 0, seq), report, values))
    drugs, reactions, same = defaultdict(set), defaultdict(set), defaultdict(list)
    for report, name in drug:
        drugs[report].add(NAMES[name])
    for report, name in reac:
        reactions[report].add(name.upper().strip())
    for case, rows in versions.items():
        rows.sort(key=lambda row: row[0])
        values = [next((v[i] for _, _, v in reversed(rows) if v[i] is not None), None) for i in range(4)]
        (*_, seq), report, _ = rows[-1]
        taken, had = drugs[report] - {None}, reactions[report] - {""}
        alike = None not in values and taken and had
        same[(*values, frozenset(taken), frozenset(had)) if alike else case].append((seq, case, report, *values))
    return sorted((*max(cases)[1:], len(cases)) for cases in same.values())


def test_cases_filed_twice_are_merged(spark):
    rng = random.Random(8)
    demo, drug, reac = [], [], []
    for seq in range(600):
        report = str(seq)
        values = (rng.choice(["20130101", None]), rng.choice(["40", "41", None]), rng.choice("FM"), rng.choice(["US", None]))
        demo.append((f"c{rng.randrange(300)}", report, rng.choice(["1", "02", "2", "10", "x", "", "99999999999999999999999"]), seq, *values))
        drug += [(report, rng.choice(list(NAMES))) for _ in range(rng.randrange(3))] * rng.randrange(1, 3)
        reac += [(report, rng.choice(["Rash", "rash ", "Pain", " "])) for _ in range(rng.randrange(3))]
    frames = (
        spark.createDataFrame(demo + demo[:50], DEMO),
        spark.createDataFrame(drug, "primaryid string, drugname string"),
        spark.createDataFrame(reac, "primaryid string, pt string"),
    )
    # Copies of demo rows have the same load number and must not count as other cases.
    found = sorted(map(tuple, choose_surviving_reports(*frames).collect()), key=str)
    assert found == sorted(_expected(demo, drug, reac), key=str)
    assert max(row[-1] for row in found) > 1 and sum(row[-1] for row in found) == len({row[0] for row in demo})


def test_names_take_their_most_frequent_concept(spark, data_dir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    drugs = [("r", str(i), name, i) for i, name in enumerate([*NAMES, *NAMES])]
    concepts = [("r", "0", 7), ("r", "1", 5), ("r", "2", None), ("r", "3", 9), ("r", "7", 3)]
    inputs |= {
        "drug": spark.createDataFrame(drugs, "primaryid string, drug_seq string, drugname string, _ingest_seq bigint"),
        "unique_all_case": spark.createDataFrame([("r", "c")], "primaryid string, caseid string"),
        "standard_combined_drug_mapping": spark.createDataFrame(concepts, "primaryid string, drug_seq string, standard_concept_id int"),
    }
    found = {r.name: tuple(r)[2:] for r in code_names_by_precedent(inputs).filter("kind = 'drug'").collect()}
    reported = Counter(NAMES[name] for _, _, name, _ in drugs)
    assert found == {"ASPIRIN": (5, reported["ASPIRIN"], 1, 1), "IBU PROFEN": (9, 2, 1, 0), "20 MG": (3, 2, 1, 0)}


def test_conversion_from_raw_tables(spark, data_dir, workdir):
    inputs = read_inputs(spark, f"{data_dir}/sf0.001")
    cases = choose_surviving_reports(inputs["demo"], inputs["drug"], inputs["reac"]).collect()
    rows = {r.table_name: r for r in convert_without_upstream(spark, inputs, f"{workdir}/target", f"{workdir}/layers").collect()}
    assert len(rows) == 8 and rows["person"].row_count == sum(r.caseid.isdigit() for r in cases)
    assert {name for name, r in rows.items() if r.n_no_concept is not None} == {"drug_exposure", "condition_occurrence", "observation"}
    edges = spark.read.parquet(f"{workdir}/target/fact_relationship")
    ends = edges.selectExpr("fact_id_1 a", "domain_concept_id_1 b", "fact_id_2 c", "domain_concept_id_2 d")
    assert edges.count() > 0 and ends.exceptAll(ends.selectExpr("c", "d", "a", "b")).count() == 0
