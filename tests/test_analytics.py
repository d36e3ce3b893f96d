"""Analytics and per-drug-line steps checked against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from pharmacdm.jobs import analytics, cdm, context


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, source):
    s = context.staged(spark, source)
    return {name: [r.asDict() for r in df.collect()] for name, df in s.items()}


def _as_dict(df, key_cols):
    return {tuple(r[c] for c in key_cols): r.asDict() for r in df.collect()}


def test_death_and_serious_share(spark, source, tables):
    exposed = defaultdict(set)
    for r in tables["drug_exposure"]:
        if r["drug_concept_id"] is not None:
            exposed[r["drug_concept_id"]]
            if r["person_id"] is not None:
                exposed[r["drug_concept_id"]].add(r["person_id"])
    dead = {r["person_id"] for r in tables["death"] if r["person_id"] is not None}
    serious = {
        r["person_id"] for r in tables["observation"]
        if r["qualifier_concept_id"] == 44803440 and r["observation_source_value"] in {"DE", "LT", "HO", "DS", "CA", "RI"}
        and r["person_id"] is not None
    }
    got = _as_dict(analytics.death_count_by_drug(spark, source), ["drug_concept_id"])
    assert {k[0]: (v["n_persons"], v["n_dead"]) for k, v in got.items()} == {
        d: (len(p), len(p & dead)) for d, p in exposed.items()
    }
    got = _as_dict(analytics.serious_outcome_share_by_drug(spark, source), ["drug_concept_id"])
    for d, p in exposed.items():
        row = got[(d,)]
        assert (row["n_persons"], row["n_serious"]) == (len(p), len(p & serious))
        assert row["share"] == (pytest.approx(len(p & serious) / len(p)) if p else None)


def test_polypharmacy_and_summary(spark, source, tables):
    drugs = defaultdict(set)
    for r in tables["drug_exposure"]:
        if r["person_id"] is not None:
            drugs[r["person_id"]]
            if r["drug_concept_id"] is not None:
                drugs[r["person_id"]].add(r["drug_concept_id"])
    expected = Counter(len(v) for v in drugs.values())
    got = {r["n_drugs"]: r["n_persons"] for r in analytics.polypharmacy_distribution(spark, source).collect()}
    assert got == dict(expected)
    by = defaultdict(list)
    for r in tables["drug_exposure"]:
        if r["drug_concept_id"] is not None:
            by[r["drug_concept_id"]].append(r)
    got = _as_dict(analytics.drug_exposure_summary(spark, source), ["drug_concept_id"])
    for d, rows in by.items():
        supply = [r["days_supply"] for r in rows if r["days_supply"] is not None]
        starts = [r["drug_exposure_start_date"] for r in rows if r["drug_exposure_start_date"] is not None]
        row = got[(d,)]
        assert row["n_exposures"] == len(rows)
        assert row["n_persons"] == len({r["person_id"] for r in rows if r["person_id"] is not None})
        assert row["avg_days_supply"] == (pytest.approx(sum(supply) / len(supply)) if supply else None)
        assert row["first_start"] == (min(starts) if starts else None)


def test_days_supply_by_route(spark, source, tables):
    by = defaultdict(list)
    for r in tables["drug_exposure"]:
        by[r["route_concept_id"]].append(r["days_supply"])
    got = _as_dict(analytics.days_supply_by_route(spark, source), ["route_concept_id"])
    assert set(k[0] for k in got) == set(by)
    for route, values in by.items():
        known = [v for v in values if v is not None]
        row = got[(route,)]
        assert (row["n_exposures"], row["n_with_supply"]) == (len(values), len(known))
        assert (row["min_days"], row["max_days"]) == ((min(known), max(known)) if known else (None, None))


def test_indication_drug_counts(spark, source, tables):
    drugs = {r["drug_exposure_id"]: r for r in tables["drug_exposure"]}
    conds = {r["condition_occurrence_id"]: r for r in tables["condition_occurrence"]}
    links, persons = Counter(), defaultdict(set)
    for e in tables["fact_relationship"]:
        if e["relationship_concept_id"] == 44818734:
            d, c = drugs[e["fact_id_1"]], conds[e["fact_id_2"]]
            key = (c["condition_concept_id"], d["drug_concept_id"])
            links[key] += 1
            if d["person_id"] is not None:
                persons[key].add(d["person_id"])
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.indication_drug_counts(spark, source).collect()}
    assert got == {k: (n, len(persons[k])) for k, n in links.items()}


def test_age_sex_and_quarters(spark, source, tables):
    groups = defaultdict(set)
    for r in tables["person"]:
        if r["person_id"] is not None:
            y = r["year_of_birth"]
            groups[(r["gender_concept_id"], None if y is None else (y // 10) * 10)].add(r["person_id"])
    got = {(r[0], r[1]): r[2] for r in analytics.age_sex_distribution(spark, source).collect()}
    assert got == {k: len(v) for k, v in groups.items()}
    demo = [r.asDict() for r in context.standard(spark, source)["standard_demo"].collect()]

    def quarter(text):
        if text is None or not text.isdigit() or len(text) not in (4, 6, 8) or text[:4] == "0000":
            return None
        padded = text + "0101"[: 8 - len(text)] if len(text) < 8 else text
        month = int(padded[4:6]) or 1
        day = int(padded[6:8]) or 1
        try:
            d = dt.date(int(padded[:4]), month, day)
        except ValueError:
            return None
        return f"{d.year}Q{(d.month - 1) // 3 + 1}"

    reports, cases = defaultdict(set), defaultdict(set)
    for r in demo:
        q = quarter(r["fda_dt"])
        reports[q].add(r["primaryid"])
        if r["caseid"] is not None:
            cases[q].add(r["caseid"])
    got = {r[0]: (r[1], r[2]) for r in analytics.reports_per_quarter(spark, source).collect()}
    assert got == {q: (len(v), len(cases[q])) for q, v in reports.items()}


def test_exposure_dates_and_supply(spark, source):
    std = context.standard(spark, source)
    ther = defaultdict(list)
    for r in std["standard_ther"].collect():
        ther[(r["primaryid"], r["dsg_drug_seq"])].append(r)
    got_dates = {(r[0], r[1]): (r[2], r[3]) for r in cdm.attach_exposure_dates(spark, source).collect() if r[1] is not None}
    got_supply = {(r[0], r[1]): r[2] for r in cdm.derive_days_supply(spark, source).collect() if r[1] is not None}
    for key, (start, end) in got_dates.items():
        episodes = [e for e in ther.get(key, []) if e["start_dt"] is not None or e["end_dt"] is not None]
        if not episodes:
            assert (start, end) == (None, None)
            continue
        first = min(episodes, key=lambda e: (e["start_dt"] is None, e["start_dt"] or "", e["end_dt"] is None, e["end_dt"] or ""))
        assert (start, end) == (_parse(first["start_dt"]), _parse(first["end_dt"]))
        if start is not None and end is not None:
            expected = (end - start).days + 1
            assert got_supply[key] == (1 if expected == 0 else expected)


def _parse(text):
    if text is None or not text.isdigit() or len(text) not in (4, 6, 8) or text[:4] == "0000":
        return None
    padded = text + "0101"[: 8 - len(text)] if len(text) < 8 else text
    try:
        return dt.date(int(padded[:4]), int(padded[4:6]) or 1, int(padded[6:8]) or 1)
    except ValueError:
        return None


def test_ebgm_is_shrunk_between_prior_and_ratio(spark, source):
    rows = analytics.ebgm_signal_scores(spark, source).collect()
    assert rows
    for r in rows:
        assert r["eb05"] <= r["ebgm"] <= r["eb95"]
        assert r["ebgm"] > 0 and not math.isnan(r["ebgm"])
    well_known = max(rows, key=lambda r: r["expected"])
    assert abs(math.log(well_known["ebgm"] / well_known["rr"])) < 0.5
    strongest = max((r for r in rows if r["n"] == 1), key=lambda r: r["rr"])
    assert strongest["ebgm"] < strongest["rr"]


def test_added_domain_queries(spark, source, tables):
    drugs = {r["drug_exposure_id"]: r for r in tables["drug_exposure"]}
    obs = {r["observation_id"]: r for r in tables["observation"]}
    onset = defaultdict(list)
    for e in tables["fact_relationship"]:
        if e["relationship_concept_id"] == 45754811:
            d, o = drugs[e["fact_id_1"]], obs[e["fact_id_2"]]
            if d["drug_concept_id"] is not None and d["drug_exposure_start_date"] and o["observation_date"]:
                onset[d["drug_concept_id"]].append((o["observation_date"] - d["drug_exposure_start_date"]).days)
    got = _as_dict(analytics.time_to_onset_by_drug(spark, source), ["drug_concept_id"])
    assert set(k[0] for k in got) == set(onset)
    for d, days in onset.items():
        row = got[(d,)]
        assert (row["n_links"], row["n_negative"]) == (len(days), sum(1 for x in days if x < 0))
        v = sorted(days)
        ranks = [i + 1 for i, x in enumerate(v) if x == row["median_days"]]
        assert any(abs(k - 0.5 * len(v)) <= max(1, 0.01 * len(v)) for k in ranks)
    loc = {r["location_id"]: r["location_source_value"] for r in tables["location"]}
    country = defaultdict(set)
    for r in tables["person"]:
        if r["person_id"] is not None:
            country[r["person_id"]].add(loc.get(r["location_id"]))
    expected = defaultdict(set)
    for r in tables["drug_exposure"]:
        if r["drug_concept_id"] is not None and r["person_id"] in country:
            for c in country[r["person_id"]]:
                expected[(r["drug_concept_id"], c)].add(r["person_id"])
    got = {(r[0], r[1]): r[2] for r in analytics.exposed_persons_by_country(spark, source).collect()}
    assert got == {k: len(v) for k, v in expected.items()}
    reactions, outcomes = defaultdict(set), defaultdict(set)
    for r in tables["observation"]:
        if r["person_id"] is None:
            continue
        if r["qualifier_concept_id"] == 44788367 and r["observation_concept_id"] is not None:
            reactions[r["observation_concept_id"]].add(r["person_id"])
        if r["qualifier_concept_id"] == 44803440:
            outcomes[r["person_id"]].add(r["observation_source_value"])
    expected = {}
    for rc, persons in reactions.items():
        codes = Counter(c for p in persons for c in outcomes[p])
        for code, n in codes.items():
            expected[(rc, code)] = (len(persons), n)
    got = {(r[0], r[1]): (r[2], r[3]) for r in analytics.outcome_mix_by_reaction(spark, source).collect()}
    assert got == expected
