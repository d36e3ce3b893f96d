"""The fate of raw rows and the effect of optional rules, against the conversion itself."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pharmacdm.jobs import context
from pharmacdm.plans.reconcile import reconcile_input_rows


def _term(text):
    return text and text.strip(" ").upper()


def _expected_fates(inputs):
    """Rows per table and fate, by looking at one row after the other."""
    rows = {name: df.collect() for name, df in inputs.items()}
    survivors = {r.primaryid for r in rows["unique_all_case"]}
    keys = {
        "demo": lambda r: (r.primaryid,),
        "drug": lambda r: (r.primaryid, r.drug_seq if r.drug_seq is not None else ("row", r._ingest_seq)),
        "reac": lambda r: (r.primaryid, _term(r.pt)),
        "indi": lambda r: (r.primaryid, r.indi_drug_seq, _term(r.indi_pt)),
    }
    concepts = {name: defaultdict(set) for name in keys}
    for r in rows["standard_combined_drug_mapping"]:
        concepts["drug"][r.primaryid, r.drug_seq].add(r.standard_concept_id)
    for r in rows["standard_case_outcome"]:
        concepts["reac"][keys["reac"](r)].add(r.outcome_concept_id)
    for r in rows["standard_case_indication"]:
        concepts["indi"][keys["indi"](r)].update([r.snomed_indication_concept_id, r.indication_concept_id])
    found = Counter()
    for table, key in keys.items():
        seen = set()
        for r in sorted(rows[table], key=lambda r: -r._ingest_seq) if table in ("demo", "drug") else rows[table]:
            coded = concepts[table].get(key(r))
            if r.primaryid not in survivors:
                fate = "other_version"
            elif key(r) in seen:
                fate = "repeat"
            elif not (r.caseid or "").isdigit():
                fate = "no_person"
            elif coded is None and table in ("reac", "indi"):
                fate = "uncoded"
            elif table != "demo" and not (coded or set()) - {None}:
                fate = "no_concept"
            else:
                fate = "loaded"
            seen.add(key(r))
            found[table, fate] += 1
    return dict(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fates(spark, data_dir, folder):
    inputs = context.inputs(spark, f"{data_dir}/{folder}")
    found = {(r.table_name, r.fate): r.n_rows for r in reconcile_input_rows(inputs).collect()}
    assert found == _expected_fates(inputs)
