"""Building drug exposures."""

from __future__ import annotations

from pyspark.sql import functions as F

from pharmacdm.plans import transform
from tests.golden import frame


def test_exposures_are_numbered_without_copies_of_their_texts(spark, monkeypatch):
    """The sort moves every row, so it holds each text once."""
    sorted_rows = []

    def numbered(rows, order, name):
        sorted_rows.append(rows)
        return rows.withColumn(name, F.lit(1))

    monkeypatch.setattr(transform, "assign_dense_ids", numbered)
    columns = ["primaryid", "caseid", "drug_seq", "drugname", "route", "lot_num", "dose_unit", "_ingest_seq"]
    drug = frame(spark, "drug", columns, [("11", "1", "1", "MADE-UP DRUG", "Oral", "LOT 1", "MG", 1)]).withColumn("standard_concept_id", F.lit(7))
    therapy = transform.therapy_by_drug(frame(spark, "ther", ["primaryid", "dsg_drug_seq"], [("11", "1")]))
    transform.build_drug_exposure(drug, therapy)
    values = list(sorted_rows[0].first())
    assert [values.count(text) for text in ("MADE-UP DRUG", "Oral", "LOT 1", "MG")] == [1, 1, 1, 1]
