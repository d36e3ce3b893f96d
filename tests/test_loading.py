"""Loading batches with rejected rows, into targets that other tools filled, and again after a repair."""

from __future__ import annotations
from pharmacdm.plans.load import CdmTarget
from pharmacdm.schemas import CDM_SCHEMAS


def test_ids_continue_in_a_table_without_batches(spark, workdir):
    target = CdmTarget(spark, f"{workdir}/target")
    row = tuple(7 if f.name == "location_id" else None for f in CDM_SCHEMAS["location"].fields)
    spark.createDataFrame([row], CDM_SCHEMAS["location"]).write.parquet(target.path("location"))
    assert target.offsets("A")["location"] == 7
