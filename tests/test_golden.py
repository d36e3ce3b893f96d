"""End-to-end conversion of two invented cases into an empty and into a filled target."""

from __future__ import annotations

import datetime as dt

import pytest

from pharmacdm.jobs import analytics, context
from pharmacdm.plans.load import CdmTarget
from tests.golden import golden_inputs

NULL_DATE = dt.date(1, 1, 1)


def rows(target: CdmTarget, name: str, columns: list[str], order: list[str] | None = None):
    df = target.table(name).select(*columns)
    return sorted(tuple(r) for r in df.collect()) if order is None else [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.mark.parametrize(
    "job, tables",
    [
        ("approx_top_reactions", ["observation"]),
        ("drug_interaction_signals", ["drug_exposure", "observation"]),
        ("adjusted_death_odds_by_drug", ["death", "drug_exposure"]),
    ],
)
def test_summaries_build_only_the_staged_tables_they_read(spark, workdir, job, tables):
    for name, df in golden_inputs(spark).items():
        df.write.parquet(f"{workdir}/{name}.parquet")
    getattr(analytics, job)(spark, workdir)
    alone = context.staged(spark, workdir, *tables)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(alone[tables[0]].inputFiles()[0]).getParent().getParent()
    stored = {f.getPath().getName() for f in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)}
    assert stored - {"therapy_by_drug"} == set(tables)
    whole = context.layers(spark, workdir)[1]
    for name in tables:
        assert sorted(map(str, alone[name].collect())) == sorted(map(str, whole[name].collect()))
