"""Reading inputs: declared schemas, extra columns carried through, load order derived when missing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pharmacdm.sources.inputs import input_row_counts, read_inputs, read_table


def test_declared_schemas_and_counts(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    tables = read_inputs(spark, source)
    assert len(tables) == 12
    assert dict(tables["demo"].dtypes)["_ingest_seq"] == "bigint"
    assert dict(tables["standard_combined_drug_mapping"].dtypes)["standard_concept_id"] == "int"
    counts = {r["table_name"]: r["row_count"] for r in input_row_counts(tables).collect()}
    for name, df in tables.items():
        assert counts[name] == spark.read.parquet(f"{source}/{name}.parquet").count()


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_load_order_derived_from_files(spark, workdir, fmt):
    rows = [(f"{i:04d}", f"{i // 3:03d}", str(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "primaryid string, caseid string, extra_note string")
    folder = f"{workdir}/src/demo" if fmt == "parquet" else f"{workdir}/src/demo.csv"
    first, second = df.filter("primaryid < '0015'"), df.filter("primaryid >= '0015'")
    writer = (lambda d, p: d.coalesce(1).write.parquet(p)) if fmt == "parquet" else (
        lambda d, p: d.coalesce(1).write.option("header", True).csv(p)
    )
    writer(first.orderBy("primaryid"), f"{folder}/part=a")
    writer(second.orderBy("primaryid"), f"{folder}/part=b")
    demo = read_table(spark, f"{workdir}/src", "demo")
    assert "extra_note" in demo.columns
    got = [r["primaryid"] for r in demo.orderBy("_ingest_seq").collect()]
    assert got == [r[0] for r in rows]
    assert demo.select(F.countDistinct("_ingest_seq")).first()[0] == 30


def test_unreadable_value_fails_the_job(spark, workdir):
    # A made-up mapping file whose concept id is not a number.
    rows = spark.createDataFrame([("1001", "1", "9001"), ("1002", "1", "abc")], "primaryid string, drug_seq string, standard_concept_id string")
    rows.coalesce(1).write.option("header", True).csv(f"{workdir}/bad/standard_combined_drug_mapping.csv")
    mapping = read_table(spark, f"{workdir}/bad", "standard_combined_drug_mapping")
    with pytest.raises(Exception):
        mapping.collect()
    with pytest.raises(Exception):
        input_row_counts({"mapping": mapping}).collect()
