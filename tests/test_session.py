"""Settings that a conversion relies on."""

from __future__ import annotations

import re

from pharmacdm.operators.relational import keep_survivors
from pharmacdm.plans.standardize import standardize_drug
from pharmacdm.schemas import INPUT_SCHEMAS
from pharmacdm.session import apply_recommended_conf


def test_report_ids_are_not_broadcast_by_file_size(spark, workdir):
    """A few compressed megabytes of ids are many times that in the driver's memory."""
    apply_recommended_conf(spark)
    ids = spark.range(300_000).selectExpr("cast(xxhash64(id) as string) as primaryid")
    ids.coalesce(1).write.parquet(f"{workdir}/cases")
    cases = spark.read.parquet(f"{workdir}/cases")
    plan = keep_survivors(cases, cases)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_drug_rows_are_dealt_out_once(spark):
    apply_recommended_conf(spark)
    drug = spark.createDataFrame([], INPUT_SCHEMAS["drug"]).hint("merge")
    cases = spark.createDataFrame([], INPUT_SCHEMAS["unique_all_case"]).hint("merge")
    mapping = spark.createDataFrame([], INPUT_SCHEMAS["standard_combined_drug_mapping"]).hint("merge")
    plan = standardize_drug(drug, cases, mapping)._jdf.queryExecution().executedPlan().toString()
    by_sequence = re.findall(r"Exchange hashpartitioning\(primaryid#\d+, drug_seq", plan)
    assert len(by_sequence) == 1  # that of the concepts, to be summarized


def test_a_task_gets_a_small_share_of_the_rows(spark, workdir):
    apply_recommended_conf(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(6_000_000).selectExpr("xxhash64(id) as a", "xxhash64(-id) as b").repartition("a")
        rows.write.parquet(f"{workdir}/rows")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(spark.read.parquet(f"{workdir}/rows").inputFiles()) > 5  # about 100 MB; two or more tasks of 64 MB before
