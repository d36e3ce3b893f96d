"""Hot keys: salted joins, latest-row selection and dense ids give exact results when one key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from pharmacdm.operators.relational import assign_dense_ids, latest_per_key, skew_safe_join


def _rows(spark, n=3000):
    # Person 7 holds a third of all rows.
    return spark.range(n).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 101).alias("person_id"),
        (F.col("id") * 7919 % 1000).alias("seq"),
    )


def test_salted_join_equals_plain_join(spark):
    many, few = _rows(spark), _rows(spark, 600)
    for left, right in ((many, few), (few, many), (many, many.filter("person_id <> 7"))):
        left = left.select("person_id", F.col("row_id").alias("drug_id"))
        right = right.select("person_id", F.col("row_id").alias("obs_id"))
        plain = left.join(right, "person_id").select("person_id", "drug_id", "obs_id")
        salted = skew_safe_join(left, right, ["person_id"], "drug_id", "obs_id", part_rows=50).select(plain.columns)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain).isEmpty()


@pytest.mark.parametrize("drugs, reactions", [(400, 3), (3, 400), (400, 300)])
def test_hot_key_is_spread_over_partitions(spark, drugs, reactions):
    left = spark.range(drugs).select(F.lit(7).alias("person_id"), F.col("id").alias("drug_id"))
    right = spark.range(reactions).select(F.lit(7).alias("person_id"), F.col("id").alias("obs_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = skew_safe_join(left, right, ["person_id"], "drug_id", "obs_id", part_rows=50)
        sizes = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == drugs * reactions
    assert len(sizes) > 1


def test_salted_join_sorts_each_side_once(spark):
    left, right = _rows(spark).withColumnRenamed("row_id", "drug_id"), _rows(spark).withColumnRenamed("row_id", "obs_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew_safe_join(left.drop("seq"), right.drop("seq"), ["person_id"], "drug_id", "obs_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # For either side a join counts the parts of each key, and one makes the pairs.
    assert plan.count("SortMergeJoin") == 3


def test_latest_row_with_hot_key(spark):
    rows = _rows(spark)
    got = {r["person_id"]: r["seq"] for r in latest_per_key(rows, ["person_id"], "seq").collect()}
    expected = {r[0]: r[1] for r in rows.groupBy("person_id").agg(F.max("seq")).collect()}
    assert got == expected


def test_dense_ids_with_hot_key(spark):
    rows = _rows(spark).repartition(5)
    ids = assign_dense_ids(rows, ["person_id", "seq", "row_id"], "dense_id")
    w = Window.orderBy("person_id", "seq", "row_id")
    expected = {r["row_id"]: r["rn"] for r in rows.withColumn("rn", F.row_number().over(w)).collect()}
    assert {r["row_id"]: r["dense_id"] for r in ids.collect()} == expected
