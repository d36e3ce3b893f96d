"""The order in which persons started the drugs they took for a condition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def treatment_pathways(drug_exposure: DataFrame, condition_occurrence: DataFrame) -> DataFrame:
    """Persons per condition concept and order of first drug starts, with their share of the condition's persons.

    Takes staged tables.  A drug belongs to the conditions recorded as its own
    indications and counts once, at its earliest start for that condition.  In
    ``pathway`` drug concepts are joined by '>', or by '+' if they started on one
    day.  Exposures without a person, concept or start date take no part.
    """
    who = ["person_id", "condition_concept_id"]
    drugs = drug_exposure.select(
        "primaryid", "drug_seq", "person_id", "drug_concept_id", F.col("drug_exposure_start_date").alias("start")
    ).dropna()
    conditions = condition_occurrence.select("primaryid", F.col("indi_drug_seq").alias("drug_seq"), "condition_concept_id").dropna()
    starts = drugs.join(conditions, ["primaryid", "drug_seq"]).groupBy(*who, "drug_concept_id").agg(F.min("start").alias("start"))
    ordered = starts.groupBy(*who).agg(F.sort_array(F.collect_list(F.struct("start", "drug_concept_id"))).alias("drugs"))
    steps = F.transform(
        "drugs",
        lambda drug, i: F.concat(
            F.when(i == 0, "").when(F.get("drugs", i - 1)["start"] == drug["start"], "+").otherwise(">"),
            drug["drug_concept_id"].cast("string"),
        ),
    )
    pathways = (
        ordered.select("condition_concept_id", F.array_join(steps, "").alias("pathway"))
        .groupBy("condition_concept_id", "pathway")
        .agg(F.count(F.lit(1)).alias("n_persons"))
    )
    treated = ordered.groupBy("condition_concept_id").agg(F.count(F.lit(1)).alias("treated"))
    return pathways.join(treated, "condition_concept_id").select(
        "condition_concept_id", "pathway", "n_persons", (F.col("n_persons") / F.col("treated")).alias("share")
    )
