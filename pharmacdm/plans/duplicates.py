"""Reports filed under different case numbers that may describe the same event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmacdm.functions import rules
from pharmacdm.operators.relational import skew_safe_join


def find_duplicate_cases(standard_demo: DataFrame, standard_drug: DataFrame, case_outcome: DataFrame) -> DataFrame:
    """Pairs of reports of different cases with one event day, one sex, and a drug and a reaction in common.

    Reports meet under every drug and reaction that they share, so no two reports are
    compared that have nothing in common; a day with very many reports of a common drug and
    reaction is spread over tasks (see ``skew_safe_join``).  As each shared drug
    comes with each shared reaction, the distinct ones of a pair are its shared sets.
    Returns primaryid_1 < primaryid_2, shared_drugs, shared_reactions and similarity: what
    they share of all drugs and reactions that either has.
    """
    day = rules.parse_report_date(F.col("event_dt"))
    reports = standard_demo.filter((F.date_format(day, "yyyyMMdd") == F.col("event_dt")) & F.col("sex").isNotNull() & F.col("caseid").isNotNull())
    reports = reports.select("primaryid", "caseid", "event_dt", "sex").distinct()
    drugs = standard_drug.select("primaryid", F.col("standard_concept_id").alias("drug")).filter("drug is not null").distinct()
    reactions = case_outcome.select("primaryid", F.col("outcome_concept_id").alias("reaction")).filter("reaction is not null").distinct()
    sizes = drugs.groupBy("primaryid").agg(F.count("*").alias("n_drugs")).join(
        reactions.groupBy("primaryid").agg(F.count("*").alias("n_reactions")), "primaryid"
    )
    sized = reports.join(sizes.select("primaryid", (F.col("n_drugs") + F.col("n_reactions")).alias("n")), "primaryid")
    described = sized.join(drugs, "primaryid").join(reactions, "primaryid")
    keys = ["event_dt", "sex", "drug", "reaction"]

    def side(number: int) -> DataFrame:
        return described.select(*keys, *(F.col(c).alias(f"{c}_{number}") for c in ("primaryid", "caseid", "n")))

    met = skew_safe_join(side(1), side(2), keys, "primaryid_1", "primaryid_2").filter("primaryid_1 < primaryid_2 and caseid_1 <> caseid_2")
    pairs = met.groupBy("primaryid_1", "primaryid_2").agg(
        F.size(F.collect_set("drug")).cast("bigint").alias("shared_drugs"),
        F.size(F.collect_set("reaction")).cast("bigint").alias("shared_reactions"),
        F.max(F.col("n_1") + F.col("n_2")).alias("both"),
    )
    shared = F.col("shared_drugs") + F.col("shared_reactions")
    return pairs.select("primaryid_1", "primaryid_2", "shared_drugs", "shared_reactions", (shared / (F.col("both") - shared)).alias("similarity"))
