"""Fact relationships: drug-reaction and drug-indication links, each in both directions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmacdm.functions import vocab
from pharmacdm.operators.relational import both_directions, skew_safe_join
from pharmacdm.options import DEFAULT, Options


def link_drug_reactions(
    drug_exposure: DataFrame, observation: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Every drug exposure paired with every reaction observation of the same person.

    The drug's role is ignored and pairs are not de-duplicated; outcome
    observations and NULL persons take no part.  A person with very many
    drugs or reactions is spread over tasks (see ``skew_safe_join``).
    """
    drugs = drug_exposure.filter(F.col("person_id").isNotNull()).select(*by, "person_id", "drug_exposure_id")
    reactions = observation.filter(
        (F.col("qualifier_concept_id") == vocab.REACTION_QUALIFIER) & F.col("person_id").isNotNull()
    ).select(*by, "person_id", "observation_id")
    pairs = skew_safe_join(drugs, reactions, [*by, "person_id"], "drug_exposure_id", "observation_id")
    d, o = F.col("drug_exposure_id"), F.col("observation_id")
    return both_directions(
        pairs,
        [F.lit(vocab.DOMAIN_DRUG), d, F.lit(vocab.DOMAIN_OBSERVATION), o, F.lit(vocab.DRUG_TO_REACTION)],
        [F.lit(vocab.DOMAIN_OBSERVATION), o, F.lit(vocab.DOMAIN_DRUG), d, F.lit(vocab.REACTION_TO_DRUG)],
        by,
    )


def link_drug_indications(
    drug_exposure: DataFrame,
    condition: DataFrame,
    options: Options = DEFAULT,
    by: Sequence[str] = (),
    flag_unlinked: bool = False,
) -> DataFrame:
    """Each drug exposure paired with the conditions recorded as its own indications.

    Pairs match on report and drug sequence, so colliding concatenated keys do
    not pair (``join_on_source_key`` joins on the concatenated key instead).
    ``flag_unlinked`` adds ``unlinked``: whether either row lacks a person.
    """
    no_person = F.col("person_id").isNull() if flag_unlinked else F.lit(False)
    drug_exposure = drug_exposure.withColumn("_no_drug_person", no_person)
    condition = condition.withColumn("_no_condition_person", no_person)
    if options.join_on_source_key:
        drugs = drug_exposure.select(*by, F.col("drug_exposure_source_id").alias("_key"), "drug_exposure_id", "_no_drug_person")
        conds = condition.select(*by, F.col("condition_occurrence_source_id").alias("_key"), "condition_occurrence_id", "_no_condition_person")
        pairs = drugs.join(conds, [*by, "_key"])
    else:
        drugs = drug_exposure.select(*by, "primaryid", "drug_seq", "drug_exposure_id", "_no_drug_person")
        conds = condition.select(*by, "primaryid", F.col("indi_drug_seq").alias("drug_seq"), "condition_occurrence_id", "_no_condition_person")
        pairs = drugs.join(conds, [*by, "primaryid", "drug_seq"])
    pairs = pairs.withColumn("unlinked", F.col("_no_drug_person") | F.col("_no_condition_person"))
    d, c = F.col("drug_exposure_id"), F.col("condition_occurrence_id")
    return both_directions(
        pairs,
        [F.lit(vocab.DOMAIN_DRUG), d, F.lit(vocab.DOMAIN_CONDITION), c, F.lit(vocab.DRUG_TO_INDICATION)],
        [F.lit(vocab.DOMAIN_CONDITION), c, F.lit(vocab.DOMAIN_DRUG), d, F.lit(vocab.INDICATION_TO_DRUG)],
        [*by, "unlinked"] if flag_unlinked else by,
    )


def build_fact_relationship(
    drug_exposure: DataFrame,
    observation: DataFrame,
    condition: DataFrame,
    options: Options = DEFAULT,
    by: Sequence[str] = (),
) -> DataFrame:
    """All links; ``unlinked`` marks those with a row that has no person, which a load rejects."""
    reactions = link_drug_reactions(drug_exposure, observation, by=by).withColumn("unlinked", F.lit(False))
    return reactions.unionByName(link_drug_indications(drug_exposure, condition, options, by, flag_unlinked=True))
