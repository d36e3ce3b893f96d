"""Analytics jobs over the staged CDM tables of the whole input and the standard demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharmacdm.jobs import context
from pharmacdm.jobs.standard import date_sql
from pharmacdm.plans.standardize import STANDARD_DEMO_SQL
from pharmacdm.plans import analytics as an
from pharmacdm.plans import drug_profiles, duplicates, pathways, signals


def _s(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    return context.staged(spark, source, *names)


def drug_reaction_pair_counts(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "drug_exposure", "observation")
    return an.drug_reaction_pair_counts(s["drug_exposure"], s["observation"])


def disproportionality_signals(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "drug_exposure", "observation")
    return an.disproportionality_signals(s["drug_exposure"], s["observation"])


def first_signal_quarter(spark: SparkSession, source: str) -> DataFrame:
    """The quarter in which each drug-reaction pair first became a signal."""
    standard, staged = context.layers(spark, source)
    return signals.first_signal_quarter(staged["drug_exposure"], staged["observation"], standard["standard_demo"])


def drug_interaction_signals(spark: SparkSession, source: str) -> DataFrame:
    """Reactions reported more often with two drugs together than with one of them."""
    s = _s(spark, source, "drug_exposure", "observation")
    return signals.drug_interaction_signals(s["drug_exposure"], s["observation"])


def similar_drug_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of drugs whose reactions stand out in the same way."""
    return drug_profiles.similar_drug_profiles(disproportionality_signals(spark, source))


def adjusted_death_odds_by_drug(spark: SparkSession, source: str) -> DataFrame:
    """Odds ratio of death per drug concept, weighed against all other drugs of a person."""
    s = _s(spark, source, "drug_exposure", "death")
    return drug_profiles.adjusted_death_odds(s["drug_exposure"], s["death"])


def treatment_pathways(spark: SparkSession, source: str) -> DataFrame:
    """Orders in which persons started the drugs for a condition."""
    s = _s(spark, source, "drug_exposure", "condition_occurrence")
    return pathways.treatment_pathways(s["drug_exposure"], s["condition_occurrence"])


def ebgm_signal_scores(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "drug_exposure", "observation")
    return an.ebgm_signal_scores(s["drug_exposure"], s["observation"])


def reports_per_quarter(spark: SparkSession, source: str) -> DataFrame:
    return an.reports_per_quarter(context.standard(spark, source)["standard_demo"])


def drug_exposure_summary(spark: SparkSession, source: str) -> DataFrame:
    return an.drug_exposure_summary(_s(spark, source, "drug_exposure")["drug_exposure"])


def age_sex_distribution(spark: SparkSession, source: str) -> DataFrame:
    return an.age_sex_distribution(_s(spark, source, "person")["person"])


def country_report_counts(spark: SparkSession, source: str) -> DataFrame:
    std = context.standard(spark, source)
    return an.country_report_counts(std["standard_demo"], context.inputs(spark, source)["standard_case_outcome_category"])


def top_reactions_per_drug(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "drug_exposure", "observation")
    return an.top_reactions_per_drug(s["drug_exposure"], s["observation"])


def death_count_by_drug(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "drug_exposure", "death")
    return an.death_count_by_drug(s["drug_exposure"], s["death"])


def serious_outcome_share_by_drug(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "drug_exposure", "observation")
    return an.serious_outcome_share_by_drug(s["drug_exposure"], s["observation"])


def case_version_history(spark: SparkSession, source: str) -> DataFrame:
    t = context.inputs(spark, source)
    return an.case_version_history(t["demo"], t["unique_all_case"])


def polypharmacy_distribution(spark: SparkSession, source: str) -> DataFrame:
    return an.polypharmacy_distribution(_s(spark, source, "drug_exposure")["drug_exposure"])


def indication_drug_counts(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "fact_relationship", "drug_exposure", "condition_occurrence")
    return an.indication_drug_counts(s["fact_relationship"], s["drug_exposure"], s["condition_occurrence"])


def days_supply_by_route(spark: SparkSession, source: str) -> DataFrame:
    return an.days_supply_by_route(_s(spark, source, "drug_exposure")["drug_exposure"])


def approx_distinct_persons_per_drug(spark: SparkSession, source: str) -> DataFrame:
    return an.approx_distinct_persons_per_drug(_s(spark, source, "drug_exposure")["drug_exposure"])


def approx_days_supply_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return an.approx_days_supply_quantiles(_s(spark, source, "drug_exposure")["drug_exposure"])


def approx_top_reactions(spark: SparkSession, source: str) -> DataFrame:
    return an.approx_top_reactions(_s(spark, source, "observation")["observation"])


def input_quality_report(spark: SparkSession, source: str) -> DataFrame:
    std = context.standard(spark, source)
    return an.input_quality_report(std["standard_demo"], std["standard_ther"], std["standard_drug"])


def time_to_onset_by_drug(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "fact_relationship", "drug_exposure", "observation")
    return an.time_to_onset_by_drug(s["fact_relationship"], s["drug_exposure"], s["observation"])


def exposed_persons_by_country(spark: SparkSession, source: str) -> DataFrame:
    s = _s(spark, source, "drug_exposure", "person", "location")
    return an.exposed_persons_by_country(s["drug_exposure"], s["person"], s["location"])


def reporter_country_by_drug(spark: SparkSession, source: str) -> DataFrame:
    """Exposed persons per drug concept and reporter country."""
    standard, staged = context.layers(spark, source)
    return an.reporter_country_by_drug(staged["drug_exposure"], standard["standard_demo"])


def find_duplicate_cases(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of reports that may describe one event under two case numbers."""
    standard = context.standard(spark, source)
    return duplicates.find_duplicate_cases(
        standard["standard_demo"], standard["standard_drug"], context.inputs(spark, source)["standard_case_outcome"]
    )


def outcome_mix_by_reaction(spark: SparkSession, source: str) -> DataFrame:
    return an.outcome_mix_by_reaction(_s(spark, source, "observation")["observation"])



# SQL (DuckDB) stating what reports_per_quarter returns, over the input tables.

REPORTS_PER_QUARTER_SQL = (
    "SELECT CASE WHEN d IS NOT NULL THEN CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) END AS quarter, "
    "count(DISTINCT primaryid) AS n_reports, count(DISTINCT caseid) AS n_cases "
    "FROM (SELECT primaryid, caseid, " + date_sql("fda_dt") + " AS d FROM (" + STANDARD_DEMO_SQL + ")) GROUP BY 1"
)
