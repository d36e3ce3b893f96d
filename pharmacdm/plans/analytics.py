"""Pharmacovigilance analytics over staged CDM tables and standard demographics.

Counts are taken over persons (cases): a person *has* a drug when one of its
drug exposures carries the drug concept, and a reaction when one of its
reaction observations carries the reaction concept.  Everything is a chain of
map-side combined aggregations and joins on low-cardinality keys; no step
gathers a person, drug or pair group into one task.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmacdm.functions import rules, vocab
from pharmacdm.options import DEFAULT, Options
from pharmacdm.plans.standardize import STANDARD_DEMO_SQL
from pharmacdm.plans.transform import with_duration_fields


def person_drugs(drug_exposure: DataFrame) -> DataFrame:
    """(person_id, drug_concept_id, n_exposures) for exposures with both set."""
    return (
        drug_exposure.filter(F.col("person_id").isNotNull() & F.col("drug_concept_id").isNotNull())
        .groupBy("person_id", "drug_concept_id")
        .agg(F.count(F.lit(1)).alias("n_exposures"))
    )


def person_reactions(observation: DataFrame) -> DataFrame:
    """(person_id, reaction_concept_id, n_observations) for reaction observations with both set."""
    return (
        observation.filter(
            (F.col("qualifier_concept_id") == vocab.REACTION_QUALIFIER)
            & F.col("person_id").isNotNull()
            & F.col("observation_concept_id").isNotNull()
        )
        .groupBy("person_id", F.col("observation_concept_id").alias("reaction_concept_id"))
        .agg(F.count(F.lit(1)).alias("n_observations"))
    )


def drug_reaction_pair_counts(drug_exposure: DataFrame, observation: DataFrame) -> DataFrame:
    """Persons and drug-to-reaction links per (drug concept, reaction concept).

    Every drug exposure links to every reaction observation of its person, so
    the links of a pair are the sum over its persons of exposures times
    observations; that is computed from per-person counts instead of joining
    the much larger edge table.
    """
    pairs = person_drugs(drug_exposure).join(person_reactions(observation), "person_id")
    return pairs.groupBy("drug_concept_id", "reaction_concept_id").agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.sum(F.col("n_exposures") * F.col("n_observations")).cast("bigint").alias("n_links"),
    )


def _contingency(drug_exposure: DataFrame, observation: DataFrame) -> DataFrame:
    """a, b, c, d of every reported pair, over persons with at least one drug and one reaction."""
    drugs = person_drugs(drug_exposure).select("person_id", "drug_concept_id")
    reactions = person_reactions(observation).select("person_id", "reaction_concept_id")
    population = drugs.select("person_id").distinct().join(reactions.select("person_id").distinct(), "person_id")
    drugs = drugs.join(population, "person_id", "left_semi")
    reactions = reactions.join(population, "person_id", "left_semi")
    n_total = population.count()
    per_drug = drugs.groupBy("drug_concept_id").agg(F.count(F.lit(1)).alias("n_drug"))
    per_reaction = reactions.groupBy("reaction_concept_id").agg(F.count(F.lit(1)).alias("n_reaction"))
    a = drugs.join(reactions, "person_id").groupBy("drug_concept_id", "reaction_concept_id").agg(
        F.count(F.lit(1)).alias("a")
    )
    table = a.join(per_drug, "drug_concept_id").join(per_reaction, "reaction_concept_id").withColumn(
        "n_total", F.lit(n_total).cast("bigint")
    )
    return table.select(
        "drug_concept_id",
        "reaction_concept_id",
        F.col("a").cast("bigint").alias("a"),
        (F.col("n_drug") - F.col("a")).cast("bigint").alias("b"),
        (F.col("n_reaction") - F.col("a")).cast("bigint").alias("c"),
        (F.col("n_total") - F.col("n_drug") - F.col("n_reaction") + F.col("a")).cast("bigint").alias("d"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def disproportionality_signals(drug_exposure: DataFrame, observation: DataFrame, min_persons: int = 3) -> DataFrame:
    """Proportional reporting ratio and reporting odds ratio of every pair with a >= ``min_persons``."""
    t = _contingency(drug_exposure, observation).filter(F.col("a") >= min_persons)
    a, b, c, d = (F.col(x) for x in "abcd")
    prr = F.when((a + b != 0) & (c != 0) & (c + d != 0), _ratio(a, a + b) / _ratio(c, c + d))
    ror = F.when((b != 0) & (c != 0), (a.cast("double") * d.cast("double")) / (b.cast("double") * c.cast("double")))
    return t.select("drug_concept_id", "reaction_concept_id", "a", "b", "c", "d", prr.alias("prr"), ror.alias("ror"))


def _digamma(x: Column) -> Column:
    """Digamma function: six recurrence steps, then the asymptotic series (error below 1e-10)."""
    shift = F.lit(0.0)
    for k in range(6):
        shift = shift + F.lit(1.0) / (x + k)
    y = x + 6
    series = F.log(y) - F.lit(0.5) / y - F.lit(1 / 12) / (y * y) + F.lit(1 / 120) / F.pow(y, 4) - F.lit(1 / 252) / F.pow(y, 6)
    return series - shift


def _gamma_quantile(shape: Column, rate: Column, z: float) -> Column:
    """Quantile of a gamma distribution by the Wilson-Hilferty cube-root approximation."""
    k = shape
    cube = F.pow(F.greatest(F.lit(0.0), F.lit(1.0) - F.lit(1.0) / (9 * k) + F.lit(z) * F.sqrt(F.lit(1.0) / (9 * k))), 3)
    return k * cube / rate


def fit_rate_prior(pairs: DataFrame) -> tuple[float, float]:
    """Shape and rate of the gamma prior that makes the counts ``n`` at their ``expected`` values likeliest.

    Only pairs with n > 0 are reported, so the likelihood is that of a count
    known not to be zero.  Pairs are first summed up by n and expected count, in
    steps of about 5%, so the search on the driver works on a short table.
    """
    steps = pairs.groupBy(
        F.when(F.col("n") < 50, F.col("n")).otherwise(-F.round(F.log("n") * 20)).alias("_n"), F.round(F.log("expected") * 20).alias("_e")
    ).agg(F.count(F.lit(1)).alias("w"), F.avg("n").alias("n"), F.avg("expected").alias("e")).collect()
    cells = [(r["w"], r["n"], r["e"]) for r in steps]

    def likelihood(log_alpha: float, log_beta: float) -> float:
        alpha, beta = math.exp(log_alpha), math.exp(log_beta)
        total = 0.0
        for w, n, e in cells:
            none = alpha * math.log(beta / (beta + e))
            total += w * (math.lgamma(alpha + n) - math.lgamma(alpha) + none + n * math.log(e / (beta + e)) - math.log(-math.expm1(none)))
        return total

    best, step = (0.0, 0.0), 1.0
    at = likelihood(*best)
    while step > 0.005:
        around = [(best[0] + i * step, best[1] + j * step) for i in (-1, 0, 1) for j in (-1, 0, 1) if (i or j)]
        # Beyond e**-7 and e**7 the prior no longer changes in a way that the counts could tell.
        found = max(((likelihood(*x), x) for x in around if max(map(abs, x)) <= 7), default=(at, best))
        if found[0] > at:
            at, best = found
        else:
            step /= 2
    return math.exp(best[0]), math.exp(best[1])


def ebgm_signal_scores(drug_exposure: DataFrame, observation: DataFrame) -> DataFrame:
    """Empirical Bayes geometric mean (gamma-Poisson shrinker) of every reported pair.

    For a pair with n persons and expected count E = n_drug * n_reaction / N,
    the relative reporting rate has a gamma prior fitted to all reported pairs
    by :func:`fit_rate_prior`.  The posterior is
    Gamma(alpha + n, beta + E); ``ebgm`` is the exponential of its mean log and
    ``eb05``/``eb95`` its 5% and 95% quantiles.  Pairs with few persons are pulled
    toward the prior mean, so rare pairs no longer dominate the ranking.
    """
    t = _contingency(drug_exposure, observation)
    n_total = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    scored = t.select(
        "drug_concept_id",
        "reaction_concept_id",
        F.col("a").alias("n"),
        ((F.col("a") + F.col("b")).cast("double") * (F.col("a") + F.col("c")).cast("double") / n_total.cast("double")).alias("expected"),
    ).withColumn("rr", F.col("n") / F.col("expected"))
    alpha, beta = fit_rate_prior(scored)
    post = scored
    shape = F.lit(alpha) + F.col("n")
    rate = F.lit(beta) + F.col("expected")
    z = 1.6448536269514722
    return post.select(
        "drug_concept_id",
        "reaction_concept_id",
        F.col("n").cast("bigint").alias("n"),
        "expected",
        "rr",
        F.exp(_digamma(shape) - F.log(rate)).alias("ebgm"),
        _gamma_quantile(shape, rate, -z).alias("eb05"),
        _gamma_quantile(shape, rate, z).alias("eb95"),
    )


def quarter_of(text: Column) -> Column:
    """'YYYYQn' of full or partial yyyyMMdd text, NULL when unreadable."""
    d = rules.parse_report_date(text)
    return F.when(d.isNotNull(), F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")))


def reports_per_quarter(demo: DataFrame) -> DataFrame:
    """Surviving reports and cases per quarter of FDA receipt.

    Standard demographics hold one row per report, so reports are counted as
    rows and only cases need a distinct count (one distinct aggregate, no
    row expansion).
    """
    return demo.groupBy(quarter_of(F.col("fda_dt")).alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.countDistinct("caseid").alias("n_cases")
    )


def drug_exposure_summary(drug_exposure: DataFrame) -> DataFrame:
    return (
        drug_exposure.filter(F.col("drug_concept_id").isNotNull())
        .groupBy("drug_concept_id")
        .agg(
            F.count(F.lit(1)).alias("n_exposures"),
            F.countDistinct("person_id").alias("n_persons"),
            F.avg("days_supply").alias("avg_days_supply"),
            F.min("drug_exposure_start_date").alias("first_start"),
        )
    )


def age_sex_distribution(person: DataFrame) -> DataFrame:
    decade = (F.floor(F.col("year_of_birth") / 10) * 10).cast("int")
    return (
        person.filter(F.col("person_id").isNotNull())
        .groupBy("gender_concept_id", decade.alias("birth_decade"))
        .agg(F.countDistinct("person_id").alias("n_persons"))
    )


def country_report_counts(demo: DataFrame, outcome_category: DataFrame) -> DataFrame:
    """Surviving reports, cases and death reports per occurrence country.

    Standard demographics hold one row per report and the death flag is
    reduced to one row per report first, so reports and death reports are
    plain counts; only cases need a distinct count.
    """
    deaths = outcome_category.filter(F.col("outc_code") == "DE").select("primaryid").distinct().withColumn("_dead", F.lit(1))
    flagged = demo.join(deaths, "primaryid", "left")
    return flagged.groupBy("occr_country").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.countDistinct("caseid").alias("n_cases"),
        F.coalesce(F.sum("_dead"), F.lit(0)).cast("bigint").alias("n_death_reports"),
    )


def top_reactions_per_drug(drug_exposure: DataFrame, observation: DataFrame, k: int = 10) -> DataFrame:
    """Each drug's ``k`` reaction concepts reported by most persons (ties: smaller concept first)."""
    pairs = person_drugs(drug_exposure).select("person_id", "drug_concept_id").join(
        person_reactions(observation).select("person_id", "reaction_concept_id"), "person_id"
    )
    counts = pairs.groupBy("drug_concept_id", "reaction_concept_id").agg(F.count(F.lit(1)).alias("n_persons"))
    w = Window.partitionBy("drug_concept_id").orderBy(F.col("n_persons").desc(), F.col("reaction_concept_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("drug_concept_id", F.col("rank").cast("int"), "reaction_concept_id", F.col("n_persons").cast("bigint"))


def _exposed(drug_exposure: DataFrame) -> DataFrame:
    return (
        drug_exposure.filter(F.col("drug_concept_id").isNotNull() & F.col("person_id").isNotNull())
        .select("drug_concept_id", "person_id")
        .distinct()
    )


def death_count_by_drug(drug_exposure: DataFrame, death: DataFrame) -> DataFrame:
    dead = death.filter(F.col("person_id").isNotNull()).select("person_id").distinct().withColumn("_dead", F.lit(1))
    exposed = _exposed(drug_exposure)
    all_drugs = drug_exposure.filter(F.col("drug_concept_id").isNotNull()).select("drug_concept_id").distinct()
    counts = exposed.join(dead, "person_id", "left").groupBy("drug_concept_id").agg(
        F.count(F.lit(1)).alias("n_persons"), F.coalesce(F.sum("_dead"), F.lit(0)).cast("bigint").alias("n_dead")
    )
    return all_drugs.join(counts, "drug_concept_id", "left").select(
        "drug_concept_id",
        F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons"),
        F.coalesce("n_dead", F.lit(0)).cast("bigint").alias("n_dead"),
    )


def serious_outcome_share_by_drug(drug_exposure: DataFrame, observation: DataFrame) -> DataFrame:
    serious = (
        observation.filter(
            (F.col("qualifier_concept_id") == vocab.OUTCOME_QUALIFIER)
            & F.col("observation_source_value").isin(*vocab.SERIOUS_OUTCOME_CODES)
            & F.col("person_id").isNotNull()
        )
        .select("person_id")
        .distinct()
        .withColumn("_serious", F.lit(1))
    )
    all_drugs = drug_exposure.filter(F.col("drug_concept_id").isNotNull()).select("drug_concept_id").distinct()
    counts = _exposed(drug_exposure).join(serious, "person_id", "left").groupBy("drug_concept_id").agg(
        F.count(F.lit(1)).alias("n_persons"), F.coalesce(F.sum("_serious"), F.lit(0)).cast("bigint").alias("n_serious")
    )
    out = all_drugs.join(counts, "drug_concept_id", "left").select(
        "drug_concept_id",
        F.coalesce("n_persons", F.lit(0)).cast("bigint").alias("n_persons"),
        F.coalesce("n_serious", F.lit(0)).cast("bigint").alias("n_serious"),
    )
    return out.withColumn("share", _ratio(F.col("n_serious"), F.col("n_persons")))


def case_version_history(demo: DataFrame, cases: DataFrame) -> DataFrame:
    """Per case: report versions, rows, the last-loaded report and the surviving one."""
    per_case = demo.filter(F.col("caseid").isNotNull()).groupBy("caseid").agg(
        F.countDistinct("primaryid").alias("n_reports"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max_by("primaryid", "_ingest_seq").alias("latest_primaryid"),
    )
    survivors = cases.groupBy("caseid").agg(F.min("primaryid").alias("survivor_primaryid"))
    return per_case.join(survivors, "caseid", "left")


def polypharmacy_distribution(drug_exposure: DataFrame) -> DataFrame:
    per_person = drug_exposure.filter(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.countDistinct("drug_concept_id").cast("bigint").alias("n_drugs")
    )
    return per_person.groupBy("n_drugs").agg(F.count(F.lit(1)).alias("n_persons"))


def indication_drug_counts(fact_relationship: DataFrame, drug_exposure: DataFrame, condition: DataFrame) -> DataFrame:
    edges = fact_relationship.filter(F.col("relationship_concept_id") == vocab.DRUG_TO_INDICATION).select(
        F.col("fact_id_1").alias("drug_exposure_id"), F.col("fact_id_2").alias("condition_occurrence_id")
    )
    drugs = drug_exposure.select("drug_exposure_id", "drug_concept_id", "person_id")
    conds = condition.select("condition_occurrence_id", "condition_concept_id")
    joined = edges.join(drugs, "drug_exposure_id").join(conds, "condition_occurrence_id")
    return joined.groupBy("condition_concept_id", "drug_concept_id").agg(
        F.count(F.lit(1)).alias("n_links"), F.countDistinct("person_id").alias("n_persons")
    )


def days_supply_by_route(drug_exposure: DataFrame) -> DataFrame:
    return drug_exposure.groupBy("route_concept_id").agg(
        F.count(F.lit(1)).alias("n_exposures"),
        F.count("days_supply").alias("n_with_supply"),
        F.min("days_supply").alias("min_days"),
        F.max("days_supply").alias("max_days"),
        F.avg("days_supply").alias("avg_days"),
    )


def approx_distinct_persons_per_drug(drug_exposure: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct exposed persons per drug by HyperLogLog++ (relative standard deviation ``rsd``).

    Sketches merge map-side, so a drug taken by a large share of persons costs
    one small sketch per task instead of a shuffle of its person ids.
    """
    return (
        drug_exposure.filter(F.col("drug_concept_id").isNotNull())
        .groupBy("drug_concept_id")
        .agg(F.approx_count_distinct("person_id", rsd).cast("bigint").alias("n_persons_est"))
    )


def approx_days_supply_quantiles(drug_exposure: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of days supply per route, from mergeable quantile sketches.

    ``accuracy`` bounds the rank error by n / accuracy.
    """
    q = F.percentile_approx("days_supply", [0.5, 0.9], accuracy)
    return (
        drug_exposure.filter(F.col("days_supply").isNotNull())
        .groupBy("route_concept_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("route_concept_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def approx_top_reactions(observation: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` reaction concepts with the most reaction observations.

    Counts are combined map-side per concept, so their cost is that of a
    heavy-hitter sketch while being exact (well inside the allowed error);
    the top ``k`` is taken with a distributed top-k, not a full sort.
    """
    counts = (
        observation.filter(
            (F.col("qualifier_concept_id") == vocab.REACTION_QUALIFIER) & F.col("observation_concept_id").isNotNull()
        )
        .groupBy("observation_concept_id")
        .agg(F.count(F.lit(1)).alias("n_est"))
    )
    top = counts.orderBy(F.col("n_est").desc(), F.col("observation_concept_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_est").desc(), F.col("observation_concept_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "observation_concept_id", F.col("n_est").cast("bigint"))


def input_quality_report(demo: DataFrame, ther: DataFrame, drug: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """Per cleaning rule: non-null raw values checked and those the rule turned into NULL.

    One aggregation pass per standard table, each giving every rule's two counts.
    """

    def rule(name: str, raw: Column, derived: Column) -> list[Column]:
        checked = F.sum(raw.isNotNull().cast("bigint")).alias(f"{name}__checked")
        rejected = F.sum((raw.isNotNull() & derived.isNull()).cast("bigint")).alias(f"{name}__rejected")
        return [checked, rejected]

    demo_rules = {
        "age": (F.col("age"), rules.clean_age(F.col("age"))),
        "event_date": (F.col("event_dt"), rules.parse_report_date(rules.repair_event_date(F.col("event_dt"), options))),
        "weight": (F.col("wt"), rules.clean_weight(F.col("wt"))),
        "gender": (F.col("sex"), vocab.map_gender(F.col("sex"))),
        "person_id": (F.col("caseid"), rules.as_long(F.col("caseid"))),
    }
    t = with_duration_fields(ther, options)
    ther_rules = {
        "therapy_start": (F.col("start_dt"), rules.parse_report_date(F.col("start_dt"))),
        "therapy_end": (F.col("end_dt"), rules.parse_report_date(F.col("end_dt"))),
        "duration_days": (F.col("dur"), F.col("dur_days")),
    }
    drug_rules = {"route": (F.col("route"), vocab.map_route(F.col("route"), options))}
    parts = []
    for df, spec in ((demo, demo_rules), (t, ther_rules), (drug, drug_rules)):
        aggs = [c for name, (raw, derived) in spec.items() for c in rule(name, raw, derived)]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{n}', `{n}__checked`, `{n}__rejected`" for n in spec)
        parts.append(wide.selectExpr(f"stack({len(spec)}, {stack}) as (rule, checked, rejected)"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("rule", F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
                      F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))



def time_to_onset_by_drug(
    fact_relationship: DataFrame, drug_exposure: DataFrame, observation: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Days from drug start to reaction date over every drug-to-reaction link, per drug concept.

    Links with either date missing are left out; negative onsets (a reaction
    dated before the drug started) are kept and counted apart.  Quartiles come
    from mergeable quantile sketches (rank error n / ``accuracy``).
    """
    edges = fact_relationship.filter(F.col("relationship_concept_id") == vocab.DRUG_TO_REACTION).select(
        F.col("fact_id_1").alias("drug_exposure_id"), F.col("fact_id_2").alias("observation_id")
    )
    drugs = drug_exposure.filter(F.col("drug_concept_id").isNotNull()).select(
        "drug_exposure_id", "drug_concept_id", "drug_exposure_start_date"
    )
    dates = observation.select("observation_id", "observation_date")
    onset = (
        edges.join(drugs, "drug_exposure_id")
        .join(dates, "observation_id")
        .filter(F.col("drug_exposure_start_date").isNotNull() & F.col("observation_date").isNotNull())
        .select("drug_concept_id", F.datediff("observation_date", "drug_exposure_start_date").alias("days"))
    )
    q = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    return (
        onset.groupBy("drug_concept_id")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.sum((F.col("days") < 0).cast("bigint")).alias("n_negative"),
            q.alias("_q"),
        )
        .select(
            "drug_concept_id",
            "n_links",
            "n_negative",
            F.col("_q")[0].cast("int").alias("p25_days"),
            F.col("_q")[1].cast("int").alias("median_days"),
            F.col("_q")[2].cast("int").alias("p75_days"),
        )
    )


def exposed_persons_by_country(drug_exposure: DataFrame, person: DataFrame, location: DataFrame) -> DataFrame:
    """Distinct exposed persons per drug concept and occurrence country (NULL country its own group)."""
    countries = person.filter(F.col("person_id").isNotNull()).join(
        location.select("location_id", F.col("location_source_value").alias("occr_country")), "location_id", "left"
    )
    per_person = countries.select("person_id", "occr_country").distinct()
    return (
        _exposed(drug_exposure)
        .join(per_person, "person_id")
        .groupBy("drug_concept_id", "occr_country")
        .agg(F.countDistinct("person_id").alias("n_persons"))
    )


def reporter_country_by_drug(drug_exposure: DataFrame, standard_demo: DataFrame) -> DataFrame:
    """Distinct exposed persons per drug concept and reporter country, which shows who reports a signal.

    A person with reports from several countries counts under each; NULL is a
    country of its own and also takes persons without a report row.
    """
    countries = standard_demo.select(rules.as_long(F.col("caseid")).alias("person_id"), "reporter_country").distinct()
    persons = _exposed(drug_exposure).select("person_id", "drug_concept_id").distinct()
    return persons.join(countries, "person_id", "left").groupBy("drug_concept_id", "reporter_country").agg(F.count(F.lit(1)).alias("n_persons"))


def outcome_mix_by_reaction(observation: DataFrame) -> DataFrame:
    """For each reaction concept: persons with it, and how many of them had each outcome code.

    One row per (reaction_concept_id, outcome code) with n_persons (persons with
    the reaction), n_with_outcome and their share.  Outcome codes are the
    coded outcomes of the same persons.
    """
    reactions = person_reactions(observation).select("person_id", "reaction_concept_id")
    outcomes = (
        observation.filter(
            (F.col("qualifier_concept_id") == vocab.OUTCOME_QUALIFIER) & F.col("person_id").isNotNull()
        )
        .select("person_id", F.col("observation_source_value").alias("outc_code"))
        .distinct()
    )
    totals = reactions.groupBy("reaction_concept_id").agg(F.count(F.lit(1)).alias("n_persons"))
    mix = reactions.join(outcomes, "person_id").groupBy("reaction_concept_id", "outc_code").agg(
        F.count(F.lit(1)).alias("n_with_outcome")
    )
    return mix.join(totals, "reaction_concept_id").select(
        "reaction_concept_id",
        "outc_code",
        "n_persons",
        "n_with_outcome",
        _ratio(F.col("n_with_outcome"), F.col("n_persons")).alias("share"),
    )


# SQL (DuckDB) stating what these summaries return, over the input tables registered as views under their names.

CASE_VERSION_HISTORY_SQL = """
WITH d AS (SELECT * FROM demo WHERE caseid IS NOT NULL),
latest AS (
  SELECT caseid, primaryid AS latest_primaryid FROM (
    SELECT caseid, primaryid, row_number() OVER (PARTITION BY caseid ORDER BY _ingest_seq DESC) AS rn FROM d
  ) WHERE rn = 1
)
SELECT d.caseid, count(DISTINCT d.primaryid) AS n_reports, count(*) AS n_rows,
       any_value(latest.latest_primaryid) AS latest_primaryid,
       (SELECT min(u.primaryid) FROM unique_all_case u WHERE u.caseid = d.caseid) AS survivor_primaryid
FROM d JOIN latest ON d.caseid = latest.caseid
GROUP BY d.caseid
"""

COUNTRY_REPORT_COUNTS_SQL = """
WITH s AS (""" + STANDARD_DEMO_SQL + """)
SELECT occr_country, count(DISTINCT primaryid) AS n_reports, count(DISTINCT caseid) AS n_cases,
       count(DISTINCT CASE WHEN primaryid IN (SELECT primaryid FROM standard_case_outcome_category WHERE outc_code = 'DE')
                      THEN primaryid END) AS n_death_reports
FROM s GROUP BY occr_country
"""
