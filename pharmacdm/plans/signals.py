"""When drug-reaction pairs became safety signals, and reactions that go with two drugs taken together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmacdm.functions import rules
from pharmacdm.operators.relational import skew_safe_join
from pharmacdm.plans.analytics import person_drugs, person_reactions


def entry_quarters(standard_demo: DataFrame) -> DataFrame:
    """person_id and the quarter ('YYYYQn') of their first received report; persons without a readable date are left out."""
    received = rules.parse_report_date(F.col("fda_dt"))
    first = standard_demo.select(rules.as_long(F.col("caseid")).alias("person_id"), received.alias("received")).filter(
        "person_id is not null"
    ).groupBy("person_id").agg(F.min("received").alias("first"))
    quarter = F.concat(F.year("first").cast("string"), F.lit("Q"), F.quarter("first").cast("string"))
    return first.filter("first is not null").select("person_id", quarter.alias("quarter"))


def _is_signal(a: Column, b: Column, c: Column, d: Column) -> Column:
    """At least 3 persons, twice the rate of other drugs and a chi-square of 4 or more, in whole numbers."""

    def whole(x: Column) -> Column:
        return x.cast("decimal(38,0)")

    margins = whole(a + b) * whole(c + d) * whole(a + c) * whole(b + d)
    skew = whole(a) * whole(d) - whole(b) * whole(c)
    return (
        (a >= 3)
        & (whole(a) * whole(c + d) >= 2 * whole(c) * whole(a + b))
        & (margins > 0)
        & (whole(a + b + c + d) * skew * skew >= 4 * margins)
    )


def first_signal_quarter(drug_exposure: DataFrame, observation: DataFrame, standard_demo: DataFrame, min_persons: int = 3) -> DataFrame:
    """The first quarter in which each drug-reaction pair was a signal, and its counts then.

    All persons who entered up to the end of a quarter count in it, so a pair is judged
    again in every quarter, also when only other persons' reports arrived.  Each drug,
    reaction and pair has one row that holds its running counts of all quarters,
    a few dozen numbers, and pairs that never reach ``min_persons`` are dropped before they meet the others.
    """
    drugs = person_drugs(drug_exposure).select("person_id", "drug_concept_id")
    reactions = person_reactions(observation).select("person_id", "reaction_concept_id")
    entered = entry_quarters(standard_demo)
    population = entered.join(drugs, "person_id", "left_semi").join(reactions, "person_id", "left_semi")
    size = {r["quarter"]: r["count"] for r in population.groupBy("quarter").count().collect()}
    quarters = sorted(size)
    totals = [sum(size[q] for q in quarters[: i + 1]) for i in range(len(quarters))]

    def running(name: str) -> Column:
        """Persons up to the end of each quarter."""
        return F.array(*[F.count_if(F.col("quarter") <= q) for q in quarters]).cast("array<bigint>").alias(name)

    drugs = drugs.join(population, "person_id")
    pairs = drugs.join(reactions, "person_id").groupBy("drug_concept_id", "reaction_concept_id").agg(running("both"))
    pairs = pairs.filter(F.element_at("both", -1) >= min_persons) if quarters else pairs
    by_drug = drugs.groupBy("drug_concept_id").agg(running("with_drug"))
    by_reaction = reactions.join(population, "person_id").groupBy("reaction_concept_id").agg(running("with_reaction"))
    each = F.arrays_zip(
        F.array(*map(F.lit, quarters)).cast("array<string>").alias("quarter"), F.array(*map(F.lit, totals)).cast("array<bigint>").alias("total"),
        "both", "with_drug", "with_reaction",
    )
    judged = pairs.join(by_drug, "drug_concept_id").join(by_reaction, "reaction_concept_id").select(
        "drug_concept_id", "reaction_concept_id", F.inline(each).alias("quarter", "total", "a", "with_drug", "with_reaction")
    )
    b, c = F.col("with_drug") - F.col("a"), F.col("with_reaction") - F.col("a")
    judged = judged.select(
        "drug_concept_id", "reaction_concept_id", "quarter", "a", b.alias("b"), c.alias("c"), (F.col("total") - F.col("a") - b - c).alias("d")
    )
    signals = judged.filter(_is_signal(*(F.col(x) for x in "abcd")))
    first = signals.groupBy("drug_concept_id", "reaction_concept_id").agg(F.min(F.struct("quarter", "a", "b", "c", "d")).alias("first"))
    return first.select(
        "drug_concept_id", "reaction_concept_id", F.col("first.quarter").alias("first_quarter"), *(F.col(f"first.{x}").alias(x) for x in "abcd")
    )


def drug_interaction_signals(drug_exposure: DataFrame, observation: DataFrame, min_persons: int = 3) -> DataFrame:
    """How much more often persons taking two drugs report a reaction than those taking only one of them.

    A triple of two drugs and a reaction that ``min_persons`` persons share can only
    consist of pairs that as many persons share.  So drug-reaction pairs are counted first,
    then drug pairs among the drugs that are left, and only persons of frequent pairs
    meet their reactions.  A person with very many drugs is dealt over several tasks.
    """
    drugs = person_drugs(drug_exposure).select("person_id", "drug_concept_id")
    reactions = person_reactions(observation).select("person_id", "reaction_concept_id")
    drugs = drugs.join(reactions, "person_id", "left_semi")
    enough = F.col("persons") >= min_persons
    persons = F.count(F.lit(1)).alias("persons")

    reported = skew_safe_join(drugs, reactions, ["person_id"], "drug_concept_id", "reaction_concept_id")
    with_reaction = reported.groupBy("drug_concept_id", "reaction_concept_id").agg(persons).filter(enough)
    reported = reported.join(with_reaction.drop("persons"), ["drug_concept_id", "reaction_concept_id"], "left_semi")

    def of(side: int, df: DataFrame, count: str = "persons") -> DataFrame:
        return df.withColumnsRenamed({"drug_concept_id": f"drug_concept_id_{side}", "persons": count})

    taken = drugs.join(with_reaction, "drug_concept_id", "left_semi")
    together = skew_safe_join(of(1, taken), of(2, taken), ["person_id"], "drug_concept_id_1", "drug_concept_id_2", part_rows=1024)
    together = together.filter("drug_concept_id_1 < drug_concept_id_2")
    pair = ["drug_concept_id_1", "drug_concept_id_2"]
    n_both = together.groupBy(*pair).agg(persons).filter(enough).withColumnRenamed("persons", "n_both")
    triples = (
        together.join(n_both, pair)
        .join(of(1, reported), ["person_id", "drug_concept_id_1"])
        .join(of(2, reported), ["person_id", "drug_concept_id_2", "reaction_concept_id"])
        .groupBy(*pair, "reaction_concept_id", "n_both")
        .agg(persons)
        .filter(enough)
        .withColumnRenamed("persons", "n_both_reaction")
    )
    n_drug = drugs.groupBy("drug_concept_id").agg(persons)
    for side in (1, 2):
        triples = triples.join(of(side, n_drug, f"n_{side}"), f"drug_concept_id_{side}").join(
            of(side, with_reaction, f"n_{side}_reaction"), [f"drug_concept_id_{side}", "reaction_concept_id"]
        )
    counts = triples.select(
        *pair, "reaction_concept_id", "n_both", "n_both_reaction",
        (F.col("n_1") - F.col("n_both")).alias("n_first"), (F.col("n_1_reaction") - F.col("n_both_reaction")).alias("n_first_reaction"),
        (F.col("n_2") - F.col("n_both")).alias("n_second"), (F.col("n_2_reaction") - F.col("n_both_reaction")).alias("n_second_reaction"),
    )

    def rate(group: str) -> Column:
        """NULL for a group without persons; ``greatest`` passes over it."""
        return F.when(F.col(group) > 0, F.col(f"{group}_reaction") / F.col(group))

    alone = F.greatest(rate("n_first"), rate("n_second"))
    return counts.withColumn("ratio", F.when(alone > 0, rate("n_both") / alone))
