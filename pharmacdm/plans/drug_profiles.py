"""Drugs compared with each other: by the reactions that stand out for them and by the deaths they go with."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmacdm.plans.analytics import person_drugs


def reaction_strengths(signals: DataFrame) -> DataFrame:
    """drug_concept_id, reaction_concept_id and strength of the reactions that stand out for a drug.

    ``signals`` has a, b, c and d of each pair.  A reaction stands out when more
    persons have both than would by chance; the strength is the log of that ratio.
    """

    def whole(x: Column) -> Column:
        return x.cast("decimal(38,0)")

    a, b, c, d = (F.col(x) for x in "abcd")
    found, by_chance = whole(a) * whole(a + b + c + d), whole(a + b) * whole(a + c)
    strength = F.log(found.cast("double") / by_chance.cast("double"))
    return signals.filter(found > by_chance).select("drug_concept_id", "reaction_concept_id", strength.alias("strength"))


def _cosines(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Function that compares the drugs of two blocks: their profiles are rows of two matrices."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        reactions, place = np.unique(tile["reaction_concept_id"], return_inverse=True)

        def profiles(block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            own = (tile["block"] == block).to_numpy()
            drugs, row = np.unique(tile["drug_concept_id"][own], return_inverse=True)
            parts, known = np.zeros((2, len(drugs), len(reactions)))
            parts[row, place[own]], known[row, place[own]] = tile["part"][own], 1
            return drugs, parts, known

        low, high = int(tile["low"].iloc[0]), int(tile["high"].iloc[0])
        one, parts_1, known_1 = profiles(low)
        two, parts_2, known_2 = (one, parts_1, known_1) if low == high else profiles(high)
        cosines = parts_1 @ parts_2.T
        alike = cosines >= least
        if low == high:
            alike &= one[:, None] < two[None, :]
        i, j = np.nonzero(alike)
        shared = (known_1 @ known_2.T)[i, j].astype("int64")
        return pd.DataFrame({
            "drug_concept_id_1": np.minimum(one[i], two[j]), "drug_concept_id_2": np.maximum(one[i], two[j]),
            "shared_reactions": shared, "similarity": cosines[i, j],
        })

    return compare


def similar_drug_profiles(signals: DataFrame, least: float = 0.5, block_drugs: int = 256) -> DataFrame:
    """Pairs of drugs whose profiles of standing-out reactions have a cosine of ``least`` or more.

    With many reports most drugs share reactions with most others, so a row for each
    pair and shared reaction would be far more than the profiles.  Instead drugs are dealt into
    blocks of about ``block_drugs``, and each task compares all drugs of two blocks.
    """
    strengths = reaction_strengths(signals)
    lengths = strengths.groupBy("drug_concept_id").agg(F.sqrt(F.sum(F.col("strength") * F.col("strength"))).alias("length"))
    profiles = strengths.join(lengths, "drug_concept_id").select(
        "drug_concept_id", "reaction_concept_id", (F.col("strength") / F.col("length")).alias("part")
    )
    blocks = lengths.agg(F.ceil(F.count(F.lit(1)) / block_drugs).alias("blocks"))
    dealt = profiles.crossJoin(F.broadcast(blocks)).withColumn("block", F.pmod(F.xxhash64("drug_concept_id"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    tiles = met.select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "drug_concept_id", "reaction_concept_id", "part"
    )
    return tiles.groupBy("low", "high").applyInPandas(
        _cosines(least), "drug_concept_id_1 int, drug_concept_id_2 int, shared_reactions bigint, similarity double"
    )


def adjusted_death_odds(drug_exposure: DataFrame, death: DataFrame) -> DataFrame:
    """How much each drug concept multiplies the odds of death, all other drugs of a person held equal.

    A logistic regression over all persons with a drug: one coefficient for each
    drug concept, held back by half its square, and a free intercept.  Returns
    drug_concept_id, n_persons, n_deaths and odds_ratio.  Only one number for each
    drug concept reaches the driver.
    """
    taken = person_drugs(drug_exposure).select("person_id", "drug_concept_id")
    died = death.filter("person_id is not null").select("person_id", F.lit(1.0).alias("died")).distinct()
    taken = taken.join(died, "person_id", "left").fillna(0.0, ["died"])
    counts = taken.groupBy("drug_concept_id").agg(F.count(F.lit(1)).alias("n_persons"), F.sum("died").cast("bigint").alias("n_deaths"))
    persons = taken.groupBy("person_id").agg(F.max("died").alias("died"), F.collect_list(F.col("drug_concept_id").cast("string")).alias("drugs"))
    n = persons.count()
    if n == 0:
        return counts.withColumn("odds_ratio", F.lit(1.0))
    # As many places as there are integers, so that every drug gets one.
    places = CountVectorizer(inputCol="drugs", outputCol="features", binary=True, minDF=1, vocabSize=2**31 - 1).fit(persons)
    regression = LogisticRegression(
        labelCol="died", family="binomial", regParam=1 / n, elasticNetParam=0.0, standardization=False, tol=1e-9, maxIter=1000
    )
    weights = regression.fit(places.transform(persons).select("died", "features")).coefficients.toArray().tolist()
    rows = [(int(drug), weight) for drug, weight in zip(places.vocabulary, weights)]
    found = drug_exposure.sparkSession.createDataFrame(rows, "drug_concept_id int, weight double")
    return counts.join(found, "drug_concept_id").select("drug_concept_id", "n_persons", "n_deaths", F.exp("weight").alias("odds_ratio"))
