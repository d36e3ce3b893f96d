"""CDM tables derived from staged ones that describe spans of time: drug eras and observation periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pharmacdm.operators.relational import assign_dense_ids

#: Days without the drug after which a new era begins.
PERSISTENCE_DAYS = 30


def exposure_end() -> Column:
    """The last day of an exposure: its end date, else its start plus its days supply, else its start."""
    start, end, days = (F.col(c) for c in ("drug_exposure_start_date", "drug_exposure_end_date", "days_supply"))
    return F.when(end >= start, end).when(days > 0, F.date_add(start, days - 1)).otherwise(start)


def build_drug_eras(drug_exposure: DataFrame, persistence_days: int = PERSISTENCE_DAYS) -> DataFrame:
    """Continuous use of one drug by one person: its exposures joined where at most ``persistence_days`` lie between.

    Exposures without person, drug or start date take no part.  Exposures that
    begin on one day are summed up first, so repeated rows of a hot person stay where they are.
    Returns the columns of the CDM drug_era table, ids 1..n by person, drug and start;
    gap_days are the days of an era that no exposure covers.
    """
    start = F.col("drug_exposure_start_date")
    starts = (
        drug_exposure.filter(F.col("person_id").isNotNull() & F.col("drug_concept_id").isNotNull() & start.isNotNull())
        .groupBy("person_id", "drug_concept_id", start.alias("start"))
        .agg(F.max(exposure_end()).alias("end"), F.count(F.lit(1)).alias("exposures"))
    )
    in_order = Window.partitionBy("person_id", "drug_concept_id").orderBy("start")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.datediff("start", "covered")
    opens = F.col("covered").isNull() | (gap > persistence_days)
    marked = starts.withColumn("covered", covered).withColumn("opens", opens)
    marked = marked.withColumn("era", F.count_if("opens").over(in_order))
    eras = marked.groupBy("person_id", "drug_concept_id", "era").agg(
        F.min("start").alias("drug_era_start_date"),
        F.max("end").alias("drug_era_end_date"),
        F.sum("exposures").alias("drug_exposure_count"),
        F.sum(F.when(F.col("opens"), 0).otherwise(F.greatest(gap - 1, F.lit(0)))).cast("int").alias("gap_days"),
    )
    numbered = assign_dense_ids(eras.drop("era"), ["person_id", "drug_concept_id", "drug_era_start_date"], "drug_era_id")
    return numbered.select(
        "drug_era_id", "person_id", "drug_concept_id", "drug_era_start_date", "drug_era_end_date", "drug_exposure_count", "gap_days"
    )


#: Staged tables and their dates that show a person under observation.
OBSERVED_DATES = {
    "condition_occurrence": ["condition_start_date"],
    "drug_exposure": ["drug_exposure_start_date", "drug_exposure_end_date"],
    "observation": ["observation_date"],
    "measurement": ["measurement_date"],
    "death": ["death_date"],
}


def observed_spans(staged: dict[str, DataFrame]) -> DataFrame:
    """First and last recorded date per person_id, over the dates of all tables.

    One aggregation takes the rows of all tables, so a task holds one row for each of
    its persons and not one for each table.
    """
    dated = None
    for name, columns in OBSERVED_DATES.items():
        dates = [F.col(c) for c in columns]
        low, high = (dates[0], dates[0]) if len(dates) == 1 else (F.least(*dates), F.greatest(*dates))
        part = staged[name].select("person_id", low.alias("low"), high.alias("high"))
        dated = part if dated is None else dated.unionByName(part)
    return (
        dated.filter("low is not null")
        .groupBy("person_id")
        .agg(F.min("low").alias("observation_period_start_date"), F.max("high").alias("observation_period_end_date"))
    )


def build_observation_periods(staged: dict[str, DataFrame]) -> DataFrame:
    """The span of recorded dates of each person, as the CDM observation_period table.

    Persons without any date have no row.  Dates count as they stand, and
    period_type_concept_id is left open.
    """
    periods = observed_spans(staged).join(staged["person"].select("person_id"), "person_id", "left_semi")
    return assign_dense_ids(periods, ["person_id"], "observation_period_id").select(
        "observation_period_id", "person_id", "observation_period_start_date", "observation_period_end_date",
        F.lit(None).cast("int").alias("period_type_concept_id"),
    )


DRUG_ERAS_SQL = """
WITH x AS (
  SELECT person_id, drug_concept_id, drug_exposure_start_date AS s,
    CASE WHEN drug_exposure_end_date >= drug_exposure_start_date THEN drug_exposure_end_date
         WHEN days_supply > 0 THEN drug_exposure_start_date + (days_supply - 1) ELSE drug_exposure_start_date END AS e
  FROM drug_exposure WHERE person_id IS NOT NULL AND drug_concept_id IS NOT NULL AND drug_exposure_start_date IS NOT NULL),
p AS (SELECT *, max(e) OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM x),
g AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe + 30 THEN 1 ELSE 0 END)
        OVER (PARTITION BY person_id, drug_concept_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS era FROM p)
SELECT row_number() OVER (ORDER BY person_id, drug_concept_id, min(s)) AS drug_era_id, person_id, drug_concept_id,
  min(s) AS drug_era_start_date, max(e) AS drug_era_end_date, count(*) AS drug_exposure_count,
  CAST(sum(CASE WHEN pe IS NULL OR s > pe + 30 OR s <= pe THEN 0 ELSE s - pe - 1 END) AS INTEGER) AS gap_days
FROM g GROUP BY person_id, drug_concept_id, era
"""
