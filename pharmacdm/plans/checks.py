"""Checks of a loaded CDM target before anyone analyses it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmacdm.plans.load import CLINICAL_TABLES, DOMAIN_OF, NULL_DATE
from pharmacdm.schemas import ID_COLUMNS

#: The date of each clinical table's rows, and its concept where a row must have one.
DATES = {
    "condition_occurrence": "condition_start_date",
    "death": "death_date",
    "drug_exposure": "drug_exposure_start_date",
    "observation": "observation_date",
    "measurement": "measurement_date",
}
CONCEPTS = {
    "condition_occurrence": "condition_concept_id",
    "drug_exposure": "drug_concept_id",
    "observation": "observation_concept_id",
}


def _known(column: str) -> Column:
    """The date, NULL where it is unknown."""
    return F.nullif(F.col(column), F.lit(NULL_DATE).cast("date"))


def _counted(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One row for each check of ``table``, from a single pass over ``df``."""
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *(F.count_if(F.coalesce(failed, F.lit(False))).alias(name) for name, failed in checks.items()))
    each = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n_failed")) for name in checks))
    return counts.select(F.lit(table).alias("table_name"), "n_rows", F.inline(each)).select("table_name", "check_name", "n_rows", "n_failed")


def _persons(person: DataFrame, death: DataFrame) -> DataFrame:
    """One row a person: whether they are in ``person``, their smallest birth year and latest known death."""
    born = person.groupBy("person_id").agg(F.min(F.nullif("year_of_birth", F.lit(0))).alias("born"), F.lit(True).alias("listed"))
    died = death.groupBy("person_id").agg(F.max(_known("death_date")).alias("died"))
    return born.join(died, "person_id", "full").filter("person_id is not null")


def _repeats(df: DataFrame, table: str) -> DataFrame:
    """Rows of persons that have several."""
    per_person = df.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    several = F.sum(F.when((F.col("n") > 1) & F.col("person_id").isNotNull(), F.col("n")).otherwise(0))
    return per_person.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(several, F.lit(0)).alias("n_failed")).select(
        F.lit(table).alias("table_name"), F.lit("repeated_person").alias("check_name"), "n_rows", "n_failed"
    )


def check_cdm(tables: dict[str, DataFrame]) -> DataFrame:
    """Failing rows of each check of the CDM ``tables``: table_name, check_name, n_rows, n_failed.

    * no_person: the person is not in the person table
    * no_date: the date is unknown
    * after_death, before_birth: a known date after the person's latest known
      death, or in a year before their earliest birth year
    * no_concept: the concept is 0
    * end_before_start: an exposure ends before it starts
    * repeated_person: another row has the same person
    * no_endpoint: an end of an edge names no row

    Each table is read once for all its row checks; what is known of a person is one row beside it.
    """
    persons = _persons(tables["person"], tables["death"])
    found = _repeats(tables["person"], "person").unionByName(_repeats(tables["death"], "death"))
    for name in CLINICAL_TABLES:
        date = _known(DATES[name])
        checks = {
            "no_person": F.col("listed").isNull(),
            "no_date": date.isNull(),
            "before_birth": F.year(date) < F.col("born"),
        }
        if name != "death":
            checks["after_death"] = date > F.col("died")
        if name in CONCEPTS:
            checks["no_concept"] = F.col(CONCEPTS[name]) == 0
        if name == "drug_exposure":
            checks["end_before_start"] = _known("drug_exposure_end_date") < date
        found = found.unionByName(_counted(tables[name].join(persons, "person_id", "left"), name, checks))
    edges = tables["fact_relationship"]
    ends = None
    for name, domain in DOMAIN_OF.items():
        part = tables[name].select(F.lit(domain).alias("domain"), F.col(ID_COLUMNS[name]).alias("id")).distinct()
        ends = part if ends is None else ends.unionByName(part)
    for side in ("1", "2"):
        own = ends.select(F.col("domain").alias(f"domain_concept_id_{side}"), F.col("id").alias(f"fact_id_{side}"), F.lit(True).alias(f"found_{side}"))
        edges = edges.join(own, [f"domain_concept_id_{side}", f"fact_id_{side}"], "left")
    return found.unionByName(_counted(edges, "fact_relationship", {"no_endpoint": F.col("found_1").isNull() | F.col("found_2").isNull()}))
