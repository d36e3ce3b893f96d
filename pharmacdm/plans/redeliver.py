"""Replacing cases that a CDM target already holds by a corrected delivery of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmacdm.options import DEFAULT, Options
from pharmacdm.plans.load import BATCH_COL, CLINICAL_TABLES, DOMAIN_OF, CdmTarget, load_batch
from pharmacdm.schemas import CDM_TABLES, ID_COLUMNS
from pharmacdm.sources.sinks import read_layer, run_concurrently, write_layer


def delivered_persons(staged: dict[str, DataFrame]) -> DataFrame:
    """Every person with a row in any staged table."""
    persons = staged["person"].select("person_id")
    for name in CLINICAL_TABLES:
        persons = persons.unionByName(staged[name].select("person_id"))
    return persons.filter("person_id is not null").distinct()


def _edge_ends(rows: dict[str, DataFrame]) -> DataFrame:
    """Domain and id of all rows that an edge can end at."""
    ends = None
    for name, domain in DOMAIN_OF.items():
        part = rows[name].select(F.lit(domain).alias("domain"), F.col(ID_COLUMNS[name]).alias("fact_id"))
        ends = part if ends is None else ends.unionByName(part)
    return ends


def _matching_edges(edges: DataFrame, ends: DataFrame, how: str) -> DataFrame:
    """Edges of which no end is in ``ends`` (left_anti), or the first end is (left_semi)."""
    for side in ("1",) if how == "left_semi" else ("1", "2"):
        own = ends.select(F.col("domain").alias(f"domain_concept_id_{side}"), F.col("fact_id").alias(f"fact_id_{side}"))
        edges = edges.join(own, own.columns, how)
    return edges


def remove_persons(target: CdmTarget, persons: DataFrame, keep_batch: str, work: str) -> None:
    """Remove the rows of ``persons`` and all edges that touch them from every batch but ``keep_batch``.

    Only batches that hold such rows are written again; what stays of them is first stored below
    ``work``, so no job reads the files that it replaces.  Edges always have their reverse,
    so the first ends alone tell which batches are touched.
    """
    old = {name: target.table(name, exclude_batch=keep_batch, with_batch=True) for name in CDM_TABLES}
    leaving = {name: old[name].join(persons, "person_id", "left_semi") for name in ["person", *CLINICAL_TABLES]}
    write_layer(_edge_ends(leaving), work, "leaving_ends")
    ends = read_layer(target.spark, work, "leaving_ends")
    leaving["fact_relationship"] = _matching_edges(old["fact_relationship"], ends, "left_semi")

    def store(name: str) -> list[str]:
        touched = sorted(r[0] for r in leaving[name].select(BATCH_COL).distinct().collect())
        if touched:
            rows = old[name].filter(F.col(BATCH_COL).isin(touched))
            stay = _matching_edges(rows, ends, "left_anti") if name == "fact_relationship" else rows.join(persons, "person_id", "left_anti")
            write_layer(stay.select(rows.columns), work, name)
        return touched

    # Edges go first, so that a stopped removal leaves none without its ends.
    touched = run_concurrently({name: lambda name=name: store(name) for name in leaving})
    for name in ["fact_relationship", *CLINICAL_TABLES, "person"]:
        if touched[name]:
            target.write(name, read_layer(target.spark, work, name, old[name].schema), ",".join(touched[name]))


def replace_cases(target: CdmTarget, staged: dict[str, DataFrame], batch: str, work: str, options: Options = DEFAULT) -> DataFrame:
    """Load ``staged`` as a new ``batch`` in place of all that the target holds of its persons.

    The new rows come first, under ids above all in the target, and then the old ones leave;
    after a stop, calling this again completes both.  Locations are only added.  Other persons'
    rows keep all values.  Returns table_name, rows_before, rows_removed, rows_added and rows_after.
    """
    write_layer(delivered_persons(staged), work, "persons")
    persons = read_layer(target.spark, work, "persons")

    def counts() -> dict[str, int]:
        return {r["table_name"]: r["row_count"] for r in target.counts().collect()}

    def added() -> dict[str, int]:
        found = None
        for name in CDM_TABLES:
            own = target.table(name, with_batch=True).filter(F.col(BATCH_COL) == batch)
            part = own.agg(F.count("*").alias("n")).select(F.lit(name).alias("t"), "n")
            found = part if found is None else found.unionByName(part)
        return {r["t"]: r["n"] for r in found.collect()}

    earlier, before = added(), counts()
    load_batch(target, staged, batch, options, replacing=True)
    new = added()
    remove_persons(target, persons, batch, work)
    after = counts()
    rows = []
    for name in CDM_TABLES:
        held = before[name] - earlier[name]
        rows.append((name, held, held + new[name] - after[name], new[name], after[name]))
    return target.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")
