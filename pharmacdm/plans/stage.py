"""Build and store the standard and staged layers of one conversion.

Every stored table is a lineage cut: later steps read it back, so ids are
fixed once, the links see exactly the ids of the tables they join, and a lost
executor never triggers a recomputation of earlier steps.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pharmacdm.options import DEFAULT, Options
from pharmacdm.plans import links, transform
from pharmacdm.plans.standardize import standardize
from pharmacdm.schemas import STAGED_SCHEMAS, STANDARD_TABLES
from pharmacdm.sources.sinks import write_layers

STAGED_ORDER = [
    "location",
    "person",
    "condition_occurrence",
    "death",
    "drug_exposure",
    "observation",
    "fact_relationship",
    "measurement",
]

# What a staged table is built from besides standard tables.
_NEEDS = {
    "person": ["location"],
    "condition_occurrence": ["therapy_by_drug"],
    "drug_exposure": ["therapy_by_drug"],
    "fact_relationship": ["drug_exposure", "observation", "condition_occurrence", "therapy_by_drug"],
}


def write_standard(spark: SparkSession, inputs: dict[str, DataFrame], root: str, options: Options = DEFAULT) -> dict[str, DataFrame]:
    """Write the seven standard tables below ``root`` (replacing earlier ones) and read them back."""
    tables = standardize(inputs, options)
    return write_layers(spark, {name: tables[name] for name in STANDARD_TABLES}, root)


def write_staged(
    spark: SparkSession,
    std: dict[str, DataFrame],
    root: str,
    options: Options = DEFAULT,
    by: Sequence[str] = (),
    tables: Collection[str] = STAGED_ORDER,
) -> dict[str, DataFrame]:
    """Write the staged CDM ``tables``, all eight by default, below ``root`` and read them back.

    Location comes before person; the three fact tables come before their links.
    Tables that a named one is built from are written and returned too.
    With batch columns ``by`` every table carries them (see ``transform``).
    """
    needed = {*tables, *(name for table in tables for name in _NEEDS.get(table, []))}

    def wanted(builders: dict) -> dict:
        return {name: build for name, build in builders.items() if name in needed}

    schemas = {}
    for name, schema in STAGED_SCHEMAS.items():
        schemas[name] = T.StructType(schema.fields + [T.StructField(c, T.StringType()) for c in by])

    demo, ther = std["standard_demo"], std["standard_ther"]
    # Three waves; tables of one wave do not depend on each other and are written concurrently.
    first = write_layers(
        spark,
        wanted({
            "location": lambda: transform.build_location(demo, by),
            "therapy_by_drug": lambda: transform.therapy_by_drug(ther, options, by),
            "death": lambda: transform.build_death(std["standard_outc"], ther, by),
            "observation": lambda: transform.build_observation(std["standard_reac"], std["standard_outc"], demo, options, by),
            "measurement": lambda: transform.build_measurement(demo, options, by),
        }),
        root,
        schemas,
    )
    therapy = first.pop("therapy_by_drug", None)
    second = write_layers(
        spark,
        wanted({
            "person": lambda: transform.build_person(demo, first["location"], options, by),
            "condition_occurrence": lambda: transform.build_condition_occurrence(std["standard_indi"], therapy, by),
            "drug_exposure": lambda: transform.build_drug_exposure(std["standard_drug"], therapy, options, by),
        }),
        root,
        schemas,
    )
    staged = {**first, **second}
    staged.update(
        write_layers(
            spark,
            wanted({
                "fact_relationship": lambda: links.build_fact_relationship(
                    staged["drug_exposure"], staged["observation"], staged["condition_occurrence"], options, by
                )
            }),
            root,
            schemas,
        )
    )
    return {name: staged[name] for name in STAGED_ORDER if name in staged}


def build_layers(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    work: str,
    options: Options = DEFAULT,
    by: Sequence[str] = (),
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Standard and staged layers of ``inputs``, stored below ``work``."""
    std = write_standard(spark, inputs, f"{work}/standard", options)
    staged = write_staged(spark, std, f"{work}/staged", options, by)
    return std, staged
