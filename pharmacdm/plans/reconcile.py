"""What became of every raw row of a conversion."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmacdm.functions import rules


def _term(name: str) -> Column:
    return F.upper(F.trim(F.col(name))).alias(name)


def _fates(table: str, groups: DataFrame, cases: DataFrame, codes: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows per fate of one table.

    ``groups`` has primaryid, ``keys``, n_rows and the caseid of the row that
    stands for all rows alike.  ``codes`` has the same keys, each once, and has_concept.
    """
    survivors = cases.select("primaryid").distinct().withColumn("survives", F.lit(True))
    rows = groups.join(survivors, "primaryid", "left")
    fate = F.when(rules.as_long(F.col("caseid")).isNull(), "no_person")
    if codes is not None:
        codes = codes.withColumnsRenamed({key: f"_{key}" for key in ("primaryid", *keys)})
        alike = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], F.col("primaryid") == F.col("_primaryid"))
        rows = rows.join(codes, alike, "left")
        if table != "drug":
            fate = fate.when(F.col("has_concept").isNull(), "uncoded")
        fate = fate.when(~F.coalesce("has_concept", F.lit(False)), "no_concept")

    def part(name: str | Column, n: Column) -> Column:
        return F.struct((F.lit(name) if isinstance(name, str) else name).alias("fate"), n.alias("n"))

    one = F.lit(1).cast("bigint")
    parts = F.when(F.col("survives"), F.array(part("repeat", F.col("n_rows") - 1), part(fate.otherwise("loaded"), one))).otherwise(
        F.array(part("other_version", F.col("n_rows")))
    )
    return rows.select(F.inline(parts)).filter("n > 0").groupBy(F.lit(table).alias("table_name"), "fate").agg(F.sum("n").alias("n_rows"))


def reconcile_input_rows(inputs: dict[str, DataFrame]) -> DataFrame:
    """table_name, fate and n_rows: whether the raw demo, drug, reac and indi rows were loaded, or why not.

    The first fate that fits counts: ``other_version`` (another report stands for
    the case), ``repeat`` (all but one of the rows alike), ``no_person`` (the case
    number is no number), ``uncoded`` (the term was never coded), ``no_concept``
    (coded, but to no concept), ``loaded``.  Terms are alike whatever their case and
    outer spaces.  Rows alike are counted before they are moved, so no key is hot.
    """
    cases = inputs["unique_all_case"]
    n_rows = F.count(F.lit(1)).alias("n_rows")
    last, any_row = F.max_by("caseid", "_ingest_seq").alias("caseid"), F.min("caseid").alias("caseid")

    # Drug lines without a sequence have nothing to be alike in: each counts alone.
    own = F.when(F.col("drug_seq").isNull(), F.col("_ingest_seq")).alias("own")
    drugs = inputs["drug"].groupBy("primaryid", "drug_seq", own).agg(n_rows, last)

    def codes(table: str, keys: Sequence[str | Column], concept: Column) -> DataFrame:
        return inputs[table].groupBy("primaryid", *keys).agg(F.max(concept.isNotNull()).alias("has_concept"))

    drug_codes = codes("standard_combined_drug_mapping", ["drug_seq"], F.col("standard_concept_id")).filter("drug_seq is not null")
    reaction_codes = codes("standard_case_outcome", [_term("pt")], F.col("outcome_concept_id"))
    indication = F.coalesce("snomed_indication_concept_id", "indication_concept_id")
    indication_codes = codes("standard_case_indication", ["indi_drug_seq", _term("indi_pt")], indication)
    tables = [
        _fates("demo", inputs["demo"].groupBy("primaryid").agg(n_rows, last), cases, None, []),
        _fates("drug", drugs, cases, drug_codes, ["drug_seq"]),
        _fates("reac", inputs["reac"].groupBy("primaryid", _term("pt")).agg(n_rows, any_row), cases, reaction_codes, ["pt"]),
        _fates(
            "indi", inputs["indi"].groupBy("primaryid", "indi_drug_seq", _term("indi_pt")).agg(n_rows, any_row),
            cases, indication_codes, ["indi_drug_seq", "indi_pt"],
        ),
    ]
    return reduce(DataFrame.unionByName, tables)
