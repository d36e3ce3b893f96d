"""Stand-ins for the case selection and name coding that usually come before a conversion.

``choose_surviving_reports`` picks the report that stands for each case,
``code_names_by_precedent`` gives names the concepts that they were coded to
before, and ``convert_without_upstream`` converts reports with nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.operators.relational import keep_survivors
from pharmacdm.options import DEFAULT, Options
from pharmacdm.plans.convert import convert_batch
from pharmacdm.plans.load import CdmTarget
from pharmacdm.plans.standardize import OVERLAY_COLUMNS, STANDARD_DRUG_SQL, dedupe_drug, standardize_drug
from pharmacdm.schemas import INPUT_SCHEMAS
from pharmacdm.sources.sinks import write_layers

#: Columns whose value 0 says that a loaded row has no concept.
CONCEPT_COLUMNS = {
    "drug_exposure": "drug_concept_id",
    "condition_occurrence": "condition_concept_id",
    "observation": "observation_concept_id",
}


def fold_name(name: Column) -> Column:
    """Upper case, each run of spaces, tabs and line breaks one space, none at the ends."""
    return F.trim(F.regexp_replace(F.upper(name), r"[ \t\r\n]+", " "))


def fold_drug_name(name: Column) -> Column:
    """The folded name without what follows a bracket and without one strength in MG at the end."""
    return F.regexp_replace(fold_name(F.regexp_replace(name, r"(?s)\(.*", "")), r" [0-9]+ MG\z", "")


def _named(df: DataFrame, name: Column, *columns: Column | str) -> DataFrame:
    """``columns`` and the folded ``name`` of the rows that have one."""
    return df.select(*columns, name.alias("name")).filter("name <> ''")


def code_names_by_precedent(inputs: dict[str, DataFrame]) -> DataFrame:
    """The concept that most coded rows of a name have, for every drug, reaction and indication name reported.

    Returns kind, name, concept_id (the smallest of equally frequent ones, NULL for a
    name never coded), n_rows reported, and how many coded rows agree or have another concept.
    """
    coded_drugs = standardize_drug(inputs["drug"], inputs["unique_all_case"], inputs["standard_combined_drug_mapping"])
    indication = F.coalesce("snomed_indication_concept_id", "indication_concept_id")
    sources = {
        "drug": (inputs["drug"], fold_drug_name(F.col("drugname")), coded_drugs, fold_drug_name(F.col("drugname")), F.col("standard_concept_id")),
        "reaction": (inputs["reac"], fold_name(F.col("pt")), inputs["standard_case_outcome"], fold_name(F.col("pt")), F.col("outcome_concept_id")),
        "indication": (inputs["indi"], fold_name(F.col("indi_pt")), inputs["standard_case_indication"], fold_name(F.col("indi_pt")), indication),
    }
    reported = coded = None
    for kind, (raw, raw_name, precedents, name, concept) in sources.items():
        rows = _named(raw, raw_name, F.lit(kind).alias("kind"))
        known = _named(precedents, name, F.lit(kind).alias("kind"), concept.cast("int").alias("concept_id")).filter("concept_id is not null")
        reported = rows if reported is None else reported.unionByName(rows)
        coded = known if coded is None else coded.unionByName(known)
    key = ["kind", "name"]
    votes = coded.groupBy(*key, "concept_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.max(F.struct("n", (-F.col("concept_id").cast("bigint")).alias("smallest")))
    chosen = votes.groupBy(*key).agg(first.alias("first"), F.sum("n").alias("n_coded"))
    n_agree = F.coalesce(F.col("first.n"), F.lit(0))
    return reported.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).join(chosen, key, "left").select(
        *key, (-F.col("first.smallest")).cast("int").alias("concept_id"), "n_rows",
        n_agree.cast("bigint").alias("n_agree"), (F.coalesce("n_coded", F.lit(0)) - n_agree).cast("bigint").alias("n_other"),
    )


def _name_sets(df: DataFrame, name: Column, reports: DataFrame, alias: str) -> DataFrame:
    """A fingerprint of each report's set of names: their number and two sums of 64-bit hashes, so no set is gathered."""
    names = _named(df.join(reports, "primaryid", "left_semi"), name, "primaryid").distinct()
    sums = [F.sum(F.xxhash64(*salt, "name").cast("decimal(20,0)")) for salt in ((), (F.lit(1),))]
    return names.groupBy("primaryid").agg(F.count(F.lit(1)).alias("_n"), sums[0].alias("_a"), sums[1].alias("_b")).select(
        "primaryid", F.struct("_n", "_a", "_b").alias(alias)
    )


def choose_surviving_reports(demo: DataFrame, drug: DataFrame, reac: DataFrame) -> DataFrame:
    """The standing report of each case, its demographics filled from earlier versions, with cases filed twice merged.

    The last version stands, by number and then load order; versions that are no
    number come first.  Cases are the same if event date, age, sex and reporter country are
    known and equal and their standing reports name the same drugs and the same reactions.
    Only cases that share the four values with another are compared by names.  ``n_cases``
    says for how many cases a row stands.
    """
    digits = F.ltrim(F.col("caseversion"), F.lit("0"))
    number = F.when(F.col("caseversion").rlike(r"^[0-9]+\z"), F.struct(F.length(digits).alias("digits"), digits.alias("number")))
    order = (number.alias("version"), F.col("_ingest_seq"))
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))))["value"].alias(c) for c in OVERLAY_COLUMNS]
    cases = demo.groupBy("caseid").agg(F.max(F.struct(*order, "primaryid")).alias("_last"), *last).select(
        "caseid", F.col("_last.primaryid").alias("primaryid"), F.col("_last._ingest_seq").alias("_seq"), *OVERLAY_COLUMNS
    )
    alike = cases.dropna(subset=OVERLAY_COLUMNS).groupBy(*OVERLAY_COLUMNS).count().filter("count > 1").drop("count")
    reports = cases.join(alike, OVERLAY_COLUMNS, "left_semi").select("primaryid").distinct()
    named = _name_sets(drug, fold_drug_name(F.col("drugname")), reports, "_drugs").join(
        _name_sets(reac, fold_name(F.col("pt")), reports, "_reactions"), "primaryid"
    )
    comparable = F.col("_drugs").isNotNull()
    for name in OVERLAY_COLUMNS:
        comparable = comparable & F.col(name).isNotNull()
    cases = cases.join(named, "primaryid", "left").withColumn("_alone", F.when(~comparable, F.col("caseid")))
    latest = F.max(F.struct("_seq", "caseid", "primaryid")).alias("_stays")
    return cases.groupBy(*OVERLAY_COLUMNS, "_drugs", "_reactions", "_alone").agg(latest, F.count(F.lit(1)).alias("n_cases")).select(
        "_stays.caseid", "_stays.primaryid", *OVERLAY_COLUMNS, "n_cases"
    )


def upstream_results(spark: SparkSession, inputs: dict[str, DataFrame], work: str) -> dict[str, DataFrame]:
    """``inputs`` with chosen cases and coded names of their own, stored below ``work``.

    Needs the raw tables, the coded outcomes, and the coded tables of earlier reports as precedents.
    """
    stored = write_layers(spark, {
        "cases": choose_surviving_reports(inputs["demo"], inputs["drug"], inputs["reac"]),
        "names": code_names_by_precedent(inputs).select("kind", "name", "concept_id"),
    }, f"{work}/chosen")
    cases, names = stored["cases"], stored["names"]

    def coded(rows: DataFrame, kind: str, name: str, concept: str) -> DataFrame:
        concepts = names.filter(F.col("kind") == kind).select(F.col("name").alias(name), F.col("concept_id").alias(concept))
        return rows.join(concepts, name, "left")

    drugs = dedupe_drug(inputs["drug"], cases).filter("drug_seq is not null")
    reactions = keep_survivors(inputs["reac"], cases).select("primaryid", fold_name(F.col("pt")).alias("pt")).distinct()
    indications = keep_survivors(inputs["indi"], cases).select("primaryid", "indi_drug_seq", fold_name(F.col("indi_pt")).alias("indi_pt")).distinct()
    stand_ins = {
        "unique_all_case": cases,
        "unique_all_casedemo": cases,
        "standard_combined_drug_mapping": coded(
            drugs.select("primaryid", "drug_seq", fold_drug_name(F.col("drugname")).alias("name")), "drug", "name", "standard_concept_id"
        ),
        "standard_case_outcome": coded(reactions, "reaction", "pt", "outcome_concept_id").withColumn("snomed_outcome_concept_id", F.lit(None)),
        "standard_case_indication": coded(indications, "indication", "indi_pt", "indication_concept_id").withColumn(
            "snomed_indication_concept_id", F.lit(None)
        ),
        "standard_case_outcome_category": keep_survivors(inputs["standard_case_outcome_category"], cases),
    }
    shaped = {name: df.select(*(F.col(f.name).cast(f.dataType) for f in INPUT_SCHEMAS[name])) for name, df in stand_ins.items()}
    return inputs | write_layers(spark, shaped, f"{work}/upstream")


def convert_without_upstream(
    spark: SparkSession, inputs: dict[str, DataFrame], target_root: str, work: str, batch: str = "all", options: Options = DEFAULT
) -> DataFrame:
    """Convert reports whose cases were not chosen and whose names were not coded before.

    Returns the rows of each CDM table and, of those with a concept, how many have none.
    """
    target = CdmTarget(spark, target_root)
    convert_batch(spark, upstream_results(spark, inputs, f"{work}/stand-ins"), target, work, batch, options)
    missing = None
    for name, column in CONCEPT_COLUMNS.items():
        found = target.table(name).agg(F.count_if(F.col(column) == 0).alias("n_no_concept")).select(F.lit(name).alias("table_name"), "n_no_concept")
        missing = found if missing is None else missing.unionByName(found)
    return target.counts().filter("table_name <> 'rejects'").join(missing, "table_name", "left")


# SQL (DuckDB) stating the concepts of reported names, over the input tables
# registered as views under their own names.

_FOLDED = "trim(regexp_replace(upper({0}), '[ \\t\\r\\n]+', ' ', 'g'), ' ')"
_FOLDED_DRUG = "regexp_replace(" + _FOLDED.format("regexp_replace(drugname, '(?s)\\(.*', '')") + ", ' [0-9]+ MG$', '')"

NAME_CONCEPTS_SQL = f"""
WITH coded AS (
  SELECT 'drug' AS kind, {_FOLDED_DRUG} AS name, standard_concept_id AS concept_id FROM ({STANDARD_DRUG_SQL})
  UNION ALL SELECT 'reaction', {_FOLDED.format("pt")}, outcome_concept_id FROM standard_case_outcome
  UNION ALL SELECT 'indication', {_FOLDED.format("indi_pt")}, coalesce(snomed_indication_concept_id, indication_concept_id) FROM standard_case_indication
), reported AS (
  SELECT 'drug' AS kind, {_FOLDED_DRUG} AS name FROM drug
  UNION ALL SELECT 'reaction', {_FOLDED.format("pt")} FROM reac
  UNION ALL SELECT 'indication', {_FOLDED.format("indi_pt")} FROM indi
), votes AS (
  SELECT kind, name, concept_id, count(*) AS n FROM coded WHERE concept_id IS NOT NULL GROUP BY ALL
), chosen AS (
  SELECT *, sum(n) OVER (PARTITION BY kind, name) AS n_coded, row_number() OVER (PARTITION BY kind, name ORDER BY n DESC, concept_id) AS place FROM votes
)
SELECT r.kind, r.name, any_value(c.concept_id) AS concept_id, count(*) AS n_rows,
       coalesce(any_value(c.n), 0) AS n_agree, coalesce(any_value(c.n_coded - c.n), 0)::BIGINT AS n_other
FROM reported r LEFT JOIN chosen c ON r.kind = c.kind AND r.name = c.name AND c.place = 1
WHERE r.name <> '' GROUP BY r.kind, r.name
"""
