"""Standardization: the seven standard tables from the twelve inputs.

A survivor report is a ``primaryid`` listed in ``unique_all_case``, the report
the upstream case selection chose for its case.  Demographics and drugs keep
survivors only, one row per key (the one loaded last); the coded reaction,
outcome and indication tables keep every row and gain ``caseid`` and file
names from the raw tables.  Lookups never change a row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmacdm.operators.relational import keep_survivors, latest_per_key, lookup
from pharmacdm.options import DEFAULT, Options

OVERLAY_COLUMNS = ["event_dt", "age", "sex", "reporter_country"]


def dedupe_demo(demo: DataFrame, cases: DataFrame) -> DataFrame:
    """Survivor demographic rows, one per ``primaryid``: the one with the largest ``_ingest_seq``."""
    return latest_per_key(keep_survivors(demo, cases), ["primaryid"])


def overlay_demographics(demo: DataFrame, casedemo: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """Overwrite event date, age, sex and reporter country with the case-level values.

    On a ``primaryid`` match the four values are replaced, even by NULL (with
    ``overlay_missing_only`` only NULLs are filled).  Several matches take the
    smallest tuple of the four values, NULLs last.
    """
    renamed = casedemo.select("primaryid", *[F.col(c).alias(f"_new_{c}") for c in OVERLAY_COLUMNS])
    joined = lookup(demo, renamed, ["primaryid"], [f"_new_{c}" for c in OVERLAY_COLUMNS], matched_col="_matched")
    out = []
    for name in demo.columns:
        if name in OVERLAY_COLUMNS:
            new = F.col(f"_new_{name}")
            if options.overlay_missing_only:
                new = F.coalesce(F.col(name), new)
            out.append(F.when(F.col("_matched"), new).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def standardize_demo(demo: DataFrame, cases: DataFrame, casedemo: DataFrame, options: Options = DEFAULT) -> DataFrame:
    return overlay_demographics(dedupe_demo(demo, cases), casedemo, options)


def dedupe_drug(drug: DataFrame, cases: DataFrame) -> DataFrame:
    """Survivor drug rows, one per (``primaryid``, ``drug_seq``), the one loaded last.

    Rows with NULL ``drug_seq`` are all kept, each under its own load number, so the
    largest input is read once; ``drug_seq`` compares as exact text.
    """
    own = F.when(F.col("drug_seq").isNull(), F.col("_ingest_seq"))
    survivors = keep_survivors(drug, cases).withColumn("_own", own)
    return latest_per_key(survivors, ["primaryid", "drug_seq", "_own"]).select(*drug.columns)


def attach_drug_concepts(drug: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``standard_concept_id`` by (``primaryid``, ``drug_seq``): the smallest non-null match."""
    concepts = mapping.groupBy("primaryid", "drug_seq").agg(F.min("standard_concept_id").alias("standard_concept_id"))
    return drug.join(concepts, ["primaryid", "drug_seq"], "left").select(*drug.columns, "standard_concept_id")


def standardize_drug(drug: DataFrame, cases: DataFrame, mapping: DataFrame) -> DataFrame:
    return attach_drug_concepts(dedupe_drug(drug, cases), mapping)


def standardize_reactions(case_outcome: DataFrame, reac: DataFrame) -> DataFrame:
    """Coded reactions with ``caseid``, ``drug_rec_act`` and ``filename`` of a raw reaction row.

    Matched on ``primaryid`` alone; the smallest (caseid, drug_rec_act, filename)
    tuple wins, NULLs last.
    """
    values = ["caseid", "drug_rec_act", "filename"]
    return lookup(case_outcome, reac, ["primaryid"], values).select(*case_outcome.columns, *values)


def standardize_outcomes(outcome_category: DataFrame, cases: DataFrame) -> DataFrame:
    """Coded outcomes with the ``caseid`` of their report (the smallest if several)."""
    case_ids = cases.groupBy("primaryid").agg(F.min("caseid").alias("caseid"))
    return outcome_category.join(case_ids, "primaryid", "left").select(*outcome_category.columns, "caseid")


def standardize_report_sources(rpsr: DataFrame, cases: DataFrame) -> DataFrame:
    """Report-source rows of survivor reports, repeats kept."""
    return keep_survivors(rpsr, cases)


def standardize_therapy(ther: DataFrame, cases: DataFrame) -> DataFrame:
    """Therapy episodes of survivor reports, several per drug and repeats kept."""
    return keep_survivors(ther, cases)


def standardize_indications(case_indication: DataFrame, indi: DataFrame) -> DataFrame:
    """Coded indications with ``caseid`` and ``filename`` of a raw indication row (smallest tuple)."""
    values = ["caseid", "filename"]
    return lookup(case_indication, indi, ["primaryid"], values).select(*case_indication.columns, *values)


def standardize(inputs: dict[str, DataFrame], options: Options = DEFAULT) -> dict[str, DataFrame]:
    """The seven standard tables as lazy DataFrames."""
    cases = inputs["unique_all_case"]
    return {
        "standard_demo": standardize_demo(inputs["demo"], cases, inputs["unique_all_casedemo"], options),
        "standard_drug": standardize_drug(inputs["drug"], cases, inputs["standard_combined_drug_mapping"]),
        "standard_reac": standardize_reactions(inputs["standard_case_outcome"], inputs["reac"]),
        "standard_outc": standardize_outcomes(inputs["standard_case_outcome_category"], cases),
        "standard_rpsr": standardize_report_sources(inputs["rpsr"], cases),
        "standard_ther": standardize_therapy(inputs["ther"], cases),
        "standard_indi": standardize_indications(inputs["standard_case_indication"], inputs["indi"]),
    }


# SQL (DuckDB) stating what the standardization steps return, over the
# input tables registered as views under their own names.

SURVIVING_DEMO_SQL = """
SELECT * FROM demo WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
"""

DEDUPED_DEMO_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY primaryid ORDER BY _ingest_seq DESC) AS rn
  FROM demo WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
) WHERE rn = 1
"""

STANDARD_DEMO_SQL = """
WITH d AS (""" + DEDUPED_DEMO_SQL + """),
c AS (
  SELECT primaryid, event_dt, age, sex, reporter_country FROM (
    SELECT *, row_number() OVER (PARTITION BY primaryid
      ORDER BY event_dt NULLS LAST, age NULLS LAST, sex NULLS LAST, reporter_country NULLS LAST) AS rn
    FROM unique_all_casedemo) WHERE rn = 1
)
SELECT d.primaryid, d.caseid, d.caseversion, d.i_f_code,
       CASE WHEN c.primaryid IS NOT NULL THEN c.event_dt ELSE d.event_dt END AS event_dt,
       d.fda_dt, d.rept_cod, d.mfr_sndr,
       CASE WHEN c.primaryid IS NOT NULL THEN c.age ELSE d.age END AS age,
       d.age_cod,
       CASE WHEN c.primaryid IS NOT NULL THEN c.sex ELSE d.sex END AS sex,
       d.wt, d.wt_cod,
       CASE WHEN c.primaryid IS NOT NULL THEN c.reporter_country ELSE d.reporter_country END AS reporter_country,
       d.occr_country, d._ingest_seq, d._ingest_ts
FROM d LEFT JOIN c ON d.primaryid = c.primaryid
"""

DEDUPED_DRUG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY primaryid, drug_seq ORDER BY _ingest_seq DESC) AS rn
  FROM drug WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
) WHERE rn = 1 OR drug_seq IS NULL
"""

STANDARD_DRUG_SQL = """
WITH d AS (""" + DEDUPED_DRUG_SQL + """),
m AS (SELECT primaryid, drug_seq, min(standard_concept_id) AS standard_concept_id
      FROM standard_combined_drug_mapping GROUP BY primaryid, drug_seq)
SELECT d.*, m.standard_concept_id FROM d LEFT JOIN m ON d.primaryid = m.primaryid AND d.drug_seq = m.drug_seq
"""

STANDARD_REACTIONS_SQL = """
WITH r AS (
  SELECT primaryid, caseid, drug_rec_act, filename FROM (
    SELECT *, row_number() OVER (PARTITION BY primaryid
      ORDER BY caseid NULLS LAST, drug_rec_act NULLS LAST, filename NULLS LAST) AS rn FROM reac) WHERE rn = 1
)
SELECT o.primaryid, o.pt, o.outcome_concept_id, o.snomed_outcome_concept_id, r.caseid, r.drug_rec_act, r.filename
FROM standard_case_outcome o LEFT JOIN r ON o.primaryid = r.primaryid
"""

STANDARD_OUTCOMES_SQL = """
SELECT o.primaryid, o.outc_code, o.snomed_concept_id, u.caseid
FROM standard_case_outcome_category o
LEFT JOIN (SELECT primaryid, min(caseid) AS caseid FROM unique_all_case GROUP BY primaryid) u
  ON o.primaryid = u.primaryid
"""

STANDARD_REPORT_SOURCES_SQL = """
SELECT * FROM rpsr WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
"""

STANDARD_THERAPY_SQL = """
SELECT * FROM ther WHERE primaryid IN (SELECT primaryid FROM unique_all_case)
"""

STANDARD_INDICATIONS_SQL = """
WITH i AS (
  SELECT primaryid, caseid, filename FROM (
    SELECT *, row_number() OVER (PARTITION BY primaryid ORDER BY caseid NULLS LAST, filename NULLS LAST) AS rn
    FROM indi) WHERE rn = 1
)
SELECT c.primaryid, c.indi_drug_seq, c.indi_pt, c.indication_concept_id, c.snomed_indication_concept_id,
       i.caseid, i.filename
FROM standard_case_indication c LEFT JOIN i ON c.primaryid = i.primaryid
"""

GENDER_CONCEPTS_SQL = """
SELECT primaryid, sex,
  CASE sex WHEN 'F' THEN 8532 WHEN 'M' THEN 8507 WHEN 'UNK' THEN 8551 WHEN 'NS' THEN 8521 END AS gender_concept_id
FROM (""" + STANDARD_DEMO_SQL + """)
"""

WEIGHT_UNIT_CONCEPTS_SQL = """
SELECT primaryid, wt_cod,
  CASE wt_cod WHEN 'LBS' THEN 8739 WHEN 'KG' THEN 9529 WHEN 'GMS' THEN 8504 END AS unit_concept_id
FROM (""" + STANDARD_DEMO_SQL + """)
"""

OUTCOME_CONCEPTS_SQL = """
SELECT primaryid, outc_code,
  CASE outc_code WHEN 'DE' THEN 4306655 WHEN 'LT' THEN 40483553 WHEN 'HO' THEN 8715 WHEN 'DS' THEN 37420519
                 WHEN 'CA' THEN 4029540 WHEN 'RI' THEN 4191370 WHEN 'OT' THEN 9177 END AS outcome_concept_id
FROM standard_case_outcome_category
"""
