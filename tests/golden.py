"""Two invented cases with every input table, and a helper to build DataFrames from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.schemas import INPUT_SCHEMAS


def frame(spark: SparkSession, table: str, columns: list[str], rows: list[tuple]) -> DataFrame:
    """Rows of an input table given only some columns; the others are NULL."""
    schema = INPUT_SCHEMAS[table]
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(name) for name in schema.fieldNames()))
    df = spark.createDataFrame(full, schema)
    if "_ingest_ts" in schema.fieldNames():
        df = df.withColumn("_ingest_ts", F.coalesce("_ingest_ts", F.lit("2014-01-01 00:00:00").cast("timestamp")))
    return df


def golden_inputs(spark: SparkSession, rename: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Case 100 (report 1001 superseded by 1002) and case 200 (report 2001).

    ``rename`` maps case ids to others (report ids follow: 1001 -> 3001 for 100 -> 300).
    """
    rename = rename or {}

    def case(c: str) -> str:
        return rename.get(c, c)

    def report(p: str) -> str:
        c = case(p[0] + "00")
        return c[0] + p[1:]

    demo = [
        (report("1001"), case("100"), "20130501", "44", "YR", "F", "60", "KG", "US", 1),
        (report("1002"), case("100"), None, None, "YR", None, "61", "KG", "US", 2),
        (report("1002"), case("100"), None, None, "YR", None, "062", "KG", "US", 3),
        (report("2001"), case("200"), "30140110", "2", "WK", "X", "8LB", "LBS", "CA", 4),
    ]
    drug = [
        (report("1001"), case("100"), "1", "A", "Oral", 1),
        (report("1002"), case("100"), "1", "A", "Oral", 2),
        (report("1002"), case("100"), "2", "B", "oral", 3),
        (report("2001"), case("200"), "1", "A", "INTRAVENOUS DRIP", 4),
    ]
    ther = [
        (report("1002"), case("100"), "1", "20130401", "20130410", None, None),
        (report("1002"), case("100"), "1", "20130420", "20130430", None, None),
        (report("1002"), case("100"), "2", "201303", None, "2-3", "WEEKS"),
        (report("2001"), case("200"), "1", None, None, "5", "HR"),
    ]
    raw = [(report("1001"), case("100")), (report("1002"), case("100")), (report("2001"), case("200"))]
    return {
        "demo": frame(
            spark, "demo",
            ["primaryid", "caseid", "event_dt", "age", "age_cod", "sex", "wt", "wt_cod", "occr_country", "_ingest_seq"],
            demo,
        ),
        "drug": frame(spark, "drug", ["primaryid", "caseid", "drug_seq", "drugname", "route", "_ingest_seq"], drug),
        "ther": frame(
            spark, "ther", ["primaryid", "caseid", "dsg_drug_seq", "start_dt", "end_dt", "dur", "dur_cod"], ther
        ),
        "reac": frame(spark, "reac", ["primaryid", "caseid", "pt"], [(p, c, "Rash") for p, c in raw]),
        "indi": frame(spark, "indi", ["primaryid", "caseid", "indi_pt"], [(p, c, "Pain") for p, c in raw]),
        "rpsr": frame(spark, "rpsr", ["primaryid", "caseid", "rpsr_cod"], [(p, c, "CSM") for p, c in raw]),
        "unique_all_case": frame(
            spark, "unique_all_case", ["primaryid", "caseid"], [(report("1002"), case("100")), (report("2001"), case("200"))]
        ),
        "unique_all_casedemo": frame(
            spark, "unique_all_casedemo", ["primaryid", "caseid", "event_dt", "age", "sex"],
            [(report("1002"), case("100"), "20130501", "45", "F")],
        ),
        "standard_combined_drug_mapping": frame(
            spark, "standard_combined_drug_mapping", ["primaryid", "drug_seq", "standard_concept_id"],
            [(report("1002"), "1", 9001), (report("2001"), "1", 9001)],
        ),
        "standard_case_outcome": frame(
            spark, "standard_case_outcome", ["primaryid", "pt", "outcome_concept_id", "snomed_outcome_concept_id"],
            [(report("1002"), "Nausea", 7001, 8001), (report("1002"), "Rash", 7002, None), (report("2001"), "Rash", 7002, None)],
        ),
        "standard_case_outcome_category": frame(
            spark, "standard_case_outcome_category", ["primaryid", "outc_code"], [(report("1002"), "DE"), (report("2001"), "HO")]
        ),
        "standard_case_indication": frame(
            spark, "standard_case_indication",
            ["primaryid", "indi_drug_seq", "indi_pt", "indication_concept_id", "snomed_indication_concept_id"],
            [(report("1002"), "1", "Pain", 6001, 5001), (report("2001"), "1", "Fever", 6002, None)],
        ),
    }
