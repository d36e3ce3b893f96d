"""Jobs of the standardization step and of the per-row cleaning and mapping rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.functions import rules, vocab
from pharmacdm.jobs import context
from pharmacdm.operators.relational import assign_dense_ids, keep_survivors
from pharmacdm.plans import standardize as std
from pharmacdm.plans import transform
from pharmacdm.plans.stage import write_standard
from pharmacdm.schemas import CDM_SCHEMAS, STAGED_SCHEMAS, STANDARD_TABLES
from pharmacdm.session import new_workspace
from pharmacdm.sources.inputs import input_row_counts


def read_faers_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Rows of each of the twelve input tables, read with declared schemas."""
    return input_row_counts(context.inputs(spark, source))


def standardize_faers(spark: SparkSession, source: str) -> DataFrame:
    """Write the seven standard tables and report each one's row count."""
    stored = write_standard(spark, context.inputs(spark, source), new_workspace(spark, "standard"))
    return input_row_counts({name: stored[name] for name in STANDARD_TABLES})


def keep_surviving_reports(spark: SparkSession, source: str) -> DataFrame:
    t = context.inputs(spark, source)
    return keep_survivors(t["demo"], t["unique_all_case"])


def dedupe_demo(spark: SparkSession, source: str) -> DataFrame:
    t = context.inputs(spark, source)
    return std.dedupe_demo(t["demo"], t["unique_all_case"])


def overlay_demographics(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_demo"]


def dedupe_drug(spark: SparkSession, source: str) -> DataFrame:
    t = context.inputs(spark, source)
    return std.dedupe_drug(t["drug"], t["unique_all_case"])


def attach_drug_concepts(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_drug"]


def standardize_reactions(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_reac"]


def standardize_outcomes(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_outc"]


def standardize_report_sources(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_rpsr"]


def standardize_therapy(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_ther"]


def standardize_indications(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_indi"]


def _demo(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_demo"]


def _ther(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_ther"]


def _drug(spark: SparkSession, source: str) -> DataFrame:
    return context.standard(spark, source)["standard_drug"]


def clean_age(spark: SparkSession, source: str) -> DataFrame:
    return _demo(spark, source).select("primaryid", "age", rules.clean_age(F.col("age")).alias("age_clean"))


def repair_event_date(spark: SparkSession, source: str) -> DataFrame:
    return _demo(spark, source).select(
        "primaryid", "event_dt", rules.repair_event_date(F.col("event_dt")).alias("event_dt_repaired")
    )


def parse_report_dates(spark: SparkSession, source: str) -> DataFrame:
    return _ther(spark, source).select(
        "primaryid",
        "dsg_drug_seq",
        "start_dt",
        "end_dt",
        rules.parse_report_date(F.col("start_dt")).alias("start_date"),
        rules.parse_report_date(F.col("end_dt")).alias("end_date"),
    )


def impute_birth_year(spark: SparkSession, source: str) -> DataFrame:
    return transform.with_person_fields(_demo(spark, source)).select(
        "primaryid", "age", "age_cod", "event_dt", "year_of_birth"
    )


def clean_weight(spark: SparkSession, source: str) -> DataFrame:
    return _demo(spark, source).select("primaryid", "wt", "wt_cod", rules.clean_weight(F.col("wt")).alias("wt_value"))


def _durations(spark: SparkSession, source: str) -> DataFrame:
    return transform.with_duration_fields(_ther(spark, source))


def normalize_duration_unit(spark: SparkSession, source: str) -> DataFrame:
    return _durations(spark, source).select("primaryid", "dsg_drug_seq", "dur", "dur_cod", "dur_unit")


def clean_duration(spark: SparkSession, source: str) -> DataFrame:
    return _durations(spark, source).select("primaryid", "dsg_drug_seq", "dur", "dur_cod", "dur_clean")


def resolve_duration_range(spark: SparkSession, source: str) -> DataFrame:
    return _durations(spark, source).select("primaryid", "dsg_drug_seq", "dur", "dur_cod", "dur_resolved")


def duration_to_days(spark: SparkSession, source: str) -> DataFrame:
    return _durations(spark, source).select("primaryid", "dsg_drug_seq", "dur", "dur_cod", "dur_days")


def add_source_key(spark: SparkSession, source: str) -> DataFrame:
    return _drug(spark, source).select(
        "primaryid", "drug_seq", rules.source_key(F.col("primaryid"), F.col("drug_seq")).alias("source_key")
    )


def map_gender(spark: SparkSession, source: str) -> DataFrame:
    return _demo(spark, source).select("primaryid", "sex", vocab.map_gender(F.col("sex")).alias("gender_concept_id"))


def map_route(spark: SparkSession, source: str) -> DataFrame:
    return _drug(spark, source).select(
        "primaryid", "drug_seq", "route", vocab.map_route(F.col("route")).alias("route_concept_id")
    )


def map_outcome(spark: SparkSession, source: str) -> DataFrame:
    outc = context.inputs(spark, source)["standard_case_outcome_category"]
    return outc.select("primaryid", "outc_code", vocab.map_outcome(F.col("outc_code")).alias("outcome_concept_id"))


def map_weight_unit(spark: SparkSession, source: str) -> DataFrame:
    return _demo(spark, source).select("primaryid", "wt_cod", vocab.map_weight_unit(F.col("wt_cod")).alias("unit_concept_id"))


def conform_to_cdm_schema(spark: SparkSession, source: str) -> DataFrame:
    """Standard drug rows shaped to the staged drug exposure columns (unset ones NULL)."""
    drug = _drug(spark, source).select(
        rules.as_long(F.col("caseid")).alias("person_id"),
        F.col("lot_num").alias("lot_number"),
        F.col("drugname").alias("drug_source_value"),
        F.col("route").alias("route_source_value"),
        F.col("dose_unit").alias("dose_unit_source_value"),
    )
    return transform.conform_to_cdm_schema(drug, STAGED_SCHEMAS["drug_exposure"]).select(
        *CDM_SCHEMAS["drug_exposure"].fieldNames(), "drug_exposure_source_id"
    )


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Dense drug exposure ids in the fixed order of the drug exposure table."""
    drug = _drug(spark, source)
    keyed = drug.select(
        rules.as_long(F.col("caseid")).alias("person_id"),
        rules.source_key(F.col("primaryid"), F.col("drug_seq")).alias("_source_key"),
        "primaryid",
        "drug_seq",
        *[F.col(c).cast("string").alias(f"_o_{c}") for c in transform.DRUG_ORDER_TAIL],
    )
    order = ["person_id", "_source_key", "primaryid", "drug_seq", *[f"_o_{c}" for c in transform.DRUG_ORDER_TAIL]]
    return assign_dense_ids(keyed, order, "drug_exposure_id").select("drug_exposure_id", "primaryid", "drug_seq", "person_id")


def link_person_location(spark: SparkSession, source: str) -> DataFrame:
    demo = _demo(spark, source)
    location = context.staged(spark, source)["location"]
    linked = transform.link_person_location(demo, location)
    return linked.select("primaryid", rules.as_long(F.col("caseid")).alias("person_id"), "occr_country", "location_id")



# SQL (DuckDB) stating what the cleaning and mapping jobs return, over the input
# tables registered as views under their own names.

_STANDARD_DEMO = "(" + std.STANDARD_DEMO_SQL + ")"
_STANDARD_THER = "(" + std.STANDARD_THERAPY_SQL + ")"
_STANDARD_DRUG = "(" + std.STANDARD_DRUG_SQL + ")"

CLEAN_AGE_SQL = """
SELECT primaryid, age,
  CASE WHEN age IS NULL THEN NULL
       WHEN starts_with(age, '.') THEN '0' || age
       WHEN starts_with(age, '-') THEN NULL
       WHEN regexp_matches(age, '^0[0-9]') THEN substring(age, 2)
       WHEN regexp_matches(age, '^\\s') THEN substring(age, 2)
       WHEN regexp_matches(age, '[A-Za-z,]') THEN NULL
       ELSE age END AS age_clean
FROM """ + _STANDARD_DEMO

REPAIRED_EVENT_DATE_SQL = """
SELECT primaryid, event_dt,
  CASE WHEN event_dt IS NULL THEN NULL
       WHEN regexp_matches(event_dt, '^[,013-9]0') THEN '2' || substring(event_dt, 2)
       WHEN starts_with(event_dt, '02') OR starts_with(event_dt, '21') THEN '20' || substring(event_dt, 3)
       WHEN regexp_matches(event_dt, '^0[3-9]20') THEN substring(event_dt, 3) || substring(event_dt, 1, 2)
       WHEN starts_with(event_dt, '202') THEN '201' || substring(event_dt, 4)
       WHEN regexp_matches(event_dt, '^1[0-8]') THEN NULL
       ELSE event_dt END AS event_dt_repaired
FROM """ + _STANDARD_DEMO


def date_sql(col: str) -> str:
    """DuckDB expression reading full or partial yyyyMMdd text in ``col`` as a date."""
    padded = (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{8}}$') THEN {col} "
        f"WHEN regexp_matches({col}, '^[0-9]{{6}}$') THEN {col} || '01' "
        f"WHEN regexp_matches({col}, '^[0-9]{{4}}$') THEN {col} || '0101' END"
    )
    fixed = (
        f"substring(({padded}), 1, 4) || "
        f"CASE WHEN substring(({padded}), 5, 2) = '00' THEN '01' ELSE substring(({padded}), 5, 2) END || "
        f"CASE WHEN substring(({padded}), 7, 2) = '00' THEN '01' ELSE substring(({padded}), 7, 2) END"
    )
    return f"CASE WHEN substring(({padded}), 1, 4) <> '0000' THEN CAST(try_strptime({fixed}, '%Y%m%d') AS DATE) END"


THERAPY_DATES_SQL = (
    "SELECT primaryid, dsg_drug_seq, start_dt, end_dt, "
    + date_sql("start_dt") + " AS start_date, "
    + date_sql("end_dt") + " AS end_date FROM " + _STANDARD_THER
)

WEIGHT_VALUE_SQL = """TRY_CAST(
  CASE WHEN wt IS NULL THEN NULL
       WHEN starts_with(wt, '.') THEN '0' || wt
       WHEN starts_with(wt, '-') THEN NULL
       WHEN regexp_matches(wt, '^0[0-9]') THEN substring(wt, 2)
       WHEN regexp_matches(wt, '^\\s') THEN substring(wt, 2)
       WHEN regexp_matches(wt, '[A-Za-z,]') THEN NULL
       WHEN regexp_matches(wt, '^[0-9]+\\.$') THEN wt || '0'
       WHEN regexp_matches(wt, '[-~`/]') THEN NULL
       WHEN regexp_matches(wt, '\\s') THEN NULLIF(regexp_extract(wt, '^[0-9]+\\.*[0-9]+'), '')
       ELSE wt END AS DECIMAL(18, 6))"""

CLEAN_WEIGHT_SQL = "SELECT primaryid, wt, wt_cod, " + WEIGHT_VALUE_SQL + " AS wt_value FROM " + _STANDARD_DEMO

DURATION_UNIT_SQL = """
SELECT primaryid, dsg_drug_seq, dur, dur_cod,
  CASE WHEN t IS NULL THEN NULL
       WHEN t = 'Y' OR starts_with(t, 'YEAR') OR starts_with(t, 'YR') THEN 'YR'
       WHEN starts_with(t, 'MO') THEN 'MON'
       WHEN starts_with(t, 'WEEK') OR starts_with(t, 'WK') THEN 'WK'
       WHEN t = 'D' OR starts_with(t, 'DA') THEN 'DAY'
       WHEN starts_with(t, 'HR') OR starts_with(t, 'HOUR') THEN 'HR'
       WHEN starts_with(t, 'MIN') THEN 'MIN'
       WHEN starts_with(t, 'SEC') THEN 'SEC'
       ELSE t END AS dur_unit
FROM (SELECT *, trim(dur_cod, ' ') AS t FROM """ + _STANDARD_THER + ")"

CLEAN_DURATION_SQL = """
SELECT primaryid, dsg_drug_seq, dur, dur_cod,
  trim(regexp_replace(
    CASE WHEN contains(dur, '>') THEN regexp_replace(dur, '>', '')
         WHEN contains(dur, '<') THEN regexp_replace(dur, '<', '')
         ELSE dur END, '\t', ''), ' ') AS dur_clean
FROM """ + _STANDARD_THER

SOURCE_KEY_SQL = """
SELECT primaryid, drug_seq,
  CASE WHEN regexp_matches(primaryid || drug_seq, '^[0-9]+$') THEN TRY_CAST(primaryid || drug_seq AS BIGINT) END AS source_key
FROM """ + _STANDARD_DRUG

ROUTE_CONCEPTS_SQL = (
    "WITH routes(route, route_concept_id) AS (VALUES "
    + ", ".join("('" + spelling.replace("'", "''") + "', " + str(concept) + ")" for spelling, concept in vocab.ROUTE_SPELLINGS)
    + ") SELECT d.primaryid, d.drug_seq, d.route, r.route_concept_id FROM "
    + _STANDARD_DRUG
    + " d LEFT JOIN routes r ON d.route = r.route"
)


def as_long_sql(col: str) -> str:
    """DuckDB expression reading all-digit text in ``col`` as a 64-bit number."""
    return f"CASE WHEN regexp_matches({col}, '^[0-9]+$') THEN TRY_CAST({col} AS BIGINT) END"


def _strip_sign_and_tab_sql(col: str) -> str:
    no_sign = (
        f"CASE WHEN contains({col}, '>') THEN regexp_replace({col}, '>', '') "
        f"WHEN contains({col}, '<') THEN regexp_replace({col}, '<', '') ELSE {col} END"
    )
    return f"regexp_replace(({no_sign}), '\t', '')"


def resolved_duration_sql(col: str) -> str:
    """DuckDB expression for duration text with ranges replaced by their midpoint."""
    s = _strip_sign_and_tab_sql(col)
    mid = (
        f"regexp_replace(CAST(CAST((TRY_CAST(split_part(({s}), '-', 1) AS DECIMAL(4, 2)) + "
        f"TRY_CAST(split_part(({s}), '-', 2) AS DECIMAL(4, 2))) / 2 AS DECIMAL(4, 2)) AS VARCHAR), '^0\\.', '.')"
    )
    shape = (
        "'^([0-9]-[0-9]|[0-9]-[0-9]{2}|[0-9]{2}-[0-9]{2}|[0-9]\\.[0-9]-[0-9]|[0-9]-[0-9]\\.[0-9])$'"
    )
    return f"trim(CASE WHEN regexp_matches(({s}), {shape}) THEN {mid} ELSE ({s}) END, ' ')"


def duration_days_sql(value: str, unit: str) -> str:
    """DuckDB expression for whole days from a resolved value and a normalized unit."""
    v = f"CASE WHEN regexp_matches({value}, '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({value} AS DECIMAL(30, 10)) END"
    days = (
        f"CASE {unit} WHEN 'YR' THEN ({v}) * 365 WHEN 'MON' THEN ({v}) * 30 WHEN 'WK' THEN ({v}) * 7 "
        f"WHEN 'HR' THEN ({v}) / 24 WHEN 'MIN' THEN ({v}) / 1440 WHEN 'SEC' THEN ({v}) / 86400 END"
    )
    return f"TRY_CAST(round(CAST(({days}) AS DOUBLE)) AS INTEGER)"


_DURATION_UNIT = (
    "CASE WHEN t IS NULL THEN NULL "
    "WHEN t = 'Y' OR starts_with(t, 'YEAR') OR starts_with(t, 'YR') THEN 'YR' "
    "WHEN starts_with(t, 'MO') THEN 'MON' "
    "WHEN starts_with(t, 'WEEK') OR starts_with(t, 'WK') THEN 'WK' "
    "WHEN t = 'D' OR starts_with(t, 'DA') THEN 'DAY' "
    "WHEN starts_with(t, 'HR') OR starts_with(t, 'HOUR') THEN 'HR' "
    "WHEN starts_with(t, 'MIN') THEN 'MIN' WHEN starts_with(t, 'SEC') THEN 'SEC' ELSE t END"
)

RESOLVED_DURATION_SQL = (
    "SELECT primaryid, dsg_drug_seq, dur, dur_cod, " + resolved_duration_sql("dur") + " AS dur_resolved FROM "
    + _STANDARD_THER
)

DURATION_DAYS_SQL = (
    "SELECT primaryid, dsg_drug_seq, dur, dur_cod, "
    + duration_days_sql(resolved_duration_sql("dur"), "(" + _DURATION_UNIT + ")")
    + " AS dur_days FROM (SELECT *, trim(dur_cod, ' ') AS t FROM " + _STANDARD_THER + ")"
)


_AGE_CLEAN = (
    "CASE WHEN age IS NULL THEN NULL WHEN starts_with(age, '.') THEN '0' || age "
    "WHEN starts_with(age, '-') THEN NULL WHEN regexp_matches(age, '^0[0-9]') THEN substring(age, 2) "
    "WHEN regexp_matches(age, '^\\s') THEN substring(age, 2) WHEN regexp_matches(age, '[A-Za-z,]') THEN NULL "
    "ELSE age END"
)

_REPAIRED = (
    "CASE WHEN event_dt IS NULL THEN NULL "
    "WHEN regexp_matches(event_dt, '^[,013-9]0') THEN '2' || substring(event_dt, 2) "
    "WHEN starts_with(event_dt, '02') OR starts_with(event_dt, '21') THEN '20' || substring(event_dt, 3) "
    "WHEN regexp_matches(event_dt, '^0[3-9]20') THEN substring(event_dt, 3) || substring(event_dt, 1, 2) "
    "WHEN starts_with(event_dt, '202') THEN '201' || substring(event_dt, 4) "
    "WHEN regexp_matches(event_dt, '^1[0-8]') THEN NULL ELSE event_dt END"
)


def birth_year_sql() -> str:
    """DuckDB expression for the birth year from age, age_cod and event_dt of a demographics row."""
    digits = f"regexp_replace(split_part(substring(({_AGE_CLEAN}), 1, 6), '.', 1), '[^0-9]', '', 'g')"
    n = f"CASE WHEN {digits} <> '' THEN TRY_CAST({digits} AS BIGINT) END"
    d = date_sql("(" + _REPAIRED + ")")
    year = (
        f"CASE age_cod WHEN 'DEC' THEN year({d}) - 10 * ({n}) WHEN 'YR' THEN year({d}) - ({n}) "
        f"WHEN 'MON' THEN year({d} - to_months(CAST({n} AS INTEGER))) "
        f"WHEN 'WK' THEN year({d} - to_days(CAST(7 * ({n}) AS INTEGER))) "
        f"WHEN 'DY' THEN year({d} - to_days(CAST({n} AS INTEGER))) "
        f"WHEN 'HR' THEN year({d} - to_days(CAST(ceil(({n}) / 24) AS INTEGER))) END"
    )
    return f"CASE WHEN ({year}) BETWEEN 1 AND 9999 THEN CAST(({year}) AS INTEGER) END"


BIRTH_YEARS_SQL = "SELECT primaryid, age, age_cod, event_dt, " + birth_year_sql() + " AS year_of_birth FROM " + _STANDARD_DEMO
