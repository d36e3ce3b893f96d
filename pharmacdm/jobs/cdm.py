"""Jobs of the transform, link, load and convert steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.jobs import context
from pharmacdm.plans import convert as conv
from pharmacdm.plans import checks, links, load, periods, preview, reconcile, transform, upstream
from pharmacdm.jobs import standard as standard_jobs
from pharmacdm.jobs.standard import as_long_sql, date_sql
from pharmacdm.plans import standardize as std_plans
from pharmacdm.schemas import CDM_SCHEMAS
from pharmacdm.session import new_workspace
from pharmacdm.sources.sinks import read_layer, write_layer


def _staged(spark: SparkSession, source: str, name: str) -> DataFrame:
    return context.staged(spark, source)[name].select(*CDM_SCHEMAS[name].fieldNames())


def transform_location(spark: SparkSession, source: str) -> DataFrame:
    return _staged(spark, source, "location")


def transform_person(spark: SparkSession, source: str) -> DataFrame:
    return _staged(spark, source, "person")


def transform_condition_occurrence(spark: SparkSession, source: str) -> DataFrame:
    return _staged(spark, source, "condition_occurrence")


def transform_death(spark: SparkSession, source: str) -> DataFrame:
    return _staged(spark, source, "death")


def transform_drug_exposure(spark: SparkSession, source: str) -> DataFrame:
    return context.staged(spark, source)["drug_exposure"].select(
        *CDM_SCHEMAS["drug_exposure"].fieldNames(), "drug_exposure_source_id"
    )


def transform_observation(spark: SparkSession, source: str) -> DataFrame:
    return _staged(spark, source, "observation")


def transform_fact_relationship(spark: SparkSession, source: str) -> DataFrame:
    return _staged(spark, source, "fact_relationship")


def transform_measurement(spark: SparkSession, source: str) -> DataFrame:
    return _staged(spark, source, "measurement")


def preview_rule_options(spark: SparkSession, source: str) -> DataFrame:
    """Rows of the staged tables that each optional rule would change."""
    return preview.preview_rule_options(context.inputs(spark, source), *context.layers(spark, source))


def reconcile_input_rows(spark: SparkSession, source: str) -> DataFrame:
    """What became of every raw demo, drug, reac and indi row."""
    return reconcile.reconcile_input_rows(context.inputs(spark, source))


def _therapy(spark: SparkSession, source: str) -> DataFrame:
    return transform.therapy_by_drug(context.standard(spark, source)["standard_ther"])


def impute_condition_start(spark: SparkSession, source: str) -> DataFrame:
    indi = context.standard(spark, source)["standard_indi"]
    return transform.impute_condition_start(indi, _therapy(spark, source)).select(
        "primaryid", "indi_drug_seq", "indi_pt", "start_dt_raw", "condition_start_date"
    )


def impute_death_date(spark: SparkSession, source: str) -> DataFrame:
    return transform.impute_death_date(context.standard(spark, source)["standard_ther"])


def attach_exposure_dates(spark: SparkSession, source: str) -> DataFrame:
    drug = context.standard(spark, source)["standard_drug"]
    return transform.attach_exposure_dates(drug, _therapy(spark, source)).select(
        "primaryid", "drug_seq", "start_date", "end_date"
    )


def derive_days_supply(spark: SparkSession, source: str) -> DataFrame:
    drug = context.standard(spark, source)["standard_drug"]
    dated = transform.attach_exposure_dates(drug, _therapy(spark, source))
    return dated.select("primaryid", "drug_seq", transform.days_supply("start_date", "end_date", "min_dur_days").alias("days_supply"))


def reaction_observations(spark: SparkSession, source: str) -> DataFrame:
    return transform.reaction_observations(context.standard(spark, source)["standard_reac"]).drop("caseid")


def outcome_observations(spark: SparkSession, source: str) -> DataFrame:
    return transform.outcome_observations(context.standard(spark, source)["standard_outc"]).drop("caseid")


def link_drug_reactions(spark: SparkSession, source: str) -> DataFrame:
    s = context.staged(spark, source)
    return links.link_drug_reactions(s["drug_exposure"], s["observation"])


def link_drug_indications(spark: SparkSession, source: str) -> DataFrame:
    s = context.staged(spark, source)
    return links.link_drug_indications(s["drug_exposure"], s["condition_occurrence"])


def fill_required(spark: SparkSession, source: str) -> DataFrame:
    de = context.staged(spark, source)["drug_exposure"]
    return load.fill_required(
        de.select("drug_exposure_id", "drug_concept_id", "drug_exposure_start_date", "drug_exposure_end_date"),
        "drug_exposure",
    )


def offset_ids(spark: SparkSession, source: str) -> DataFrame:
    """New drug exposure ids of the odd-digit reports, shifted past an even-digit target."""
    _, staged, offsets = context.filled(spark, source)
    offset = offsets["drug_exposure"]
    return staged["drug_exposure"].select(
        F.col("drug_exposure_id").alias("staged_id"), (F.col("drug_exposure_id") + F.lit(offset)).alias("new_id")
    )


def reject_unlinked_rows(spark: SparkSession, source: str) -> DataFrame:
    return load.reject_unlinked_rows(context.staged(spark, source))


def detect_reloaded_cases(spark: SparkSession, source: str) -> DataFrame:
    target, _ = context.converted(spark, source)
    return load.reloaded_persons(context.staged(spark, source)["person"], target.table("person"))


def _loaded(spark: SparkSession, source: str, name: str) -> DataFrame:
    target, _ = context.converted(spark, source)
    return target.table(name)


def load_location(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "location")


def load_person(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "person")


def load_condition_occurrence(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "condition_occurrence")


def load_death(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "death")


def load_drug_exposure(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "drug_exposure")


def load_observation(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "observation")


def load_fact_relationship(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "fact_relationship")


def load_measurement(spark: SparkSession, source: str) -> DataFrame:
    return _loaded(spark, source, "measurement")


def convert_faers_to_cdm(spark: SparkSession, source: str) -> DataFrame:
    """Standardize, transform and load the whole input into an empty target; rows per table."""
    _, counts = context.converted(spark, source, fresh=True)
    return counts


def choose_surviving_reports(spark: SparkSession, source: str) -> DataFrame:
    """The standing report of each case, from the raw tables alone."""
    tables = context.inputs(spark, source)
    return upstream.choose_surviving_reports(tables["demo"], tables["drug"], tables["reac"])


def code_names_by_precedent(spark: SparkSession, source: str) -> DataFrame:
    """Concepts of all reported names, by what the same names were coded to."""
    return upstream.code_names_by_precedent(context.inputs(spark, source))


def convert_without_upstream(spark: SparkSession, source: str) -> DataFrame:
    """Convert the whole input with cases chosen and names coded from the raw tables."""
    work = new_workspace(spark, "upstream")
    return upstream.convert_without_upstream(spark, context.inputs(spark, source), f"{work}/target", f"{work}/layers")


def convert_into_filled_target(spark: SparkSession, source: str) -> DataFrame:
    """Convert the even-digit reports into an empty target, then the others into it."""
    counts, _, _ = context.filled(spark, source)
    return counts.filter("table_name <> 'rejects'")


def restart_convert_after_stop(spark: SparkSession, source: str) -> DataFrame:
    """Stop a conversion after four of its nine target tables, then run it again to the end."""
    work = new_workspace(spark, "restart")
    return conv.convert_with_restart(spark, context.inputs(spark, source), f"{work}/target", f"{work}/layers", stop_after=4)


def load_quarterly_batches(spark: SparkSession, source: str) -> DataFrame:
    work = new_workspace(spark, "quarterly")
    return conv.load_quarterly_batches(spark, context.inputs(spark, source), f"{work}/target", f"{work}/layers")


def check_loaded_cdm(spark: SparkSession, source: str) -> DataFrame:
    """Broken references, missing values and impossible dates in the loaded CDM tables."""
    target, _ = context.converted(spark, source)
    return checks.check_cdm({name: target.table(name) for name in CDM_SCHEMAS})


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as table ``name`` in a folder of its own and read back."""
    work = new_workspace(spark, name)
    write_layer(df, work, name)
    return read_layer(spark, work, name, df.schema)


def build_drug_eras(spark: SparkSession, source: str) -> DataFrame:
    """The CDM drug_era table: continuous use of a drug by a person."""
    return _written(spark, periods.build_drug_eras(context.staged(spark, source)["drug_exposure"]), "drug_era")


def build_observation_periods(spark: SparkSession, source: str) -> DataFrame:
    """The CDM observation_period table: the span of recorded dates of each person."""
    return _written(spark, periods.build_observation_periods(context.staged(spark, source)), "observation_period")


# SQL (DuckDB) stating what the staged-table jobs return, over the input tables
# registered as views under their own names.

_STANDARD_DEMO = "(" + std_plans.STANDARD_DEMO_SQL + ")"
_STANDARD_THER = "(" + std_plans.STANDARD_THERAPY_SQL + ")"

LOCATIONS_SQL = """
SELECT row_number() OVER (ORDER BY location_source_value) AS location_id, location_source_value
FROM (SELECT DISTINCT occr_country AS location_source_value FROM """ + _STANDARD_DEMO + """
      WHERE occr_country IS NOT NULL)
"""

PERSON_LOCATIONS_SQL = (
    "SELECT d.primaryid, " + as_long_sql("d.caseid") + " AS person_id, d.occr_country, l.location_id FROM "
    + _STANDARD_DEMO + " d LEFT JOIN (" + LOCATIONS_SQL + ") l ON d.occr_country = l.location_source_value"
)

DEATH_DATES_SQL = (
    "SELECT caseid, end_dt_raw, " + date_sql("end_dt_raw") + " AS death_date FROM "
    "(SELECT caseid, max(end_dt) AS end_dt_raw FROM " + _STANDARD_THER + " WHERE caseid IS NOT NULL GROUP BY caseid)"
)

DEATHS_SQL = (
    "SELECT " + as_long_sql("o.caseid") + " AS person_id, dd.death_date, 38003566 AS death_type_concept_id FROM ("
    + std_plans.STANDARD_OUTCOMES_SQL + ") o LEFT JOIN (" + DEATH_DATES_SQL + ") dd ON o.caseid = dd.caseid "
    "WHERE o.outc_code = 'DE'"
)

CONDITION_STARTS_SQL = (
    "WITH t AS (SELECT primaryid, dsg_drug_seq, min(start_dt) AS start_dt_raw FROM " + _STANDARD_THER
    + " GROUP BY primaryid, dsg_drug_seq) "
    "SELECT i.primaryid, i.indi_drug_seq, i.indi_pt, t.start_dt_raw, " + date_sql("t.start_dt_raw")
    + " AS condition_start_date FROM standard_case_indication i "
    "LEFT JOIN t ON i.primaryid = t.primaryid AND i.indi_drug_seq = t.dsg_drug_seq"
)

EXPOSURE_DATES_SQL = (
    "WITH e AS (SELECT primaryid, dsg_drug_seq, start_dt, end_dt FROM ("
    "SELECT *, row_number() OVER (PARTITION BY primaryid, dsg_drug_seq "
    "ORDER BY start_dt NULLS LAST, end_dt NULLS LAST) AS rn FROM " + _STANDARD_THER
    + " WHERE start_dt IS NOT NULL OR end_dt IS NOT NULL) WHERE rn = 1) "
    "SELECT d.primaryid, d.drug_seq, " + date_sql("e.start_dt") + " AS start_date, "
    + date_sql("e.end_dt") + " AS end_date FROM (" + std_plans.STANDARD_DRUG_SQL + ") d "
    "LEFT JOIN e ON d.primaryid = e.primaryid AND d.drug_seq = e.dsg_drug_seq"
)

REACTION_OBSERVATIONS_SQL = (
    "SELECT " + as_long_sql("caseid") + " AS person_id, outcome_concept_id AS observation_concept_id, "
    "44814721 AS observation_type_concept_id, 44788367 AS qualifier_concept_id, pt AS observation_source_value "
    "FROM (" + std_plans.STANDARD_REACTIONS_SQL + ")"
)

OUTCOME_OBSERVATIONS_SQL = (
    "SELECT " + as_long_sql("caseid") + " AS person_id, "
    "CASE outc_code WHEN 'DE' THEN 4306655 WHEN 'LT' THEN 40483553 WHEN 'HO' THEN 8715 WHEN 'DS' THEN 37420519 "
    "WHEN 'CA' THEN 4029540 WHEN 'RI' THEN 4191370 WHEN 'OT' THEN 9177 END AS observation_concept_id, "
    "44814721 AS observation_type_concept_id, 44803440 AS qualifier_concept_id, outc_code AS observation_source_value "
    "FROM (" + std_plans.STANDARD_OUTCOMES_SQL + ") WHERE outc_code IS NOT NULL"
)

DAYS_SUPPLY_SQL = (
    "WITH t AS (SELECT primaryid, dsg_drug_seq, min(dur_days) AS min_dur FROM ("
    + standard_jobs.DURATION_DAYS_SQL + ") GROUP BY primaryid, dsg_drug_seq) "
    "SELECT primaryid, drug_seq, CAST(CASE WHEN raw = 0 THEN 1 ELSE raw END AS INTEGER) AS days_supply FROM ("
    "SELECT e.primaryid, e.drug_seq, CASE WHEN e.start_date IS NOT NULL AND e.end_date IS NOT NULL "
    "THEN datediff('day', e.start_date, e.end_date) + 1 ELSE t.min_dur END AS raw FROM ("
    + EXPOSURE_DATES_SQL + ") e LEFT JOIN t ON e.primaryid = t.primaryid AND e.drug_seq = t.dsg_drug_seq)"
)

MEASUREMENTS_SQL = (
    "SELECT row_number() OVER (ORDER BY person_id NULLS LAST, measurement_date NULLS LAST, "
    "value_as_number NULLS LAST, unit_concept_id NULLS LAST, unit_source_value NULLS LAST, "
    "value_source_value NULLS LAST, primaryid NULLS LAST) AS measurement_id, person_id, "
    "3025315 AS measurement_concept_id, measurement_date, 44818704 AS measurement_type_concept_id, value_as_number, "
    "unit_concept_id, CAST(NULL AS VARCHAR) AS measurement_source_value, unit_source_value, value_source_value FROM ("
    "SELECT " + as_long_sql("caseid") + " AS person_id, " + date_sql("event_dt") + " AS measurement_date, "
    + standard_jobs.WEIGHT_VALUE_SQL + " AS value_as_number, "
    "CASE wt_cod WHEN 'LBS' THEN 8739 WHEN 'KG' THEN 9529 WHEN 'GMS' THEN 8504 END AS unit_concept_id, "
    "wt_cod AS unit_source_value, wt AS value_source_value, primaryid FROM " + _STANDARD_DEMO + " WHERE wt IS NOT NULL)"
)

CONDITIONS_SQL = (
    "WITH s AS (SELECT primaryid, dsg_drug_seq, min(start_dt) AS start_dt FROM " + _STANDARD_THER
    + " GROUP BY primaryid, dsg_drug_seq), c AS (SELECT " + as_long_sql("i.caseid") + " AS person_id, "
    "coalesce(i.snomed_indication_concept_id, i.indication_concept_id) AS condition_concept_id, "
    + date_sql("s.start_dt") + " AS condition_start_date, i.indi_pt AS condition_source_value, "
    + as_long_sql("i.primaryid || i.indi_drug_seq") + " AS condition_occurrence_source_id, "
    "CASE WHEN i.snomed_indication_concept_id IS NOT NULL THEN 0 ELSE 1 END AS branch, i.primaryid, i.indi_drug_seq, "
    "i.indication_concept_id, i.filename FROM (" + std_plans.STANDARD_INDICATIONS_SQL + ") i "
    "LEFT JOIN s ON i.primaryid = s.primaryid AND i.indi_drug_seq = s.dsg_drug_seq) "
    "SELECT row_number() OVER (ORDER BY branch, person_id NULLS LAST, condition_occurrence_source_id NULLS LAST, "
    "condition_concept_id NULLS LAST, condition_source_value NULLS LAST, condition_start_date NULLS LAST, "
    "primaryid NULLS LAST, indi_drug_seq NULLS LAST, indication_concept_id NULLS LAST, filename NULLS LAST) "
    "AS condition_occurrence_id, person_id, condition_concept_id, condition_start_date, "
    "45905770 AS condition_type_concept_id, condition_source_value, condition_occurrence_source_id FROM c"
)

OBSERVATIONS_SQL = (
    "WITH x AS (SELECT 0 AS branch, " + as_long_sql("caseid") + " AS person_id, outcome_concept_id AS concept, "
    "44788367 AS qualifier, pt AS source_value, caseid FROM (" + std_plans.STANDARD_REACTIONS_SQL + ") "
    "UNION ALL SELECT 1, " + as_long_sql("caseid") + ", "
    "CASE outc_code WHEN 'DE' THEN 4306655 WHEN 'LT' THEN 40483553 WHEN 'HO' THEN 8715 WHEN 'DS' THEN 37420519 "
    "WHEN 'CA' THEN 4029540 WHEN 'RI' THEN 4191370 WHEN 'OT' THEN 9177 END, 44803440, outc_code, caseid "
    "FROM (" + std_plans.STANDARD_OUTCOMES_SQL + ") WHERE outc_code IS NOT NULL), "
    "d AS (SELECT caseid, " + date_sql("event_dt") + " AS observation_date FROM ("
    "SELECT caseid, min(event_dt) AS event_dt FROM " + _STANDARD_DEMO + " WHERE caseid IS NOT NULL GROUP BY caseid)) "
    "SELECT row_number() OVER (ORDER BY branch, person_id NULLS LAST, concept NULLS LAST, source_value NULLS LAST, "
    "observation_date NULLS LAST, x.caseid NULLS LAST) AS observation_id, person_id, concept AS observation_concept_id, "
    "observation_date, 44814721 AS observation_type_concept_id, qualifier AS qualifier_concept_id, "
    "source_value AS observation_source_value FROM x LEFT JOIN d ON x.caseid = d.caseid"
)

PERSONS_SQL = (
    "SELECT " + as_long_sql("d.caseid") + " AS person_id, "
    "CASE d.sex WHEN 'F' THEN 8532 WHEN 'M' THEN 8507 WHEN 'UNK' THEN 8551 WHEN 'NS' THEN 8521 END AS gender_concept_id, "
    + standard_jobs.birth_year_sql().replace("age_cod", "d.age_cod")
    + " AS year_of_birth, CAST(NULL AS INTEGER) AS race_concept_id, CAST(NULL AS INTEGER) AS ethnicity_concept_id, "
    "l.location_id, CAST(" + as_long_sql("d.caseid") + " AS VARCHAR) AS person_source_value, d.sex AS gender_source_value "
    "FROM " + _STANDARD_DEMO + " d LEFT JOIN (" + LOCATIONS_SQL + ") l ON d.occr_country = l.location_source_value"
)
