"""Jobs compared with SQL that states their result, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from pharmacdm.jobs import analytics, cdm, standard
from pharmacdm.plans import analytics as an
from pharmacdm.plans import standardize as st
from pharmacdm.plans import upstream
from pharmacdm.schemas import INPUT_TABLES

CASES = {
    "keep_surviving_reports": (standard.keep_surviving_reports, st.SURVIVING_DEMO_SQL),
    "dedupe_demo": (standard.dedupe_demo, st.DEDUPED_DEMO_SQL),
    "overlay_demographics": (standard.overlay_demographics, st.STANDARD_DEMO_SQL),
    "dedupe_drug": (standard.dedupe_drug, st.DEDUPED_DRUG_SQL),
    "attach_drug_concepts": (standard.attach_drug_concepts, st.STANDARD_DRUG_SQL),
    "standardize_reactions": (standard.standardize_reactions, st.STANDARD_REACTIONS_SQL),
    "standardize_outcomes": (standard.standardize_outcomes, st.STANDARD_OUTCOMES_SQL),
    "standardize_report_sources": (standard.standardize_report_sources, st.STANDARD_REPORT_SOURCES_SQL),
    "standardize_therapy": (standard.standardize_therapy, st.STANDARD_THERAPY_SQL),
    "standardize_indications": (standard.standardize_indications, st.STANDARD_INDICATIONS_SQL),
    "map_gender": (standard.map_gender, st.GENDER_CONCEPTS_SQL),
    "map_weight_unit": (standard.map_weight_unit, st.WEIGHT_UNIT_CONCEPTS_SQL),
    "map_outcome": (standard.map_outcome, st.OUTCOME_CONCEPTS_SQL),
    "case_version_history": (analytics.case_version_history, an.CASE_VERSION_HISTORY_SQL),
    "country_report_counts": (analytics.country_report_counts, an.COUNTRY_REPORT_COUNTS_SQL),
    "clean_age": (standard.clean_age, standard.CLEAN_AGE_SQL),
    "repair_event_date": (standard.repair_event_date, standard.REPAIRED_EVENT_DATE_SQL),
    "parse_report_dates": (standard.parse_report_dates, standard.THERAPY_DATES_SQL),
    "clean_weight": (standard.clean_weight, standard.CLEAN_WEIGHT_SQL),
    "normalize_duration_unit": (standard.normalize_duration_unit, standard.DURATION_UNIT_SQL),
    "clean_duration": (standard.clean_duration, standard.CLEAN_DURATION_SQL),
    "add_source_key": (standard.add_source_key, standard.SOURCE_KEY_SQL),
    "map_route": (standard.map_route, standard.ROUTE_CONCEPTS_SQL),
    "resolve_duration_range": (standard.resolve_duration_range, standard.RESOLVED_DURATION_SQL),
    "duration_to_days": (standard.duration_to_days, standard.DURATION_DAYS_SQL),
    "transform_location": (cdm.transform_location, cdm.LOCATIONS_SQL),
    "link_person_location": (standard.link_person_location, cdm.PERSON_LOCATIONS_SQL),
    "impute_death_date": (cdm.impute_death_date, cdm.DEATH_DATES_SQL),
    "transform_death": (cdm.transform_death, cdm.DEATHS_SQL),
    "impute_birth_year": (standard.impute_birth_year, standard.BIRTH_YEARS_SQL),
    "transform_person": (cdm.transform_person, cdm.PERSONS_SQL),
    "transform_measurement": (cdm.transform_measurement, cdm.MEASUREMENTS_SQL),
    "transform_condition_occurrence": (cdm.transform_condition_occurrence, cdm.CONDITIONS_SQL),
    "transform_observation": (cdm.transform_observation, cdm.OBSERVATIONS_SQL),
    "impute_condition_start": (cdm.impute_condition_start, cdm.CONDITION_STARTS_SQL),
    "attach_exposure_dates": (cdm.attach_exposure_dates, cdm.EXPOSURE_DATES_SQL),
    "derive_days_supply": (cdm.derive_days_supply, cdm.DAYS_SUPPLY_SQL),
    "reaction_observations": (cdm.reaction_observations, cdm.REACTION_OBSERVATIONS_SQL),
    "outcome_observations": (cdm.outcome_observations, cdm.OUTCOME_OBSERVATIONS_SQL),
    "code_names_by_precedent": (cdm.code_names_by_precedent, upstream.NAME_CONCEPTS_SQL),
    "reports_per_quarter": (analytics.reports_per_quarter, analytics.REPORTS_PER_QUARTER_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(source: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=_key)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    source = os.path.join(data_dir, scale)
    result = job(spark, source)
    got = sorted((tuple(_norm(v) for v in row) for row in result.collect()), key=_key)
    assert got == duck(source, sql, result.columns)
