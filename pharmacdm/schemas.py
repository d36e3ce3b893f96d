"""Declared schemas of the input, standard and CDM tables; nothing is inferred."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from 'name type, name type, ...' (no session needed)."""
    fields = []
    for name, kind in re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", spec):
        if kind.startswith("decimal"):
            precision, scale = map(int, re.findall(r"\d+", kind))
            dtype: T.DataType = T.DecimalType(precision, scale)
        else:
            dtype = _TYPES[kind]
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


# The twelve input tables: six raw quarterly report files and six upstream
# results that chose one report per case and coded names to concept ids.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "demo": _struct(
        "primaryid string, caseid string, caseversion string, i_f_code string, event_dt string, "
        "fda_dt string, rept_cod string, mfr_sndr string, age string, age_cod string, sex string, "
        "wt string, wt_cod string, reporter_country string, occr_country string, "
        "_ingest_seq bigint, _ingest_ts timestamp"
    ),
    "drug": _struct(
        "primaryid string, caseid string, drug_seq string, role_cod string, drugname string, "
        "route string, lot_num string, dose_amt string, dose_unit string, "
        "_ingest_seq bigint, _ingest_ts timestamp"
    ),
    "reac": _struct("primaryid string, caseid string, pt string, drug_rec_act string, filename string"),
    "rpsr": _struct("primaryid string, caseid string, rpsr_cod string"),
    "ther": _struct(
        "primaryid string, caseid string, dsg_drug_seq string, start_dt string, end_dt string, "
        "dur string, dur_cod string"
    ),
    "indi": _struct("primaryid string, caseid string, indi_drug_seq string, indi_pt string, filename string"),
    "unique_all_case": _struct("primaryid string, caseid string"),
    "unique_all_casedemo": _struct(
        "primaryid string, caseid string, event_dt string, age string, sex string, reporter_country string"
    ),
    "standard_combined_drug_mapping": _struct("primaryid string, drug_seq string, standard_concept_id int"),
    "standard_case_outcome": _struct(
        "primaryid string, pt string, outcome_concept_id int, snomed_outcome_concept_id int"
    ),
    "standard_case_outcome_category": _struct("primaryid string, outc_code string, snomed_concept_id int"),
    "standard_case_indication": _struct(
        "primaryid string, indi_drug_seq string, indi_pt string, indication_concept_id int, "
        "snomed_indication_concept_id int"
    ),
}

INPUT_TABLES = list(INPUT_SCHEMAS)

# Tables whose load order decides which duplicate survives.
ORDERED_TABLES = ("demo", "drug")

STANDARD_TABLES = [
    "standard_demo",
    "standard_drug",
    "standard_reac",
    "standard_outc",
    "standard_rpsr",
    "standard_ther",
    "standard_indi",
]

# CDM tables in load order, with the columns this conversion fills.
CDM_SCHEMAS: dict[str, T.StructType] = {
    "location": _struct("location_id bigint, location_source_value string"),
    "person": _struct(
        "person_id bigint, gender_concept_id int, year_of_birth int, race_concept_id int, "
        "ethnicity_concept_id int, location_id bigint, person_source_value string, gender_source_value string"
    ),
    "condition_occurrence": _struct(
        "condition_occurrence_id bigint, person_id bigint, condition_concept_id int, condition_start_date date, "
        "condition_type_concept_id int, condition_source_value string, condition_occurrence_source_id bigint"
    ),
    "death": _struct("person_id bigint, death_date date, death_type_concept_id int"),
    "drug_exposure": _struct(
        "drug_exposure_id bigint, person_id bigint, drug_concept_id int, drug_exposure_start_date date, "
        "drug_exposure_end_date date, drug_type_concept_id int, days_supply int, route_concept_id int, "
        "lot_number string, drug_source_value string, route_source_value string, dose_unit_source_value string"
    ),
    "observation": _struct(
        "observation_id bigint, person_id bigint, observation_concept_id int, observation_date date, "
        "observation_type_concept_id int, qualifier_concept_id int, observation_source_value string"
    ),
    "fact_relationship": _struct(
        "domain_concept_id_1 int, fact_id_1 bigint, domain_concept_id_2 int, fact_id_2 bigint, "
        "relationship_concept_id int"
    ),
    "measurement": _struct(
        "measurement_id bigint, person_id bigint, measurement_concept_id int, measurement_date date, "
        "measurement_type_concept_id int, value_as_number decimal(18,6), unit_concept_id int, "
        "measurement_source_value string, unit_source_value string, value_source_value string"
    ),
}

CDM_TABLES = list(CDM_SCHEMAS)

# Staged tables carry the CDM columns plus the keys their links are built on.
STAGED_SCHEMAS: dict[str, T.StructType] = {
    "location": CDM_SCHEMAS["location"],
    "person": CDM_SCHEMAS["person"],
    "condition_occurrence": T.StructType(
        CDM_SCHEMAS["condition_occurrence"].fields
        + _struct("primaryid string, indi_drug_seq string").fields
    ),
    "death": CDM_SCHEMAS["death"],
    "drug_exposure": T.StructType(
        CDM_SCHEMAS["drug_exposure"].fields
        + _struct("drug_exposure_source_id bigint, primaryid string, drug_seq string").fields
    ),
    "observation": CDM_SCHEMAS["observation"],
    "fact_relationship": T.StructType(
        CDM_SCHEMAS["fact_relationship"].fields + [T.StructField("unlinked", T.BooleanType())]
    ),
    "measurement": CDM_SCHEMAS["measurement"],
}

# Id column of each CDM table (death has none).
ID_COLUMNS: dict[str, str | None] = {
    "location": "location_id",
    "person": None,
    "condition_occurrence": "condition_occurrence_id",
    "death": None,
    "drug_exposure": "drug_exposure_id",
    "observation": "observation_id",
    "fact_relationship": None,
    "measurement": "measurement_id",
}

REJECTS_SCHEMA = _struct("table_name string, record_id bigint, reason string")
