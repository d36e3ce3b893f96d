"""Transformation: staged OMOP CDM tables from the standard tables.

Each builder is a projection of one standard table plus lookups of small
per-key summaries (one row per drug line, case or country), so the large
tables are scanned once and joined only on their own keys.  Ids are dense
(1..n) in a fixed order that does not depend on partitioning or file order.

Every builder takes ``by``: batch columns that split the input into batches
converted as if each were alone (case-level summaries, locations and links
never cross a batch).  Ids then run through the batches in batch order, which
equals converting the batches one after another into one growing target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmacdm.functions import rules, vocab
from pharmacdm.operators.relational import assign_dense_ids
from pharmacdm.options import DEFAULT, Options
from pharmacdm.schemas import STAGED_SCHEMAS


def _conform(df: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Exactly the staged columns of ``table`` (then ``by``), in order and type; absent ones as NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in STAGED_SCHEMAS[table].fields
        ],
        *by,
    )


def batch_order(by: Sequence[str]) -> list[Column]:
    """Sort keys that put batches in load order: 'none' (reports without a batch) last."""
    keys: list[Column] = []
    for c in by:
        keys.extend([F.when(F.col(c) == "none", 1).otherwise(0), F.col(c)])
    return keys


def conform_to_cdm_schema(df: DataFrame, schema) -> DataFrame:
    """Shape rows to a CDM column set: cast supplied columns, add the others as NULL.

    Text is kept whole, however long; nothing is trimmed or truncated.
    """
    present = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


# ----------------------------------------------------------------- demographics


def with_person_fields(demo: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """Standard demographics plus cleaned age, repaired event date and birth year."""
    repaired = rules.repair_event_date(F.col("event_dt"), options)
    return (
        demo.withColumn("age_clean", rules.clean_age(F.col("age")))
        .withColumn("event_dt_repaired", repaired)
        .withColumn(
            "year_of_birth",
            rules.birth_year(F.col("age_clean"), F.col("age_cod"), rules.parse_report_date(F.col("event_dt_repaired"))),
        )
        .withColumn("person_id", rules.as_long(F.col("caseid")))
        .withColumn("gender_concept_id", vocab.map_gender(F.col("sex")))
    )


def build_location(demo: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct non-null occurrence country, numbered in code-point order."""
    countries = (
        demo.select(*by, F.col("occr_country").alias("location_source_value"))
        .filter(F.col("location_source_value").isNotNull())
        .distinct()
    )
    ids = assign_dense_ids(countries, [*batch_order(by), "location_source_value"], "location_id")
    return _conform(ids, "location", by)


def link_person_location(demo: DataFrame, location: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Demographic rows with the location id of their occurrence country (NULL if none)."""
    ids = location.select(*by, F.col("location_source_value").alias("occr_country"), "location_id")
    return demo.join(ids, [*by, "occr_country"], "left")


def build_person(demo: DataFrame, location: DataFrame, options: Options = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """One staged person row per standard demographics row."""
    people = link_person_location(with_person_fields(demo, options), location, by)
    return _conform(
        people.select(
            "person_id",
            "gender_concept_id",
            "year_of_birth",
            "location_id",
            F.col("person_id").cast("string").alias("person_source_value"),
            F.col("sex").alias("gender_source_value"),
            *by,
        ),
        "person",
        by,
    )


# ----------------------------------------------------------------- therapy


def with_duration_fields(ther: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """Therapy rows plus normalized unit, cleaned and resolved value and whole days."""
    return (
        ther.withColumn("dur_unit", rules.normalize_duration_unit(F.col("dur_cod")))
        .withColumn("dur_clean", rules.clean_duration(F.col("dur")))
        .withColumn("dur_resolved", rules.resolve_duration_range(F.col("dur"), options))
        .withColumn("dur_days", rules.duration_days(F.col("dur_resolved"), F.col("dur_unit"), options))
    )


def therapy_by_drug(ther: DataFrame, options: Options = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """One row per (primaryid, drug_seq) of therapy: everything the drug and condition builders need.

    ``first_start_dt``/``first_end_dt`` come from the one episode with a start or an
    end whose (start_dt, end_dt) text is smallest, NULLs last; ``min_start_dt`` is
    the smallest start text of all episodes; ``min_dur_days`` the smallest
    stated duration in days.  One aggregation, one shuffle of the therapy rows.
    """
    t = with_duration_fields(ther, options)
    has_date = F.col("start_dt").isNotNull() | F.col("end_dt").isNotNull()
    episode = F.struct(
        F.col("start_dt").isNull().alias("start_missing"),
        F.col("start_dt").alias("start_dt"),
        F.col("end_dt").isNull().alias("end_missing"),
        F.col("end_dt").alias("end_dt"),
    )
    summary = t.groupBy(*by, "primaryid", F.col("dsg_drug_seq").alias("drug_seq")).agg(
        F.min(F.when(has_date, episode)).alias("_episode"),
        F.min("start_dt").alias("min_start_dt"),
        F.min("dur_days").alias("min_dur_days"),
    )
    return summary.select(
        *by,
        "primaryid",
        "drug_seq",
        F.col("_episode.start_dt").alias("first_start_dt"),
        F.col("_episode.end_dt").alias("first_end_dt"),
        "min_start_dt",
        "min_dur_days",
    )


def attach_exposure_dates(drug: DataFrame, therapy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drug rows with start and end of their first therapy episode (both from one episode)."""
    joined = drug.join(therapy, [*by, "primaryid", "drug_seq"], "left")
    return joined.withColumn("start_date", rules.parse_report_date(F.col("first_start_dt"))).withColumn(
        "end_date", rules.parse_report_date(F.col("first_end_dt"))
    )


def days_supply(start: str, end: str, fallback: str, options: Options = DEFAULT):
    """End minus start plus 1 with both dates, else the smallest stated duration; 0 becomes 1."""
    both = F.col(start).isNotNull() & F.col(end).isNotNull()
    raw = F.when(both, F.datediff(F.col(end), F.col(start)) + 1).otherwise(F.col(fallback))
    if options.null_negative_supply:
        raw = F.when(raw >= 0, raw)
    return F.when(raw == 0, F.lit(1)).otherwise(raw).cast("int")


# ----------------------------------------------------------------- drug exposure

# After person, source key, report and drug sequence, ties are broken by the
# remaining standard drug columns as text, in table order.
DRUG_ORDER_TAIL = [
    "caseid", "role_cod", "drugname", "route", "lot_num", "dose_amt", "dose_unit",
    "_ingest_seq", "_ingest_ts", "standard_concept_id",
]
# Those that an exposure holds anyway, so that they are not sorted and stored twice.
EXPOSURE_NAMES = {
    "drugname": "drug_source_value", "route": "route_source_value", "lot_num": "lot_number",
    "dose_unit": "dose_unit_source_value", "standard_concept_id": "drug_concept_id",
}


def build_drug_exposure(
    drug: DataFrame, therapy: DataFrame, options: Options = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """One staged drug exposure per standard drug row."""
    # Report and drug sequence tell all rows apart but those without a sequence, so only these
    # carry the columns that break ties through the join and the sort.
    ties = [c for c in DRUG_ORDER_TAIL if c not in EXPOSURE_NAMES]
    d = drug.withColumns(
        {"person_id": rules.as_long(F.col("caseid"))} | {c: F.when(F.col("drug_seq").isNull(), F.col(c)) for c in ties}
    )
    d = attach_exposure_dates(d, therapy, by)
    d = d.select(
        "person_id",
        F.col("standard_concept_id").alias("drug_concept_id"),
        F.col("start_date").alias("drug_exposure_start_date"),
        F.col("end_date").alias("drug_exposure_end_date"),
        F.lit(vocab.DRUG_TYPE).alias("drug_type_concept_id"),
        days_supply("start_date", "end_date", "min_dur_days", options).alias("days_supply"),
        vocab.map_route(F.col("route"), options).alias("route_concept_id"),
        F.col("lot_num").alias("lot_number"),
        F.col("drugname").alias("drug_source_value"),
        F.col("route").alias("route_source_value"),
        F.col("dose_unit").alias("dose_unit_source_value"),
        rules.source_key(F.col("primaryid"), F.col("drug_seq")).alias("drug_exposure_source_id"),
        "primaryid",
        "drug_seq",
        *ties,
        *by,
    )
    order = [
        *batch_order(by), "person_id", "drug_exposure_source_id", "primaryid", "drug_seq",
        *[F.col(EXPOSURE_NAMES.get(c, c)).cast("string") for c in DRUG_ORDER_TAIL],
    ]
    return _conform(assign_dense_ids(d, order, "drug_exposure_id"), "drug_exposure", by)


# ----------------------------------------------------------------- condition occurrence


def impute_condition_start(indi: DataFrame, therapy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Indications with the smallest therapy start text of the same drug line, and its date."""
    starts = therapy.select(
        *by, "primaryid", F.col("drug_seq").alias("indi_drug_seq"), F.col("min_start_dt").alias("start_dt_raw")
    )
    return indi.join(starts, [*by, "primaryid", "indi_drug_seq"], "left").withColumn(
        "condition_start_date", rules.parse_report_date(F.col("start_dt_raw"))
    )


def build_condition_occurrence(indi: DataFrame, therapy: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One staged condition per coded indication; SNOMED-coded rows are numbered first."""
    c = impute_condition_start(indi, therapy, by).select(
        rules.as_long(F.col("caseid")).alias("person_id"),
        F.coalesce("snomed_indication_concept_id", "indication_concept_id").alias("condition_concept_id"),
        "condition_start_date",
        F.lit(vocab.CONDITION_TYPE).alias("condition_type_concept_id"),
        F.col("indi_pt").alias("condition_source_value"),
        rules.source_key(F.col("primaryid"), F.col("indi_drug_seq")).alias("condition_occurrence_source_id"),
        "primaryid",
        "indi_drug_seq",
        F.when(F.col("snomed_indication_concept_id").isNotNull(), 0).otherwise(1).alias("_branch"),
        F.col("indication_concept_id").alias("_o_indication"),
        F.col("filename").alias("_o_filename"),
        *by,
    )
    order = [
        *batch_order(by),
        "_branch", "person_id", "condition_occurrence_source_id", "condition_concept_id", "condition_source_value",
        "condition_start_date", "primaryid", "indi_drug_seq", "_o_indication", "_o_filename",
    ]
    return _conform(assign_dense_ids(c, order, "condition_occurrence_id"), "condition_occurrence", by)


# ----------------------------------------------------------------- death


def impute_death_date(ther: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per case, the largest non-null therapy end text over all its drugs, and its date."""
    ends = (
        ther.filter(F.col("caseid").isNotNull())
        .groupBy(*by, "caseid")
        .agg(F.max("end_dt").alias("end_dt_raw"))
    )
    return ends.withColumn("death_date", rules.parse_report_date(F.col("end_dt_raw")))


def build_death(outc: DataFrame, ther: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One staged death row per outcome coded exactly 'DE' (repeats kept)."""
    deaths = outc.filter(F.col("outc_code") == "DE")
    dated = deaths.join(impute_death_date(ther, by).select(*by, "caseid", "death_date"), [*by, "caseid"], "left")
    return _conform(
        dated.select(
            rules.as_long(F.col("caseid")).alias("person_id"),
            "death_date",
            F.lit(vocab.DEATH_TYPE).alias("death_type_concept_id"),
            *by,
        ),
        "death",
        by,
    )


# ----------------------------------------------------------------- observation


def reaction_observations(reac: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One observation per coded reaction: concept from the reaction coding, never SNOMED."""
    return reac.select(
        *by,
        rules.as_long(F.col("caseid")).alias("person_id"),
        F.col("outcome_concept_id").alias("observation_concept_id"),
        F.lit(vocab.OBSERVATION_TYPE).alias("observation_type_concept_id"),
        F.lit(vocab.REACTION_QUALIFIER).alias("qualifier_concept_id"),
        F.col("pt").alias("observation_source_value"),
        "caseid",
    )


def outcome_observations(outc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One observation per non-null coded outcome, death included."""
    return outc.filter(F.col("outc_code").isNotNull()).select(
        *by,
        rules.as_long(F.col("caseid")).alias("person_id"),
        vocab.map_outcome(F.col("outc_code")).alias("observation_concept_id"),
        F.lit(vocab.OBSERVATION_TYPE).alias("observation_type_concept_id"),
        F.lit(vocab.OUTCOME_QUALIFIER).alias("qualifier_concept_id"),
        F.col("outc_code").alias("observation_source_value"),
        "caseid",
    )


def event_dates_by_case(demo: DataFrame, options: Options = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """Per case, the smallest event date text of its standard demographics, and its date.

    The raw (unrepaired) text is used unless ``repair_all_dates`` is set.
    """
    text = rules.repair_event_date(F.col("event_dt"), options) if options.repair_all_dates else F.col("event_dt")
    per_case = demo.filter(F.col("caseid").isNotNull()).groupBy(*by, "caseid").agg(F.min(text).alias("_event_dt"))
    return per_case.select(*by, "caseid", rules.parse_report_date(F.col("_event_dt")).alias("observation_date"))


def build_observation(
    reac: DataFrame, outc: DataFrame, demo: DataFrame, options: Options = DEFAULT, by: Sequence[str] = ()
) -> DataFrame:
    """Reaction observations, then outcome observations, in one id range, dated by the case's event date."""
    stacked = reaction_observations(reac, by).withColumn("_branch", F.lit(0)).unionByName(
        outcome_observations(outc, by).withColumn("_branch", F.lit(1))
    )
    dated = stacked.join(event_dates_by_case(demo, options, by), [*by, "caseid"], "left")
    order = [
        *batch_order(by), "_branch", "person_id", "observation_concept_id", "observation_source_value",
        "observation_date", "caseid",
    ]
    return _conform(assign_dense_ids(dated, order, "observation_id"), "observation", by)


# ----------------------------------------------------------------- measurement


def build_measurement(demo: DataFrame, options: Options = DEFAULT, by: Sequence[str] = ()) -> DataFrame:
    """One weight measurement per standard demographics row with a raw weight."""
    text = rules.repair_event_date(F.col("event_dt"), options) if options.repair_all_dates else F.col("event_dt")
    m = demo.filter(F.col("wt").isNotNull()).select(
        rules.as_long(F.col("caseid")).alias("person_id"),
        F.lit(vocab.WEIGHT_MEASUREMENT).alias("measurement_concept_id"),
        rules.parse_report_date(text).alias("measurement_date"),
        F.lit(vocab.MEASUREMENT_TYPE).alias("measurement_type_concept_id"),
        rules.clean_weight(F.col("wt")).alias("value_as_number"),
        vocab.map_weight_unit(F.col("wt_cod")).alias("unit_concept_id"),
        F.col("wt_cod").alias("unit_source_value"),
        F.col("wt").alias("value_source_value"),
        F.col("primaryid").alias("_o_primaryid"),
        *by,
    )
    order = [
        *batch_order(by),
        "person_id", "measurement_date", "value_as_number", "unit_concept_id",
        "unit_source_value", "value_source_value", "_o_primaryid",
    ]
    return _conform(assign_dense_ids(m, order, "measurement_id"), "measurement", by)
