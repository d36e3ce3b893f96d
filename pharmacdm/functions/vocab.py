"""Code maps from FAERS source codes to OMOP standard concept ids.

Lookups use literal maps evaluated inside the row pipeline: no join, no
shuffle, and nothing that grows with the data.  Anything not listed maps to NULL.
Matching is exact text (case and spaces matter) unless an option says otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pharmacdm.options import DEFAULT, Options

# Report sex codes to OMOP gender concepts.
GENDER_CONCEPTS: dict[str, int] = {"F": 8532, "M": 8507, "UNK": 8551, "NS": 8521}

# Report outcome codes to OMOP observation concepts
# (death, life-threatening, hospitalization, disability, congenital anomaly,
# required intervention, other serious).
OUTCOME_CONCEPTS: dict[str, int] = {
    "DE": 4306655,
    "LT": 40483553,
    "HO": 8715,
    "DS": 37420519,
    "CA": 4029540,
    "RI": 4191370,
    "OT": 9177,
}

# Weight unit codes to OMOP unit concepts (pound, kilogram, gram).
WEIGHT_UNIT_CONCEPTS: dict[str, int] = {"LBS": 8739, "KG": 9529, "GMS": 8504}

# Route spellings as reported, each with its OMOP route concept, in the order
# of the route list.  'Sunconjunctival' is the spelling that occurs in reports.
ROUTE_SPELLINGS: list[tuple[str, int]] = [
    ("Auricular (otic)", 4023156),
    ("INTRA-AURAL", 4023156),
    ("BUCCAL", 4181897),
    ("Buccal", 4181897),
    ("CUTANEOUS", 4263689),
    ("Cutaneous", 4263689),
    ("Dental", 4163765),
    ("DENTAL", 4163765),
    ("ENDOCERVICAL", 4186831),
    ("Endocervical", 4186831),
    ("Endotracheal", 4186832),
    ("ENDOTRACHEAL", 4186832),
    ("Epidural", 4225555),
    ("EPIDURAL", 4225555),
    ("EXTRA-AMNIOTIC", 4186833),
    ("GASTROSTOMY TUBE", 4186834),
    ("HEMODIALYSIS", 4228125),
    ("Hemodialysis", 4228125),
    ("INHALATION", 4011083),
    ("Respiratory (inhalation)", 4011083),
    ("Intra-amniotic", 4163767),
    ("INTRA-AMNIOTIC", 4163767),
    ("INTRA-ARTERIAL", 4240824),
    ("Intra-arterial", 4240824),
    ("INTRA-ARTICULAR", 4006860),
    ("Intra-articular", 4006860),
    ("INTRA-BURSAL", 4163768),
    ("Intra-uterine", 4269621),
    ("INTRAUTERINE", 4269621),
    ("INTRACARDIAC", 4156705),
    ("Intracardiac", 4156705),
    ("INTRACAVERNOSA", 4157757),
    ("Intracavernous", 4157757),
    ("Intracervical", 4186835),
    ("INTRA-CERVICAL", 4186835),
    ("Intracoronary", 4186836),
    ("INTRACORONARY", 4186836),
    ("Intradermal", 4156706),
    ("INTRADERMAL", 4156706),
    ("INTRADISCAL", 4163769),
    ("Intradiscal (intraspinal)", 4163769),
    ("Intralesional", 4157758),
    ("Intralymphatic", 4157759),
    ("INTRALYMPHATIC", 4157759),
    ("INTRAMUSCULAR", 4302612),
    ("Intramuscular", 4302612),
    ("INTRAOCULAR", 4157760),
    ("Intraocular", 4157760),
    ("Intraperitoneal", 4243022),
    ("INTRAPERITONEAL", 4243022),
    ("INTRAPLEURAL", 4156707),
    ("Intrapleural", 4156707),
    ("INTRATHECAL", 4217202),
    ("Intrathecal", 4217202),
    ("INTRAVENOUS", 4112421),
    ("INTRAVENOUS DRIP", 4112421),
    ("Intravenous drip", 4112421),
    ("Intravenous bolus", 4112421),
    ("INTRAVENOUS BOLUS", 4112421),
    ("Intravenous (not otherwise specified)", 4112421),
    ("INTRAVENTRICULAR", 4222259),
    ("INTRAVESICAL", 4186838),
    ("Intravesical", 4186838),
    ("Iontophoresis", 4302956),
    ("IONTOPHORESIS", 4302956),
    ("NASAL", 4128792),
    ("Nasal", 4128792),
    ("ORAL", 4128794),
    ("Oral", 4128794),
    ("PARENTERAL", 40491411),
    ("Parenteral", 40491411),
    ("PERIARTICULAR", 4156708),
    ("Periarticular", 4156708),
    ("PERINEURAL", 4157761),
    ("Perineural", 4157761),
    ("RECTAL", 4115462),
    ("Rectal", 4115462),
    ("SUBCONJUNCTIVAL", 4163770),
    ("Sunconjunctival", 4163770),
    ("Subcutaneous", 4139962),
    ("SUBCUTANEOUS", 4139962),
    ("SUBLINGUAL", 4292110),
    ("Sublingual", 4292110),
    ("Topical", 4231622),
    ("TOPICAL", 4231622),
    ("Transdermal", 4262099),
    ("TRANSDERMAL", 4262099),
    ("URETHRAL", 4233974),
    ("Urethral", 4233974),
    ("VAGINAL", 4057765),
    ("Vaginal", 4057765),
]

# The concept id of an observation that records a coded reaction, and one that
# records a coded outcome (the qualifier of each observation row).
REACTION_QUALIFIER = 44788367
OUTCOME_QUALIFIER = 44803440
OBSERVATION_TYPE = 44814721
CONDITION_TYPE = 45905770
DEATH_TYPE = 38003566
DRUG_TYPE = 44787730
MEASUREMENT_TYPE = 44818704
WEIGHT_MEASUREMENT = 3025315

# Fact relationship domains and relationship concepts.
DOMAIN_DRUG = 13
DOMAIN_CONDITION = 19
DOMAIN_OBSERVATION = 27
DRUG_TO_REACTION = 45754811
REACTION_TO_DRUG = 45754810
DRUG_TO_INDICATION = 44818734
INDICATION_TO_DRUG = 44818832

# Outcome codes counted as serious (every code but 'other serious').
SERIOUS_OUTCOME_CODES = ["DE", "LT", "HO", "DS", "CA", "RI"]


def lookup(c: Column, table: Mapping[str, int]) -> Column:
    """Concept id of ``c`` in a literal code table, NULL when absent or NULL."""
    pairs = []
    for key, value in table.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), c).cast("int")


def map_gender(sex: Column) -> Column:
    return lookup(sex, GENDER_CONCEPTS)


def map_outcome(outc_code: Column) -> Column:
    return lookup(outc_code, OUTCOME_CONCEPTS)


def map_weight_unit(wt_cod: Column) -> Column:
    return lookup(wt_cod, WEIGHT_UNIT_CONCEPTS)


def route_table(options: Options = DEFAULT) -> dict[str, int]:
    """The route spelling table, in upper case with ``fold_route_case``."""
    if options.fold_route_case:
        return {spelling.upper(): concept for spelling, concept in ROUTE_SPELLINGS}
    return dict(ROUTE_SPELLINGS)


def map_route(route: Column, options: Options = DEFAULT) -> Column:
    """Route concept by exact spelling; 'oral', 'ORAL ' and unlisted text give NULL."""
    key = F.trim(route) if options.trim_routes else route
    return lookup(F.upper(key) if options.fold_route_case else key, route_table(options))
