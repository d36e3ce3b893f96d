"""Switches for behaviours where the conversion rules admit more than one reading.

Every default reproduces the established conversion rules exactly; each switch
gives the likely intent instead.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Options:
    # Durations stated in days convert to NULL by default; True converts them 1:1.
    convert_day_unit: bool = False
    # Event dates of the 2020s are folded into the 2010s by default; True keeps them.
    keep_2020s: bool = False
    # Case-level demographics overwrite report values, even with NULL; True fills gaps only.
    overlay_missing_only: bool = False
    # The repaired event date only feeds the birth year; True uses it for every date.
    repair_all_dates: bool = False
    # Range midpoints below 1 print as '.50' and are then rejected; True keeps them.
    keep_small_midpoints: bool = False
    # Routes match by exact text; True matches them in any letter case.
    fold_route_case: bool = False
    # Spaces around a route count; True ignores them.
    trim_routes: bool = False
    # Negative days supply (end before start) is kept; True turns it into NULL.
    null_negative_supply: bool = False
    # Each load appends its countries again under new ids; True reuses the id a
    # country already has in the target (or in an earlier batch of the load).
    reuse_locations: bool = False
    # Drug-indication links join on (primaryid, drug_seq); True joins on the
    # concatenated numeric source key, which lets different drugs collide.
    join_on_source_key: bool = False
    # Id offsets are the largest existing id; True uses the existing row count.
    offset_by_count: bool = False


DEFAULT = Options()
