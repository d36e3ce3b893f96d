"""Per-row cleaning rules for free-text FAERS fields, as built-in column expressions.

Every rule is a chain of ``when`` branches where the first match wins and its
result is not cleaned again.  Matching is case-sensitive and NULL in gives NULL
out.  All rules stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pharmacdm.options import DEFAULT, Options

def _null() -> Column:
    return F.lit(None).cast("string")


def _tail(c: Column, start: int) -> Column:
    """Text from 1-based position ``start`` to the end."""
    return F.substring(c, start, 1 << 30)


def clean_age(c: Column) -> Column:
    """Repair or reject a free-text age.

    '.5' -> '0.5'; '-3' -> NULL; '045' -> '45' (one character only, '007' -> '07');
    ' 45' -> '45'; text with an ASCII letter or a comma -> NULL; anything else unchanged.
    """
    return (
        F.when(c.isNull(), _null())
        .when(c.startswith("."), F.concat(F.lit("0"), c))
        .when(c.startswith("-"), _null())
        .when(c.rlike(r"^0[0-9]"), _tail(c, 2))
        .when(c.rlike(r"^\s"), _tail(c, 2))
        .when(c.rlike(r"[A-Za-z,]"), _null())
        .otherwise(c)
    )


def repair_event_date(c: Column, options: Options = DEFAULT) -> Column:
    """Fix mistyped centuries and month-first event dates; the result is text.

    A comma or a digit other than 2, then '0', at the start -> first character '2';
    leading '02' or '21' -> '20'; '0', a digit 3-9, then '20' -> move the first two
    characters to the end (MMYYYY to YYYYMM); leading '202' -> '201' (skipped with
    ``keep_2020s``); '1' then a digit 0-8 -> NULL; anything else unchanged.
    """
    chain = (
        F.when(c.isNull(), _null())
        .when(c.rlike(r"^[,013-9]0"), F.concat(F.lit("2"), _tail(c, 2)))
        .when(c.startswith("02") | c.startswith("21"), F.concat(F.lit("20"), _tail(c, 3)))
        .when(c.rlike(r"^0[3-9]20"), F.concat(_tail(c, 3), F.substring(c, 1, 2)))
    )
    if not options.keep_2020s:
        chain = chain.when(c.startswith("202"), F.concat(F.lit("201"), _tail(c, 4)))
    return chain.when(c.rlike(r"^1[0-8]"), _null()).otherwise(c)


def parse_report_date(c: Column) -> Column:
    """Read full or partial yyyyMMdd text as a date.

    Exactly 4, 6 or 8 ASCII digits are accepted; a missing or '00' month or day
    counts as 1.  Any other text, year 0 and impossible dates give NULL.
    """
    padded = (
        F.when(c.rlike(r"^[0-9]{8}\z"), c)
        .when(c.rlike(r"^[0-9]{6}\z"), F.concat(c, F.lit("01")))
        .when(c.rlike(r"^[0-9]{4}\z"), F.concat(c, F.lit("0101")))
    )
    year = F.substring(padded, 1, 4)
    month = F.substring(padded, 5, 2)
    day = F.substring(padded, 7, 2)
    fixed = F.concat(
        year,
        F.when(month == "00", F.lit("01")).otherwise(month),
        F.when(day == "00", F.lit("01")).otherwise(day),
    )
    return F.when(padded.isNotNull() & (year != "0000"), F.try_to_date(fixed, "yyyyMMdd"))


def as_long(c: Column) -> Column:
    """Text made only of ASCII digits, read as a 64-bit number; NULL otherwise or on overflow."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def source_key(primaryid: Column, seq: Column) -> Column:
    """Report id followed directly by a drug sequence number, read as a 64-bit number.

    NULL when either part is NULL, the text is not all digits, or it overflows.
    No separator is used, so report 1001 drug 12 and report 10011 drug 2 collide.
    """
    return as_long(F.concat(primaryid, seq))


def age_number(age_clean: Column) -> Column:
    """The whole number an age mask of six integer places reads from cleaned age text.

    Takes the digits among the first six characters that come before any '.'.
    """
    head = F.substring_index(F.substring(age_clean, 1, 6), ".", 1)
    digits = F.regexp_replace(head, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def birth_year(age_clean: Column, age_cod: Column, event_date: Column) -> Column:
    """Year of the event date minus the age in its unit (DEC, YR, MON, WK, DY, HR).

    Hours count back whole days from midnight, so 1 HR on 1 January is the
    previous year.  Other units, no digits or no date give NULL, as does a year
    outside 1..9999.
    """
    n = age_number(age_clean)
    d = event_date
    year = (
        F.when(age_cod == "DEC", F.year(d) - n * 10)
        .when(age_cod == "YR", F.year(d) - n)
        .when(age_cod == "MON", F.year(F.add_months(d, (-n).cast("int"))))
        .when(age_cod == "WK", F.year(F.date_sub(d, (n * 7).cast("int"))))
        .when(age_cod == "DY", F.year(F.date_sub(d, n.cast("int"))))
        .when(age_cod == "HR", F.year(F.date_sub(d, F.ceil(n / 24).cast("int"))))
    )
    safe = F.when(n.isNotNull() & (n <= 999999) & d.isNotNull(), year)
    return F.when((safe >= 1) & (safe <= 9999), safe.cast("int"))


def clean_weight_text(c: Column) -> Column:
    """Repair or reject free-text weight, before it is read as a number.

    The age branches first, then: digits and a final '.' get a trailing '0';
    text with '-', '~', a backtick or '/' gives NULL; text with white space keeps
    its leading number of at least two digits, else NULL; anything else unchanged.
    """
    return (
        F.when(c.isNull(), _null())
        .when(c.startswith("."), F.concat(F.lit("0"), c))
        .when(c.startswith("-"), _null())
        .when(c.rlike(r"^0[0-9]"), _tail(c, 2))
        .when(c.rlike(r"^\s"), _tail(c, 2))
        .when(c.rlike(r"[A-Za-z,]"), _null())
        .when(c.rlike(r"^[0-9]+\.\z"), F.concat(c, F.lit("0")))
        .when(c.rlike(r"[-~`/]"), _null())
        .when(c.rlike(r"\s"), F.regexp_substr(c, F.lit(r"^[0-9]+\.*[0-9]+")))
        .otherwise(c)
    )


def clean_weight(c: Column) -> Column:
    """Weight as decimal(18,6), without unit conversion; unreadable text gives NULL."""
    return clean_weight_text(c).try_cast("decimal(18,6)")


def normalize_duration_unit(c: Column) -> Column:
    """Fold a therapy duration unit spelling into YR, MON, WK, DAY, HR, MIN or SEC.

    Spaces are trimmed first.  Exactly 'Y' or YEAR*/YR* -> YR; MO* -> MON;
    WEEK*/WK* -> WK; exactly 'D' or DA* -> DAY; HR*/HOUR* -> HR; MIN* -> MIN;
    SEC* -> SEC; other text is kept trimmed.  Case-sensitive.
    """
    t = F.trim(c)
    return (
        F.when(t.isNull(), _null())
        .when((t == "Y") | t.startswith("YEAR") | t.startswith("YR"), F.lit("YR"))
        .when(t.startswith("MO"), F.lit("MON"))
        .when(t.startswith("WEEK") | t.startswith("WK"), F.lit("WK"))
        .when((t == "D") | t.startswith("DA"), F.lit("DAY"))
        .when(t.startswith("HR") | t.startswith("HOUR"), F.lit("HR"))
        .when(t.startswith("MIN"), F.lit("MIN"))
        .when(t.startswith("SEC"), F.lit("SEC"))
        .otherwise(t)
    )


def _strip_sign_and_tab(c: Column) -> Column:
    """Remove the first '>' (or, if there is none, the first '<'), then the first tab."""
    no_sign = (
        F.when(F.instr(c, ">") > 0, F.regexp_replace(c, r"^([^>]*)>", "$1"))
        .when(F.instr(c, "<") > 0, F.regexp_replace(c, r"^([^<]*)<", "$1"))
        .otherwise(c)
    )
    return F.regexp_replace(no_sign, r"^([^\t]*)\t", "$1")


def clean_duration(c: Column) -> Column:
    """Duration text without its first comparison sign and first tab, trimmed of spaces."""
    return F.trim(_strip_sign_and_tab(c))


# Whole-text shapes of a duration range: d-d, d-dd, dd-dd, d.d-d and d-d.d.
RANGE_PATTERN = r"^([0-9]-[0-9]|[0-9]-[0-9]{2}|[0-9]{2}-[0-9]{2}|[0-9]\.[0-9]-[0-9]|[0-9]-[0-9]\.[0-9])\z"


def resolve_duration_range(c: Column, options: Options = DEFAULT) -> Column:
    """Duration text with a range replaced by its midpoint, written with two decimals.

    Sign and tab removal come first and space trimming last, so ' 2-3' stays a
    range text.  A midpoint below 1 loses its leading zero ('.50') unless
    ``keep_small_midpoints`` is set.
    """
    s = _strip_sign_and_tab(c)
    low = F.substring_index(s, "-", 1).try_cast("decimal(4,2)")
    high = F.substring_index(s, "-", -1).try_cast("decimal(4,2)")
    mid = ((low + high) / 2).cast("decimal(4,2)").cast("string")
    if not options.keep_small_midpoints:
        mid = F.regexp_replace(mid, r"^0\.", ".")
    return F.trim(F.when(s.rlike(RANGE_PATTERN), mid).otherwise(s))


def duration_days(value: Column, unit: Column, options: Options = DEFAULT) -> Column:
    """Whole days for a resolved duration value and a normalized unit.

    The value must be digits, optionally '.' and digits.  YR x 365, MON x 30,
    WK x 7, HR / 24, MIN / 1440, SEC / 86400, rounded half away from zero.
    DAY and every other unit give NULL unless ``convert_day_unit`` is set.
    """
    v = F.when(value.rlike(r"^[0-9]+(\.[0-9]+)?\z"), value.try_cast("decimal(30,10)"))
    factors = [("YR", 365, 1), ("MON", 30, 1), ("WK", 7, 1), ("HR", 1, 24), ("MIN", 1, 1440), ("SEC", 1, 86400)]
    if options.convert_day_unit:
        factors.append(("DAY", 1, 1))
    chain = None
    for code, mul, div in factors:
        expr = v * mul if div == 1 else v / div
        chain = F.when(unit == code, expr) if chain is None else chain.when(unit == code, expr)
    return F.round(chain, 0).try_cast("int")
