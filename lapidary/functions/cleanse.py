"""Cleansing expressions for landed text: sentinels, scrubbing, regions, identifiers, dates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Placeholder texts that mean "no value" when they are the whole value.
NULL_SENTINELS_EXACT = ["", " ", "-", "/", "ZZ", "(not set)", "(entrance)", "(none)", "(direct)", "(not provided)"]
#: Placeholder texts that mean "no value" in any letter case.
NULL_SENTINELS_ANY_CASE = ["none", "nan", "na"]

#: Two-letter postal codes of the US states, the District of Columbia and the
#: Canadian provinces and territories, keyed by their full English names.
REGION_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR", "California": "CA",
    "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE", "Florida": "FL", "Georgia": "GA",
    "Hawaii": "HI", "Idaho": "ID", "Illinois": "IL", "Indiana": "IN", "Iowa": "IA",
    "Kansas": "KS", "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS", "Missouri": "MO",
    "Montana": "MT", "Nebraska": "NE", "Nevada": "NV", "New Hampshire": "NH", "New Jersey": "NJ",
    "New Mexico": "NM", "New York": "NY", "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH",
    "Oklahoma": "OK", "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT", "Vermont": "VT",
    "Virginia": "VA", "Washington": "WA", "West Virginia": "WV", "Wisconsin": "WI", "Wyoming": "WY",
    "District of Columbia": "DC",
    "Alberta": "AB", "British Columbia": "BC", "Manitoba": "MB", "New Brunswick": "NB",
    "Newfoundland and Labrador": "NL", "Northwest Territories": "NT", "Nova Scotia": "NS", "Nunavut": "NU",
    "Ontario": "ON", "Prince Edward Island": "PE", "Quebec": "QC", "Saskatchewan": "SK", "Yukon": "YT",
}


def null_sentinels(col: Column) -> Column:
    """Placeholder text to a real null; every other value unchanged."""
    is_sentinel = col.isin(*NULL_SENTINELS_EXACT) | F.lower(col).isin(*NULL_SENTINELS_ANY_CASE)
    return F.when(is_sentinel, F.lit(None).cast("string")).otherwise(col)


def scrub_text(col: Column) -> Column:
    """Strip literal prefixes, hex escapes, brackets, symbols and quotes from list text."""
    s = F.regexp_replace(col, r"(^|[^\p{L}])[ub](['\"])", "$1$2")
    s = F.regexp_replace(s, r"\\x[0-9A-Fa-f]{2}", "")
    s = F.replace(s, F.lit("\\n"), F.lit(" "))
    s = F.when(s.contains("http"), s).otherwise(F.regexp_replace(s, r"[$\[\]{}()]", ""))
    s = F.regexp_replace(s, "['\"]", "")
    s = F.replace(s, F.lit(", "), F.lit(","))
    return F.trim(s)


def _region_map() -> Column:
    return F.create_map(*[F.lit(x) for name, code in REGION_CODES.items() for x in (name.lower(), code)])


def region_code(col: Column) -> Column:
    """Full state or province name to its postal code; two letters upper-cased; else unchanged."""
    s = F.trim(col)
    by_name = F.try_element_at(_region_map(), F.lower(s))
    return F.coalesce(by_name, F.when(s.rlike("^[A-Za-z]{2}$"), F.upper(s)), col)


def strip_float_suffix(col: Column) -> Column:
    """Undo float damage: drop one final '.0' (``1200.0`` -> ``1200``), nothing else."""
    return F.regexp_replace(col, r"\.0$", "")


def pad_left(col: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole."""
    return F.when(F.length(col) >= width, col).otherwise(F.lpad(col, width, "0"))


def zip5(col: Column) -> Column:
    """Five-digit ZIP from a damaged postal code (part before '-', zero-padded)."""
    return pad_left(F.split_part(strip_float_suffix(col), F.lit("-"), F.lit(1)), 5)


def zip4(col: Column) -> Column:
    s = strip_float_suffix(col)
    return F.when(s.contains("-"), pad_left(F.substring_index(s, "-", -1), 4))


def zip5_prefix(col: Column) -> Column:
    """ZIP used for blocking: float damage removed, first five characters, zero-padded."""
    return F.lpad(F.substring(strip_float_suffix(col), 1, 5), 5, "0")


def parse_date_text(col: Column) -> Column:
    """Strict ``yyyy-mm-dd`` or ``mm/dd/yyyy`` text to a date; anything else to null."""
    s = F.trim(col)
    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(s, "MM/dd/yyyy"))
    )


def age_in_years(birth: Column, at: Column) -> Column:
    """Whole years as trunc(days / 365.25)."""
    return (F.datediff(F.to_date(at), birth) / F.lit(365.25)).cast("int")


def normalize_column_name(name: str) -> str:
    """Landed header to a column name: lower case, '#' to num, '$' and '?' dropped, punctuation to '_'."""
    s = name.strip().lower().replace("#", "num").replace("$", "").replace("?", "")
    s = re.sub(r"[^\w]+", "_", s)
    s = re.sub(r"_+", "_", s).strip("_")
    return s or "column"


def normalize_column_names(names: list[str]) -> list[str]:
    """Normalize every name and number collisions (``a``, ``a_1``, ``a_2``...)."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for n in names:
        base = normalize_column_name(n)
        k = seen.get(base, 0)
        cand = base if k == 0 else f"{base}_{k}"
        while cand in seen:
            k += 1
            cand = f"{base}_{k}"
        seen[base] = k + 1
        seen.setdefault(cand, 1)
        out.append(cand)
    return out
