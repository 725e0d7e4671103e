"""Clickstream expressions: event-name canonicalization, URL parsing and time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Canonical clickstream event labels.
CANONICAL_EVENTS = [
    "Page View", "Quote Started", "Quote Finished", "Application Started", "Application Finished",
    "Item Added", "Login", "Claim Started", "Email Open",
]

#: Funnel steps in order.
FUNNEL_STEPS = ["Quote Started", "Quote Finished", "Application Started", "Application Finished"]


def event_key(col: Column) -> Column:
    """Spelling-insensitive form of an event name: '_' as space, runs of spaces collapsed, trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(F.replace(col, F.lit("_"), F.lit(" ")), " +", " ")))


def canonical_event(col: Column) -> Column:
    """The canonical label of a known event spelling; unknown names pass through unchanged."""
    labels = F.create_map(*[F.lit(x) for lbl in CANONICAL_EVENTS for x in (lbl.lower(), lbl)])
    return F.coalesce(F.try_element_at(labels, event_key(col)), col)


def decode_component(col: Column) -> Column:
    """Percent-decode a URL component keeping '+' as a literal plus."""
    return F.try_url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def url_query_params(url: Column) -> Column:
    """Query string to an array of (key, value) structs in order; keys cleaned and lower-cased."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    parts = F.filter(F.split(query, "&"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.lower(F.trim(decode_component(F.substring_index(p, "=", 1)))).alias("key"),
            F.when(p.contains("="), decode_component(F.regexp_extract(p, "^[^=]*=(.*)$", 1))).alias("value"),
        ),
    )


def first_param(params: Column, key: str) -> Column:
    """Value of the first occurrence of ``key``; null when absent."""
    return F.try_element_at(F.filter(params, lambda kv: kv["key"] == key), F.lit(1))["value"]


def url_path(url: Column) -> Column:
    """Decoded path of an absolute URL (after the host, before '?' or '#')."""
    return decode_component(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1))


def segment_after(segments: Column, marker: str, offset: int) -> Column:
    """The path segment ``offset`` places after the first segment equal to ``marker``."""
    pos = F.array_position(segments, marker)
    return F.when(pos > 0, F.try_element_at(segments, (pos + offset).cast("int")))


def wall_clock_to_utc(col: Column, zone: str) -> Column:
    """Zoneless wall-clock time read in ``zone`` to an instant.

    A repeated fall-back hour takes the earlier (daylight) instant; a time in the
    spring-forward gap is read at standard time. Independent of the session zone.
    """
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.date_part(F.lit("SECOND"), col), F.lit(zone),
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def as_number(col: Column) -> Column:
    """Text to double; non-numbers give null (never an error)."""
    return F.trim(col).try_cast("double")
