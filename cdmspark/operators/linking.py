"""Linking events to visits and patients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import composite_key, parse_compact_date, parse_split_time
from .dedupe import asc, first_per_key
from .intervals import KeyPair


def resolve_person(events: DataFrame, person: DataFrame, event_key: str = "PATNO") -> DataFrame:
    """Inner join on the patient number: adds ``person_id`` and so applies the cohort."""
    p = person.select(F.col("person_source_value").alias("_p_src"), "person_id")
    return events.join(p, events[event_key] == p["_p_src"], "inner").drop("_p_src")


def in_person(events: DataFrame, person: DataFrame, event_key: str = "PATNO") -> DataFrame:
    """Events of patients in ``person`` (a semi-join: no columns added, no fan-out)."""
    p = person.select(F.col("person_source_value").alias("_p_src"))
    return events.join(p, events[event_key] == p["_p_src"], "left_semi")


def visit_key_table(visits: DataFrame, keys: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per natural visit key: the smallest visit id with its ``carry`` columns.

    Pre-aggregating keeps a later equi-join from multiplying events when two visit rows share a
    key, and the aggregation combines map-side.
    """
    return (visits.groupBy(*keys)
            .agg(F.min_by(F.struct(*carry), F.col("visit_occurrence_id")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in carry]))


def link_on_natural_key(events: DataFrame, visit_keys: DataFrame,
                        pairs: Sequence[KeyPair]) -> DataFrame:
    """Left join of events to a one-row-per-key visit table on (possibly null-safe) key pairs."""
    ren = {p.interval: f"_vk_{p.interval}" for p in pairs}
    vk = visit_keys.select(*[F.col(c).alias(ren.get(c, c)) for c in visit_keys.columns])
    cond = None
    for p in pairs:
        l, r = events[p.point], vk[ren[p.interval]]
        c = l.eqNullSafe(r) if p.null_safe else (l == r)
        cond = c if cond is None else cond & c
    return events.join(vk, cond, "left").drop(*ren.values())


def same_day_key(ts: Column) -> Column:
    return F.to_date(ts)


def effective_care_site_join(events: DataFrame, care_sites: DataFrame, *, department: str,
                             at: Column, payload=("care_site_id", "care_site_name")
                             ) -> DataFrame:
    """Attach the department version valid at each row's registration time.

    ``care_sites`` holds one row per department code and validity period (``department_code``,
    ``valid_from``, ``valid_to``). As for code maps, an unknown department keeps its row with
    nulls, and a known one with no version covering the time is dropped.
    """
    from .mapping import effective_code_join

    return effective_code_join(events, care_sites, event_code=department, event_date=at,
                               map_code="department_code", payload=tuple(payload),
                               mode="keep_unknown")


def visit_source_key(patient: str = "PATNO", day: str = "ORDDD", number: str = "CRETNO",
                     hospital: str = "INSTCD") -> Column:
    """The key of a numbered visit: patient, start date, visit number and hospital, joined by
    ``;``. It is null if a part is missing or the date is none; dates may be written differently."""
    return composite_key(patient, F.date_format(parse_compact_date(day), "yyyyMMdd"), number, hospital)


def encounter_per_key(encounters: DataFrame) -> DataFrame:
    """One encounter for each ``visit_source_key``, with its ``start`` and the number of different
    rows that share the key (``matches``).

    The earliest start wins, then the smallest class, then the smallest other columns in order;
    nulls come last. Encounters without a key are left out.
    """
    keyed = (encounters.distinct().withColumn("visit_source_key", visit_source_key())
             .where(F.col("visit_source_key").isNotNull())
             .withColumn("start", parse_split_time("ORDDD", "ORDTM")))
    return first_per_key(keyed, ["visit_source_key"], [*asc("start"), *asc("PATFG")], "matches")


def with_encounter_key(events: DataFrame, encounters: DataFrame, start: Column) -> DataFrame:
    """Events that know their visit by patient, class, start and department only, with its
    ``visit_source_key``: the smallest of the encounters that agree (a null class or department
    equals null). Events without such an encounter drop."""
    own = ["PATNO", "PATFG", "ORDDEPTCD", "_start"]
    keys = (encounters.withColumn("_start", parse_split_time("ORDDD", "ORDTM"))
            .groupBy(*own).agg(F.min(visit_source_key()).alias("visit_source_key"))
            .where(F.col("visit_source_key").isNotNull()))
    found = link_on_natural_key(events.withColumn("_event_start", start), keys, [
        KeyPair("PATNO", "PATNO"), KeyPair("_event_start", "_start"),
        KeyPair("PATFG", "PATFG", null_safe=True), KeyPair("MEDDEPT", "ORDDEPTCD", null_safe=True)])
    return found.where(F.col("visit_source_key").isNotNull()).drop("_event_start")
