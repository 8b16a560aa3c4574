"""Builders of the standardized research tables.

Each builder is a pure function from DataFrames to a DataFrame. The tables keep every column
later tables need (``person_id``, raw class and department); callers select what they publish.

Event builders share one sequence: parse and cut off, apply the cohort, map codes by date,
link the visit by its natural key and the stay by interval, keep one row per business key, and
give dense ids over a total order (so ids are stable across runs and partitionings).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import concepts as C
from ..functions import (classify_by_keyword, decode_resident_number,
                         drug_quantity, map_code_lists, map_codes, midnight, null_far_future,
                         operator_concept, parse_compact_date, parse_compact_time, parse_day,
                         postcode_prefix, to_number, to_whole_number, value_concept)
from ..operators.dedupe import asc, desc_number, desc_time, first_per_key
from ..operators.ids import assign_dense_ids, link_previous
from ..operators.intervals import KeyPair, attach_containing_interval
from ..operators.linking import in_person, link_on_natural_key, resolve_person, visit_key_table
from ..operators.mapping import effective_code_join, resolve_unit
from ..profiles import WAREHOUSE, Profile

BUSINESS_KEY = ("PATNO", "ORDDATE", "PATFG", "ORDCODE", "MEDTIME", "ORDSEQNO", "MEDDEPT")


def _nf(c: str) -> Column:
    """Ascending, nulls first (Spark's default), spelled out for id orders."""
    return F.col(c).asc_nulls_first()


# --------------------------------------------------------------------------- dimensions


def build_care_site(departments: DataFrame, profile: Profile = WAREHOUSE,
                    location: DataFrame | None = None) -> DataFrame:
    """One care site per department code, stamped with the site's location when known.

    ``location`` (``location_id``, ``zip``) is optional; the site's location is the lowest id whose
    postcode starts with the site prefix.
    """
    rest = [c for c in departments.columns if c != "DEPTCODE"]
    d = (departments.groupBy("DEPTCODE")
         .agg(F.min(F.struct(*rest)).alias("_d"))
         .select("DEPTCODE", *[F.col(f"_d.{c}").alias(c) for c in rest]))
    out = d.select(
        F.col("DEPTLNM").alias("care_site_name"),
        F.lit(0).alias("place_of_service_concept_id"),
        F.col("DEPTCODE").alias("care_site_source_value"),
        F.col("SUBDEPT").alias("place_of_service_source_value"),
    )
    if location is None:
        out = out.withColumn("location_id", F.lit(None).cast("long"))
    else:
        loc_id = (location.where(postcode_prefix("zip", len(profile.site_postcode))
                                 == profile.site_postcode)
                  .select(F.min("location_id")).scalar())
        out = out.withColumn("location_id", loc_id.cast("long"))
    out = assign_dense_ids(out, [_nf("care_site_source_value")], "care_site_id")
    return out.select("care_site_id", "care_site_name", "place_of_service_concept_id",
                      "location_id", "care_site_source_value", "place_of_service_source_value")


def specialty_from_job_code(code: Column | str) -> Column:
    return map_code_lists(code, [(C.NURSE_JOB_CODES, C.SPECIALTY_NURSE),
                                 (C.PHYSICIAN_JOB_CODES, C.SPECIALTY_PHYSICIAN)])


def specialty_from_job_name(name: Column | str) -> Column:
    return classify_by_keyword(name, C.SPECIALTY_KEYWORDS)


def build_provider(staff: DataFrame, care_site: DataFrame) -> DataFrame:
    """One provider per staff id, with specialty concept and care site."""
    rest = [c for c in staff.columns if c != "USERID"]
    s = (staff.groupBy("USERID").agg(F.min(F.struct(*rest)).alias("_s"))
         .select("USERID", *[F.col(f"_s.{c}").alias(c) for c in rest]))
    cs = care_site.select(F.col("care_site_source_value").alias("_cs_src"), "care_site_id")
    s = s.join(cs, s["DEPTCODE"] == cs["_cs_src"], "left")
    out = s.select(
        F.col("USERNAME").alias("provider_name"),
        specialty_from_job_code("JIKJONG").alias("specialty_concept_id"),
        "care_site_id",
        F.lit(0).alias("gender_concept_id"),
        F.col("USERID").alias("provider_source_value"),
        F.col("JIKJONG").alias("specialty_source_value"),
        F.col("JIKJONGNM").alias("specialty_source_value_name"),
    )
    out = assign_dense_ids(out, [_nf("provider_source_value")], "provider_id")
    return out.select("provider_id", "provider_name", "specialty_concept_id", "care_site_id",
                      "gender_concept_id", "provider_source_value", "specialty_source_value",
                      "specialty_source_value_name")


def qualifying_diagnoses(diagnoses: DataFrame, profile: Profile = WAREHOUSE) -> DataFrame:
    """Diagnosis rows that put a patient in the profile's cohort: the code starts with its prefix (exact
    case), and the row is of its kind (DIAGFG) and, where the site records that, not ruled out
    (RULEOUTYN present and not 'Y')."""
    cond = F.col("DIAGFG") == profile.cohort_kind
    if profile.records_ruled_out:
        cond = cond & F.col("RULEOUTYN").isNotNull() & (F.col("RULEOUTYN") != "Y")
    if profile.cohort_prefix:
        cond = cond & F.col("DIAGCODE").startswith(profile.cohort_prefix)
    return diagnoses.where(cond)


def diagnosis_cohort(patients: DataFrame, diagnoses: DataFrame, profile: Profile) -> DataFrame:
    """Patients with a qualifying diagnosis; an empty cohort prefix keeps every patient."""
    if not profile.cohort_prefix:
        return patients
    q = qualifying_diagnoses(diagnoses, profile).select(F.col("PATNO").alias("_q"))
    return patients.join(q, patients["PATNO"] == q["_q"], "left_semi")


def build_person(patients: DataFrame, diagnoses: DataFrame,
                 profile: Profile = WAREHOUSE) -> DataFrame:
    """Demographics of the cohort's patients: sex, birth parts, race, death and blood type."""
    p = diagnosis_cohort(patients, diagnoses, profile)
    r = decode_resident_number("RESNO1", "RESNO2")
    out = p.select(
        F.col("PATNO").alias("person_source_value"),
        map_codes("SEX", C.GENDER).alias("gender_concept_id"),
        r["birth_year"].alias("year_of_birth"),
        r["birth_month"].alias("month_of_birth"),
        r["birth_day"].alias("day_of_birth"),
        midnight(r["birth_date"]).alias("birth_datetime"),
        midnight(parse_day("DIEDATE")).alias("death_datetime"),
        r["race_concept_id"].alias("race_concept_id"),
        F.col("SEX").alias("gender_source_value"),
        F.col("ABOTYP").alias("blood_type_abo"),
        F.col("RHTYP").alias("blood_type_rh"),
        F.col("ZIPCODE").alias("location_source_value"),
    )
    out = assign_dense_ids(out, [_nf("person_source_value")], "person_id")
    return out.select("person_id", *[c for c in out.columns if c != "person_id"])


# --------------------------------------------------------------------------- visits and stays


def build_visit_occurrence(visits: DataFrame, person: DataFrame, care_site: DataFrame,
                           provider: DataFrame, profile: Profile = WAREHOUSE) -> DataFrame:
    """Visits of cohort patients up to the cutoff, with concepts, links and the previous visit.

    Visits known by a built key keep it as ``visit_source_key``.
    """
    key = ["visit_source_key"] if profile.visit_link == "key" else []
    v = visits.distinct().withColumn("_start", parse_compact_time("MEDTIME"))
    v = v.where(F.col("_start") <= profile.cutoff_ts())
    v = resolve_person(v, person)
    cs = care_site.select(F.col("care_site_source_value").alias("_cs_src"), "care_site_id")
    pr = provider.select(F.col("provider_source_value").alias("_pr_src"), "provider_id")
    v = (v.join(cs, v["MEDDEPT"] == cs["_cs_src"], "left")
         .join(pr, F.col("MEDDR") == pr["_pr_src"], "left"))
    end = (F.when(F.col("PATFG") == "O", F.col("_start"))
           .otherwise(null_far_future(parse_compact_time("DSCHTIME"))))
    out = v.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        map_codes("PATFG", C.VISIT_CLASS).alias("visit_concept_id"),
        F.col("_start").alias("visit_start_datetime"),
        end.alias("visit_end_datetime"),
        F.when(F.col("MEDDEPT") == C.VISIT_TYPE_CTC_DEPARTMENT, F.lit(C.VISIT_TYPE_CTC))
        .otherwise(F.lit(C.VISIT_TYPE_DEFAULT)).alias("visit_type_concept_id"),
        "provider_id", "care_site_id",
        F.col("PATFG").alias("visit_source_value"),
        map_codes("ADMPATH", C.ADMITTED_FROM).alias("admitted_from_concept_id"),
        map_codes("DSCHRSLT", C.DISCHARGE_TO).alias("discharge_to_concept_id"),
        F.col("MEDDEPT").alias("department_code"),
        F.col("MEDTIME").alias("_medtime"), F.col("DSCHTIME").alias("_dschtime"),
        F.col("MEDDR").alias("_meddr"), F.col("ADMPATH").alias("_admpath"),
        F.col("DSCHRSLT").alias("_dschrslt"), *key,
    )
    order = [_nf(c) for c in ("person_source_value", "visit_start_datetime", "visit_source_value",
                              "department_code", "_medtime", "_dschtime", "_meddr", "_admpath",
                              "_dschrslt", *key)]
    out = assign_dense_ids(out, order, "visit_occurrence_id")
    out = link_previous(out, "visit_occurrence_id", "person_source_value",
                        {"preceding_visit_occurrence_id": "visit_occurrence_id"})
    return out.select(*VISIT_COLUMNS, *key)


VISIT_COLUMNS = ("visit_occurrence_id", "person_id", "person_source_value", "visit_concept_id",
                 "visit_start_datetime", "visit_end_datetime", "visit_type_concept_id",
                 "provider_id", "care_site_id", "visit_source_value", "admitted_from_concept_id",
                 "discharge_to_concept_id", "preceding_visit_occurrence_id", "department_code")


def live_stays(icu_stays: DataFrame, person: DataFrame, profile: Profile = WAREHOUSE) -> DataFrame:
    """Undeleted stays (DELYN exactly 'N') of cohort patients, starting by the cutoff."""
    s = icu_stays.where(F.col("DELYN") == "N").distinct()
    s = s.withColumn("_start", parse_compact_time("ENTRTIME"))
    s = s.where(F.col("_start") <= profile.cutoff_ts())
    return in_person(s, person)


def place_stays(stays: DataFrame, visits: DataFrame, *, stay_time: str = "_start",
                person_key: tuple[str, str] = ("PATNO", "person_source_value"),
                department_key: tuple[str, str] = ("MEDDEPT", "department_code"),
                payload=("visit_occurrence_id", "person_id")) -> DataFrame:
    """Give each distinct stay the latest-starting admission (inpatient or emergency) of the same
    patient and department (null equals null) that contains its start; unmatched stays drop."""
    admissions = visits.where(F.col("visit_concept_id").isin(C.VISIT_INPATIENT, C.VISIT_EMERGENCY))
    return attach_containing_interval(
        stays, admissions, point_time=stay_time, how="inner",
        keys=[KeyPair(*person_key), KeyPair(*department_key, null_safe=True)],
        start="visit_start_datetime", end="visit_end_datetime",
        payload=list(payload), prefer="latest", tiebreak=["visit_occurrence_id"])


def build_visit_detail(icu_stays: DataFrame, visit_occurrence: DataFrame, person: DataFrame,
                       care_site: DataFrame, profile: Profile = WAREHOUSE) -> DataFrame:
    """ICU and ward stays placed under the admission that contains them."""
    placed = place_stays(live_stays(icu_stays, person, profile), visit_occurrence)
    cs = care_site.select(F.col("care_site_source_value").alias("_cs_src"), "care_site_id")
    placed = placed.join(cs, placed["MEDDEPT"] == cs["_cs_src"], "left")
    out = placed.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        F.lit(C.STAY_CONCEPT).alias("visit_detail_concept_id"),
        F.col("_start").alias("visit_detail_start_datetime"),
        parse_compact_time("OUTRMTIME").alias("visit_detail_end_datetime"),
        F.lit(C.STAY_TYPE).alias("visit_detail_type_concept_id"),
        "visit_occurrence_id", "care_site_id",
        F.col("WARDNO").alias("ward_code"),
        F.col("MEDDEPT").alias("department_code"),
        *[F.col(c).alias(f"_{c.lower()}") for c in ("ENTRTIME", "OUTRMTIME", "ENTRPATH",
                                                    "DSCHSTATE", "CHADR", "DELYN")],
    )
    order = [_nf(c) for c in ("person_source_value", "visit_detail_start_datetime", "ward_code",
                              "department_code", "visit_occurrence_id", "_entrtime", "_outrmtime",
                              "_entrpath", "_dschstate", "_chadr", "_delyn")]
    out = assign_dense_ids(out, order, "visit_detail_id")
    out = link_previous(out, "visit_detail_id", "person_source_value",
                        {"preceding_visit_detail_id": "visit_detail_id"})
    return out.select(*DETAIL_COLUMNS)


DETAIL_COLUMNS = ("visit_detail_id", "person_id", "person_source_value", "visit_detail_concept_id",
                  "visit_detail_start_datetime", "visit_detail_end_datetime",
                  "visit_detail_type_concept_id", "visit_occurrence_id", "care_site_id",
                  "ward_code", "department_code", "preceding_visit_detail_id")


# --------------------------------------------------------------------------- shared enrichment


def link_visit(events: DataFrame, visit_occurrence: DataFrame, *, start: str,
               profile: Profile = WAREHOUSE) -> DataFrame:
    """Left-link events to their visit; adds ``visit_occurrence_id`` and ``visit_end_datetime``.

    A profile with natural keys compares patient, class, start time and department (null
    department equals null); one with built keys compares ``visit_source_key``.
    """
    if profile.visit_link == "key":
        pairs = [KeyPair("visit_source_key", "visit_source_key")]
    else:
        pairs = [KeyPair("PATNO", "person_source_value"), KeyPair("PATFG", "visit_source_value"),
                 KeyPair(start, "visit_start_datetime"),
                 KeyPair("MEDDEPT", "department_code", null_safe=True)]
    visits = visit_key_table(visit_occurrence, [p.interval for p in pairs],
                             ["visit_occurrence_id", "visit_end_datetime"])
    return link_on_natural_key(events, visits, pairs)


def link_stay(events: DataFrame, visit_detail: DataFrame, *, at: str, latest: Column,
              profile: Profile = WAREHOUSE) -> DataFrame:
    """Add ``visit_detail_id``: the earliest-starting stay of the event's visit containing ``at``.

    Without such a stay it is null; when the profile drops such events, they remain only if their
    visit has no stays at all. ``latest`` is a time that no ``at`` exceeds.
    """
    linked = attach_containing_interval(
        events, visit_detail, point_time=at,
        keys=[KeyPair("visit_occurrence_id", "visit_occurrence_id")],
        start="visit_detail_start_datetime", end="visit_detail_end_datetime",
        payload=["visit_detail_id"], prefer="earliest", tiebreak=["visit_detail_id"],
        latest=latest)
    if profile.stay_mode != "drop":
        return linked
    stays = visit_detail.select(F.col("visit_occurrence_id").alias("_with_stays")).distinct()
    return (linked.join(stays, F.col("visit_occurrence_id") == F.col("_with_stays"), "left")
            .where(F.col("visit_detail_id").isNotNull() | F.col("_with_stays").isNull())
            .drop("_with_stays"))


def within_stays(events: DataFrame, visit_detail: DataFrame | None, *, at: str, latest: Column,
                 profile: Profile) -> DataFrame:
    """The events that the profile's stay mode leaves, for tables that name no stay."""
    if profile.stay_mode != "drop":
        return events
    return link_stay(events, visit_detail, at=at, latest=latest, profile=profile).drop(
        "visit_detail_id")


def latest_time(feed: DataFrame, column: str) -> Column:
    """The latest time in a raw column, as a scalar. Each text is parsed once, however often it occurs."""
    return feed.select(column).distinct().select(F.max(parse_compact_time(column))).scalar()


def _numbered(rows: DataFrame, order: list[str], columns: Sequence[str],
              numbered: bool) -> DataFrame:
    """``columns`` of the rows, the first of them a dense id over ``order``, or none at all for
    parts of a table that is numbered as a whole."""
    id_col, *others = columns
    if not numbered:
        return rows.select(*others)
    return assign_dense_ids(rows, [_nf(c) for c in order], id_col).select(*columns)


def _cohort_events(events: DataFrame, person: DataFrame, profile: Profile,
                   visit_time: str = "MEDTIME") -> DataFrame:
    e = events.withColumn("_visit_start", parse_compact_time(visit_time))
    e = e.where(F.col("_visit_start") <= profile.cutoff_ts())
    return resolve_person(e, person)


# --------------------------------------------------------------------------- events


def build_condition_occurrence(diagnoses: DataFrame, person: DataFrame,
                               visit_occurrence: DataFrame, visit_detail: DataFrame,
                               local_kcd: DataFrame, profile: Profile = WAREHOUSE) -> DataFrame:
    """Cohort diagnoses with KCD7 concept, type, status, visit and stay."""
    d = _cohort_events(diagnoses.distinct(), person, profile)
    d = effective_code_join(d, local_kcd, event_code="DIAGCODE",
                            event_date=F.to_date("_visit_start"), map_code="diagcode",
                            payload=("concept_id",), mode=profile.code_mode)
    d = link_visit(d, visit_occurrence, start="_visit_start", profile=profile)
    d = link_stay(d, visit_detail, at="_visit_start", latest=profile.cutoff_ts(), profile=profile)
    out = d.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        F.coalesce("concept_id", F.lit(0)).cast("long").alias("condition_concept_id"),
        F.col("_visit_start").alias("condition_start_datetime"),
        F.when(F.col("PATFG") == "O", F.col("_visit_start"))
        .otherwise(F.col("visit_end_datetime")).alias("condition_end_datetime"),
        map_codes("MAINYN", C.CONDITION_TYPE).alias("condition_type_concept_id"),
        map_codes("IMPRESSYN", C.CONDITION_STATUS).alias("condition_status_concept_id"),
        "visit_occurrence_id", "visit_detail_id",
        F.col("DIAGCODE").alias("condition_source_value"),
        F.col("DIAGNAME").alias("condition_source_value_name"),
        F.col("PATFG").alias("diagnosis_class"),
        F.col("MEDDEPT").alias("department_code"),
        *[F.col(c).alias(f"_{c.lower()}") for c in ("MEDTIME", "CHADR", "MAINYN", "IMPRESSYN",
                                                    "DIAGFG", "RULEOUTYN")],
        F.col("map_valid_from").alias("_map_from"),
    )
    order = [_nf(c) for c in ("person_source_value", "condition_start_datetime",
                              "condition_source_value", "diagnosis_class", "department_code",
                              "_medtime", "_chadr", "condition_source_value_name", "_mainyn",
                              "_impressyn", "_diagfg", "_ruleoutyn", "_map_from")]
    out = assign_dense_ids(out, order, "condition_occurrence_id")
    return out.select(*CONDITION_COLUMNS)


CONDITION_COLUMNS = ("condition_occurrence_id", "person_id", "person_source_value",
                     "condition_concept_id", "condition_start_datetime", "condition_end_datetime",
                     "condition_type_concept_id", "condition_status_concept_id",
                     "visit_occurrence_id", "visit_detail_id", "condition_source_value",
                     "condition_source_value_name", "diagnosis_class", "department_code")


def drug_orders(order_feed: DataFrame) -> DataFrame:
    """Live drug orders: ORDTABFG exactly 'MED' and DCYN exactly 'N'."""
    return order_feed.where((F.col("ORDTABFG") == "MED") & (F.col("DCYN") == "N"))


def drug_order_filters(profile: Profile = WAREHOUSE) -> dict[str, Column]:
    """The first steps of the drug conversion, which look at an order alone: what each one asks for."""
    visit_start = parse_compact_time("MEDTIME")
    return {"drug_orders": F.col("ORDTABFG") == "MED",
            "not_discontinued": F.col("DCYN") == "N",
            "valid_time": visit_start.isNotNull() & parse_compact_date("ORDDATE").isNotNull(),
            "cutoff": visit_start <= profile.cutoff_ts()}


def drug_exposure_steps(order_feed: DataFrame, person: DataFrame, local_edi: DataFrame,
                        profile: Profile = WAREHOUSE) -> list[tuple[str, DataFrame]]:
    """The filters and joins of the drug conversion, in order, as (step, rows) pairs."""
    steps: list[tuple[str, DataFrame]] = [("read", order_feed)]
    o = order_feed
    for step, wanted in drug_order_filters(profile).items():
        o = o.where(wanted)
        steps.append((step, o))
    o = (o.withColumn("_visit_start", parse_compact_time("MEDTIME"))
         .withColumn("_order_day", parse_compact_date("ORDDATE")))
    o = resolve_person(o, person)
    steps.append(("cohort", o))
    o = effective_code_join(o, local_edi, event_code="ORDCODE", event_date=F.col("_order_day"),
                            mode=profile.code_mode)
    o = o.withColumn("drug_concept_id", F.coalesce("concept_id", F.lit(0)).cast("long"))
    o = o.drop("concept_id")
    steps.append(("code_period", o))
    o = first_per_key(o, list(BUSINESS_KEY),
                      [*desc_number("drug_concept_id"), *asc("DAY"), *asc("CONTQTY"), *asc("CNT")])
    steps.append(("deduplicated", o))
    return steps


def drug_exposure_funnel(order_feed: DataFrame, person: DataFrame, local_edi: DataFrame,
                         profile: Profile = WAREHOUSE) -> list[tuple[str, int]]:
    """The rows that each of :func:`drug_exposure_steps` leaves.

    The orders are read twice, not once for each step. The first time they are counted per patient, so
    that the patients of the cohort can be told apart afterwards.
    """
    passed, counts = F.lit(True), {"read": F.count(F.lit(1))}
    for step, wanted in drug_order_filters(profile).items():
        passed = passed & wanted
        counts[step] = F.count_if(passed)
    per_patient = order_feed.groupBy("PATNO").agg(*[n.alias(step) for step, n in counts.items()])
    members = person.groupBy(F.col("person_source_value").alias("_p_src")).agg(F.count(F.lit(1)).alias("_persons"))
    first = (per_patient.join(members, F.col("PATNO") == F.col("_p_src"), "left")
             .agg(*[F.sum(step).alias(step) for step in counts],
                  F.sum(F.col("cutoff") * F.col("_persons")).alias("cohort")).first())
    mapped = dict(drug_exposure_steps(order_feed, person, local_edi, profile))["code_period"]
    last = (mapped.groupBy(*BUSINESS_KEY).agg(F.count(F.lit(1)).alias("_rows"))
            .agg(F.sum("_rows").alias("code_period"), F.count(F.lit(1)).alias("deduplicated")).first())
    return [(step, rows or 0) for step, rows in (first.asDict() | last.asDict()).items()]


def build_drug_exposure(order_feed: DataFrame, person: DataFrame, visit_occurrence: DataFrame,
                        visit_detail: DataFrame, local_edi: DataFrame,
                        profile: Profile = WAREHOUSE) -> DataFrame:
    """Live drug orders with mapped concept, supply end, quantity, visit and stay."""
    o = drug_exposure_steps(order_feed, person, local_edi, profile)[-1][1]
    o = o.withColumn("_start", midnight("_order_day"))
    o = link_visit(o, visit_occurrence, start="_visit_start", profile=profile)
    o = link_stay(o, visit_detail, at="_start", latest=latest_time(order_feed, "ORDDATE"),
                  profile=profile)
    days = to_whole_number("DAY")
    out = o.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        "drug_concept_id",
        F.col("_start").alias("drug_exposure_start_datetime"),
        midnight(F.date_add("_order_day", days + F.lit(profile.drug_end_offset)))
        .alias("drug_exposure_end_datetime"),
        F.lit(C.DRUG_TYPE).alias("drug_type_concept_id"),
        drug_quantity("DAY", "CONTQTY", "CNT").alias("quantity"),
        days.alias("days_supply"),
        "visit_occurrence_id", "visit_detail_id",
        F.col("ORDCODE").alias("drug_source_value"),
        "edi_code",
        F.col("METHODCD").alias("route_source_value"),
        F.col("ORDSEQNO").alias("order_seq"),
        F.col("CONTUNIT").alias("dose_unit_source_value"),
        F.col("ORDDATE").alias("_orddate"), F.col("PATFG").alias("_patfg"),
        F.col("MEDTIME").alias("_medtime"), F.col("MEDDEPT").alias("_meddept"),
    )
    order = [_nf(c) for c in ("person_source_value", "drug_exposure_start_datetime",
                              "drug_source_value", "order_seq", "_orddate", "_patfg", "_medtime",
                              "_meddept")]
    out = assign_dense_ids(out, order, "drug_exposure_id")
    return out.select(*DRUG_COLUMNS)


DRUG_COLUMNS = ("drug_exposure_id", "person_id", "person_source_value", "drug_concept_id",
                "drug_exposure_start_datetime", "drug_exposure_end_datetime",
                "drug_type_concept_id", "quantity", "days_supply", "visit_occurrence_id",
                "visit_detail_id", "drug_source_value", "edi_code", "route_source_value",
                "order_seq", "dose_unit_source_value")


def lab_results(exam_results: DataFrame, profile: Profile = WAREHOUSE) -> DataFrame:
    """Lab rows: EXAMCODE starting with upper-case L or P, except the placeholder code."""
    code = F.col("EXAMCODE")
    return exam_results.where(F.substring(code, 1, 1).isin("L", "P")
                              & (code != profile.exam_placeholder))


def other_exam_results(exam_results: DataFrame) -> DataFrame:
    """Non-lab exam rows (null code included)."""
    code = F.col("EXAMCODE")
    return exam_results.where(code.isNull() | ~F.substring(code, 1, 1).isin("L", "P"))


def lab_candidates(exam_results: DataFrame, person: DataFrame, local_edi: DataFrame,
                   profile: Profile = WAREHOUSE) -> DataFrame:
    """Cohort lab rows mapped by order date, before one row is kept per business key."""
    e = _cohort_events(lab_results(exam_results, profile), person, profile)
    e = e.withColumn("_order_day", parse_compact_date("ORDDATE"))
    e = effective_code_join(e, local_edi, event_code="ORDCODE", event_date=F.col("_order_day"),
                            mode=profile.code_mode)
    return (e.withColumn("measurement_concept_id", F.coalesce("concept_id", F.lit(0)).cast("long"))
            .drop("concept_id")
            .withColumn("_report", parse_compact_time("REPTDT")))


def pick_lab_rows(candidates: DataFrame) -> DataFrame:
    """One lab row per business key: greatest concept, latest report, smallest result text.

    The choice is a minimum over a total order, so picking within parts and then among the
    parts' picks gives the same row as picking over the whole: streams use this to merge.
    """
    return first_per_key(candidates, list(BUSINESS_KEY),
                         [*desc_number("measurement_concept_id"), *desc_time("_report"),
                          *asc("RSLTNUM")])


def lab_measurement_rows(exam_results: DataFrame, person: DataFrame, local_edi: DataFrame,
                         profile: Profile = WAREHOUSE) -> DataFrame:
    """Cohort lab rows mapped by order date, one per business key."""
    return pick_lab_rows(lab_candidates(exam_results, person, local_edi, profile))


def lab_values(e: DataFrame) -> dict[str, Column]:
    """The measured values of a chosen lab row."""
    return {
        "measurement_datetime": F.coalesce(parse_compact_time("EXECTIME"), midnight("_order_day")),
        "operator_concept_id": operator_concept("RSLTNUM", strip=True),
        "value_as_number": to_number("RSLTNUM"),
        "value_as_concept_id": value_concept("RSLTNUM"),
        "range_low": to_number("NORLOW"),
        "range_high": to_number("NORHIGH"),
    }


def build_measurement_lab(exam_results: DataFrame, person: DataFrame,
                          visit_occurrence: DataFrame, visit_detail: DataFrame,
                          local_edi: DataFrame, concepts: DataFrame,
                          profile: Profile = WAREHOUSE, numbered: bool = True) -> DataFrame:
    """Lab results with number, range, unit, comparator and qualitative value."""
    e = lab_measurement_rows(exam_results, person, local_edi, profile)
    e = e.withColumn("_when", lab_values(e)["measurement_datetime"])
    e = resolve_unit(e, "RSLTUNIT", concepts)
    e = link_visit(e, visit_occurrence, start="_visit_start", profile=profile)
    e = link_stay(e.withColumn("_order_midnight", midnight("_order_day")), visit_detail,
                  at="_order_midnight", latest=latest_time(exam_results, "ORDDATE"),
                  profile=profile)
    out = e.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        "measurement_concept_id",
        F.col("_when").alias("measurement_datetime"),
        F.lit(C.MEASUREMENT_TYPE).alias("measurement_type_concept_id"),
        operator_concept("RSLTNUM", strip=True).alias("operator_concept_id"),
        to_number("RSLTNUM").alias("value_as_number"),
        value_concept("RSLTNUM").alias("value_as_concept_id"),
        "unit_concept_id",
        to_number("NORLOW").alias("range_low"),
        to_number("NORHIGH").alias("range_high"),
        "visit_occurrence_id", "visit_detail_id",
        F.col("EXAMCODE").alias("measurement_source_value"),
        F.col("RSLTUNIT").alias("unit_source_value"),
        F.col("RSLTNUM").alias("value_source_value"),
        F.col("ORDCODE").alias("_ordcode"), F.col("ORDDATE").alias("_orddate"),
        F.col("PATFG").alias("_patfg"), F.col("MEDTIME").alias("_medtime"),
        F.col("ORDSEQNO").alias("_ordseqno"), F.col("MEDDEPT").alias("_meddept"),
    )
    order = ["person_source_value", "measurement_datetime", "measurement_source_value",
             "_ordcode", "_orddate", "_patfg", "_medtime", "_ordseqno", "_meddept"]
    return _numbered(out, order, LAB_COLUMNS, numbered)


LAB_COLUMNS = ("measurement_id", "person_id", "person_source_value", "measurement_concept_id",
               "measurement_datetime", "measurement_type_concept_id", "operator_concept_id",
               "value_as_number", "value_as_concept_id", "unit_concept_id", "range_low",
               "range_high", "visit_occurrence_id", "visit_detail_id", "measurement_source_value",
               "unit_source_value", "value_source_value")


def build_measurement_vitals(vitals: DataFrame, person: DataFrame, visit_occurrence: DataFrame,
                             profile: Profile = WAREHOUSE, numbered: bool = True,
                             visit_detail: DataFrame | None = None) -> DataFrame:
    """Each charted row of vital signs as up to nine measurements with fixed concept and unit."""
    v = vitals.distinct().withColumn("_rec", parse_compact_time("RECTIME"))
    v = v.where(F.col("_rec") <= profile.cutoff_ts())
    v = resolve_person(v, person).withColumn("_adm", parse_compact_time("ADMTIME"))
    v = link_visit(v, visit_occurrence, start="_adm", profile=profile)
    v = within_stays(v, visit_detail, at="_rec", latest=profile.cutoff_ts(), profile=profile)
    ids = ["person_id", "PATNO", "ADMTIME", "RECTIME", "MEDDEPT", "PATFG", "_rec",
           "visit_occurrence_id"]
    long = v.unpivot(ids, [name for name, _, _ in C.VITALS], "vital", "raw")
    long = long.withColumn("value_as_number", to_number("raw")).where("value_as_number > 0")
    concept = map_codes("vital", {n: c for n, c, _ in C.VITALS})
    unit = map_codes("vital", {n: u for n, _, u in C.VITALS})
    # The remaining vital columns of the source row make the id order total.
    out = long.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        concept.cast("long").alias("measurement_concept_id"),
        F.col("_rec").alias("measurement_datetime"),
        "value_as_number",
        unit.cast("long").alias("unit_concept_id"),
        F.lit(C.MEASUREMENT_TYPE).alias("measurement_type_concept_id"),
        "visit_occurrence_id",
        F.col("vital").alias("measurement_source_value"),
        F.col("raw").alias("value_source_value"),
        F.col("ADMTIME").alias("_admtime"), F.col("MEDDEPT").alias("_meddept"),
        F.col("PATFG").alias("_patfg"), F.col("RECTIME").alias("_rectime"),
    )
    order = ["person_source_value", "measurement_datetime", "measurement_concept_id",
             "value_source_value", "_admtime", "_meddept", "_patfg", "_rectime"]
    return _numbered(out, order, VITAL_COLUMNS, numbered)


VITAL_COLUMNS = ("measurement_id", "person_id", "person_source_value", "measurement_concept_id",
                 "measurement_datetime", "value_as_number", "unit_concept_id",
                 "measurement_type_concept_id", "visit_occurrence_id",
                 "measurement_source_value", "value_source_value")


def treatment_orders(order_feed: DataFrame) -> DataFrame:
    """Orders that are neither drugs nor exams (null class included), except class D2."""
    tab = F.col("ORDTABFG")
    cls = F.col("ORDCLSTYP")
    return order_feed.where((tab.isNull() | ~tab.isin("MED", "EXM"))
                            & (cls.isNull() | (cls != "D2")))


def build_procedure_orders(order_feed: DataFrame, person: DataFrame, visit_occurrence: DataFrame,
                           local_edi: DataFrame, profile: Profile = WAREHOUSE,
                           numbered: bool = True, visit_detail: DataFrame | None = None
                           ) -> DataFrame:
    """Treatment orders dated by operation, else execution, else order date."""
    o = _cohort_events(treatment_orders(order_feed), person, profile)
    o = o.withColumn("_order_day", parse_compact_date("ORDDATE"))
    o = effective_code_join(o, local_edi, event_code="ORDCODE", event_date=F.col("_order_day"),
                            mode=profile.code_mode)
    o = (o.withColumn("procedure_concept_id", F.coalesce("concept_id", F.lit(0)).cast("long"))
         .drop("concept_id"))
    o = first_per_key(o, list(BUSINESS_KEY),
                      [*desc_number("procedure_concept_id"), *asc("EXECTIME"), *asc("OPDATE"),
                       *asc("ORDCLSTYP")])
    op = midnight(parse_compact_date("OPDATE"))
    ex = parse_compact_time("EXECTIME")
    od = midnight("_order_day")
    o = (o.withColumn("procedure_datetime", F.coalesce(op, ex, od))
         .withColumn("procedure_date_type",
                     F.when(op.isNotNull(), F.lit("operation"))
                     .when(ex.isNotNull(), F.lit("execution"))
                     .when(od.isNotNull(), F.lit("order"))))
    o = link_visit(o, visit_occurrence, start="_visit_start", profile=profile)
    o = within_stays(o.withColumn("_order_midnight", od), visit_detail, at="_order_midnight",
                     latest=latest_time(order_feed, "ORDDATE"), profile=profile)
    out = o.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        "procedure_concept_id", "procedure_datetime", "procedure_date_type",
        F.lit(C.PROCEDURE_TYPE).alias("procedure_type_concept_id"),
        F.lit(1).alias("quantity"),
        "visit_occurrence_id",
        F.col("ORDCODE").alias("procedure_source_value"),
        "edi_code",
        F.col("ORDDATE").alias("_orddate"), F.col("PATFG").alias("_patfg"),
        F.col("MEDTIME").alias("_medtime"), F.col("ORDSEQNO").alias("_ordseqno"),
        F.col("MEDDEPT").alias("_meddept"),
    )
    order = ["person_source_value", "procedure_datetime", "procedure_source_value", "_orddate",
             "_patfg", "_medtime", "_ordseqno", "_meddept"]
    return _numbered(out, order, PROCEDURE_ORDER_COLUMNS, numbered)


PROCEDURE_ORDER_COLUMNS = ("procedure_occurrence_id", "person_id", "person_source_value",
                           "procedure_concept_id", "procedure_datetime", "procedure_date_type",
                           "procedure_type_concept_id", "quantity", "visit_occurrence_id",
                           "procedure_source_value", "edi_code")


def build_procedure_exams(exam_results: DataFrame, person: DataFrame, visit_occurrence: DataFrame,
                          local_edi: DataFrame, profile: Profile = WAREHOUSE,
                          numbered: bool = True, visit_detail: DataFrame | None = None
                          ) -> DataFrame:
    """Non-lab exam results with findings text and conclusion, dated by read time."""
    e = _cohort_events(other_exam_results(exam_results), person, profile)
    e = e.withColumn("_order_day", parse_compact_date("ORDDATE"))
    e = effective_code_join(e, local_edi, event_code="ORDCODE", event_date=F.col("_order_day"),
                            mode=profile.code_mode)
    e = (e.withColumn("procedure_concept_id", F.coalesce("concept_id", F.lit(0)).cast("long"))
         .drop("concept_id")
         .withColumn("_report", parse_compact_time("REPTDT")))
    e = first_per_key(e, list(BUSINESS_KEY),
                      [*desc_time("_report"), *asc("RSLTTEXT"), *asc("CONCLUSION"),
                       *desc_number("procedure_concept_id")])
    rd = parse_compact_time("READDT")
    ex = parse_compact_time("EXECTIME")
    od = midnight("_order_day")
    e = (e.withColumn("procedure_datetime", F.coalesce(rd, ex, od))
         .withColumn("procedure_date_type",
                     F.when(rd.isNotNull(), F.lit("read"))
                     .when(ex.isNotNull(), F.lit("execution"))
                     .when(od.isNotNull(), F.lit("order"))))
    e = link_visit(e, visit_occurrence, start="_visit_start", profile=profile)
    e = within_stays(e.withColumn("_order_midnight", od), visit_detail, at="_order_midnight",
                     latest=latest_time(exam_results, "ORDDATE"), profile=profile)
    out = e.select(
        "person_id",
        F.col("PATNO").alias("person_source_value"),
        "procedure_concept_id", "procedure_datetime", "procedure_date_type",
        F.lit(C.PROCEDURE_TYPE).alias("procedure_type_concept_id"),
        "visit_occurrence_id",
        F.col("EXAMCODE").alias("procedure_source_value"),
        "edi_code",
        F.col("RSLTTEXT").alias("result_text"),
        F.col("CONCLUSION").alias("conclusion"),
        F.col("ORDCODE").alias("_ordcode"), F.col("ORDDATE").alias("_orddate"),
        F.col("PATFG").alias("_patfg"), F.col("MEDTIME").alias("_medtime"),
        F.col("ORDSEQNO").alias("_ordseqno"), F.col("MEDDEPT").alias("_meddept"),
    )
    order = ["person_source_value", "procedure_datetime", "procedure_source_value", "_ordcode",
             "_orddate", "_patfg", "_medtime", "_ordseqno", "_meddept"]
    return _numbered(out, order, PROCEDURE_EXAM_COLUMNS, numbered)


PROCEDURE_EXAM_COLUMNS = ("procedure_occurrence_id", "person_id", "person_source_value",
                          "procedure_concept_id", "procedure_datetime", "procedure_date_type",
                          "procedure_type_concept_id", "visit_occurrence_id",
                          "procedure_source_value", "edi_code", "result_text", "conclusion")


# --------------------------------------------------------------------------- merges and periods


def merge_parts(parts: dict[str, DataFrame], id_col: str, order: list[str]) -> DataFrame:
    """Union parts without ids by column name (a missing column is null), tag each row with its
    part and give one dense id sequence over the union."""
    merged = None
    for name, df in parts.items():
        tagged = df.withColumn("part", F.lit(name))
        merged = tagged if merged is None else merged.unionByName(tagged, allowMissingColumns=True)
    out = assign_dense_ids(merged, [_nf(c) for c in order], id_col)
    return out.select(id_col, "part", *[c for c in out.columns if c not in (id_col, "part")])


def merge_measurement(lab: DataFrame, vitals: DataFrame) -> DataFrame:
    return merge_parts({"lab": lab, "vitals": vitals}, "measurement_id", MEASUREMENT_ORDER)


MEASUREMENT_ORDER = ["person_source_value", "measurement_datetime", "part",
                     "measurement_concept_id", "value_source_value"]


def merge_procedure(orders: DataFrame, exams: DataFrame) -> DataFrame:
    return merge_parts({"orders": orders, "exams": exams}, "procedure_occurrence_id",
                       ["person_source_value", "procedure_datetime", "part",
                        "procedure_source_value"])


def build_observation_period(visit_occurrence: DataFrame, condition_occurrence: DataFrame,
                             drug_exposure: DataFrame, measurement: DataFrame,
                             procedure_occurrence: DataFrame) -> DataFrame:
    """First to last recorded date per patient across visits and events."""
    def span(df: DataFrame, start: str, end: str | None) -> DataFrame:
        e = null_far_future(F.col(end), 2999) if end else F.lit(None).cast("timestamp_ntz")
        return df.select("person_id", "person_source_value", F.col(start).alias("_s"),
                         e.alias("_e"))

    rows = (span(visit_occurrence, "visit_start_datetime", "visit_end_datetime")
            .unionByName(span(condition_occurrence, "condition_start_datetime",
                              "condition_end_datetime"))
            .unionByName(span(drug_exposure, "drug_exposure_start_datetime",
                              "drug_exposure_end_datetime"))
            .unionByName(span(measurement, "measurement_datetime", None))
            .unionByName(span(procedure_occurrence, "procedure_datetime", None)))
    rows = rows.where(F.col("_s").isNotNull()).withColumn("_e", F.coalesce("_e", "_s"))
    per = rows.groupBy("person_source_value").agg(
        F.min("person_id").alias("person_id"),
        F.min(F.to_date("_s")).alias("_start"), F.max(F.to_date("_e")).alias("_end"))
    out = per.select(
        "person_id", "person_source_value",
        F.col("_start").alias("observation_period_start_date"),
        F.when(F.col("_end").isNull() | (F.col("_end") < F.col("_start")), F.col("_start"))
        .otherwise(F.col("_end")).alias("observation_period_end_date"),
        F.lit(C.PERIOD_TYPE).alias("period_type_concept_id"),
    )
    out = assign_dense_ids(out, [_nf("person_source_value")], "observation_period_id")
    return out.select("observation_period_id", "person_id", "person_source_value",
                      "observation_period_start_date", "observation_period_end_date",
                      "period_type_concept_id")

