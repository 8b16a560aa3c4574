"""Conversion jobs: the standardized research tables of one site and cohort.

Each job builds one table with :class:`~cdmspark.plans.site.SiteTables` and returns the
published columns. Tables that later stages read (person, visits, merged measurement and
procedure) are also written under their ``site``/``cohort`` partition and read back.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_compact_time
from ..plans import tables as T
from ..plans.site import CONVERTED_TABLES, NormalizedTables, SiteTables
from ..profiles import NORMALIZED, WAREHOUSE, Profile
from ..sources.sinks import read_note, read_partition, write_note, write_partition
from . import sqltext as q
from .common import side_by_side, site, source_dir, sources

COHORT = WAREHOUSE.cohort_prefix

PERSON_COLUMNS = ("person_id", "person_source_value", "gender_concept_id", "year_of_birth",
                  "month_of_birth", "day_of_birth", "birth_datetime", "death_datetime",
                  "race_concept_id", "gender_source_value", "blood_type_abo", "blood_type_rh")
DETAIL_COLUMNS = ("visit_detail_id", "person_source_value", "visit_detail_concept_id",
                  "visit_detail_start_datetime", "visit_detail_end_datetime",
                  "visit_detail_type_concept_id", "visit_occurrence_id", "ward_code",
                  "department_code", "preceding_visit_detail_id")
CONDITION_COLUMNS = ("condition_occurrence_id", "person_source_value", "condition_concept_id",
                     "condition_start_datetime", "condition_end_datetime",
                     "condition_type_concept_id", "condition_status_concept_id",
                     "visit_occurrence_id", "visit_detail_id", "condition_source_value",
                     "diagnosis_class")
DRUG_COLUMNS = ("drug_exposure_id", "person_source_value", "drug_concept_id",
                "drug_exposure_start_datetime", "drug_exposure_end_datetime",
                "drug_type_concept_id", "quantity", "days_supply", "visit_occurrence_id",
                "visit_detail_id", "drug_source_value", "edi_code", "route_source_value",
                "order_seq")
LAB_COLUMNS = ("measurement_id", "person_source_value", "measurement_concept_id",
               "measurement_datetime", "measurement_type_concept_id", "operator_concept_id",
               "value_as_number", "value_as_concept_id", "unit_concept_id", "range_low",
               "range_high", "visit_occurrence_id", "measurement_source_value",
               "unit_source_value", "value_source_value")
VITAL_COLUMNS = ("measurement_id", "person_source_value", "measurement_concept_id",
                 "measurement_datetime", "value_as_number", "unit_concept_id",
                 "measurement_type_concept_id", "visit_occurrence_id", "value_source_value")
PROCEDURE_ORDER_COLUMNS = ("procedure_occurrence_id", "person_source_value",
                           "procedure_concept_id", "procedure_datetime", "procedure_date_type",
                           "procedure_type_concept_id", "quantity", "visit_occurrence_id",
                           "procedure_source_value", "edi_code")
PROCEDURE_EXAM_COLUMNS = ("procedure_occurrence_id", "person_source_value",
                          "procedure_concept_id", "procedure_datetime", "procedure_date_type",
                          "procedure_type_concept_id", "visit_occurrence_id",
                          "procedure_source_value", "result_text", "conclusion")
MEASUREMENT_COLUMNS = ("measurement_id", "part", "person_source_value", "measurement_concept_id",
                       "measurement_datetime", "value_as_number", "unit_concept_id",
                       "value_source_value")
PROCEDURE_COLUMNS = ("procedure_occurrence_id", "part", "person_source_value",
                     "procedure_concept_id", "procedure_datetime", "procedure_source_value",
                     "result_text")
PERIOD_COLUMNS = ("observation_period_id", "person_source_value", "observation_period_start_date",
                  "observation_period_end_date", "period_type_concept_id")


def published(spark: SparkSession, root: str, df: DataFrame, table: str, profile=WAREHOUSE
              ) -> DataFrame:
    """Write ``df`` as the current version of ``table`` and return the written rows."""
    return write_partition(df, f"{source_dir(spark, 'published', root)}/{table}", profile.site,
                           profile.cohort)


def care_site_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).care_site


def provider_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).provider


def person_table(spark: SparkSession, root: str, cohort: str = COHORT) -> DataFrame:
    st = site(spark, root, cohort)
    return published(spark, root, st.person.select(*PERSON_COLUMNS), "person", st.profile)


def visit_occurrence_table(spark: SparkSession, root: str, cohort: str = COHORT) -> DataFrame:
    st = site(spark, root, cohort)
    return published(spark, root, st.visit_occurrence.select(*T.VISIT_COLUMNS), "visit_occurrence",
                     st.profile)


def visit_detail_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).visit_detail.select(*DETAIL_COLUMNS)


def condition_occurrence_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).condition_occurrence.select(*CONDITION_COLUMNS)


def drug_exposure_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).drug_exposure.select(*DRUG_COLUMNS)


def measurement_lab_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).measurement_lab.select(*LAB_COLUMNS)


def measurement_vitals_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).measurement_vitals.select(*VITAL_COLUMNS)


def procedure_orders_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).procedure_orders.select(*PROCEDURE_ORDER_COLUMNS)


def procedure_exams_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).procedure_exams.select(*PROCEDURE_EXAM_COLUMNS)


def measurement_table(spark: SparkSession, root: str) -> DataFrame:
    st = site(spark, root)
    return published(spark, root, st.measurement, "measurement", st.profile).select(
        *MEASUREMENT_COLUMNS)


def procedure_table(spark: SparkSession, root: str) -> DataFrame:
    st = site(spark, root)
    return published(spark, root, st.procedure_occurrence, "procedure_occurrence", st.profile).select(
        *PROCEDURE_COLUMNS)


def observation_period_table(spark: SparkSession, root: str) -> DataFrame:
    return site(spark, root).observation_period.select(*PERIOD_COLUMNS)


def diagnosis_cohort(spark: SparkSession, root: str, prefix: str = COHORT) -> DataFrame:
    """Cohort patients with their qualifying diagnosis rows and first qualifying time."""
    src = sources(spark, root)
    q = T.qualifying_diagnoses(src.diagnoses, WAREHOUSE.with_cohort(prefix))
    per = q.groupBy(F.col("PATNO").alias("patno")).agg(
        F.count(F.lit(1)).alias("qualifying_rows"),
        F.min(parse_compact_time("MEDTIME")).alias("first_diagnosis_time"))
    pats = src.patients.select(F.col("PATNO").alias("patno"))
    how = "left" if not prefix else "inner"
    out = pats.join(per, "patno", how)
    return out.select("patno", F.coalesce("qualifying_rows", F.lit(0)).alias("qualifying_rows"),
                      "first_diagnosis_time")


def cohort_visit_listing(spark: SparkSession, root: str, prefix: str = COHORT) -> DataFrame:
    """Every visit of the cohort with class, department name and the previous visit's start."""
    st = site(spark, root, prefix)
    v = st.visit_occurrence
    prev = v.select(F.col("visit_occurrence_id").alias("preceding_visit_occurrence_id"),
                    F.col("visit_start_datetime").alias("previous_visit_start"))
    names = (st.src.departments.groupBy(F.col("DEPTCODE").alias("department_code"))
             .agg(F.min("DEPTLNM").alias("department_name")))
    return (v.join(prev, "preceding_visit_occurrence_id", "left")
            .join(names, "department_code", "left")
            .select("person_source_value", "visit_start_datetime", "visit_end_datetime",
                    F.col("visit_source_value").alias("visit_class"), "department_code",
                    "department_name", "previous_visit_start"))


def progress_path(base: str, profile: Profile) -> str:
    return f"{base}/progress/{profile.site}-{profile.cohort}.json"


def converted_dir(spark: SparkSession, root: str) -> str:
    """Folder of the tables that :func:`convert_site` writes for the extracts under ``root``."""
    return source_dir(spark, "standardized", root)


def write_funnel(spark: SparkSession, base: str, table: str, steps: list[tuple[str, int]],
                 profile: Profile) -> None:
    funnel = spark.createDataFrame([(i + 1, *step) for i, step in enumerate(steps)],
                                   "step_no int, step string, rows bigint")
    write_partition(funnel, f"{base}/_funnel/{table}", profile.site, profile.cohort)


def convert(spark: SparkSession, st: SiteTables, base: str) -> DataFrame:
    """Write every table of ``st`` under ``base`` and return their row counts.

    Tables are written in the order of what they are made of, those that do not depend on each other
    side by side, each under its ``site``/``cohort`` partition. Later tables are built from the written form of earlier ones, which keeps plans
    shallow and lets a stopped run resume: a note names the finished tables, which are read back,
    and the others are built. A run after a complete one rebuilds everything and replaces only this
    site's and cohort's partitions. Each table's row-count funnel, from its extracts to the written
    rows, is written beside it.
    """
    prof, note = st.profile, progress_path(base, st.profile)
    progress = read_note(spark, note)
    if progress is None or progress["complete"]:
        progress = {"complete": False, "rows": {}, "deliveries": []}
    counts, noting = progress["rows"], Lock()

    def write(name: str) -> None:
        path = f"{base}/{name}"
        if name in counts:
            st.use(name, read_partition(spark, path, prof.site, prof.cohort))
            return
        written = write_partition(st.table(name), path, prof.site, prof.cohort)
        st.use(name, written)
        rows = written.count()
        steps = [(s, st.extract(s).count()) for s in st.made_of[name].extracts]
        if name == "drug_exposure":
            steps = T.drug_exposure_funnel(st.src.order_feed, st.person, st.local_edi, prof)
        write_funnel(spark, base, name, [*steps, ("written", rows)], prof)
        with noting:
            counts[name] = rows
            write_note(spark, note, progress)

    for step in st.in_steps():
        side_by_side(write, step)
    write_note(spark, note, progress | {"complete": True})
    return spark.createDataFrame([(n, counts[n]) for n in CONVERTED_TABLES],
                                 "table_name string, rows bigint")


def convert_site(spark: SparkSession, root: str, cohort: str = COHORT) -> DataFrame:
    """Run the whole conversion for one site and cohort, writing every table (see :func:`convert`)."""
    return convert(spark, site(spark, root, cohort), converted_dir(spark, root))


def convert_normalized_site(spark: SparkSession, root: str, cohort: str = COHORT) -> DataFrame:
    """The same for a hospital with numbered visits and separate laboratory tables."""
    st = NormalizedTables(sources(spark, root), NORMALIZED.with_cohort(cohort))
    return convert(spark, st, converted_dir(spark, root))


_COHORT_SQL = f"""cohort AS (SELECT * FROM patients WHERE PATNO IN (
    SELECT PATNO FROM diagnoses WHERE starts_with(DIAGCODE, '{COHORT}') AND DIAGFG = 'M'
      AND RULEOUTYN IS NOT NULL AND RULEOUTYN <> 'Y'))"""

_D = "substr(RESNO2, 1, 1)"
_CENT = (f"(CASE WHEN {_D} IN ('9','0') THEN 1800 WHEN {_D} IN ('1','2','5','6') THEN 1900 "
         f"WHEN {_D} IN ('3','4','7','8') THEN 2000 END)")
_OKR = f"(regexp_matches(RESNO1, '^[0-9]{{6}}$') AND {_CENT} IS NOT NULL)"

BUILD_PERSON_SQL = f"""
WITH {_COHORT_SQL},
p AS (SELECT *, CASE WHEN {_OKR} THEN {_CENT} + CAST(substr(RESNO1, 1, 2) AS INT) END AS y,
             CASE WHEN {_OKR} THEN CAST(substr(RESNO1, 3, 2) AS INT) END AS m,
             CASE WHEN {_OKR} THEN CAST(substr(RESNO1, 5, 2) AS INT) END AS d FROM cohort)
SELECT row_number() OVER (ORDER BY PATNO) AS person_id, PATNO AS person_source_value,
  CASE WHEN SEX IN ('M', '남') THEN 8507 WHEN SEX IN ('F', '여') THEN 8532 ELSE 0 END
    AS gender_concept_id,
  y AS year_of_birth, m AS month_of_birth, d AS day_of_birth,
  try_strptime(printf('%04d%02d%02d', y, m, d), '%Y%m%d') AS birth_datetime,
  CAST({q.day('DIEDATE')} AS TIMESTAMP) AS death_datetime,
  CASE WHEN {_D} IN ('5','6','7','8') THEN 8552 WHEN {_D} IN ('0','1','2','3','4','9') THEN 38003585
       ELSE 0 END AS race_concept_id,
  SEX AS gender_source_value, ABOTYP AS blood_type_abo, RHTYP AS blood_type_rh
FROM p"""

COHORT_VISIT_LISTING_SQL = f"""
WITH {_COHORT_SQL},
v AS (SELECT *, {q.ts('MEDTIME')} AS s FROM (SELECT DISTINCT * FROM visits)
      WHERE {q.ts('MEDTIME')} IS NOT NULL AND {q.ts('MEDTIME')} <= TIMESTAMP '2023-12-31 00:00:00'
        AND PATNO IN (SELECT PATNO FROM cohort)),
o AS (SELECT *, lag(s) OVER (PARTITION BY PATNO ORDER BY s, PATFG NULLS FIRST,
             MEDDEPT NULLS FIRST, MEDTIME, DSCHTIME NULLS FIRST, MEDDR NULLS FIRST,
             ADMPATH NULLS FIRST, DSCHRSLT NULLS FIRST) AS prev FROM v)
SELECT o.PATNO AS person_source_value, o.s AS visit_start_datetime,
  CASE WHEN o.PATFG = 'O' THEN o.s
       WHEN year({q.ts('o.DSCHTIME')}) < 2999 THEN {q.ts('o.DSCHTIME')} END AS visit_end_datetime,
  o.PATFG AS visit_class, o.MEDDEPT AS department_code, d.DEPTLNM AS department_name,
  o.prev AS previous_visit_start
FROM o LEFT JOIN departments d ON o.MEDDEPT = d.DEPTCODE"""

DIAGNOSIS_COHORT_SQL = f"""
WITH q AS (SELECT PATNO, count(*) AS n, min({q.ts('MEDTIME')}) AS t FROM diagnoses
           WHERE starts_with(DIAGCODE, '{COHORT}') AND DIAGFG = 'M' AND RULEOUTYN IS NOT NULL
             AND RULEOUTYN <> 'Y' GROUP BY PATNO)
SELECT p.PATNO AS patno, q.n AS qualifying_rows, q.t AS first_diagnosis_time
FROM patients p JOIN q ON p.PATNO = q.PATNO"""

_CARE_SITES = """cs AS (SELECT row_number() OVER (ORDER BY DEPTCODE) AS care_site_id, * FROM departments)"""

BUILD_CARE_SITE_SQL = f"""
WITH {_CARE_SITES}
SELECT care_site_id, DEPTLNM AS care_site_name, 0 AS place_of_service_concept_id,
       CAST(NULL AS BIGINT) AS location_id, DEPTCODE AS care_site_source_value,
       SUBDEPT AS place_of_service_source_value
FROM cs"""

BUILD_PROVIDER_SQL = f"""
WITH {_CARE_SITES}
SELECT row_number() OVER (ORDER BY s.USERID) AS provider_id, s.USERNAME AS provider_name,
  CASE WHEN s.JIKJONG IN ('500', '912', '916') THEN 32581
       WHEN s.JIKJONG IN ('010', '020', '100', '110', '120', '121', '122', '130', '133', '140',
                          '150', '160', '170', '180', '200') THEN 32577 ELSE 0 END
    AS specialty_concept_id,
  cs.care_site_id, 0 AS gender_concept_id, s.USERID AS provider_source_value,
  s.JIKJONG AS specialty_source_value, s.JIKJONGNM AS specialty_source_value_name
FROM staff s LEFT JOIN cs ON s.DEPTCODE = cs.DEPTCODE"""
