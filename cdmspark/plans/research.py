"""Tables that studies start from, made of the standardized tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import concepts as C
from ..operators.ids import assign_dense_ids

NO_CONCEPT = "No matching concept"

# First vital signs of a visit: column and measurement concept.
FEATURES = {"temperature": 4302666, "sbp": 4152194, "dbp": 4154790, "heartrate": 4224504,
            "respiratory_rate": 4313591, "bmi": 40490382, "height": 4177340, "weight": 4099154}

# Concept and time column of each table whose concepts are counted.
USAGE = {
    "visit_occurrence": ("visit_concept_id", "visit_start_datetime"),
    "condition_occurrence": ("condition_concept_id", "condition_start_datetime"),
    "drug_exposure": ("drug_concept_id", "drug_exposure_start_datetime"),
    "measurement": ("measurement_concept_id", "measurement_datetime"),
    "procedure_occurrence": ("procedure_concept_id", "procedure_datetime"),
}


def build_condition_era(conditions: DataFrame, gap_days: int = 30) -> DataFrame:
    """Spans in which a person has a condition, with at most ``gap_days`` between diagnoses.

    Diagnoses of one day are combined first, so a window holds at most one row per day of a
    person's condition, however often it was recorded.
    """
    start = F.to_date("condition_start_datetime")
    keys = ["person_source_value", "condition_concept_id"]
    days = (conditions.where(F.col("condition_concept_id") != 0)
            .groupBy(*keys, start.alias("start"))
            .agg(F.max(F.greatest(start, F.to_date("condition_end_datetime"))).alias("end"),
                 F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy(*keys).orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.datediff("start", before) > gap_days, F.lit(True)).cast("int")
    eras = (days.withColumn("opens", opens).withColumn("era", F.sum("opens").over(order))
            .groupBy(*keys, "era")
            .agg(F.min("start").alias("condition_era_start_date"),
                 F.max("end").alias("condition_era_end_date"),
                 F.sum("rows").alias("condition_occurrence_count")).drop("era"))
    numbered = assign_dense_ids(eras, [F.col(c).asc_nulls_first() for c in
                                       (*keys, "condition_era_start_date")], "condition_era_id")
    return numbered.select("condition_era_id", *eras.columns)


def build_visit_features(visits: DataFrame, person: DataFrame, measurements: DataFrame) -> DataFrame:
    """One row per admission or emergency visit with demographics, the first value of each vital
    sign (the smallest of several at one time) and the number of measurements."""

    def first(concept: int) -> Column:
        wanted = (F.col("measurement_concept_id") == concept) & F.col("value_as_number").isNotNull()
        value = F.struct(F.col("measurement_datetime").isNull(), "measurement_datetime",
                         "value_as_number")
        return F.min(F.when(wanted, value))["value_as_number"]

    found = (measurements.where(F.col("visit_occurrence_id").isNotNull())
             .groupBy("visit_occurrence_id")
             .agg(*[first(c).alias(n) for n, c in FEATURES.items()],
                  F.count(F.lit(1)).alias("measurements")))
    stays = visits.where(F.col("visit_concept_id").isin(C.VISIT_INPATIENT, C.VISIT_EMERGENCY))
    people = person.select("person_id", "gender_concept_id", "year_of_birth")
    return (stays.join(people, "person_id").join(found, "visit_occurrence_id", "left")
            .select("person_source_value", "visit_start_datetime", "visit_end_datetime",
                    "visit_concept_id", "department_code", "gender_concept_id", "year_of_birth",
                    *FEATURES, F.coalesce("measurements", F.lit(0)).alias("measurements")))


def concept_usage(tables: Mapping[str, DataFrame], concepts: DataFrame) -> DataFrame:
    """Records, patients and dates of each concept in each table, with the concept's name."""
    parts = None
    for name, (concept, time) in USAGE.items():
        rows = tables[name].select(
            F.lit(name).alias("table_name"), F.coalesce(F.col(concept).cast("long"), F.lit(0))
            .alias("concept_id"), "person_source_value", F.to_date(time).alias("day"))
        # Counted per patient first, so that one common concept does not gather in one task.
        rows = rows.groupBy("table_name", "concept_id", "person_source_value").agg(
            F.count(F.lit(1)).alias("rows"), F.min("day").alias("first"), F.max("day").alias("last"))
        parts = rows if parts is None else parts.unionByName(rows)
    used = parts.groupBy("table_name", "concept_id").agg(
        F.sum("rows").alias("records"), F.count("person_source_value").alias("patients"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    names = concepts.where("concept_id <> 0").select("concept_id", "concept_name")
    return used.join(names, "concept_id", "left").select(
        "table_name", "concept_id", F.coalesce("concept_name", F.lit(NO_CONCEPT)).alias("concept_name"),
        "records", "patients", "first_date", "last_date")


def cohort_outcomes(person: DataFrame, diagnosed: DataFrame, visits: DataFrame, stays: DataFrame,
                    periods: DataFrame, departments: DataFrame) -> DataFrame:
    """Calendar days from each patient's first diagnosis to intensive care, admission, death and the
    end of follow-up.

    ``diagnosed`` holds ``person_source_value`` and ``index_date``. Intensive care and admissions
    count from that date on. A death dated earlier gives negative days, which shows a fault in the
    data. Follow-up ends with the observation period, or with the death if that is earlier.
    """
    key = "person_source_value"
    deaths = person.groupBy(key).agg(F.to_date(F.min("death_datetime")).alias("death"))
    ends = periods.groupBy(key).agg(F.max("observation_period_end_date").alias("end"))
    people = deaths.join(diagnosed, key, "left").join(ends, key, "left")

    def days_to_first(events: DataFrame, time: str, name: str) -> DataFrame:
        days = F.datediff(F.to_date(time), "index_date")
        return (events.join(diagnosed, key).where(days >= 0)
                .groupBy(key).agg(F.min(days).alias(name)))

    wards = departments.where("SUBDEPT = 'ICU'").select(F.col("DEPTCODE").alias("ward_code"))
    icu = days_to_first(stays.join(wards, "ward_code", "left_semi"),
                        "visit_detail_start_datetime", "days_to_icu")
    admission = days_to_first(visits.where(F.col("visit_concept_id") == C.VISIT_INPATIENT),
                              "visit_start_datetime", "days_to_admission")
    end = F.when(F.col("end").isNotNull(), F.least("end", "death"))
    return (people.join(icu, key, "left").join(admission, key, "left")
            .select(key, "index_date", "days_to_icu", "days_to_admission",
                    F.datediff("death", "index_date").alias("days_to_death"),
                    F.datediff(end, "index_date").alias("followup_days")))
