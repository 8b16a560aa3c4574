"""Research jobs: condition eras, first vital signs of visits, the use of concepts and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_compact_time
from ..plans import research as R
from ..plans.tables import qualifying_diagnoses
from .common import site


def condition_era_table(spark: SparkSession, root: str) -> DataFrame:
    """Spans of time in which a cohort patient continuously had a condition."""
    return R.build_condition_era(site(spark, root).condition_occurrence)


def visit_features(spark: SparkSession, root: str) -> DataFrame:
    """Every admission and emergency visit of the cohort with its first vital signs."""
    st = site(spark, root)
    return R.build_visit_features(st.visit_occurrence, st.person, st.measurement_vitals)


def concept_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which concepts the converted cohort holds, to judge whether a study is feasible."""
    st = site(spark, root)
    st.events()  # made side by side, then read
    return R.concept_usage({name: st.table(name) for name in R.USAGE}, st.src.concepts)


def cohort_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How each patient of the cohort fared after the first diagnosis that qualified."""
    st = site(spark, root)
    first = (qualifying_diagnoses(st.src.diagnoses, st.profile)
             .groupBy(F.col("PATNO").alias("person_source_value"))
             .agg(F.to_date(F.min(parse_compact_time("MEDTIME"))).alias("index_date")))
    return R.cohort_outcomes(st.person, first, st.visit_occurrence, st.visit_detail,
                             st.observation_period, st.src.departments)
