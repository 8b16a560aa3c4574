"""Condition eras, visit features and concept usage, by value on small invented rows."""

import datetime as dt
from threading import Barrier

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cdmspark.jobs import conversion, research
from cdmspark.operators.dedupe import asc, first_per_key
from cdmspark.plans import research as R
from cdmspark.plans.site import EVENT_TABLES, SiteTables
from cdmspark.sources.tables import read_table

from .conftest import SMALL, rows_of


def day(text):
    return dt.datetime.fromisoformat(text)


def test_condition_eras_split_after_thirty_days(spark):
    rows = [("p", 1, day("2020-01-01"), day("2020-01-05")), ("p", 1, day("2020-02-04"), None),
            ("p", 1, day("2020-01-02"), day("2019-01-01")), ("p", 1, day("2020-03-06"), None),
            ("p", 2, day("2020-01-01"), None), ("q", 1, day("2020-01-01"), None),
            ("q", 0, day("2020-01-01"), None)]
    df = spark.createDataFrame(rows, "person_source_value string, condition_concept_id long, "
                                     "condition_start_datetime timestamp, condition_end_datetime timestamp")
    found = [tuple(r) for r in R.build_condition_era(df).orderBy("condition_era_id").collect()]
    d = dt.date
    assert found == [(1, "p", 1, d(2020, 1, 1), d(2020, 2, 4), 3), (2, "p", 1, d(2020, 3, 6), d(2020, 3, 6), 1),
                     (3, "p", 2, d(2020, 1, 1), d(2020, 1, 1), 1), (4, "q", 1, d(2020, 1, 1), d(2020, 1, 1), 1)]


def test_first_vital_signs(spark):
    t = day("2020-01-01")
    visits = spark.createDataFrame(
        [(i, 1, "p", t, t, c, "IM") for i, c in ((1, 9201), (2, 9203), (3, 9202))],
        "visit_occurrence_id long, person_id long, person_source_value string, visit_start_datetime "
        "timestamp, visit_end_datetime timestamp, visit_concept_id int, department_code string")
    person = spark.createDataFrame([(1, 8507, 1980)], "person_id long, gender_concept_id int, year_of_birth int")
    h = dt.timedelta(hours=1)
    measured = spark.createDataFrame(
        [(1, 4152194, t + h, 130.0), (1, 4152194, t + h, 120.0), (1, 4152194, t, None),
         (1, 4152194, t + 2 * h, 90.0), (1, 4302666, t, 36.5), (None, 4302666, t, 40.0)],
        "visit_occurrence_id long, measurement_concept_id long, measurement_datetime timestamp, "
        "value_as_number double")
    rows = R.build_visit_features(visits, person, measured).orderBy("visit_concept_id").collect()
    assert [(r.sbp, r.temperature, r.weight, r.measurements) for r in rows] == [
        (120.0, 36.5, None, 5), (None, None, None, 0)]


def test_usage_adds_up_to_the_tables(spark):
    usage = research.concept_usage(spark, SMALL)
    records = {r.table_name: r.n for r in usage.groupBy("table_name").agg(F.sum("records").alias("n")).collect()}
    assert records["visit_occurrence"] == conversion.visit_occurrence_table(spark, SMALL).count()
    assert records["condition_occurrence"] == conversion.condition_occurrence_table(spark, SMALL).count()
    assert usage.where("patients > records").isEmpty()
    era = research.condition_era_table(spark, SMALL).agg(F.sum("condition_occurrence_count")).first()[0]
    assert era == usage.where("table_name = 'condition_occurrence' and concept_id <> 0").agg(
        F.sum("records")).first()[0]


def test_earlier_result_survives_a_rerun(spark):
    first = conversion.person_table(spark, SMALL)
    assert conversion.person_table(spark, SMALL).count() == first.count()


def test_missing_column_is_an_error(spark, tmp_path):
    spark.read.parquet(f"{SMALL}/staff.parquet").drop("DEPTCODE").write.parquet(f"{tmp_path}/staff.parquet")
    with pytest.raises((ValueError, AnalysisException), match="DEPTCODE"):
        read_table(spark, str(tmp_path), "staff")


def test_business_key_pick_spreads_a_patient(spark):
    rows = [("p", i % 3, None if i % 2 else i, str(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "patient string, code int, rank int, value string")
    picked = first_per_key(df.repartition("patient"), ["patient", "code"], asc("rank"))
    assert rows_of(picked) == [("p", 0, 0, "0"), ("p", 1, 4, "4"), ("p", 2, 2, "2")]
    assert "hashpartitioning(patient" in (plan := picked._jdf.queryExecution().toString())
    assert "code" in plan.split("hashpartitioning(patient")[1][:20]


def test_tables_of_events_are_made_side_by_side(spark, monkeypatch):
    all_started = Barrier(len(EVENT_TABLES))

    def table(site, name):
        if name in EVENT_TABLES and name not in site.__dict__:
            all_started.wait(60)
        site.use(name, spark.createDataFrame([], f"{R.USAGE[name][0]} long, {R.USAGE[name][1]} timestamp, "
                                                 "person_source_value string") if name in R.USAGE else None)
        return site.__dict__[name]

    monkeypatch.setattr(SiteTables, "table", table)
    assert research.concept_usage(spark, SMALL).count() == 0
