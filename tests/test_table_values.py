"""The central tables by value, on a small invented hospital."""

import datetime as dt
from types import SimpleNamespace

import pytest

from cdmspark.plans.site import SiteTables
from cdmspark.plans.tables import build_person
from cdmspark.profiles import Profile

from .helpers import extracts

VISIT = {"PATNO": "p1", "PATFG": "I", "MEDTIME": "20200101100000", "MEDDEPT": "IM"}
STAY = {"PATNO": "p1", "MEDDEPT": "IM", "DELYN": "N"}
ORDER = VISIT | {"ORDTABFG": "MED", "DCYN": "N", "ORDDATE": "20200104", "ORDSEQNO": "1",
                 "ORDCODE": "D1", "CONTQTY": "1.5", "CNT": "2"}
EXAM = VISIT | {"ORDDATE": "20200103", "ORDSEQNO": "5", "ORDCODE": "T1", "EXAMCODE": "L1",
                "RSLTUNIT": "mg", "NORLOW": "1", "NORHIGH": "high"}
MAIN = VISIT | {"DIAGCODE": "A9380", "DIAGFG": "M", "RULEOUTYN": "N", "MAINYN": "Y", "IMPRESSYN": "N"}

ROWS = {
    "departments": [{"DEPTCODE": "IM"}],
    "staff": [{"USERID": "d1", "DEPTCODE": "IM"}],
    "patients": [{"PATNO": "p1"}, {"PATNO": "p2"}],
    "visits": [VISIT | {"DSCHTIME": "20200120120000"},
               {"PATNO": "p1", "PATFG": "O", "MEDTIME": "20200301090000"},
               VISIT | {"PATNO": "p2"}],
    "icu_stays": [
        STAY | {"ENTRTIME": "20200101100000", "OUTRMTIME": "20200101120000", "WARDNO": "w1"},
        STAY | {"ENTRTIME": "20200102080000", "OUTRMTIME": "29991231000000", "WARDNO": "w2"},
        STAY | {"ENTRTIME": "20200103080000", "OUTRMTIME": "bad", "WARDNO": "w3"},
        STAY | {"ENTRTIME": "20200103080000", "WARDNO": "deleted", "DELYN": "Y"},
        STAY | {"ENTRTIME": "20200103080000", "WARDNO": "elsewhere", "MEDDEPT": "ER"},
        STAY | {"ENTRTIME": "20200121080000", "WARDNO": "after discharge"}],
    "diagnoses": [
        MAIN, MAIN,
        MAIN | {"DIAGCODE": "B20", "MAINYN": "N", "IMPRESSYN": "Y"},
        MAIN | {"DIAGCODE": "C30"},
        {"PATNO": "p1", "PATFG": "O", "MEDTIME": "20200301090000", "DIAGCODE": "Z99"},
        MAIN | {"PATNO": "p2", "DIAGCODE": "B20"}],
    "diagnosis_codes": [
        {"DIAGCODE": "A9380", "FROMDATE": "20100101"},
        {"DIAGCODE": "B20", "FROMDATE": "20100101", "TODATE": "20201231"},
        {"DIAGCODE": "B20", "FROMDATE": "20191201", "TODATE": "20211231"},
        {"DIAGCODE": "C30", "FROMDATE": "20210101"}],
    "fee_codes": [
        {"SUGACODE": "D1", "INSEDICODE": "e1", "FROMDATE": "20100101"},
        {"SUGACODE": "D1", "INSEDICODE": "e2", "FROMDATE": "20190101"},
        {"SUGACODE": "T1", "INSEDICODE": "e1"}],
    "order_feed": [
        ORDER | {"DAY": "3"}, ORDER | {"DAY": "2"}, ORDER | {"DAY": "9", "DCYN": "Y"},
        ORDER | {"ORDCODE": "unknown", "ORDSEQNO": "2", "DAY": "x"}],
    "exam_results": [
        EXAM | {"RSLTNUM": "7.5", "REPTDT": "20200104"},
        EXAM | {"RSLTNUM": "8", "REPTDT": "20200105", "EXECTIME": "20200103113000"},
        EXAM | {"RSLTNUM": " > ", "ORDSEQNO": "6", "ORDCODE": "unknown"},
        EXAM | {"RSLTNUM": "1", "ORDSEQNO": "7", "EXAMCODE": "L9999"}],
    "vitals": [VISIT | {"ADMTIME": "20200101100000", "RECTIME": "20200102070000", "HT": "170",
                        "WT": "0", "BMI": "x", "SBP": "120.5"}] * 2,
    "concepts": [
        {"concept_id": i, "concept_name": c, "concept_code": c, "vocabulary_id": v}
        for i, c, v in [(1, "A9380", "KCD7"), (2, "B20", "KCD7"), (3, "C30", "KCD7"),
                        (11, "e1", "EDI"), (12, "e2", "EDI"), (21, "mg", "UCUM")]],
}


@pytest.fixture(scope="module")
def site(spark):
    return SiteTables(SimpleNamespace(**extracts(spark, ROWS)))


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def at(text):
    return dt.datetime.fromisoformat(text)


def test_stays_lie_in_their_visit(site):
    admission, = (r[0] for r in site.visit_occurrence.where("visit_source_value = 'I'")
                  .select("visit_occurrence_id").collect())
    assert values(site.visit_detail, "visit_detail_id", "ward_code", "visit_detail_end_datetime",
                  "visit_occurrence_id", "preceding_visit_detail_id") == [
        (1, "w1", at("2020-01-01 12:00"), admission, None),
        (2, "w2", at("2999-12-31"), admission, 1), (3, "w3", None, admission, 2)]


def test_conditions_follow_code_periods(site):
    found = values(site.condition_occurrence, "condition_source_value", "condition_concept_id",
                   "condition_type_concept_id", "condition_status_concept_id", "visit_detail_id",
                   "condition_end_datetime")
    discharge = at("2020-01-20 12:00")
    assert found == [("A9380", 1, 44786627, 4033240, 1, discharge),
                     ("B20", 2, 44786629, 4230359, 1, discharge),
                     ("B20", 2, 44786629, 4230359, 1, discharge),
                     ("Z99", 0, 0, 0, None, at("2020-03-01 09:00"))]
    assert site.condition_occurrence.where("visit_occurrence_id is null").isEmpty()


def test_drugs_keep_one_row_per_order(site):
    assert values(site.drug_exposure, "drug_source_value", "drug_concept_id", "edi_code",
                  "drug_exposure_start_datetime", "drug_exposure_end_datetime", "quantity",
                  "days_supply", "visit_detail_id") == [
        ("D1", 12, "e2", at("2020-01-04"), at("2020-01-05"), 6.0, 2, 2),
        ("unknown", 0, None, at("2020-01-04"), None, None, None, 2)]


def test_lab_results_keep_the_latest_report(site):
    assert values(site.measurement_lab, "measurement_concept_id", "measurement_datetime",
                  "value_as_number", "operator_concept_id", "unit_concept_id", "range_low",
                  "range_high", "value_source_value") == [
        (0, at("2020-01-03"), None, 4172704, 21, 1.0, None, " > "),
        (11, at("2020-01-03 11:30"), 8.0, 0, 21, 1.0, None, "8")]


def test_vital_signs_above_zero(site):
    assert values(site.measurement_vitals, "measurement_concept_id", "value_as_number",
                  "unit_concept_id", "measurement_datetime") == [
        (4152194, 120.5, 4118323, at("2020-01-02 07:00")), (4177340, 170.0, 8582, at("2020-01-02 07:00"))]
    assert site.measurement_vitals.where("visit_occurrence_id is null").isEmpty()


def test_observation_period_spans_all_events(site):
    assert values(site.observation_period, "person_source_value", "observation_period_start_date",
                  "observation_period_end_date") == [("p1", dt.date(2020, 1, 1), dt.date(2020, 3, 1))]


def test_cohort_follows_the_sites_kind_of_diagnosis(spark):
    found = {"confirmed": ("M", "N"), "ruled out": ("M", "Y"), "unknown": ("M", None), "chief": ("C", None),
             "chief, ruled out": ("C", "Y")}
    src = extracts(spark, {
        "patients": [{"PATNO": p} for p in (*found, "none")],
        "diagnoses": [{"PATNO": p, "DIAGCODE": "A9380", "DIAGFG": kind, "RULEOUTYN": out}
                      for p, (kind, out) in found.items()]})

    def cohort(profile):
        return [r[0] for r in values(build_person(src["patients"], src["diagnoses"], profile),
                                     "person_source_value")]

    assert cohort(Profile()) == ["confirmed"]
    assert cohort(Profile(cohort_kind="C", records_ruled_out=False)) == ["chief", "chief, ruled out"]
    assert len(cohort(Profile(cohort_prefix="", cohort_kind="C"))) == 6
