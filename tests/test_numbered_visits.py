"""A hospital with numbered visits and separate laboratory tables, converted as a whole.

All patients, codes and times are made up for the test.
"""

import datetime as dt

import pytest

from cdmspark.jobs import conversion, linking
from cdmspark.jobs.conversion import convert_normalized_site, convert_site, converted_dir
from cdmspark.sources.sinks import read_partition

from .conftest import ODD, SMALL, assert_same
from .helpers import deliver

WARD = {"PATNO": "p1", "PATFG": "I", "MEDDEPT": "IM"}
ADMITTED = WARD | {"MEDTIME": "202001011000"}
CLINIC = {"PATNO": "p1", "PATFG": "O", "MEDTIME": "2020-03-01 09:00"}
ELSEWHERE = {"PATNO": "p1", "PATFG": "O", "MEDTIME": "202004010900"}
UNNUMBERED = {"PATNO": "p1", "PATFG": "O", "MEDTIME": "202005010900"}
VISIT = {"PATNO": "p1", "INSTCD": "031", "ORDDD": "20200101", "ORDTM": "1000", "CRETNO": "1",
         "PATFG": "I", "ORDDEPTCD": "IM", "DSCHDD": "20200120", "DSCHTM": " 1200"}
OUT = {"PATNO": "p1", "INSTCD": "031", "PATFG": "O", "ORDTM": "0900"}
MAIN = {"DIAGCODE": "A9380", "DIAGFG": "M", "RULEOUTYN": "N"}
DRUG = {"ORDTABFG": "MED", "DCYN": "N", "ORDCODE": "D1", "DAY": "1"}
LAB = {"PATNO": "p1", "INSTCD": "031", "PRCPDD": "20200103", "PRCPHISTNO": "1", "PRCPHISTCD": "O",
       "ORDDD": "20200101", "CRETNO": "1", "PRCPCD": "T"}
STEP = {"INSTCD": "031", "PRCPDD": "20200103"}
RESULT = {"INSTCD": "031", "BCNO": "b1", "TCLSCD": "T", "SPCCD": "s", "RSLTFLAG": "O", "RSLTSTAT": "4"}


def laboratory(number, day="20200103", tube="b1", history="O", order=LAB):
    """An order with its execution and the receipt of its specimen."""
    order = order | {"PRCPNO": number, "PRCPDD": day, "PRCPHISTCD": history}
    step = STEP | {"PRCPDD": day, "EXECPRCPUNIQNO": f"e{number}"}
    return order, [step | {"STEPFG": "E", "PRCPNO": number, "PRCPHISTNO": "1", "EXECDD": day,
                           "EXECTM": "0700", "TESTRSLTUNIT": "mg"},
                   step | {"STEPFG": "R", "BCNO": tube, "TCLSCD": "T", "SPCCD": "s"}]


# Two orders share a tube; the others were replaced, lie outside the stay or belong to the clinic.
ORDERS = [laboratory("1"), laboratory("2"), laboratory("3", tube="b2", history="X"),
          laboratory("4", "20200110", "b3"),
          laboratory("5", "20200301", "b4", order=LAB | {"ORDDD": "20200301", "CRETNO": "2"})]
ROWS = {
    "departments": [{"DEPTCODE": "IM"}],
    "staff": [{"USERID": "d1"}],
    "patients": [{"PATNO": "p1"}, {"PATNO": "p2"}],
    "visits": [ADMITTED | {"DSCHTIME": "202001201200"}],
    "encounters": [VISIT, VISIT, VISIT | {"PATFG": "O"}, VISIT | {"PATFG": "E", "ORDTM": "90"},
                   OUT | {"ORDDD": "20200301", "CRETNO": "2"},
                   OUT | {"ORDDD": "20200401", "CRETNO": "3", "INSTCD": "032"},
                   OUT | {"ORDDD": "20200501"}, OUT | {"ORDDD": "20240101", "CRETNO": "5"}],
    "icu_stays": [{"PATNO": "p1", "MEDDEPT": "IM", "DELYN": "N", "ENTRTIME": "202001020800",
                   "OUTRMTIME": "202001042000"}],
    "diagnoses": [v | MAIN for v in (ADMITTED, CLINIC, CLINIC, ELSEWHERE, UNNUMBERED)],
    "diagnosis_codes": [{"DIAGCODE": "A9380"}],
    "fee_codes": [{"SUGACODE": "T", "INSEDICODE": "e1"}],
    "order_feed": [ADMITTED | DRUG | {"ORDDATE": "20200103", "ORDSEQNO": "1"},
                   ADMITTED | DRUG | {"ORDDATE": "20200110", "ORDSEQNO": "2"},
                   CLINIC | DRUG | {"ORDDATE": "20200301", "ORDSEQNO": "3"},
                   ADMITTED | {"ORDTABFG": "TRT", "ORDDATE": "20200103", "ORDCODE": "R1"},
                   ADMITTED | {"ORDTABFG": "TRT", "ORDDATE": "20200111", "ORDCODE": "R1"}],
    "exam_results": [CLINIC | {"ORDDATE": "20200301", "EXAMCODE": "RX1"},
                     ELSEWHERE | {"ORDDATE": "20200401", "EXAMCODE": "RX1"}],
    "vitals": [WARD | {"ADMTIME": "202001011000", "RECTIME": t, "HT": "170"}
               for t in ("202001021200", "202001021200", "202001101200")],
    "lab_orders": [o for o, _ in ORDERS] * 2,
    "lab_steps": [s for _, steps in ORDERS for s in steps] * 2,
    "lab_results": [RESULT | {"TESTCD": "T1", "INPTRSLT": "7"}, RESULT | {"TESTCD": "T2", "INPTRSLT": "<3"},
                    RESULT | {"TESTCD": "T1", "INPTRSLT": "6", "RSLTFLAG": "X"},
                    *[RESULT | {"TESTCD": "T1", "INPTRSLT": "8", "BCNO": b} for b in ("b2", "b3", "b4")]] * 2,
    "concepts": [{"concept_id": 1, "concept_name": "m", "concept_code": "mg", "vocabulary_id": "UCUM"}],
}


def test_every_table(spark, tmp_path):
    root = deliver(spark, ROWS, tmp_path)
    counts = {r.table_name: r.rows for r in convert_normalized_site(spark, root).collect()}

    def values(table, *columns):
        found = read_partition(spark, f"{converted_dir(spark, root)}/{table}", "031", "A9380")
        assert found.count() == counts[table]
        return sorted((tuple(r) for r in found.select(*columns).collect()), key=repr)

    def at(*time):
        return dt.datetime(2020, *time)

    assert values("person", "person_source_value") == [("p1",)]
    assert values("visit_occurrence", "visit_occurrence_id", "visit_source_key", "visit_source_value",
                  "visit_start_datetime", "visit_end_datetime", "preceding_visit_occurrence_id") == [
        (1, "p1;20200101;1;031", "I", at(1, 1, 10), at(1, 20, 12), None),
        (2, "p1;20200301;2;031", "O", at(3, 1, 9), at(3, 1, 9), 1)]
    assert values("visit_detail", "visit_occurrence_id") == [(1,)]
    # The diagnosis of the admission was made before its only stay, so it is not kept.
    assert values("condition_occurrence", "visit_occurrence_id", "visit_detail_id") == [(2, None)]
    assert values("drug_exposure", "order_seq", "visit_occurrence_id", "visit_detail_id") == [
        ("1", 1, 1), ("3", 2, None)]
    assert values("procedure_occurrence", "part", "visit_occurrence_id", "procedure_datetime") == [
        ("exams", 2, at(3, 1)), ("orders", 1, at(1, 3))]
    assert values("measurement", "part", "measurement_source_value", "value_as_number",
                  "operator_concept_id", "unit_concept_id", "visit_occurrence_id", "measurement_datetime") == [
        ("specimen", "T1", 7.0, 0, 1, 1, at(1, 3, 7)), ("specimen", "T1", 8.0, 0, 1, 2, at(3, 1, 7)),
        ("specimen", "T2", None, 0, 1, 1, at(1, 3, 7)),
        ("vitals", "HT", 170.0, None, 8582, 1, at(1, 2, 12))]


def test_a_stopped_conversion_is_taken_up(spark, tmp_path, monkeypatch):
    root, written, write = deliver(spark, ROWS, tmp_path), [], conversion.write_partition

    def record(df, path, site, cohort):
        table = path.split("/")[-1]
        if "_funnel" not in path:
            if stop and table == "measurement":
                raise RuntimeError("stopped")
            written.append(table)
        return write(df, path, site, cohort)

    monkeypatch.setattr(conversion, "write_partition", record)
    stop = True
    with pytest.raises(RuntimeError, match="stopped"):
        convert_normalized_site(spark, root)
    first, stop = list(written), False
    counts = convert_normalized_site(spark, root).collect()
    assert sorted(written) == sorted({r.table_name for r in counts}) and len(first) > 3
    assert "person" in first and "measurement" not in first
    assert convert_normalized_site(spark, root).collect() == counts
    assert len(written) == 2 * len(counts)  # after a complete run everything is built anew


def test_a_cohort_without_patients_replaces_the_rows(spark, tmp_path):
    root = deliver(spark, ROWS, tmp_path / "first")
    assert convert_site(spark, root, "Q00").where("table_name = 'person'").first().rows == 0
    assert conversion.person_table(spark, root, "Q00").isEmpty()
    assert conversion.visit_occurrence_table(spark, root, "Q00").isEmpty()


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
def test_orders_meet_their_visit(spark, root):
    assert_same(linking.link_visit_by_key(spark, root), linking.LINK_VISIT_BY_KEY_SQL, root)
