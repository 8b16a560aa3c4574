"""Pooled and released tables, by value and by law on small invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdmspark.plans import pooling, release
from cdmspark.plans.research import cohort_outcomes
from cdmspark.plans.site import CONVERTED_TABLES


def at(text):
    return dt.datetime.fromisoformat(text)


PATIENTS = [f"{i:08d}" for i in range(1, 41)]
PERSON = ("person_id long, person_source_value string, birth_datetime timestamp_ntz, year_of_birth int, "
          "month_of_birth int, day_of_birth int, death_datetime timestamp_ntz")
VISIT = ("visit_occurrence_id long, person_id long, person_source_value string, visit_concept_id int, "
         "visit_start_datetime timestamp_ntz, visit_end_datetime timestamp_ntz, "
         "preceding_visit_occurrence_id long, provider_id long")


def site_tables(spark):
    """Forty patients with two visits each; every first visit has a stay and a diagnosis."""
    tables = {name: spark.createDataFrame([], f"{name}_id long, person_id long, day date")
              for name in CONVERTED_TABLES}
    born, first, second = at("1980-02-29"), at("2020-03-01 10:00"), at("2021-01-01 08:30")
    tables["person"] = spark.createDataFrame(
        [(i, p, born, 1980, 2, 29, None) if i > 1 else (i, p, None, 1980, 2, 31, at("2021-02-01"))
         for i, p in enumerate(PATIENTS, 1)], PERSON)
    tables["visit_occurrence"] = spark.createDataFrame(
        [row for i, p in enumerate(PATIENTS, 1) for row in (
            (2 * i - 1, i, p, 9201, first, at("2020-03-03 09:59:58"), None, 1),
            (2 * i, i, p, 9202, second, None, 2 * i - 1, None))], VISIT)
    tables["visit_detail"] = spark.createDataFrame(
        [(i, i, 2 * i - 1, first, at("2999-12-31")) for i in range(1, 41)],
        "visit_detail_id long, person_id long, visit_occurrence_id long, start timestamp_ntz, end timestamp_ntz")
    tables["condition_occurrence"] = spark.createDataFrame(
        [(i, i, 2 * i - 1, i, 7, dt.date(2020, 3, 2)) for i in range(1, 41)],
        "condition_occurrence_id long, person_id long, visit_occurrence_id long, visit_detail_id long, "
        "condition_concept_id long, day date")
    tables["provider"] = spark.createDataFrame([(1, "Kim", "u1")],
                                               "provider_id long, provider_name string, provider_source_value string")
    return tables


@pytest.fixture(scope="module")
def tables(spark):
    return site_tables(spark)


@pytest.fixture(scope="module")
def released(tables):
    moves = release.patient_moves(tables)
    found = {name: release.release_table(df, moves) for name, df in tables.items()}
    found["visit_detail"] = found["visit_detail"].withColumn("end", F.col("end").cast("string"))
    return {name: df.toPandas() for name, df in found.items()}


def test_release_keeps_intervals_and_moves_each_patient_alone(released):
    person, visits = released["person"].set_index("person_id"), released["visit_occurrence"]
    assert sorted(person.index) == list(range(1, 41)) and len(visits) == 80
    days = {}
    for patient, own in visits.sort_values("visit_occurrence_id").groupby("person_id"):
        first, second = own.to_dict("records")
        moved = at("2020-03-01 10:00") - first["visit_start_datetime"]
        assert moved == dt.timedelta(days=moved.days) and 1 <= moved.days <= 365
        assert second["visit_start_datetime"] == at("2021-01-01 08:30") - moved
        assert second["preceding_visit_occurrence_id"] == first["visit_occurrence_id"]
        born = person.loc[patient]
        if born.isna()["birth_datetime"]:
            assert born.isna()[["year_of_birth", "month_of_birth", "day_of_birth"]].all()
            assert born["death_datetime"] == at("2021-02-01") - moved
        else:
            day = at("1980-02-29") - moved
            assert (born["birth_datetime"], born["year_of_birth"], born["month_of_birth"],
                    born["day_of_birth"]) == (day, day.year, day.month, day.day)
        days[patient] = moved
    assert len(set(days.values())) > 20
    for row in released["condition_occurrence"].itertuples():
        assert row.day == (at("2020-03-02") - days[row.person_id]).date() and row.condition_concept_id == 7


def test_release_hides_numbers_names_and_their_order(tables, released):
    for name, df in released.items():
        assert not {"person_source_value", "provider_name", "released_person_id", "_days"} & set(df.columns)
        assert not df.astype(str).isin(PATIENTS).any().any(), name
    moves = release.patient_moves(tables).orderBy("person_id").collect()
    assert sorted(r.released_person_id for r in moves) == list(range(1, 41))
    assert [r.released_person_id for r in moves] != list(range(1, 41))


def test_released_references_and_open_ends(released):
    visit = released["visit_occurrence"].set_index("visit_occurrence_id")
    assert visit.index.is_unique
    stays = released["visit_detail"].set_index("visit_detail_id")
    assert (stays["end"] == "2999-12-31 00:00:00").all()
    for row in released["condition_occurrence"].itertuples():
        assert visit.loc[row.visit_occurrence_id, "person_id"] == row.person_id
        assert stays.loc[row.visit_detail_id, "visit_occurrence_id"] == row.visit_occurrence_id


def test_visit_intervals(tables):
    found = release.visit_intervals(tables["visit_occurrence"].where("person_id = 1"))
    assert sorted(map(tuple, found.collect())) == [(1, 9201, 0, 172798), (1, 9202, 306, None)]


def test_pooled_ids_do_not_clash_and_references_follow(spark, tables):
    fewer = {name: df.where("person_id < 4") if "person_id" in df.columns else df
             for name, df in tables.items()}
    pooled = pooling.pooled_tables({"north": tables, "south": fewer})
    visits = pooled["visit_occurrence"]
    assert visits.select("visit_occurrence_id").distinct().count() == 86
    south = visits.where("site = 'south' and preceding_visit_occurrence_id is not null").first()
    assert south.preceding_visit_occurrence_id == south.visit_occurrence_id - 1 > pooling.SITE_IDS
    links = {r.site: r for r in pooling.count_links(pooled, "condition_occurrence").collect()}
    assert {s: (r.rows, r.linked_rows) for s, r in links.items()} == {"north": (40, 40), "south": (3, 3)}
    assert all(not any(r.broken.values()) for r in links.values())
    assert {r.condition_concept_id for r in pooled["condition_occurrence"].collect()} == {7}


def test_a_lost_visit_is_noticed(tables):
    cut = tables | {"visit_occurrence": tables["visit_occurrence"].where("visit_occurrence_id <> 1")}
    row, = pooling.count_links(pooling.pooled_tables({"north": cut}), "condition_occurrence").collect()
    assert (row.rows, row.linked_rows, row.broken["visit_occurrence_id"]) == (40, 39, 1)


def test_outcomes_count_from_the_first_diagnosis(spark):
    d = dt.date
    person = spark.createDataFrame([("a", at("2020-02-01")), ("b", at("2019-12-31")), ("c", None), ("d", None)],
                                   "person_source_value string, death_datetime timestamp_ntz")
    diagnosed = spark.createDataFrame([("a", d(2020, 1, 1)), ("b", d(2020, 1, 1)), ("c", None)],
                                      "person_source_value string, index_date date")
    visits = spark.createDataFrame(
        [("a", 9201, at("2019-12-31 23:59")), ("a", 9202, at("2020-01-02")), ("a", 9201, at("2020-01-05 01:00")),
         ("b", 9201, at("2020-01-01 00:00")), ("d", 9201, at("2020-01-01"))],
        "person_source_value string, visit_concept_id int, visit_start_datetime timestamp_ntz")
    stays = spark.createDataFrame(
        [("a", "ward", at("2020-01-02")), ("a", "icu", at("2020-01-09 10:00")), ("a", "icu", at("2019-01-01"))],
        "person_source_value string, ward_code string, visit_detail_start_datetime timestamp_ntz")
    periods = spark.createDataFrame([("a", d(2020, 3, 1)), ("c", d(2020, 3, 1)), ("b", d(2019, 12, 1))],
                                    "person_source_value string, observation_period_end_date date")
    wards = spark.createDataFrame([("icu", "ICU"), ("icu", "ICU"), ("ward", None)], "DEPTCODE string, SUBDEPT string")
    found = cohort_outcomes(person, diagnosed, visits, stays, periods, wards)
    assert sorted(map(tuple, found.collect())) == [
        ("a", d(2020, 1, 1), 8, 4, 31, 31), ("b", d(2020, 1, 1), None, 0, -1, -31),
        ("c", None, None, None, None, None), ("d", None, None, None, None, None)]
