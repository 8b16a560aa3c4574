"""Conversion jobs: SQL statements of results, streaming equivalence, landing laws and links."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cdmspark.jobs import conversion as C
from cdmspark.jobs import ingest as I
from cdmspark.jobs import reports as R
from cdmspark.streaming import lab_results as S

from .conftest import ODD, SMALL, assert_same, rows_of


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", [(C.person_table, C.BUILD_PERSON_SQL),
                                     (C.cohort_visit_listing, C.COHORT_VISIT_LISTING_SQL)],
                         ids=["person", "visit_listing"])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


def test_stream_equals_batch_lab_conversion(spark):
    cols = ["person_source_value", "measurement_concept_id", "measurement_datetime",
            "value_as_number", "value_source_value", "measurement_source_value"]
    batch = C.measurement_lab_table(spark, ODD).select(*cols)
    assert rows_of(S.stream_lab_results(spark, ODD)) == rows_of(batch)
    # A restart with nothing new leaves the output as it was.
    assert rows_of(S.stream_lab_results(spark, ODD)) == rows_of(batch)


def test_stream_of_many_batches_equals_batch_conversion(spark, tmp_path, monkeypatch):
    """Results arrive in seven files, the last two after a stop; batches are merged by threes."""
    monkeypatch.setattr(S, "MERGED", 3)
    assert list(S.merged_batches(22)) == [(21, 21), (18, 20), (9, 17), (0, 8)]
    for file in Path(ODD).glob("*.parquet"):
        if file.name != "exam_results.parquet":
            (tmp_path / file.name).symlink_to(file)
    rows = spark.read.parquet(f"{ODD}/exam_results.parquet")
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(7))
    feed = rows.repartitionByRange(7, part)
    for arrived in (part < 5, part >= 5):
        feed.where(arrived).write.mode("append").parquet(f"{tmp_path}/exam_results.parquet")
        streamed = S.stream_lab_results(spark, str(tmp_path), files_per_batch=1)
    batch = C.measurement_lab_table(spark, ODD).select(*streamed.columns)
    assert rows_of(streamed) == rows_of(batch)


def test_stream_equals_batch_monthly_volume(spark):
    batch = (R.monthly_volume(spark, ODD).where(F.col("feed") == "exam_results")
             .drop("feed"))
    assert rows_of(S.stream_monthly_volume(spark, ODD)) == rows_of(batch)


def test_split_keeps_every_row(spark):
    parts = {r["part"]: r["rows"] for r in I.split_order_feed(spark, ODD).collect()}
    assert sum(parts.values()) == spark.read.parquet(f"{ODD}/order_feed.parquet").count()


def test_ingest_counts_add_up(spark):
    for r in I.ingest_source_tables(spark, ODD).collect():
        assert r["rows_kept"] + r["rows_quarantined"] == r["rows_read"]


def test_convert_site_counts_and_links(spark):
    counts = {r["table_name"]: r["rows"] for r in C.convert_site(spark, SMALL).collect()}
    assert counts["person"] == C.person_table(spark, SMALL).count()
    assert counts["drug_exposure"] == C.drug_exposure_table(spark, SMALL).count()
    visits = C.visit_occurrence_table(spark, SMALL).select("visit_occurrence_id")
    cond = C.condition_occurrence_table(spark, SMALL)
    linked = cond.where(F.col("visit_occurrence_id").isNotNull())
    assert linked.join(visits, "visit_occurrence_id", "left_anti").count() == 0
    # A second run rebuilds and gives the same counts.
    again = {r["table_name"]: r["rows"] for r in C.convert_site(spark, SMALL).collect()}
    assert again == counts


def test_dense_ids_of_merged_measurement(spark):
    m = C.measurement_table(spark, SMALL)
    ids = sorted(r[0] for r in m.select("measurement_id").collect())
    assert ids == list(range(1, len(ids) + 1))
