"""Tables that are replaced as a whole: readers see one version or the next."""

import pytest
from pyspark.sql import functions as F

from cdmspark.sources.sinks import (read_note, read_partition, read_version, write_note,
                                    write_partition, write_version)


def test_empty_and_emptied_tables_keep_their_columns(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.range(5).withColumn("code", F.lit("031"))
    assert read_version(spark, path) is None
    for df in (rows.where("false"), rows, rows.where("false")):
        write_version(df, path)
        found = read_version(spark, path)
        assert found.dtypes == df.dtypes and found.count() == df.count()


def test_a_version_may_be_made_from_the_one_before(spark, tmp_path):
    path = str(tmp_path / "table")
    write_version(spark.range(3), path)
    held = read_version(spark, path)
    for n in (4, 5, 6):
        write_version(read_version(spark, path).union(spark.range(1)), path)
        if n == 4:
            assert held.count() == 3  # a reader of the earlier version is not disturbed
        assert read_version(spark, path).count() == n
    assert len([f for f in (tmp_path / "table").iterdir() if f.is_dir()]) == 2


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    write_version(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        write_version(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped")))
                                            .otherwise(F.col("id").cast("string")).alias("id")), path)
    assert read_version(spark, path).count() == 3


def test_partitions_are_replaced_one_by_one(spark, tmp_path):
    path = str(tmp_path / "table")
    for site, cohort, n in [("031", "A", 1), ("31", "A", 2), ("031", "B", 3), ("031", "A", 4)]:
        write_partition(spark.range(n), path, site, cohort)
    assert [read_partition(spark, path, *p).count() for p in (("031", "A"), ("31", "A"), ("031", "B"))] == [4, 2, 3]
    with pytest.raises(ValueError):
        read_partition(spark, path, "032", "A")


def test_notes(spark, tmp_path):
    path = f"{tmp_path}/note.json"
    assert read_note(spark, path) is None
    for note in ({"a": [1, "가"]}, {}):
        write_note(spark, path, note)
        assert read_note(spark, path) == note
