"""A refreshed site equals a full conversion of all deliveries, apart from the numbering."""

import pytest
from pyspark.sql import functions as F

from cdmspark.jobs.conversion import convert_site, converted_dir
from cdmspark.jobs.refresh import IDS, refresh_site
from cdmspark.plans.site import CONVERTED_TABLES
from cdmspark.sources.sinks import read_partition
from cdmspark.sources.tables import MAIN_TIME, SOURCE_COLUMNS, Sources

from .conftest import ODD, rows_of

# Every id that a patient's tables refer to, with the table it must be found in.
LINKS = {"person_id": "person", "visit_occurrence_id": "visit_occurrence",
         "visit_detail_id": "visit_detail", "preceding_visit_occurrence_id": "visit_occurrence",
         "preceding_visit_detail_id": "visit_detail"}


def tables(spark, root):
    return {t: read_partition(spark, f"{converted_dir(spark, root)}/{t}", "warehouse", "A9380")
            for t in CONVERTED_TABLES}


def deliver(src, path, keep, masters=None):
    """Extracts with the events of which ``keep`` of a hash of the row holds."""
    for name in (*SOURCE_COLUMNS, "concepts"):
        rows = src.table(name)
        if name in MAIN_TIME and name != "patients":
            rows = rows.where(keep(F.pmod(F.xxhash64(*rows.columns), F.lit(10))))
        rows = (masters or {}).get(name, rows)
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_refresh_equals_full_conversion(spark, tmp_path):
    src = Sources(spark, ODD)
    first = deliver(src, tmp_path / "first", lambda h: h < 8)
    second = deliver(src, tmp_path / "second", lambda h: h == 8)
    staff = src.staff.withColumn("USERNAME", F.concat("USERNAME", F.lit(" II")))
    third = deliver(src, tmp_path / "third", lambda h: h == 9, {"staff": staff})
    whole = deliver(src, tmp_path / "whole", lambda h: h >= 0, {"staff": staff})
    with pytest.raises(ValueError):
        refresh_site(spark, first, second)
    counts = {r.table_name: r.rows for r in convert_site(spark, first).collect()}
    for delivery in (second, third):  # the third changes a master
        seen = {r.table_name: (r.rows_before, r.rows) for r in refresh_site(spark, first, delivery).collect()}
        assert {t: n for t, (n, _) in seen.items()} == counts
        counts = {t: n for t, (_, n) in seen.items()}
        for name, df in tables(spark, first).items():
            own = f"{name}_id"
            if own in df.columns:
                assert df.select(own).distinct().count() == df.count() == counts[name]
            for column, table in LINKS.items():
                if column in df.columns:
                    ids = tables(spark, first)[table].select(F.col(f"{table}_id").alias(column))
                    assert df.where(F.col(column).isNotNull()).join(ids, column, "left_anti").isEmpty()
    convert_site(spark, whole)
    want, got = tables(spark, whole), tables(spark, first)
    for name in CONVERTED_TABLES:
        assert rows_of(got[name].drop(*IDS)) == rows_of(want[name].drop(*IDS)), name
    held = {name: rows_of(df) for name, df in got.items()}
    again = refresh_site(spark, first, third).collect()
    assert {r.table_name: r.rows for r in again} == counts == {r.table_name: r.rows_before for r in again}
    assert {name: rows_of(df) for name, df in tables(spark, first).items()} == held
