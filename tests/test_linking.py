"""Linking, duplicate and id jobs against independent SQL statements of their results."""

import pytest

from cdmspark.jobs import linking as J

from .conftest import ODD, SMALL, assert_same, rows_of

CASES = [
    (J.link_visit_natural, J.LINK_VISIT_NATURAL_SQL),
    (J.stay_within_visit, J.STAY_WITHIN_VISIT_SQL),
    (J.link_visit_by_day, J.LINK_VISIT_BY_DAY_SQL),
    (J.dedupe_rows, J.DEDUPE_ROWS_SQL),
    (J.dedupe_by_key, J.DEDUPE_BY_KEY_SQL),
    (J.assign_ids, J.ASSIGN_IDS_SQL),
    (J.roster_drug_orders, J.ROSTER_DRUG_ORDERS_SQL),
    (J.collect_values, J.COLLECT_VALUES_SQL),
    (J.duplicate_key_rows, J.DUPLICATE_KEY_ROWS_SQL),
]


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


def test_ids_do_not_depend_on_partitioning(spark):
    a = rows_of(J.assign_ids(spark, ODD))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(J.assign_ids(spark, ODD))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    assert sorted(r[1] for r in a) == list(range(1, len(a) + 1))


def test_every_diagnosis_row_is_kept(spark):
    d = spark.read.parquet(f"{ODD}/diagnoses.parquet").count()
    assert J.link_visit_natural(spark, ODD).count() == d
