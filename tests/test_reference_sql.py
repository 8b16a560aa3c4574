"""Dimension, cohort, timeline and report jobs against independent SQL statements."""

import pytest

from cdmspark.jobs import conversion as C
from cdmspark.jobs import ingest as I
from cdmspark.jobs import linking as L
from cdmspark.jobs import reports as R

from .conftest import ODD, SMALL, assert_same

CASES = [
    (C.care_site_table, C.BUILD_CARE_SITE_SQL),
    (C.provider_table, C.BUILD_PROVIDER_SQL),
    (C.diagnosis_cohort, C.DIAGNOSIS_COHORT_SQL),
    (L.preceding_visit, L.PRECEDING_VISIT_SQL),
    (R.value_distribution, R.VALUE_DISTRIBUTION_SQL),
    (I.split_order_feed, I.SPLIT_ORDER_FEED_SQL),
]


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)
