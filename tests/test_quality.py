"""Quality and report jobs against independent SQL statements, plus their laws."""

import pytest

from cdmspark.jobs import quality as Jq
from cdmspark.jobs import reports as Jr

from .conftest import ODD, SMALL, assert_same, rows_of

CASES = [
    (Jq.check_unique, Jq.CHECK_UNIQUE_SQL),
    (Jq.check_range, Jq.CHECK_RANGE_SQL),
    (Jq.check_person_reference, Jq.CHECK_PERSON_REFERENCE_SQL),
    (Jq.feature_coverage, Jq.FEATURE_COVERAGE_SQL),
    (Jq.reconcile_totals, Jq.RECONCILE_TOTALS_SQL),
    (Jr.monthly_volume, Jr.MONTHLY_VOLUME_SQL),
    (Jr.top_specialties, Jr.TOP_SPECIALTIES_SQL),
]


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    assert_same(job(spark, root), sql, root)


def test_fifty_rules(spark):
    rows = rows_of(Jq.run_quality_rules(spark, ODD))
    assert [r[0] for r in rows] == [f"DQ_{i:04d}" for i in range(1, 51)]
    assert all(r[1] is not None and r[1] <= r[2] for r in rows)


def test_catalogue_upsert_is_idempotent(spark):
    rows = rows_of(Jq.store_qc_results(spark, ODD))
    assert len(rows) == 50
    filled = [r for r in rows if r[2] is not None]
    assert [r[0] for r in filled] == [f"DQ_{i:04d}" for i in range(1, 26)]


def test_profile_matches_pandas(spark):
    import pandas as pd
    df = pd.read_parquet(f"{ODD}/vitals.parquet")
    got = {r["column_name"]: r for r in Jq.profile_columns(spark, ODD).collect()}
    for c in df.columns:
        s = df[c]
        assert got[c]["count"] == s.notna().sum()
        assert got[c]["unique"] == s.nunique()
        nums = pd.to_numeric(s.str.strip().where(
            s.str.strip().str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
            .fillna(False)), errors="coerce").dropna()
        if len(nums):
            for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
                assert got[c][name] == pytest.approx(nums.quantile(share))
            assert got[c]["mean"] == pytest.approx(nums.mean())
        if s.notna().any():
            vc = s.value_counts()
            best = vc.max()
            assert got[c]["freq"] == best
            assert got[c]["top"] == min(vc[vc == best].index)


def test_quartiles_of_few_and_repeated_numbers(spark):
    columns = {"one": [3.0], "two": [1.0, 2.0], "hot": [5.0] * 700 + [9.0] * 300, "none": [None],
               "many": [float(i) for i in range(1000)]}
    rows = [(c, v) for c, values in columns.items() for v in values]
    found = {r.column_name: list(r._q) for r in
             Jq.quartiles(spark.createDataFrame(rows, "column_name string, _num double")).collect()}
    assert found == {"one": [3.0] * 3, "two": [1.25, 1.5, 1.75], "hot": [5.0, 5.0, 9.0],
                     "many": [249.75, 499.5, 749.25]}


def test_history_keeps_every_run_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Jq, "history_dir", lambda spark, root: f"{tmp_path}/{root}")

    def results(errors):
        return spark.createDataFrame([("DQ_0001", errors, 10, errors / 10), ("DQ_0002", 0, 0, None)],
                                     Jq.Q.RESULT_SCHEMA)

    assert Jq.quality_history(spark, "a").isEmpty()
    for site, run, errors in [("a", "2020/02", 5), ("a", "2020/01", 9), ("b", "2020/01", 7),
                              ("a", "2020/01", 2), ("a", "2020/02", 5)]:
        Jq.record_quality(spark, site, run, "A", results(errors))
    kept = [(r.run_id, r.rule_id, r.error_count, r.rate_change)
            for r in Jq.quality_history(spark, "a").orderBy("run_id", "rule_id").collect()]
    assert kept == [("2020/01", "DQ_0001", 2, None), ("2020/01", "DQ_0002", 0, None),
                    ("2020/02", "DQ_0001", 5, pytest.approx(0.3)), ("2020/02", "DQ_0002", 0, None)]
    assert Jq.quality_history(spark, "b").count() == 2
