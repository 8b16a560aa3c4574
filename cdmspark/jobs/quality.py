"""Quality jobs: rule checks, reconciliation, column profiles and feature coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions import parse_compact_time, to_number
from ..operators.ids import running_total
from ..operators.lineage import materialize
from ..plans import quality as Q
from ..plans.site import EVENT_TABLES
from ..profiles import WAREHOUSE
from ..sources.sinks import append_run, read_runs, read_version, write_version
from . import sqltext as q
from .common import output_dir, side_by_side, site, source_dir, sources

RUN_YEAR = 2024
HISTORY_SCHEMA = StructType([*Q.RESULT_SCHEMA, StructField("cohort", StringType()),
                             StructField("run_id", StringType())])


def _rate_sql(inner: str) -> str:
    return (f"SELECT rule_id, error_count, row_count, "
            f"CAST(error_count AS DOUBLE) / nullif(row_count, 0) AS error_rate FROM ({inner})")


def check_not_blank(spark: SparkSession, root: str) -> DataFrame:
    """Null or blank values in three columns of the cohort's visits."""
    v = site(spark, root).visit_occurrence
    return Q.check_not_blank(v, ["visit_occurrence_id", "visit_start_datetime",
                                 "visit_source_value"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing a value in the patient number and diagnosis-code columns."""
    src = sources(spark, root)
    return (Q.check_unique(src.patients, "PATNO", "patients.PATNO")
            .unionByName(Q.check_unique(src.diagnosis_codes, "DIAGCODE",
                                        "diagnosis_codes.DIAGCODE")))


CHECK_UNIQUE_SQL = _rate_sql("""
SELECT 'patients.PATNO' AS rule_id, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS error_count,
       sum(n) AS row_count FROM (SELECT count(*) AS n FROM patients GROUP BY PATNO)
UNION ALL
SELECT 'diagnosis_codes.DIAGCODE', coalesce(sum(n) FILTER (WHERE n > 1), 0), sum(n)
FROM (SELECT count(*) AS n FROM diagnosis_codes GROUP BY DIAGCODE)""")


def check_range(spark: SparkSession, root: str, run_year: int = RUN_YEAR) -> DataFrame:
    """Impossible birth years, months and days among all patients."""
    return Q.check_range(site(spark, root, "").person, run_year)


def _person_sql() -> str:
    d = "substr(RESNO2, 1, 1)"
    century = (f"(CASE WHEN {d} IN ('9','0') THEN 1800 WHEN {d} IN ('1','2','5','6') THEN 1900 "
               f"WHEN {d} IN ('3','4','7','8') THEN 2000 END)")
    ok = f"(regexp_matches(RESNO1, '^[0-9]{{6}}$') AND {century} IS NOT NULL)"
    return (f"SELECT PATNO, CASE WHEN {ok} THEN {century} + CAST(substr(RESNO1, 1, 2) AS INT) END AS y, "
            f"CASE WHEN {ok} THEN CAST(substr(RESNO1, 3, 2) AS INT) END AS m, "
            f"CASE WHEN {ok} THEN CAST(substr(RESNO1, 5, 2) AS INT) END AS d, "
            f"{q.day('DIEDATE')} AS death FROM patients")


CHECK_RANGE_SQL = _rate_sql(f"""
WITH p AS ({_person_sql()})
SELECT 'year_of_birth' AS rule_id, count(*) FILTER (WHERE y > {RUN_YEAR}) AS error_count,
       count(*) AS row_count FROM p
UNION ALL SELECT 'month_of_birth', count(*) FILTER (WHERE m NOT BETWEEN 1 AND 12), count(*) FROM p
UNION ALL SELECT 'day_of_birth', count(*) FILTER (WHERE d NOT BETWEEN 1 AND 31), count(*) FROM p""")


def check_date_order(spark: SparkSession, root: str) -> DataFrame:
    """Visits ending before they start, and persons dying before birth (all patients)."""
    st = site(spark, root, "")
    return (Q.check_date_order(st.visit_occurrence, "visit_start_datetime",
                               "visit_end_datetime", "visit_occurrence")
            .unionByName(Q.check_date_order(st.person, "birth_datetime", "death_datetime",
                                            "person")))


def check_person_reference(spark: SparkSession, root: str) -> DataFrame:
    """Rows of three raw feeds whose patient is blank or missing from the patient table."""
    src = sources(spark, root)
    parts = [Q.check_person_reference(src.table(n), src.patients, "PATNO", "PATNO", n)
             for n in ("diagnoses", "exam_results", "order_feed")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CHECK_PERSON_REFERENCE_SQL = _rate_sql(" UNION ALL ".join(
    f"""SELECT '{t}' AS rule_id,
       count(*) FILTER (WHERE {q.blank('PATNO')} OR PATNO NOT IN (SELECT PATNO FROM patients
                                                               WHERE PATNO IS NOT NULL))
         AS error_count, count(*) AS row_count FROM {t}"""
    for t in ("diagnoses", "exam_results", "order_feed")))


def converted_tables(spark: SparkSession, root: str, cohort: str | None = None
                     ) -> dict[str, DataFrame]:
    st = site(spark, root, cohort)
    return {
        "person": st.person, "visit_occurrence": st.visit_occurrence,
        **dict(zip(EVENT_TABLES, st.events())),
        "observation_period": st.observation_period,
    }


def run_quality_rules(spark: SparkSession, root: str, run_year: int = RUN_YEAR,
                      tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """The fifty numbered rules over the converted cohort tables, stored in the site's catalogue."""
    result = materialize(Q.run_quality_rules(tables or converted_tables(spark, root), run_year))
    store_results(result, f"{source_dir(spark, 'quality', root)}/rule_catalogue")
    return result


def store_results(results: DataFrame, path: str) -> DataFrame:
    """Replace the metrics of the rules in ``results`` in the rule catalogue at ``path``.

    A new catalogue lists every rule without metrics. Results for ids that it lacks are ignored,
    and storing the same results again changes nothing.
    """
    spark = results.sparkSession
    held = read_version(spark, path)
    if held is None:
        held = spark.createDataFrame([(r.rule_id, None, None, None) for r in Q.QUALITY_RULES],
                                     Q.RESULT_SCHEMA)
    return write_version(Q.upsert_results(held, results), path)


def store_qc_results(spark: SparkSession, root: str) -> DataFrame:
    """The rule catalogue after storing the first twenty-five rule results and one unknown id.

    Works on a catalogue table of its own (a fresh one per run), starting from null metrics,
    and stores the results twice: the second time leaves the table as it was.
    """
    results = materialize(Q.run_quality_rules(converted_tables(spark, root), RUN_YEAR))
    results = results.where(F.col("rule_id") <= "DQ_0025").unionByName(
        spark.createDataFrame([("DQ_9999", 1, None, None)], Q.RESULT_SCHEMA))
    path = f"{output_dir(spark, 'quality', fresh=True)}/rule_catalogue"
    store_results(results, path)
    return store_results(results, path)


def history_dir(spark: SparkSession, root: str) -> str:
    return f"{source_dir(spark, 'quality', root)}/history"


def record_quality(spark: SparkSession, root: str, run_id: str, cohort: str,
                   results: DataFrame) -> DataFrame:
    """Keep the results of :func:`run_quality_rules` for a cohort in the site's history as those of
    ``run_id``; recorded again, the run replaces its own results only."""
    return append_run(results.withColumn("cohort", F.lit(cohort)), history_dir(spark, root), run_id)


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """The results of all recorded runs, with the change of each rule's error rate since the run
    before."""
    history = read_runs(spark, history_dir(spark, root), HISTORY_SCHEMA)
    before = F.lag("error_rate").over(Window.partitionBy("rule_id").orderBy("run_id"))
    return history.select("run_id", "cohort", "rule_id", "error_count", "row_count", "error_rate",
                          (F.col("error_rate") - before).alias("rate_change"))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct entities before and after conversion, for person and provider."""
    st = site(spark, root)

    def one(name: str, source: DataFrame, skey: str, target: DataFrame, tkey: str,
            digits: int) -> DataFrame:
        s = source.agg(F.count(F.lit(1)).alias("source_rows"),
                       F.count_distinct(skey).alias("source_entities"))
        t = target.agg(F.count(F.lit(1)).alias("target_rows"),
                       F.count_distinct(tkey).alias("target_entities"))
        j = s.crossJoin(t)
        return j.select(
            F.lit(name).alias("table_name"), "source_rows", "source_entities", "target_rows",
            "target_entities",
            F.round(F.try_divide(F.col("target_rows").cast("double"), F.col("source_rows")),
                    digits).alias("row_ratio"),
            F.round(F.try_divide(F.col("target_entities").cast("double"),
                                 F.col("source_entities")), digits).alias("entity_ratio"))

    return (one("person", st.src.patients, "PATNO", st.person, "person_source_value", 2)
            .unionByName(one("provider", st.src.staff, "USERID", st.provider,
                             "provider_source_value", 3)))


def reconcile_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month, drug-order rows and patients at the source and in drug_exposure."""
    st = site(spark, root)
    src = (st.src.order_feed.where(F.col("ORDTABFG") == "MED")
           .withColumn("month", F.date_format(parse_compact_time("ORDDATE"), "yyyy-MM"))
           .where(F.col("month").isNotNull())
           .groupBy("month").agg(F.count("PATNO").alias("source_rows"),
                                 F.count_distinct("PATNO").alias("source_patients")))
    tgt = (st.drug_exposure
           .withColumn("month", F.date_format("drug_exposure_start_datetime", "yyyy-MM"))
           .groupBy("month").agg(F.count(F.lit(1)).alias("target_rows"),
                                 F.count_distinct("person_source_value").alias("target_patients")))
    j = src.join(tgt, "month", "full")
    z = {c: F.coalesce(c, F.lit(0)).cast("long") for c in
         ("source_rows", "source_patients", "target_rows", "target_patients")}
    return j.select("month", *[v.alias(k) for k, v in z.items()],
                    F.try_divide(z["target_rows"].cast("double"), z["source_rows"])
                    .alias("row_ratio"),
                    F.try_divide(z["target_patients"].cast("double"), z["source_patients"])
                    .alias("patient_ratio"))


QUARTILES = (0.25, 0.5, 0.75)


def quartiles(long: DataFrame) -> DataFrame:
    """``(column_name, _q)`` with the exact quartiles of each column's numbers, interpolated.

    Equal numbers are counted first; the counts are sorted by ranges of columns and numbers, and only
    the rows at the wanted ranks are read. No task holds the numbers of a whole column.
    """
    counted = (long.where(F.col("_num").isNotNull()).groupBy("column_name", "_num")
               .agg(F.count(F.lit(1)).alias("_n")))
    ranked = running_total(counted, ["column_name", "_num"], "_n", "_before")
    columns = ranked.groupBy("column_name").agg(F.min("_before").alias("_first"),
                                                F.sum("_n").alias("_rows"))
    wanted = (columns.select("*", F.explode(F.array(*map(F.lit, QUARTILES))).alias("_share"))
              .select("column_name", "_first", "_share",
                      (F.col("_share") * (F.col("_rows") - 1)).alias("_rank")))
    # Three rows for each column of a table.
    at = ranked.join(F.broadcast(wanted), "column_name").withColumn(
        "_from", F.col("_before") - F.col("_first"))
    low, high = F.floor("_rank"), F.ceil("_rank")

    def number(rank: Column) -> Column:
        held = (F.col("_from") <= rank) & (rank < F.col("_from") + F.col("_n"))
        return F.max(F.when(held, F.col("_num")))

    found = (at.where((F.col("_from") <= high) & (low < F.col("_from") + F.col("_n")))
             .groupBy("column_name", "_share", "_rank")
             .agg(number(low).alias("_low"), number(high).alias("_high")))
    value = F.when(low == high, F.col("_low")).otherwise(
        (high - F.col("_rank")) * F.col("_low") + (F.col("_rank") - low) * F.col("_high"))
    ordered = F.sort_array(F.collect_list(F.struct("_share", value.alias("value"))))
    return found.groupBy("column_name").agg(ordered.getField("value").alias("_q"))


def _profile(df: DataFrame, exact: bool, relative_error: float = 0.001) -> DataFrame:
    """Column profile over the long (column, value) form of ``df``."""
    cols = df.columns
    total = df.count()
    long = df.select([F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    long = long.withColumn("_num", to_number("value"))
    uniq = F.count_distinct("value") if exact else F.approx_count_distinct("value", 0.01)
    aggs = [F.count("value").alias("count"), uniq.alias("unique"), F.avg("_num").alias("mean"),
            F.stddev_samp("_num").alias("std"), F.min("_num").alias("min"), F.max("_num").alias("max")]
    if exact:
        # Ties for the most frequent value go to the smallest text: pick the greatest count,
        # then among those the least value.
        top = (long.where(F.col("value").isNotNull()).groupBy("column_name", "value")
               .agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("column_name")
               .agg(F.min_by(F.struct("value", "_n"), F.struct(-F.col("_n"), F.col("value")))
                    .alias("_t"))
               .select("column_name", F.col("_t.value").alias("top"), F.col("_t._n").alias("freq")))
        stats = (long.groupBy("column_name").agg(*aggs).join(quartiles(long), "column_name", "left")
                 .join(top, "column_name", "left"))
    else:
        stats = long.groupBy("column_name").agg(*aggs, F.percentile_approx(
            "_num", list(QUARTILES), int(1 / relative_error)).alias("_q"))
    nulls = F.lit(total) - F.col("count")
    return stats.withColumns({
        "unique": F.col("unique").cast("long"),
        **{name: F.col("_q")[i].cast("double") for i, name in enumerate(("p25", "p50", "p75"))},
        "null_count": nulls, "null_ratio": F.try_divide(nulls.cast("double"), F.lit(total))})


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the vital-sign extract: counts, distinct, most frequent, moments, quartiles."""
    p = _profile(sources(spark, root).vitals, exact=True)
    return p.select("column_name", "count", "unique", "top", "freq", "mean", "std", "min", "p25",
                    "p50", "p75", "max", "null_count", "null_ratio")


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the exam-result extract with approximate distinct counts and quartiles."""
    p = _profile(sources(spark, root).exam_results, exact=False)
    return p.select("column_name", "count", "unique", "mean", "min", "p25", "p50", "p75", "max",
                    "null_count", "null_ratio")


# Clinical features of the coverage report, by exam code, in report order.
FEATURES = (("f1", ("LH1001",)), ("f2", ("LC1000", "LC1001")), ("f3", ("LC1002",)),
            ("f4", ("NONE",)))


def feature_coverage(spark: SparkSession, root: str, features=FEATURES) -> DataFrame:
    """Per feature: matching result rows and patients, and their share of measured patients."""
    e = sources(spark, root).exam_results
    codes = spark.createDataFrame([(i, f, c) for i, (f, cs) in enumerate(features) for c in cs],
                                  "ord int, feature string, EXAMCODE string")
    names = codes.select("ord", "feature").distinct()
    # The feature table is a fixed list of a few codes, so broadcasting it is bounded.
    hit = e.join(F.broadcast(codes), "EXAMCODE", "inner").groupBy("feature").agg(
        F.count(F.lit(1)).alias("matching_rows"),
        F.count_distinct("PATNO").alias("matching_patients"))
    overall = e.agg(F.count(F.lit(1)).alias("all_rows"),
                    F.count_distinct("PATNO").alias("measured_patients"))
    out = names.join(hit, "feature", "left").crossJoin(overall)
    mr = F.coalesce("matching_rows", F.lit(0)).cast("long")
    mp = F.coalesce("matching_patients", F.lit(0)).cast("long")
    return out.orderBy("ord").select(
        "feature", mr.alias("matching_rows"), "all_rows", mp.alias("matching_patients"),
        "measured_patients",
        F.coalesce(F.try_divide(mp.cast("double"), F.col("measured_patients")), F.lit(0.0))
        .alias("patient_ratio"))


FEATURE_COVERAGE_SQL = """
WITH f(ord, feature, code) AS (VALUES (0, 'f1', 'LH1001'), (1, 'f2', 'LC1000'),
       (1, 'f2', 'LC1001'), (2, 'f3', 'LC1002'), (3, 'f4', 'NONE')),
names AS (SELECT DISTINCT ord, feature FROM f),
hit AS (SELECT feature, count(*) AS mr, count(DISTINCT PATNO) AS mp
        FROM exam_results e JOIN f ON e.EXAMCODE = f.code GROUP BY feature),
o AS (SELECT count(*) AS all_rows, count(DISTINCT PATNO) AS measured_patients FROM exam_results)
SELECT n.feature, coalesce(hit.mr, 0) AS matching_rows, o.all_rows,
       coalesce(hit.mp, 0) AS matching_patients, o.measured_patients,
       coalesce(CAST(coalesce(hit.mp, 0) AS DOUBLE) / nullif(o.measured_patients, 0), 0)
         AS patient_ratio
FROM names n LEFT JOIN hit USING (feature) CROSS JOIN o"""


def site_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The four quality result sets of a converted site in one long table.

    ``result_set`` is reconciliation, profile, rules or coverage; ``item`` names the table,
    column, rule or feature; ``metric`` and ``value`` hold each number. Each set is also
    written as its own table under the quality folder.
    """
    sets = {
        "reconciliation": (reconcile_totals, "table_name"),
        "profile": (profile_columns, "column_name"),
        "rules": (run_quality_rules, "rule_id"),
        "coverage": (feature_coverage, "feature"),
    }
    base = source_dir(spark, "quality", root)

    def write(name: str) -> DataFrame:
        job, item = sets[name]
        written = write_version(job(spark, root).drop("top"), f"{base}/{name}")
        metrics = [c for c in written.columns if c != item]
        return (written.select(
            F.lit(name).alias("result_set"), F.col(item).alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                         F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("_m"))
            .select("result_set", "item", "_m.metric", "_m.value"))

    parts = side_by_side(write, sets)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ratio_sql(t: str, s: str, digits: int) -> str:
    return (f"CAST(round(CAST({t} AS DECIMAL(18, 9)) / nullif({s}, 0), {digits}) AS DOUBLE)")


RECONCILE_TOTALS_SQL = f"""
WITH cohort AS (SELECT * FROM patients WHERE PATNO IN (
    SELECT PATNO FROM diagnoses WHERE starts_with(DIAGCODE, 'A9380') AND DIAGFG = 'M'
      AND RULEOUTYN IS NOT NULL AND RULEOUTYN <> 'Y')),
t AS (SELECT 'person' AS table_name, (SELECT count(*) FROM patients) AS source_rows,
             (SELECT count(DISTINCT PATNO) FROM patients) AS source_entities,
             (SELECT count(*) FROM cohort) AS target_rows,
             (SELECT count(DISTINCT PATNO) FROM cohort) AS target_entities, 2 AS digits
      UNION ALL
      SELECT 'provider', (SELECT count(*) FROM staff), (SELECT count(DISTINCT USERID) FROM staff),
             (SELECT count(DISTINCT USERID) FROM staff),
             (SELECT count(DISTINCT USERID) FROM staff), 3)
SELECT table_name, source_rows, source_entities, target_rows, target_entities,
       CASE digits WHEN 2 THEN {_ratio_sql('target_rows', 'source_rows', 2)}
                   ELSE {_ratio_sql('target_rows', 'source_rows', 3)} END AS row_ratio,
       CASE digits WHEN 2 THEN {_ratio_sql('target_entities', 'source_entities', 2)}
                   ELSE {_ratio_sql('target_entities', 'source_entities', 3)} END AS entity_ratio
FROM t"""
