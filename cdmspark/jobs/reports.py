"""Report jobs: monthly volumes, value distributions, losses per patient and the drug funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import decode_resident_number, month_of, parse_compact_time
from ..plans import tables as T
from . import sqltext as q
from .common import site, sources

# Event feeds and the time column that dates their rows.
FEED_TIMES = (("visits", "MEDTIME"), ("diagnoses", "MEDTIME"), ("order_feed", "ORDDATE"),
              ("exam_results", "ORDDATE"), ("vitals", "RECTIME"))


def monthly_counts(df: DataFrame, time_col: str) -> DataFrame:
    """Rows and distinct patients per ``yyyy-MM`` month of a parsed time; bad times excluded."""
    m = df.select("PATNO", month_of(parse_compact_time(time_col)).alias("month"))
    return (m.where(F.col("month").isNotNull()).groupBy("month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("PATNO").alias("patients")))


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows and patients per month for each event feed."""
    src = sources(spark, root)
    parts = [monthly_counts(src.table(t), c).select(F.lit(t).alias("feed"), "*")
             for t, c in FEED_TIMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MONTHLY_VOLUME_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, strftime({q.ts(c)}, '%Y-%m') AS month, count(*) AS rows,
       count(DISTINCT PATNO) AS patients FROM {t} WHERE {q.ts(c)} IS NOT NULL GROUP BY 2"""
    for t, c in FEED_TIMES)


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each sex code and birth year among patients."""
    p = sources(spark, root).patients
    birth = decode_resident_number("RESNO1", "RESNO2")["birth_year"].cast("string")
    long = p.select(F.explode(F.array(
        F.struct(F.lit("sex").alias("attribute"), F.col("SEX").alias("value")),
        F.struct(F.lit("birth_year").alias("attribute"), birth.alias("value")))).alias("_a"))
    counts = (long.select("_a.*").where(F.col("value").isNotNull())
              .groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("count")))
    totals = counts.groupBy("attribute").agg(F.sum("count").alias("_total"))
    return (counts.join(totals, "attribute")
            .select("attribute", "value", "count",
                    F.round(F.col("count") * 100.0 / F.col("_total"), 2).alias("percent")))


def rows_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis rows per patient in the source and in condition_occurrence, and the loss."""
    st = site(spark, root)
    s = st.src.diagnoses.groupBy(F.col("PATNO").alias("patno")).agg(
        F.count(F.lit(1)).alias("source_rows"))
    t = st.condition_occurrence.groupBy(F.col("person_source_value").alias("patno")).agg(
        F.count(F.lit(1)).alias("target_rows"))
    j = s.join(t, "patno", "full")
    sr = F.coalesce("source_rows", F.lit(0)).cast("long")
    tr = F.coalesce("target_rows", F.lit(0)).cast("long")
    return j.select("patno", sr.alias("source_rows"), tr.alias("target_rows"),
                    (sr - tr).alias("lost"))


def top_specialties(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent staff job codes (a top-k report), ranked 1..k."""
    s = sources(spark, root).staff
    counts = s.groupBy(F.col("JIKJONG").alias("jikjong")).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("jikjong").asc_nulls_last()).limit(k)
    # At most k rows: numbering them in one partition is bounded by k.
    w = Window.orderBy(F.col("count").desc(), F.col("jikjong").asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), "jikjong", "count")


TOP_SPECIALTIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, JIKJONG ASC NULLS LAST) AS INTEGER) AS rank,
       JIKJONG AS jikjong, count(*) AS count
FROM staff GROUP BY JIKJONG ORDER BY rank LIMIT 20"""


def row_count_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after each filter and join of the drug exposure conversion."""
    st = site(spark, root)
    steps = T.drug_exposure_funnel(st.src.order_feed, st.person, st.local_edi, st.profile)
    rows = [(i + 1, *step) for i, step in enumerate(steps)]
    return spark.createDataFrame(rows, "step_no int, step string, rows bigint")


def approx_distinct_patients(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct patients per exam code and month.

    The distinct count is a HyperLogLog++ sketch per group, merged across partitions, so a code
    holding a large share of the rows needs no per-group set of patients.
    """
    e = sources(spark, root).exam_results
    m = e.select("EXAMCODE", "PATNO", month_of(parse_compact_time("ORDDATE")).alias("month"))
    return (m.where(F.col("EXAMCODE").isNotNull() & F.col("month").isNotNull())
            .groupBy(F.col("EXAMCODE").alias("examcode"), "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("PATNO", rsd).alias("patients")))


_BIRTH_YEAR = ("CASE WHEN regexp_matches(RESNO1, '^[0-9]{6}$') AND substr(RESNO2, 1, 1) IN "
               "('0','1','2','3','4','5','6','7','8','9') THEN (CASE WHEN substr(RESNO2, 1, 1) "
               "IN ('9','0') THEN 1800 WHEN substr(RESNO2, 1, 1) IN ('1','2','5','6') THEN 1900 "
               "ELSE 2000 END) + CAST(substr(RESNO1, 1, 2) AS INT) END")

VALUE_DISTRIBUTION_SQL = f"""
WITH a AS (SELECT 'sex' AS attribute, SEX AS value FROM patients
           UNION ALL SELECT 'birth_year', CAST({_BIRTH_YEAR} AS VARCHAR) FROM patients),
c AS (SELECT attribute, value, count(*) AS n FROM a WHERE value IS NOT NULL GROUP BY ALL)
SELECT attribute, value, n AS count,
       CAST(round(CAST(n AS DECIMAL(18, 6)) * 100 / sum(n) OVER (PARTITION BY attribute), 2)
            AS DOUBLE) AS percent
FROM c"""
