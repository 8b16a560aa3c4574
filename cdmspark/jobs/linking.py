"""Linking, duplicate and id jobs over the raw extracts.

They show, on whole tables, how the conversion's joins behave: which events find their visit,
which stays fit an admission, which rows repeat, and how dense ids and previous-visit links
come out. None of them uses a window over a whole patient or table: groups are pre-aggregated
and joined back, so a patient holding a large share of the rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import midnight, null_far_future, parse_compact_time
from ..operators.dedupe import asc, dedupe_rows as distinct_rows, first_per_key, first_true
from ..operators.ids import assign_dense_ids, link_previous, position_in_group
from ..operators.intervals import KeyPair, attach_containing_interval, attach_on_keys
from ..operators.linking import encounter_per_key, visit_source_key
from ..operators.skew import spread_join
from ..plans.tables import BUSINESS_KEY
from . import sqltext as q
from .common import sources


def _eq(a: Column, b: Column, null_safe: bool = False) -> Column:
    return a.eqNullSafe(b) if null_safe else (a == b)


def link_visit_natural(spark: SparkSession, root: str) -> DataFrame:
    """Each diagnosis row with the number of visits sharing its natural key."""
    src = sources(spark, root)
    v = (src.visits.distinct()
         .select("PATNO", "PATFG", "MEDDEPT", parse_compact_time("MEDTIME").alias("_t"))
         .where(F.col("_t").isNotNull() & F.col("PATNO").isNotNull() & F.col("PATFG").isNotNull())
         .groupBy(F.col("PATNO").alias("_vp"), F.col("PATFG").alias("_vf"),
                  F.col("MEDDEPT").alias("_vd"), F.col("_t").alias("_vt"))
         .agg(F.count(F.lit(1)).alias("_n")))
    d = src.diagnoses.withColumn("_t", parse_compact_time("MEDTIME"))
    cond = ((d["PATNO"] == v["_vp"]) & (d["PATFG"] == v["_vf"]) & (d["_t"] == v["_vt"])
            & d["MEDDEPT"].eqNullSafe(v["_vd"]))
    out = d.join(v, cond, "left")
    matches = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select(F.col("PATNO").alias("patno"), F.col("MEDTIME").alias("medtime"),
                      F.col("MEDDEPT").alias("meddept"), F.col("PATFG").alias("patfg"),
                      F.col("DIAGCODE").alias("diagcode"), matches.alias("matches"),
                      (matches > 0).alias("linked"))


LINK_VISIT_NATURAL_SQL = f"""
WITH v AS (SELECT PATNO, PATFG, MEDDEPT, {q.ts('MEDTIME')} AS t, count(*) AS n
           FROM (SELECT DISTINCT * FROM visits)
           WHERE {q.ts('MEDTIME')} IS NOT NULL GROUP BY ALL)
SELECT d.PATNO AS patno, d.MEDTIME AS medtime, d.MEDDEPT AS meddept, d.PATFG AS patfg,
       d.DIAGCODE AS diagcode, coalesce(v.n, 0) AS matches, coalesce(v.n, 0) > 0 AS linked
FROM diagnoses d LEFT JOIN v
  ON d.PATNO = v.PATNO AND d.PATFG = v.PATFG AND {q.ts('d.MEDTIME')} = v.t
     AND d.MEDDEPT IS NOT DISTINCT FROM v.MEDDEPT"""


def admissions(visits: DataFrame) -> DataFrame:
    """Distinct inpatient and emergency visit rows with parsed start and (open) end."""
    return (visits.where(F.col("PATFG").isin("I", "E")).distinct()
            .withColumn("_vstart", parse_compact_time("MEDTIME"))
            .withColumn("_vend", null_far_future(parse_compact_time("DSCHTIME")))
            .where(F.col("_vstart").isNotNull()))


def matched_stays(icu_stays: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct live stays with the latest-starting admission of the same patient and
    department containing their start; stays that fit none are absent."""
    stays = (icu_stays.where(F.col("DELYN") == "N").distinct()
             .withColumn("_sstart", parse_compact_time("ENTRTIME")))
    adm = admissions(visits).select("PATNO", "MEDDEPT", "_vstart", "_vend",
                                    F.col("MEDTIME").alias("visit_medtime"),
                                    F.col("PATFG").alias("visit_patfg"))
    return attach_containing_interval(
        stays, adm, point_time="_sstart", how="inner",
        keys=[KeyPair("PATNO", "PATNO"), KeyPair("MEDDEPT", "MEDDEPT", null_safe=True)],
        start="_vstart", end="_vend", payload=["visit_medtime", "visit_patfg", "_vstart"],
        prefer="latest", tiebreak=["visit_medtime", "visit_patfg"])


def stay_within_visit(spark: SparkSession, root: str) -> DataFrame:
    """Live stays with the admission that contains their start."""
    src = sources(spark, root)
    m = matched_stays(src.icu_stays, src.visits)
    return m.select(F.col("PATNO").alias("patno"), F.col("ENTRTIME").alias("entrtime"),
                    F.col("WARDNO").alias("wardno"), "visit_medtime", "visit_patfg")


_STAYS_SQL = f"""
s AS (SELECT *, {q.ts('ENTRTIME')} AS st, row_number() OVER () AS sid
      FROM (SELECT DISTINCT * FROM icu_stays WHERE DELYN = 'N')),
v AS (SELECT *, {q.ts('MEDTIME')} AS vs,
             CASE WHEN year({q.ts('DSCHTIME')}) < 2999 THEN {q.ts('DSCHTIME')} END AS ve
      FROM (SELECT DISTINCT * FROM visits WHERE PATFG IN ('I', 'E'))),
m AS (SELECT s.*, v.MEDTIME AS visit_medtime, v.PATFG AS visit_patfg, v.vs,
             row_number() OVER (PARTITION BY s.sid ORDER BY v.vs DESC, v.MEDTIME DESC,
                                v.PATFG DESC) AS rk
      FROM s JOIN v ON s.PATNO = v.PATNO AND s.MEDDEPT IS NOT DISTINCT FROM v.MEDDEPT
       AND v.vs <= s.st AND (v.ve IS NULL OR s.st <= v.ve)
      WHERE v.vs IS NOT NULL AND s.st IS NOT NULL AND (v.ve IS NULL OR v.ve >= v.vs)),
matched AS (SELECT * FROM m WHERE rk = 1)"""

STAY_WITHIN_VISIT_SQL = f"""
WITH {_STAYS_SQL}
SELECT PATNO AS patno, ENTRTIME AS entrtime, WARDNO AS wardno, visit_medtime, visit_patfg
FROM matched"""


def attach_visit_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each exam row with the earliest stay of its visit containing the order date (or none)."""
    src = sources(spark, root)
    stays = matched_stays(src.icu_stays, src.visits).select(
        "PATNO", "MEDDEPT", F.col("visit_patfg").alias("PATFG"), F.col("_vstart").alias("_vt"),
        F.col("_sstart").alias("_s"), parse_compact_time("OUTRMTIME").alias("_e"),
        F.col("ENTRTIME").alias("stay_entrtime"), F.col("WARDNO").alias("stay_wardno"))
    e = (src.exam_results
         .withColumn("_vt", parse_compact_time("MEDTIME"))
         .withColumn("_at", midnight(parse_compact_time("ORDDATE").cast("date"))))
    out = attach_containing_interval(
        e, stays, point_time="_at",
        keys=[KeyPair("PATNO", "PATNO"), KeyPair("PATFG", "PATFG"),
              KeyPair("MEDDEPT", "MEDDEPT", null_safe=True), KeyPair("_vt", "_vt")],
        start="_s", end="_e", payload=["stay_entrtime", "stay_wardno"], prefer="earliest",
        tiebreak=["stay_wardno", "stay_entrtime"])
    return out.select(F.col("PATNO").alias("patno"), F.col("ORDDATE").alias("orddate"),
                      F.col("ORDSEQNO").alias("ordseqno"), F.col("EXAMCODE").alias("examcode"),
                      "stay_entrtime", "stay_wardno")


def link_visit_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Each laboratory order with the numbered visit that its built key names."""
    src = sources(spark, root)
    found = encounter_per_key(src.encounters).select(
        F.col("visit_source_key").alias("_key"), "matches", "start", F.col("PATFG").alias("_class"))
    orders = src.lab_orders.withColumn("visit_source_key", visit_source_key())
    return orders.join(found, F.col("visit_source_key") == F.col("_key"), "left").select(
        F.col("PATNO").alias("patno"), F.col("PRCPDD").alias("prcpdd"),
        F.col("PRCPNO").alias("prcpno"), F.col("PRCPHISTNO").alias("prcphistno"),
        "visit_source_key", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.col("start").alias("visit_start_datetime"), F.col("_class").alias("visit_source_value"))


_KEY_SQL = f"PATNO || ';' || strftime({q.ts('ORDDD')}, '%Y%m%d') || ';' || CRETNO || ';' || INSTCD"

LINK_VISIT_BY_KEY_SQL = f"""
WITH e AS (SELECT *, {_KEY_SQL} AS k,
                  CASE WHEN regexp_matches(trim(ORDTM), '^([0-9]{{4}}|[0-9]{{6}})$')
                       THEN try_strptime(strftime({q.ts('ORDDD')}, '%Y%m%d') || rpad(trim(ORDTM), 6, '0'),
                                         '%Y%m%d%H%M%S') END AS s
           FROM (SELECT DISTINCT * FROM encounters)),
r AS (SELECT *, count(*) OVER (PARTITION BY k) AS n,
             row_number() OVER (PARTITION BY k ORDER BY s NULLS LAST, PATFG NULLS LAST, PATNO, INSTCD,
                                ORDDD, ORDTM NULLS LAST, CRETNO, DSCHDD NULLS LAST, DSCHTM NULLS LAST,
                                ORDDEPTCD NULLS LAST, ORDDRID NULLS LAST) AS i
      FROM e WHERE k IS NOT NULL)
SELECT o.PATNO AS patno, PRCPDD AS prcpdd, PRCPNO AS prcpno, PRCPHISTNO AS prcphistno,
       o.k AS visit_source_key, coalesce(r.n, 0) AS matches, r.s AS visit_start_datetime,
       r.PATFG AS visit_source_value
FROM (SELECT *, {_KEY_SQL} AS k FROM lab_orders) o LEFT JOIN r ON o.k = r.k AND r.i = 1"""


def link_visit_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each vital-sign row with the earliest inpatient visit of the patient starting that day."""
    src = sources(spark, root)
    v = (src.visits.where(F.col("PATFG") == "I").distinct()
         .withColumn("_t", parse_compact_time("MEDTIME")).where(F.col("_t").isNotNull()))
    rank = F.struct("_t", F.col("MEDDEPT").isNotNull(), "MEDDEPT", "MEDTIME")
    per_day = (v.groupBy(F.col("PATNO").alias("_vp"), F.to_date("_t").alias("_vd"))
               .agg(F.min_by("MEDTIME", rank).alias("visit_medtime"),
                    F.count(F.lit(1)).alias("_n")))
    vit = src.vitals.withColumn("_d", F.to_date(parse_compact_time("ADMTIME")))
    out = vit.join(per_day, (vit["PATNO"] == per_day["_vp"]) & (vit["_d"] == per_day["_vd"]),
                   "left")
    return out.select(F.col("PATNO").alias("patno"), F.col("ADMTIME").alias("admtime"),
                      F.col("RECTIME").alias("rectime"), "visit_medtime",
                      F.coalesce("_n", F.lit(0)).cast("long").alias("matches"))


LINK_VISIT_BY_DAY_SQL = f"""
WITH v AS (SELECT *, {q.ts('MEDTIME')} AS t FROM (SELECT DISTINCT * FROM visits WHERE PATFG = 'I')
           WHERE {q.ts('MEDTIME')} IS NOT NULL),
d AS (SELECT PATNO, CAST(t AS DATE) AS day,
             arg_min(MEDTIME, (t, MEDDEPT IS NOT NULL, MEDDEPT, MEDTIME)) AS visit_medtime,
             count(*) AS n FROM v GROUP BY ALL)
SELECT x.PATNO AS patno, x.ADMTIME AS admtime, x.RECTIME AS rectime, d.visit_medtime,
       coalesce(d.n, 0) AS matches
FROM vitals x LEFT JOIN d ON x.PATNO = d.PATNO AND CAST({q.ts('x.ADMTIME')} AS DATE) = d.day"""


def preceding_visit(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct visit with its position in the patient's timeline and the previous visit."""
    v = sources(spark, root).visits.distinct().withColumn("_t", parse_compact_time("MEDTIME"))
    v = v.where(F.col("_t").isNotNull())
    order = [F.col(c).asc_nulls_first() for c in
             ("PATNO", "_t", "PATFG", "MEDDEPT", "MEDTIME", "DSCHTIME", "MEDDR", "ADMPATH",
              "DSCHRSLT")]
    ids = assign_dense_ids(v, order, "_id")
    linked = link_previous(ids, "_id", "PATNO", {"previous_start": "_t",
                                                 "previous_patfg": "PATFG"})
    pos = position_in_group(linked, "_id", "PATNO", "visit_number")
    return pos.select(F.col("PATNO").alias("patno"), F.col("MEDTIME").alias("medtime"),
                      F.col("PATFG").alias("patfg"), F.col("MEDDEPT").alias("meddept"),
                      "visit_number", "previous_start", "previous_patfg")


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct diagnosis row once, with its number of copies."""
    return distinct_rows(sources(spark, root).diagnoses, count_col="copies")


DEDUPE_ROWS_SQL = "SELECT *, count(*) AS copies FROM diagnoses GROUP BY ALL"


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One drug order per business key: a live order first, then the smallest supply texts."""
    o = sources(spark, root).order_feed.where(F.col("ORDTABFG") == "MED")
    keep = [*BUSINESS_KEY, "DCYN", "DAY", "CONTQTY", "CNT"]
    order = [*first_true(F.col("DCYN") == "N"), *asc("DAY"), *asc("CONTQTY"), *asc("CNT")]
    out = first_per_key(o.select(*keep), list(BUSINESS_KEY), order, count_col="variants")
    return out.select(*keep, "variants")


DEDUPE_BY_KEY_SQL = """
SELECT PATNO, ORDDATE, PATFG, ORDCODE, MEDTIME, ORDSEQNO, MEDDEPT,
       b.DCYN, b.DAY, b.CONTQTY, b.CNT, variants
FROM (SELECT PATNO, ORDDATE, PATFG, ORDCODE, MEDTIME, ORDSEQNO, MEDDEPT,
             arg_min(struct_pack(DCYN, DAY, CONTQTY, CNT), o) AS b, count(*) AS variants
      FROM (SELECT *, (coalesce(DCYN = 'N', false) = false, DAY IS NULL, DAY, CONTQTY IS NULL,
                       CONTQTY, CNT IS NULL, CNT, DCYN IS NULL, DCYN) AS o
            FROM order_feed WHERE ORDTABFG = 'MED')
      GROUP BY PATNO, ORDDATE, PATFG, ORDCODE, MEDTIME, ORDSEQNO, MEDDEPT)"""


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense person ids from 1 in binary order of the patient number."""
    p = sources(spark, root).patients.select(F.col("PATNO").alias("patno"))
    return assign_dense_ids(p, [F.col("patno").asc()], "person_id")


ASSIGN_IDS_SQL = "SELECT PATNO AS patno, row_number() OVER (ORDER BY PATNO) AS person_id FROM patients"


def roster_drug_orders(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Orders of the most frequent drugs given to patients on the inpatient admission roster."""
    src = sources(spark, root)
    med = src.order_feed.where(F.col("ORDTABFG") == "MED")
    roster = (src.visits.where(F.col("PATFG") == "I")
              .select("PATNO", F.to_date(parse_compact_time("MEDTIME")).alias("admission_date"))
              .where(F.col("admission_date").isNotNull()).distinct())
    # The drug list is a top-k report, so it is bounded by ``top`` and safe to broadcast.
    drugs = (med.where(F.col("ORDCODE").isNotNull()).groupBy("ORDCODE")
             .agg(F.count(F.lit(1)).alias("_n"))
             .orderBy(F.col("_n").desc(), F.col("ORDCODE").asc()).limit(top)
             .select("ORDCODE"))
    listed = med.join(F.broadcast(drugs), "ORDCODE", "left_semi")
    out = spread_join(listed, roster, "PATNO")
    return out.select(F.col("PATNO").alias("patno"), "admission_date",
                      F.col("ORDDATE").alias("orddate"), F.col("ORDCODE").alias("ordcode"),
                      F.col("DAY").alias("day"))


ROSTER_DRUG_ORDERS_SQL = f"""
WITH med AS (SELECT * FROM order_feed WHERE ORDTABFG = 'MED'),
drugs AS (SELECT ORDCODE FROM med WHERE ORDCODE IS NOT NULL GROUP BY ORDCODE
          ORDER BY count(*) DESC, ORDCODE LIMIT 10),
roster AS (SELECT DISTINCT PATNO, CAST({q.ts('MEDTIME')} AS DATE) AS admission_date
           FROM visits WHERE PATFG = 'I' AND {q.ts('MEDTIME')} IS NOT NULL)
SELECT m.PATNO AS patno, r.admission_date, m.ORDDATE AS orddate, m.ORDCODE AS ordcode,
       m.DAY AS day
FROM med m JOIN roster r ON m.PATNO = r.PATNO WHERE m.ORDCODE IN (SELECT ORDCODE FROM drugs)"""


def collect_values(spark: SparkSession, root: str) -> DataFrame:
    """Each visit group's diagnosis codes as one sorted list, repeats and nulls included."""
    d = sources(spark, root).diagnoses
    g = d.groupBy(F.col("PATNO").alias("patno"), F.col("MEDTIME").alias("medtime"),
                  F.col("PATFG").alias("patfg")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("DIAGCODE").alias("c")))).alias("_l"))
    return g.select("patno", "medtime", "patfg",
                    F.transform("_l", lambda x: x["c"]).alias("codes"),
                    F.size("_l").cast("long").alias("n"))


COLLECT_VALUES_SQL = """
SELECT PATNO AS patno, MEDTIME AS medtime, PATFG AS patfg,
       list_sort(list(DIAGCODE), 'ASC', 'NULLS FIRST') AS codes, count(*) AS n
FROM diagnoses GROUP BY PATNO, MEDTIME, PATFG"""


def duplicate_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fee-master rows whose code and start date occur more than once, with the group size."""
    f = sources(spark, root).fee_codes
    keys = ["SUGACODE", "FROMDATE"]
    groups = (f.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    out = attach_on_keys(f, groups, keys, "inner")
    return out.select(*f.columns, "group_size")


DUPLICATE_KEY_ROWS_SQL = """
SELECT f.*, g.group_size FROM fee_codes f JOIN
  (SELECT SUGACODE, FROMDATE, count(*) AS group_size FROM fee_codes GROUP BY ALL
   HAVING count(*) > 1) g
  ON f.SUGACODE IS NOT DISTINCT FROM g.SUGACODE AND f.FROMDATE IS NOT DISTINCT FROM g.FROMDATE"""


PRECEDING_VISIT_SQL = f"""
WITH v AS (SELECT *, {q.ts('MEDTIME')} AS t FROM (SELECT DISTINCT * FROM visits)
           WHERE {q.ts('MEDTIME')} IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS n, lag(t) OVER w AS ps, lag(PATFG) OVER w AS pf FROM v
      WINDOW w AS (PARTITION BY PATNO ORDER BY t, PATFG NULLS FIRST, MEDDEPT NULLS FIRST,
                   MEDTIME, DSCHTIME NULLS FIRST, MEDDR NULLS FIRST, ADMPATH NULLS FIRST,
                   DSCHRSLT NULLS FIRST))
SELECT PATNO AS patno, MEDTIME AS medtime, PATFG AS patfg, MEDDEPT AS meddept,
       CAST(n AS INTEGER) AS visit_number, ps AS previous_start, pf AS previous_patfg
FROM o"""
