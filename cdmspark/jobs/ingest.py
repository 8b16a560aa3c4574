"""Landing jobs: quarantine of unusable extract rows, and the one-pass order split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.ingest import ingest_table, split_orders
from ..sources.text_files import TextFormat, load_csv
from .common import source_dir, sources

INGESTED = ("patients", "visits", "icu_stays", "diagnoses", "order_feed", "exam_results",
            "vitals")


def ingest_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: rows read, kept and quarantined, and null-token cells."""
    src = sources(spark, root)
    base = source_dir(spark, "ingest", root)
    rows = [ingest_table(src.table(t), t, f"{base}/kept/{t}", f"{base}/quarantine/{t}")
            for t in INGESTED]
    return spark.createDataFrame(
        [(r["table_name"], r["rows_read"], r["rows_kept"], r["rows_quarantined"],
          r["null_tokens"]) for r in rows],
        "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint, "
        "null_tokens bigint")


def load_text_extracts(spark: SparkSession, root: str, folder: str, forms: dict[str, TextFormat]
                       ) -> DataFrame:
    """Load the extracts that lie as text files under ``folder/<name>`` into tables of the site
    ``root``, and describe what each column holds, to compare with what the hospital sent.

    ``forms`` names the extracts and how each is written. Lengths count Unicode characters.
    """
    base, found = source_dir(spark, "loaded", root), []
    for name, form in forms.items():
        rows = load_csv(spark, f"{folder}/{name}", name, f"{base}/{name}", form)
        long = rows.unpivot([], rows.columns, "column_name", "value")
        found.append(long.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
            F.count(F.lit(1)).alias("rows"), F.count("value").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
            F.coalesce(F.sum(F.char_length("value")), F.lit(0)).alias("characters")))
    return reduce(DataFrame.union, found)


def split_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Rows written to each of the drug, exam and other folders of the order feed."""
    counts = split_orders(sources(spark, root).order_feed,
                          f"{source_dir(spark, 'ingest', root)}/order_split")
    return spark.createDataFrame([(p, int(counts[p])) for p in ("drug", "exam", "other")],
                                 "part string, rows bigint")


SPLIT_ORDER_FEED_SQL = """
WITH p(part) AS (VALUES ('drug'), ('exam'), ('other')),
c AS (SELECT CASE WHEN ORDTABFG = 'MED' THEN 'drug' WHEN ORDTABFG = 'EXM' THEN 'exam'
                  ELSE 'other' END AS part, count(*) AS n FROM order_feed GROUP BY 1)
SELECT p.part, coalesce(c.n, 0) AS rows FROM p LEFT JOIN c USING (part)"""
