"""Landing the raw extracts: null tokens, quarantine of unusable rows, and the order split.

Each pass reads a source once per output it writes; the statistics are gathered with
``DataFrame.observe`` during the write itself, so no separate counting scan is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions import is_null_token, parse_compact_time
from .tables import MAIN_TIME


def clean_tokens(df: DataFrame) -> tuple[DataFrame, list]:
    """Null-token cells become null; returns the frame and the per-row token-count column."""
    tokens = [F.when(is_null_token(F.col(c)), 1).otherwise(0) for c in df.columns]
    count = tokens[0]
    for t in tokens[1:]:
        count = count + t
    cleaned = df.select(*[F.when(is_null_token(F.col(c)), F.lit(None).cast("string"))
                          .otherwise(F.col(c)).alias(c) for c in df.columns],
                        count.alias("_tokens"))
    return cleaned, count


def quarantine_reason(table: str) -> F.Column:
    """Why a cleaned row is unusable, or null when it is usable."""
    reason = F.when(F.col("PATNO").isNull(), F.lit("missing PATNO"))
    main = MAIN_TIME.get(table)
    if main:
        reason = reason.when(parse_compact_time(main).isNull(), F.lit(f"unparsable {main}"))
    return reason


def ingest_table(df: DataFrame, table: str, kept_path: str, quarantine_path: str) -> dict:
    """Write usable rows (source columns, source order) and quarantined rows (plus ``reason``);
    both outputs are overwritten. Returns the row and token counts."""
    cleaned, _ = clean_tokens(df)
    tagged = cleaned.withColumn("reason", quarantine_reason(table))
    obs = Observation(f"ingest_{table}")
    observed = tagged.observe(obs, F.count(F.lit(1)).alias("rows_read"),
                              F.count_if(F.col("reason").isNull()).alias("rows_kept"),
                              F.coalesce(F.sum("_tokens"), F.lit(0)).alias("null_tokens"))
    observed.where(F.col("reason").isNull()).select(*df.columns) \
        .write.mode("overwrite").parquet(kept_path)
    stats = obs.get
    tagged.where(F.col("reason").isNotNull()).select(*df.columns, "reason") \
        .write.mode("overwrite").parquet(quarantine_path)
    return {"table_name": table, "rows_read": stats["rows_read"],
            "rows_kept": stats["rows_kept"],
            "rows_quarantined": stats["rows_read"] - stats["rows_kept"],
            "null_tokens": stats["null_tokens"]}


def order_part(c: str = "ORDTABFG") -> F.Column:
    """Folder of an order by its class, compared exactly: drug, exam, or other (null too)."""
    tab = F.col(c)
    return (F.when(tab == "MED", F.lit("drug")).when(tab == "EXM", F.lit("exam"))
            .otherwise(F.lit("other")))


def split_orders(orders: DataFrame, path: str) -> dict[str, int]:
    """Write the order feed into ``part=drug|exam|other`` folders in one pass, overwriting."""
    obs = Observation("split_orders")
    parted = orders.withColumn("part", order_part())
    observed = parted.observe(obs, *[F.count_if(F.col("part") == p).alias(p)
                                     for p in ("drug", "exam", "other")])
    observed.write.mode("overwrite").partitionBy("part").parquet(path)
    return dict(obs.get)
