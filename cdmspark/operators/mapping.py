"""Code mapping joins: dated code maps, longest-prefix vocabulary match, unit resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_stem

MODES = ("keep_unknown", "strict", "ignore_dates", "keep_all")


def effective_code_join(events: DataFrame, mapping: DataFrame, *, event_code: str,
                        event_date: Column, map_code: str = "order_code",
                        valid_from: str = "valid_from", valid_to: str = "valid_to",
                        payload: tuple[str, ...] = ("edi_code", "concept_id"),
                        mode: str = "keep_unknown") -> DataFrame:
    """Attach the mapping version whose closed period contains the event date.

    Modes, for a code absent from the mapping / a known code with no covering version:
    ``keep_unknown`` keeps it once with nulls / drops it; ``strict`` drops both; ``keep_all``
    keeps both once with nulls; ``ignore_dates`` keeps unknown codes and gives known codes one
    row per version whatever the date. Overlapping versions give one row each. Adds
    ``map_valid_from`` and the ``payload`` columns.

    The mapping is a code master: small, and not growing with the events, so Spark broadcasts
    it when its estimated size is under the broadcast threshold. Events with a null code match
    nothing and count as having an unknown one.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    m = mapping.select(F.col(map_code).alias("_m_code"),
                       F.col(valid_from).alias("map_valid_from"),
                       F.col(valid_to).alias("_m_to"),
                       *[F.col(p) for p in payload])
    ev = events.withColumn("_m_at", event_date)
    at = F.col("_m_at")
    same = ev[event_code] == m["_m_code"]
    covers = (at >= F.col("map_valid_from")) & (at <= F.col("_m_to"))
    if mode == "keep_all":
        out = ev.join(m, same & covers, "left")
    elif mode == "strict":
        out = ev.join(m, same & covers)
    else:
        out = ev.join(m, same, "left")
        if mode == "keep_unknown":
            out = out.where(F.col("_m_code").isNull() | covers)
    return out.drop("_m_code", "_m_to", "_m_at")


def dot_free_vocabulary(concepts: DataFrame, vocabulary_id: str = "KCD7") -> DataFrame:
    """Distinct dot-free codes of one vocabulary, each with its lowest concept id."""
    return (concepts.where(F.col("vocabulary_id") == vocabulary_id)
            .select(F.replace(F.col("concept_code"), F.lit("."), F.lit("")).alias("candidate"),
                    "concept_id")
            .groupBy("candidate").agg(F.min("concept_id").alias("concept_id")))


def longest_prefix_match(codes: DataFrame, candidates: DataFrame, *, code: str,
                         delimiter: str = "-") -> DataFrame:
    """Match each distinct code to the candidate equal to its longest prefix.

    The code is cut at ``delimiter`` and stripped of dots (``stem``); each prefix of the stem is
    one row, equi-joined to the candidates, and the longest hit wins. Unmatched codes stay with
    null ``matched_code`` and ``concept_id``; an empty stem matches nothing.
    """
    stems = (codes.select(F.col(code).alias("_code")).where(F.col("_code").isNotNull())
             .distinct().withColumn("stem", code_stem(F.col("_code"), delimiter)))
    prefixes = (stems.where(F.length("stem") > 0)
                .select("_code", "stem",
                        F.explode(F.sequence(F.lit(1), F.length("stem"))).alias("_len"))
                .withColumn("_prefix", F.expr("substring(stem, 1, _len)")))
    hits = prefixes.join(candidates, prefixes["_prefix"] == candidates["candidate"])
    best = (hits.groupBy("_code")
            .agg(F.max_by(F.struct(F.col("candidate").alias("matched_code"), "concept_id"),
                          F.col("_len")).alias("_best")))
    return (stems.join(best, "_code", "left")
            .select(F.col("_code").alias(code), "stem",
                    F.col("_best.matched_code").alias("matched_code"),
                    F.col("_best.concept_id").alias("concept_id")))


def unit_vocabulary(concepts: DataFrame, vocabulary_id: str = "UCUM") -> tuple[DataFrame, DataFrame]:
    """Unit lookups: (code -> lowest concept id) and (synonym -> lowest concept id)."""
    units = concepts.where(F.col("vocabulary_id") == vocabulary_id)
    by_code = (units.groupBy(F.col("concept_code").alias("_u"))
               .agg(F.min("concept_id").alias("_code_concept")))
    by_syn = (units.select(F.explode("synonyms").alias("_u"), "concept_id")
              .where(F.col("_u").isNotNull())
              .groupBy("_u").agg(F.min("concept_id").alias("_syn_concept")))
    return by_code, by_syn


def resolve_unit(df: DataFrame, unit_col: str, concepts: DataFrame,
                 out_col: str = "unit_concept_id", how_col: str | None = None) -> DataFrame:
    """Exact, case-sensitive unit code first, then a synonym (lowest id), else 0."""
    by_code, by_syn = unit_vocabulary(concepts)
    out = (df.join(by_code, df[unit_col] == by_code["_u"], "left").drop("_u")
           .join(by_syn, F.col(unit_col) == by_syn["_u"], "left").drop("_u"))
    out = out.withColumn(out_col, F.coalesce("_code_concept", "_syn_concept", F.lit(0)).cast("long"))
    if how_col:
        out = out.withColumn(how_col, F.when(F.col("_code_concept").isNotNull(), F.lit("code"))
                             .when(F.col("_syn_concept").isNotNull(), F.lit("synonym"))
                             .otherwise(F.lit("none")))
    return out.drop("_code_concept", "_syn_concept")
