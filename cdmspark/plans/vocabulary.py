"""Vocabulary jobs: dated maps from local codes to standard concepts, and unit concepts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import concepts as C
from ..functions import open_end, open_start, parse_day
from ..operators.ids import assign_dense_ids
from ..operators.mapping import (dot_free_vocabulary, longest_prefix_match, resolve_unit,
                                 unit_vocabulary)
from ..profiles import WAREHOUSE, Profile


def validity(from_col: str, to_col: str) -> tuple:
    """Validity bounds from ``yyyyMMdd`` text: missing or bad start 1900-01-01, end 2099-12-31."""
    return open_start(parse_day(from_col)), open_end(parse_day(to_col))


def build_local_kcd(diagnosis_codes: DataFrame, concepts: DataFrame,
                    profile: Profile = WAREHOUSE) -> DataFrame:
    """Map each distinct diagnosis-master row to the KCD7 concept of its longest dot-free prefix."""
    master = diagnosis_codes.distinct().where(~F.col("DIAGCODE").eqNullSafe(F.lit("Q")))
    match = longest_prefix_match(master.select("DIAGCODE"), dot_free_vocabulary(concepts, "KCD7"),
                                 code="DIAGCODE", delimiter=profile.kcd_delimiter)
    names = concepts.select(F.col("concept_id").alias("_n_id"), "concept_name")
    vf, vt = validity("FROMDATE", "TODATE")
    out = master.join(match, "DIAGCODE", "left")
    out = out.join(names, out["concept_id"] == names["_n_id"], "left")
    return out.select(
        F.col("DIAGCODE").alias("diagcode"), vf.alias("valid_from"), vt.alias("valid_to"),
        "matched_code", F.col("concept_id").cast("long").alias("concept_id"), "concept_name",
        F.col("KCDVERSION").alias("kcd_version"),
    )


def preferred_concept(concepts: DataFrame, vocabularies=("EDI", "KDC")) -> DataFrame:
    """One concept per code: the greatest vocabulary id (KDC over EDI), then the lowest id."""
    c = concepts.where(F.col("vocabulary_id").isin(*vocabularies))
    rank = F.struct(F.col("vocabulary_id"), -F.col("concept_id"))
    best = F.max_by(F.struct("concept_id", "vocabulary_id"), rank)
    return (c.groupBy("concept_code")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("candidates"))
            .select("concept_code", F.col("_b.concept_id").alias("concept_id"),
                    F.col("_b.vocabulary_id").alias("vocabulary_id"), "candidates"))


def build_local_edi(fee_codes: DataFrame, concepts: DataFrame) -> DataFrame:
    """Dated map from local order code to billing (EDI) code and preferred concept.

    One row per (order code, start date): a mapped row wins, then the greater billing code.
    Unmapped codes keep concept 0.
    """
    vf, vt = validity("FROMDATE", "TODATE")
    fees = fee_codes.where(F.col("SUGACODE").isNotNull()).select(
        F.col("SUGACODE").alias("order_code"), vf.alias("valid_from"), vt.alias("valid_to"),
        F.col("INSEDICODE").alias("edi_code"), F.col("ORDNAME").alias("order_name"))
    pref = preferred_concept(concepts).select(F.col("concept_code").alias("_pc_code"),
                                              "concept_id", "vocabulary_id")
    m = fees.join(pref, fees["edi_code"] == pref["_pc_code"], "left").drop("_pc_code")
    m = m.withColumn("concept_id", F.coalesce("concept_id", F.lit(0)).cast("long"))
    rank = F.struct((F.col("concept_id") != 0), F.col("edi_code").isNotNull(), F.col("edi_code"),
                    -F.datediff("valid_to", F.lit("1900-01-01")), F.col("order_name"))
    best = F.max_by(F.struct("valid_to", "edi_code", "concept_id", "vocabulary_id", "order_name"),
                    rank)
    return (m.groupBy("order_code", "valid_from").agg(best.alias("_b"))
            .select("order_code", "valid_from", "_b.valid_to", "_b.edi_code", "_b.concept_id",
                    "_b.vocabulary_id", "_b.order_name"))


def unit_resolution(units: DataFrame, unit_col: str, concepts: DataFrame) -> DataFrame:
    """Distinct non-null unit spellings with their concept and how it was found."""
    distinct_units = units.select(F.col(unit_col).alias("unit")).where(F.col("unit").isNotNull())
    counted = distinct_units.groupBy("unit").agg(F.count(F.lit(1)).alias("rows"))
    return resolve_unit(counted, "unit", concepts, out_col="concept_id", how_col="how")


def build_unit_synonyms(concepts: DataFrame) -> DataFrame:
    """Spelling-to-concept pairs of standard unit concepts, with the concept's name."""
    u = concepts.where((F.col("vocabulary_id") == "UCUM") & F.col("synonyms").isNotNull())
    return (u.select("concept_id", "concept_name",
                     F.explode("synonyms").alias("concept_synonym_name"))
            .where(F.col("concept_synonym_name").isNotNull())
            .distinct())


def mint_unit_concepts(unmapped_units: DataFrame, concepts: DataFrame,
                       unit_col: str = "unit") -> DataFrame:
    """New local unit concepts, numbered after the highest existing local id, in unit order.

    Units that already exist as local unit concepts are not minted again, so a rerun against
    the extended vocabulary adds nothing.
    """
    existing = concepts.where((F.col("vocabulary_id") == "Local") & (F.col("domain_id") == "Unit"))
    todo = (unmapped_units.select(F.col(unit_col).alias("unit")).where(F.col("unit").isNotNull())
            .distinct()
            .join(existing.select(F.col("concept_code").alias("unit")), "unit", "left_anti"))
    base = (concepts.where(F.col("concept_id") >= C.LOCAL_CONCEPT_START)
            .select(F.coalesce(F.max("concept_id") + 1, F.lit(C.LOCAL_CONCEPT_START)))
            .scalar())
    numbered = assign_dense_ids(todo, [F.col("unit").asc()], "_n")
    return numbered.select(
        (base + F.col("_n") - 1).cast("long").alias("concept_id"),
        F.col("unit").alias("concept_name"), F.col("unit").alias("concept_code"),
        F.lit("Local").alias("vocabulary_id"), F.lit("Unit").alias("domain_id"),
        F.lit("1970-01-01").cast("date").alias("valid_start_date"),
        F.lit("2099-12-31").cast("date").alias("valid_end_date"),
    )


def unit_mapping_rate(resolution: DataFrame) -> DataFrame:
    """Distinct units and the share mapped by code, and by code or synonym."""
    agg = resolution.agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("how") == "code").alias("by_code"),
        F.count_if(F.col("how").isin("code", "synonym")).alias("with_synonyms"),
    )
    return agg.select(
        "units", "by_code", "with_synonyms",
        F.round(F.try_divide(F.col("by_code"), F.col("units")), 3).cast("double").alias("rate_code"),
        F.round(F.try_divide(F.col("with_synonyms"), F.col("units")), 3).cast("double")
        .alias("rate_synonyms"),
    )


def drug_atc(drug_list: DataFrame, atc_index: DataFrame) -> DataFrame:
    """Add ATC class names to the national drug list (left join on the ATC code)."""
    idx = atc_index.select(F.col("atc_code").alias("_atc"), F.col("atc_name"))
    return drug_list.join(idx, drug_list["atc_code"] == idx["_atc"], "left").drop("_atc")


def extend_atc_index(atc_index: DataFrame, additions: DataFrame) -> DataFrame:
    """Append ATC codes missing from the index; codes already present are not added again."""
    new = additions.join(atc_index.select("atc_code"), "atc_code", "left_anti")
    return atc_index.unionByName(new.select(*atc_index.columns))


def attach_atc(mapping: DataFrame, drug_list: DataFrame, edi_col: str = "edi_code") -> DataFrame:
    """Match a billing code to the drug list's standard code without its first three and last
    characters, adding the drug's ATC code."""
    core = F.expr("substring(standard_code, 4, length(standard_code) - 4)")
    dl = (drug_list.select(core.alias("_core"), F.col("atc_code"))
          .groupBy("_core").agg(F.min("atc_code").alias("atc_code")))
    return mapping.join(dl, mapping[edi_col] == dl["_core"], "left").drop("_core")


__all__ = ["attach_atc", "build_local_edi", "build_local_kcd", "build_unit_synonyms", "drug_atc",
           "extend_atc_index", "mint_unit_concepts", "preferred_concept", "unit_mapping_rate",
           "unit_resolution", "unit_vocabulary", "validity"]


def _preferred_lookup(concepts: DataFrame) -> DataFrame:
    return preferred_concept(concepts).select(F.col("concept_code").alias("_pc_code"),
                                              "concept_id", "vocabulary_id")


def _with_concept(df: DataFrame, concepts: DataFrame, edi_col: str = "edi_code") -> DataFrame:
    pref = _preferred_lookup(concepts)
    out = df.join(pref, df[edi_col] == pref["_pc_code"], "left").drop("_pc_code")
    return out.withColumn("concept_id", F.coalesce("concept_id", F.lit(0)).cast("long"))


def build_drug_edi(drug_master: DataFrame, concepts: DataFrame,
                   drug_list: DataFrame | None = None) -> DataFrame:
    """Dated drug map from a drug master that already holds billing codes.

    ``drug_master``: ``order_code``, ``edi_code``, ``valid_from``, ``valid_to`` (dates, null
    open), ``order_name``. One row per code and start date, a mapped row winning, with the
    preferred concept; ``drug_list`` adds ATC codes by the billing code's core digits.
    """
    m = drug_master.select("order_code", F.col("valid_from").alias("_f"),
                           F.col("valid_to").alias("_t"), "edi_code", "order_name")
    m = m.select("order_code", open_start("_f").alias("valid_from"),
                 open_end("_t").alias("valid_to"), "edi_code", "order_name")
    m = _with_concept(m, concepts)
    rank = F.struct(F.col("concept_id") != 0, F.col("edi_code").isNotNull(), "edi_code",
                    F.col("order_name"))
    best = F.max_by(F.struct("valid_to", "edi_code", "concept_id", "vocabulary_id",
                             "order_name"), rank)
    out = (m.groupBy("order_code", "valid_from").agg(best.alias("_b"))
           .select("order_code", "valid_from", "_b.*"))
    return attach_atc(out, drug_list) if drug_list is not None else out


def fee_periods(fee_codes: DataFrame) -> DataFrame:
    """The fee master as ``order_code``, ``edi_code``, ``valid_from`` and ``valid_to``."""
    valid_from, valid_to = validity("FROMDATE", "TODATE")
    return fee_codes.select(F.col("SUGACODE").alias("order_code"),
                            F.col("INSEDICODE").alias("edi_code"),
                            valid_from.alias("valid_from"), valid_to.alias("valid_to"))


def build_measurement_edi(tests: DataFrame, fees: DataFrame, concepts: DataFrame) -> DataFrame:
    """Dated map per test, specimen and hospital to billing code and concept.

    ``tests``: ``hospital``, ``test_code``, ``specimen``, ``valid_from``, ``valid_to``;
    ``fees``: ``order_code``, ``edi_code``, ``valid_from``, ``valid_to``. A test joins the fee
    versions of its code; the period is the fee's where it has one (fee dates win), else the
    test's, else open. Tests without a fee row keep a null billing code and concept 0.
    """
    f = fees.select(F.col("order_code").alias("_fc"), "edi_code",
                    F.col("valid_from").alias("_ff"), F.col("valid_to").alias("_ft"))
    j = tests.join(f, tests["test_code"] == f["_fc"], "left")
    out = j.select("hospital", "test_code", "specimen",
                   open_start(F.coalesce("_ff", "valid_from")).alias("valid_from"),
                   open_end(F.coalesce("_ft", "valid_to")).alias("valid_to"), "edi_code")
    return _with_concept(out.distinct(), concepts)


def build_procedure_edi(orders: DataFrame, fees: DataFrame, concepts: DataFrame) -> DataFrame:
    """Dated procedure map where the order version starts inside the fee period.

    ``orders``: ``order_code``, ``valid_from``, ``valid_to``, ``order_name``; ``fees`` as in
    :func:`build_measurement_edi`. The order version's own dates win; exact repeats drop.
    """
    o = orders.select("order_code", open_start("valid_from").alias("valid_from"),
                      open_end("valid_to").alias("valid_to"), "order_name")
    f = fees.select(F.col("order_code").alias("_fc"), "edi_code",
                    open_start("valid_from").alias("_ff"), open_end("valid_to").alias("_ft"))
    cond = ((o["order_code"] == f["_fc"]) & (o["valid_from"] >= f["_ff"])
            & (o["valid_from"] <= f["_ft"]))
    j = o.join(f, cond, "inner").select("order_code", "valid_from", "valid_to", "edi_code",
                                        "order_name")
    return _with_concept(j.distinct(), concepts)
