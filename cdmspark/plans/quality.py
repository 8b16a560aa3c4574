"""Data-quality rules as DataFrame aggregations.

Every rule result is ``(rule_id, error_count, row_count, error_rate)``. Row-level rules of one
table (not blank, range, date order) are fused into a single aggregation per table, so the
table is scanned once however many rules it has. Uniqueness and person-reference rules are
computed from pre-aggregated key counts, never from per-row windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import is_blank

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
])


def blank_value(df: DataFrame, column: str) -> Column:
    """Null, or for text only white space."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return is_blank(c)
    return c.isNull()


def with_rate(df: DataFrame) -> DataFrame:
    return df.select(
        "rule_id", F.col("error_count").cast("long").alias("error_count"),
        F.col("row_count").cast("long").alias("row_count"),
        F.try_divide(F.col("error_count").cast("double"), F.col("row_count")).alias("error_rate"))


def row_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rules whose error is a per-row condition, computed in one pass: ``[(rule_id, error)]``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}")
             for i, (_, cond) in enumerate(rules)]
    one = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(rid).alias("rule_id"), F.col(f"_r{i}").alias("error_count"))
        for i, (rid, _) in enumerate(rules)]))
    out = one.select(F.col("_rows").alias("row_count"), stack.alias("_x"))
    return with_rate(out.select("_x.rule_id", "_x.error_count", "row_count"))


def check_not_blank(df: DataFrame, columns: list[str], rule_ids: list[str] | None = None
                    ) -> DataFrame:
    ids = rule_ids or columns
    return row_rules(df, [(rid, blank_value(df, c)) for rid, c in zip(ids, columns)])


def check_unique(df: DataFrame, column: str, rule_id: str) -> DataFrame:
    """Rows that share their value with another row; nulls form one group (1, 1, 2 gives 2)."""
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.agg(F.sum("_n").alias("row_count"),
                     F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("error_count"))
    return with_rate(out.select(F.lit(rule_id).alias("rule_id"),
                                F.coalesce("error_count", F.lit(0)).alias("error_count"),
                                F.coalesce("row_count", F.lit(0)).alias("row_count")))


def check_range(df: DataFrame, run_year: int, ids=("year_of_birth", "month_of_birth",
                                                   "day_of_birth")) -> DataFrame:
    y, m, d = F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth")
    return row_rules(df, [(ids[0], y > run_year), (ids[1], ~m.between(1, 12)),
                          (ids[2], ~d.between(1, 31))])


def check_date_order(df: DataFrame, first: str, second: str, rule_id: str) -> DataFrame:
    """Rows where ``first`` is after ``second``; a null on either side passes."""
    return row_rules(df, [(rule_id, F.col(first) > F.col(second))])


def check_person_reference(df: DataFrame, people: DataFrame, column: str, people_column: str,
                           rule_id: str) -> DataFrame:
    """Rows whose person is null, blank, or absent from ``people``.

    The events are first counted per person, so the join to ``people`` is one row per distinct
    person, not per event.
    """
    per = df.groupBy(F.col(column).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    known = people.select(F.col(people_column).alias("_k")).distinct()
    j = per.join(known, per["_p"] == known["_k"], "left")
    err = F.when(blank_value(j, "_p") | F.col("_k").isNull(), F.col("_n")).otherwise(0)
    out = j.agg(F.sum("_n").alias("row_count"), F.sum(err).alias("error_count"))
    return with_rate(out.select(F.lit(rule_id).alias("rule_id"),
                                F.coalesce("error_count", F.lit(0)).alias("error_count"),
                                F.coalesce("row_count", F.lit(0)).alias("row_count")))


@dataclass(frozen=True)
class Rule:
    """One numbered rule: ``kind`` is blank, unique, range, order or person."""

    number: int
    table: str
    kind: str
    args: tuple[str, ...] = ()

    @property
    def rule_id(self) -> str:
        return f"DQ_{self.number:04d}"


def _events(t: str, visit: str, ident: str, start: str, source: str, numbers: tuple[int, ...],
            end: str | None = None) -> list[Rule]:
    """The rule pattern shared by the event tables."""
    nb_visit, nb_id, nb_date, nb_dt, nb_src, u, o, p = numbers
    rules = [Rule(nb_visit, t, "blank", (visit,)), Rule(nb_id, t, "blank", (ident,)),
             Rule(nb_date, t, "blank", (f"{start}:date",)), Rule(nb_dt, t, "blank", (start,)),
             Rule(nb_src, t, "blank", (source,)), Rule(u, t, "unique", (ident,)),
             Rule(p, t, "person")]
    if o and end:
        rules.append(Rule(o, t, "order", (start, end)))
    return rules


# The fifty numbered rules over the converted tables.
QUALITY_RULES: tuple[Rule, ...] = tuple(sorted([
    Rule(1, "person", "blank", ("person_source_value",)),
    Rule(2, "person", "unique", ("person_source_value",)),
    Rule(3, "person", "range", ("year_of_birth",)),
    Rule(4, "person", "range", ("month_of_birth",)),
    Rule(5, "person", "range", ("day_of_birth",)),
    Rule(6, "person", "blank", ("gender_source_value",)),
    Rule(7, "person", "order", ("birth_datetime", "death_datetime")),
    Rule(8, "visit_occurrence", "blank", ("visit_occurrence_id",)),
    Rule(9, "visit_occurrence", "unique", ("visit_occurrence_id",)),
    Rule(10, "visit_occurrence", "order", ("visit_start_datetime", "visit_end_datetime")),
    Rule(11, "visit_occurrence", "blank", ("visit_start_datetime:date",)),
    Rule(12, "visit_occurrence", "blank", ("visit_start_datetime",)),
    Rule(13, "visit_occurrence", "person"),
    Rule(14, "visit_occurrence", "blank", ("visit_source_value",)),
    *_events("condition_occurrence", "visit_occurrence_id", "condition_occurrence_id",
             "condition_start_datetime", "condition_source_value",
             (15, 19, 22, 23, 24, 20, 21, 25), "condition_end_datetime"),
    *_events("drug_exposure", "visit_occurrence_id", "drug_exposure_id",
             "drug_exposure_start_datetime", "drug_source_value",
             (16, 26, 29, 30, 32, 27, 28, 31), "drug_exposure_end_datetime"),
    *_events("measurement", "visit_occurrence_id", "measurement_id", "measurement_datetime",
             "measurement_source_value", (17, 33, 35, 36, 38, 34, 0, 37)),
    *_events("procedure_occurrence", "visit_occurrence_id", "procedure_occurrence_id",
             "procedure_datetime", "procedure_source_value", (18, 39, 41, 42, 44, 40, 0, 43)),
    Rule(45, "observation_period", "blank", ("observation_period_id",)),
    Rule(46, "observation_period", "unique", ("observation_period_id",)),
    Rule(47, "observation_period", "order", ("observation_period_start_date",
                                             "observation_period_end_date")),
    Rule(48, "observation_period", "blank", ("observation_period_start_date",)),
    Rule(49, "observation_period", "blank", ("observation_period_end_date",)),
    Rule(50, "observation_period", "person"),
], key=lambda r: r.number))


def _column(df: DataFrame, spec: str) -> tuple[DataFrame, str]:
    """``name`` or ``name:date`` (the date part of a time column)."""
    if spec.endswith(":date"):
        base = spec[:-5]
        name = f"_{base}_date"
        return df.withColumn(name, F.to_date(base)), name
    return df, spec


def run_quality_rules(tables: dict[str, DataFrame], run_year: int = 2024,
                      rules: tuple[Rule, ...] = QUALITY_RULES) -> DataFrame:
    """Every rule as one report, one row per rule id, in rule order."""
    person = tables["person"]
    parts: list[DataFrame] = []
    for table in dict.fromkeys(r.table for r in rules):
        df = tables[table]
        mine = [r for r in rules if r.table == table]
        row_level: list[tuple[str, Column]] = []
        for r in mine:
            if r.kind == "blank":
                df, c = _column(df, r.args[0])
                row_level.append((r.rule_id, blank_value(df, c)))
            elif r.kind == "range":
                c = F.col(r.args[0])
                cond = (c > run_year if r.args[0] == "year_of_birth"
                        else ~c.between(1, 12) if r.args[0] == "month_of_birth"
                        else ~c.between(1, 31))
                row_level.append((r.rule_id, cond))
            elif r.kind == "order":
                row_level.append((r.rule_id, F.col(r.args[0]) > F.col(r.args[1])))
        if row_level:
            parts.append(row_rules(df, row_level))
        for r in mine:
            if r.kind == "unique":
                parts.append(check_unique(df, r.args[0], r.rule_id))
            elif r.kind == "person":
                parts.append(check_person_reference(df, person, "person_id", "person_id",
                                                    r.rule_id))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_results(catalogue: DataFrame, results: DataFrame) -> DataFrame:
    """The catalogue with each rule's metrics replaced by its new result, if any; results for
    ids the catalogue lacks are ignored."""
    new = results.select(F.col("rule_id").alias("_id"), F.col("error_count").alias("_e"),
                         F.col("row_count").alias("_r"), F.col("error_rate").alias("_x"))
    j = catalogue.join(new, catalogue["rule_id"] == new["_id"], "left")
    hit = F.col("_id").isNotNull()
    return j.select("rule_id",
                    F.when(hit, F.col("_e")).otherwise(F.col("error_count")).alias("error_count"),
                    F.when(hit, F.col("_r")).otherwise(F.col("row_count")).alias("row_count"),
                    F.when(hit, F.col("_x")).otherwise(F.col("error_rate")).alias("error_rate"))
