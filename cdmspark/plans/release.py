"""Tables of a converted site for readers who must not recognise its patients.

Patients get new ids in a random order, and each patient's dates move back by a random number of days,
so that intervals stay. Both come from a hash with a secret that is made for one release and is no part
of it: who knows a patient's number can work out neither. Rows are numbered anew too, as their old ids
follow the order of the patient numbers.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ids import assign_dense_ids
from ..operators.lineage import materialize
from .site import IDS

MAX_DAYS = 365
PATIENT_ROWS = 10 ** 9  # ids that each patient has room for in a table
# Patient numbers, keys built with them, and the names of staff.
REMOVED = ("person_source_value", "visit_source_key", "provider_name")
OPEN_END = "2999-01-01"  # times from here on stand for "no end"


def patient_moves(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What a release needs to know of each ``person_id``: the new id, the days that dates move back,
    and for each table the first id of the patient's rows. Not part of the release."""
    secret = secrets.token_hex(32)

    def drawn(purpose: str) -> Column:
        return F.sha2(F.concat_ws(":", F.lit(secret), F.lit(purpose), "person_id"), 256)

    days = F.conv(F.substring(drawn("days"), 1, 12), 16, 10).cast("long") % MAX_DAYS + 1
    people = tables["person"].select("person_id", days.cast("int").alias("_days"),
                                     drawn("order").alias("_order"))
    moves = assign_dense_ids(people, ["_order"], "released_person_id").drop("_order")
    for table in sorted(set(IDS.values()) - {"person"}):
        first = tables[table].groupBy("person_id").agg(F.min(f"{table}_id").alias(f"_{table}"))
        moves = moves.join(first, "person_id", "left")
    return materialize(moves)


def moved_back(column: str, kind: str) -> Column:
    """A date or time moved by the patient's days. One that stands for an open end stays: moved, it
    would tell the number of days."""
    moved = (F.date_sub(column, F.col("_days")) if kind == "date"
             else F.col(column) - F.make_dt_interval("_days"))
    return F.when(F.col(column) >= F.lit(OPEN_END).cast(kind), F.col(column)).otherwise(moved)


def release_table(df: DataFrame, moves: DataFrame) -> DataFrame:
    """A table without patient numbers and names, with new ids and moved dates.

    A patient's rows must be numbered one after another, as conversions do; they keep their order.
    Parts of a birth date that does not exist can't be moved and become null. Free text stays as it is.
    Tables that are not about patients only lose the removed columns.
    """
    kept = df.drop(*REMOVED)
    if "person_id" not in df.columns:
        return kept
    new = {"person_id": F.col("released_person_id")}
    for column, table in IDS.items():
        if column in df.columns and column != "person_id":
            new[column] = (F.col("released_person_id") * PATIENT_ROWS + F.col(column)
                           - F.col(f"_{table}") + 1)
    new |= {c: moved_back(c, kind) for c, kind in df.dtypes if kind.startswith(("date", "timestamp"))}
    if "birth_datetime" in new:
        new |= {"year_of_birth": F.year(new["birth_datetime"]),
                "month_of_birth": F.month(new["birth_datetime"]),
                "day_of_birth": F.dayofmonth(new["birth_datetime"])}
    return (kept.join(moves, "person_id")
            .select(*[new.get(c, F.col(c)).alias(c) for c in kept.columns]))


def seconds(time: str) -> Column:
    """Seconds since 1970 of a time without a zone."""
    return (F.datediff(time, F.lit("1970-01-01")).cast("long") * 86400 + F.hour(time) * 3600
            + F.minute(time) * 60 + F.second(time))


def visit_intervals(visits: DataFrame) -> DataFrame:
    """For each visit, the days since the patient's first one and its length in seconds."""
    first = visits.groupBy("person_id").agg(F.to_date(F.min("visit_start_datetime")).alias("_first"))
    return visits.join(first, "person_id").select(
        F.col("person_id").alias("released_person_id"), "visit_concept_id",
        F.datediff(F.to_date("visit_start_datetime"), "_first").alias("days_since_first"),
        (seconds("visit_end_datetime") - seconds("visit_start_datetime")).alias("stay_seconds"))
