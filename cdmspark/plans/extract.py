"""Roster extracts: the converted tables restricted to a list of patient numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import pad_left


def roster_people(roster: DataFrame, person: DataFrame, number_col: str = "patno") -> DataFrame:
    """``person_id`` of the roster's patients: numbers are zero-padded to eight characters and
    matched exactly to ``person_source_value``."""
    r = roster.select(pad_left(F.col(number_col), 8).alias("person_source_value")).distinct()
    return person.join(r, "person_source_value", "left_semi").select("person_id")


def roster_extract(tables: dict[str, DataFrame], people: DataFrame) -> dict[str, DataFrame]:
    """Each table's rows whose ``person_id`` is on the roster (a semi-join, no fan-out)."""
    return {name: df.join(people, "person_id", "left_semi") for name, df in tables.items()}
