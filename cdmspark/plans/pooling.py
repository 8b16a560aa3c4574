"""Pooling the converted tables of several hospitals into one dataset.

Every hospital numbers its rows from one. In the pooled tables each has a range of ids of its own:
row 17 of the third hospital is 2000000000017. References move along, so nothing is looked up, and a
hospital that is added at the end changes no id of the others. Concept ids mean the same everywhere.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .site import CONVERTED_TABLES, IDS

SITE_IDS = 10 ** 12  # ids that each hospital has room for

# The table that each id column of a converted table refers to.
REFERENCES = IDS | {"care_site_id": "care_site", "provider_id": "provider"}


def row_ids(df: DataFrame) -> list[str]:
    """Columns that number the rows of one hospital's tables."""
    return [c for c, kind in df.dtypes
            if kind == "bigint" and c.endswith("_id") and not c.endswith("concept_id")]


def pool(parts: Mapping[str, DataFrame]) -> DataFrame:
    """One table from those of the hospitals in ``parts``, with the column ``site`` in front."""
    return reduce(DataFrame.unionByName, [
        df.withColumns({c: F.col(c) + number * SITE_IDS for c in row_ids(df)})
        .select(F.lit(site).alias("site"), "*") for number, (site, df) in enumerate(parts.items())])


def references(df: DataFrame, name: str) -> dict[str, str]:
    """The id columns of the table ``name`` that refer to other rows, with the table they are in."""
    return {c: t for c, t in REFERENCES.items() if c in df.columns and c != f"{name}_id"}


def count_links(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """For each site, the rows of a pooled table and how many of its references lead nowhere.

    Columns: ``site``, ``rows``, ``linked_rows`` (rows of which the visit is one of the same site
    and patient; null for tables without visits) and ``broken``, a map from column to count.
    """
    df = tables[name]
    checked, broken = df, []
    for column, table in references(df, name).items():
        known = tables[table].select(F.col("site").alias("_site"), F.col(f"{table}_id").alias("_id"),
                                     F.lit(True).alias(f"_{column}"))
        checked = checked.join(known, (F.col("site") == F.col("_site")) & (F.col(column) == F.col("_id")),
                               "left").drop("_site", "_id")
        lost = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        broken += [F.lit(column), F.count_if(lost)]
    linked = F.lit(None).cast("long")
    if "visit_occurrence_id" in df.columns:
        visits = tables["visit_occurrence"].select(
            F.col("site").alias("_site"), F.col("person_id").alias("_person"),
            F.col("visit_occurrence_id").alias("_visit"))
        checked = checked.join(visits, (F.col("site") == F.col("_site"))
                               & (F.col("person_id") == F.col("_person"))
                               & (F.col("visit_occurrence_id") == F.col("_visit")), "left")
        linked = F.count("_visit")
    kind = "map<string,bigint>"
    return checked.groupBy("site").agg(
        F.count(F.lit(1)).alias("rows"), linked.alias("linked_rows"),
        (F.create_map(*broken) if broken else F.create_map()).cast(kind).alias("broken"))


def pooled_tables(sites: Mapping[str, Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """Every converted table, pooled from ``sites``: the tables of each hospital by name."""
    return {name: pool({site: tables[name] for site, tables in sites.items()})
            for name in CONVERTED_TABLES}
