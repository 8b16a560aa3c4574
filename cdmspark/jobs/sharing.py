"""Sharing converted tables: pooling several hospitals, and releasing a site to outside researchers."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ..plans.pooling import count_links, pooled_tables
from ..plans.release import patient_moves, release_table, visit_intervals
from ..plans.site import CONVERTED_TABLES, SiteTables
from ..profiles import WAREHOUSE, Profile
from ..sources.sinks import read_partition, write_partition, write_version
from .common import SIDE_BY_SIDE, side_by_side, source_dir
from .conversion import COHORT, convert, convert_site, converted_dir


def converted_tables(spark: SparkSession, root: str, profile: Profile) -> dict[str, DataFrame]:
    """The tables that a conversion of the extracts under ``root`` has written."""
    base = converted_dir(spark, root)
    return {name: read_partition(spark, f"{base}/{name}", profile.site, profile.cohort)
            for name in CONVERTED_TABLES}


def pool_sites(spark: SparkSession, roots: Mapping[str, str], target: str,
               cohort: str = COHORT) -> DataFrame:
    """Convert each hospital in ``roots`` (name to folder of extracts) and pool their tables.

    The pooled tables are written under ``target``, each row with its ``site``. Afterwards all references
    are followed; one that leads nowhere is an error. Returns the rows of each table and site, and how
    many name a pooled visit of the same site and patient (null for tables without visits).
    """
    def converted(name: str) -> dict[str, DataFrame]:
        profile = replace(WAREHOUSE, site=name, cohort_prefix=cohort)
        convert(spark, SiteTables.at(spark, roots[name], profile), converted_dir(spark, roots[name]))
        return converted_tables(spark, roots[name], profile)

    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        sites = dict(zip(roots, pool.map(converted, roots)))
        tables = pooled_tables(sites)
        written = dict(zip(tables, pool.map(
            lambda name: write_version(tables[name], f"{target}/{name}"), tables)))
        found = dict(zip(written, pool.map(lambda name: count_links(written, name).collect(), written)))
    broken = [f"{name}.{column} ({row.site})" for name, rows in found.items() for row in rows
              for column, lost in row.broken.items() if lost]
    if broken:
        raise ValueError(f"references to rows that do not exist: {', '.join(broken)}")
    counts = []
    for name, rows in found.items():
        by_site = {row.site: (row.rows, row.linked_rows) for row in rows}
        none = (0, 0 if "visit_occurrence_id" in written[name].columns else None)
        counts += [(name, site, *by_site.get(site, none)) for site in roots]
    return spark.createDataFrame(counts, "table_name string, site string, rows bigint, linked_rows bigint")


def release_site(spark: SparkSession, root: str, cohort: str = COHORT) -> DataFrame:
    """Convert the site and write every table in a form for researchers outside the hospital.

    The released tables lie apart from the site's own, under the shared folder's ``released``. Each
    release draws new patient ids and numbers of days. Returns the intervals of the released visits.
    """
    convert_site(spark, root, cohort)
    profile = WAREHOUSE.with_cohort(cohort)
    tables, target = converted_tables(spark, root, profile), source_dir(spark, "released", root)
    moves = patient_moves(tables)
    released = dict(zip(tables, side_by_side(
        lambda name: write_partition(release_table(tables[name], moves), f"{target}/{name}",
                                     profile.site, profile.cohort), tables)))
    return visit_intervals(released["visit_occurrence"])
