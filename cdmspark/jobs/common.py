"""Shared plumbing of the jobs: sources, the site's tables, and where written tables go."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..operators.lineage import shared_dir
from ..plans.site import SiteTables
from ..profiles import WAREHOUSE, Profile
from ..sources.tables import Sources

SIDE_BY_SIDE = 4  # hospitals or tables worked on at a time


def sources(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def site(spark: SparkSession, root: str, cohort: str | None = None,
         profile: Profile = WAREHOUSE) -> SiteTables:
    """The standardized tables of one site; ``cohort`` overrides the profile's prefix."""
    if cohort is not None:
        profile = profile.with_cohort(cohort)
    return SiteTables.at(spark, root, profile)


def output_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for the tables of ``job`` under the shared folder.

    It stays when the application ends. ``fresh`` adds a run-unique level, for outputs that must
    not see an earlier run's files.
    """
    base = f"{shared_dir(spark)}/cdmspark/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def source_dir(spark: SparkSession, job: str, root: str) -> str:
    """Folder for the tables of ``job`` made from the extracts under ``root``; a later application
    finds it again, and another source has its own."""
    tag = hashlib.md5(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_dir(spark, job)}/{tag}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete Parquet table is readable at ``path`` (any file system)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def side_by_side(work: Callable, items: Iterable) -> list:
    """``work`` for each item, a few at a time: the jobs of one table are short at their end, when few
    tasks are left, and then leave room for another's."""
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return list(pool.map(work, items))


def one_row_union(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
