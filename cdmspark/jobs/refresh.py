"""Bringing a converted site up to date with a later delivery of extracts.

No rule of the conversion looks from one patient to another. So only the patients that the
delivery concerns are converted again, from all that was ever delivered about them, and their rows
replace the stored ones. The other patients' rows are copied as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lineage import materialize
from ..plans.site import CONVERTED_TABLES, IDS, MASTER_TABLES, SiteTables
from ..profiles import WAREHOUSE
from ..sources.sinks import read_note, read_partition, write_note, write_partition
from ..sources.tables import MAIN_TIME, SOURCE_COLUMNS, Deliveries, Sources
from .common import side_by_side
from .conversion import COHORT, converted_dir, progress_path, write_funnel


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of the two tables has, or that it has more often."""
    return old.exceptAll(new).union(new.exceptAll(old))


def same_masters(old: Sources, new: Sources) -> bool:
    return all(changes(old.table(name), new.table(name)).isEmpty()
               for name in (*SOURCE_COLUMNS, "concepts") if name not in MAIN_TIME)


def concerned_patients(old: Sources, new: Sources) -> DataFrame:
    """Patients (``PATNO``) with events in the new delivery or a changed row of their own."""
    found = [new.table(name).select("PATNO") for name in MAIN_TIME if name != "patients"]
    found.append(changes(old.patients, new.patients).select("PATNO"))
    return materialize(reduce(DataFrame.union, found).where("PATNO is not null").distinct())


def refresh_site(spark: SparkSession, root: str, delivery: str, cohort: str = COHORT) -> DataFrame:
    """Add the extracts under ``delivery`` to the site that was converted from ``root``.

    Afterwards the stored tables hold what a conversion of all deliveries together gives, apart
    from the numbering: patients converted again get ids above the stored ones. A delivery holds
    new event rows and the complete patients and masters; when a code master, the departments,
    the staff or the vocabulary have changed, every patient is converted again. Deliveries are
    told apart by their folders, which later refreshes read again. One that is already in changes
    nothing; one whose refresh was stopped is taken up by a rerun. Converting the site anew starts
    from ``root`` alone.

    Returns each table's rows before and after.
    """
    profile, base = WAREHOUSE.with_cohort(cohort), converted_dir(spark, root)
    note = progress_path(base, profile)
    progress = read_note(spark, note)
    if progress is None or not progress["complete"]:
        raise ValueError(f"the extracts under {root} have not been converted for this cohort")

    def stored(name: str) -> DataFrame:
        return read_partition(spark, f"{base}/{name}", profile.site, profile.cohort)

    before = {name: stored(name).count() for name in CONVERTED_TABLES}
    after = dict(before)
    if delivery not in progress["deliveries"]:
        roots = [root, *progress["deliveries"], delivery]
        old, new = Sources(spark, roots[-2]), Sources(spark, delivery)
        patients = concerned_patients(old, new) if same_masters(old, new) else None
        site = SiteTables(Deliveries(spark, roots, patients), profile)
        last = {}
        if patients is not None:
            site.__dict__.update({name: stored(name) for name in MASTER_TABLES})
            last = {column: stored(table).agg(F.max(f"{table}_id")).first()[0] or 0
                    for column, table in IDS.items()}
        # Every new row is computed before the first stored table is replaced.
        site.events()
        fresh = {name: site.table(name) for name in CONVERTED_TABLES
                 if patients is None or name not in MASTER_TABLES}

        def replace(name: str) -> None:
            rows = fresh[name]
            steps = [("converted again", rows.count())]
            rows = rows.withColumns({c: F.col(c) + n for c, n in last.items() if c in rows.columns})
            if patients is not None:
                own = patients.withColumnRenamed("PATNO", "person_source_value")
                rows = rows.unionByName(stored(name).join(own, "person_source_value", "left_anti"))
            write_partition(rows, f"{base}/{name}", profile.site, profile.cohort)
            after[name] = stored(name).count()
            write_funnel(spark, base, name, [*steps, ("written", after[name])], profile)

        side_by_side(replace, fresh)
        progress["deliveries"].append(delivery)
        write_note(spark, note, progress)
    return spark.createDataFrame([(name, before[name], after[name]) for name in CONVERTED_TABLES],
                                 "table_name string, rows_before bigint, rows bigint")
