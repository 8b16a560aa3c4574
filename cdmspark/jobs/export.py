"""Export of a converted site for researchers who work outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.lineage import materialize
from ..plans.names import used_concepts, with_concept_names
from ..profiles import WAREHOUSE
from ..sources.sinks import read_partition, read_written_csv, write_csv
from .common import side_by_side, source_dir, sources
from .conversion import COHORT, convert_site, converted_dir

# What the rows of each exported table are sorted by: patient and start, or the source code.
SORTED_BY = {
    "care_site": ("care_site_source_value",),
    "provider": ("provider_source_value",),
    "person": ("person_source_value",),
    "visit_occurrence": ("person_source_value", "visit_start_datetime"),
    "visit_detail": ("person_source_value", "visit_detail_start_datetime"),
    "local_kcd": ("diagcode",),
    "local_edi": ("order_code",),
    "condition_occurrence": ("person_source_value", "condition_start_datetime"),
    "drug_exposure": ("person_source_value", "drug_exposure_start_datetime"),
    "measurement": ("person_source_value", "measurement_datetime"),
    "procedure_occurrence": ("person_source_value", "procedure_datetime"),
    "observation_period": ("person_source_value", "observation_period_start_date"),
}


def export_site_tables(spark: SparkSession, root: str, cohort: str = COHORT) -> DataFrame:
    """Convert the site and write every table as sorted CSV with concept names.

    The files lie in one folder a table, under the shared folder's ``export``; a rerun replaces
    them. Returns the number of records read back from each table's files.
    """
    convert_site(spark, root, cohort)
    profile, target = WAREHOUSE.with_cohort(cohort), source_dir(spark, "export", root)
    tables = {name: read_partition(spark, f"{converted_dir(spark, root)}/{name}", profile.site,
                                   profile.cohort) for name in SORTED_BY}
    names = materialize(used_concepts(tables.values(), sources(spark, root).concepts))

    def export(name: str) -> tuple[str, int]:
        path = f"{target}/{profile.site}/{profile.cohort}/{name}"
        named = with_concept_names(tables[name], names)
        write_csv(named, path, SORTED_BY[name])
        return name, read_written_csv(spark, path, named.schema).count()

    return spark.createDataFrame(side_by_side(export, SORTED_BY), "table_name string, rows bigint")
