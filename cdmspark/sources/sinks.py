"""Writing standardized tables: one Parquet table per name, partitioned by site and cohort.

Each ``site=.../cohort=...`` folder is a table of its own with two version folders, of which a note
names the current one, so a rerun replaces only its own partition. Read them with
:func:`read_partition`. Site codes are never parsed, so ``031`` stays text.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Quotes in a field are doubled, and blanks around a value belong to it.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
CURRENT = "current.json"  # the note that names a table's current version and its schema
BYTE_ORDER_MARK = "\ufeff"


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Replace the small JSON file at ``path`` at once: readers see the old or the new one."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    target, fresh = fs.Path(path), fs.Path(f"{path}.{uuid.uuid4().hex}")
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    out = fresh.getFileSystem(settings).create(fresh)
    out.write(bytearray(json.dumps(note).encode()))
    out.close()
    rename = getattr(fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    fs.FileContext.getFileContext(target.toUri(), settings).rename(fresh, target, how)


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note at ``path``, or nothing where none has been written."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return the written rows.

    The rows go to whichever of two version folders is not current; then a note is switched over
    to it. A reader so never sees half a rewrite, a stopped write changes nothing, and one earlier
    version stays for those who still read it. ``df`` may read the current version. The note holds
    the schema, so a table without rows keeps its columns.
    """
    spark = df.sparkSession
    current = read_note(spark, f"{path}/{CURRENT}") or {}
    version = "version_b" if current.get("version") == "version_a" else "version_a"
    df.write.mode("overwrite").parquet(f"{path}/{version}")
    write_note(spark, f"{path}/{CURRENT}", {"version": version, "schema": df.schema.jsonValue()})
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the table at ``path``, or nothing where none has been written."""
    note = read_note(spark, f"{path}/{CURRENT}")
    if note is None:
        return None
    return (spark.read.schema(StructType.fromJson(note["schema"]))
            .parquet(f"{path}/{note['version']}"))


def append_run(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Keep ``df`` in the table at ``path`` as the rows of ``run_id``, marked with that id.

    Every run has a folder of its own, so a run that is repeated, as after a failed job, replaces its
    own rows and leaves all others alone, in whatever order runs arrive.
    """
    return write_version(df.withColumn("run_id", F.lit(run_id)), f"{path}/{quote(run_id, safe='')}")


def read_runs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all runs in the table at ``path``, with the columns of ``schema``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [str(f.getPath()) for f in files.listStatus(folder)] if files.exists(folder) else []
    notes = {run: read_note(spark, f"{run}/{CURRENT}") for run in runs}
    current = [f"{run}/{note['version']}" for run, note in notes.items() if note]
    return (spark.read.schema(schema).parquet(*current) if current
            else spark.createDataFrame([], schema))


def partition_path(path: str, site: str, cohort: str) -> str:
    return f"{path}/site={site}/cohort={cohort}"


def write_partition(df: DataFrame, path: str, site: str, cohort: str) -> DataFrame:
    """Replace the rows of one site and cohort in the table at ``path``; returns them as written."""
    return write_version(df, partition_path(path, site, cohort))


def read_partition(spark: SparkSession, path: str, site: str, cohort: str) -> DataFrame:
    """The rows of one site and cohort."""
    found = read_version(spark, partition_path(path, site, cohort))
    if found is None:
        raise ValueError(f"{path} holds no rows of site {site} and cohort {cohort}")
    return found


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Replace the CSV files at ``path`` by ``df``, sorted by ``order`` over all files.

    Each file starts with a byte-order mark, which spreadsheets need to read Korean text, and a
    line of column names. A null is an empty field, an empty text ``""``.
    """
    first, *others = df.columns
    (df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
     .toDF(BYTE_ORDER_MARK + first, *others)
     .write.mode("overwrite").options(**CSV_FORMAT).csv(path))


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_csv` has written; ``schema`` is that of the written rows."""
    # The reader hands on an empty field as ``nullValue``; a text of its own tells it from "".
    return (spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, nullValue="\0")
            .csv(path))
