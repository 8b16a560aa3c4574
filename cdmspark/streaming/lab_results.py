"""Streaming conversions of the exam-result feed.

Both jobs read ``exam_results`` as a file stream and land each micro-batch idempotently, so a
restart from the checkpoint neither loses nor double-counts rows, whatever order and split the
rows arrive in:

* the monthly volume lands per-batch partial counts per (month, patient) in a folder named by
  the batch id; a replayed batch overwrites its own folder. The report sums the partials.
* the lab conversion upserts by business key: each batch lands its best row per key in a folder
  of its own, and the output is the best row per key among the folders. The best row is a minimum
  over a total order, so merging in any order gives the batch conversion's choice, and a replay
  changes nothing. Folders are merged like the digits of a counter: every ``MERGED`` th batch takes
  in the ones before it. So a row is rewritten only a logarithmic number of times, and few folders
  are read, however long the stream has run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_of, parse_compact_time
from ..jobs.common import output_dir, site, table_exists
from ..plans import tables as T
from ..sources.tables import source_schema

MERGED = 16
FILES_PER_BATCH = 200


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.getFileStatus(p).isDirectory()


def _stream(spark: SparkSession, root: str, name: str, files_per_batch: int) -> DataFrame:
    """The feed ``<root>/<name>.parquet`` as a file stream.

    Normally a folder that new files land in; a feed delivered as one file is streamed from
    its parent folder, filtered to that file's name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = (spark.readStream.schema(source_schema(name))
              .option("maxFilesPerTrigger", files_per_batch))
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _folder(spark: SparkSession, job: str, root: str) -> str:
    """State and output folder of a stream over one input folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark, 'streams')}/{job}/{tag}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def monthly_partials(batch: DataFrame) -> DataFrame:
    """Rows per (month, patient) of one batch; bad dates excluded."""
    m = batch.select("PATNO", month_of(parse_compact_time("ORDDATE")).alias("month"))
    return (m.where(F.col("month").isNotNull()).groupBy("month", "PATNO")
            .agg(F.count(F.lit(1)).alias("rows")))


def stream_monthly_volume(spark: SparkSession, root: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per month of the order date: exam rows and distinct patients, kept current by a stream."""
    base = _folder(spark, "monthly_volume", root)
    partials = f"{base}/partials"

    def land(batch: DataFrame, batch_id: int) -> None:
        monthly_partials(batch).write.mode("overwrite").parquet(f"{partials}/batch={batch_id}")

    q = (_stream(spark, root, "exam_results", files_per_batch).writeStream.foreachBatch(land)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    if not table_exists(spark, partials):
        return spark.createDataFrame([], "month string, rows bigint, patients bigint")
    p = spark.read.parquet(partials)
    per = p.groupBy("month", "PATNO").agg(F.sum("rows").alias("rows"))
    return per.groupBy("month").agg(F.sum("rows").cast("long").alias("rows"),
                                    F.count("PATNO").alias("patients"))


def merged_batches(count: int) -> Iterator[tuple[int, int]]:
    """``(first, last)`` of the batches that each folder to read holds after ``count`` batches,
    the latest first. A folder is named by its last batch."""
    while count:
        size = 1
        while count % (size * MERGED) == 0:
            size *= MERGED
        yield count - size, count - 1
        count -= size


def stream_lab_results(spark: SparkSession, root: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lab measurements kept equal to the batch conversion as result rows stream in."""
    st = site(spark, root)
    person, local_edi, profile = st.person, st.local_edi, st.profile
    base = _folder(spark, "lab_results", root)
    table = f"{base}/by_key"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = T.pick_lab_rows(T.lab_candidates(batch, person, local_edi, profile))
        first, _ = next(merged_batches(batch_id + 1))
        held = [f"{table}/{last}" for start, last in merged_batches(batch_id) if start >= first]
        if held:
            rows = T.pick_lab_rows(rows.unionByName(spark.read.schema(rows.schema).parquet(*held)))
        rows.write.mode("overwrite").parquet(f"{table}/{batch_id}")

    q = (_stream(spark, root, "exam_results", files_per_batch).writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    cols = ["person_source_value", "measurement_concept_id", "measurement_datetime",
            "value_as_number", "value_source_value", "measurement_source_value"]
    fs, folder = _file_system(spark, table)
    if not fs.exists(folder):
        return spark.createDataFrame([], ", ".join(
            f"{c} {t}" for c, t in zip(cols, ["string", "bigint", "timestamp_ntz", "double",
                                              "string", "string"])))
    batches = 1 + max(int(f.getPath().getName()) for f in fs.listStatus(folder))
    e = T.pick_lab_rows(spark.read.parquet(
        *[f"{table}/{last}" for _, last in merged_batches(batches)]))
    v = T.lab_values(e)
    return e.select(F.col("PATNO").alias("person_source_value"), "measurement_concept_id",
                    v["measurement_datetime"].alias("measurement_datetime"),
                    v["value_as_number"].alias("value_as_number"),
                    F.col("RSLTNUM").alias("value_source_value"),
                    F.col("EXAMCODE").alias("measurement_source_value"))
