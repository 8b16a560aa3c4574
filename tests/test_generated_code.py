"""Stages that parse times stay small enough for the JVM to compile, and are computed once."""

import datetime as dt

from pyspark.sql import functions as F

from cdmspark.functions import parse_compact_time, to_number
from cdmspark.functions.text import null_if_token
from cdmspark.operators.ids import assign_dense_ids

COMPILED = 8000  # bytes; the JVM leaves longer methods to its interpreter

TIMES = {
    "20210304": dt.datetime(2021, 3, 4), "202103041305": dt.datetime(2021, 3, 4, 13, 5),
    "20210304130507": dt.datetime(2021, 3, 4, 13, 5, 7),
    "2021-03-04 13:05": dt.datetime(2021, 3, 4, 13, 5),
    "2021-03-04 13:05:07": dt.datetime(2021, 3, 4, 13, 5, 7),
    "　202103041305\t": dt.datetime(2021, 3, 4, 13, 5), "09990304": dt.datetime(999, 3, 4),
    "20210230": None, "202103049005": None, "20210304130560": None, "2021030": None,
    "202103041": None, "+2021030": None, "-20210304130": None, "2021-03-04": None,
    "20210304.130": None, "2021030 1305": None, "": None, None: None,
}


def test_times_in_every_form(spark):
    rows = spark.createDataFrame([(t,) for t in TIMES], "t string")
    found = {r.t: r.time for r in rows.select("t", parse_compact_time("t").alias("time")).collect()}
    assert found == TIMES


def longest_method(df):
    debug = getattr(getattr(df.sparkSession._jvm, "org.apache.spark.sql.execution.debug.package$"), "MODULE$")
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max([stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())], default=0)


def test_a_stage_with_many_times_is_compiled(spark, tmp_path):
    columns = [f"t{i}" for i in range(8)]
    spark.createDataFrame([("20210304",) * 8], columns).write.parquet(f"{tmp_path}/times")
    rows = spark.read.parquet(f"{tmp_path}/times")
    for c in columns:
        rows = rows.withColumn(f"_{c}", parse_compact_time(c)).where(F.col(f"_{c}") <= "2023-12-31")
    assert rows.count() == 1
    assert longest_method(rows) < COMPILED


def test_filters_on_times_and_numbers_are_compiled_with_their_scan(spark, tmp_path):
    spark.createDataFrame([("20210304", " 7.5"), ("20210304", "7f")], "t string, n string").write.parquet(
        f"{tmp_path}/raw")
    rows = spark.read.parquet(f"{tmp_path}/raw").where(parse_compact_time("t") <= "2023-12-31")
    rows = rows.withColumn("number", to_number("n")).where("number > 0")
    assert [r.number for r in rows.collect()] == [7.5]
    assert "*(1) Filter" in rows._jdf.queryExecution().executedPlan().toString()


def test_rows_are_computed_once_to_be_numbered(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).mapInArrow(count, "id long")
    numbered = assign_dense_ids(rows, [F.col("id").desc()], "number")
    assert numbered.where("number = 1000 - id").count() == 1000
    assert computed.value == 1000


def test_numbered_rows_are_read_without_a_join(spark):
    rows = assign_dense_ids(spark.range(100).repartition(7), [F.col("id").desc()], "number")
    assert rows.where("number = 100 - id").count() == 100
    assert assign_dense_ids(spark.range(0), ["id"], "number").count() == 0
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_missing_values_in_many_columns(spark, tmp_path):
    values = {"NA": None, "NULL": None, "nan": None, "": None, " \t": None, "　": None, None: None,
              "na": "na", " x": " x", "NAN": "NAN", "가": "가", "~": "~", "0012": "0012"}
    columns = [f"t{i}" for i in range(40)]
    spark.createDataFrame([(v,) * 40 for v in values], ", ".join(f"{c} string" for c in columns)) \
        .write.parquet(f"{tmp_path}/values")
    rows = spark.read.parquet(f"{tmp_path}/values").select("t0", *[null_if_token(c).alias(f"_{c}") for c in columns])
    assert {r.t0: r._t39 for r in rows.collect()} == values
    assert longest_method(rows) < COMPILED
