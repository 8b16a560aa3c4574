"""A key that holds most rows is dealt over several tasks."""

from pyspark.sql import functions as F

from cdmspark.operators.skew import spread_join


def test_a_frequent_key_spreads_over_tasks(spark):
    keys = F.when(F.col("id") < 9000, "heavy").when(F.col("id") < 9990, F.col("id").cast("string"))
    orders = spark.range(10_000).withColumn("key", keys)
    roster = orders.select("key").distinct().crossJoin(spark.range(2).toDF("admission"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = spread_join(orders, roster, "key", task_rows=500)
        tasks = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        plain = orders.join(roster, "key")
        assert joined.exceptAll(plain.select(joined.columns)).isEmpty()
        assert joined.count() == plain.count() == 19_980
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(tasks) < 0.4 * sum(tasks)
