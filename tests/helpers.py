"""Small invented hospitals for the tests."""

from __future__ import annotations

from cdmspark.sources.tables import source_schema


def extracts(spark, rows):
    """A DataFrame for each extract in ``rows``, which lists the filled columns of every row."""
    tables = {}
    for name, own in rows.items():
        schema = source_schema(name)
        tables[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames())
                                              for r in own], schema)
    return tables


def deliver(spark, rows, folder):
    """Write the extracts where a conversion reads them."""
    for name, df in extracts(spark, rows).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
