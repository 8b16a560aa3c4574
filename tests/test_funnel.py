"""The rows left after each step of the drug conversion are counted without repeating the conversion."""

from pyspark.sql import functions as F

from cdmspark.plans import tables as T
from cdmspark.plans.site import NumberedSources
from cdmspark.sources.tables import NUMBERED_COLUMNS, SOURCE_COLUMNS, text_schema

# Orders made up for the test: patient, kind, discontinued, order day, visit start, code.
ORDERS = [("1", "MED", "N", "20210304", "202103041305", "A"), ("1", "MED", "N", "20210304", "202103041305", "A"),
          ("1", "MED", "N", "20210230", "202103041305", "A"), ("1", "MED", "Y", "20210304", "202103041305", "A"),
          ("1", "MED", None, "20210304", "202103041305", "A"), ("1", "EXM", "N", "20210304", "202103041305", "A"),
          ("1", "MED", "N", "20210304", "202503041305", "A"), ("1", "MED", "N", "19990304", "202103041305", "A"),
          ("1", "MED", "N", "20210304", "202103041305", None), ("2", "MED", "N", "20210304", "202103041305", "B"),
          ("3", "MED", "N", "20210304", "202103041305", "A"), (None, "MED", "N", "20210304", "202103041305", "A")]
FIELDS = ("PATNO", "ORDTABFG", "DCYN", "ORDDATE", "MEDTIME", "ORDCODE")


def table(spark, columns, names, rows):
    full = [tuple(dict(zip(names, row)).get(c) for c in columns) for row in rows]
    return spark.createDataFrame(full, text_schema(columns))


def inputs(spark, orders):
    person = spark.createDataFrame([("1", 1), ("2", 2), ("2", 3)], "person_source_value string, person_id long")
    codes = spark.createDataFrame([("A", "E1", 7), ("A", "E2", 8)], "order_code string, edi_code string, concept_id long")
    dated = codes.withColumns({"valid_from": F.lit("2000-01-01").cast("date"),
                               "valid_to": F.lit("2099-12-31").cast("date")})
    return orders, person, dated


def test_funnel_counts_what_the_steps_leave(spark):
    given = inputs(spark, table(spark, SOURCE_COLUMNS["order_feed"], FIELDS, ORDERS))
    assert T.drug_exposure_funnel(*given) == [(s, d.count()) for s, d in T.drug_exposure_steps(*given)]
    nothing = inputs(spark, given[0].where("false"))
    assert {rows for _, rows in T.drug_exposure_funnel(*nothing)} == {0}


def test_funnel_reads_the_orders_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    orders = table(spark, SOURCE_COLUMNS["order_feed"], FIELDS, ORDERS)
    T.drug_exposure_funnel(*inputs(spark, orders.mapInArrow(count, orders.schema)))
    assert read.value == 2 * len(ORDERS)


def test_encounters_of_orders_are_looked_up_once(spark):
    class Extracts:
        def table(self, name):
            if name == "encounters":
                return table(spark, NUMBERED_COLUMNS[name], ("PATNO", "INSTCD", "ORDDD", "ORDTM", "CRETNO"),
                             [("1", "031", "20210304", "1305", "1")])
            return table(spark, SOURCE_COLUMNS[name], FIELDS, ORDERS)

    keyed = NumberedSources(Extracts(), "031")
    assert keyed.order_feed is keyed.table("order_feed")
    assert "Join" not in keyed.order_feed._jdf.queryExecution().optimizedPlan().toString()
    assert keyed.order_feed.count() == sum(row[0] == "1" and row[4] == "202103041305" for row in ORDERS)
