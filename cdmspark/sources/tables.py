"""Declared schemas of the raw extracts and the standard vocabulary, and their reader.

Every extract column is nullable text, so codes keep their leading zeros and times stay
unparsed until a cleansing expression reads them. Reading with the declared schema (rather
than inferring one) also means a renamed or missing column fails at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "departments": ("DEPTCODE", "DEPTLNM", "SUBDEPT"),
    "staff": ("USERID", "USERNAME", "JIKJONG", "JIKJONGNM", "DEPTCODE"),
    "patients": ("PATNO", "PATNAME", "SEX", "RESNO1", "RESNO2", "DIEDATE", "ZIPCODE", "ABOTYP",
                 "RHTYP"),
    "visits": ("PATNO", "PATFG", "MEDTIME", "DSCHTIME", "MEDDEPT", "MEDDR", "ADMPATH", "DSCHRSLT"),
    "icu_stays": ("PATNO", "ENTRTIME", "OUTRMTIME", "ENTRPATH", "DSCHSTATE", "MEDDEPT", "CHADR",
                  "WARDNO", "DELYN"),
    "diagnoses": ("PATNO", "MEDTIME", "MEDDEPT", "CHADR", "PATFG", "DIAGCODE", "DIAGNAME",
                  "MAINYN", "IMPRESSYN", "DIAGFG", "RULEOUTYN"),
    "order_feed": ("PATNO", "ORDTABFG", "ORDDATE", "ORDSEQNO", "ORDCODE", "ORDNAME", "MEDTIME",
                   "MEDDEPT", "PATFG", "AGE", "DCYN", "CHADR", "DAY", "CONTQTY", "CNT", "CONTUNIT",
                   "METHODCD", "ORDDR", "EXECTIME", "OPDATE", "ORDCLSTYP"),
    "exam_results": ("PATNO", "ORDDATE", "ORDSEQNO", "ORDCODE", "ORDNAME", "ORDDR", "MEDTIME",
                     "MEDDEPT", "PATFG", "AGE", "EXAMCODE", "RSLTNUM", "RSLTUNIT", "NORLOW",
                     "NORHIGH", "RSLTTEXT", "CONCLUSION", "EXECDT", "EXECTIME", "ACPTDT", "READDT",
                     "REPTDT"),
    "vitals": ("PATNO", "ADMTIME", "RECTIME", "MEDDEPT", "PATFG", "HT", "WT", "BMI", "SBP", "DBP",
               "PR", "RR", "BT", "SPO2"),
    "diagnosis_codes": ("DIAGCODE", "FROMDATE", "TODATE", "ENGNAME", "KORNAME", "STDIAGCD",
                        "KCDVERSION"),
    "fee_codes": ("SUGACODE", "INSEDICODE", "ORDNAME", "FROMDATE", "TODATE"),
}

# Extracts of hospitals that number their visits and keep laboratory orders, steps and results apart.
NUMBERED_COLUMNS: dict[str, tuple[str, ...]] = {
    "encounters": ("PATNO", "INSTCD", "ORDDD", "ORDTM", "CRETNO", "PATFG", "DSCHDD", "DSCHTM",
                   "ORDDEPTCD", "ORDDRID"),
    "lab_orders": ("PATNO", "INSTCD", "PRCPDD", "PRCPNO", "PRCPHISTNO", "PRCPHISTCD", "ORDDD",
                   "CRETNO", "ORDDEPTCD", "ORDDRID", "PRCPCD", "PRCPNM"),
    "lab_steps": ("INSTCD", "STEPFG", "PRCPDD", "EXECPRCPUNIQNO", "PRCPNO", "PRCPHISTNO", "EXECDD",
                  "EXECTM", "TESTRSLTUNIT", "BCNO", "TCLSCD", "SPCCD"),
    "lab_results": ("INSTCD", "BCNO", "TCLSCD", "SPCCD", "TESTCD", "RSLTFLAG", "RSLTSTAT",
                    "INPTRSLT", "REFL", "REFH", "SPCACPTDT", "LASTREPTDT"),
}

# The main time of each event extract: a row whose main time does not parse is unusable.
MAIN_TIME = {
    "patients": None,
    "visits": "MEDTIME",
    "icu_stays": "ENTRTIME",
    "diagnoses": "MEDTIME",
    "order_feed": "ORDDATE",
    "exam_results": "ORDDATE",
    "vitals": "RECTIME",
}

CONCEPT_SCHEMA = T.StructType([
    T.StructField("concept_id", T.LongType()),
    T.StructField("concept_name", T.StringType()),
    T.StructField("domain_id", T.StringType()),
    T.StructField("vocabulary_id", T.StringType()),
    T.StructField("concept_class_id", T.StringType()),
    T.StructField("standard_concept", T.StringType()),
    T.StructField("concept_code", T.StringType()),
    T.StructField("valid_start_date", T.StringType()),
    T.StructField("valid_end_date", T.StringType()),
    T.StructField("invalid_reason", T.StringType()),
    T.StructField("synonyms", T.ArrayType(T.StringType())),
])


def text_schema(columns: tuple[str, ...] | list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def source_schema(name: str) -> T.StructType:
    if name == "concepts":
        return CONCEPT_SCHEMA
    return text_schema(SOURCE_COLUMNS.get(name) or NUMBERED_COLUMNS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``<root>/<name>.parquet`` with its declared schema; a column that the file
    lacks is an error, since Parquet would give nulls for it."""
    path, schema = f"{root.rstrip('/')}/{name}.parquet", source_schema(name)
    if lacking := set(schema.fieldNames()) - set(spark.read.parquet(path).columns):
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(lacking))}")
    return spark.read.schema(schema).parquet(path)


class Sources:
    """Lazy accessor for the tables under one folder: ``Sources(spark, root).visits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in (*SOURCE_COLUMNS, *NUMBERED_COLUMNS, "concepts"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.read(name)
        return self._cache[name]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class Deliveries(Sources):
    """Several deliveries of one site's extracts as one: the event rows of all of them, and the
    patients, masters and vocabulary of the latest, which are complete in each. ``patients``
    (``PATNO``) restricts the patients and their events."""

    def __init__(self, spark: SparkSession, roots: Sequence[str],
                 patients: DataFrame | None = None):
        super().__init__(spark, roots[-1])
        self.roots = roots
        self.wanted = patients

    def read(self, name: str) -> DataFrame:
        if name not in MAIN_TIME:
            return super().read(name)
        rows = super().read(name)
        if name != "patients":
            for root in self.roots[:-1]:
                rows = rows.unionByName(read_table(self.spark, root, name))
        return rows if self.wanted is None else rows.join(self.wanted, "PATNO", "left_semi")
