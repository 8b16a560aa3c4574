"""One site's conversion as a graph of lazily built tables.

``SiteTables`` builds each standardized table on first use from the raw extracts and the
profile, and memoizes the DataFrame, so tables that depend on the same person, visit or stay
table share one definition. Each class of site declares the extracts and the tables that every table
is made of; a conversion writes the tables in the order that follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from graphlib import TopologicalSorter
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parse_compact_time
from ..operators.lineage import materialize
from ..operators.linking import encounter_per_key, visit_source_key, with_encounter_key
from ..profiles import NORMALIZED, WAREHOUSE, Profile
from ..sources.tables import Sources
from . import normalized as N
from . import tables as T
from . import vocabulary as V


class Made(NamedTuple):
    """What a table is made of: the extracts whose rows become its rows, and earlier tables."""

    extracts: tuple[str, ...]
    tables: tuple[str, ...] = ()


DIMENSIONS = ("person", "visit_occurrence", "visit_detail")
EVENT_TABLES = ("condition_occurrence", "drug_exposure", "measurement", "procedure_occurrence")


class SiteTables:
    """Lazily built standardized tables of one site and cohort.

    Visits, stays and code maps are materialized on first use. Care sites, providers, persons and
    event tables end with dense ids, whose numbered rows are already written, so their plans are
    shallow and any number of readers can share them without another copy.
    """

    made_of = {
        "care_site": Made(("departments",)),
        "provider": Made(("staff",), ("care_site",)),
        "person": Made(("patients",)),
        "visit_occurrence": Made(("visits",), ("care_site", "provider", "person")),
        "visit_detail": Made(("icu_stays",), ("care_site", "person", "visit_occurrence")),
        "local_kcd": Made(("diagnosis_codes",)),
        "local_edi": Made(("fee_codes",)),
        "condition_occurrence": Made(("diagnoses",), (*DIMENSIONS, "local_kcd")),
        "drug_exposure": Made(("order_feed",), (*DIMENSIONS, "local_edi")),
        "measurement": Made(("exam_results", "vitals"), (*DIMENSIONS, "local_edi")),
        "procedure_occurrence": Made(("order_feed", "exam_results"), (*DIMENSIONS, "local_edi")),
        "observation_period": Made(("patients",), ("visit_occurrence", *EVENT_TABLES)),
    }

    def __init__(self, sources: Sources, profile: Profile = WAREHOUSE):
        self.src = sources
        self.profile = profile

    @classmethod
    def at(cls, spark: SparkSession, root: str, profile: Profile = WAREHOUSE) -> SiteTables:
        return cls(Sources(spark, root), profile)

    @classmethod
    def in_steps(cls) -> Iterator[tuple[str, ...]]:
        """The tables, each in a step after those that it is made of. Tables of one step do not depend
        on each other."""
        order = TopologicalSorter({n: m.tables for n, m in cls.made_of.items()})
        order.prepare()
        while order.is_active():
            step = order.get_ready()
            yield step
            order.done(*step)

    def extract(self, name: str) -> DataFrame:
        """An extract as it was delivered."""
        return self.src.table(name)

    def use(self, name: str, written: DataFrame) -> None:
        """Build later tables on the written form of ``name``."""
        self.__dict__[name] = written

    def together(self, *names: str) -> list[DataFrame]:
        """Tables that do not depend on each other, computed side by side: their jobs are short at
        the end, when few tasks are left, and then leave room for another's."""
        if len(names) == 1 or all(n in self.__dict__ for n in names):
            return [self.table(n) for n in names]
        with ThreadPoolExecutor(len(names)) as pool:
            return list(pool.map(self.table, names))

    @cached_property
    def care_site(self) -> DataFrame:
        return T.build_care_site(self.src.departments, self.profile)

    @cached_property
    def provider(self) -> DataFrame:
        return T.build_provider(self.src.staff, self.care_site)

    @cached_property
    def person(self) -> DataFrame:
        return T.build_person(self.src.patients, self.src.diagnoses, self.profile)

    @cached_property
    def visit_occurrence(self) -> DataFrame:
        self.together("provider", "person")
        return materialize(T.build_visit_occurrence(self.src.visits, self.person,
                                                    self.care_site, self.provider, self.profile))

    @cached_property
    def visit_detail(self) -> DataFrame:
        return materialize(T.build_visit_detail(self.src.icu_stays, self.visit_occurrence,
                                                self.person, self.care_site, self.profile))

    @cached_property
    def local_kcd(self) -> DataFrame:
        return materialize(V.build_local_kcd(self.src.diagnosis_codes, self.src.concepts,
                                             self.profile))

    @cached_property
    def local_edi(self) -> DataFrame:
        return materialize(V.build_local_edi(self.src.fee_codes, self.src.concepts))

    @cached_property
    def condition_occurrence(self) -> DataFrame:
        self.together("visit_detail", "local_kcd")
        return T.build_condition_occurrence(self.src.diagnoses, self.person,
                                            self.visit_occurrence, self.visit_detail,
                                            self.local_kcd, self.profile)

    @cached_property
    def drug_exposure(self) -> DataFrame:
        self.together("visit_detail", "local_edi")
        return T.build_drug_exposure(self.src.order_feed, self.person, self.visit_occurrence,
                                     self.visit_detail, self.local_edi, self.profile)

    @property
    def dropping_detail(self) -> DataFrame | None:
        """The stays, if events outside them drop; other profiles need not build them."""
        return self.visit_detail if self.profile.stay_mode == "drop" else None

    def lab_rows(self, numbered: bool) -> DataFrame:
        self.together("visit_detail", "local_edi")
        return T.build_measurement_lab(self.src.exam_results, self.person, self.visit_occurrence,
                                       self.visit_detail, self.local_edi, self.src.concepts,
                                       self.profile, numbered)

    def vital_rows(self, numbered: bool) -> DataFrame:
        return T.build_measurement_vitals(self.src.vitals, self.person, self.visit_occurrence,
                                          self.profile, numbered, self.dropping_detail)

    def order_rows(self, numbered: bool) -> DataFrame:
        return T.build_procedure_orders(self.src.order_feed, self.person, self.visit_occurrence,
                                        self.local_edi, self.profile, numbered,
                                        self.dropping_detail)

    def exam_rows(self, numbered: bool) -> DataFrame:
        return T.build_procedure_exams(self.src.exam_results, self.person, self.visit_occurrence,
                                       self.local_edi, self.profile, numbered,
                                       self.dropping_detail)

    @cached_property
    def measurement_lab(self) -> DataFrame:
        return self.lab_rows(numbered=True)

    @cached_property
    def measurement_vitals(self) -> DataFrame:
        return self.vital_rows(numbered=True)

    @cached_property
    def measurement(self) -> DataFrame:
        return T.merge_measurement(self.lab_rows(numbered=False), self.vital_rows(numbered=False))

    @cached_property
    def procedure_orders(self) -> DataFrame:
        return self.order_rows(numbered=True)

    @cached_property
    def procedure_exams(self) -> DataFrame:
        return self.exam_rows(numbered=True)

    @cached_property
    def procedure_occurrence(self) -> DataFrame:
        return T.merge_procedure(self.order_rows(numbered=False), self.exam_rows(numbered=False))

    @cached_property
    def observation_period(self) -> DataFrame:
        return T.build_observation_period(self.visit_occurrence, *self.events())

    def events(self) -> list[DataFrame]:
        """The event tables in the order of ``EVENT_TABLES``, computed side by side."""
        self.together("visit_detail", "local_kcd", "local_edi")
        return self.together(*EVENT_TABLES)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class NumberedSources:
    """The extracts of one hospital, whose visits are numbered, in the form of the others.

    Visits come from the encounters, one for each key. Diagnoses, orders, results and vital signs
    take the key of their encounter; rows without one at this hospital are left out.
    """

    # The column that holds the visit's start in each keyed extract.
    VISIT_START = {"diagnoses": "MEDTIME", "order_feed": "MEDTIME", "exam_results": "MEDTIME",
                   "vitals": "ADMTIME"}
    # Keyed extracts that several tables and counts read: their encounters are looked up once.
    READ_OFTEN = ("order_feed", "exam_results")

    def __init__(self, sources: Sources, hospital: str):
        self.raw, self.hospital = sources, hospital
        self._keyed: dict[str, DataFrame] = {}
        self._lookup = Lock()  # tables made side by side wait for the same extract, not look it up twice

    def __getattr__(self, name: str) -> DataFrame:
        return self.table(name)

    def of_hospital(self, name: str) -> DataFrame:
        return self.raw.table(name).where(F.col("INSTCD") == self.hospital)

    @cached_property
    def encounter(self) -> DataFrame:
        return materialize(encounter_per_key(self.of_hospital("encounters")))

    @cached_property
    def visits(self) -> DataFrame:
        nothing = F.lit(None).cast("string")
        return self.encounter.select(
            "PATNO", "PATFG", F.date_format("start", "yyyyMMddHHmmss").alias("MEDTIME"),
            F.concat("DSCHDD", F.trim("DSCHTM")).alias("DSCHTIME"),
            F.col("ORDDEPTCD").alias("MEDDEPT"), F.col("ORDDRID").alias("MEDDR"),
            nothing.alias("ADMPATH"), nothing.alias("DSCHRSLT"), "visit_source_key")

    def table(self, name: str) -> DataFrame:
        if name == "visits":
            return self.visits
        if name not in self.VISIT_START:
            return self.raw.table(name)
        with self._lookup:
            if name not in self._keyed:
                rows = with_encounter_key(self.raw.table(name), self.of_hospital("encounters"),
                                          parse_compact_time(self.VISIT_START[name]))
                self._keyed[name] = materialize(rows) if name in self.READ_OFTEN else rows
            return self._keyed[name]


class NormalizedTables(SiteTables):
    """A hospital whose visits are numbered and whose laboratory keeps orders, executions, specimen
    receipts and results apart. Events find their visit by its key."""

    made_of = SiteTables.made_of | {
        "visit_occurrence": Made(("encounters",), ("care_site", "provider", "person")),
        "measurement": Made(("lab_results", "vitals"), (*DIMENSIONS, "local_edi")),
    }

    def __init__(self, sources: Sources, profile: Profile = NORMALIZED):
        super().__init__(NumberedSources(sources, profile.site), profile)

    def extract(self, name: str) -> DataFrame:
        return self.src.raw.table(name)

    @cached_property
    def person(self) -> DataFrame:
        """The cohort is chosen by all diagnoses, whichever hospital made them."""
        return T.build_person(self.src.patients, self.src.raw.diagnoses, self.profile)

    @cached_property
    def measurement(self) -> DataFrame:
        return T.merge_parts({"specimen": self.specimen_rows, "vitals": self.vital_rows(False)},
                             "measurement_id", T.MEASUREMENT_ORDER)

    @property
    def specimen_rows(self) -> DataFrame:
        """Laboratory results, one for each test of a specimen in its tube."""
        lab = {name: self.src.of_hospital(name).distinct().withColumnRenamed("INSTCD", "hospital")
               for name in ("lab_orders", "lab_steps", "lab_results")}
        start = self.src.encounter.select(F.col("visit_source_key").alias("_key"), "start")
        orders = (lab["lab_orders"].withColumn("visit_source_key", visit_source_key(hospital="hospital"))
                  .join(start, F.col("visit_source_key") == F.col("_key"), "left")
                  .select("hospital", "PATNO", "visit_source_key", F.col("PRCPDD").alias("order_date"),
                          F.col("PRCPNO").alias("order_no"), F.col("PRCPHISTNO").alias("history_no"),
                          F.col("PRCPHISTCD").alias("history_flag"),
                          F.coalesce(F.date_format("start", "yyyyMMddHHmmss"), "ORDDD").alias("MEDTIME")))
        steps = lab["lab_steps"].withColumnsRenamed({"PRCPDD": "order_date", "EXECPRCPUNIQNO": "exec_no"})
        executions = steps.where("STEPFG = 'E'").select(
            "hospital", "order_date", F.col("PRCPNO").alias("order_no"),
            F.col("PRCPHISTNO").alias("history_no"), "exec_no",
            F.concat("EXECDD", F.trim("EXECTM")).alias("exec_time"), F.col("TESTRSLTUNIT").alias("unit"))
        receipts = steps.where("STEPFG = 'R'").select(
            "hospital", "order_date", "exec_no", F.col("BCNO").alias("barcode"),
            F.col("TCLSCD").alias("test_class"), F.col("SPCCD").alias("specimen")).distinct()
        results = lab["lab_results"].select(
            "hospital", F.col("BCNO").alias("barcode"), F.col("TCLSCD").alias("test_class"),
            F.col("SPCCD").alias("specimen"), F.col("TESTCD").alias("test_code"),
            F.col("RSLTFLAG").alias("result_flag"), F.col("RSLTSTAT").alias("status"),
            F.col("INPTRSLT").alias("result_value"), F.col("REFL").alias("low"), F.col("REFH").alias("high"))
        opened = F.lit(None).cast("date")
        tests = results.select("hospital", "test_code", "specimen").distinct().select(
            "*", opened.alias("valid_from"), opened.alias("valid_to"))
        test_map = V.build_measurement_edi(tests, V.fee_periods(self.src.fee_codes), self.src.concepts)
        rows = N.specimen_results(orders, executions, receipts, results, test_map, self.person,
                                  self.src.concepts, self.profile, N.TUBE_KEY)
        rows = T.link_visit(rows, self.visit_occurrence, start="_visit_start", profile=self.profile)
        rows = T.link_stay(rows.withColumn("_order_midnight", F.to_timestamp_ntz("_order_day")),
                           self.visit_detail, at="_order_midnight",
                           latest=T.latest_time(self.src.raw.lab_orders, "PRCPDD"), profile=self.profile)
        return rows.select(*N.MEASURED_COLUMNS, "visit_detail_id")


# Written tables of every site, in dependency order.
CONVERTED_TABLES = ("care_site", "provider", "person", "visit_occurrence", "visit_detail",
                    "local_kcd", "local_edi", "condition_occurrence", "drug_exposure",
                    "measurement", "procedure_occurrence", "observation_period")
# Tables made from the masters alone; they hold no patients.
MASTER_TABLES = ("care_site", "provider", "local_kcd", "local_edi")
# The table whose rows each id column of a patient's tables numbers.
IDS = {f"{table}_id": table for table in CONVERTED_TABLES if table not in MASTER_TABLES} | {
    "preceding_visit_occurrence_id": "visit_occurrence",
    "preceding_visit_detail_id": "visit_detail",
}
