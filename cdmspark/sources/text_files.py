"""Extracts that hospitals deliver as text files, in their different shapes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import null_if_token
from .sinks import read_version, write_version
from .tables import source_schema


@dataclass(frozen=True)
class TextFormat:
    """How a delivery is written. Every file starts with a line of column names, which may follow a
    line of remarks (``remark``).

    Korean Windows files have the encoding ``MS949`` (the JVM's ``cp949`` is a different table).
    Files in which no value holds a line break can be read in parts (``line_breaks=False``); others
    take a task each.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    remark: bool = False
    line_breaks: bool = True


def read_csv(spark: SparkSession, path: str, name: str, form: TextFormat = TextFormat()) -> DataFrame:
    """The text files of extract ``name`` at ``path`` with its declared columns, all text.

    Values stay as they are: separators and doubled quotes in quoted fields, line breaks, leading
    zeros and surrounding spaces. Only blank values and null tokens become null. A byte-order mark is
    dropped with the line of names. The rows belong to a session of their own, whose settings allow
    all encodings; write them before joining them with others, as :func:`load_csv` does.
    """
    reading = spark.newSession()
    reading.conf.set("spark.sql.legacy.javaCharsets", "true")
    schema = source_schema(name)
    rows = (reading.read.schema(schema)
            .options(header=True, sep=form.separator, quote='"', escape='"', encoding=form.encoding,
                     multiLine=form.line_breaks, ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False, enforceSchema=True)
            .csv(path))
    names = schema.fieldNames()
    if form.remark:  # the reader has skipped the remark; the names are still there
        rows = rows.where(~F.struct(*names).eqNullSafe(F.struct(*[F.lit(n) for n in names])))
    return rows.select(*[null_if_token(c).alias(c) for c in names])


def load_csv(spark: SparkSession, path: str, name: str, table: str,
             form: TextFormat = TextFormat()) -> DataFrame:
    """Write the text files of an extract as the table at ``table`` and return its rows."""
    write_version(read_csv(spark, path, name, form), table)
    return read_version(spark, table)
