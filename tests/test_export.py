"""The CSV export: values survive it, rows are sorted across files, and names stand beside ids."""

import csv
from pathlib import Path

from cdmspark.jobs import export
from cdmspark.jobs.conversion import convert_site
from cdmspark.plans.names import used_concepts, with_concept_names
from cdmspark.sources.sinks import read_written_csv, write_csv

from .conftest import SMALL, rows_of


def test_csv_keeps_every_value(spark, tmp_path):
    # Texts made up to hold what CSV treats specially.
    texts = ["a,b", 'say "so"', "two\nlines", "old\rline", "both\r\nends", "한국어", " blanks ", "",
             None, "back\\slash", "\\", '"', "NULL", "#note"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(4)
    path = str(tmp_path / "out")
    write_csv(df, path, ["n"])
    assert rows_of(read_written_csv(spark, path, df.schema)) == rows_of(df)
    found = []
    for file in sorted(Path(path).glob("part-*")):
        assert file.read_bytes().startswith(b"\xef\xbb\xbfn,text\n")
        with open(file, encoding="utf-8-sig", newline="") as f:
            found += list(csv.reader(f))[1:]
    assert found == [[str(i), t or ""] for i, t in enumerate(texts)]


def test_names_follow_their_ids(spark):
    concepts = spark.createDataFrame([(0, "none"), (1, "one"), (2, "two"), (3, "three")],
                                     "concept_id long, concept_name string")
    df = spark.createDataFrame([(1, "x", 2), (0, "y", None), (9, "z", 1)],
                               "a_concept_id int, text string, b_concept_id long")
    names = used_concepts([df], concepts)
    assert rows_of(names) == [(1, "one"), (2, "two")]
    out = with_concept_names(df, names)
    assert out.columns == ["a_concept_id", "a_concept_id_name", "text", "b_concept_id",
                           "b_concept_id_name"]
    no = "No matching concept"
    assert rows_of(out) == [(0, no, "y", None, no), (1, "one", "x", 2, "two"), (9, no, "z", 1, "one")]


def test_export_holds_every_converted_row(spark):
    assert rows_of(export.export_site_tables(spark, SMALL)) == rows_of(convert_site(spark, SMALL))
