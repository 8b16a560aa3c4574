"""Reading extract CSVs: quoting, byte-order marks, code pages and a preamble line."""

from cdmspark.sources.text_files import TextFormat, load_csv, read_csv


def _write(tmp_path, text: str, encoding: str = "utf-8") -> str:
    p = tmp_path / "departments.csv"
    p.write_bytes(text.encode(encoding))
    return str(p)


def test_quotes_bom_and_null_tokens(spark, tmp_path):
    # Made-up department rows for the test.
    path = _write(tmp_path, '﻿DEPTCODE,DEPTLNM,SUBDEPT\n"031","Ward, East",NA\nX,"say ""hi""",\n')
    rows = sorted(tuple(r) for r in read_csv(spark, path, "departments").collect())
    assert rows == [("031", "Ward, East", None), ("X", 'say "hi"', None)]


def test_korean_code_page_and_pipe(spark, tmp_path):
    path = _write(tmp_path, "DEPTCODE|DEPTLNM|SUBDEPT\nIM|내과|진료\n", "cp949")
    rows = [tuple(r) for r in read_csv(spark, path, "departments",
                                       TextFormat("|", "MS949")).collect()]
    assert rows == [("IM", "내과", "진료")]


def test_preamble_line_is_skipped(spark, tmp_path):
    path = _write(tmp_path, "exported 2024-01-01\nDEPTCODE,DEPTLNM,SUBDEPT\nIM,Medicine,A\n")
    rows = [tuple(r) for r in read_csv(spark, path, "departments", TextFormat(remark=True)).collect()]
    assert rows == [("IM", "Medicine", "A")]


def test_loading_keeps_session_settings_and_values(spark, tmp_path):
    setting = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(setting)
    path = _write(tmp_path, 'note\nDEPTCODE,DEPTLNM,SUBDEPT\n007," 내과\r\n, ""A"" ",nan\n', "cp949")
    rows = load_csv(spark, path, "departments", f"{tmp_path}/table", TextFormat(encoding="MS949", remark=True))
    assert [tuple(r) for r in rows.collect()] == [("007", ' 내과\r\n, "A" ', None)]
    assert spark.conf.get(setting) == before
