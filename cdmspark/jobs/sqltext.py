"""SQL text (DuckDB dialect) shared by the statements that state what the jobs return.

Each statement reads the raw tables as views named after them. These fragments spell out
the same cleansing rules as :mod:`cdmspark.functions`, so a job can be compared with an
independent statement of its result.
"""

from __future__ import annotations

# Leading or trailing white space of any kind: ASCII, vertical tab, next-line, Unicode spaces.
WS = r"[\s\p{Z}\x{0B}\x{85}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def ts(x: str) -> str:
    """A compact or ISO time text as a timestamp, else null (as ``parse_compact_time``)."""
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '^([0-9]{{8}}|[0-9]{{12}}|[0-9]{{14}}|"
            f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)$') "
            f"THEN try_strptime(rpad(regexp_replace({s}, '[-: ]', '', 'g'), 14, '0'), "
            f"'%Y%m%d%H%M%S') END)")


def day(x: str) -> str:
    """A ``yyyyMMdd`` text as a date, else null."""
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '^[0-9]{{8}}$') "
            f"THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END)")


def num(x: str) -> str:
    """The whole stripped text as a double when it is a plain signed decimal, else null."""
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, "
            f"'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def whole(x: str) -> str:
    n = num(x)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) < 2147483648 THEN CAST({n} AS INTEGER) END)"


def blank(x: str) -> str:
    return f"({x} IS NULL OR length({strip(x)}) = 0)"


def open_from(d: str) -> str:
    return f"coalesce({d}, DATE '1900-01-01')"


def open_to(d: str) -> str:
    return f"(CASE WHEN {d} IS NULL OR {d} > DATE '2099-12-31' THEN DATE '2099-12-31' ELSE {d} END)"
