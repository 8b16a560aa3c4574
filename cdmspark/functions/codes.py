"""Code classification expressions: lookups of fixed code tables, resident numbers, results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import concepts as C
from .text import col_of, strip_ws


def map_codes(c: Column | str, table: Mapping[str, int], default: int = C.NO_MATCH) -> Column:
    """Exact-text lookup in a small code table; unlisted values (null included) get ``default``."""
    c = col_of(c)
    expr = None
    for code, concept in table.items():
        expr = (F.when(c == code, F.lit(concept)) if expr is None
                else expr.when(c == code, F.lit(concept)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def map_code_lists(c: Column | str, cases: Iterable[tuple[Iterable[str], int]],
                   default: int = C.NO_MATCH) -> Column:
    """First matching list wins: ``[(codes, concept), ...]``."""
    c = col_of(c)
    expr = None
    for codes, concept in cases:
        cond = c.isin(*list(codes))
        expr = F.when(cond, F.lit(concept)) if expr is None else expr.when(cond, F.lit(concept))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_by_keyword(c: Column | str, cases=C.SPECIALTY_KEYWORDS,
                        default: int = C.NO_MATCH) -> Column:
    """Case-insensitive substring test, first hit wins; null text gives ``default``."""
    low = F.lower(col_of(c))
    expr = None
    for words, concept in cases:
        cond = None
        for w in words:
            t = low.contains(w.lower())
            cond = t if cond is None else (cond | t)
        expr = F.when(cond, F.lit(concept)) if expr is None else expr.when(cond, F.lit(concept))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def _int_part(c: Column, pos: int, n: int) -> Column:
    return F.substring(c, pos, n).cast("int")


def _century(d: Column) -> Column:
    """Century of birth from the first back-half digit; null for any other character."""
    expr = None
    for digit, century in C.CENTURY_BY_DIGIT.items():
        expr = (F.when(d == digit, F.lit(century)) if expr is None
                else expr.when(d == digit, F.lit(century)))
    return expr


def decode_resident_number(front: Column | str, back: Column | str) -> dict[str, Column]:
    """Birth year, month, day, date and nationality from the two resident number halves.

    The first digit of the back half gives the century and nationality. Birth parts are kept as
    integers even when they do not form a real date; ``birth_date`` is null then.
    """
    front = col_of(front)
    d = F.substring(col_of(back), 1, 1)
    century = _century(d)
    ok = front.rlike(r"^[0-9]{6}$") & century.isNotNull()
    year = F.when(ok, century + _int_part(front, 1, 2))
    month = F.when(ok, _int_part(front, 3, 2))
    day = F.when(ok, _int_part(front, 5, 2))
    birth = F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
    foreign = (F.when(d.isin(*C.FOREIGN_DIGITS), F.lit(True))
               .when(d.isin(*C.NATIVE_DIGITS), F.lit(False)))
    race = (F.when(d.isin(*C.FOREIGN_DIGITS), F.lit(C.RACE_FOREIGN))
            .when(d.isin(*C.NATIVE_DIGITS), F.lit(C.RACE_KOREAN))
            .otherwise(F.lit(C.NO_MATCH)))
    return {"birth_year": year, "birth_month": month, "birth_day": day,
            "birth_date": birth, "foreign": foreign, "race_concept_id": race}


def operator_concept(c: Column | str, strip: bool = False) -> Column:
    """Comparator concept when the whole value is a comparator symbol (so ``<5`` gives 0)."""
    c = col_of(c)
    return map_codes(strip_ws(c) if strip else c, C.OPERATOR)


def value_concept(c: Column | str) -> Column:
    """Qualitative result concept: plus grades, then negative/positive words in any case."""
    s = strip_ws(col_of(c))
    low = F.lower(s)
    expr = None
    for sym, concept in C.VALUE_SYMBOL.items():
        expr = F.when(s == sym, F.lit(concept)) if expr is None else expr.when(s == sym, F.lit(concept))
    for word, concept in C.VALUE_WORD.items():
        expr = expr.when(low == word, F.lit(concept))
    return expr.otherwise(F.lit(C.NO_MATCH))


def route_exam(code: Column | str, placeholder: str = "L9999") -> Column:
    """'measurement' for lab codes (L or P, upper case), 'dropped' for the placeholder, else 'procedure'."""
    code = col_of(code)
    return (F.when(code == placeholder, F.lit("dropped"))
            .when(F.substring(code, 1, 1).isin("L", "P"), F.lit("measurement"))
            .otherwise(F.lit("procedure")))
