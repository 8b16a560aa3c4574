"""Numeric cleansing: whole-text numbers, embedded numbers, ranges, drug supply and BMI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITE_SPACE, col_of

# A plain signed decimal with an optional exponent, as the whole text apart from white space around it.
PLAIN_NUMBER = (rf"^{WHITE_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                rf"{WHITE_SPACE}*$")
# The first signed number embedded in free text; the sign is kept.
EMBEDDED_NUMBER = r"-?[0-9]+(\.[0-9]+)?"


def to_number(c: Column | str) -> Column:
    """The text as a double when it is wholly a plain number, else null.

    A bare cast would accept ``1d`` or ``2F`` (Java number suffixes), so one regular expression takes
    the number out first; it gives an empty text, and so null, for anything else.
    """
    return F.regexp_extract(col_of(c), PLAIN_NUMBER, 1).try_cast("double")


def to_whole_number(c: Column | str) -> Column:
    """:func:`to_number` when it is a whole number that fits an int, else null."""
    v = to_number(c)
    return F.when((v == F.floor(v)) & (F.abs(v) < 2**31), v.cast("int"))


def positive_number(c: Column | str) -> Column:
    v = to_number(c)
    return F.when(v > 0, v)


def extract_number(c: Column | str) -> Column:
    """The first signed number inside free text, e.g. ``<5`` gives 5 and ``-11`` gives -11."""
    return F.regexp_substr(col_of(c), F.lit(EMBEDDED_NUMBER)).try_cast("double")


def split_range(c: Column | str, sep: str = "~") -> tuple[Column, Column]:
    """``low~high`` as two numbers; both null when there is no separator."""
    c = col_of(c)
    has = F.instr(c, sep) > 0
    low = F.when(has, to_number(F.split_part(c, F.lit(sep), F.lit(1))))
    high = F.when(has, to_number(F.split_part(c, F.lit(sep), F.lit(2))))
    return low, high


def drug_end_date(start: Column | str, days: Column | str, offset: int = -1) -> Column:
    """End date of a drug supply: start + days + offset (offset -1 counts the first day)."""
    d = to_whole_number(days)
    return F.date_add(col_of(start), d + F.lit(offset))


def drug_quantity(days: Column | str, dose: Column | str, times: Column | str) -> Column:
    """Dispensed quantity days x dose x times; null when any part is not a number."""
    return to_number(days) * to_number(dose) * to_number(times)


def body_mass_index(weight_kg: Column | str, height_cm: Column | str) -> Column:
    """kg / m^2 rounded half-even to one decimal; null unless both are positive."""
    w = col_of(weight_kg)
    h = col_of(height_cm)
    m = h * F.lit(0.01)
    raw = F.try_divide(w, m * m)
    return F.when((w > 0) & (h > 0), F.bround(raw, 1))
