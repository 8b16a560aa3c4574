"""Text cleansing expressions.

Every helper takes and returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: ASCII white space, vertical tab, next-line and every
# Unicode separator (no-break space, ideographic space, ...).
WHITE_SPACE = r"[\s\p{Z}\x{0B}\x{85}]"

# Cell values that the source extracts use for "missing" (compared exactly).
NULL_TOKENS = ("NA", "NULL", "nan")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apart(c: Column | str, work: Callable[[Column], Column]) -> Column:
    """``work(c)``, kept out of the code that Spark generates for a whole stage.

    Work on many columns would make that code too long for the JVM to compile. Spark runs a function
    over an array on its own, here one with a single item.
    """
    return F.get(F.transform(F.array(col_of(c)), work), F.lit(0))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(col_of(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or holds white space only."""
    c = col_of(c)
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def is_null_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True for a non-null cell that stands for a missing value: blank or a null token."""
    c = col_of(c)
    return c.isNotNull() & ((F.length(strip_ws(c)) == 0) | c.isin(*tokens))


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    def clean(text: Column) -> Column:
        # Few values start with white space; others are compared without a regular expression.
        visible = (text >= "!") & (text < "\x7f") & ~text.isin(*tokens)
        return F.when(visible | ~is_null_token(text, tokens), text)

    return apart(c, clean)


def cut_at(c: Column | str, delimiter: str) -> Column:
    """The text before the first delimiter (the whole text when there is none)."""
    return F.substring_index(col_of(c), delimiter, 1)


def code_stem(c: Column | str, delimiter: str = "-") -> Column:
    """Local diagnosis code cut at the delimiter, with every dot removed; no case change."""
    return F.replace(cut_at(c, delimiter), F.lit("."), F.lit(""))


def postcode_prefix(c: Column | str, n: int = 3) -> Column:
    """The first ``n`` characters of a postcode; null when it is shorter."""
    c = col_of(c)
    return F.when(F.length(c) >= n, F.substring(c, 1, n))


def pad_left(c: Column | str, width: int = 8, fill: str = "0") -> Column:
    """Left-pad to ``width``; longer values stay as they are (``lpad`` alone would cut them)."""
    c = col_of(c)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def composite_key(*parts: Column | str, sep: str = ";") -> Column:
    """Join key parts with a separator; null when any part is null (unlike ``concat_ws``)."""
    cols = [col_of(p) for p in parts]
    pieces: list[Column] = []
    for i, p in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p)
    return F.concat(*pieces)


def key_part(c: Column | str, index: int, sep: str = ";") -> Column:
    """The 1-based ``index``-th part of a composite key."""
    return F.split_part(col_of(c), F.lit(sep), F.lit(index))
