"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\f\r"
_WHITE_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_array(text: Column) -> Column:
    """The words of a text as an array; null and blank texts give an empty one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return bind(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, _WHITE_SPACE_RUN)))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less any column whose name equals one of ``names``, whatever its case."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
