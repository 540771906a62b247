"""Column helpers that the native text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and the five control characters from tab to carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The body may use its argument inside higher-order functions, where a plain
    expression would be evaluated anew for every array element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The stretches of ``text`` between white space."""
    return F.filter(F.split(text, f"[{WHITE_SPACE}]+"), lambda word: word != "")
