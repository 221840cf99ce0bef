"""Column expressions for integer parsing and per-list statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign then ASCII digits, nothing else (\z: no trailing newline).
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_strict_integer(token: Column | str) -> Column:
    """True when ``token`` is '-'? digits and fits a signed 64-bit integer."""
    token = _c(token)
    return token.rlike(INTEGER_PATTERN) & token.try_cast("bigint").isNotNull()


def all_strict_integers(tokens: Column | str) -> Column:
    """True when every token of the array is a strict 64-bit integer (true for [])."""
    return F.forall(_c(tokens), is_strict_integer)


def as_bigints(tokens: Column | str) -> Column:
    """Cast an array of validated integer tokens to ``array<bigint>``."""
    return F.transform(_c(tokens), lambda t: t.cast("bigint"))


def list_sum(numbers: Column | str) -> Column:
    """64-bit sum of a list; 0 for an empty list."""
    return F.aggregate(_c(numbers), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def list_sum_multiples(numbers: Column | str, divisor: int = 5) -> Column:
    """Sum of the values divisible by ``divisor`` (negatives and 0 included); 0 if none."""
    return list_sum(F.filter(_c(numbers), lambda x: x % divisor == 0))


def list_max(numbers: Column | str) -> Column:
    return F.array_max(_c(numbers))


def list_min(numbers: Column | str) -> Column:
    return F.array_min(_c(numbers))


def list_distinct(numbers: Column | str) -> Column:
    """Distinct values in first-seen order."""
    return F.array_distinct(_c(numbers))
