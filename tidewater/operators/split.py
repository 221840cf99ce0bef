"""Deterministic random splits.

A row's part depends only on a hash of its key columns and the seed, never on
partitioning or row order, so the same data splits the same way on one core
or a thousand executors, and a re-run after a lost executor gives the same
parts.  Rows with equal keys always land in the same part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 40


def unit_hash(keys: Sequence[Column | str], seed: int) -> Column:
    """A pseudo-random value in [0, 1) determined by ``keys`` and ``seed``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(_SCALE)) / F.lit(float(_SCALE))


def part_column(keys: Sequence[Column | str], weights: Sequence[float], seed: int,
                names: Sequence[str]) -> Column:
    """The name of the part each row falls in, with probabilities ``weights``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    total = float(sum(weights))
    u = unit_hash(keys, seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1], strict=True))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def hash_split(df: DataFrame, keys: Sequence[Column | str], weights: Sequence[float] = (0.6, 0.4),
               seed: int = 11, names: Sequence[str] = ("train", "test"),
               part_col: str = "part") -> DataFrame:
    """``df`` with a ``part`` column assigning each row to one of ``names``."""
    return df.withColumn(part_col, part_column(keys, weights, seed, names))
