"""Query a DataFrame with SQL under a view name."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame


def sql_over_view(df: DataFrame, name: str, statement: str, **args: Any) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``statement`` over it.

    Values are passed as named parameters (``:param`` in the statement), never
    spliced into the SQL text.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement, args or None)
