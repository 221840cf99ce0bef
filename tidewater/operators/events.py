"""News-event reports: filters, dictionary joins and top-k rankings.

Rankings aggregate before they join: events are counted per code with a
map-side partial aggregate (a hot code collapses to one row per task before
the shuffle), and only the per-code counts meet the dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


EVENT_LINK_COLUMNS = ("event_id", "day", "actor_code", "actor_name", "actor2_place",
                      "action_place", "source_url")


def events_by_actor_code(events: DataFrame, codes: Sequence[str] = ("RUS", "USA")) -> DataFrame:
    """Events whose first-actor code equals one of ``codes`` exactly (case and
    spaces matter; nulls never match), with day, actor, places and link."""
    return events.where(F.col("actor_code").isin(list(codes))).select(*EVENT_LINK_COLUMNS)


def describe_events(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Every event whose ``event_code`` has a dictionary entry, plus ``code`` and
    ``description``.  Exact string equality: '010' and '10' differ; null and
    unknown codes drop out.  The dictionary is broadcast when it is small."""
    dictionary = codes.select("code", "description")
    return events.join(dictionary, events["event_code"] == dictionary["code"], "inner")


def _code_counts(events: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    return (events.where(F.col("event_code").isNotNull())
            .groupBy(*group, "event_code").agg(F.count(F.lit(1)).alias("number")))


def top_event_types(events: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent described event codes: ``(number, code, description)``.

    Ties are broken by code ascending.  Counting happens before the join, which
    is exact because dictionary codes are unique.
    """
    counts = _code_counts(events)
    dictionary = codes.select("code", "description")
    joined = counts.join(dictionary, counts["event_code"] == dictionary["code"], "inner")
    return (joined.select("number", "code", "description")
            .orderBy(F.col("number").desc(), F.col("code").asc())
            .limit(k))


def top_event_types_by_actor(events: DataFrame, codes: DataFrame,
                             actor_codes: Sequence[str] = ("RUS", "USA"),
                             k: int = 10) -> DataFrame:
    """For each actor code of interest, its ``k`` most frequent described event
    types: ``(actor_code, rank, code, description, number)``."""
    counts = _code_counts(events.where(F.col("actor_code").isin(list(actor_codes))),
                          ["actor_code"])
    dictionary = codes.select("code", "description")
    joined = counts.join(dictionary, counts["event_code"] == dictionary["code"], "inner")
    rank_window = Window.partitionBy("actor_code").orderBy(F.col("number").desc(),
                                                           F.col("code").asc())
    return (joined.withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= k)
            .select("actor_code", "rank", "code", "description", "number"))


def top_actors(events: DataFrame, actor_code: str = "CVL", k: int = 10) -> DataFrame:
    """Most mentioned actor names under one actor code: ``(actor, number)``.

    ``number`` counts non-null names, so the null-name group (if any) has 0;
    ties are broken by name ascending with null last.
    """
    return (events.where(F.col("actor_code") == actor_code)
            .groupBy(F.col("actor_name").alias("actor"))
            .agg(F.count("actor_name").alias("number"))
            .orderBy(F.col("number").desc(), F.col("actor").asc_nulls_last())
            .limit(k))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
