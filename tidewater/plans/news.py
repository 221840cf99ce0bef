"""News-event jobs over a data folder holding ``news_events`` and ``event_codes``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_SQL``
constants state the same results in plain SQL over tables of the same names
and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import events as ev
from tidewater.operators.imports import import_news_exports
from tidewater.operators.relations import actor_pair_relations, conflict_episodes
from tidewater.operators.views import sql_over_view
from tidewater.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_events")


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_codes")


def top_event_types_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent event codes with their dictionary descriptions."""
    return ev.top_event_types(_events(spark, data_dir), _codes(spark, data_dir), k=10)


TOP_EVENT_TYPES_SQL = """
SELECT count(*) AS number, c.code, c.description
FROM news_events e JOIN event_codes c ON e.event_code = c.code
GROUP BY c.code, c.description
ORDER BY number DESC, c.code
LIMIT 10
"""


def described_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with a known code, plus its code and description."""
    return ev.describe_events(_events(spark, data_dir), _codes(spark, data_dir))


DESCRIBED_EVENTS_SQL = """
SELECT e.*, c.code, c.description
FROM news_events e JOIN event_codes c ON e.event_code = c.code
"""


def russian_and_american_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose first-actor code is exactly RUS or USA."""
    return ev.events_by_actor_code(_events(spark, data_dir), ("RUS", "USA"))


EVENTS_BY_ACTOR_CODE_SQL = """
SELECT event_id, day, actor_code, actor_name, actor2_place, action_place, source_url
FROM news_events WHERE actor_code IN ('RUS', 'USA')
"""


def top_civilian_actors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most mentioned actor names among civilian (CVL) events."""
    return ev.top_actors(_events(spark, data_dir), actor_code="CVL", k=10)


TOP_CIVILIAN_ACTORS_SQL = """
SELECT actor_name AS actor, count(actor_name) AS number
FROM news_events WHERE actor_code = 'CVL'
GROUP BY actor_name
ORDER BY number DESC, actor ASC NULLS LAST
LIMIT 10
"""


# The same ranking in SQL over a temporary view; values arrive as named
# parameters, never spliced into the statement.
TOP_ACTORS_VIEW_SQL = """
SELECT actor_name AS actor, count(actor_name) AS number
FROM news_events_view WHERE actor_code = :actor_code
GROUP BY actor_name
ORDER BY number DESC, actor ASC NULLS LAST
LIMIT :k
"""


def top_civilian_actors_by_sql(spark: SparkSession, data_dir: str, actor_code: str = "CVL",
                               k: int = 10) -> DataFrame:
    """Ten most mentioned civilian actor names, written as parameterised SQL
    over a temporary view of the events."""
    return sql_over_view(_events(spark, data_dir), "news_events_view", TOP_ACTORS_VIEW_SQL,
                         actor_code=actor_code, k=k)


def top_event_types_per_actor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For RUS and USA, the ten most frequent described event types each."""
    return ev.top_event_types_by_actor(_events(spark, data_dir), _codes(spark, data_dir),
                                       ("RUS", "USA"), k=10)


TOP_EVENT_TYPES_BY_ACTOR_SQL = """
SELECT actor_code, CAST(rank AS INTEGER) AS rank, code, description, number FROM (
  SELECT actor_code, code, description, number,
         row_number() OVER (PARTITION BY actor_code ORDER BY number DESC, code) AS rank
  FROM (
    SELECT e.actor_code, c.code, c.description, count(*) AS number
    FROM news_events e JOIN event_codes c ON e.event_code = c.code
    WHERE e.actor_code IN ('RUS', 'USA')
    GROUP BY e.actor_code, c.code, c.description))
WHERE rank <= 10
"""


def actor_pair_relation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, who acts towards whom, how often, and how hostile or friendly."""
    return actor_pair_relations(_events(spark, data_dir))


ACTOR_PAIR_RELATIONS_SQL = """
SELECT month_year, actor_code, actor2_code, count(*) AS events,
       count(*) FILTER (WHERE quad_class IN ('3', '4')) AS conflicts,
       CAST(sum(score) AS DOUBLE) / count(score) AS goldstein
FROM (SELECT DISTINCT event_id, month_year, actor_code, actor2_code, quad_class,
             CASE WHEN regexp_full_match(goldstein_scale, '-?[0-9]{1,9}([.][0-9]{1,6})?')
                  THEN TRY_CAST(goldstein_scale AS DECIMAL(15, 6)) END AS score
      FROM news_events WHERE actor_code IS NOT NULL AND actor2_code IS NOT NULL)
GROUP BY month_year, actor_code, actor2_code
"""


def news_export_import_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Import full 58-field exports from a folder: each event once, line counts logged."""
    return import_news_exports(spark, export_dir).events


def conflict_episode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of conflict between two actors: when each began and ended, and how intense it was."""
    return conflict_episodes(_events(spark, data_dir))


CONFLICT_EPISODES_SQL = """
WITH e AS (SELECT DISTINCT event_id, least(actor_code, actor2_code) AS actor_a, greatest(actor_code, actor2_code) AS actor_b,
                  CAST(try_strptime(day, '%Y%m%d') AS DATE) AS day
           FROM news_events WHERE quad_class IN ('3', '4') AND actor_code <> actor2_code AND regexp_full_match(day, '[0-9]{8}')),
d AS (SELECT actor_a, actor_b, day, count(*) AS events FROM e WHERE day IS NOT NULL GROUP BY ALL),
s AS (SELECT *, coalesce(day - lag(day) OVER w > 7, true) AS starts FROM d WINDOW w AS (PARTITION BY actor_a, actor_b ORDER BY day)),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY actor_a, actor_b ORDER BY day) AS episode FROM s)
SELECT actor_a, actor_b, min(day) AS start_day, max(day) AS end_day, count(*) AS conflict_days, CAST(sum(events) AS BIGINT) AS events
FROM n GROUP BY actor_a, actor_b, episode
"""


def news_event_preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 events by event id, for inspection."""
    return ev.preview(_events(spark, data_dir), n=100, order_by=["event_id"])


NEWS_EVENT_PREVIEW_SQL = """
SELECT * FROM news_events ORDER BY event_id LIMIT 100
"""
