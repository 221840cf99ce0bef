"""Social-post jobs over a data folder holding the ``posts`` table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import languages
from tidewater.operators import posts as po
from tidewater.operators.relations import mention_influence
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table, stream_table, table_path
from tidewater.streaming import trends


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def post_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf field paths and types of the posts as stored (read from the file)."""
    return po.schema_table(spark, spark.read.parquet(table_path(data_dir, "posts")))


def post_body_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post body."""
    return po.post_bodies(_posts(spark, data_dir))


POST_BODIES_SQL = """
SELECT object.body AS body FROM posts WHERE object.body IS NOT NULL
"""


def top_post_languages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most frequent whole declared-language lists."""
    return po.top_languages(_posts(spark, data_dir), k=3)


TOP_POST_LANGUAGES_SQL = """
SELECT count(*) AS number, object.actor.languages AS language
FROM posts WHERE object.actor.languages IS NOT NULL
GROUP BY language ORDER BY number DESC, language LIMIT 3
"""


def earliest_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest posting time, compared as text."""
    return po.earliest_post(_posts(spark, data_dir))


EARLIEST_POST_SQL = "SELECT min(posted_time) AS posted FROM posts"


def latest_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest posting time, compared as text."""
    return po.latest_post(_posts(spark, data_dir))


LATEST_POST_SQL = "SELECT max(posted_time) AS posted FROM posts"


def top_devices_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most used posting devices."""
    return po.top_devices(_posts(spark, data_dir), k=3)


TOP_DEVICES_SQL = """
SELECT count(*) AS number, object.generator.display_name AS device
FROM posts WHERE object.generator.display_name IS NOT NULL
GROUP BY device ORDER BY number DESC, device LIMIT 3
"""


def posts_by_named_author(spark: SparkSession, data_dir: str,
                          author: str = "Tessaly Brunvik") -> DataFrame:
    """All bodies written by one author (default: the most prolific one)."""
    return po.posts_by_author(_posts(spark, data_dir), author)


POSTS_BY_AUTHOR_SQL = """
SELECT object.body AS messages FROM posts
WHERE actor.display_name = 'Tessaly Brunvik' AND object.body IS NOT NULL
"""


def posts_per_author_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts per author display name."""
    return po.posts_per_author(_posts(spark, data_dir))


POSTS_PER_AUTHOR_SQL = """
SELECT actor.display_name AS user, count(*) AS number
FROM posts WHERE actor.display_name IS NOT NULL GROUP BY user
"""


def posts_with_mentions_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole bodies containing '@'."""
    return po.bodies_containing(_posts(spark, data_dir), "@")


POSTS_WITH_MENTIONS_SQL = """
SELECT object.body AS body FROM posts WHERE contains(object.body, '@')
"""


def posts_with_hashtags_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole bodies containing '#'."""
    return po.bodies_containing(_posts(spark, data_dir), "#")


POSTS_WITH_HASHTAGS_SQL = """
SELECT object.body AS body FROM posts WHERE contains(object.body, '#')
"""


def mention_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each extracted @handle."""
    return po.mention_counts(_posts(spark, data_dir))


# RE2 has no look-behind, so the preceding character is matched (and consumed)
# instead; a consumed character can never itself start a mention.
MENTION_COUNTS_SQL = r"""
SELECT lower(h) AS handle, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(object.body, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2)) AS h
  FROM posts)
GROUP BY handle
"""


def mention_influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by influence: a mention counts for more from an influential account."""
    return mention_influence(_posts(spark, data_dir))


def hashtag_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each extracted #tag."""
    return po.hashtag_counts(_posts(spark, data_dir))


HASHTAG_COUNTS_SQL = r"""
SELECT lower(t) AS tag, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(object.body, '(^|[^\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]+)', 2)) AS t
  FROM posts)
GROUP BY tag
"""


def single_language_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per single declared language."""
    return po.single_language_counts(_posts(spark, data_dir))


SINGLE_LANGUAGE_COUNTS_SQL = """
SELECT language, count(*) AS number FROM (
  SELECT unnest(object.actor.languages) AS language FROM posts)
WHERE language IS NOT NULL GROUP BY language
"""


def trending_hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the ten hashtags whose use grew most within a week, from the post stream."""
    work = new_work_dir(spark, "trending-hashtags")
    trends.rank_hashtags(stream_table(spark, data_dir, "posts"), work)
    return trends.read_ranking(spark, work)


TRENDING_HASHTAGS_SQL = r"""
WITH p AS (SELECT DISTINCT id, CAST(TRY_CAST(posted_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, object.body AS body FROM posts
           WHERE regexp_full_match(posted_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.]\d+)?(Z|[+-]\d\d:\d\d)')),
t AS (SELECT DISTINCT id, day, lower(unnest(regexp_extract_all(body, '(^|[^\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]+)', 2))) AS tag FROM p),
c AS (SELECT day, tag, count(*) AS posts FROM t WHERE day IS NOT NULL GROUP BY ALL),
s AS (SELECT d.day, c.tag, CAST(coalesce(sum(c.posts) FILTER (d.day - c.day < 7), 0) AS BIGINT) AS posts,
             CAST(coalesce(sum(c.posts) FILTER (d.day - c.day >= 7), 0) AS BIGINT) AS before
      FROM (SELECT DISTINCT day FROM c) d JOIN c ON c.day BETWEEN d.day - 13 AND d.day GROUP BY ALL)
SELECT day, CAST(row_number() OVER w AS INT) AS rank, tag, posts, before, posts - before AS rise FROM s WHERE posts > before
WINDOW w AS (PARTITION BY day ORDER BY posts - before DESC, posts DESC, tag) QUALIFY row_number() OVER w <= 10
"""


def post_language_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language each post is written in, by a saved detector learned from statuses."""
    path = f"{new_work_dir(spark, 'languages')}/detector"
    languages.fit_detector(languages.declared_texts(read_table(spark, data_dir, "statuses"))).write().save(path)
    return languages.post_languages(PipelineModel.load(path), _posts(spark, data_dir))
