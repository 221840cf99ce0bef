"""Social-post reports over the nested post table.

Body, declared languages and posting device live under ``object``; the
author and posting time are top-level.  Nested fields are selected by path,
so the Parquet scan reads only the leaves a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import hashtags, mentions

BODY = "object.body"
LANGUAGES = "object.actor.languages"
DEVICE = "object.generator.display_name"
AUTHOR = "actor.display_name"


def schema_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Leaf field paths of a schema joined with '.', with SQL type names.

    Structs are descended into; arrays, maps and their elements are leaves.
    """
    out: list[tuple[str, str]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(schema_paths(field.dataType, path + "."))
        else:
            out.append((path, field.dataType.simpleString()))
    return out


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows ``(path, type)``, built in the JVM."""
    entries = [F.struct(F.lit(path).alias("path"), F.lit(dtype).alias("type"))
               for path, dtype in schema_paths(df.schema)]
    return spark.range(1).select(F.inline(F.array(*entries)))


def post_bodies(posts: DataFrame) -> DataFrame:
    """Every non-null body, unchanged: ``(body)``."""
    return posts.select(F.col(BODY).alias("body")).where(F.col("body").isNotNull())


def posts_by_author(posts: DataFrame, author: str = "Tessaly Brunvik") -> DataFrame:
    """Bodies written by one author (exact display name): ``(messages)``."""
    return (posts.where((F.col(AUTHOR) == F.lit(author)) & F.col(BODY).isNotNull())
            .select(F.col(BODY).alias("messages")))


def posts_per_author(posts: DataFrame) -> DataFrame:
    """Posts per non-null display name, bodiless posts included: ``(user, number)``."""
    return (posts.where(F.col(AUTHOR).isNotNull())
            .groupBy(F.col(AUTHOR).alias("user")).agg(F.count(F.lit(1)).alias("number")))


def bodies_containing(posts: DataFrame, needle: str) -> DataFrame:
    """Whole bodies that contain ``needle`` anywhere: ``(body)``."""
    return post_bodies(posts).where(F.col("body").contains(needle))


def top_languages(posts: DataFrame, k: int = 3) -> DataFrame:
    """Most frequent whole declared-language lists: ``(number, language)``.

    Element order matters and the empty list is a group; ties go to the
    smaller list (element by element, a shorter prefix first).
    """
    return (posts.select(F.col(LANGUAGES).alias("language")).where(F.col("language").isNotNull())
            .groupBy("language").agg(F.count(F.lit(1)).alias("number"))
            .orderBy(F.col("number").desc(), F.col("language").asc())
            .limit(k).select("number", "language"))


def top_devices(posts: DataFrame, k: int = 3) -> DataFrame:
    """Most used posting devices: ``(number, device)``, ties by device."""
    return (posts.select(F.col(DEVICE).alias("device")).where(F.col("device").isNotNull())
            .groupBy("device").agg(F.count(F.lit(1)).alias("number"))
            .orderBy(F.col("number").desc(), F.col("device").asc())
            .limit(k).select("number", "device"))


def earliest_post(posts: DataFrame) -> DataFrame:
    """Smallest non-null ``posted_time`` as text: one row ``(posted)``."""
    return posts.agg(F.min("posted_time").alias("posted"))


def latest_post(posts: DataFrame) -> DataFrame:
    """Largest non-null ``posted_time`` as text: one row ``(posted)``."""
    return posts.agg(F.max("posted_time").alias("posted"))


def mention_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased ``@handle`` over all bodies: ``(handle, n)``."""
    return (posts.select(F.explode(mentions(F.col(BODY))).alias("handle"))
            .groupBy("handle").agg(F.count(F.lit(1)).alias("n")))


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased ``#tag`` over all bodies: ``(tag, n)``."""
    return (posts.select(F.explode(hashtags(F.col(BODY))).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))


def single_language_counts(posts: DataFrame) -> DataFrame:
    """Posts per single declared language, lists split into elements: ``(language, number)``."""
    return (posts.select(F.explode(F.col(LANGUAGES)).alias("language"))
            .where(F.col("language").isNotNull())
            .groupBy("language").agg(F.count(F.lit(1)).alias("number")))
