"""Predictions for people who arrived after the rating model was fitted.

The model's film factors stay as they are.  A newcomer's own factors are the
least-squares answer to their ratings, with the penalty that the model uses, so
one small system of equations per person replaces another fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fitted_people(model: ALSModel, ratings: DataFrame, penalty: float) -> DataFrame:
    """Factors of everybody with ratings of films that ``model`` knows:
    ``(user_id, person array<double>)``.

    The factors p minimise the sum of (rating - p.q)^2 over the person's n
    ratings plus penalty * n * |p|^2, where q are a film's factors.  The sums
    that this takes are aggregated by Spark, so it doesn't matter how many
    ratings a person has.
    """
    rank = model.rank
    films = model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), F.col("features").cast("array<double>").alias("q"))
    known = ratings.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).join(films, "movie_id")
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(F.col("q")[i] * F.col("q")[j]) for i, j in upper]).alias("products"),
        F.array(*[F.sum(F.col("q")[i] * F.col("rating")) for i in range(rank)]).alias("weighted"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.array(upper).T
        for batch in batches:
            if len(batch):
                left = np.zeros((len(batch), rank, rank))
                left[:, rows, columns] = left[:, columns, rows] = np.vstack(batch["products"])
                left += penalty * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
                people = np.linalg.solve(left, np.vstack(batch["weighted"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": batch["user_id"], "person": list(people)})

    return sums.mapInPandas(solve, "user_id long, person array<double>")


def predicted(people: DataFrame, films: DataFrame) -> DataFrame:
    """``films`` (with ``factors``) for each of ``people``, plus ``prediction``.
    Every person gets every film; films are dealt to blocks, and each block meets
    all people in a task of its own."""
    blocks = int(films.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    product = F.aggregate(F.zip_with("person", "factors", lambda p, q: p * q), F.lit(0.0), lambda total, x: total + x)
    return (films.withColumn("block", F.pmod(F.hash("movie_id"), F.lit(blocks)))
            .join(people.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))), "block")
            .withColumn("prediction", product).drop("person", "block"))


def newcomer_predictions(model: ALSModel, newcomers: DataFrame, movies: DataFrame, penalty: float = 0.01) -> DataFrame:
    """What every newcomer would rate every film that ``model`` knows:
    ``(user_id, movie_id, title, rated, prediction, factors)``.

    ``newcomers`` holds their ratings; people who rated none of these films are
    left out.  ``rated`` tells whether the person rated the film.
    """
    titles = movies.groupBy("movie_id").agg(F.max("title").alias("title"))
    films = (model.itemFactors.select(F.col("id").cast("bigint").alias("movie_id"), F.col("features").alias("factors"))
             .join(titles, "movie_id", "left"))
    own = newcomers.select("user_id", "movie_id").distinct().withColumn("rated", F.lit(True))
    return (predicted(fitted_people(model, newcomers, penalty), films).join(own, ["user_id", "movie_id"], "left")
            .select("user_id", "movie_id", "title", F.coalesce("rated", F.lit(False)).alias("rated"), "prediction", "factors"))
