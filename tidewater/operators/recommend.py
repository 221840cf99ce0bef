"""Film recommendation with explicit-feedback matrix factorisation (ALS).

The corpus is a long ``(user_id, movie_id, rating, ts)`` table; the model is
``pyspark.ml`` ALS, whose blocked solver shuffles factor blocks rather than
ratings.  Splits hash whole rating rows, so a redelivered copy of a rating
always lands on the same side (no train/test leakage through duplicates).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.split import hash_split
from tidewater.session import ensure_checkpoint_dir

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# People and films whose scores are in memory at once, and films scored first.
_PEOPLE_AT_ONCE, _FILMS_AT_ONCE, _FIRST_FILMS = 512, 4096, 256
_NOTHING_FOUND = pa.table({"user_id": pa.array([], pa.int32()), "movie_id": pa.array([], pa.int32()),
                           "prediction": pa.array([], pa.float32())})


def corpus_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: distinct whole rating rows, distinct raters, catalogue rows.

    Distinct rows are counted per user (a two-level distinct aggregate that
    spreads a heavy rater over many tasks), then summed; the three figures
    are combined by a union and a global aggregate, not a cross join.
    """
    per_user = (ratings.groupBy("user_id")
                .agg(F.count_distinct("movie_id", "rating", "ts").alias("k")))
    rating_side = per_user.agg(F.sum("k").cast("bigint").alias("num_ratings"),
                               F.count(F.lit(1)).alias("num_users"))
    movie_side = movies.agg(F.count(F.lit(1)).alias("num_movies"))
    both = rating_side.unionByName(movie_side, allowMissingColumns=True)
    return both.agg(F.coalesce(F.max("num_ratings"), F.lit(0)).cast("bigint").alias("num_ratings"),
                    F.coalesce(F.max("num_users"), F.lit(0)).cast("bigint").alias("num_users"),
                    F.coalesce(F.max("num_movies"), F.lit(0)).cast("bigint").alias("num_movies"))


def append_ratings(ratings: DataFrame, personal: DataFrame) -> DataFrame:
    """All corpus rows plus one person's rows (matched by name); nothing merged."""
    return (ratings.select(*RATING_COLUMNS)
            .unionByName(personal.select(*RATING_COLUMNS)))


def split_ratings(corpus: DataFrame, weights: Sequence[float] = (0.5, 0.5),
                  seed: int = 11) -> DataFrame:
    """Corpus rows with ``part`` 'train' or 'test' by a seeded hash of the row."""
    return hash_split(corpus, list(RATING_COLUMNS), weights, seed)


def _checked_ids(df: DataFrame) -> DataFrame:
    """Fail fast when an id does not fit 32 bits (the solver's id type)."""
    def check(name: str):
        c = F.col(name)
        return (F.when((c < _INT_MIN) | (c > _INT_MAX),
                       F.raise_error(F.concat(F.lit(f"{name} outside 32-bit range: "),
                                              c.cast("string"))))
                .otherwise(c).alias(name))
    return df.select(check("user_id"), check("movie_id"), "rating")


def fit_ratings_model(train: DataFrame, rank: int = 10, max_iter: int = 3,
                      reg_param: float = 0.01, seed: int = 1) -> ALSModel:
    """Explicit-feedback ALS; zero ratings are trained on as real ratings.

    Pairs whose user or film is absent from ``train`` score NaN.
    """
    ensure_checkpoint_dir(train.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
              userCol="user_id", itemCol="movie_id", ratingCol="rating",
              implicitPrefs=False, nonnegative=False, coldStartStrategy="nan")
    return als.fit(_checked_ids(train))


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``prediction`` (float, NaN when the pair cannot be scored).

    The solver works on 32-bit ids; the ids are returned as 64-bit, like the input.
    """
    scored = model.transform(pairs)
    return scored.select(*[F.col(c).cast("bigint").alias(c) if c in ("user_id", "movie_id")
                           else F.col(c) for c in scored.columns])


def rmse_report(scored: DataFrame) -> DataFrame:
    """One row ``(rmse, scored, dropped)``; unscored (NaN) rows are dropped and counted."""
    ok = ~F.isnan(F.col("prediction"))
    err = F.col("rating").cast("double") - F.col("prediction").cast("double")
    return scored.agg(F.sqrt(F.avg(F.when(ok, err * err))).alias("rmse"),
                      F.count_if(ok).alias("scored"),
                      F.count_if(~ok).alias("dropped"))


def drop_unscored(scored: DataFrame) -> DataFrame:
    """Rows with a null or NaN in any column removed."""
    return scored.na.drop()


def factor_table(model: ALSModel) -> DataFrame:
    """``(kind, id, factors)`` for every user and film the model knows."""
    users = model.userFactors.select(F.lit("user").alias("kind"),
                                     F.col("id").cast("bigint").alias("id"),
                                     F.col("features").alias("factors"))
    films = model.itemFactors.select(F.lit("movie").alias("kind"),
                                     F.col("id").cast("bigint").alias("id"),
                                     F.col("features").alias("factors"))
    return users.unionByName(films)


def titled_predictions(model: ALSModel, personal: DataFrame, movies: DataFrame) -> DataFrame:
    """Score one person's own rated films, drop the unscored ones and attach
    titles (null when a film is missing from the catalogue):
    ``(movie_id, title, rating, prediction)``."""
    scored = drop_unscored(predict(model, personal.select(*RATING_COLUMNS))
                           .select("movie_id", "rating", "prediction"))
    # one title per film, so a catalogue that repeats an id cannot multiply rows
    titles = movies.groupBy("movie_id").agg(F.max("title").alias("title"))
    return (scored.join(titles, "movie_id", "left")
            .select("movie_id", "title", "rating", "prediction"))


def _matrix(factors: pa.ChunkedArray) -> np.ndarray:
    """One row of numbers for each list; all lists are equally long."""
    return factors.combine_chunks().flatten().to_numpy().reshape(len(factors), -1)


def _best_unseen(people: pa.Table, films: pa.Table, k: int, first_fetch: int, growth: int) -> pa.Table:
    """The ``k`` best of these films for each of these people, without those they rated.

    Matrix products find the films that may be among the best; only those are scored
    again, adding in the order of ``predict``, so that both give the same numbers.
    """
    if not len(people) or not len(films):
        return _NOTHING_FOUND
    order = np.argsort(films["movie_id"].to_numpy())
    movie_ids = films["movie_id"].to_numpy()[order]
    film_factors = _matrix(films["factors"])[order]
    # Twice the most by which two orders of adding can differ, for a person of length 1.
    doubt = 2 * film_factors.shape[1] * np.finfo(np.float32).eps * np.linalg.norm(film_factors, axis=1).max()
    found = []
    for start in range(0, len(people), _PEOPLE_AT_ONCE):
        some = people.slice(start, _PEOPLE_AT_ONCE).combine_chunks()
        factors = _matrix(some["factors"])
        # Where the films that each person rated stand among these, in film order.
        seen = some["seen"].combine_chunks()
        rater, rated = seen.value_parent_indices().to_numpy(), seen.flatten().to_numpy()
        offered = np.isin(rated, movie_ids)
        rater, place = rater[offered], np.searchsorted(movie_ids, rated[offered])
        by_place = np.argsort(place)
        rater, place = rater[by_place], place[by_place]
        who, which, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32)
        floor = np.full(len(some), -np.inf, np.float32)
        slack = doubt * np.linalg.norm(factors, axis=1)
        low, width = 0, first_fetch
        while low < len(movie_ids):
            high = low + width
            scores = factors @ film_factors[low:high].T
            here = slice(*np.searchsorted(place, (low, min(high, len(movie_ids)))))
            scores[rater[here], place[here] - low] = -np.inf
            bar = (floor - slack).astype(np.float32)
            ahead = np.flatnonzero(scores.max(axis=1) > bar)
            rows, columns = np.divmod(np.flatnonzero(scores[ahead] > bar[ahead, None]), scores.shape[1])
            rows = ahead[rows]
            who, which = np.append(who, rows), np.append(which, columns + low)
            score = np.append(score, (factors[rows] * film_factors[columns + low]).cumsum(axis=1)[:, -1])
            best = np.lexsort((which, -score, who))
            rank = np.arange(len(best)) - np.searchsorted(who[best], who[best])
            best, rank = best[rank < k], rank[rank < k]
            who, which, score = who[best], which[best], score[best]
            floor[who[rank == k - 1]] = score[rank == k - 1]
            low, width = high, min(width * growth, _FILMS_AT_ONCE)
        found.append(pa.table({"user_id": some["user_id"].to_numpy()[who], "movie_id": movie_ids[which],
                               "prediction": score}))
    return pa.concat_tables(found)


def top_unseen(model: ALSModel, corpus: DataFrame, movies: DataFrame, k: int = 10,
               first_fetch: int | None = None, growth: int = 4,
               people_per_task: int = 50_000, films_per_task: int = 200_000) -> DataFrame:
    """For every user, the ``k`` best-scored catalogue films they never rated:
    ``(user_id, rank, movie_id, prediction)``, ties by movie id.

    Exact without scored pairs ever leaving a task: people and films are dealt
    into groups of bounded size, every group of people meets every group of films,
    and only each person's ``k`` best unseen films of a group are passed on.
    Within a task the first ``first_fetch`` films are scored, then ``growth`` times
    as many at each step, so that most films are compared with a good k-th best.
    """
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    crowds = max(math.ceil(model.userFactors.count() / people_per_task), 2 * parallelism)
    shelves = max(math.ceil(model.itemFactors.count() / films_per_task), 1)
    crowd = F.pmod(F.xxhash64("user_id"), F.lit(crowds)).cast("int").alias("crowd")
    shelf = F.pmod(F.xxhash64("movie_id"), F.lit(shelves)).cast("int").alias("shelf")

    def every(groups: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    ids = corpus.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"))
    seen = (ids.select("user_id", "movie_id", shelf).groupBy("user_id", "shelf")
            .agg(F.collect_set("movie_id").alias("seen")))
    factors = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("factors"))
    people = (factors.join(ids, "user_id", "left_semi").select("*", every(shelves).alias("shelf"))
              .join(seen, ["user_id", "shelf"], "left")
              .select(crowd, "shelf", "user_id", "factors", F.coalesce("seen", F.array().cast("array<int>")).alias("seen")))
    films = (model.itemFactors.select(F.col("id").alias("movie_id"), F.col("features").alias("factors"))
             .join(movies.select("movie_id"), "movie_id", "left_semi")
             .select(every(crowds).alias("crowd"), shelf, "movie_id", "factors"))

    def best(some_people: pa.Table, some_films: pa.Table) -> pa.Table:
        return _best_unseen(some_people, some_films, k, first_fetch or _FIRST_FILMS, growth)

    found = (people.groupBy("crowd", "shelf").cogroup(films.groupBy("crowd", "shelf"))
             .applyInArrow(best, "user_id int, movie_id int, prediction float"))
    order = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("movie_id").asc())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("user_id").cast("bigint").alias("user_id"), "rank",
                    F.col("movie_id").cast("bigint").alias("movie_id"), "prediction"))


def approx_distinct_users(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users (relative standard error ``rsd``);
    independent of row order and repeated rows."""
    return ratings.agg(F.approx_count_distinct("user_id", rsd).cast("double")
                       .alias("users_estimate"))
