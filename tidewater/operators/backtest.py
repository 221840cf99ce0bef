"""Test film recommendations on what people did next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import recommend as rc
from tidewater.operators.ranks import share_limits
from tidewater.session import ensure_checkpoint_dir


def most_popular_unseen(past: DataFrame, k: int = 10) -> DataFrame:
    """For everybody in ``past``, the ``k`` films with most raters that they have
    not rated, ties by film: ``(user_id, movie_id)``.

    Among the first k + n films of the ranking at most n are a person's own n
    films, so nobody is compared with the whole catalogue.
    """
    rated = past.select("user_id", "movie_id").distinct()
    # The catalogue, not the ratings, is ranked in one place.
    order = Window.orderBy(F.desc("raters"), "movie_id")
    ranking = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters")).select(
        "movie_id", F.row_number().over(order).alias("place"))
    films = ranking.count()
    own = rated.join(ranking, "movie_id").groupBy("user_id").agg(F.collect_list("place").alias("own"))
    first = F.sequence(F.lit(1), F.least(F.size("own") + k, F.lit(films)))
    return (own.select("user_id", F.explode(F.slice(F.array_except(first, "own"), 1, k)).alias("place"))
            .join(ranking, "place").select("user_id", "movie_id"))


def backtest(ratings: DataFrame, k: int = 10, past_fifths: int = 4, liked_from: float = 4.0, rank: int = 10,
             max_iter: int = 3, reg_param: float = 0.01, seed: int = 1) -> DataFrame:
    """How many of ``k`` recommended films people later liked, for the rating model
    and for plain popularity: ``(method, users, shown, hits, precision)``.

    The earliest ``past_fifths`` fifths of all ratings are the past, and so are
    those at the very time of its last one.  Both methods see nothing later.
    People take part if they were there and later liked a film that was known
    but new to them.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    known = ratings.where(~F.isnan("rating") & (F.abs("rating") < float("inf")))
    limits = share_limits(known, "ts")
    if not limits:
        return spark.createDataFrame([(m, 0, 0, 0, None) for m in ("model", "popular")],
                                     "method string, users long, shown long, hits long, precision double")
    past = known.where(F.col("ts") <= limits[past_fifths - 1])
    later = known.where((F.col("ts") > limits[past_fifths - 1]) & (F.col("rating") >= liked_from))
    liked = (later.select("user_id", "movie_id").distinct()
             .join(past, ["user_id", "movie_id"], "left_anti")
             .join(past, "movie_id", "left_semi").join(past, "user_id", "left_semi").checkpoint())
    own = past.join(liked, "user_id", "left_semi")
    model = rc.fit_ratings_model(past, rank, max_iter, reg_param, seed)
    shown = {"model": rc.top_unseen(model, own, past.select("movie_id").distinct(), k),
             "popular": most_popular_unseen(past, k).join(liked, "user_id", "left_semi")}
    hit = liked.withColumn("hit", F.lit(1))
    rows = [films.select("user_id", "movie_id").join(hit, ["user_id", "movie_id"], "left")
            .agg(F.count(F.lit(1)).alias("shown"), F.count("hit").alias("hits")).withColumn("method", F.lit(method))
            for method, films in shown.items()]
    users = liked.select("user_id").distinct().count()
    return rows[0].unionByName(rows[1]).select("method", F.lit(users).cast("bigint").alias("users"), "shown", "hits",
                                               F.try_divide("hits", "shown").alias("precision"))
