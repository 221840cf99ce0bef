"""Film-rating jobs over a data folder holding ``ratings``, ``personal_ratings``
and ``movies``.

The corpus is every rating plus one person's own ratings (user 0); the model
is rank-10 ALS with 3 iterations and penalty 0.01, fitted on a seeded half of
the corpus (or on all of it, for recommendations).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import recommend as rc
from tidewater.sources.tables import read_table

SPLIT_SEED = 11
MODEL_SEED = 1
RANK, MAX_ITER, REG_PARAM = 10, 3, 0.01

_log = logging.getLogger(__name__)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _personal(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "personal_ratings")


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rating_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.append_ratings(_ratings(spark, data_dir), _personal(spark, data_dir))


@dataclass
class RatingRun:
    """The split corpus and the model fitted on its training half."""

    split: DataFrame
    model: ALSModel

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("part") == "test").drop("part")


def rating_run(spark: SparkSession, data_dir: str, max_iter: int = MAX_ITER,
               reg_param: float = REG_PARAM) -> RatingRun:
    split = rc.split_ratings(rating_corpus(spark, data_dir), (0.5, 0.5), SPLIT_SEED)
    train = split.where(F.col("part") == "train").drop("part")
    return RatingRun(split, rc.fit_ratings_model(train, RANK, max_iter, reg_param, MODEL_SEED))


@dataclass
class RecommendationReport:
    """All outputs of one modelling run, sharing one fitted model: the corpus
    profile, the hold-out RMSE with scored/unscorable counts, and the person's
    titled predictions."""

    profile: DataFrame
    rmse: DataFrame
    personal: DataFrame
    model: ALSModel


def recommendation_report(spark: SparkSession, data_dir: str) -> RecommendationReport:
    """Profile the corpus, fit once on the training half, and report RMSE and
    the person's titled predictions from that one model."""
    run = rating_run(spark, data_dir)
    return RecommendationReport(
        profile=rc.corpus_profile(_ratings(spark, data_dir), _movies(spark, data_dir)),
        rmse=rc.rmse_report(rc.predict(run.model, run.test)),
        personal=rc.titled_predictions(run.model, _personal(spark, data_dir),
                                       _movies(spark, data_dir)),
        model=run.model,
    )


def rating_corpus_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ratings, distinct raters and catalogue size, before modelling."""
    return rc.corpus_profile(_ratings(spark, data_dir), _movies(spark, data_dir))


RATING_CORPUS_PROFILE_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)) AS num_ratings,
       (SELECT count(DISTINCT user_id) FROM ratings) AS num_users,
       (SELECT count(*) FROM movies) AS num_movies
"""


def ratings_with_personal_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating corpus with one person's ratings appended."""
    return rating_corpus(spark, data_dir)


RATINGS_WITH_PERSONAL_SQL = """
SELECT user_id, movie_id, rating, ts FROM ratings
UNION ALL SELECT user_id, movie_id, rating, ts FROM personal_ratings
"""


def rating_split_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus row with its part, 'train' or 'test' (seeded halves)."""
    return rc.split_ratings(rating_corpus(spark, data_dir), (0.5, 0.5), SPLIT_SEED)


def rating_model_rmse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE with the counts of scored and unscorable test rows."""
    run = rating_run(spark, data_dir)
    return rc.rmse_report(rc.predict(run.model, run.test))


def held_out_prediction_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating for every held-out row (NaN when it cannot be scored)."""
    run = rating_run(spark, data_dir)
    return rc.predict(run.model, run.test).select("user_id", "movie_id", "rating", "prediction")


def personal_recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person's own rated films with titles, own rating and prediction.

    The corpus profile and the model's hold-out error are logged on the way.
    """
    report = recommendation_report(spark, data_dir)
    _log.info("rating corpus: %s", report.profile.first().asDict())
    _log.info("hold-out error: %s", report.rmse.first().asDict())
    return report.personal


def rating_factor_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent factors of every user and film in the training half."""
    return rc.factor_table(rating_run(spark, data_dir).model)


def top_unseen_recommendation_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten best-predicted catalogue films they have not rated."""
    corpus = rating_corpus(spark, data_dir)
    model = rc.fit_ratings_model(corpus, RANK, MAX_ITER, REG_PARAM, MODEL_SEED)
    return rc.top_unseen(model, corpus, _movies(spark, data_dir), k=10)


def rating_rmse_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the stated model, a stronger one (10 iterations,
    penalty 0.1) and the train-mean baseline on the same split:
    ``(model, rmse, scored, dropped)``, one row each."""
    stated = rating_run(spark, data_dir)
    stronger = rc.fit_ratings_model(stated.split.where(F.col("part") == "train").drop("part"),
                                    RANK, 10, 0.1, MODEL_SEED)
    train_mean = (stated.split.where(F.col("part") == "train")
                  .agg(F.avg("rating")).collect()[0][0]) or 0.0
    baseline = stated.test.withColumn("prediction", F.lit(train_mean).cast("float"))
    reports = [
        rc.rmse_report(rc.predict(stated.model, stated.test)).withColumn("model", F.lit("stated")),
        rc.rmse_report(rc.predict(stronger, stated.test)).withColumn("model", F.lit("stronger")),
        rc.rmse_report(baseline).withColumn("model", F.lit("train_mean")),
    ]
    out = reports[0].unionByName(reports[1]).unionByName(reports[2])
    return out.select("model", "rmse", "scored", "dropped")


def approx_distinct_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct raters."""
    return rc.approx_distinct_users(_ratings(spark, data_dir))
