import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import newcomers as nc
from tidewater.operators.backtest import backtest
from tidewater.operators.recommend import fit_ratings_model
from tidewater.sources.schemas import RATINGS


def test_newcomers_get_least_squares_predictions(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.01"
    ratings = spark.read.parquet(f"{d}/ratings.parquet")
    fit_ratings_model(ratings).write().save(str(tmp_path / "model"))
    model = ALSModel.load(str(tmp_path / "model"))
    factors = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    known = sorted(factors)[:4]
    # Invented people; the last one knows no film of the model.
    people = spark.createDataFrame([(-1, known[0], 5.0, 1), (-1, known[1], 1.0, 1), (-1, known[1], 2.0, 2), (-1, 10**9, 1.0, 1),
                                    (-2, known[2], 3.0, 1), (-3, 10**9, 4.0, 1)], RATINGS)
    got = nc.newcomer_predictions(model, people, spark.read.parquet(f"{d}/movies.parquet")).collect()
    assert len(got) == 2 * len(factors)
    assert {(r.user_id, r.movie_id) for r in got if r.rated} == {(-1, known[0]), (-1, known[1]), (-2, known[2])}
    q, r = np.stack([factors[known[0]], factors[known[1]], factors[known[1]]]), np.array([5.0, 1.0, 2.0])
    p = np.linalg.solve(q.T @ q + 0.01 * 3 * np.eye(10), q.T @ r)
    for row in got:
        assert np.allclose(row.factors, factors[row.movie_id])
        if row.user_id == -1:
            assert abs(row.prediction - p @ factors[row.movie_id]) < 1e-3
    everyone = nc.fitted_people(model, ratings, 0.01)
    errors = ratings.join(everyone, "user_id").collect()
    predicted = np.array([np.dot(e.person, factors[e.movie_id]) for e in errors])
    actual = np.array([e.rating for e in errors])
    assert np.sqrt(np.mean((predicted - actual) ** 2)) < actual.std()


def test_backtest_shows_nothing_from_the_future(spark):
    """Invented ratings: film 3 becomes popular later and is not shown; person 3 arrives later."""
    past = [(u, m, 3.0, 10 * u + m) for u in (1, 2) for m in (1, 2)] + [(1, 4, 5.0, 5), (2, 5, 1.0, 6), (4, 1, 0.0, 7), (4, 1, 0.0, 7)]
    later = [(1, 5, 4.0, 100), (3, 1, 5.0, 100)]
    rows = {r.method: tuple(r)[1:] for r in backtest(spark.createDataFrame(past + later, RATINGS), 2).collect()}
    assert rows["popular"] == rows["model"] == (1, 1, 1, 1.0)
    assert {tuple(r)[1:] for r in backtest(spark.createDataFrame([], RATINGS)).collect()} == {(0, 0, 0, None)}
