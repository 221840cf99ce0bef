import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import recommend as rc
from tidewater.plans import recommend


@pytest.mark.parametrize("job,sql", [
    (recommend.rating_corpus_profile_report, recommend.RATING_CORPUS_PROFILE_SQL),
    (recommend.ratings_with_personal_listing, recommend.RATINGS_WITH_PERSONAL_SQL),
], ids=["profile", "with_personal"])
def test_rating_inputs_match_sql(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_split_is_stable_and_balanced(spark, data_root):
    d = f"{data_root}/sf0.01"
    corpus = recommend.rating_corpus(spark, d)
    a = sorted(tuple(r) for r in rc.split_ratings(corpus.repartition(1)).collect())
    b = sorted(tuple(r) for r in rc.split_ratings(corpus.repartition(5)).collect())
    assert a == b
    assert sorted(r[:4] for r in a) == sorted(tuple(r) for r in corpus.collect())
    share = sum(r[4] == "train" for r in a) / len(a)
    assert len(a) >= 10_000 and 0.48 <= share <= 0.52


@pytest.fixture(scope="module")
def run(spark, data_root):
    return recommend.rating_run(spark, f"{data_root}/sf0.01")


def _factors(model):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    films = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    return users, films


def test_predictions_are_factor_products(spark, run):
    users, films = _factors(run.model)
    rows = rc.predict(run.model, run.test).collect()
    train_users = {r.user_id for r in run.split.where("part = 'train'").select("user_id").distinct().collect()}
    train_films = {r.movie_id for r in run.split.where("part = 'train'").select("movie_id").distinct().collect()}
    assert set(users) == train_users and set(films) == train_films
    nan = 0
    for r in rows:
        if r.user_id in users and r.movie_id in films:
            assert abs(float(users[r.user_id] @ films[r.movie_id]) - r.prediction) < 1e-4
        else:
            assert math.isnan(r.prediction)
            nan += 1
    rep = rc.rmse_report(rc.predict(run.model, run.test)).collect()[0]
    assert rep.scored + rep.dropped == len(rows) and rep.dropped == nan
    assert math.isfinite(rep.rmse)


def test_stronger_model_beats_the_mean(spark, data_root):
    d = f"{data_root}/sf0.01"
    strong = recommend.rating_run(spark, d, max_iter=10, reg_param=0.1)
    rep = rc.rmse_report(rc.predict(strong.model, strong.test)).collect()[0]
    mean = strong.split.where("part = 'train'").agg(F.avg("rating")).collect()[0][0]
    scored = rc.predict(strong.model, strong.test).where(~F.isnan("prediction"))
    base = scored.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).collect()[0][0]
    assert rep.rmse < base


def test_personal_report_rows(spark, data_root, run):
    d = f"{data_root}/sf0.01"
    personal = {(r.movie_id, r.rating) for r in spark.read.parquet(f"{d}/personal_ratings.parquet").collect()}
    got = rc.titled_predictions(run.model, spark.read.parquet(f"{d}/personal_ratings.parquet"),
                                spark.read.parquet(f"{d}/movies.parquet")).collect()
    users, films = _factors(run.model)
    for r in got:
        assert (r.movie_id, r.rating) in personal
        assert abs(float(users[0] @ films[r.movie_id]) - r.prediction) < 1e-4


def test_factor_table_unique(spark, run):
    t = rc.factor_table(run.model)
    assert t.count() == t.select("kind", "id").distinct().count()
    assert {r.kind for r in t.select("kind").distinct().collect()} == {"user", "movie"}


@pytest.mark.parametrize("sf,first_fetch,growth", [("sf0.001", None, 4), ("sf0.001", 11, 2),
                                                   ("sf0.01", None, 4)])
def test_top_unseen_matches_brute_force(spark, data_root, sf, first_fetch, growth):
    small_dir = f"{data_root}/{sf}"
    corpus = recommend.rating_corpus(spark, small_dir)
    movies = spark.read.parquet(f"{small_dir}/movies.parquet")
    model = rc.fit_ratings_model(corpus)
    got = rc.top_unseen(model, corpus, movies, k=10, first_fetch=first_fetch, growth=growth).collect()
    users, films = _factors(model)
    catalogue = {r.movie_id for r in movies.select("movie_id").collect()}
    rated = {}
    for r in corpus.select("user_id", "movie_id").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    want = {}
    for u, uf in users.items():
        scored = sorted(((-float(uf @ films[m]), m) for m in films
                         if m in catalogue and m not in rated[u]))[:10]
        if scored:
            want[u] = [m for _, m in scored]
    by_user = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        by_user.setdefault(r.user_id, []).append(r.movie_id)
        assert r.movie_id not in rated[r.user_id]
    assert set(by_user) == set(want)
    for u in want:
        if by_user[u] != want[u]:
            # only float near-ties may order differently between the two dot products
            scores = {m: float(users[u] @ films[m]) for m in set(by_user[u]) | set(want[u])}
            assert [round(scores[m], 4) for m in by_user[u]] == [round(scores[m], 4) for m in want[u]]


def test_top_unseen_when_user_rated_nearly_everything(spark):
    rows = [(1, m, float(m % 5), 0) for m in range(1, 13)] + [(2, m, 3.0, 0) for m in (1, 2, 3)]
    corpus = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating float, ts bigint")
    movies = spark.createDataFrame([(m, f"film {m}") for m in range(1, 13)], "movie_id bigint, title string")
    model = rc.fit_ratings_model(corpus)
    got = rc.top_unseen(model, corpus, movies, k=10, first_fetch=11, growth=2).collect()
    assert not [r for r in got if r.user_id == 1]
    assert len([r for r in got if r.user_id == 2]) == 9


def test_top_unseen_does_not_depend_on_group_sizes(spark, run):
    """Everybody meets every film however people and films are dealt into tasks."""
    films = run.model.itemFactors.selectExpr("CAST(id AS BIGINT) AS movie_id")
    whole, dealt = (rc.top_unseen(run.model, run.split, films, people_per_task=people, films_per_task=some).collect()
                    for people, some in ((50_000, 200_000), (9, 40)))
    n_films = films.count()
    rated = run.split.join(films, "movie_id").groupBy("user_id").agg(F.count_distinct("movie_id").alias("n"))
    known = rated.join(run.model.userFactors.selectExpr("id AS user_id"), "user_id").collect()
    assert len(whole) == sum(min(10, n_films - r.n) for r in known)
    assert sorted(whole) == sorted(dealt)
    scored = rc.predict(run.model, spark.createDataFrame([r[:3:2] for r in whole], "user_id bigint, movie_id bigint")).collect()
    assert {(r.user_id, r.movie_id): r.prediction for r in scored} == {(r.user_id, r.movie_id): r.prediction for r in whole}


def test_top_unseen_stores_no_films_on_the_way(spark, run):
    """What is moved and stored must not grow with the films that people have seen."""
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)

    before = stored()
    assert rc.top_unseen(run.model, run.split, run.split.select("movie_id").distinct()).count()
    assert stored() <= before


def test_approx_distinct_users(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/ratings.parquet")
    est = rc.approx_distinct_users(df).collect()[0][0]
    exact = df.select("user_id").distinct().count()
    assert abs(est - exact) / exact <= 0.06


def test_ids_beyond_32_bits_fail(spark):
    corpus = spark.createDataFrame([(2**40, 1, 3.0, 0)], "user_id bigint, movie_id bigint, rating float, ts bigint")
    with pytest.raises(Exception):
        rc.fit_ratings_model(corpus)


def test_recommendation_report_bundle(spark, data_root):
    rep = recommend.recommendation_report(spark, f"{data_root}/sf0.01")
    prof = rep.profile.collect()[0]
    assert prof.num_ratings > 0 and prof.num_users > 0 and prof.num_movies > 0
    r = rep.rmse.collect()[0]
    assert r.scored > 0 and math.isfinite(r.rmse)
    assert rep.personal.count() <= 12


def test_prediction_keeps_64_bit_ids(spark, run):
    types = dict(rc.predict(run.model, run.test).dtypes)
    assert types["user_id"] == "bigint" and types["movie_id"] == "bigint"


def test_titles_missing_or_repeated_in_the_catalogue(spark):
    corpus = spark.createDataFrame([(u, m, float((u + m) % 5), 0) for u in range(1, 6) for m in range(1, 6)],
                                   "user_id bigint, movie_id bigint, rating float, ts bigint")
    model = rc.fit_ratings_model(corpus)
    personal = spark.createDataFrame([(1, 1, 4.0, 0), (1, 2, 3.0, 0), (1, 9, 1.0, 0)],
                                     "user_id bigint, movie_id bigint, rating float, ts bigint")
    movies = spark.createDataFrame([(1, "A"), (1, "B")], "movie_id bigint, title string")
    got = sorted((r.movie_id, r.title) for r in rc.titled_predictions(model, personal, movies).collect())
    assert got == [(1, "B"), (2, None)]


def test_rmse_comparison_rows(spark, data_root):
    rows = {r.model: r for r in recommend.rating_rmse_comparison_report(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == {"stated", "stronger", "train_mean"}
    assert rows["stronger"].rmse < rows["train_mean"].rmse
    assert rows["train_mean"].dropped == 0
    assert rows["stated"].scored + rows["stated"].dropped == rows["train_mean"].scored
