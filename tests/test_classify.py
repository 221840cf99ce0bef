import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import classify as cl
from tidewater.operators.split import hash_split
from tidewater.plans import classify
from tidewater.sources.schemas import PATIENT_FEATURES


@pytest.mark.parametrize("job,sql", [
    (classify.patient_feature_listing, classify.PATIENT_FEATURES_SQL),
    (classify.label_index_listing, classify.LABEL_INDEX_SQL),
], ids=["features", "label_index"])
def test_classifier_inputs_match_sql(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_label_index_agrees_with_indexer(spark):
    df = spark.createDataFrame([(1,), (1,), (0,)], "diabet int")
    mapping = {r.diabet: r.label for r in cl.label_index(df, "diabet").collect()}
    assert mapping == {1: 0.0, 0: 1.0}
    fitted = StringIndexer(inputCol="diabet", outputCol="label").fit(df)
    assert fitted.labelsArray[0] == ["1", "0"]


def test_split_ignores_partitioning(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/patients.parquet").select("patient_id")
    a = {tuple(r) for r in hash_split(df.repartition(1), ["patient_id"]).collect()}
    b = {tuple(r) for r in hash_split(df.repartition(7), ["patient_id"]).collect()}
    assert a == b and len(a) == df.count()
    share = sum(1 for _, p in a if p == "train") / len(a)
    assert 0.57 <= share <= 0.63


@pytest.fixture(scope="module")
def run(spark, data_root):
    return classify.patient_classifier(spark, f"{data_root}/sf0.01")


def test_predictions_follow_coefficients(spark, run):
    coef = run.model.coefficients.toArray()
    rows = (run.scored_test.join(run.labelled.select("patient_id", *PATIENT_FEATURES), "patient_id")
            .collect())
    assert rows
    for r in rows:
        z = run.model.intercept + sum(c * float(r[f]) for c, f in zip(coef, PATIENT_FEATURES))
        assert abs(1 / (1 + math.exp(-z)) - r.probability) < 1e-9
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_fit_is_near_the_penalised_optimum(spark, run):
    train = (hash_split(run.labelled, ["patient_id"]).where("part = 'train'")
             .select(*PATIENT_FEATURES, "label").toPandas())
    x = train[list(PATIENT_FEATURES)].to_numpy(float)
    y = train["label"].to_numpy(float)
    std = x.std(axis=0, ddof=1)

    def objective(w, b):
        z = x @ w + b
        loss = np.mean(np.logaddexp(0, z) - y * z)
        ws = w * std
        return loss + 0.3 * (0.5 * np.abs(ws).sum() + 0.25 * (ws ** 2).sum())

    w0, b0 = run.model.coefficients.toArray(), run.model.intercept
    best = objective(w0, b0)
    rng = np.random.default_rng(0)
    for _ in range(200):
        step = rng.normal(size=9) * 0.01
        assert objective(w0 + step[:8] / np.where(std > 0, std, 1), b0 + step[8]) >= best - 1e-3


def test_confusion_and_accuracy(spark, run):
    conf = {(r.label, r.prediction): r.n for r in cl.confusion_counts(run.scored_test).collect()}
    assert set(conf) == {(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)}
    acc = cl.holdout_accuracy(run.scored_test).collect()[0]
    assert sum(conf.values()) == acc.total
    assert acc.correct == conf[(0.0, 0.0)] + conf[(1.0, 1.0)]
    majority = run.scored_test.groupBy("label").count().agg(F.max("count")).collect()[0][0]
    assert acc.correct >= 0.98 * majority


def test_coefficients_have_nine_rows(spark, run):
    names = [r.name for r in run.coefficients(spark).collect()]
    assert names == list(PATIENT_FEATURES) + ["intercept"]


def test_classifier_report_shares_one_fit(spark, data_root):
    rep = classify.classifier_report(spark, f"{data_root}/sf0.01")
    assert rep.coefficients.count() == 9
    total = rep.holdout.collect()[0].total
    assert sum(r.n for r in rep.confusion.collect()) == total == rep.predictions.count()


def test_scoring_works_after_an_observed_write(spark, small_dir, tmp_path):
    from pyspark.sql import Observation
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(str(tmp_path / "seen"))
    assert seen.get["n"] == 5
    assert classify.classifier_prediction_listing(spark, small_dir).count() > 0
    assert classify.classifier_confusion_report(spark, small_dir).count() == 4
    assert classify.classifier_holdout_report(spark, small_dir).first().total > 0


def _area(scored):
    """The chance that a row with label 1 scores higher than one with label 0, over all pairs."""
    ones, zeros = ([p for p, label in scored if label == wanted] for wanted in (1.0, 0.0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_selection_by_cross_validation(spark, data_root):
    """Areas equal a comparison of all pairs, and hold-out patients don't change the choice."""
    from pyspark.sql import functions as F

    from tidewater.operators.split import hash_split, unit_hash

    patients = spark.read.parquet(f"{data_root}/sf0.001/patients.parquet")
    options = {"penalties": (0.01, 0.3), "mixings": (0.0, 1.0)}
    found = cl.select_classifier(patients, "patient_id", PATIENT_FEATURES, "diabet", **options)
    assert [(s.penalty, s.mixing) for s in found] == [(p, m) for p in (0.01, 0.3) for m in (0.0, 1.0)]
    assert [s for s in found if s.chosen] == [max(found, key=lambda s: (s.cv_auc, s.penalty, s.mixing))]

    labelled = cl.assemble_features(cl.index_labels(patients, "diabet"), PATIENT_FEATURES)
    split = hash_split(labelled, ["patient_id"], (0.6, 0.4), 11).withColumn("fold", F.floor(unit_hash(["patient_id"], 12) * 5))
    train, test = split.where("part = 'train'"), split.where("part = 'test'")

    def area(fitted_on, scored):
        model = cl._classifier(100, regParam=0.3, elasticNetParam=0.0).fit(fitted_on)
        return _area([(r.probability[1], r.label) for r in model.transform(scored).select("probability", "label").collect()])

    ridge = found[2]
    assert abs(ridge.test_auc - area(train, test)) < 1e-3
    folds = [area(train.where(F.col("fold") != k), train.where(F.col("fold") == k)) for k in range(5)]
    assert abs(ridge.cv_auc - sum(folds) / 5) < 1e-3

    spoilt = patients.join(test.select("patient_id", F.lit(1).alias("held_out")), "patient_id", "left").withColumn(
        "glucose", F.when(F.col("held_out") == 1, 0).otherwise(F.col("glucose"))).drop("held_out")
    again = cl.select_classifier(spoilt, "patient_id", PATIENT_FEATURES, "diabet", **options)
    assert [round(s.cv_auc, 6) for s in again] == [round(s.cv_auc, 6) for s in found]
    assert any(abs(a.test_auc - b.test_auc) > 1e-6 for a, b in zip(again, found))


def test_selection_report_rows(spark, data_root):
    rows = classify.classifier_selection_report(spark, f"{data_root}/sf0.001").collect()
    assert len({(r.penalty, r.mixing) for r in rows}) == 9 and sum(r.chosen for r in rows) == 1


def test_selection_starts_few_tasks_for_few_patients(spark, small_dir, monkeypatch):
    """Every step of every fit starts a task for each part, so a small table is one part."""
    def parts(_, train):
        raise InterruptedError(train.rdd.getNumPartitions())

    monkeypatch.setattr(cl.CrossValidator, "fit", parts)
    with pytest.raises(InterruptedError, match="^1$"):
        cl.select_classifier(spark.read.parquet(f"{small_dir}/patients.parquet"), "patient_id", PATIENT_FEATURES, "diabet", (0.3,), (0.0,))
