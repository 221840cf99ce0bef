"""Binary classification with a penalised logistic regression.

Features are packed by ``VectorAssembler``; the label is indexed by class
frequency on the whole table before the split; the split is a keyed hash
split; the model is ``pyspark.ml`` logistic regression (distributed gradient
aggregation per iteration, input persisted for the iterations).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.partitioning import dealt_by_key
from tidewater.operators.split import hash_split, unit_hash
from tidewater.session import new_work_dir

# Rows that one task of a small model's fit takes at a time.
_ROWS_A_TASK = 200_000


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features") -> DataFrame:
    """Append a vector of ``cols`` as doubles, in order, with no scaling or imputing."""
    return VectorAssembler(inputCols=list(cols), outputCol=output,
                           handleInvalid="error").transform(df)


def feature_arrays(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``(key, features array<double>)`` as the model sees them."""
    return assemble_features(df, cols).select(key, vector_to_array("features").alias("features"))


def index_labels(df: DataFrame, label_source: str, output: str = "label") -> DataFrame:
    """Append ``output``: class values indexed by descending frequency (0.0 for
    the most frequent; ties by the value's text ascending)."""
    indexer = StringIndexer(inputCol=label_source, outputCol=output,
                            stringOrderType="frequencyDesc")
    return indexer.fit(df).transform(df)


def label_index(df: DataFrame, label_source: str) -> DataFrame:
    """The class mapping: ``(value, n, label)`` with the same ordering rule as
    ``index_labels``, computed over the (few) distinct class values."""
    order = Window.orderBy(F.col("n").desc(), F.col(label_source).cast("string").asc())
    return (df.groupBy(label_source).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("label", (F.row_number().over(order) - 1).cast("double")))


@dataclass
class ClassifierRun:
    """Everything one classification run produces."""

    labelled: DataFrame
    model: LogisticRegressionModel
    feature_cols: list[str]
    scored_test: DataFrame

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per feature, then ``intercept``: ``(name, value)``."""
        rows = [(name, float(v)) for name, v in
                zip(self.feature_cols, self.model.coefficients.toArray(), strict=True)]
        rows.append(("intercept", float(self.model.intercept)))
        entries = [F.struct(F.lit(name).alias("name"), F.lit(value).cast("double").alias("value"))
                   for name, value in rows]
        return spark.range(1).select(F.inline(F.array(*entries)))


class _StoredRegression(LogisticRegression):
    """Returns the saved and reloaded model: a freshly fitted one holds on to the
    session through its training summary and cannot always be sent to tasks."""

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        path = new_work_dir(dataset.sparkSession, "classifier")
        save_model(super()._fit(dataset), path)
        return LogisticRegressionModel.load(path)


def _classifier(max_iter: int, **params) -> LogisticRegression:
    """Features are standardised inside the penalty."""
    return _StoredRegression(featuresCol="features", labelCol="label", maxIter=max_iter, standardization=True,
                              fitIntercept=True, family="binomial", **params)


@dataclass
class Setting:
    """How a classifier with one penalty and mixing (the L1 share) does: the mean
    area under the curve over the folds, and the one on the hold-out part."""

    penalty: float
    mixing: float
    cv_auc: float
    test_auc: float
    chosen: bool = False


def select_classifier(df: DataFrame, key: str, feature_cols: Sequence[str], label_source: str,
                      penalties: Sequence[float], mixings: Sequence[float], weights: Sequence[float] = (0.6, 0.4),
                      seed: int = 11, max_iter: int = 100, folds: int = 5, parallelism: int = 8) -> list[Setting]:
    """Choose a penalty and mixing by cross-validation on the training part.

    Folds depend on ``key`` alone and are the same for all settings.  The hold-out
    part is scored by each setting's model of the whole training part and has no
    say in the choice.  On ties the higher penalty wins, then the higher mixing.
    ``parallelism`` fits run side by side.
    """
    labelled = assemble_features(index_labels(df, label_source), feature_cols)
    split = hash_split(labelled.select(key, "features", "label"), [key], weights, seed)
    fold = F.floor(unit_hash([key], seed + 1) * folds).cast("int")
    # Every step of every fit starts a task for each part, so parts follow the rows.
    parts = math.ceil(df.count() / _ROWS_A_TASK) or 1
    train = split.where(F.col("part") == "train").withColumn("fold", fold).repartition(parts, key).persist()
    test = split.where(F.col("part") == "test").repartition(parts, key).persist()
    classifier = _classifier(max_iter)
    grid = ParamGridBuilder().addGrid(classifier.regParam, penalties).addGrid(classifier.elasticNetParam, mixings).build()
    # Every distinct probability is a step of the curve, so ties count half.
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0)
    try:
        means = CrossValidator(estimator=classifier, estimatorParamMaps=grid, evaluator=area, numFolds=folds, foldCol="fold",
                               parallelism=parallelism).fit(train).avgMetrics
        with ThreadPool(parallelism) as pool:
            held_out = pool.map(inheritable_thread_target(df.sparkSession)(
                lambda setting: area.evaluate(classifier.fit(train, setting).transform(test))), grid)
        found = [Setting(p[classifier.regParam], p[classifier.elasticNetParam], float(mean), area_held_out)
                 for p, mean, area_held_out in zip(grid, means, held_out, strict=True)]
    finally:
        train.unpersist()
        test.unpersist()
    max(found, key=lambda s: (s.cv_auc, s.penalty, s.mixing)).chosen = True
    return found


def train_classifier(df: DataFrame, key: str, feature_cols: Sequence[str], label_source: str,
                     weights: Sequence[float] = (0.6, 0.4), seed: int = 11,
                     max_iter: int = 100, reg_param: float = 0.3,
                     elastic_net: float = 0.5) -> ClassifierRun:
    """Index labels on the whole table, split by ``key``, fit on the first part
    and score the second.
    """
    labelled = assemble_features(index_labels(df, label_source), feature_cols)
    split = hash_split(labelled, [key], weights, seed)
    train = dealt_by_key(split.where(F.col("part") == "train"), key).persist()
    try:
        model = _classifier(max_iter, regParam=reg_param, elasticNetParam=elastic_net).fit(train)
    finally:
        train.unpersist()
    test = split.where(F.col("part") == "test")
    scored = model.transform(test).select(
        key, "label", vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"))
    return ClassifierRun(labelled, model, list(feature_cols), scored)


def confusion_counts(scored: DataFrame) -> DataFrame:
    """``(label, prediction, n)`` for all four pairs of 0.0/1.0, zeros included."""
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = scored.sparkSession.range(4).select(
        F.floor(F.col("id") / 2).cast("double").alias("label"),
        (F.col("id") % 2).cast("double").alias("prediction"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """``(correct, total)``: test rows whose prediction equals the label, and all test rows."""
    return scored.agg(F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
                      F.count(F.lit(1)).alias("total"))


def save_model(model: LogisticRegressionModel | PipelineModel, path: str) -> None:
    """Save to a new folder (an existing folder is an error, never replaced)."""
    model.write().save(path)
