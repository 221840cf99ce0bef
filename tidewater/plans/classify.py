"""Clinical classifier jobs over a data folder holding ``patients``.

Eight measurements predict the ``diabet`` class; 0 means 'not measured' and is
kept as is.  The split is 60/40 by a seeded hash of ``patient_id``.
"""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import classify as cl
from tidewater.operators.split import hash_split
from tidewater.sources.schemas import PATIENT_FEATURES
from tidewater.sources.tables import read_table

SEED = 11

_log = logging.getLogger(__name__)


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


def patient_classifier(spark: SparkSession, data_dir: str) -> cl.ClassifierRun:
    """Fit the penalised logistic classifier (penalty 0.3, mixing 0.5, at most
    100 iterations) on the 60% part and score the 40% part."""
    return cl.train_classifier(_patients(spark, data_dir), "patient_id", PATIENT_FEATURES,
                               "diabet", (0.6, 0.4), SEED, 100, 0.3, 0.5)


@dataclass
class ClassifierReport:
    """All outputs of one classifier fit: coefficients and intercept, hold-out
    predictions, confusion counts and correct/total."""

    coefficients: DataFrame
    predictions: DataFrame
    confusion: DataFrame
    holdout: DataFrame


def classifier_report(spark: SparkSession, data_dir: str) -> ClassifierReport:
    """Fit once and derive every classifier report from that fit."""
    run = patient_classifier(spark, data_dir)
    return ClassifierReport(run.coefficients(spark), run.scored_test,
                            cl.confusion_counts(run.scored_test),
                            cl.holdout_accuracy(run.scored_test))


def patient_feature_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's eight measurements as one ordered feature array."""
    return cl.feature_arrays(_patients(spark, data_dir), "patient_id", PATIENT_FEATURES)


PATIENT_FEATURES_SQL = """
SELECT patient_id, [CAST(pregnancy AS DOUBLE), CAST(glucose AS DOUBLE),
       CAST(arterial_pressure AS DOUBLE), CAST(skin_thickness AS DOUBLE),
       CAST(insulin AS DOUBLE), body_mass_index, heredity, CAST(age AS DOUBLE)] AS features
FROM patients
"""


def label_index_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class value to label index by descending frequency."""
    return (cl.label_index(_patients(spark, data_dir), "diabet")
            .select("diabet", "n", "label"))


LABEL_INDEX_SQL = """
SELECT diabet, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(diabet AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM (SELECT diabet, count(*) AS n FROM patients GROUP BY diabet)
"""


def patient_split_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's part, 'train' (60%) or 'test' (40%)."""
    return hash_split(_patients(spark, data_dir).select("patient_id"), ["patient_id"],
                      (0.6, 0.4), SEED)


def classifier_coefficient_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted coefficients in feature order, then the intercept."""
    return patient_classifier(spark, data_dir).coefficients(spark)


def classifier_prediction_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out patients with label, probability of class 1.0 and prediction."""
    return patient_classifier(spark, data_dir).scored_test


def classifier_confusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each (label, prediction) pair on the held-out part."""
    return cl.confusion_counts(patient_classifier(spark, data_dir).scored_test)


def classifier_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct hold-out predictions and the hold-out size; the fitted
    coefficients and intercept are logged."""
    run = patient_classifier(spark, data_dir)
    for name, value in run.coefficients(spark).toLocalIterator():
        _log.info("%s: %g", name, value)
    return cl.holdout_accuracy(run.scored_test)


def classifier_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine penalty settings by cross-validation and on the hold-out part, one of them chosen."""
    settings = cl.select_classifier(_patients(spark, data_dir), "patient_id", PATIENT_FEATURES, "diabet",
                                    penalties=(0.01, 0.1, 0.3), mixings=(0.0, 0.5, 1.0), weights=(0.6, 0.4), seed=SEED)
    return spark.createDataFrame([astuple(s) for s in settings],
                                 "penalty double, mixing double, cv_auc double, test_auc double, chosen boolean")


def majority_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the most frequent class among all patients (a trivial baseline)."""
    counts = _patients(spark, data_dir).groupBy("diabet").count()
    return counts.agg((F.max("count") / F.sum("count")).alias("share"))
