"""Short-text clustering by character bigrams.

A text becomes the list of its overlapping two-code-point sequences, hashed
into 1000 buckets of raw counts (``HashingTF``), and k-means groups the
vectors.  The featuriser and the centres are one ``PipelineModel`` saved to a
single folder, so training and scoring can never disagree on the hashing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.records import json_record
from tidewater.functions.text import BIGRAM_PATTERN, char_bigrams
from tidewater.operators.partitioning import dealt_by_key

NUM_FEATURES = 1000

# The bigram step as a pipeline stage: one code point gives itself, otherwise
# the overlapping pairs (same rule as ``functions.text.char_bigrams``).
BIGRAM_STAGE_SQL = (
    "SELECT *, CASE WHEN char_length(text) = 1 THEN array(text) "
    f"ELSE regexp_extract_all(text, '{BIGRAM_PATTERN}', 1) END AS grams FROM __THIS__"
)


def status_texts(statuses: DataFrame) -> DataFrame:
    """``(status_id, text)`` for every status with non-null text (empty kept)."""
    return statuses.where(F.col("text").isNotNull()).select("status_id", "text")


def json_records(statuses: DataFrame, key: str = "status_id") -> DataFrame:
    """``(status_id, value)``: each record as a JSON object of its non-null fields."""
    return statuses.select(key, json_record().alias("value"))


def bigram_lists(texts: DataFrame) -> DataFrame:
    """``(status_id, grams)`` for every non-null text."""
    return status_texts(texts).select("status_id", char_bigrams("text").alias("grams"))


def featuriser_stages(num_features: int = NUM_FEATURES) -> list:
    return [SQLTransformer(statement=BIGRAM_STAGE_SQL),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features)]


# The storage form of an ML vector: type 0 is sparse (indices, values), 1 dense.
_VECTOR_STRUCT = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def vector_entries(vector: str, size: int) -> F.Column:
    """Non-zero entries of an ML vector column as ``map<int,double>``.

    Sparse vectors map their stored indices to values directly (no dense
    expansion); dense vectors fall back to filtering all ``size`` slots.
    """
    stored = F.from_json(F.to_json(F.struct(F.col(vector).alias("v"))), _VECTOR_STRUCT)["v"]
    dense = F.map_filter(F.map_from_arrays(F.sequence(F.lit(0), F.lit(size - 1)),
                                           vector_to_array(vector)), lambda k, v: v != 0)
    sparse = F.map_filter(F.map_from_arrays(stored["indices"], stored["values"]),
                          lambda k, v: v != 0)
    return F.when(stored["type"] == 0, sparse).otherwise(dense)


def bucket_counts(texts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(status_id, n_grams, bucket_counts map<int,double>)``: hashed bigram
    counts, non-zero buckets only."""
    featurised = PipelineModel(stages=featuriser_stages(num_features)).transform(status_texts(texts))
    return featurised.select(
        "status_id",
        F.size("grams").cast("bigint").alias("n_grams"),
        vector_entries("features", num_features).alias("bucket_counts"))


def fit_text_clusters(texts: DataFrame, k: int = 10, max_iter: int = 40, seed: int = 1,
                      num_features: int = NUM_FEATURES, normalise: bool = False) -> PipelineModel:
    """Fit featuriser plus Euclidean k-means on every non-null text (repeats kept).

    Raw counts make long texts look alike; ``normalise=True`` scales each
    vector to unit length first (an L2 ``Normalizer`` saved in the model).
    The featurised input is persisted for the iterations and released after.
    """
    stages = featuriser_stages(num_features)
    features = "features"
    if normalise:
        stages.append(Normalizer(inputCol="features", outputCol="unit_features", p=2.0))
        features = "unit_features"
    featurised = (PipelineModel(stages=stages)
                  .transform(dealt_by_key(status_texts(texts), "status_id")).select(features).persist())
    try:
        kmeans = KMeans(featuresCol=features, predictionCol="cluster", k=k, maxIter=max_iter,
                        seed=seed, distanceMeasure="euclidean").fit(featurised)
    finally:
        featurised.unpersist()
    return PipelineModel(stages=stages + [kmeans])


def assign_clusters(model: PipelineModel, texts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(status_id, *keep, cluster)``: the nearest centre of each non-null text."""
    extra = [c for c in keep if c not in ("status_id", "text")]
    source = texts.where(F.col("text").isNotNull()).select("status_id", "text", *extra)
    return (model.transform(source)
            .select("status_id", *keep, F.col("cluster").cast("int").alias("cluster")))


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """``(cluster, size)``."""
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def language_counts(assigned: DataFrame) -> DataFrame:
    """``(cluster, lang, n)``: members of each cluster per declared language
    (null ``lang`` is its own group) - the table behind naming clusters."""
    return assigned.groupBy("cluster", "lang").agg(F.count(F.lit(1)).alias("n"))


def cluster_languages(assigned: DataFrame) -> DataFrame:
    """``(cluster, language)``: the most common declared language of each
    cluster's members, 'und' aside; null if no member declares one."""
    declared = assigned.withColumn("lang", F.when(F.col("lang") != "und", F.col("lang")))
    return majority_language(declared).select("cluster", F.col("majority_lang").alias("language"))


def label_undeclared(model: PipelineModel, languages: DataFrame, statuses: DataFrame) -> DataFrame:
    """``(status_id, cluster, language)`` for each status with a text but no
    declared language, once however often it was delivered."""
    undeclared = (statuses.where(F.col("text").isNotNull() & (F.coalesce("lang", F.lit("und")) == "und"))
                  .select("status_id", "text").dropDuplicates(["status_id"]))
    return (assign_clusters(model, undeclared).join(languages, "cluster", "left")
            .select("status_id", "cluster", "language"))


def majority_language(assigned: DataFrame) -> DataFrame:
    """Per cluster: size, the most common non-null ``lang`` (ties to the smaller
    text) and its share of the members with a language:
    ``(cluster, size, majority_lang, share)``."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                            F.count("lang").alias("with_lang"))
    by_lang = (assigned.where(F.col("lang").isNotNull())
               .groupBy("cluster", "lang").agg(F.count(F.lit(1)).alias("n")))
    first = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("lang").asc())
    top = (by_lang.withColumn("r", F.row_number().over(first)).where("r = 1")
           .select("cluster", F.col("lang").alias("majority_lang"), "n"))
    return (sizes.join(top, "cluster", "left")
            .select("cluster", "size", "majority_lang",
                    (F.col("n") / F.col("with_lang")).alias("share")))
