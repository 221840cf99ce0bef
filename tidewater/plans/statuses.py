"""Status-stream jobs over a data folder holding the ``statuses`` table.

The table stands in for the live feed: streaming jobs read it as a file
stream.  Files (archives, models, sinks, checkpoints) go to a fresh folder
under the shared checkpoint root of the session.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clusters as tc
from tidewater.session import new_work_dir, shared_root
from tidewater.sources.schemas import STATUSES
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import activity
from tidewater.streaming import archive as arc
from tidewater.streaming import scoring

ARCHIVE_TARGET = 10_000
CLUSTERS, MAX_ITER, MODEL_SEED = 10, 40, 1
CHOSEN_CLUSTER = 3

# Saved models by shared root, data folder and state of its files, so scoring
# jobs load the model a training run saved instead of training again.
_saved_models: dict[tuple[str, str, int], str] = {}


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def _model_key(spark: SparkSession, data_dir: str) -> tuple[str, str, int]:
    """What a saved model belongs to; new, changed or missing files of the table give another key."""
    files = (_statuses(spark, data_dir)
             .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct())
    state = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    return shared_root(spark), os.path.abspath(data_dir), state or 0


def status_stream(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The ``statuses`` table read as a stream, a bounded number of files per batch."""
    return stream_table(spark, data_dir, "statuses", files_per_batch)


def status_json_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status as one JSON document of its non-null fields."""
    return tc.json_records(_statuses(spark, data_dir))


def status_text_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every status that has one."""
    return tc.status_texts(_statuses(spark, data_dir))


STATUS_TEXTS_SQL = "SELECT status_id, text FROM statuses WHERE text IS NOT NULL"


def char_bigram_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status text split into overlapping two-character sequences."""
    return tc.bigram_lists(_statuses(spark, data_dir))


CHAR_BIGRAMS_SQL = """
SELECT status_id,
       CASE WHEN length(text) = 1 THEN [text]
            ELSE list_transform(range(1, length(text)), lambda i: substring(text, i, 2)) END AS grams
FROM statuses WHERE text IS NOT NULL
"""


def bigram_hash_count_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed bigram counts (1000 buckets) for every status text."""
    return tc.bucket_counts(_statuses(spark, data_dir))


def status_archive_listing(spark: SparkSession, data_dir: str,
                           target: int = ARCHIVE_TARGET) -> DataFrame:
    """Archive the status stream as per-batch JSON folders until more than
    ``target`` records are stored; returns the archived ``(batch_id, value)``."""
    work = new_work_dir(spark, "status-archive")
    arc.archive_stream(status_stream(spark, data_dir), f"{work}/archive",
                       f"{work}/checkpoint", target=target)
    return arc.read_archive(spark, f"{work}/archive")


@dataclass
class TrainedTextModel:
    """Where one training run put its archive and its model."""

    archive: str
    model: str


def train_text_clusters_from_archive(spark: SparkSession, data_dir: str,
                                     model_path: str | None = None) -> TrainedTextModel:
    """Archive the whole status stream, train the bigram k-means model on the
    archived texts and save featuriser and centres as one model folder: a new
    one at ``model_path``, by which other jobs can load it, or in the work folder."""
    key = _model_key(spark, data_dir)
    work = new_work_dir(spark, "text-clusters")
    archive = f"{work}/archive"
    arc.archive_stream(status_stream(spark, data_dir), archive, f"{work}/checkpoint",
                       target=None)
    texts = arc.read_archive_records(spark, archive, STATUSES)
    model = tc.fit_text_clusters(texts, CLUSTERS, MAX_ITER, MODEL_SEED)
    path = model_path or f"{work}/model"
    model.write().save(path)
    _saved_models[key] = path
    return TrainedTextModel(archive, path)


def train_text_cluster_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> str:
    """Train and save the text model; returns the model folder."""
    return train_text_clusters_from_archive(spark, data_dir, model_path).model


def saved_text_cluster_model(spark: SparkSession, data_dir: str,
                             model_path: str | None = None) -> PipelineModel:
    """Load the model at ``model_path``; without a path, the one this process
    saved for these very files, trained first if there is none.  A folder that is
    missing or cannot be read is an error."""
    path = model_path or _saved_models.get(_model_key(spark, data_dir))
    return PipelineModel.load(path or train_text_cluster_model(spark, data_dir))


def train_text_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the text model; report each cluster's size over the
    archived training texts, scored by the reloaded model."""
    trained = train_text_clusters_from_archive(spark, data_dir)
    texts = arc.read_archive_records(spark, trained.archive, STATUSES)
    return tc.cluster_sizes(tc.assign_clusters(PipelineModel.load(trained.model), texts))


def cluster_assignment_listing(spark: SparkSession, data_dir: str,
                               model_path: str | None = None) -> DataFrame:
    """Every status text with the nearest cluster of the saved model."""
    model = saved_text_cluster_model(spark, data_dir, model_path)
    return tc.assign_clusters(model, _statuses(spark, data_dir))


def cluster_majority_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster named by its members' most common declared language."""
    model = saved_text_cluster_model(spark, data_dir)
    return tc.majority_language(tc.assign_clusters(model, _statuses(spark, data_dir),
                                                   keep=("lang",)))


def cluster_language_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each text cluster per declared language."""
    model = saved_text_cluster_model(spark, data_dir)
    return tc.language_counts(tc.assign_clusters(model, _statuses(spark, data_dir),
                                                 keep=("lang",)))


def save_language_labeller(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train the text clusters and save them with their languages under ``path``,
    from which other jobs and processes can label statuses."""
    model = PipelineModel.load(train_text_cluster_model(spark, data_dir, f"{path}/model"))
    members = tc.assign_clusters(model, _statuses(spark, data_dir), keep=("lang",))
    tc.cluster_languages(members).write.parquet(f"{path}/languages")


def undeclared_language_label_listing(spark: SparkSession, data_dir: str,
                                      labeller_path: str | None = None) -> DataFrame:
    """Statuses of undeclared language, labelled by their text cluster's language.

    With ``labeller_path``, what another job saved there is loaded and nothing is
    trained; a labeller that is missing or cannot be read is an error.
    """
    path = labeller_path or new_work_dir(spark, "language-labeller")
    if labeller_path is None:
        save_language_labeller(spark, data_dir, path)
    return tc.label_undeclared(PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/languages"),
                               _statuses(spark, data_dir))


def hourly_language_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per hour and language, counted from the stream."""
    counts = new_work_dir(spark, "hourly-activity")
    activity.count_activity(status_stream(spark, data_dir), counts)
    return activity.read_activity(spark, counts)


HOURLY_LANGUAGE_ACTIVITY_SQL = """
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS hour_start, coalesce(lang, 'und') AS lang,
       count(DISTINCT status_id) AS statuses
FROM statuses GROUP BY ALL
"""


def stream_cluster_filter_listing(spark: SparkSession, data_dir: str,
                                  cluster: int = CHOSEN_CLUSTER) -> DataFrame:
    """Score the status stream with the saved model and keep one cluster's records."""
    model = saved_text_cluster_model(spark, data_dir)
    work = new_work_dir(spark, "cluster-filter")
    scoring.filter_stream_by_cluster(status_stream(spark, data_dir), model, cluster,
                                     f"{work}/sink", f"{work}/checkpoint")
    return scoring.read_sink(spark, f"{work}/sink", "status_id bigint, text string")


def stream_batch_preview_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten scored records of every micro-batch of the status stream."""
    model = saved_text_cluster_model(spark, data_dir)
    work = new_work_dir(spark, "stream-preview")
    scoring.preview_stream(status_stream(spark, data_dir), model, f"{work}/preview",
                           f"{work}/checkpoint", n=10)
    return scoring.read_preview(spark, f"{work}/preview")
