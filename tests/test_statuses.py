import json
import os
import subprocess
import sys
import time

import numpy as np
import pytest
from pyarrow import parquet
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import clusters as tc
from tidewater.plans import statuses as st
from tidewater.sources.schemas import STATUSES
from tidewater.streaming import activity


@pytest.mark.parametrize("job,sql", [
    (st.status_text_listing, st.STATUS_TEXTS_SQL),
    (st.char_bigram_listing, st.CHAR_BIGRAMS_SQL),
    (st.hourly_language_activity_report, st.HOURLY_LANGUAGE_ACTIVITY_SQL),
], ids=["texts", "bigrams", "activity"])
def test_status_jobs_match_sql(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_bigram_edge_cases(spark):
    df = spark.createDataFrame([(1, ""), (2, "a"), (3, "abab"), (4, "a😀b"), (5, None)],
                               "status_id bigint, text string")
    got = {r.status_id: r.grams for r in tc.bigram_lists(df).collect()}
    assert got == {1: [], 2: ["a"], 3: ["ab", "ba", "ab"], 4: ["a😀", "😀b"]}


def test_bucket_counts_sum_to_bigram_count(spark, data_dir):
    rows = st.bigram_hash_count_listing(spark, data_dir).collect()
    assert rows
    for r in rows:
        assert sum(r.bucket_counts.values()) == r.n_grams
    htf = HashingTF(numFeatures=1000)
    df = spark.createDataFrame([(1, "abab")], "status_id bigint, text string")
    counts = tc.bucket_counts(df).collect()[0].bucket_counts
    assert counts == {htf.indexOf("ab"): 2.0, htf.indexOf("ba"): 1.0}


def _write_batches(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, STATUSES)
        path = f"{folder}/part{i:03d}.parquet"
        df.toPandas().to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (base + i, base + i))


def _status_rows(start, n):
    """Made-up status records for stream tests."""
    import datetime as dt
    t = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    return [(start + j, t, 1, "someone", "en", f"text {start + j}") for j in range(n)]


@pytest.fixture(scope="module")
def trained(spark, data_root):
    d = f"{data_root}/sf0.01"
    path = st.train_text_cluster_model(spark, d)
    return d, path


def test_training_sizes_and_reload(spark, trained):
    d, path = trained
    statuses = spark.read.parquet(f"{d}/statuses.parquet")
    model = PipelineModel.load(path)
    a = tc.assign_clusters(model, statuses)
    sizes = tc.cluster_sizes(a).collect()
    assert len(sizes) <= 10 and sum(r.size for r in sizes) == statuses.where("text IS NOT NULL").count()
    b = tc.assign_clusters(PipelineModel.load(path), statuses)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_saved_model_is_for_these_files_only(spark, data_root, tmp_path, monkeypatch):
    statuses = parquet.read_table(os.path.join(data_root, "sf0.001", "statuses.parquet"))
    parquet.write_table(statuses.slice(0, 60), tmp_path / "statuses.parquet")
    path = st.train_text_cluster_model(spark, str(tmp_path))
    trained_again = []
    monkeypatch.setattr(st, "train_text_cluster_model", lambda *args: trained_again.append(args) or path)
    st.saved_text_cluster_model(spark, str(tmp_path))
    assert not trained_again
    parquet.write_table(statuses.slice(20, 60), tmp_path / "statuses.parquet")
    st.saved_text_cluster_model(spark, str(tmp_path))
    assert len(trained_again) == 1


def test_texts_go_to_nearest_centre(spark, trained):
    d, path = trained
    model = PipelineModel.load(path)
    centres = np.array(model.stages[-1].clusterCenters())
    statuses = spark.read.parquet(f"{d}/statuses.parquet").where("text IS NOT NULL")
    rows = model.transform(statuses.select("status_id", "text")).select("features", "cluster").collect()
    for r in rows:
        dist = ((centres - r.features.toArray()) ** 2).sum(axis=1)
        assert dist[r.cluster] <= dist.min() + 1e-9


def test_stream_filter_equals_batch_assignment(spark, trained):
    d, path = trained
    got = sorted(map(tuple, st.stream_cluster_filter_listing(spark, d).collect()))
    model = PipelineModel.load(path)
    statuses = spark.read.parquet(f"{d}/statuses.parquet")
    want = sorted(map(tuple, tc.assign_clusters(model, statuses, keep=("text",))
                      .where("cluster = 3").select("status_id", "text").collect()))
    assert got == want


def test_majority_language_purity(spark, trained):
    d, _ = trained
    rows = st.cluster_majority_language_report(spark, d).collect()
    statuses = spark.read.parquet(f"{d}/statuses.parquet").where("text IS NOT NULL AND lang IS NOT NULL")
    top_share = statuses.groupBy("lang").count().agg(F.max("count")).collect()[0][0] / statuses.count()
    with_lang = {r.cluster: r for r in rows if r.share is not None}
    purity = sum(r.size * r.share for r in with_lang.values()) / sum(r.size for r in with_lang.values())
    assert purity > top_share


def test_normalised_model_round_trip(spark, data_root, tmp_path):
    statuses = spark.read.parquet(f"{data_root}/sf0.01/statuses.parquet")
    model = tc.fit_text_clusters(statuses, k=5, max_iter=10, normalise=True)
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    a = sorted(map(tuple, tc.assign_clusters(model, statuses).collect()))
    b = sorted(map(tuple, tc.assign_clusters(again, statuses).collect()))
    assert a == b and len(a) == statuses.where("text IS NOT NULL").count()


def test_language_counts_add_up_to_cluster_sizes(spark, trained):
    d, _ = trained
    counts = st.cluster_language_count_report(spark, d).collect()
    sizes = {r.cluster: r.size for r in st.cluster_majority_language_report(spark, d).collect()}
    per_cluster = {}
    for r in counts:
        per_cluster[r.cluster] = per_cluster.get(r.cluster, 0) + r.n
    assert per_cluster == sizes


def test_plan_level_archive_and_preview(spark, trained):
    d, _ = trained
    statuses = spark.read.parquet(f"{d}/statuses.parquet")
    archived = st.status_archive_listing(spark, d).collect()
    assert len(archived) == statuses.count() <= st.ARCHIVE_TARGET
    assert {r.batch_id for r in archived} == {0}
    preview = st.stream_batch_preview_listing(spark, d).collect()
    assert [r.row for r in sorted(preview, key=lambda r: r.row)] == list(range(1, 11))
    first = statuses.where("text IS NOT NULL").orderBy("created_at", "status_id").limit(10).collect()
    assert [r.status_id for r in sorted(preview, key=lambda r: r.row)] == [r.status_id for r in first]


_LABEL_ELSEWHERE = """
import sys
from tidewater.plans import statuses
from tidewater.session import build_session
statuses.train_text_clusters_from_archive = None  # training would fail
spark = build_session("local[2]")
statuses.undeclared_language_label_listing(spark, sys.argv[1], sys.argv[2]).write.parquet(sys.argv[3])
"""


def test_languages_are_labelled_in_another_process(spark, data_root, tmp_path):
    d, labeller, out = f"{data_root}/sf0.01", str(tmp_path / "labeller"), str(tmp_path / "out")
    st.save_language_labeller(spark, d, labeller)
    subprocess.run([sys.executable, "-c", _LABEL_ELSEWHERE, d, labeller, out], check=True, timeout=300)
    got = spark.read.parquet(out).collect()
    here = st.undeclared_language_label_listing(spark, d, labeller).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, here))
    con = duck_connection(d)
    want = con.execute("SELECT DISTINCT status_id FROM statuses WHERE text IS NOT NULL AND coalesce(lang, 'und') = 'und'").fetchall()
    assert sorted((r.status_id,) for r in got) == sorted(want) and want
    with pytest.raises(Exception, match="(?i)exist"):
        st.undeclared_language_label_listing(spark, d, str(tmp_path / "missing"))
