"""Stream jobs over tables that are stored as folders of several files."""

import os

import pytest
from pyarrow import parquet

from tests.helpers import assert_same_rows, rows_of_spark
from tidewater.plans import posts, statuses


@pytest.fixture(scope="module")
def folder_tables(small_dir, tmp_path_factory) -> str:
    """The streamed tables, each a folder of two files."""
    out = tmp_path_factory.mktemp("tables")
    for name in ("statuses", "posts"):
        table = parquet.read_table(f"{small_dir}/{name}.parquet")
        os.mkdir(out / f"{name}.parquet")
        half = table.num_rows // 2
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            parquet.write_table(part, out / f"{name}.parquet" / f"part-{i}.parquet")
    return str(out)


@pytest.mark.parametrize("job", [
    statuses.cluster_assignment_listing,
    statuses.cluster_majority_language_report,
    statuses.cluster_language_count_report,
    statuses.train_text_cluster_report,
    statuses.stream_cluster_filter_listing,
    posts.trending_hashtag_report,
    statuses.undeclared_language_label_listing,
], ids=lambda job: job.__name__)
def test_folders_give_the_rows_of_single_files(spark, small_dir, folder_tables, job):
    assert_same_rows(rows_of_spark(job(spark, folder_tables)), rows_of_spark(job(spark, small_dir)))


def test_preview_shows_every_file_of_a_folder(spark, folder_tables):
    shown = statuses.stream_batch_preview_listing(spark, folder_tables).groupBy("batch_id").count().collect()
    assert sorted(map(tuple, shown)) == [(0, 10), (1, 10)]
