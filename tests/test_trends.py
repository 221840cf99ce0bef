import datetime as dt
import os

import pytest

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators.relations import conflict_episodes
from tidewater.plans import news, posts


@pytest.mark.parametrize("job,sql", [
    (posts.trending_hashtag_report, posts.TRENDING_HASHTAGS_SQL),
    (news.conflict_episode_report, news.CONFLICT_EPISODES_SQL),
], ids=["hashtags", "episodes"])
def test_reports_match_sql(spark, data_dir, job, sql):
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck_connection(data_dir), sql))


def test_episodes_end_after_a_quiet_week(spark):
    """Invented events between two actors, in both directions."""
    days = ["20300101", "20300108", "20300108", "20300116", "20300230"]
    rows = [(i, day, "A", "B", "3") if i % 2 else (i, day, "B", "A", "4") for i, day in enumerate(days)]
    rows += [(0, "20300101", "B", "A", "4"), (9, "20300102", "A", "A", "4"), (10, "20300102", None, "A", "4"), (11, "20300110", "A", "B", "1")]
    events = spark.createDataFrame(rows, "event_id long, day string, actor_code string, actor2_code string, quad_class string")
    day = dt.date
    assert sorted(map(tuple, conflict_episodes(events).collect())) == [
        ("A", "B", day(2030, 1, 1), day(2030, 1, 8), 2, 3), ("A", "B", day(2030, 1, 16), day(2030, 1, 16), 1, 1)]
