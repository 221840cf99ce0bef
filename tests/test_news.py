import pytest

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import events as ev
from tidewater.operators.relations import actor_pair_relations
from tidewater.plans import news

CASES = [
    (news.top_event_types_report, news.TOP_EVENT_TYPES_SQL),
    (news.described_events, news.DESCRIBED_EVENTS_SQL),
    (news.russian_and_american_events, news.EVENTS_BY_ACTOR_CODE_SQL),
    (news.top_civilian_actors_report, news.TOP_CIVILIAN_ACTORS_SQL),
    (news.top_event_types_per_actor_report, news.TOP_EVENT_TYPES_BY_ACTOR_SQL),
    (news.top_civilian_actors_by_sql, news.TOP_CIVILIAN_ACTORS_SQL),
    (news.actor_pair_relation_report, news.ACTOR_PAIR_RELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_news_jobs_match_sql(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_preview_is_first_rows_by_id(spark, data_dir):
    got = news.news_event_preview_report(spark, data_dir).collect()
    ids = [r.event_id for r in got]
    con = duck_connection(data_dir)
    want = [r[0] for r in con.execute(news.NEWS_EVENT_PREVIEW_SQL).fetchall()]
    assert ids == want and len(ids) == 100


def test_top_event_types_joins_after_counting(spark, data_dir):
    plan = news.top_event_types_report(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert plan.index("Join") < plan.index("HashAggregate")  # the plan lists the last step first
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan


def test_codes_are_compared_as_text(spark):
    events = spark.createDataFrame(
        [(1, "010"), (2, "10"), (3, "999"), (4, None), (5, "010")],
        "event_id bigint, event_code string")
    codes = spark.createDataFrame([("010", "ten padded"), ("10", "ten")], "code string, description string")
    got = {(r.code, r.number) for r in ev.top_event_types(events, codes).collect()}
    assert got == {("010", 2), ("10", 1)}


def test_top_actors_null_group_counts_zero(spark):
    events = spark.createDataFrame(
        [("CVL", "b"), ("CVL", "a"), ("CVL", None), ("CVL", None), ("USA", "z")],
        "actor_code string, actor_name string")
    got = [tuple(r) for r in ev.top_actors(events).collect()]
    assert got == [("a", 1), ("b", 1), (None, 0)]


def test_actor_code_match_is_exact(spark):
    events = spark.createDataFrame(
        [(1, "USA"), (2, "USAGOV"), (3, None), (4, "usa"), (5, "USA "), (6, "RUS")],
        "event_id bigint, actor_code string")
    for c in ("day", "actor_name", "actor2_place", "action_place", "source_url"):
        events = events.withColumn(c, events.actor_code)
    got = sorted(r.event_id for r in ev.events_by_actor_code(events).collect())
    assert got == [1, 6]


def test_actor_pairs_count_events_once_and_average_plain_numbers(spark):
    rows = [(1, "A", "B", "3", "0.1"), (1, "A", "B", "3", "0.1"), (2, "A", "B", "1", "-0.1"), (3, "A", "B", None, "1e3"),
            (4, "B", "A", "4", "7\n"), (5, "A", None, "4", "1"), (6, "A", "B ", "2", "-2.5")]
    events = spark.createDataFrame([(i, "203001", *r) for i, *r in rows], "event_id long, month_year string, actor_code string, "
                                   "actor2_code string, quad_class string, goldstein_scale string")
    got = {tuple(r)[1:] for r in actor_pair_relations(events).collect()}
    assert got == {("A", "B", 3, 1, 0.0), ("B", "A", 1, 1, None), ("A", "B ", 1, 0, -2.5)}
