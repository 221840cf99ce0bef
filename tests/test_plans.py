"""Physical-plan checks: pruning and pushdown reach the Parquet scan, rankings
are top-k rather than full sorts, aggregates are partial before the shuffle,
and the dictionary join is a broadcast."""

import re

import pytest

from tidewater.plans import baskets, lines, news, posts


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _nodes(plan: str) -> list[tuple[int, str, str]]:
    """``(number, operator, details)`` of each node section of a formatted plan
    (numbered from the scans upwards)."""
    out = []
    for block in re.split(r"\n(?=\(\d+\) )", plan.split("\n\n", 1)[1]):
        m = re.match(r"\((\d+)\) (\w+)", block.strip())
        if m:
            out.append((int(m.group(1)), m.group(2), block))
    return out


def _partial_before_exchange(plan: str, function: str) -> bool:
    nodes = _nodes(plan)
    partial = min(n for n, _, text in nodes if f"{function}(" in text)
    exchange = min(n for n, op, _ in nodes if op == "Exchange")
    return partial < exchange


@pytest.fixture(scope="module")
def d(data_root):
    return f"{data_root}/sf0.01"


def test_flagship_plan(spark, d):
    plan = _plan(news.top_event_types_report(spark, d))
    assert "ReadSchema: struct<event_code:string>" in plan
    assert "IsNotNull(event_code)" in plan
    assert "partial_count" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "TakeOrderedAndProject" in plan


def test_actor_filter_is_pushed_down(spark, d):
    plan = _plan(news.russian_and_american_events(spark, d))
    assert "PushedFilters: [In(actor_code, [RUS,USA])]" in plan
    assert "Exchange" not in plan


def test_describe_events_broadcasts_the_dictionary(spark, d):
    plan = _plan(news.described_events(spark, d))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job,schema", [
    (posts.top_devices_report, "struct<object:struct<generator:struct<display_name:string>>>"),
    (posts.mention_counts_report, "struct<object:struct<body:string>>"),
    (posts.posts_per_author_report, "struct<actor:struct<display_name:string>>"),
])
def test_nested_fields_are_pruned(spark, d, job, schema):
    assert f"ReadSchema: {schema}" in _plan(job(spark, d))


def test_word_count_aggregates_before_the_shuffle(spark, d):
    assert _partial_before_exchange(_plan(lines.word_count_report(spark, d)), "partial_count")


def test_baskets_deduplicate_before_the_shuffle(spark, d):
    plan = _plan(baskets.invoice_basket_listing(spark, d))
    assert _partial_before_exchange(plan, "partial_collect_set")
    assert "ReadSchema: struct<invoice_no:string,stock_code:string>" in plan


@pytest.mark.parametrize("job", [news.top_civilian_actors_report, posts.top_post_languages_report,
                                 posts.top_devices_report, news.news_event_preview_report])
def test_rankings_are_top_k_not_full_sorts(spark, d, job):
    plan = _plan(job(spark, d))
    assert "TakeOrderedAndProject" in plan and "Sort " not in plan.split("\n\n")[0]
