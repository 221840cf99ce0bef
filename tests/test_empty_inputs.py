"""Jobs on empty inputs return empty (or zero) results instead of failing."""

from tidewater.operators import baskets as mb
from tidewater.operators import events as ev
from tidewater.operators import numbers, posts, recommend, words
from tidewater.sources.schemas import EVENT_CODES, MOVIES, NEWS_EVENTS, POSTS, RATINGS, RAW_LINES


def test_empty_reports(spark):
    lines = spark.createDataFrame([], RAW_LINES)
    assert words.word_count(lines).count() == 0
    assert tuple(numbers.totals(numbers.parse_number_lines(lines).valid).collect()[0]) == (0, 0, None, None)
    events = spark.createDataFrame([], NEWS_EVENTS)
    codes = spark.createDataFrame([], EVENT_CODES)
    assert ev.top_event_types(events, codes).count() == 0
    assert ev.top_actors(events).count() == 0
    p = spark.createDataFrame([], POSTS)
    assert posts.earliest_post(p).collect()[0].posted is None
    assert posts.mention_counts(p).count() == 0
    prof = recommend.corpus_profile(spark.createDataFrame([], RATINGS), spark.createDataFrame([], MOVIES))
    assert tuple(prof.collect()[0]) == (0, 0, 0)


def test_empty_baskets(spark):
    lines = spark.createDataFrame([], "invoice_no string, stock_code string, description string")
    mining = mb.mine_itemsets(spark, mb.build_baskets(lines), 0.02)
    assert mining.baskets == 0 and mining.itemsets.count() == 0
    assert mb.association_rules(mining).count() == 0
