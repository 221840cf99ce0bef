import numpy as np
import pytest

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import posts as po
from tidewater.operators.relations import mention_influence
from tidewater.plans import posts

CASES = [
    (posts.post_body_listing, posts.POST_BODIES_SQL),
    (posts.top_post_languages_report, posts.TOP_POST_LANGUAGES_SQL),
    (posts.earliest_post_time, posts.EARLIEST_POST_SQL),
    (posts.latest_post_time, posts.LATEST_POST_SQL),
    (posts.top_devices_report, posts.TOP_DEVICES_SQL),
    (posts.posts_by_named_author, posts.POSTS_BY_AUTHOR_SQL),
    (posts.posts_per_author_report, posts.POSTS_PER_AUTHOR_SQL),
    (posts.posts_with_mentions_listing, posts.POSTS_WITH_MENTIONS_SQL),
    (posts.posts_with_hashtags_listing, posts.POSTS_WITH_HASHTAGS_SQL),
    (posts.mention_counts_report, posts.MENTION_COUNTS_SQL),
    (posts.hashtag_counts_report, posts.HASHTAG_COUNTS_SQL),
    (posts.single_language_counts_report, posts.SINGLE_LANGUAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_post_jobs_match_sql(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def test_post_schema_paths(spark, data_dir):
    got = {tuple(r) for r in posts.post_schema_report(spark, data_dir).collect()}
    assert {p for p, _ in got} == {
        "id", "posted_time", "verb", "actor.id", "actor.display_name", "actor.preferred_username",
        "object.body", "object.actor.languages", "object.generator.display_name",
        "object.generator.link"}
    assert ("object.actor.languages", "array<string>") in got


def _posts(spark, rows):
    schema = ("id string, posted_time string, verb string, "
              "actor struct<id:string,display_name:string,preferred_username:string>, "
              "object struct<body:string,actor:struct<languages:array<string>>,"
              "generator:struct<display_name:string,link:string>>")
    return spark.createDataFrame(
        [(str(i), None, "post", ("a", "A", "a"), None if body is None and langs is None else
          (body, (langs,), ("dev", None))) for i, (body, langs) in enumerate(rows)], schema)


def test_language_lists_are_whole_values(spark):
    df = _posts(spark, [("x", ["en", "fr"]), ("x", ["fr", "en"]), ("x", []), ("x", None)])
    got = sorted((r.number, tuple(r.language)) for r in po.top_languages(df).collect())
    assert got == [(1, ()), (1, ("en", "fr")), (1, ("fr", "en"))]


def test_mentions_and_hashtags_extraction(spark):
    # made-up post bodies covering the edge cases of extraction
    df = _posts(spark, [("mail me at name@mail.example @Bob and @bob_2!", None),
                        ("C# is not a tag but #Straße and #ÉTÉ are", None),
                        ("@@x #a#b", None), (None, None)])
    handles = {tuple(r) for r in po.mention_counts(df).collect()}
    assert handles == {("bob", 1), ("bob_2", 1), ("x", 1)}
    tags = {tuple(r) for r in po.hashtag_counts(df).collect()}
    assert tags == {("straße", 1), ("été", 1), ("a", 1)}


def test_contains_filters_keep_whole_bodies(spark):
    df = _posts(spark, [("x@y.z", None), ("C#", None), (None, None)])
    assert [r.body for r in po.bodies_containing(df, "@").collect()] == ["x@y.z"]
    assert [r.body for r in po.bodies_containing(df, "#").collect()] == ["C#"]


def test_influence_follows_mentions(spark, data_dir):
    con = duck_connection(data_dir)
    pairs = con.execute(r"""
        SELECT author, handle, count(*) FROM (
          SELECT DISTINCT id, lower(actor.preferred_username) AS author,
                 lower(unnest(regexp_extract_all(object.body, '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2))) AS handle FROM posts)
        WHERE author <> handle GROUP BY author, handle""").fetchall()
    names = sorted({name for a, b, _ in pairs for name in (a, b)})
    place = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for a, b, n in pairs:
        weights[place[a], place[b]] = n
    total = weights.sum(1)
    rank = np.full(len(names), 1 / len(names))
    for _ in range(20):
        passed = (rank / np.where(total, total, 1)) @ weights
        rank = 0.15 / len(names) + 0.85 * (passed + rank[total == 0].sum() / len(names))
    got = {r.handle: (r.mentioned_by, r.rank) for r in posts.mention_influence_report(spark, data_dir).collect()}
    assert sorted(got) == names and sum(r for _, r in got.values()) == pytest.approx(1)
    for name, i in place.items():
        assert got[name] == ((weights[:, i] > 0).sum(), pytest.approx(rank[i], rel=1e-9))


def test_influence_without_mentions_is_empty(spark):
    assert mention_influence(_posts(spark, [("nobody", None), (None, None)])).count() == 0


def test_post_languages_agree_with_single_declared_ones(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = posts.post_language_listing(spark, d).collect()
    known = {r.lang for r in spark.read.parquet(f"{d}/statuses.parquet").select("lang").distinct().collect()} - {None, "und"}
    assert len(rows) == len({r.id for r in rows}) and {r.language for r in rows} <= known
    single = [r for r in rows if r.declared and len(r.declared) == 1 and r.declared[0] in known]
    assert len(single) >= 1000 and sum(r.language == r.declared[0] for r in single) >= 0.95 * len(single)


def test_bucket_counts_need_no_shuffle(spark, data_root):
    from tidewater.plans import statuses
    assert "Exchange" not in statuses.bigram_hash_count_listing(spark, f"{data_root}/sf0.01")._jdf.queryExecution().toString()
