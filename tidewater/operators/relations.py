"""Who deals with whom: monthly relations and episodes of conflict between news
actors, and the influence of social accounts that mention each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.text import mentions
from tidewater.functions.times import compact_day
from tidewater.operators.posts import BODY
from tidewater.session import ensure_checkpoint_dir

#: Verbal and material conflict.
CONFLICT_CLASSES = ("3", "4")


def actor_pair_relations(events: DataFrame) -> DataFrame:
    """Per month and directed pair of actors: ``events``, ``conflicts`` and the
    mean ``goldstein`` score, null if no event has a plain number.

    An event that was delivered twice counts once; events without both actors
    are left out.  Scores are summed as decimals, so opposite ones cancel out.
    """
    plain = F.col("goldstein_scale").rlike(r"\A-?[0-9]{1,9}(\.[0-9]{1,6})?\z")
    score = F.when(plain, F.col("goldstein_scale").try_cast("decimal(15,6)"))
    pairs = (events.where(F.col("actor_code").isNotNull() & F.col("actor2_code").isNotNull())
             .select("event_id", "month_year", "actor_code", "actor2_code",
                     F.col("quad_class").isin(*CONFLICT_CLASSES).alias("conflict"), score.alias("score"))
             .dropDuplicates(["event_id"]))
    return (pairs.groupBy("month_year", "actor_code", "actor2_code")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("conflict").alias("conflicts"),
                 F.try_divide(F.sum("score").cast("double"), F.count("score")).alias("goldstein")))


def conflict_episodes(events: DataFrame, quiet_days: int = 7) -> DataFrame:
    """When two actors were in conflict: ``(actor_a, actor_b, start_day, end_day,
    conflict_days, events)``.

    It does not matter who acted.  An episode goes on while the next day with a
    conflict event is at most ``quiet_days`` later.  Events without two different
    actors or a real day are left out, and one delivered twice counts once.
    Events are counted per pair and day first, so a busy pair is a few rows.
    """
    both = F.col("actor_code"), F.col("actor2_code")
    known = (events.where(F.col("quad_class").isin(*CONFLICT_CLASSES) & (both[0] != both[1]))
             .select("event_id", F.least(*both).alias("actor_a"), F.greatest(*both).alias("actor_b"),
                     compact_day(F.col("day")).alias("day"))
             .where(F.col("day").isNotNull()).dropDuplicates(["event_id"]))
    days = known.groupBy("actor_a", "actor_b", "day").agg(F.count(F.lit(1)).alias("events"))
    in_order = Window.partitionBy("actor_a", "actor_b").orderBy("day")
    pause = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)), F.lit(0))
    return (days.withColumn("pause", pause)
            .withColumn("episode", F.count_if(F.col("pause") > quiet_days).over(in_order))
            .groupBy("actor_a", "actor_b", "episode")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).alias("conflict_days"), F.sum("events").alias("events"))
            .drop("episode"))


def mention_influence(posts: DataFrame, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Rank accounts by who mentions them: ``(handle, mentioned_by, rank)``.

    An account passes its rank on to the accounts it mentions, in proportion to
    the number of posts that mention each; the rank of accounts that mention
    nobody goes to all alike.  Handles are lower-cased, an account's mentions of
    itself and repeated deliveries of a post do not count, and ranks sum to 1.
    Each round is checkpointed, so a lost executor repeats one round at most; the
    rank of those who mention nobody is added up while the round is written.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    authored = posts.select("id", F.lower("actor.preferred_username").alias("author"),
                            F.array_distinct(mentions(F.col(BODY))).alias("handles"))
    pairs = (authored.where(F.col("author").isNotNull() & (F.size("handles") > 0)).dropDuplicates(["id"])
             .select("author", F.explode("handles").alias("handle")).where("author != handle")
             .groupBy("author", "handle").agg(F.count(F.lit(1)).alias("posts")).checkpoint())
    totals = pairs.groupBy("author").agg(F.sum("posts").alias("total"))
    links = pairs.join(totals, "author").select(
        "author", "handle", (F.col("posts") / F.col("total")).alias("share")).checkpoint()
    handles = (pairs.select("handle", F.lit(1).alias("mention"), F.lit(False).alias("mentions_others"))
               .union(totals.select("author", F.lit(0), F.lit(True)))
               .groupBy("handle").agg(F.sum("mention").alias("mentioned_by"),
                                      F.max("mentions_others").alias("mentions_others")).checkpoint())
    accounts, silent = handles.agg(F.count(F.lit(1)), F.count_if(~F.col("mentions_others"))).first()
    count = max(accounts, 1)
    ranks, idle = handles.withColumn("rank", F.lit(1.0 / count)), silent / count
    for _ in range(rounds):
        written = Observation()
        received = (links.join(ranks.select(F.col("handle").alias("author"), "rank"), "author")
                    .groupBy("handle").agg(F.sum(F.col("rank") * F.col("share")).alias("received")))
        ranks = (handles.join(received, "handle", "left")
                 .withColumn("rank", F.lit((1 - damping + damping * idle) / count)
                             + damping * F.coalesce("received", F.lit(0.0)))
                 .drop("received")
                 .observe(written, F.sum(F.when(~F.col("mentions_others"), F.col("rank"))).alias("idle"))
                 .checkpoint())
        idle = written.get["idle"] or 0.0
    return ranks.select("handle", "mentioned_by", "rank")
