"""Judge pages by their address: fixed rules first, host reputation for the rest.

A host's reputation is the share of its pages that turned out bad, shrunk
towards what is known about the levels above it: global, public suffix,
registered domain, host.  Each level is a beta-binomial posterior whose prior
is the level above; how strongly a level is pulled to its parent is estimated
from how much siblings differ.  A host is blocked once the lower posterior
bound of its bad share passes a threshold, so a few bad pages on a little-known
host do not block it while a bad neighbourhood counts against a new host.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.tables import table_path


class Rule(NamedTuple):
    """``site`` is a host, then a path from its first slash on."""
    verdict: str
    site: str


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"),
         Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))

#: Public suffixes of two labels; any other suffix is the last label alone.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au",
                      "co.jp", "co.nz", "com.br", "co.in", "co.kr", "com.cn", "co.za")

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "host")


def host_of(url: Column) -> Column:
    """Host of a url with A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path of a url, from the slash after the host to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``site`` and ``verdict``, or
    null.  A rule fits its host and all subdomains below its path; of equally
    long rules the earlier one counts."""
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r.site)):
        rule_host, slash, rest = rule.site.partition("/")
        here = (host == rule_host) | host.endswith(f".{rule_host}")
        fits.append(F.when(here & path.startswith(slash + rest),
                           F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<site:string,verdict:string>")


def _with_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered domain and public suffix of each host."""
    last_two = F.substring_index("host", ".", -2)
    two = last_two.isin(*suffixes)
    return (hosts
            .withColumn("suffix", F.when(two, last_two).otherwise(F.substring_index("host", ".", -1)))
            .withColumn("domain", F.when(two, F.substring_index("host", ".", -3)).otherwise(last_two)))


def host_reputation(outcomes: DataFrame, z: float = 1.64,
                    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Posterior of the bad share for every host in ``outcomes``.

    ``outcomes`` has one row per page: ``host`` and ``bad`` (boolean; null for an
    unknown outcome; a null host counts as the empty one).  A host without any
    known outcome gets what is known about its domain.  Returns ``host, pages,
    bad_pages, bad_share, bad_share_low``, where ``pages`` have a known outcome;
    no rows for no pages.  ``z`` sets how many posterior standard deviations
    the lower bound lies below the mean.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    counts = (outcomes.select(F.coalesce("host", F.lit("")).alias("host"), F.col("bad").cast("long").alias("bad"))
              .groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("b")))
    level = _with_levels(counts, suffixes).checkpoint()
    total = level.agg(F.sum("b"), F.sum("n")).first()
    overall = ((total[0] or 0) + 0.5) / ((total[1] or 0) + 1)
    parent = None
    for depth, name in enumerate(_LEVELS):
        keys = list(_LEVELS[max(0, depth - 1): depth + 1])
        nodes = level.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
        nodes = (nodes.withColumn("prior", F.lit(overall)) if parent is None
                 else nodes.join(parent, keys[0]))
        # Siblings scatter around their parent by chance (spread / n each) and
        # by real differences; the less real difference, the stronger the prior.
        spread = F.col("prior") * (1 - F.col("prior"))
        seen = nodes.where("n > 0").agg(F.sum("n"), F.sum(F.col("n") * spread), F.sum(spread),
                         F.sum(F.col("n") * F.pow(F.col("b") / F.col("n") - F.col("prior"), 2))).first()
        n, within, chance, scatter = (float(x or 0) for x in seen)
        real = max((scatter - chance) / n, 1e-4) if n else 1e-4
        strength = min(max(within / n / real - 1, 1.0), 1000.0) if n else 1.0
        nodes = nodes.withColumn("size", F.col("n") + F.lit(strength)).withColumn(
            "share", (F.col("b") + F.col("prior") * strength) / F.col("size"))
        parent = nodes.select(name, F.col("share").alias("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("size") + 1))
    return nodes.select("host", F.col("n").alias("pages"), F.col("b").alias("bad_pages"),
                        F.col("share").alias("bad_share"),
                        F.greatest(F.lit(0.0), F.col("share") - z * deviation).alias("bad_share_low"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, block_above: float = 0.5,
                outcomes: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored and every
    row, repeated or not, gets one result row.  A page that a rule covers gets
    the rule's verdict.  For the others the host's reputation decides: a host
    whose bad share is above ``block_above`` even at its lower posterior bound is
    blocked.  Reputation comes from the pages that rules judge, and from
    ``outcomes`` (``host, bad``) of other pages, if given.  A url that is null or
    has no ``://`` has an empty host and path.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    located = located.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = located.select("host", (F.col("match.verdict") == "block").alias("bad"))
    if outcomes is not None:
        known = known.unionByName(outcomes.select("host", "bad"))
    reputation = host_reputation(known).select("host", "bad_share", "bad_share_low")
    learned = F.when(F.col("bad_share_low") > block_above, "block").otherwise("allow")
    return (located.join(reputation, "host", "left")
            .select("page_id", "host", "path", F.col("match.site").alias("rule"),
                    F.coalesce("match.verdict", learned).alias("verdict"), "bad_share", "bad_share_low"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdict for every page of the ``pages`` table."""
    return judge_pages(spark.read.parquet(table_path(data_dir, "pages")))
