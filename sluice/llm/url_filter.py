"""URL filtering by host and path rules, and by trust that spreads over links.

A page whose URL fits a rule follows the longest such rule. Hosts without a rule are judged
by the link graph between hosts: trust flows from vouched-for hosts along links, distrust
flows from blocked hosts against links (who links to a bad host is suspect), both as
personalised PageRank. Distrust is weighed by the share of a host's own links that leads to
distrusted hosts, so it doesn't fade when many hosts link to the same bad one. A host is blocked
when its distrust passes a threshold and outweighs its trust.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.sources.stored import store

# The target of an href that names a host: an absolute or scheme-relative address.
HOST_LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]*)"""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII letters lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.when(F.length(host) > 0, F.translate(host, string.ascii_uppercase,
                                                  string.ascii_lowercase)).otherwise(host)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null.

    ``rules`` is a short list of (verdict, ``host/path``); it becomes part of the expression.
    """
    found = None
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, _, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith("/" + rest)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(src, dst, links)`` between different hosts, counted before the shuffle."""
    target = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(HOST_LINK), F.lit(1)))
    links = pages.select(url_host(F.col("url")).alias("src"), target.alias("href"))
    absolute = F.when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href")).otherwise(F.col("href"))
    return (links.select("src", url_host(absolute).alias("dst"))
            .where("src != '' AND dst != '' AND src != dst")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85,
                 tolerance: float = 1e-4) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds`` (host, kind: 'trust' or 'distrust').

    Both walks run in the same rounds. A seed restarts with weight ``1 - damping``. A host hands
    its trust on to the hosts it links to, by their share of its links, and takes on the distrust
    of the same hosts by the same shares. Rounds end when no host's score moves by ``tolerance`` or
    more; changes shrink by ``damping`` each round.
    """
    totals = links.groupBy("src").agg(F.sum("links").alias("total"))
    shares = links.join(totals, "src").select("src", "dst", (F.col("links") / F.col("total")).alias("share"))
    along = shares.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "share")
    against = shares.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "share")
    edges = store(along.unionByName(against), "host_edges")
    restart = store(seeds.select("kind", "host").distinct()
                    .withColumn("score", F.lit(1.0 - damping)), "host_seeds")
    scores, moving = restart, not edges.isEmpty()
    while moving:
        passed = (scores.join(edges, ["kind", "host"])
                  .select("kind", F.col("to").alias("host"),
                          (F.col("score") * F.col("share") * damping).alias("score"),
                          F.lit(0.0).alias("old")))
        following = store(
            restart.withColumn("old", F.lit(0.0)).unionByName(passed)
            .unionByName(scores.select("kind", "host", F.lit(0.0).alias("score"), F.col("score").alias("old")))
            .groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("old").alias("old")),
            "host_scores")
        moved = following.agg(F.max(F.abs(F.col("score") - F.col("old")))).first()[0] or 0.0
        scores, moving = following.drop("old"), moved >= tolerance
    score_of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(score_of("trust").alias("trust"),
                                      score_of("distrust").alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]],
                threshold: float = 0.01) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url, html).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null when none fits) and ``verdict``.
    A host whose front page a rule blocks is a distrust seed, also if it is only linked to; a host
    that a rule allows, in whole or in part, is a trust seed unless it is blocked. Pages without a rule are blocked
    when their host's distrust is at least ``threshold`` and above its trust. A null URL or
    one without ``://`` has an empty host and path and is allowed; null html has no links.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    front = matching_rule(F.col("host"), F.lit("/"), rules)["verdict"]
    seeds = (judged.where("host != '' AND found IS NOT NULL")
             .groupBy("host").agg(F.max(F.col("found.verdict") == "allow").alias("vouched"))
             .withColumn("kind", F.when(front == "block", "distrust").when(F.col("vouched"), "trust"))
             .where("kind IS NOT NULL"))
    links = store(host_links(pages), "host_links")
    linked = links.select(F.col("dst").alias("host")).distinct().where(front == "block")
    seeds = seeds.select("host", "kind").unionByName(linked.withColumn("kind", F.lit("distrust")))
    hosts = spread_trust(links, seeds)
    blocked = hosts.where((F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust")))
    blocked = blocked.select("host", F.lit("block").alias("spread"))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "spread", F.lit("allow")).alias("verdict"))
