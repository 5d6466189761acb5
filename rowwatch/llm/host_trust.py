"""URL filters: written rules first, and trust that spreads over links where no rule fits.

1. Rules allow or block the pages of a host, its subdomains and a path.
2. Every link from one host to another is an edge.  Trust starts at hosts with
   allowed pages and follows the links, as personalised PageRank; distrust starts
   at hosts with blocked pages and goes against them, as a site answers for what
   it links to.
3. A host whose distrust outweighs its trust and reaches a threshold is blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowwatch.llm.tables import checkpointed

ALLOW = "allow"
BLOCK = "block"

DAMPING = 0.85
PRECISION = 1e-3  # scores are settled when no host's changes by more
LEAST_DISTRUST = 0.5  # what half of a host's pages being blocked gives by itself

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)<a\s[^<>]*?href\s*=\s*[\"']?\s*(?:https?:)?(//[^\s\"'<>]+)"


@dataclass(frozen=True)
class Rule:
    """What to do with the pages of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, _URL, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; may be empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``(size, rule, verdict)`` of the longest rule that fits, NULL without one; ``rules`` is a short list."""
    found = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(
                F.lit(len(rule.host + rule.path)).alias("size"), F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def host_links(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(source, target, verdict, links)``: links between different hosts, by what the rules say of their URLs."""
    url = F.concat(F.lit("http:"), F.col("link"))
    return (
        pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
        .select("source", host_of(url).alias("target"), path_of(url).alias("path"))
        .where("source <> '' AND target <> '' AND source <> target")
        .withColumn("verdict", fitting_rule(F.col("target"), F.col("path"), rules)["verdict"])
        .groupBy("source", "target", "verdict")
        .agg(F.count("*").alias("links"))
    )


def spread_scores(seeds: DataFrame, flows: DataFrame) -> DataFrame:
    """``(kind, host, score)`` when every host has passed its score on along ``flows`` until nothing moves.

    ``seeds`` is ``(kind, host, score)``; ``flows`` is ``(kind, host, target, share)``
    with the shares of one host and kind adding up to 1.  Each round is a join
    and a grouped sum over stored tables, so a host with very many links can be
    split over tasks.  The change shrinks by a constant factor every round.
    """
    scores = checkpointed(seeds)
    while True:
        passed = scores.join(flows, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.lit(DAMPING) * F.col("share") * F.col("score")).alias("score")
        )
        new = seeds.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")).transform(checkpointed)
        # Scores only grow from the seeds up, so the change is the difference.
        change = new.join(scores.withColumnRenamed("score", "before"), ["kind", "host"], "left").agg(
            F.max(F.col("score") - F.coalesce("before", F.lit(0.0)))
        ).first()[0]
        scores = new
        if change is None or change <= PRECISION:
            return scores


def blocked_hosts(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(host, trust, distrust)`` of the hosts that the link graph speaks against."""
    links = host_links(pages, rules).transform(checkpointed)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    known = pages.select(host.alias("host"), fitting_rule(host, path, rules)["verdict"].alias("verdict")).groupBy("host", "verdict").agg(
        F.count("*").alias("n")
    ).unionByName(links.select(F.col("target").alias("host"), "verdict", F.col("links").alias("n")))
    shares = known.where("host <> ''").groupBy("host").agg(
        *[(F.sum(F.when(F.col("verdict") == verdict, F.col("n")).otherwise(0)) / F.sum("n")).alias(verdict) for verdict in (ALLOW, BLOCK)]
    )
    seeds = shares.unpivot(["host"], [ALLOW, BLOCK], "kind", "score").where("score > 0").select("kind", "host", "score")
    seeds = checkpointed(seeds)
    edges = links.groupBy("source", "target").agg(F.sum("links").alias("links"))
    ways = [(ALLOW, "source", "target"), (BLOCK, "target", "source")]
    flows = None
    for kind, begin, end in ways:
        total = edges.groupBy(begin).agg(F.sum("links").alias("total"))
        way = edges.join(total, begin).select(
            F.lit(kind).alias("kind"), F.col(begin).alias("host"), F.col(end).alias("target"), (F.col("links") / F.col("total")).alias("share")
        )
        flows = way if flows is None else flows.unionByName(way)
    scores = seeds if links.isEmpty() else spread_scores(seeds, checkpointed(flows))
    of = {kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) for kind in (ALLOW, BLOCK)}
    return scores.groupBy("host").agg(of[ALLOW].alias("trust"), of[BLOCK].alias("distrust")).where(
        (F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust"))
    )


def judged_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per page: ``page_id, url, host, path, rule, verdict``.

    ``pages`` has ``page_id, url, html``.  The longest fitting rule decides and is
    named by its host and path; without one ``rule`` is NULL and the link graph
    decides.  A URL that is NULL or has no ``://`` has an empty host and path,
    and is allowed, as nothing speaks against it.  Null html has no links.
    Repeated rows each give a row; other columns play no part.
    """
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    blocked = blocked_hosts(pages, rules).select(F.col("host").alias("_blocked")).transform(checkpointed)
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("found", found)
    by_links = F.when(F.col("_blocked").isNotNull(), BLOCK).otherwise(ALLOW)
    return judged.join(blocked, F.col("host") == F.col("_blocked"), "left").select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_links).alias("verdict")
    )
