"""Filtering pages by URL rules, and by trust that spreads over links where no rule fits.

Hosts whose pages a rule allows are trusted seeds, hosts whose pages a rule blocks are
distrusted ones.  Trust follows links from a host to those that it links to, which share
it.  Distrust goes the other way, to hosts that link to distrusted ones: each gets it by
the share of its own links that lead there, however many other hosts do the same.  A host
is blocked if its distrust exceeds its trust by a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.tables import written

#: What is left of a score after each link.
DAMPING = 0.85
#: Scores have settled if none moves by more.
SETTLED = 1e-4
BLOCK_ABOVE = 0.5
#: The address that a link's tag gives.
LINK = r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Holds for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A to Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """How many links lead from each ``host`` to each ``target`` host; ``pages`` needs host and html."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    absolute = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), F.col("link"))).when(F.col("link").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("link"))
    target = F.when(absolute.isNull(), F.col("host")).otherwise(url_host(absolute))
    return links.select("host", target.alias("target")).where("host <> '' and target <> ''").groupBy("host", "target").agg(F.count("*").alias("links"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Scores of ``trust``, which spreads along links, and of ``distrust``, which spreads against them.

    ``seeds`` has each host once with its own trust and distrust from 0 to 1.  A host
    keeps these, and links fill up the rest, so that no score exceeds 1 however many links
    a host has.  Links of a host to itself do not count.
    """
    links = links.where("host <> target")
    totals = links.groupBy("host").agg(F.sum("links").alias("total"))
    shares = links.join(totals, "host").withColumn("share", F.col("links") / F.col("total"))
    forward = shares.select(F.lit("trust").alias("kind"), F.col("host").alias("from"), F.col("target").alias("to"), "share")
    backward = shares.select(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("host").alias("to"), "share")
    edges = written(forward.union(backward), "host-edges")
    own = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "own"))
    scores = written(own.select("kind", "host", "own", F.col("own").alias("score"), F.lit(1.0).alias("change")), "host-scores")
    settled = False
    while not settled:  # each step damps what still moves
        sent = scores.join(edges, (scores["kind"] == edges["kind"]) & (scores["host"] == edges["from"])).groupBy(scores["kind"], F.col("to").alias("host")).agg(F.sum(F.col("score") * F.col("share")).alias("got"))
        new = F.col("own") + (1 - F.col("own")) * DAMPING * F.least(F.coalesce("got", F.lit(0.0)), F.lit(1.0))
        scores = written(scores.join(sent, ["kind", "host"], "left").select("kind", "host", "own", new.alias("score"), F.abs(new - F.col("score")).alias("change")), "host-scores")
        settled = (scores.agg(F.max("change")).first()[0] or 0) <= SETTLED
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("score"))).alias(kind) for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The verdict on every page: its longest rule's, or else its host's.

    ``pages`` needs page_id, url and html; other columns are ignored.  Returns one row
    per input row: page_id, host, path, rule (null if none fits), verdict (``allow`` or
    ``block``), trust and distrust of its host.  A url that is null or has no ``://`` has
    an empty host and path, and is allowed.  A host's own trust and distrust are the
    shares of its pages that rules allow and block; hosts that only occur in links have
    neither.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = judged.withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    links = written(host_links(judged), "host-links")
    seeds = judged.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    others = links.select(F.col("target").alias("host")).distinct().join(seeds, "host", "left_anti")
    scores = spread(seeds.union(others.select("host", F.lit(0.0), F.lit(0.0))), links)
    by_host = F.when(F.col("distrust") - F.col("trust") > BLOCK_ABOVE, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust")
