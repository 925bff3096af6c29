"""Judge page URLs by rules and, where none fits, by trust that spreads over the host graph.

Hosts are linked where a page names another host in a link or a mail address.
Trust starts at hosts whose pages the rules allow and follows the links; distrust
starts at hosts whose pages they block and follows the links backwards, to those
who link there.  Trust is a personalised PageRank.  Distrust is the mean distrust
of the hosts that a host links to, so it does not depend on who else links there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.text import read_table
from ridgeline.session import cut_lineage

DAMPING = 0.85
# A host is blocked if its distrust exceeds its trust and what a host keeps half of whose pages are blocked.
BLOCKED_SHARE = 0.5
MAX_ROUNDS = 40
ROUNDS_PER_CUT = 4
TOLERANCE = 1e-4

# (host and path prefix, verdict); the longest rule that fits a page decides.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The host of an address in a link attribute or of a mail address; it has a dot.
_NAMED_HOST = (
    r"""(?:\b(?i:href|src|action)\s*=\s*["']?\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@"'\s>]*@)?|[A-Za-z0-9._%+-]@)"""
    r"([A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9-]*[A-Za-z0-9])+)"
)


def url_host(url: str = "url") -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty for null and other texts."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits columns ``host`` and ``path``, else null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct (source, target) hosts, where a page of the source links to the target or gives a mail address there."""
    named = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_NAMED_HOST), 1)))
    found = pages.select("host", named.alias("target")).select(F.col("host").alias("source"), F.translate("target", _UPPER, _LOWER).alias("target"))
    return found.filter("source != target AND source != ''").distinct()


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) from ``seeds`` (host, trust, distrust) over ``links`` (source, target).

    Hosts that neither seeds nor links reach have no row.  A seed keeps
    ``1 - DAMPING`` of its weight.  A host shares its trust among the hosts that it
    links to, and takes on their distrust by the share of its links that lead there.
    """
    out = links.groupBy("source").agg((1 / F.count("*")).alias("share"))
    shared = links.join(out, "source")
    moves = cut_lineage(
        shared.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "share").unionByName(
            shared.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "share")
        )
    )
    start = cut_lineage(
        seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "rank")).filter("rank > 0")
    )
    restart = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks, before = restart, None
    for i in range(1, MAX_ROUNDS + 1):
        passed = moves.join(ranks, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        ranks = passed.unionByName(restart.select(passed.columns)).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % ROUNDS_PER_CUT == 0:
            ranks = cut_lineage(ranks)
            total = ranks.agg(F.sum("rank")).first()[0] or 0.0
            if before is not None and total - before <= TOLERANCE * total:
                break
            before = total
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Pages without a rule are blocked with their host, and allowed if nothing is
    known of it, as for a null URL.  Null pages link nowhere; repeated rows each
    give a row.
    """
    located = pages.select("page_id", "html", url_host().alias("host"), url_path().alias("path"))
    ruled = located.select("page_id", "host", "path", fitting_rule(rules).alias("r"))
    share = lambda verdict: F.avg(F.when(F.col("r.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.filter("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    known = spread_trust(host_links(located), seeds)
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > BLOCKED_SHARE * (1 - DAMPING))
    return ruled.join(known, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("r.rule").alias("rule"),
        F.coalesce(F.col("r.verdict"), F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, and by which rule."""
    return judge_pages(read_table(spark, folder, "pages").select("page_id", "url", "html"))
