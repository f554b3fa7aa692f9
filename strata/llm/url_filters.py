"""Judge URLs by rules, and hosts that no rule covers by their place in the link graph.

A rule such as ``example.org/es/`` covers that host with all its subdomains, for
paths that start with the rule's path; the longest rule wins. Pages under an
``allow`` rule make their hosts trusted seeds, pages under a ``block`` rule make
theirs distrusted seeds. Two personalised PageRanks run over the links between
hosts: trust follows links, since good sites link to good sites; distrust goes
against them, since who links to bad sites is suspect. A host with at least
twice as much distrust as trust is blocked.

Nulls and odd rows: a null URL, or one without ``://``, has an empty host and an
empty path and is allowed. Repeated rows are judged alike. No pages give no rows.
Everything runs as joins and aggregates over tables with one row per host or pair
of hosts; pages of one host are counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import saved
from strata.session import use_job_settings

ALLOW, BLOCK = "allow", "block"
#: The chance of following a link instead of starting again at a seed.
DAMPING = 0.85
PASSES = 20
#: So many times a host's trust is the distrust that blocks it.
BLOCKING_RATIO = 2.0
#: Passes per written table; bounds the plan and what a lost executor costs.
PASSES_A_TABLE = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with ``A-Z`` lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """The hosts that each page links to by absolute links: ``source``, ``target``."""
    found = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s{0,9}=\s{0,9}["']?\s{0,9}(?:https?:)?//([^/?#"'\s<>]+)"""), F.lit(1))
    return pages.select(host_of(F.col("url")).alias("source"), F.explode(found).alias("target")).withColumn("target", F.translate("target", UPPER, LOWER))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host the rules for it and its parent domains, longest first: ``host``, ``fitting``."""
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")
    parents = hosts.select("host", F.explode(domains).alias("domain"))
    named = rules.select(F.substring_index("rule", "/", 1).alias("domain"), F.expr("substr(rule, instr(rule, '/'))").alias("start"), "rule", "verdict")
    one = F.struct((-F.length("rule")).alias("order"), "rule", "start", "verdict")
    return parents.join(named, "domain").groupBy("host").agg(F.sort_array(F.collect_set(one)).alias("fitting"))


def ruled(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every page with its ``host``, ``path`` and the ``rule`` and ``verdict`` of the longest rule that fits, else null."""
    parted = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = saved(rules_by_host(parted.select("host").distinct(), rules), "rules-by-host")
    first = F.expr("get(filter(fitting, r -> startswith(path, r.start)), 0)")
    return parted.join(known, "host", "left").withColumn("r", first).select("page_id", "host", "path", "r.rule", "r.verdict")


def host_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Trust and distrust of every host that either reaches: ``host``, ``trust``, ``distrust``; each adds up to 1.

    ``seeds`` holds ``host``, ``verdict`` and a ``weight``; ``links`` holds ``source`` and ``target`` hosts, repeated as often as they occur.
    """
    between = links.where("source <> target AND source <> '' AND target <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    ways = between.select(F.lit(ALLOW).alias("verdict"), F.col("source").alias("host"), F.col("target").alias("to"), "n").unionByName(
        between.select(F.lit(BLOCK).alias("verdict"), F.col("target").alias("host"), F.col("source").alias("to"), "n"))
    ways = saved(ways, "host-links")
    leaving = ways.groupBy("verdict", "host").agg(F.sum("n").alias("all"))
    shares = saved(ways.join(leaving, ["verdict", "host"]).select("verdict", "host", "to", (F.col("n") / F.col("all")).alias("share")), "link-shares")

    total = seeds.groupBy("verdict").agg(F.sum("weight").alias("all"))
    starts = saved(seeds.join(total, "verdict").select("verdict", "host", (F.col("weight") / F.col("all")).alias("score")), "seed-hosts")
    again, scores = starts.withColumn("score", F.col("score") * (1 - DAMPING)), starts
    for i in range(1, PASSES + 1):
        passed = scores.join(shares, ["verdict", "host"]).select("verdict", F.col("to").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
        scores = again.unionByName(passed).groupBy("verdict", "host").agg(F.sum("score").alias("score"))
        if i % PASSES_A_TABLE == 0:
            scores = saved(scores, "host-scores")
    # Hosts without links pass nothing on; dividing by what is left returns their share to the seeds.
    left = scores.groupBy("verdict").agg(F.sum("score").alias("all"))
    of = lambda verdict: F.coalesce(F.sum(F.when(F.col("verdict") == verdict, F.col("score") / F.col("all"))), F.lit(0.0))
    return scores.join(left, "verdict").groupBy("host").agg(of(ALLOW).alias("trust"), of(BLOCK).alias("distrust"))


def url_verdicts(pages: DataFrame, rules: DataFrame, links: DataFrame, blocking_ratio: float = BLOCKING_RATIO) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    ``rules`` holds ``rule`` and ``verdict``, ``links`` pairs of hosts as from :func:`host_links`.
    """
    use_job_settings(pages.sparkSession)
    judged = saved(ruled(pages, rules), "ruled-pages")
    seeds = judged.where("verdict IS NOT NULL").groupBy("host", "verdict").agg(F.count(F.lit(1)).alias("weight"))
    scored = judged.join(host_scores(seeds, links), "host", "left").fillna(0.0, ["trust", "distrust"])
    by_graph = F.when((F.col("distrust") > 0) & (F.col("distrust") >= F.col("trust") * blocking_ratio), BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_graph).alias("verdict"), "trust", "distrust")
