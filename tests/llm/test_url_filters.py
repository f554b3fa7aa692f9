"""URL rules and host scores against plain Python. All URLs are made up."""

import random

import pytest
from pyspark.sql import functions as F

from strata.llm.url_filters import DAMPING, PASSES, host_links, host_scores, url_verdicts

RULES = {"org/": "allow", "bad.org/x/": "block", "bad.org/x/ok": "allow", "com/": "block"}
PAGE = "page_id long, url string, html string, host string, verdict int"


def rules(spark):
    return spark.createDataFrame(list(RULES.items()), "rule string, verdict string")


def judged(spark, pages):
    table = spark.createDataFrame([(i, url, html, "clash", 0) for i, (url, html) in enumerate(pages)], PAGE)
    found = url_verdicts(table, rules(spark), host_links(table))
    return [tuple(r) for r in found.orderBy("page_id").select("host", "path", "rule", "verdict").collect()]


def test_the_longest_fitting_rule_wins(spark):
    urls = ["http://BAD.org/x/1?q=/", "https://a.bad.org/x/ok#y", "http://bad.org/X/1", "http://notbad.org/x/", "http://org/", "http://x.org", "http://x.org?a/b", "ftp://a.com/://b.org/",
            "no scheme", "", None, "://", "http://Ärzte.com/é"]
    assert judged(spark, [(u, None) for u in urls]) == [
        ("bad.org", "/x/1", "bad.org/x/", "block"), ("a.bad.org", "/x/ok", "bad.org/x/ok", "allow"), ("bad.org", "/X/1", "org/", "allow"),
        ("notbad.org", "/x/", "org/", "allow"), ("org", "/", "org/", "allow"), ("x.org", "", None, "allow"), ("x.org", "", None, "allow"),
        ("a.com", "/://b.org/", "com/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("Ärzte.com", "/é", "com/", "block")]


def test_links_decide_where_no_rule_does(spark):
    pages = [
        ("http://good.org/", "<a href='http://friend.net/a'>"), ("http://friend.net/", ""), ("http://fan.net/", '<A HREF="//Spam.com/x">'), ("http://spam.com/", None), ("http://alone.net/", "<a href=/x>"),
    ]
    assert [r[3] for r in judged(spark, pages)] == ["allow", "allow", "block", "block", "allow"]


def test_scores_equal_a_plain_pagerank(spark):
    rng = random.Random(1)
    hosts = [f"h{i}" for i in range(12)]
    links = [(rng.choice(hosts), rng.choice(hosts[:9])) for _ in range(60)]
    seeds = {("h1", "allow"): 3, ("h2", "allow"): 1, ("h3", "block"): 2, ("h11", "block"): 5}
    found = host_scores(spark.createDataFrame([(h, v, w) for (h, v), w in seeds.items()], "host string, verdict string, weight long"), spark.createDataFrame(links, "source string, target string"))
    got = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for column, verdict in enumerate(("allow", "block")):
        ways = [(a, b) if verdict == "allow" else (b, a) for a, b in links if a != b]
        total = sum(w for (_, v), w in seeds.items() if v == verdict)
        start = {h: seeds.get((h, verdict), 0) / total for h in hosts}
        score = start
        for _ in range(PASSES):
            score = {h: (1 - DAMPING) * start[h] + DAMPING * sum(score[a] / sum(x == a for x, _ in ways) for a, b in ways if b == h) for h in hosts}
        for h in hosts:
            assert got.get(h, (0, 0))[column] == pytest.approx(score[h] / sum(score.values()))


def test_no_pages_give_no_rows_and_no_python_runs(spark):
    empty = spark.createDataFrame([], PAGE)
    assert url_verdicts(empty, rules(spark), host_links(empty)).count() == 0
    plan = host_links(spark.range(1).select(F.lit("http://a/").alias("url"), F.lit("").alias("html")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
