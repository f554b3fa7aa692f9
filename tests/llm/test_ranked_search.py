"""Ranked search against scoring every document for every query. All texts are made up."""

import math
import random
import re

import pytest

from strata.llm import ranked_search
from strata.llm.ranked_search import ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, best):
    index = [(d, terms(t)) for d, t in docs]
    index = [(d, t) for d, t in index if t]
    n, total = len(index), sum(len(t) for _, t in index)
    out = []
    for query, text in set(queries):
        scores = []
        for doc, words in index:
            m, score = 10 + 90 * len(words) * n // total, 0
            for term in set(terms(text)):
                tf, df = words.count(term), sum(term in w for _, w in index)
                if tf:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(query, rank, None if lost else doc, -score) for rank, (score, lost, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block, bundle", [(2000, 500), (7, 2)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, block, bundle):
    monkeypatch.setattr(ranked_search, "DOCS_A_BLOCK", block)
    monkeypatch.setattr(ranked_search, "QUERIES_A_BUNDLE", bundle)
    rng = random.Random(3)
    words = ["the", "The", "über", "ÜBER", "a1", "x-y", "it's", "日本", "_", *(f"w{i}" for i in range(40))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [40, 9, *[3] * 7, *range(40, 0, -1)], k=n))
    docs = [(i, text(rng.randrange(1, 40))) for i in range(80)]
    docs += [(5, "über w1 w2"), (90, None), (91, ""), (92, "?!"), (93, "w39 " * 5000), (None, docs[3][1]), (94, docs[3][1]), (94, docs[3][1])]
    queries = [(i, text(8)) for i in range(6)] + [(7, None), (8, "nowhere"), (9, "w39 w39 the"), (9, "w39 w39 the"), (10, docs[3][1])]
    tables = [spark.createDataFrame([(*r, 1, "clash") for r in rows], f"{name} long, text string, rank int, query string") for rows, name in ((docs, "doc_id"), (queries, "item_id"))]
    assert sorted((tuple(r) for r in ranked(*tables, best=5).collect()), key=str) == expected(docs, queries, 5)


def test_no_documents_or_no_queries_give_no_rows(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked(docs.limit(0), queries).count() == 0
    assert ranked(docs, queries.limit(0)).count() == 0
