"""The whole corpus pipeline, and near copies in numbers. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import mixing, ngram_join

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, body string"


def text(seed, n=60):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(5000)}" for _ in range(n)) + "."


def junk(seed):
    r = random.Random(seed)
    return " ".join(f"W{r.randrange(99)}!!" for _ in range(40))


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows):
        table = [(i, t, None, s, None if t is None else len(t), 1, "clash") for i, t, s in rows]
        spark.createDataFrame(table, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame([(1, text("item")), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_missing_and_repeated_ids_and_clashing_columns_do_no_harm(spark, folder):
    rows = [(i, text(i) if i % 3 else junk(i), "web") for i in range(300)]
    nameless = [(None, text(f"none {k}"), None) for k in range(200)]
    shared = [(7, text(f"same id {k}"), "web") for k in range(200)]
    copies = [(1000, text("copied"), "web"), (1001, text("copied") + " more", "web"), (1002, text("copied"), "web")]
    spoilt = [(2000, f"{text('before')} {text('item')} {text('after')}", "web"), (None, junk("none"), "web")]
    path = folder([*rows, *nameless, *shared, *copies, *spoilt])
    kept = corpus_pipeline.run(spark, path)
    assert kept.columns == [x.split()[0] for x in DOCS.split(", ")]
    texts = {t for t, in kept.select("text").distinct().collect()}
    # Mixing repeats a text about once on average and so leaves out about a third; nothing else may be missing.
    for group in (rows, nameless, shared):
        clean = {t for _, t, _ in group if "!!" not in t}
        assert 0.5 < len(clean & texts) / len(clean) < 0.8
    assert not texts & {t for _, t, _ in rows + spoilt if "!!" in t or text("item") in t}
    assert text("copied") + " more" not in texts


def test_an_empty_corpus_stays_empty(spark, folder):
    kept = corpus_pipeline.run(spark, folder([]))
    assert kept.count() == 0 and len(kept.columns) == 7


def test_texts_without_ids_are_drawn_apart(spark):
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), F.col("id") + 1000).alias("text"), F.lit("s").alias("source"))
    mixed = mixing.mix_sources(docs)
    assert abs(mixed.count() - 2000) < 200 and abs(mixed.distinct().count() - 2000 * (1 - 0.3679)) < 120


def test_a_near_copy_without_an_id_still_connects_others(spark):
    base = text("bridge", 200).split()
    changed = lambda *at: " ".join("new" if k in at else w for k, w in enumerate(base))
    # The outer two share too little; the one between them has no id.
    rows = [(5, changed(10, 60)), (None, changed(60, 110)), (9, changed(110, 160)), (11, text("other"))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc: x.component_id for x in found.collect()} == {5: 5, None: 5, 9: 5, 11: 11}


def test_compared_pairs_grow_in_step_with_a_group_of_near_copies(spark, monkeypatch):
    pairs = []

    def saved(table, label, save=ngram_join.saved):
        out = save(table, label)
        if label == "candidate-pairs":
            pairs[-1] += out.count()
        return out

    monkeypatch.setattr(ngram_join, "saved", saved)
    base, r = text("large group", 150).split(), random.Random(2)
    for size in (400, 1600):
        rows = []
        for i in range(size):
            copy = list(base)
            for _ in range(r.randrange(1, 5)):
                copy[r.randrange(150)] = f"new{i}"
            rows.append((i, " ".join(copy)))
        pairs.append(0)
        ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count()
    assert pairs[1] < 7 * pairs[0] and pairs[1] < 50 * 1600


def test_settled_shingles_are_not_grouped_again(spark, monkeypatch):
    rows_grouped = []

    def saved(table, label, save=ngram_join.saved):
        out = save(table, label)
        if label == "unconnected-groups":
            rows_grouped.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "saved", saved)
    # Made-up texts in pairs that share a passage but are no near copies: one comparison settles each pair.
    rows = [(2 * k + half, f"{text(f'shared {k}', 50)} {text(f'own {k} {half}', 10)}") for half in (0, 1) for k in range(50)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(x.doc == x.component_id for x in found.collect())
    assert rows_grouped[0] > 0 and sum(rows_grouped[1:]) == 0
