"""Small made-up texts with known answers, and brute force over generated rows."""

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import bit_sliced, decontaminate, licences, line_dedup, main_text, mixing, ngram_join, quality, quotes, token_counts
from strata.llm.text import Words

WHITE = " \t\n\r\x0b\x0c"
DOCS = "doc_id long, text string, source string, keep string"
ODD = [(1, None, None, "a"), (2, "", "", "b"), (3, "one", "s", "c"), (4, "x y " * 60_000, "s", None), (5, "one", "s", "c"), (5, "one", "s", "c"), (None, "a text without an id\n" * 3, "s", "d")]


def words(seed, n):
    r = random.Random(seed)
    return [f"w{r.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_words_split_like_the_text():
    texts = ["Ab  cd\tAB", "", "é É x", None, "ab", "  "]
    found = Words(pa.array(texts))
    assert np.diff(found.first).tolist() == [3, 0, 3, 0, 1, 0]
    assert found.hashes[0] == found.hashes[2] == found.hashes[6] != found.hashes[1]
    assert found.hashes[3] != found.hashes[4]


def shared_lines(rows):
    holders = {}
    low = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(WHITE))
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(low(line), set()).add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(low(x)) < 10 or len(holders[low(x)]) < 2 or min(holders[low(x)]) == i]
        yield i, len(lines), len(lines) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest()


def test_lines_stay_in_their_first_document(spark, tmp_path):
    r = random.Random(3)
    pool = ["a line that is shared", " A line THAT is shared\t", "short", "", "ñandú éé ñandú", "another shared line\r"]
    rows = [(i, None if i == 7 else "\n".join(["the hottest line of all", *(r.choice([*pool, f"own line number {i} {k}"]) for k in range(r.randrange(30)))])) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(x) for x in line_dedup.shared_lines_job(spark, str(tmp_path)).collect()}
    assert got == set(shared_lines(rows))


def components_by_force(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_copies_form_components(spark):
    r, rows = random.Random(5), []
    for group in range(6):
        text = words(group, r.choice([3, 30, 120, 300]))
        for _ in range(20):
            copy = list(text)
            for _ in range(r.randrange(5)):
                copy[r.randrange(len(copy))] = f"new{r.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(500, None), (501, ""), (502, "w"), (503, "w")]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc: (x.n_shingles, x.component_id) for x in got.collect()} == components_by_force(rows)


def test_benchmark_passages_are_found_also_when_edited(spark):
    items = [(k, " ".join(words(100 + k, 15 + 9 * k))) for k in range(5)]
    rows = [(k, " ".join([*words(k, 300), items[k][1], *words(k + 50, 20)])) for k in range(5)]
    edited = items[4][1].split()
    edited[20] = "changed"
    rows += [(10, " ".join([*words(7, 40), *edited])), (11, " ".join(words(8, 500))), (12, None), (13, items[2][1].upper())]
    bench = spark.createDataFrame([*items, (9, None), (8, "")], "item_id long, text string")
    got = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {(x.doc_id, x.item_id) for x in got.collect()} == {*((k, k) for k in range(5)), (10, 4), (13, 2)}


def test_edited_benchmark_passages_are_found_as_by_comparing_every_window():
    r = random.Random(4)
    items = {i: words(1000 + i, r.choice([9, 14, 25, 60, 200])) for i in range(60)}
    texts = []
    for i in range(300):
        copy = list(items[i % 60])
        for _ in range(r.randrange(4)):
            at = r.choice([0, len(copy) - 1, r.randrange(len(copy))])
            copy[at : at + r.randrange(2)] = r.choice([[], ["changed"]])
        texts.append([*words(i, 30), *copy, *words(i + 500, 30)])
    shingles = lambda w: Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
    wanted = set()
    for row, text in enumerate(texts):
        item = items[row % 60]
        cut = (shingles(text[k : k + len(item)]) for k in range(len(text) - len(item) + 1))
        if max(decontaminate.similarity(x, shingles(item)) for x in cut) >= 0.8:
            wanted.add((row, row % 60))
    known = decontaminate.Items(list(items), [" ".join(x) for x in items.values()])
    batch = pa.record_batch({"doc_id": pa.array(range(300), pa.int64()), "body": pa.array(range(300), pa.int64()), "text": pa.array([" ".join(x) for x in texts])})
    found = {(x["doc_id"], x["item_id"]) for b in decontaminate.searched(known, 0.8)([batch]) for x in b.to_pylist()}
    assert len(wanted) > 100 and found <= wanted
    assert len(found) >= 0.98 * len(wanted)


def test_texts_and_items_that_repeat_the_same_words_stay_cheap():
    known = decontaminate.Items([1], ["la " * 200])
    shingles = np.full(50_000, known.keys[0])
    tracemalloc.start()
    found = known.windows(shingles, np.array([0, len(shingles)]), np.array([len(shingles) + 4]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(shingles) + 4 - 200 + 1 and peak < 400 << 20


def test_short_benchmark_items_are_found_in_quotes_and_inside_texts(spark):
    items = [(k, " ".join(words(200 + k, n))) for k, n in enumerate((1, 3, 5, 13, 21))]
    around = [("\"", "\""), ("(", ")."), ("**", "**"), ("\u201c", "\u201d,"), ("\u00ab", "\u00bb")]
    rows = [(10 * k + j, " ".join(words(9, 30)) + f" {a}{text}{b} " + " ".join(words(8, 30))) for k, text in items for j, (a, b) in enumerate(around)]
    rows += [(90, items[1][1].rsplit(" ", 1)[0]), (91, items[1][1].rsplit(" ", 1)[1])]
    got = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((x.doc_id, x.item_id, x.first_word) for x in got.collect()) == [(10 * k + j, k, 30) for k in range(5) for j in range(5)]


def test_texts_that_share_an_id_are_judged_apart(spark, tmp_path):
    import corpus_pipeline

    text = lambda seed: " ".join(words(seed, 60))
    near = text(1).rsplit(" ", 1)[0] + " changed"
    rows = [(1, text(1)), (7, near), (7, text(2)), (7, text(3)), (7, text(3)), (8, text(4)), (8, text(4) + " more"), (None, text(5))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((x.doc_id or 0, x.text) for x in kept if x.doc_id != 8) == sorted([(0, text(5)), (1, text(1)), (7, text(2)), (7, text(3))])
    assert sum(x.doc_id == 8 for x in kept) == 1
    spark.createDataFrame([(1, text(2))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted((x.doc_id or 0, x.text) for x in clean) == sorted((i or 0, t) for i, t in rows if t != text(2))


def test_sources_reach_their_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    got = mixing.mix_sources(docs, {"rare": 3, "common": 1})
    counts = dict(got.groupBy("source").count().collect())
    assert abs(counts["rare"] - 15_000) < 500 and abs(counts["common"] - 5_000) < 300
    repeats = got.where("source = 'rare'").groupBy("doc_id").count().agg(F.var_samp("count")).first()[0]
    assert 5 < repeats < 9
    assert got.columns == docs.columns
    assert sorted(got.collect()) == sorted(mixing.mix_sources(docs.repartition(5), {"rare": 3, "common": 1}).collect())


def test_quality_separates_held_out_texts(spark):
    clean = lambda i: " ".join(words(i, 20 + i % 80)) + "."
    junk = lambda i: " ".join(w.upper() + "!!" for w in words(i, 8)) * 5
    rows = [(i, clean(i) if i % 3 else junk(i)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5000, 1), (3, None)], "doc_id long, quality int")
    got = docs.where("doc_id >= 600").select("doc_id", quality.quality_score(quality.fit_quality(docs, labels)).alias("s")).collect()
    assert all((x.s >= 0.3) == (x.doc_id % 3 > 0) for x in got)
    with pytest.raises(ValueError):
        quality.fit_quality(docs, labels.where("quality = 1"))


def test_best_inner_products_equal_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = r.normal(0, 0.3, (300, 9)).astype(np.float32)
    vectors[40:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd_rows = [(1000, None), (1001, [float("nan")] * 9), (1002, [None] * 9), (1050, [])]
    got = bit_sliced.top_k(spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(x) for x in got} == want


@pytest.mark.parametrize("page, text", [
    ("<nav><a>Menu</a></nav><article><h1>T &amp; U</h1><p>one\n two<br>three<p>x</article><footer>f</footer>", "T & U\none two three\nx"),
    ("<main><p>a</p><div class='comments'><div>no</div><p>no</p></div><aside>no</aside><form>no</form><p>b<script>'</p>'</script></p></main>", "a\nb"),
    ("<ul><li><a>Home</a><li><a>News</a></ul><div>" + "long text " * 9 + "</div><p>short</p><div>" + "more text " * 9 + "</div>", ("long text " * 9).strip() + "\nshort\n" + ("more text " * 9).strip()),
    (None, ""), ("", ""), ("plain", "plain"), ("<article>", ""),
    ("<form id='page'><label>Find</label><button>Go</button><article><p>whole</p></article></form>", "whole"),
    ("<form id='page'><label>Find</label><p>" + "long text " * 9 + "</p></form>", ("long text " * 9).strip()),
    ("<div class='layout has-sidebar'><main><p>whole text</p></main><div class='sidebar'><article>teaser</article></div></div>", "whole text"),
    ("<body style='overflow: hidden'><article style='overflow: hidden'><p class='overflow-hidden'>whole</p><p class='a hidden'>no</p><p hidden>no</p></article>", "whole"),
    ("<ul><li><a>Home</a></ul><div><p>" + "</p><p>".join(["a" * n for n in (20, 3000, 30, 31, 32)]) + "</p></div>", "\n".join("a" * n for n in (20, 3000, 30, 31, 32))),
    ("<main><p>text</p><div id='comments'><article>no</article></div></main>", "text"),
    ("<article><h1>T</h1><p class='share'>Share<p>text<p>text</article>", "T\ntext\ntext"),
    ("<article><ul><li class='ad'>no<li>one<li>two</ul><table><tr><td class='ad'>no<td>cell<tr><td>next</table></article>", "one\ntwo\ncell\nnext"),
    ("<article><section id='job-search'><p class='notice-of-death'>text</p></section><div class='commentlist'>no</div><div class='respond'>no</div></article>", "text"),
    ("<div><p>" + "long text " * 9 + "</p></div><div id='responses'><p>" + "reader text " * 9 + "</p></div>", ("long text " * 9).strip()),
    ("<article><p title=don't>text</p><p title='a > b'>more</p></article><!-- a > b", "text\nmore"),
])
def test_main_text(page, text):
    assert main_text.between_surge_and_dive(page) == text


@pytest.mark.parametrize("piece", ["<p>", "<a ", "<div>", "<blockquote>x", "<a b=\"", "<li><b>x", "<!--", "<"])
def test_a_large_page_of_unclosed_tags_takes_no_time(piece):
    begun = time.process_time()
    main_text.between_surge_and_dive(piece * (300_000 // len(piece)))
    assert time.process_time() - begun < 5


def test_tokens_of_sections_add_up(spark, odd, tmp_path):
    import base64

    ranks = [bytes([i]) for i in range(256)] + [b"on", b"\n\n"]
    path = tmp_path / "vocabulary"
    path.write_bytes(b"".join(base64.b64encode(x) + b" %d\n" % i for i, x in enumerate(ranks)))
    docs = spark.createDataFrame([(1, "one\n\n\ntwo"), (2, None)], "doc_id long, text string")
    count = lambda rule: [(x.section, x.n_bytes, x.n_tokens) for x in token_counts.section_tokens(docs, str(path), rule).orderBy("doc_id", "section").collect()]
    assert count("first") == [(0, 4, 3), (1, 1, 0), (2, 1, 1), (3, 3, 3), (0, 0, 0)]
    assert count("last") == [(0, 4, 2), (1, 1, 1), (2, 1, 1), (3, 3, 3), (0, 0, 0)]
    assert token_counts.section_tokens(odd, str(path)).agg(F.sum("n_bytes")).first()[0] == sum(len(x[1] or "") for x in ODD)


def test_replies_follow_what_they_quote(spark):
    # Made-up messages.
    rows = [(1, 0, "Shall we meet?\nOn Monday?"), (1, 1, "Other topic"), (1, 2, "> On  monday?\nYes"), (1, 3, "> > Shall we meet?\n> Yes\nFine"), (1, 4, "> never said\nHm"), (2, 0, "> Yes\nNo"), (None, None, None), (1, 2, "> On  monday?\nYes")]
    got = quotes.reply_order(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert [(x.conv_id, x.turn, x.text, x.parent_turn, x.thread_turn, x.depth) for x in got] == [
        (None, None, "", None, None, 0), (1, 0, "Shall we meet?\nOn Monday?", None, 0, 0), (1, 2, "Yes", 0, 0, 1), (1, 2, "Yes", 0, 0, 1), (1, 3, "Fine", 2, 0, 2),
        (1, 1, "Other topic", None, 1, 0), (1, 4, "Hm", None, 4, 0), (2, 0, "No", None, 0, 0)]


def test_greetings_do_not_decide_what_a_reply_answers(spark):
    # Made-up messages.
    mail = lambda x: f"Hi Anna,\n{x}\nBest,\nJohn"
    quote = lambda x: "> " + x.replace("\n", "\n> ") + "\nFine"
    rows = [(1, 0, mail("first")), (1, 8, mail("second")), (1, 9, mail("third")), (1, 10, quote(mail("second"))), (1, 11, quote("Hi Anna,\nsecond\nBest,")), (1, 2000, quote("Best,"))]
    got = quotes.reply_order(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {x.turn: x.parent_turn for x in got} == {0: None, 8: None, 9: None, 10: 8, 11: 8, 2000: 9}


def test_licences_are_told_from_text(spark):
    rows = [(1, "The cat sat.\nLicensed under the Apache License, Version 2.0."), (2, "Released under the MIT License"), (3, "the terms of the general agreement were public"), (4, None)]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).where("confirmed").collect()
    assert {(x.doc_id, x.paragraph, x.family) for x in got} == {(1, 1, "Apache-2.0"), (2, 0, "MIT")}


def test_similar_licences_are_told_apart():
    model = licences.fit_licences([b"The cat sat on the mat.", b"More text of the same kind"])
    notices = {
        "SPDX-License-Identifier: GPL-2.0-only": "GPL",
        "SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
        "SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
        "SPDX-License-Identifier: MPL-1.1": "MPL-1.1",
        "redistribute it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3": "AGPL",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA",
        "Licensed under the Eclipse Public License, Version 2.0.": "EPL-2.0",
        # Licences that the classifier does not know.
        "Licensed under the Harbour Public License, Version 2.0.": "unknown",
        "SPDX-License-Identifier: CDDL-1.0": "unknown",
        "Licensed under the European Union Public License, Version 1.2": "unknown",
    }
    batch = pa.record_batch([pa.array(range(len(notices)), pa.int64()), pa.array(list(notices))], ["doc_id", "text"])
    found = {x["doc_id"]: x["family"] for b in licences.scanned(model, 0.6)([batch]) for x in b.to_pylist()}
    assert [found.get(i, "unknown") for i in range(len(notices))] == list(notices.values())


def test_every_listed_notice_is_confirmed_as_its_own_family():
    model = licences.fit_licences([b"The cat sat on the mat."])
    for family, texts in licences.NOTICES.items():
        for text in texts:
            found = licences.pairs(text.encode())
            assert licences.FAMILIES[int(model.predict(found).argmax())] == family, text
            assert licences.similarity(found, family, 0.6) == 1.0, text


def test_wrapped_licence_notices_are_seen_whole():
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    text = f"A tool.\n{gpl}\n\nMore text\n{bsd}\n\nReleased under the MIT License."
    batch = pa.record_batch({"doc_id": pa.array([1]), "text": pa.array([text])})
    model = licences.fit_licences([b"The cat sat on the mat.", b"More text of the same kind"])
    found = [x for b in licences.scanned(model, 0.6)([batch]) for x in b.to_pylist()]
    assert [(x["paragraph"], x["family"]) for x in found if x["confirmed"]] == [(1, "GPL"), (6, "BSD"), (10, "MIT")]


def test_odd_rows_and_empty_tables(spark, odd, nothing):
    bench = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ngram_join.near_duplicates(odd).count() == len(ODD)
    assert line_dedup.apply_keep_bitmaps(odd, line_dedup.keep_bitmaps(odd)).count() == len(ODD)
    assert {x.doc_id for x in decontaminate.benchmark_matches(odd, bench).collect()} == {3, 5}
    assert set(mixing.mix_sources(odd).columns) == set(odd.columns)
    for result in (ngram_join.near_duplicates(nothing), line_dedup.apply_keep_bitmaps(nothing, line_dedup.keep_bitmaps(nothing)), decontaminate.benchmark_matches(nothing, bench), decontaminate.benchmark_matches(odd, bench.limit(0)), mixing.mix_sources(nothing), licences.licence_notices(nothing)):
        assert result.count() == 0
