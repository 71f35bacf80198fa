"""Terms in running text and its split into words, against plain versions."""

import itertools
import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from termindex.operators import running_text, topics
from termindex.operators.running_text import hits_in_running_text, segment
from termindex.operators.topics import document_topics
from termindex.plans import catalog
from termindex.plans.jobs import corpus_from_text_files
from termindex.plans.segmentation import segmentation_job
from termindex.sources import read_text_files

WORDS = re.compile("[^ \t\n\r\f]+")


@pytest.mark.parametrize("block", [30, 3_000_000])
def test_hits(spark, monkeypatch, block):
    monkeypatch.setattr(running_text, "BLOCK", block)
    corpus = spark.createDataFrame([("d", "a aa\t大 侠x"), ("d", "大侠"), ("e", " 大"), ("e", None), ("e", "侠")], "doc string, text string")
    terms = spark.createDataFrame([(t,) for t in ["aa", "aaa", "大侠", "侠x大", "a a", "", None, "aa", "x", "none"]], "term string")
    found = {tuple(r) for r in hits_in_running_text(corpus, terms).collect()}
    assert found == {("aa", 2, 1), ("aaa", 1, 1), ("大侠", 2, 1), ("侠x大", 0, 0), ("a a", 0, 0), ("x", 1, 1), ("none", 0, 0)}
    assert hits_in_running_text(corpus, terms.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_of_the_landed_corpus(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    keys = {k for k, in duckdb.sql(f"SELECT DISTINCT row_key FROM '{tables}/term_cells.parquet' WHERE row_key != ''").fetchall()}
    lines = duckdb.sql(f"""SELECT DISTINCT path, "offset", text FROM '{tables}/corpus_lines.parquet'""").fetchall()
    whole, texts = Counter(), []
    for path, offset, text in lines:
        name = path.rpartition("/")[2]
        if name[0] not in "_.":
            words = WORDS.findall((text or "").removeprefix("﻿") if offset == 0 else text or "")
            whole.update(words)
            texts.append((name[:-14], "".join(words)))
    hits, docs, sizes = Counter(), {k: set() for k in keys}, {len(k) for k in keys}
    for doc, text in texts:
        for size in sizes:
            for at in range(len(text) - size + 1):
                if (term := text[at : at + size]) in docs:
                    hits[term] += 1
                    docs[term].add(doc)
    found = catalog.unsegmented_search_job(spark, tables).collect()
    assert {tuple(r) for r in found} == {(k, hits[k], whole[k], len(docs[k])) for k in keys} and len(found) == len(keys)


@pytest.mark.parametrize("block", [12, 3_000_000])
def test_best_split(spark, monkeypatch, block):
    monkeypatch.setattr(running_text, "BLOCK", block)
    known = {"ab": 5, "abc": 2, "cd": 4, "d": 1, "bcda": 3, "a": 1}
    total = sum(known.values())
    chance = lambda w: math.log(known.get(w, 1) / total)
    texts = ["".join(t) for n in range(6) for t in itertools.product("abcd", repeat=n)][::7] + ["é中ab", None]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "number long, text string")
    words = spark.createDataFrame(list(known.items()), "term string, cf long")
    for number, segmented, score in segment(table, words).collect():
        text, split = texts[number] or "", segmented.split(" ") if segmented else []
        assert "".join(split) == text and all(w in known or len(w) == 1 for w in split)
        ways = [[text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))] for n in range(len(text)) for cuts in itertools.combinations(range(1, len(text)), n)]
        best = max((sum(map(chance, way)) for way in ways if all(w in known or len(w) == 1 for w in way)), default=0)
        assert score == pytest.approx(best) == pytest.approx(sum(map(chance, split)))


def test_segmented_texts_can_be_indexed(spark, scratch):
    known = spark.createDataFrame([("大侠 江湖 大侠",), ("江湖 剑",)], "text string")
    texts = spark.createDataFrame([(1, "大侠剑江湖"), (2, "剑剑")], "id long, text string")
    found = segmentation_job(known, texts, f"{scratch}/words", f"{scratch}/text").collect()
    assert {(r.id, r.segmented) for r in found} == {(1, "大侠 剑 江湖"), (2, "剑 剑")}
    corpus = corpus_from_text_files(read_text_files(spark, f"{scratch}/text"))
    assert {r.text for r in corpus.collect()} == {"大侠 剑 江湖", "剑 剑"}
    with pytest.raises(FileExistsError):
        segmentation_job(known, texts, f"{scratch}/words", f"{scratch}/other")


def test_topics_set_themes_apart(spark):
    sea, law = "ship sail wave port crew".split(), "court judge law trial jury".split()
    rows = [(w, f"{theme[0]}{k}", 3 + (k + n) % 4) for theme in (sea, law) for k in range(30) for n, w in enumerate(theme) if (k + n) % 3]
    found = document_topics(spark.createDataFrame(rows, "term string, doc string, tf long"), topics=2).collect()
    first = {r.doc: r.topic for r in found if r.share > 0.5}
    assert len({first[d] for d in first if d[0] == "s"}) == len({first[d] for d in first if d[0] == "c"}) == 1
    assert first["ship0"] != first["court0"] and len(first) == 60
    words = {r.topic: set(r.words.split()[:5]) for r in found}
    assert words[first["ship0"]] == set(sea) and words[first["court0"]] == set(law)
    assert document_topics(spark.createDataFrame([], "term string, doc string, tf long")).collect() == []


def test_documents_settle_in_few_rounds_on_alike_themes(monkeypatch):
    rng = np.random.default_rng(0)
    themes = rng.dirichlet(np.full(300, 50.0), 4)
    counts, prior = rng.poisson(3, (20, 300)).astype(float), np.full(4, 0.1)
    counts[3] = 0
    mean_logs, rounds = topics._mean_logs, []
    monkeypatch.setattr(topics, "_mean_logs", lambda weights: rounds.append(1) or mean_logs(weights))
    found = topics.theme_weights(np.repeat(themes[None], 20, 0), counts, prior)
    # Plain rounds need thousands of repeats here.
    assert len(rounds) < 400
    shares = np.exp(mean_logs(found))
    again = prior + shares * ((counts / (shares @ themes)) @ themes.T)
    assert np.abs(again - found).mean(1).max() < topics.CLOSE
    assert np.allclose(found.sum(1), counts.sum(1) + prior.sum())
