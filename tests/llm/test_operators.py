"""Operators on small made-up tables, compared with plain brute-force versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from termindex.llm import contamination, vector_search
from termindex.llm.components import connected_components
from termindex.llm.contamination import find_contamination, remove_contaminated
from termindex.llm.licenses import NOTICES, find_notices, license_report, scan_licenses
from termindex.llm.mixing import mix_sources, mixed_documents
from termindex.llm.near_duplicates import keep_one_of_each, near_duplicates
from termindex.llm.quality import quality_scores
from termindex.llm.queries import tokenizer_file
from termindex.llm.repeated_passages import passage_report
from termindex.llm.token_files import Encoder, TokenFile, read_token_summary, write_token_files
from termindex.llm.toxicity import toxicity_scores
from termindex.llm.vector_search import HEAD, largest_products

SCHEMA = "doc_id long, text string, source string, score double, size string, statistics int"


def _texts() -> list[str | None]:
    """Made-up texts: unrelated, copied, edited and overlapping ones, and odd ones."""
    draw = random.Random(7)
    words = [f"w{k}" for k in range(300)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(30, 200))) for _ in range(30)]
    passage = " ".join(draw.choices(words, k=40))
    for k in range(12):
        edited = texts[k].split(" ")
        edited[draw.randrange(len(edited))] = "changed"
        texts += [texts[k], " ".join(edited), f"{texts[k + 12][:60]} {passage} {texts[k + 3][:80]}"]
    return [*texts, None, "", " \n\t ", "one", "Two words", "a b c d e", "A B C D E", "go " * 3000, "é ü \x0b x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"s{k % 4}" if k % 9 else None, 0.5, "x", k) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows with null and repeated ids."""
    rows = [(None, "a b", None), (1, "x y z", "s"), (1, "x y z", "s"), (1, None, "s"), (None, None, None)]
    return spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def _texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_components(spark):
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(40)] + [(draw.randrange(50, 400), draw.randrange(50, 400)) for _ in range(250)]
    low = {n: n for pair in links for n in pair}
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    found = connected_components(spark.createDataFrame([*links, (7, 7), (None, 1)], "a long, b long")).collect()
    alone = {n for n in low if all(a == b for a, b in links if n in (a, b))}
    assert dict(map(tuple, found)) == {n: c for n, c in low.items() if n not in alone}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, percent):
    sets = {}
    for k, text in _texts_of(docs).items():
        words = [w.lower() if w.isascii() else w for w in _words(text)]
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, percent).collect()}
    assert found == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for k, text in sorted(_texts_of(docs).items()):
        words = _words(text)
        kept = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                kept[i : i + 20] = [False] * 20
            seen.add(window)
        left = [w for w, keep in zip(words, kept) if keep]
        expected[k] = (len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in passage_report(docs, 20).collect()} == expected


def test_token_files(spark, docs, scratch):
    from tokenizers import Tokenizer

    tokenizer = tokenizer_file()
    plain = Tokenizer.from_str(tokenizer)
    encoder = Encoder(tokenizer)
    for text in ["", " ", "a  b", "a   b", "a\n b", " a", "a \nb", "it's  a\t\tb ", "<|endoftext|> y", "\n", "a "]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain.encode(text, add_special_tokens=False).ids
    folder = f"{scratch}/tokens"
    shards = write_token_files(docs, folder, tokenizer)
    found = {r.doc_id: tuple(r)[1:] for r in read_token_summary(spark, folder, shards).collect()}
    start = 0
    for k, text in sorted(_texts_of(docs).items()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    name = shards[0][0]
    wanted = {r.doc_id for r in docs.limit(3).collect()}
    for _, k, ids in TokenFile(f"{folder}/{name}").documents(wanted):
        assert plain.decode(ids[:-1].tolist()) == (_texts_of(docs)[k] or "")
    with open(os.path.join(folder, name), "r+b") as file:
        file.write(b"damaged!")
    with pytest.raises(Exception):
        list(TokenFile(f"{folder}/{name}").documents())


def test_mix(docs):
    rows = mix_sources(docs).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(_words(r.text))
    taken, target = Counter(), {r.source: r.target for r in rows}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    below = [s for s in target if target[s] < 2 * sizes[s] - 1e-6]
    weight = dict(zip([*sorted(s for s in sizes if s), None], (5, 2, 1, 5, 2)))
    assert len({round(target[s] / weight[s], 3) for s in below}) <= 1
    # The document in transit is taken to a piece of 16 words.
    assert all(abs(taken[s] - target[s]) <= 16 * len(target) for s in target)
    assert sum(taken.values()) == round(sum(target.values()))
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(k, [float(x) for x in draw.normal(size=8).round(1)]) for k in range(300)]
    rows += [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (303, []), (350, rows[0][1]), (None, rows[1][1])]
    found = {tuple(r) for r in largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()}
    sound = {k: np.floor(256 * np.array(v)).astype(int) for k, v in [*rows[:300], rows[304]]}
    expected = set()
    for q in (k for k in sound if k % 50 == 0):
        best = sorted((-int(sound[q] @ v), k) for k, v in sound.items() if k != q)[:5]
        expected |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert found == expected


def test_short_vectors_are_left_out_of_the_comparison(spark, monkeypatch):
    # Blocks are so small that most hold only vectors too short to be an answer.
    for name, rows in (("HEAD", 20), ("VECTOR_BLOCK", 16), ("QUERY_BLOCK", 4)):
        monkeypatch.setattr(vector_search, name, rows)
    draw = np.random.default_rng(6)
    vectors = {k: np.floor(256 * draw.normal(size=6) * 0.98**k).astype(int) for k in range(400)} | {450: np.zeros(6, int)}
    rows = [(k, [float(x) / 256 for x in v]) for k, v in vectors.items()]
    found = {tuple(r) for r in largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()}
    expected = set()
    for q in (k for k in vectors if k % 50 == 0):
        best = sorted((-int(vectors[q] @ v), k) for k, v in vectors.items() if k != q)[:5]
        expected |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert found == expected


def test_longest_vectors_are_limited_before_the_window(spark):
    assert int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")) >= HEAD


def test_licenses(spark):
    texts = ["All  rights-reserved! x CC BY", "Licensed under the Apach License, Version 2.0", None, "", "accc bye"]
    found = license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in found] == [
        (6, 2, 0, 4, "cc-by,reserved", "cc-by,reserved"), (8, 0, None, None, "", "apache-2.0"), *[(0, 0, None, None, "", "")] * 2, (2, 0, None, None, "", ""),
    ]
    assert 0.9 < found[1].score < 1 and found[4].score == 0


def test_adjacent_license_notices(spark):
    # The first notice is misspelt for the test.
    docs = spark.createDataFrame([(1, "all rigts reserved x all rights reserved")], "doc_id long, text string")
    found = [m for m in scan_licenses(docs).first().matches if not m.exact]
    assert [(m.label, m.first_word, m.n_words, m.edits) for m in found] == [("reserved", 0, 3, 1), ("reserved", 4, 3, 0)]


def test_toxicity_from_few_examples_and_short_words(spark):
    # Made-up labels: "bad" stands for an insult.
    texts = {k: f"a {'bad' if k % 2 else 'red'} cat no {k % 7}" for k in range(40)}
    docs = spark.createDataFrame([*texts.items(), (100, "so bad"), (101, "so red")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in texts], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert all(found[k].predicted == k % 2 for k in texts)
    assert found[100].score > 0.9 and found[101].score < 0.1 and len(found[100].evidence) == 15


def test_contamination(spark, docs):
    texts = _texts_of(docs)
    item = texts[3].split(" ")[5:25]
    edited = [*item[:9], "other", *item[10:]]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited).upper()), (3, None), (4, "one"), (5, "quite unlike all of the others here")], "item_id long, text string")
    found = find_contamination(docs, tests).collect()
    holders = {k for k, t in texts.items() if " ".join(item) in (t or "")}
    assert {r.doc_id for r in found if r.score == 1 and r.item_id != 4} == holders
    assert {(r.doc_id, r.item_id) for r in found} >= {(k, i) for k in holders for i in (1, 2)}
    assert {r.item_id for r in found} == {1, 2, 4}
    assert {r.doc_id for r in found if r.item_id == 4} == {k for k, t in texts.items() if "one" in (t or "").split()}
    assert next(r for r in found if r.doc_id == 3 and r.item_id == 1)[3:] == (5, 25)


def test_contamination_of_edited_copies(spark):
    # Made-up passages: every fifth word replaced, beside a verbatim copy; every third word an extra one.
    item = [f"Ñ{k}" for k in range(30)]
    edited = ["x" if k % 5 == 4 else w.lower() for k, w in enumerate(item)]
    extra = " ".join(w + " x" * (k % 4 == 3) for k, w in enumerate(item))
    texts = [" ".join(["a", *edited, "b"]), " ".join(item), extra, "unlike the others"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    alone = find_contamination(docs.where("doc_id = 0"), tests).collect()
    assert [(r.doc_id, r.score) for r in alone] == [(0, pytest.approx((24 - 5) / 30))]
    assert {r.doc_id for r in find_contamination(docs, tests).collect()} == {0, 1, 2}


def test_contamination_equals_alignment_of_all_pairs(spark, monkeypatch):
    # Made-up words and edits; items are spread over several blocks.
    monkeypatch.setattr(contamination, "BLOCK", 500)
    draw = random.Random(3)
    items = [[draw.randrange(60) for _ in range(draw.choice((1, 2, 4, 9, 25)))] for _ in range(40)]
    texts = []
    for _ in range(120):
        copy = [draw.randrange(60) if draw.random() < 0.2 else w for w in draw.choice(items) if draw.random() > 0.1]
        texts.append([*draw.choices(range(60), k=20), *copy, *draw.choices(range(60), k=20)])
    expected = set()
    for (i, item), (k, text) in product(enumerate(items), enumerate(texts)):
        score = contamination.align(np.array(item), np.array(text))[0]
        if score >= max(0.5 * len(item), min(len(item), 3)):
            expected.add((k, i, round(score / len(item), 9)))
    docs, tests = (spark.createDataFrame([(k, " ".join(f"w{w}" for w in t)) for k, t in enumerate(rows)], f"{key} long, text string") for rows, key in ((texts, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id, round(r.score, 9)) for r in find_contamination(docs, tests).collect()} == expected


def test_contamination_by_short_items_and_scripts_without_blanks(spark):
    texts = ["前文今天天气很好我们去公园后文", "the red fox ran", "the fox is red", "天气"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, "今天天气很好我们去公园"), (2, "Red fox"), (3, "")], "item_id long, text string")
    found = {tuple(r) for r in find_contamination(docs, tests).collect()}
    assert found == {(0, 1, 1.0, 2, 13), (1, 2, 1.0, 1, 3)}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, 1):
        last, row[0] = row[0], k
        for n, y in enumerate(b, 1):
            last, row[n] = row[n], min(row[n] + 1, row[n - 1] + 1, last + (x != y))
    return row[-1]


def test_license_labels_equal_those_of_a_plain_search(spark):
    # Notices are misspelt for the test.
    draw = random.Random(12)
    notices = {k: v for k, v in NOTICES.items() if len(v) < 52}
    texts = []
    for k in range(120):
        text = list(draw.choice([*notices.values()]))
        for _ in range(draw.randrange(7)):
            text[draw.randrange(len(text))] = draw.choice(["", "x", "e", " ", "oo"])
        texts.append(f"some {''.join(text)} more")
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for doc_id, n_words, matches in found:
        words = texts[doc_id].split()
        parts = [" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
        expected = {label for label, notice in notices.items() if any(abs(len(p) - len(notice)) < 6 and _edits(p, notice) <= len(notice) // 10 for p in parts)}
        assert {m.label for m in matches if not m.exact} & set(notices) == expected
        assert all(m.n_chars == len(" ".join(words[m.first_word : m.first_word + m.n_words])) for m in matches)


def test_license_scan_takes_linear_time():
    from time import process_time

    times = []
    for repeats in (4_000, 32_000):
        start = process_time()
        assert len(find_notices("all rights reserved x " * repeats)[1]) == 2 * repeats
        times.append(process_time() - start)
    assert times[1] < 24 * times[0]


@pytest.mark.parametrize(("score", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_dir, score, label):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = score(docs, labels).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
    assert sum(r.predicted == r[label] for r in rows) >= 0.95 * len(rows)


def test_extra_columns_with_any_name(spark):
    # Made-up texts, all alike.
    names = ["doc_id", "text", "source", "removed", "Removed_", "mixed_id", "mixed_copies"]
    docs = spark.createDataFrame([(k, "a b c d e f g h", "s", 1, 2, 3, 4) for k in range(4)], names)
    tests = spark.createDataFrame([(1, "c d e f")], "item_id long, text string")
    assert [tuple(r) for r in keep_one_of_each(docs).collect()] == [(0, "a b c d e f g h", "s", 1, 2, 3, 4)]
    assert remove_contaminated(docs, tests).count() == 0
    assert mixed_documents(docs).columns == names and mixed_documents(docs).count() == 6


def test_different_texts_under_one_id(spark):
    long, other = " ".join(map(str, range(60))), " ".join(map(str, range(30, 45)))
    rows = [(1, long), (1, "x " + other), (2, other), (3, long), (3, "y")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string")
        found = sorted((r.doc_id, r.n_words, r.n_removed) for r in passage_report(docs, 10).collect())
        assert found == [(1, 16, 0), (1, 60, 0), (2, 15, 15), (3, 1, 0), (3, 60, 60)]


def test_vectors_stored_twice(spark):
    rows = [(k, [float(k % 7), 1.0]) for k in range(60)]
    plain, twice = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (rows, rows * 2))
    answers = [sorted(map(tuple, largest_products(t, F.col("vec_id") % 50 == 0).collect())) for t in (plain, twice)]
    assert answers[0] == answers[1] and len(answers[0]) == 10
