"""Importance resampling against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from termindex.llm import resampling
from termindex.llm.resampling import importance_sample


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def _plain(docs, target, percent, longest, buckets=10_000):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    corpus = Counter(bucket(f) for _, t in docs for f in _features(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in _features(t, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows, able = {}, []
    for doc_id, text in docs:
        words, found = _features(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        able += [(-score, doc_id)] * (words >= 20)
    for rank, (_, doc_id) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["Law", "court", "sea", "ship", "naïve", "x_y", "a-b", "9", "中文", *(f"w{k}" for k in range(200))]
    made = [" ".join(draw.choices(words, k=draw.choice([3, 19, 20, 60]))) for _ in range(400)]
    return [*enumerate([*made, *made[:20], None, "", " . ", "ship " * 30_000])]


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize("head", [0, 50, 50_000])
def test_draw(spark, texts, longest, head, monkeypatch):
    monkeypatch.setattr(resampling, "HEAD", head)
    target = ["the ship at sea", "Ship sea ship", None, ""]
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, rank int").repartition(6)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance_sample(docs, wanted, percent=15, longest=longest).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _plain(texts, target, 15, longest)


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "x " * 20), (1, "x " * 20), (1, None)], "doc_id long, text string")
    nothing = docs.limit(0)
    found = importance_sample(docs, nothing, percent=50).collect()
    assert len(found) == 5 and [r.rank for r in found if r.rank] == [1]
    assert importance_sample(nothing, docs).collect() == []
