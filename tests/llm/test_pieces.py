"""SentencePiece ids and texts against the library itself."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termindex.llm.pieces import Pieces, decode_documents, encode_documents, encode_texts
from termindex.llm.queries import piece_ids, piece_model


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=piece_model())


def _odd_texts():
    """Made-up texts: blanks, marks, unknown characters, and words that are very long or repeat themselves."""
    draw = random.Random(5)
    texts = ["", " ", "  a", "a  b ", "\x00a", "▁x ▁", "\n", "é́ \U0001F600 <s></s><unk> <0x41>", "a　b", "﻿a", "ẞ㍍"]
    texts += ["a" * 5000, "ab" * 3000, "go " * 3000, " " * 1000, "ationationation" * 200, "中文" * 900]
    texts += ["".join(draw.choices("abcdest", k=n)) for n in (900, 1100, 20_000)]
    return texts + ["".join(draw.choices(" abcdefthe▁\n中文0123\r);ationing", k=draw.randrange(400))) for _ in range(500)]


def test_ids_and_texts_equal_those_of_the_library(library):
    pieces, texts = Pieces(piece_model()), _odd_texts()
    found = encode_texts(texts, pieces, {})
    for text, ids in zip(texts, found):
        ids = np.frombuffer(ids, np.int32).tolist()
        assert ids == library.encode(text)
        assert pieces.decode(ids) == library.decode(ids)


def test_decoding_of_any_ids(library):
    pieces, draw = Pieces(piece_model()), random.Random(6)
    for _ in range(3000):
        ids = draw.choice([[], [1], [2, 1]]) + [draw.choice([0, 35, 259, draw.randrange(3, 259), draw.randrange(pieces.size)]) for _ in range(draw.randrange(12))]
        assert pieces.decode(ids) == library.decode(ids)


def test_documents(spark, library):
    rows = [(k, t, "x") for k, t in enumerate(_odd_texts())] + [(None, "no id", "x"), (1, None, None), (1, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    model = piece_model()
    found = decode_documents(encode_documents(docs, model), model).collect()
    expected = [(k, library.encode(t or ""), library.decode(library.encode(t or ""))) for k, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert encode_documents(docs.limit(0), model).collect() == []
    assert decode_documents(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), model).first().text is None


def test_query(spark, data_dir, library):
    import hashlib

    tables = f"{data_dir}/sf0.001"
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for doc_id, text in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit(""))).collect():
        ids = library.encode(text)
        expected.add((doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert {tuple(r) for r in piece_ids(spark, tables).collect()} == expected
