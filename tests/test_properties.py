"""Laws of the index that hold for any corpus, checked on generated corpora.

Generated documents are made up for the tests: random words from a small
alphabet that includes the delimiters, '#', NBSP and kana.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termindex.operators.index import posting_lists, term_frequency, term_statistics
from termindex.operators.tokens import token_occurrences

ALPHABET = "ab#は\xa0 \t\r\n\f"
DOCS = st.lists(
    st.tuples(st.sampled_from(["d1", "d2", "d10", "d9"]), st.one_of(st.none(), st.text(ALPHABET, max_size=12))),
    max_size=12,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_words(text):
    if text is None:
        return []
    out, word = [], ""
    for ch in text:
        if ch in " \t\n\r\f":
            if word:
                out.append(word)
            word = ""
        else:
            word += ch
    if word:
        out.append(word)
    return out


@SETTINGS
@given(rows=DOCS)
def test_statistics_match_a_direct_count(spark, rows):
    corpus = spark.createDataFrame(rows, "doc string, text string")
    tf = term_frequency(token_occurrences(corpus))
    stats = {r.term: (r.cf, r.df) for r in term_statistics(tf).collect()}
    counts = Counter()
    docs_of = {}
    for doc, text in rows:
        for word in _python_words(text):
            counts[word] += 1
            docs_of.setdefault(word, set()).add(doc)
    assert stats == {w: (counts[w], len(docs_of[w])) for w in counts}
    assert all(1 <= df <= cf for cf, df in stats.values())


@SETTINGS
@given(rows=DOCS, parts=st.integers(min_value=1, max_value=5))
def test_results_do_not_depend_on_partitioning_or_line_splits(spark, rows, parts):
    corpus = spark.createDataFrame(rows, "doc string, text string")
    joined = {}
    for doc, text in rows:
        joined.setdefault(doc, []).append(text or "")
    whole = spark.createDataFrame([(d, "\n".join(t)) for d, t in joined.items()], "doc string, text string")
    a = term_statistics(term_frequency(token_occurrences(corpus.repartition(parts)))).collect()
    b = term_statistics(term_frequency(token_occurrences(whole))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@SETTINGS
@given(rows=DOCS)
def test_posting_lists_agree_with_statistics(spark, rows):
    corpus = spark.createDataFrame(rows, "doc string, text string")
    tf = term_frequency(token_occurrences(corpus))
    stats = {r.term: (r.cf, r.df) for r in term_statistics(tf).collect()}
    for row in posting_lists(tf).collect():
        docs = [p.doc for p in row.postings]
        assert docs == sorted(docs, key=lambda d: d.encode())
        assert len(docs) == stats[row.term][1]
        assert sum(p.tf for p in row.postings) == stats[row.term][0]
