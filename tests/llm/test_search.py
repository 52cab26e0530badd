"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from journey.llm import search
from journey.llm.search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, size):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    having = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            norm = 75 + (25 * c.total() * n_docs) // n_terms
            worth = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * norm))
            scores.append((-sum(worth(t) for t in terms(text) if t in c), 2**63 if i is None else i))
        best = sorted(s for s in scores if s[0] < 0)[:size]
        out += [(item, k + 1, None if i == 2**63 else i, -s) for k, (s, i) in enumerate(best)]
    return sorted(out, key=str)


def test_ranking_equals_scoring_everything(spark, odd_docs, monkeypatch):
    """Small blocks and strides, so that bounds skip documents; many equal scores."""
    for name, value in {"BLOCK": 2, "STRIDE": 6, "SEGMENT_BYTES": 20000, "QUERY_BYTES": 60, "SHORT": 3}.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    own = [(100 + i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(150)] + [(400 + i, "W1 w1, w2") for i in range(9)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(own, odd_docs.select("doc_id", "text").schema)).coalesce(2)
    queries = [(1, "w1 w2 w3 w1"), (2, " ".join(rng.choices(words, k=30))), (3, None), (4, "..."), (5, "kara Nura É_é pélo"), (5, "w2"), (None, "w7 unseenword w1")]
    items = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id int, text string, rank int")
    got = sorted(map(tuple, best_documents(docs, items, 7).collect()), key=str)
    assert got == plain_ranking([tuple(r) for r in docs.collect()], queries, 7) and len(got) > 20


def test_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert best_documents(odd_docs.limit(0), items).count() == 0
    assert best_documents(odd_docs, items.limit(0)).collect() == [] and best_documents(odd_docs, items).count() == 2
