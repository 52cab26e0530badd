"""Near duplicates, repeated passages and quality counts against plain loops over every pair or window."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from journey.llm import simhash
from journey.llm.components import components
from journey.llm.passages import repeated_passages
from journey.llm.quality_rules import quality_rules
from journey.llm.simhash import near_duplicates

SPACE = re.compile("[\x20\x09-\x0d]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def plain_fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    """The group of each position, by following links between all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_equal_all_pairs(odd_docs):
    source = [(r.doc_id, r.text) for r in odd_docs.collect()]
    prints = [plain_fingerprint(t) for _, t in source]
    root = plain_groups(prints)
    names = {}
    for (doc, _), r in zip(source, root, strict=True):
        names[r] = min(names.get(r, 10**9), 10**9 if doc is None else doc)
    want = sorted((str(d), p, names[r]) for (d, _), p, r in zip(source, prints, root, strict=True))
    got = near_duplicates(odd_docs).collect()
    assert sorted((str(r.doc_id), r.print % 2**64, r.component_id) for r in got) == want
    assert near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_planes_equal_bit_counts(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**64, 40, np.uint64)
    values = base[rng.integers(0, 40, 150)]
    for _ in range(radius + 1):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, 150).astype(np.uint64))
    buckets = rng.integers(0, 3, 150)
    bits = np.unpackbits(simhash.near(values, buckets, radius).view(np.uint8), axis=1, bitorder="little")[:, :150]
    want = [[a == b and int(x ^ y).bit_count() <= radius for y, b in zip(values, buckets, strict=True)] for x, a in zip(values, buckets, strict=True)]
    assert (bits == np.array(want)).all()


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """A chain of prints that each differ by one bit from the last stays one group when buckets are cut up."""
    monkeypatch.setattr(simhash, "PIECE", 8)
    chain = [(1 << k) - 1 for k in range(60)]
    prints = spark.createDataFrame([(p,) for p in chain], "print long")
    assert {r.root for r in components(simhash.close_prints(prints, 3)).collect()} == {0}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, 100 + i) for i in range(1, 80)] + [(5, 5), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 180)}


def test_repeated_passages_equal_all_windows(odd_docs):
    source = [(r.doc_id, words(r.text)) for r in odd_docs.collect()]
    first = {}
    for doc, w in source:
        for i in range(len(w) - 49):
            k = tuple(w[i : i + 50])
            first[k] = min(first.get(k, 10**9), 10**9 if doc is None else doc)
    want = []
    for doc, w in source:
        gone = {j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < (10**9 if doc is None else doc) for j in range(i, i + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((str(doc), len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = repeated_passages(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got) == sorted(want)
    assert sum(r.n_removed for r in got) == sum(b - a for r in got for a, b in r.removed) > 0
    assert repeated_passages(odd_docs.limit(0)).count() == 0


def test_passages_of_rows_without_an_id_of_their_own(spark):
    """Different texts share an id or have none; none of them loses words for another one's repeats."""
    own, shared = [" ".join(f"{k}w{i}" for i in range(80)) for k in "abcde"], " ".join(f"s{i}" for i in range(60))
    texts = [(1, shared), (5, own[0]), (5, f"{shared} {own[1]}"), (None, own[2]), (None, f"{shared} {own[3]}"), (None, f"{own[4]} z"), (None, own[4])]
    got = repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in got if r.n_words not in (80, 81)) == [("1", 60, 0), ("5", 140, 60), ("None", 140, 60)]
    assert sorted(r.n_removed for r in got if r.n_words in (80, 81)) == [0, 0, 0, 80]


def test_quality_counts_equal_plain_counts(odd_docs):
    want = []
    for doc, text in [(r.doc_id, r.text or "") for r in odd_docs.collect()]:
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        counted = Counter(windows)
        twice = {x for x, n in counted.items() if n > 1}
        n_repeat = len({j for i, x in enumerate(windows) if x in twice for j in range(i, i + 5)})
        counts = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), n_repeat)
        want.append((str(doc), *counts, len(w) < 10 or 100 * n_repeat > 20 * len(w)))
    got = quality_rules(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == sorted(want)
    assert not any(r.kept and r.base_failed for r in got) and quality_rules(odd_docs.limit(0)).count() == 0
