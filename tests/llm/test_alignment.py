"""Alignment of two tokenizers against comparing every pair of tokens."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from journey.llm.alignment import align_tokens, lanes, link_strength, merge

EMPTY = (0, 0, 0, 0, "")


@pytest.fixture
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends, strict=False))


def plain_alignment(text, a_model, b_model):
    """Ids, links and groups by comparing the byte ranges of all pairs of tokens."""
    a_ids = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
    b_ids = b_model.encode(text) if text else []
    octets = {c: b for b in range(256) for c in [chr(b)] if b in {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}}
    octets |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in octets)}
    a = [bytes(octets[c] for c in a_model.id_to_token(i)) for i in a_ids]
    b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b_model.id_to_piece(i)]]
    if not text or not b"".join(a) == b"".join(b) == (" " + text).encode():
        return EMPTY, []
    a_spans, b_spans = spans(a), spans(b)
    links = [(i, j) for i, (s, e) in zip(a_ids, a_spans, strict=True) for j, (t, f) in zip(b_ids, b_spans, strict=True) if s < f and t < e]
    cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    within = lambda ids, places, lo, hi: ",".join(str(i) for i, (s, _) in zip(ids, places, strict=True) if lo <= s < hi)
    groups = [f"{within(a_ids, a_spans, lo, hi)}|{within(b_ids, b_spans, lo, hi)}" for lo, hi in zip([0, *cuts], cuts, strict=False)]
    return (len(a_ids), len(b_ids), len(groups), len(links), ";".join(groups)), links


TEXTS = [
    None, "", " ", "a", "Hello there, general.", "Grüße   aus\nKöln 🙂👍🏽", "▁ is changed", "<|endoftext|> and </s> are text <0x41>",
    "  two spaces", "é" * 300, "123456789 " * 20, "\x00\x01", "漢字かな交じり文", "same words same words", "Hello there, general.",
]


def test_alignment_equals_all_pairs(spark, files):
    a_model, b_model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    want = [plain_alignment(t, a_model, b_model) for t in TEXTS]
    assert want[6][0] == EMPTY and want[7][0] != EMPTY
    counts = Counter(link for _, links in want for link in links)
    best = {b: max(n for (_, j), n in counts.items() if j == b) for _, b in counts}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, groups string")
    got = {r.doc_id: r for r in link_strength(docs, *files).collect()}
    for i, (numbers, links) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == numbers
        assert r.n_best == sum(counts[k] == best[k[1]] for k in links) and r.count_sum == sum(counts[k] for k in links)


def test_odd_rows_stay(spark, files, odd_docs):
    got = link_strength(odd_docs, *files)
    assert got.count() == odd_docs.count() and link_strength(odd_docs.limit(0), *files).count() == 0
    texts = dict(odd_docs.where("doc_id is not null").select("doc_id", "text").collect())
    for r in align_tokens(odd_docs, *files).where("doc_id is not null").collect():
        assert sum(r.uses) == r.n_links and (r.n_a > 0) == bool(texts[r.doc_id])


def test_long_texts_are_merged_in_lanes():
    """The same links come out whether a text is one lane or many."""
    rng = np.random.default_rng(4)
    ends_a = np.cumsum(rng.integers(1, 6, 9000))
    ends_b = np.union1d(rng.choice(np.arange(1, ends_a[-1]), 8000, replace=False), ends_a[-1:])
    one = merge(ends_a, ends_b, np.array([0]), np.array([0]))
    start_a, start_b = lanes(ends_a, ends_b, np.array([0]), 64)
    many = merge(ends_a, ends_b, start_a, start_b)
    assert len(start_a) > 100 and sorted(zip(*one[:2], strict=True)) == sorted(zip(*many[:2], strict=True))
    assert all((x == y).all() for x, y in zip(one[2:], many[2:], strict=True))
