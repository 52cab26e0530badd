"""Packing into windows: exact ids, each in one place, and placement against trying every level."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from journey.llm.packing import Windows, WordIds, pack_documents


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_those_of_the_whole_text(tokenizer):
    with open(tokenizer, "rb") as file:
        words, plain = WordIds(file.read()), Tokenizer.from_file(tokenizer)
    texts = [
        "", " ", "It's Anna's; THEY'LL go... (now)!", "Grüße, ÀÉ ÿþ? ß ſ İstanbul ΣΑΣ", "é àb é.", "1,234.5 km² ½ ٣",
        "tab\tand\r\nbreak\x0b\x1c\xa0 x\n\n\ny", "<|endoftext|> a<|startoftext|>b", "漢字 かな 🙂👍🏽", "don't.Stop,now!!", "\x00 null",
    ]
    for text in texts:
        assert words.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def best_sum(levels, length, size):
    """The smallest sum of squared counts that any placement of the piece leads to."""
    options = []
    for level in {0, *levels}:
        if level + length <= size:
            after = levels + Counter([level + length]) - Counter([level])
            options.append(sum(n * n for at, n in after.items() if 0 < at < size))
    return min(options)


def test_placement_minimises_squared_counts():
    rng, size, windows = random.Random(3), 32, Windows(32)
    for _ in range(3000):
        length = rng.choice([rng.randint(1, size), 5, 9])
        levels = Counter({at: int(n) for at, n in enumerate(windows.counts) if n})
        best = best_sum(levels, length, size)
        windows.put((0, 0, bytes(4 * length), length), length)
        assert int((windows.counts**2).sum()) == best and windows.counts[0] == windows.counts[size] == 0


def test_every_id_has_one_place(spark, odd_docs, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("ids", odd_docs.word)
    got = pack_documents(docs, tokenizer, size=64, end_id=7).collect()
    for doc in docs.collect():
        want = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 7]
        pieces = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got if r.doc_id == doc.doc_id)
        assert [i for _, ids in pieces for i in ids] == want
        assert [s for s, _ in pieces] == np.cumsum([0, *(len(ids) for _, ids in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in got if r.doc_id == doc.doc_id} == {len(want)}
    windows = {}
    for r in got:
        windows.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for pieces in windows.values():
        pieces.sort()
        fill = sum(n for _, n in pieces)
        assert [at for at, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert fill <= 64 and fill & (fill - 1) == 0
    assert pack_documents(odd_docs, tokenizer).where("doc_id is null").count() >= 1
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_many_open_windows_are_closed_on_the_way(spark, tokenizer, monkeypatch):
    """Documents of five tokens never fill a window of eight together; ten make six full ones and one of two."""
    monkeypatch.setattr("journey.llm.packing.OPEN", 10)
    docs = spark.createDataFrame([(i, "a b c d") for i in range(500)], "doc_id long, text string").coalesce(1)
    got = pack_documents(docs, tokenizer, size=8).collect()
    assert sum(len(r.ids) // 4 for r in got) == 2500 and len({r.sequence_id for r in got}) == 350
