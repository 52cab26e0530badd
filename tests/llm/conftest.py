"""Odd rows that every corpus operator has to survive. The texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id string, key string, word string, count long"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Invented texts with copies, near copies, shared passages, blank and very long ones."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "Nu", "pé", "12") for b in ("ra", "so", "ti", "vu", ".", ",x")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    long, passage = text(400), text(60)
    return [
        None, "", " \n\t", "one", "ONE", "a b", "a b c", "A B C", long, long.upper(), long + " end", long, "x " + long,
        text(90) + " " + passage + " " + text(70), passage, text(30) + "\n" + passage + "\x0b" + text(20), passage[:-1],
        "same " * 300, "same same\n" * 80, text(9000), " ", "é" * 5000, "#$% <b> & |" * 9, *[text(n) for n in (49, 50, 51, 120)],
    ]


@pytest.fixture
def odd_docs(spark):
    """Texts with ids out of order, a repeated row, a null id, null columns and clashing column names."""
    texts = made_up_texts()
    ids = [(7 * i + 3) % len(texts) for i in range(len(texts))]
    found = [(i, t, None if i % 3 else "en", "id", None, "word", 1) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame([*found, found[8], (None, texts[8], None, None, None, None, None)], SCHEMA)
