"""Personal data: pattern spans against plain regular expressions, and labels carried between twins.

All addresses and numbers are made up for the tests.
"""

import random
import re

from journey.llm.personal_data import KINDS, PersonalDataField, added_spans, find_personal_data, known_labels, learn_personal_data, passes_luhn, pattern_spans, read_mentions

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            keep = {
                "email": lambda m, _: True,
                "ip": lambda m, _: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda _, d: 13 <= len(d) <= 19 and passes_luhn(d),
                "phone": lambda _, d: 9 <= len(d) <= 15,
            }[kind](m, digits)
            found += [(k, *m.span())] * keep
    return found


def test_patterns_equal_plain_search():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", ".", "-", "_", " ", "+1", "+", "(606)", "555-5982", "192.168.0.1", "256.1.1.1", "1.2.3.4.5", "x@y.zz", "a@b.c@d.ee", "4111 1111 1111 1111", "4111-1111-1111-1112", "٣", "é", "007", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert pattern_spans(text) == plain_spans(text), text
    for text in ("a" * 200_000 + "@", "1" * 200_000, "1." * 100_000, "@" * 100_000, "+1" * 50_000):
        assert len(pattern_spans(text)) <= 25_000


def texts():
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    line = lambda: rng.choice([f"call +1 ({number(3)}) {number(3)}-{number(4)} now", f"write to {number(3)}ab@mail.example.com please", f"host {rng.randint(1, 250)}.10.0.{rng.randint(1, 250)} is up", f"in {rng.randint(1900, 2030)} we sold {number(3)} cars"])
    return [" and ".join(line() for _ in range(6)) for _ in range(300)]


def test_twins_share_a_label():
    """Digits that are a phone number in one place are one elsewhere in the text too, and less surely so without it."""
    field = PersonalDataField()
    field.learn(texts())
    tail = "Some words later: 5550142982 again."
    known, alone = f"You can call +5550142982 at any time. {tail}", f"Nothing was said before. {tail}"
    clean = "In 1999 there were 250 people, 12,000 trees and 3 roads; in 2005 there were 251. Order 4845168114407321."
    source = [known, alone, clean, ""]
    added = added_spans(source, [pattern_spans(t) for t in source], field)
    assert [(KINDS[k], known[a:b]) for k, a, b in added[0]] == [("phone", "5550142982")] and added[2:] == [[], []]
    chance = lambda t: field.label(m := read_mentions([t]), known_labels([t], m))[-1, KINDS.index("phone")]
    assert chance(known) > chance(alone)


def test_find_personal_data_on_odd_rows(spark, odd_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(90 + i, t) for i, t in enumerate(texts()[:50])], "doc_id long, text string"), True)
    rows = find_personal_data(docs, learn_personal_data(docs)).collect()
    want = sorted((str(r.doc_id), [(KINDS[k], a, b) for k, a, b in plain_spans(r.text or "")]) for r in docs.collect())
    assert sorted((str(r.doc_id), [tuple(s) for s in r.found]) for r in rows) == want
    for r in rows:
        assert all(a.end <= f.start or f.end <= a.start for a in r.added for f in r.found)
    assert find_personal_data(docs.limit(0), learn_personal_data(docs.limit(0))).count() == 0
