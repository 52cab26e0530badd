"""Benchmark leaks: verbatim, re-parameterised and unrelated texts. All questions are made up for the tests."""

import re

from journey.llm.leaks import benchmark_leaks

ITEMS = [
    (1, "A train leaves at noon and travels 120 km in 2 hours. How far does the train from Lisbon travel in 5 hours at this speed?"),
    (2, "If Tom buys 3 apples and then Tom buys 4 pears, how many pieces of fruit does old Tom carry home in his bag?"),
    (3, "too short"),
    (4, None),
    (5, ""),
]


def found(spark, texts, questions=ITEMS):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id string, hash int")
    items = spark.createDataFrame(questions, "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed_slots for r in benchmark_leaks(docs, items).collect()}


def test_verbatim_and_other_values(spark):
    text = ITEMS[1][1]
    other = text.replace("Tom", "Ann").replace("3", "17").replace("4", "2,500")
    mixed = text.replace("then Tom", "then Bob")
    texts = [
        f"Some words before {text} and some after",
        f"Here is one: {other}",
        f"A mixed one. {mixed} This has two names where the question has one.",
        ITEMS[0][1].replace("120 km", "90 miles").replace("2 hours", "3 hours").replace("5 hours", "7 hours").replace("Lisbon", "Turin"),
        "If Tom buys 3 apples the shop is happy. How many pieces of fruit are there? Nobody knows.",
        None, "", " ", "too short", ITEMS[0][1].replace(" ", " ** ").replace("?", "!!"),
    ]
    got = found(spark, texts)
    assert set(got) == {(0, 2), (1, 2), (3, 1), (9, 1)}
    assert got[0, 2] == 0 and got[1, 2] == 3 and got[3, 1] >= 4 and got[9, 1] == 0


def test_new_numbers_may_coincide_or_part(spark):
    """Two numbers became equal, two equal ones became different, and one of two equal ones changed."""
    same = "A baker sells 7 rolls before noon and 7 cakes after it, so how many things did the shop sell that day?"
    docs = [ITEMS[1][1].replace("3", "5").replace("4", "5"), same.replace("7 rolls", "8 rolls").replace("7 cakes", "9 cakes"), same.replace("7 cakes", "9 cakes")]
    assert found(spark, docs, [*ITEMS, (6, same)]) == {(0, 2): 2, (1, 6): 2, (2, 6): 1}


def test_names_in_other_case_or_after_a_line_break(spark):
    text = ITEMS[1][1]
    docs = [text.lower(), text.upper(), text.replace(" Tom", "\nTom"), text.replace("Tom", "Ann").replace(" Ann", "\n Ann"), text.lower().replace("3", "6")]
    assert found(spark, docs) == {(0, 2): 0, (1, 2): 0, (2, 2): 0, (3, 2): 1, (4, 2): 1}
    distance = ITEMS[0][1]
    assert found(spark, [distance.upper(), distance.replace(" ", "\n")]) == {(0, 1): 0, (1, 1): 0}


def test_finds_all_verbatim_passages(spark, data_dir):
    """On real tables: what a plain search for the items' words finds, and nothing else."""
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    plain = lambda t: " " + " ".join(re.findall(r"\w+", (t or "").lower())) + " "
    texts = [(r.doc_id, plain(r.text)) for r in docs.collect()]
    want = {(d, r.item_id) for r in items.collect() for d, t in texts if plain(r.text) in t}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()} == want and want
    assert benchmark_leaks(docs.limit(0), items).count() == 0 == benchmark_leaks(docs, items.limit(0)).count()
