"""Each stage of the corpus pipeline on made-up documents, and the whole run."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two invented languages, with copies, boilerplate, a benchmark question, nulls and repeated rows."""
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi", "ta", "nu"], "bb": ["schr", "wüx", "ozz", "quy", "frp"]}
    word = lambda lang: "".join(rng.choice(sounds[lang]) for _ in range(rng.randint(2, 4)))
    prose = lambda lang, n: " ".join(word(lang) for _ in range(n))
    line = "All stories on this page belong to the people who wrote them"
    question = "Which of the seven bridges did the old clockmaker cross twice on his way to the harbour that morning"
    texts = {i: (prose(lang, 90), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]}
    for i in range(10, 16):
        texts[i] = (f"{texts[i][0]}\n{line}", texts[i][1])
    texts[20] = (f"{texts[20][0]} {question} {prose('aa', 20)}", "aa")
    texts |= {70: texts[30], 71: texts[30], 80: (None, "aa"), 81: ("", None), 82: ("12 34\n½", "bb")}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, None, None) for i, (t, lang) in texts.items()]
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return {r.doc_id for r in df.collect()}


def test_stages_do_what_their_names_say(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every, stages = ids(docs), dict(pipeline.STAGES)
    assert list(stages) == ["language", "line_dedup", "near_duplicates", "decontamination", "subwords"]
    assert ids(stages["language"](spark, docs, folder)) == every - {80, 81, 82}
    short = stages["line_dedup"](spark, docs, folder)
    assert short.columns == docs.columns and short.count() == docs.count()
    held = ids(short.where(F.col("text").contains("belong to the people")))
    assert held == {10} and short.where("doc_id >= 70 and doc_id < 80 or doc_id = 30").select("text").distinct().count() == 1
    assert every - ids(stages["near_duplicates"](spark, docs, folder)) == {70, 71, 81}
    assert every - ids(stages["decontamination"](spark, docs, folder)) == {20}
    assert stages["subwords"](spark, docs, folder).count() == docs.count()
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_whole_run(spark, folder):
    assert ids(pipeline.run(spark, folder)) == set(range(60)) - {20}
