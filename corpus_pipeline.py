"""Prepares a corpus for training: from raw documents to subword ids.

Each stage takes what the one before has kept, decides on whole texts and returns the kept documents with their
columns. Between stages the documents are written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey.llm import jobs
from journey.llm.common import written
from journey.llm.languages import identify_languages, learn_languages
from journey.llm.leaks import benchmark_leaks
from journey.llm.line_templates import drop_recurring_lines
from journey.llm.simhash import near_duplicates
from journey.sources.tables import Sources

#: Documents whose main language is less likely than this are rejected, as are those without a letter.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with a main language, as learned from those that carry a label."""
    found = identify_languages(docs, learn_languages(docs), carry=True)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE)).select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines whose template recurs in different documents.

    Only one document of each group of near duplicates is counted. So the lines that near duplicates share are no
    boilerplate, and the next stage still sees these documents whole.
    """
    return drop_recurring_lines(docs, among=without_near_duplicates(spark, docs, sf_dir)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs, size=3, radius=3)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, Sources(spark, sf_dir).table("benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def as_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of each document, with digests that show what they decode to."""
    return jobs.subword_digests(docs, "ids")


STAGES = [
    ("language", known_language),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_leaks),
    ("subwords", as_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = Sources(spark, sf_dir).table("documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
