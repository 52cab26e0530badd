"""The corpus jobs: each reads its table from a folder and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from journey.llm import alignment, languages, leaks, line_templates, packing, passages, personal_data
from journey.llm import quality_rules, quality_votes, search, simhash, subwords, url_rules
from journey.sources.tables import Sources


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with fingerprints as hexadecimal text."""
    found = simhash.near_duplicates(Sources(spark, folder).table("documents"), size=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of 50 words seen in an earlier document."""
    return passages.repeated_passages(Sources(spark, folder).table("documents"), size=50)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.quality_rules(Sources(spark, folder).table("documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines whose template recurs across them."""
    return line_templates.drop_recurring_lines(Sources(spark, folder).table("documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers and names."""
    src = Sources(spark, folder)
    return leaks.benchmark_leaks(src.table("documents"), src.table("benchmark"))


def subword_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Number of ids, and digests of the ids and the decoded text, of each document; ``more``: columns to add."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = subwords.encode_subwords(docs, model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.get("begins", F.size("begins") - 1).alias("n_bytes"),
        *more,
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword ids, by their digests."""
    return subword_digests(Sources(spark, folder).table("documents"))


def held_out() -> Column:
    """The third of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labels of the documents that are not held out."""
    docs = Sources(spark, folder).table("documents")
    field = languages.learn_languages(docs.where(~held_out()))
    return languages.identify_languages(docs, field).withColumn("held_out", held_out())


#: Where crawling is allowed and where it is blocked.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be kept, by the rules and by its aliases."""
    return url_rules.judge_urls(Sources(spark, folder).table("pages"), URL_RULES)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by votes of labelled ones that are not held out."""
    src = Sources(spark, folder)
    docs = src.table("documents")
    votes = quality_votes.learn_quality(docs, src.table("labels").where(~held_out()))
    found = quality_votes.score_quality(docs, votes)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of each document, counted and listed with their places."""
    docs = Sources(spark, folder).table("documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_personal_data(docs))
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    count = lambda kind: F.size(of_kind("found", kind)).cast("long").alias(f"n_{kind}")
    by_kind = lambda spans: F.flatten(F.array(*[F.array_sort(of_kind(spans, k)) for k in personal_data.KINDS]))
    listed = lambda spans: F.concat_ws(",", F.transform(by_kind(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id",
        *[count(k) for k in personal_data.KINDS],
        F.sha2(listed(F.col("found")), 256).alias("base_sha256"),
        listed(F.concat("found", "added")).alias("spans"),
        F.size("added").alias("n_added"),
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training windows of 2048 tokens: its pieces, their places and a checksum of their ids."""
    found = packing.pack_documents(Sources(spark, folder).table("documents"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=1)
    length = F.floor(F.octet_length("ids") / 4).alias("length")
    return found.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document, and how common the overlaps are over all."""
    groups = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.link_strength(Sources(spark, folder).table("documents"), *files, groups).withColumnRenamed("groups", "groups_sha256")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    src = Sources(spark, folder)
    return search.best_documents(src.table("documents"), src.table("benchmark"), 20)
