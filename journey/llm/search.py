"""Ranked search: the documents that best match each of many queries."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey.llm.common import NO_ID, written

#: Bytes of query text sent to the tasks at once, and of document text indexed at once.
QUERY_BYTES, SEGMENT_BYTES = 2**23, 2**25
#: Documents whose scores share a bound, and those that are scored together.
BLOCK, STRIDE = 64, 8192
#: A list is short if it holds less than one in so many documents.
SHORT = 16

#: Terms are runs of ASCII letters and digits and of all other characters; A-Z count as a-z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return (text or b"").translate(_FOLD).split()


class Segment:
    """The lists of documents that hold each known term, over some consecutive documents.

    ``docs[begins[t]:begins[t + 1]]`` are the documents with term ``t`` in order, ``times`` how often they hold it, and
    ``lengths`` the number of terms of each document.
    """

    def __init__(self, texts: Iterator[bytes | None], numbers: dict[bytes, int]):
        lengths, found = [], [np.empty(0, np.int64)]
        for doc, text in enumerate(texts):
            terms = terms_of(text)
            lengths.append(len(terms))
            held = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
            found.append(held[held >= 0] << 32 | doc)
        keys, self.times = np.unique(np.concatenate(found), return_counts=True)
        self.begins = np.searchsorted(keys, np.arange(len(numbers) + 1) << 32)
        self.docs, self.lengths = keys & 0xFFFFFFFF, lengths
        self.edges = np.arange(0, len(lengths), BLOCK)
        self.peaks: dict[int, np.ndarray] = {}

    def weigh(self, documents: int, terms: int) -> None:
        """What each entry of a list is worth before its term's weight: more for frequent terms and short documents."""
        norms = np.array([75 + 25 * n * documents // terms for n in self.lengths], np.int64)
        self.worth = 1_000_000_000 * self.times // (1000 * self.times + 12 * norms[self.docs])

    def entries(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.begins[term], self.begins[term + 1])
        return self.docs[part], self.worth[part]

    def peak(self, term: int) -> np.ndarray:
        """The greatest worth of a term in each block of documents."""
        if term not in self.peaks:
            docs, worth = self.entries(term)
            self.peaks[term] = np.zeros(len(self.edges), np.int64)
            blocks, at = np.unique(docs // BLOCK, return_index=True)
            self.peaks[term][blocks] = np.maximum.reduceat(worth, at)
        return self.peaks[term]


class Best:
    """The best documents of one query so far; equal scores go by id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores, self.least = size, np.empty(0, np.int64), np.empty(0, np.int64), 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


def search(segment: Segment, ids: np.ndarray, query: list[tuple[int, int]], best: Best) -> None:
    """Adds a segment's best documents for a query, given as terms and their weights.

    Short lists are summed term by term into accumulators. These then act as one more list with a bound beside the long
    ones: documents are scored whole, in order, and passed over as soon as the bounds of the lists
    that are left can't lift them to the least score that still counts.
    """
    sizes = {term: segment.begins[term + 1] - segment.begins[term] for term, _ in query}
    summed, long = np.zeros(len(ids), np.int64), []
    for term, weight in query:
        if sizes[term] * SHORT < len(ids):
            docs, worth = segment.entries(term)
            summed[docs] += weight * worth
        else:
            peak = weight * segment.peak(term)
            long.append((int(peak.max()), weight, peak, *segment.entries(term)))
    long.sort(key=lambda entry: -entry[0])
    bounds = np.maximum.reduceat(summed, segment.edges) + sum(entry[2] for entry in long)
    for start in range(0, len(ids), STRIDE):
        docs = np.arange(start, min(start + STRIDE, len(ids)))
        docs = docs[np.repeat(bounds[start // BLOCK : (start + STRIDE) // BLOCK] >= best.least, BLOCK)[: len(docs)]]
        scores, left = summed[docs], sum(entry[0] for entry in long)
        for most, weight, _, held, worth in long:
            able = scores + left >= best.least
            docs, scores = docs[able], scores[able]
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores += np.where(held[at] == docs, weight * worth[at], 0)
            left -= most
        if (good := scores >= best.least).any():
            best.add(ids[docs[good]], scores[good])


def _segments(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[tuple[pa.RecordBatch, Segment]]:
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)])
        for at in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // SEGMENT_BYTES)) + 1):
            if len(at):
                part = batch.slice(at[0], len(at))
                yield part, Segment((t.as_py() for t in part.column(1)), numbers)


def _search_block(texts: DataFrame, items: list[tuple], size: int) -> DataFrame:
    """``query, doc_id, score``: each task's best documents for a block of queries."""
    counted = [Counter(terms_of(text)) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted({t for c in counted for t in c}))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents hold each term; then documents with a term, and all terms."""
        total = np.zeros(len(numbers) + 2, np.int64)
        for _, segment in _segments(batches, numbers):
            total += [*np.diff(segment.begins), np.count_nonzero(segment.lengths), sum(segment.lengths)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    totals = dict(texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, terms = totals.get(len(numbers), 0), totals.get(len(numbers) + 1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(numbers))]
    queries = [[(numbers[t], n * weights[numbers[t]]) for t, n in c.items() if totals.get(numbers[t])] for c in counted]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in queries]
        for part, segment in _segments(batches, numbers):
            segment.weigh(documents, max(terms, 1))
            ids = part.column(0).to_numpy()
            for query, found in zip(queries, best, strict=True):
                if query:
                    search(segment, ids, query, found)
        at = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [np.concatenate([np.empty(0, np.int64), *c]) for c in ([b.ids for b in best], [b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, columns)], ["query", "doc_id", "score"])

    return texts.mapInArrow(rank, "query long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append(tuple(item))
        size += len(item[1] or b"")
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(
    docs: DataFrame, queries: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``size`` documents with the highest score above 0 for each query.

    A term weighs more the fewer documents hold it. A document's score adds, over the query's terms with repeats,
    the term's weight times a worth that rises with its count in the document and falls with the document's length.
    All but the weight's logarithm is whole-number arithmetic, so results don't depend on the order of sums.
    Equal scores go by ``doc_id``.

    The documents are read twice: to count terms, and to rank. Only each task's best documents are shuffled. Queries go
    to the tasks in blocks of about ``QUERY_BYTES``, so there may be any number of them.

    Null and blank texts hold no terms. Documents without an id come last among equals. Repeated documents
    and queries are ranked like any other, and other columns are not read.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(order.alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    items = queries.select(F.col(query_id), F.col(query_text).cast("binary"))
    spark, found = docs.sparkSession, []
    for block in _blocks(items):
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, item_id {items.schema[0].dataType.simpleString()}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ranked = _search_block(texts, block, size).withColumn("rank", place).where(F.col("rank") <= size)
        found.append(written(names.join(ranked, "query"), "search_results"))
    if not found:
        return items.limit(0).select(F.col(query_id).alias("item_id"), *[F.lit(0).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "long"), ("score", "long"))])
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    return every.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
