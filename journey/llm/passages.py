"""Passages that repeat across documents: Rabin-Karp window hashes, counted and merged into intervals."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey.llm.common import NO_ID

#: Odd bases of the two rolling hashes, which are polynomials over the words modulo 2^64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


#: How many numbers at the top of the range stand for rows without an id.
WITHOUT_ID = 2**48


class Rolling:
    """Rabin-Karp hashes of all runs of consecutive words, from prefix sums instead of a loop."""

    def __init__(self, base: int):
        self.base = base
        self.powers = self.inverses = np.ones(1, np.uint64)

    def hashes(self, words: np.ndarray, size: int) -> np.ndarray:
        if len(words) < size:
            return np.empty(0, np.uint64)
        if len(self.powers) <= len(words):
            n = 2 * len(words)
            of = lambda b: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
            self.powers, self.inverses = of(self.base), of(pow(self.base, -1, 2**64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.inverses[1 : len(words) + 1])])
        return (sums[size:] - sums[:-size]) * self.powers[size : len(words) + 1]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive values."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach : width - reach + n])


class Windows:
    """Hashes of one document's windows of ``size`` words."""

    def __init__(self, size: int):
        self.size = size
        self.first, self.second = (Rolling(b) for b in BASES)

    def words(self, text: bytes | None) -> np.ndarray:
        words, digest = (text or b"").split(), xxhash.xxh64_intdigest
        return np.fromiter((digest(w) for w in words), np.uint64, len(words))

    def anchors(self, words: np.ndarray) -> np.ndarray:
        """For every window, the least hash of the half-length runs in it.

        Equal windows have equal anchors, and neighbouring windows mostly share theirs.
        """
        half = max(1, self.size // 2)
        runs = self.first.hashes(words, half)
        if len(words) < self.size:
            return runs[:0].view(np.int64)
        runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return _sliding_min(runs ^ (runs >> np.uint64(32)), self.size - half + 1).view(np.int64)


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size)
        for batch in batches:
            found = [np.unique(windows.anchors(windows.words(t.as_py()))) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(a) for a in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.empty(0, np.int64)])), pa.array(ids)], ["anchor", "id"])

    return run


def _candidates(size: int):
    """Windows whose anchor repeats. Of equal windows in a batch only the first document's goes on to be counted.

    A window's ``place`` is its first word, below a hash of its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size)
        for batch in batches:
            parts = []
            for doc, text, marks, own in zip(*batch.columns, strict=True):
                if not marks.is_valid:
                    continue
                words = windows.words(text.as_py())
                starts = np.flatnonzero(np.isin(windows.anchors(words), marks.values.to_numpy(zero_copy_only=False)))
                both = [r.hashes(words, size)[starts].view(np.int64) for r in (windows.first, windows.second)]
                parts.append(np.stack([*both, np.full(len(starts), doc.as_py()), own.as_py() << 32 | starts]))
            a, b, ids, places = np.concatenate(parts, axis=1) if parts else np.empty((4, 0), np.int64)
            order = np.lexsort((ids, b, a))
            a, b, ids, places = a[order], b[order], ids[order], places[order]
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            least = ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(ids) else ids
            known = ids > least
            # Decided here; spread by document so that a common window fills no partition.
            a, b = np.where(known, ids, a), np.where(known, -1 - places, b)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, ids, places, known)], ["a", "b", "id", "place", "known"])

    return run


def merged(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal intervals ``[first, end)`` covered by windows of ``size`` words at the given starts."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > size)
    return list(zip(starts[np.concatenate([[0], gaps + 1])].tolist(), (starts[np.concatenate([gaps, [-1]])] + size).tolist(), strict=True))


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places, own in zip(*batch.columns[1:], strict=True):
                words = (text.as_py() or b"").split()
                at = places.values.to_numpy(zero_copy_only=False) if places.is_valid else np.empty(0, np.int64)
                # Another text may have the same id.
                spans = merged(at[at >> 32 == own.as_py()] & 0xFFFFFFFF, size)
                kept, at = [], 0
                for first, end in spans:
                    kept += words[at:first]
                    at = end
                kept += words[at:]
                joined = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), [{"first": a, "end": b} for a, b in spans], hashlib.sha256(joined).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), _SPANS, pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_removed", "removed", "kept_sha256"])

    return run


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, removed, kept_sha256``: words that repeat an earlier document.

    A word goes if it lies in a window of ``size`` consecutive words that also starts in a document
    with a smaller ``doc_id``. ``removed`` holds the maximal word intervals, ``kept_sha256`` the digest of
    the remaining words joined by one space.

    Every window is hashed and counted in two steps. Equal windows have the same anchor, the least hash
    of the half-length runs inside, and about thirteen neighbouring windows share one; so anchors are
    counted first, and only windows whose anchor occurs in two documents are counted one by one. The
    count is exact: no repeated window has an anchor that doesn't repeat. Windows of a batch of
    documents are compared before the shuffle, so a passage in a third of all documents sends one row a batch.

    Null, empty and short texts lose nothing. Rows without an id come after all others, in an order that their texts
    fix. Repeated rows stay repeated and lose nothing to each other, and neither do different texts with one id. Other
    columns are not read.
    """
    text = F.col(text_col).cast("binary")
    # A text without an id gets a number of its own from the top of the range, so that no two share their places.
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID) - F.pmod(F.xxhash64(text), F.lit(WITHOUT_ID)))
    texts = docs.select(order.alias("id"), text.alias("text"), F.hash(text).alias("own"))
    anchors = texts.mapInArrow(_anchors(size), "anchor long, id long")
    repeated = anchors.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    marks = anchors.join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("marks"))
    found = (
        texts.join(marks, "id", "left")
        .select("id", "text", "marks", "own")
        .mapInArrow(_candidates(size), "a long, b long, id long, place long, known boolean")
        .withColumn("least", F.min("id").over(Window.partitionBy("a", "b")))
    )
    places = found.where("known or id > least").groupBy("id").agg(F.collect_list("place").alias("places"))
    return (
        texts.join(places, "id", "left")
        .select("id", "text", "places", "own")
        .mapInArrow(_remove(size), "id long, n_words long, n_removed long, removed array<struct<first: long, end: long>>, kept_sha256 string")
        .select(F.when(F.col("id") <= NO_ID - WITHOUT_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", "removed", "kept_sha256")
    )
