"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey.llm.common import rows, written
from journey.llm.components import components

#: Rows of a bucket that are compared in one piece; larger buckets are cut into pieces of this size.
PIECE = 2048
#: Small buckets are compared together, about this many rows at a time.
TOGETHER = 512

_BIT_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text over shingles of ``size`` words, repeats included.

    A-Z count as a-z. A text of fewer words is one shingle; one without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= size:
        shingles = [b" ".join(words)]
    else:
        joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-size].tolist()]
        shingles = [joined[s:e] for s, e in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, len(shingles)).astype("<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BIT_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(shingles), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3) -> DataFrame:
    """``doc_id, print``: the fingerprint of every row as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), size) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "print"])

    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
    return kept.mapInArrow(run, "doc_id long, print long")


def near(values: np.ndarray, buckets: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix of the pairs of one bucket at ``radius`` or fewer differing bits.

    The values are stored as 64 bit planes. One XOR and a few AND operations on a plane update the
    distances of 64 pairs at once, held as vertical binary counters that start so high that distances
    over the radius overflow. Once all pairs have overflowed, the remaining planes are skipped.
    """
    n, lanes = len(values), -(-len(values) // 64) * 64
    bits = np.zeros((64, lanes), np.uint8)
    bits[:, :n] = (values[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    own = np.where(bits[:, :n] == 1, np.uint64(2**64 - 1), np.uint64(0))
    same = np.zeros((n, lanes), np.uint8)
    same[:, :n] = buckets[:, None] == buckets[None, :]
    over = ~np.packbits(same, axis=1, bitorder="little").view(np.uint64)
    width = max(1, radius.bit_length())
    start = 2**width - 1 - radius
    counters = [np.full_like(over, 2**64 - 1 if start >> k & 1 else 0) for k in range(width)]
    for k in range(64):
        carry = planes[k][None, :] ^ own[k][:, None]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        over |= carry
        if k % 8 == 7 and (over == np.uint64(2**64 - 1)).all():
            break
    return ~over


def links(values: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is near each other: one fewer than the members of each connected set."""
    matrix = near(values, buckets, radius)
    matrix[np.arange(len(values)), np.arange(len(values)) // 64] &= ~(np.uint64(1) << (np.arange(len(values)) % 64).astype(np.uint64))
    open_rows = np.full(matrix.shape[1], 2**64 - 1, np.uint64)
    seen: set[int] = set()
    for first in np.flatnonzero(matrix.any(axis=1)).tolist():
        if first in seen:
            continue
        waiting = [first]
        seen.add(first)
        open_rows[first // 64] &= ~np.uint64(1 << first % 64)
        while waiting:
            row = waiting.pop()
            new = matrix[row] & open_rows
            open_rows &= ~new
            for other in np.flatnonzero(np.unpackbits(new.view(np.uint8), bitorder="little")).tolist():
                seen.add(other)
                waiting.append(other)
                yield int(values[row]), int(values[other])


def _compare(radius: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Whole buckets, small ones together. Rows come sorted by bucket."""
        held = np.empty((0, 2), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)])
            cuts = np.flatnonzero(np.diff(held[:, 0])) + 1
            done = 0
            for i, cut in enumerate(cuts.tolist()):
                if cut - done >= TOGETHER or i == len(cuts) - 1:
                    yield held[done:cut, 0], held[done:cut, 1]
                    done = cut
            held = held[done:]
        if len(held):
            yield held[:, 0], held[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, prints in pieces(batches):
            found = np.array(list(links(prints.view(np.uint64), buckets, radius)), np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return run


def close_prints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints that connect all those within ``radius`` bits.

    A fingerprint is cut into ``radius + 2`` blocks. Two prints within the radius agree in two blocks at
    least, so each print is compared only with those that share a pair of blocks, about 26 bits. A
    bucket of more than ``PIECE`` prints is dealt into pieces by hash and each pair of pieces is
    compared in a task's own share, so no bucket has to fit one task and no pair is left out.
    """
    edges = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = lambda m: m - 2**64 if m >= 2**63 else m
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))]
    keyed = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    dealt = (
        keyed.join(sizes, "key")
        .withColumn("pieces", F.ceil(F.col("count") / PIECE))
        .withColumn("piece", F.pmod(F.xxhash64(F.col("print"), F.lit(7)), "pieces"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
        .select(F.xxhash64("key", F.least("piece", "other"), F.greatest("piece", "other")).alias("bucket"), "print")
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, print, component_id``: one row per document with its group of near duplicates.

    Two documents are linked if their fingerprints differ in ``radius`` or fewer bits; a group is all
    that links connect, named by its smallest ``doc_id``. Equal texts share a fingerprint and are
    compared once, however many they are. Null, empty and blank texts have fingerprint zero and are
    linked like any other. Rows without an id are linked too; a group without any id has a null name.
    Repeated rows stay repeated, and other columns are not read.
    """
    prints = written(fingerprints(docs, id_col, text_col, size), "prints")
    distinct = written(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct_prints")
    roots = components(close_prints(distinct.select("print"), radius))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")
