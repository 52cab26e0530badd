"""Text quality by the votes of the most similar labelled texts in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed terms: groups of three bytes, the same groups by kind of character, and pairs of neighbouring words.
GROUPS, PAIRS = 2048, 1024
TERMS = 2 * GROUPS + PAIRS
#: Documents that are compared with all labelled vectors at a time.
BLOCK = 256


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Dampened counts of hashed terms, one row for each text. Each of the three kinds of terms weighs the same.

    Half of the groups are exact. The other half take digits and letters of any language alike except for case, so they
    show symbols, shouting, tables and links. A pair of words is hashed by the difference of their hashes, so
    all words that follow themselves are one term.
    """
    counts = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(counts, texts, strict=True):
        raw = np.frombuffer(b"  " + text + b"  ", np.uint8)
        for k, x in enumerate((raw, _KINDS[raw])):
            x = x.astype(np.uint32)
            groups = ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(21)
            row[k * GROUPS : (k + 1) * GROUPS] = np.bincount(groups, minlength=GROUPS) * (1000 / len(x))
        pairs = _word_pairs(raw)
        row[2 * GROUPS :] = np.bincount(pairs, minlength=PAIRS) * (1000 / (len(pairs) + 50))
    np.log1p(counts, out=counts)
    return np.concatenate([_unit(kind) for kind in np.split(counts, (GROUPS, 2 * GROUPS), axis=1)], 1)


def _word_pairs(raw: np.ndarray) -> np.ndarray:
    """The term of each pair of neighbouring words; 0 if they are equal."""
    inside = raw > 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(starts) < 2:
        return starts[:0]
    places = np.arange(len(raw)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(raw))))
    mixed = np.where(inside, (raw + places * 257 + 1).astype(np.uint32) * np.uint32(0x85EBCA6B), 0).astype(np.uint32)
    words = np.add.reduceat((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x9E3779B1), starts, dtype=np.uint32)
    return (words[1:] - words[:-1]) * np.uint32(0xC2B2AE35) >> np.uint32(22)


_KINDS = np.arange(256, dtype=np.uint8)
for _first, _last, _kind in ((65, 90, 65), (97, 122, 97), (48, 57, 48), (128, 255, 97)):
    _KINDS[_first : _last + 1] = _kind


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityVotes:
    """Labelled texts as unit vectors. ``weights`` make up for labels that were drawn more often than they occur."""

    weight_of_term: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    neighbours: int

    @staticmethod
    def fit(texts: list[bytes], labels: np.ndarray, shares: np.ndarray, size: int = 64, neighbours: int = 15, seed: int = 3) -> QualityVotes:
        counts = term_counts(texts)
        weight = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        terms = _unit(counts * weight)
        size = min(size, *terms.shape)
        # Leading singular vectors by subspace iteration.
        axes = np.random.default_rng(seed).standard_normal((TERMS, size)).astype(np.float32)
        for _ in range(6):
            axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
        drawn = np.bincount(labels, minlength=2) / max(1, len(labels))
        return QualityVotes(weight, axes, _unit(terms @ axes), labels, (shares / np.maximum(drawn, 1e-9))[labels], min(neighbours, len(labels)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by their cosine similarity."""
        near = _unit((term_counts(texts) * self.weight_of_term) @ self.axes) @ self.vectors.T
        best = np.argpartition(-near, self.neighbours - 1, axis=1)[:, : self.neighbours]
        votes = np.maximum(np.take_along_axis(near, best, 1), 1e-6) ** 8 * self.weights[best]
        return np.clip((votes * self.labels[best]).sum(1) / votes.sum(1), 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows_per_label: int = 1500) -> QualityVotes | None:
    """Vectors of at most ``rows_per_label`` labelled texts for each of the labels 0 and 1, chosen by a hash of their id.

    The bound keeps the broadcast under 5 MB. None if no text has a label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return None
    drawn = [known.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(rows_per_label) for y in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1])), "id").select("label", "text").collect()
    if not rows:
        return None
    shares = np.array([sizes.get(0, 0), sizes.get(1, 0)]) / sum(sizes.values())
    rows = sorted((r.label, bytes(r.text)) for r in rows)
    return QualityVotes.fit([t for _, t in rows], np.array([y for y, _ in rows]), shares)


def score_quality(docs: DataFrame, votes: QualityVotes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each text has label 1, from 0 to 1.

    Every text is compared with all labelled vectors, a block at a time. A null text counts as empty, and empty texts are
    scored like others. Without a model every score is 0.5. Rows stay as they come; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                texts = [t.as_py() or b"" for t in part.column(1)]
                scores = shared.value.score(texts) if shared.value else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(run, "doc_id long, score double")
