"""Tokens of two tokenizers aligned by the bytes they cover."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey.llm.common import written

#: Where byte-level merges stop: contractions, words, numbers and signs with the space before them, white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text that are aligned together, and tokens after which a long text goes on as a lane of its own.
TOGETHER, LANE = 2**21, 256
#: Bits of a token id in a pair.
ID_BITS = 20


class ByteLevel:
    """Encodes a space and a text by byte-level merges. The ids of the vocabulary are in the order of its merges."""

    def __init__(self, file: bytes):
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        octets = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(octets[c] for c in token): i for token, i in json.loads(file)["model"]["vocab"].items()}
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """Encodes a text by a model of pieces, which puts a space in front."""

    def __init__(self, file: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.tokens = [model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
        for i, token in enumerate(self.tokens):
            if model.is_byte(i):
                self.tokens[i] = bytes([int(token[3:5], 16)])
            elif model.is_control(i) or model.is_unknown(i):
                self.tokens[i] = b""

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, length: int = LANE) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and B where merging can start: those that open a text, and in long texts one every ``length`` tokens.

    Both tokenizers have to start a token there, so a start is put off until they do.
    """
    near = np.arange(length, len(ends_a) - 16, length)[:, None] + np.arange(16)
    shared = ends_b[np.searchsorted(ends_b, ends_a[near])] == ends_a[near]
    later = (near[:, 0] + shared.argmax(axis=1) + 1)[shared.any(axis=1)]
    start_a = np.union1d(first_a, later)
    before = np.concatenate([[0], ends_a])[start_a]
    return start_a, np.searchsorted(ends_b, before, side="right")


def merge(ends_a: np.ndarray, ends_b: np.ndarray, start_a: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links between overlapping tokens as places in A and B, and the last token of each side before every cut.

    ``ends`` are the bytes where the tokens end. All lanes advance together: in each step every lane emits the link
    of its two current tokens, and moves on past the one that ends first, or past both at a cut. Lanes that
    reach the next one's start are taken out.
    """
    stop, a, b = np.append(start_a[1:], len(ends_a)), start_a, start_b
    links, cuts = [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links.append((a, b))
        cut = end_a == end_b
        cuts.append((a[cut], b[cut]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    joined = [np.concatenate([pair[side] for pair in found]) for found in (links, cuts) for side in (0, 1)] if links else [start_a] * 4
    return joined[0], joined[1], np.sort(joined[2]), np.sort(joined[3])


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, a: ByteLevel, b: Pieces):
        self.a, self.b = a, b
        self.lengths = [np.array([len(t) for t in side.tokens], np.int64) for side in (a, b)]
        # What to write for a token within its side of a group, and at its end.
        self.names = [f"{i}{mark}" for side, last in ((a, "|"), (b, ";")) for i in range(len(side.tokens)) for mark in (",", last)]

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text: numbers of tokens, groups and links, the groups written out, and its linked ids with their counts."""
        found = []
        for text, *sides in zip(texts, self.a.encode(texts), self.b.encode(texts), strict=True):
            whole = (" " + text).encode()
            same = text and all(b"".join(map(s.tokens.__getitem__, ids)) == whole for s, ids in zip((self.a, self.b), sides, strict=True))
            found.append(sides if same else ([], []))
        sizes = np.array([(len(a), len(b)) for a, b in found])
        first = np.concatenate([[[0, 0]], np.cumsum(sizes, axis=0)])
        ids = [np.fromiter(chain.from_iterable(pair[side] for pair in found), np.int64, first[-1, side]) for side in (0, 1)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids, strict=True)]
        open_a = first[:-1, 0][sizes[:, 0] > 0]
        link_a, link_b, cut_a, cut_b = merge(*ends, *lanes(*ends, open_a))

        text_of = np.repeat(np.arange(len(texts)), sizes[:, 0])
        n_groups, n_links = (np.bincount(text_of[at], minlength=len(texts)) for at in (cut_a, link_a))
        pairs = np.sort(text_of[link_a] << 2 * ID_BITS | ids[0][link_a] << ID_BITS | ids[1][link_b])
        at = np.flatnonzero(np.diff(pairs, prepend=-1))
        uses, pairs = np.diff(at, append=len(pairs)), pairs[at]
        bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << 2 * ID_BITS)
        pairs &= (1 << 2 * ID_BITS) - 1

        names = self._written(ids, cut_a, cut_b)
        return [
            (
                *sizes[k].tolist(),
                int(n_groups[k]),
                int(n_links[k]),
                "".join(map(self.names.__getitem__, names[first[k].sum() : first[k + 1].sum()].tolist()))[:-1],
                pairs[bounds[k] : bounds[k + 1]],
                uses[bounds[k] : bounds[k + 1]],
            )
            for k in range(len(texts))
        ]

    def _written(self, ids: list[np.ndarray], cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """Places in ``names`` of all tokens, group by group, those of A first."""
        out = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, own, other in ((0, cut_a, cut_b), (1, cut_b, cut_a)):
            last = np.zeros(len(ids[side]), np.int64)
            last[own] = 1
            group = np.cumsum(last) - last
            # Tokens of B follow those of A in their own group, those of A follow those of B in the groups before.
            before = other[group] + 1 if side else np.concatenate([[0], other + 1])[group]
            out[np.arange(len(last)) + before] = 2 * (ids[side] + side * len(self.a.tokens)) + last
        return out


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers cut each text: ``doc_id, row, n_a, n_b, n_groups, n_links, groups, pairs, uses``.

    A is a vocabulary of byte-level merges, B a model of pieces; both see a space and the text. A token of A and
    one of B are linked if they share a byte. Where both end a token, the text is cut into groups.
    ``groups`` lists their ids as ``a1,a2|b1;a3|b2``. ``pairs`` holds the distinct linked ids, A's above the low 20 bits
    and B's in them, and ``uses`` how often each is linked. ``row`` numbers the rows.

    The two files are sent to the tasks; their size doesn't depend on the data. Texts that are null or empty, or that
    a tokenizer changes, have no tokens: zeros, an empty text and empty lists. Repeated rows and rows without an id are
    aligned like any other; other columns are not read.
    """
    files = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            files.append(file.read())
    sent = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = Aligner(ByteLevel(sent.value[0]), Pieces(sent.value[1])), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(1)])
            for at in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes // TOGETHER)) + 1):
                if not len(at):
                    continue
                part = batch.slice(at[0], len(at))
                *counts, groups, pairs, uses = zip(*aligner.align([t or "" for t in part.column(1).to_pylist()]), strict=True)
                begins = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
                columns = [
                    part.column(0),
                    pa.array(number + np.arange(len(at))),
                    *(pa.array(c, pa.int64()) for c in counts),
                    pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(begins, np.concatenate(pairs)),
                    pa.ListArray.from_arrays(begins, np.concatenate(uses)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "uses"])
                number += len(at)

    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    schema = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, uses array<long>"
    return kept.mapInArrow(run, schema)


def _linked(aligned: DataFrame, *more: str) -> DataFrame:
    both = F.explode(F.arrays_zip("pairs", "uses")).alias("link")
    return aligned.select(*more, both).select(*more, F.col("link.pairs").alias("pair"), F.col("link.uses").alias("uses"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links of all texts hold a pair of ids, and whether no id of A is linked more with its id of B."""
    counts = _linked(aligned).groupBy("pair").agg(F.sum("uses").alias("count"))
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    return counts.select("pair", "count", (F.col("count") == F.max("count").over(same_b)).alias("best"))


def link_strength(docs: DataFrame, a_path: str, b_path: str, groups: Column | None = None, **columns: str) -> DataFrame:
    """Per document the alignment's numbers and groups, and how common its links are over all documents.

    ``n_best`` counts the links whose ids are linked at least as often as B's id with any other, ``count_sum`` adds up
    how often the ids of each link are linked. ``groups`` may replace the written groups, say by a digest.

    The aligned pairs are written to the shared folder and read twice. The table of counts has a row for each pair of ids
    that occurs, which may be many, so both sides are shuffled by pair. A text sends one row per distinct pair, and
    Spark splits the rows of a pair that most texts hold.
    """
    found = align_tokens(docs, a_path, b_path, **columns)
    aligned = written(found.withColumn("groups", F.col("groups") if groups is None else groups), "aligned_tokens")
    counts = written(pair_counts(aligned), "pair_counts")
    sums = (
        _linked(aligned, "row")
        .join(counts.hint("merge"), "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"), F.sum(F.col("uses") * F.col("count")).alias("count_sum"))
    )
    zero = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups"
    )
