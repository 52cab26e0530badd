"""Language of every word and document by a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journey.llm.chains import marginals, surprise

LETTERS = re.compile(r"[^\W\d_]+")
#: Weights of letter groups and of whole words are kept in tables of this size each.
BUCKETS = 2**16
#: A line is a chain of words, computed in parts of so many.
CHAIN = 256
#: Texts are read in parts of about so many characters, which bounds a task's memory.
PART = 1_000_000


@dataclass
class Words:
    """Features of many words in a row and the chains that they form."""

    groups: np.ndarray  # of each byte, the bucket of the three bytes from there on; 0 if they span two words
    starts: np.ndarray  # first byte of each word
    lexicon: np.ndarray  # bucket of each whole word
    chains: np.ndarray  # number of words of each chain or part of one
    follows: np.ndarray  # whether a part continues the one before


def read_words(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The words of some texts, and how many each text has. Upper case counts as lower case."""
    words, chains, follows, counts = [], [], [], []
    for text in texts:
        before = len(words)
        for line in text.lower().split("\n"):
            found = LETTERS.findall(line)
            words += found
            parts = [min(CHAIN, len(found) - i) for i in range(0, len(found), CHAIN)]
            chains += parts
            follows += [i > 0 for i in range(len(parts))]
        counts.append(len(words) - before)
    raw = np.frombuffer(f" {' '.join(words)}  ".encode(), np.uint8).astype(np.uint64)
    starts = np.flatnonzero(raw[:-2] == 32)[: len(words)]
    groups = (raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
    groups = np.where(raw[1:-1] == 32, 0, np.maximum(groups, 1)).astype(np.int32)
    parts = np.array(chains, np.int64), np.array(follows, bool)
    if not words:
        return Words(groups[:0], starts, starts, *parts), np.array(counts)
    places = (np.arange(len(raw) - 2) - np.repeat(starts, np.diff(np.append(starts, len(raw) - 2)))).astype(np.uint64)
    mixed = (raw[:-2] + places * np.uint64(257)) * np.uint64(0xC2B2AE3D27D4EB4F)
    lexicon = np.add.reduceat((mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15), starts) >> np.uint64(48)
    return Words(groups, starts, lexicon.astype(np.int32), *parts), np.array(counts)


class LanguageField:
    """Learned weights of letter groups, affixes and known words, and of the step from one word's language to the next's.

    A group at a word's edge holds the space beside it, which makes it an affix.
    """

    def __init__(self, names: list[str]):
        self.names = names
        self.groups = np.zeros((len(names), BUCKETS), np.float32)
        self.lexicon = np.zeros((len(names), BUCKETS), np.float32)
        self.steps = np.eye(len(names), dtype=np.float32) * 2

    def evidence(self, words: Words) -> np.ndarray:
        """How well each word fits each language, as a factor of at most 1."""
        scores = [np.add.reduceat(g[words.groups], words.starts) + w[words.lexicon] for g, w in zip(self.groups, self.lexicon, strict=True)]
        scores = np.stack(scores, 1)
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))

    def label(self, words: Words) -> np.ndarray:
        """Probability of each language for each word."""
        if not len(words.starts):
            return np.empty((0, len(self.names)), np.float32)
        return marginals(self.evidence(words), words.chains, np.exp(self.steps), words.follows)

    def learn(self, texts: list[str], labels: list[int], rounds: int = 6, seed: int = 7) -> None:
        """Raise the likelihood of the labels by its gradient.

        Half of the lines are joined to a line of another text, so that chains switch language and the
        steps are learned from text that does.
        """
        rng = np.random.default_rng(seed)
        lines = [(" ".join(found[i : i + 40]), y) for t, y in zip(texts, labels, strict=True) for x in t.split("\n") if (found := LETTERS.findall(x)) for i in range(0, len(found), 40)]
        sums = [np.full_like(x, 1e-3) for x in (self.groups, self.lexicon, self.steps)]
        for _ in range(rounds):
            order = rng.permutation(len(lines))
            for part in np.array_split(order, max(1, len(order) // 1000)):
                cut = 2 * (len(part) // 4)
                joined = [[lines[a], lines[b]] for a, b in zip(part[:cut:2], part[1:cut:2], strict=True)] + [[lines[a]] for a in part[cut:]]
                words, counts = read_words([" ".join(x for x, _ in line) for line in joined])
                own = np.concatenate([np.repeat([y for _, y in line], [len(LETTERS.findall(x.lower())) for x, _ in line]) for line in joined])
                for x, g, s in zip((self.groups, self.lexicon, self.steps), self._gradient(words, own), sums, strict=True):
                    s += g * g
                    x += 0.3 * g / np.sqrt(s)
                self.groups[:, 0] = 0

    def _gradient(self, words: Words, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        off, steps = surprise(self.evidence(words), words.chains, np.exp(self.steps), own)
        word_of = np.repeat(np.arange(len(words.starts)), np.diff(np.append(words.starts, len(words.groups))))
        count = lambda at, x: np.stack([np.bincount(at, x[:, k], BUCKETS) for k in range(x.shape[1])]) / len(own)
        return count(words.groups, off[word_of]), count(words.lexicon, off), steps / len(own)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", texts_per_language: int = 300) -> LanguageField:
    """A field learned from at most about ``texts_per_language`` labelled documents of each language.

    They are chosen by a hash of their id. Rows without a label, an id or a letter in the text teach nothing.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, F.lit("sample")).alias("draw"))
    labelled = labelled.where(docs[lang_col].isNotNull() & docs[id_col].isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    cut = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, texts_per_language / n) * (2**31)))]) if sizes else None
    rows = labelled.where(F.pmod("draw", F.lit(2**31)) < cut[F.col("lang")]).select("text", "lang").collect() if sizes else []
    rows = sorted((r.lang, r.text) for r in rows if r.text and LETTERS.search(r.text))
    names = sorted({lang for lang, _ in rows})
    field = LanguageField(names)
    if len(names) > 1:
        field.learn([t for _, t in rows], [names.index(lang) for lang, _ in rows])
    return field


def _label(field: LanguageField, texts: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
    words, counts = read_words(texts)
    chances = field.label(words) if field.names else np.empty((len(words.starts), 0))
    at = 0
    for n in counts.tolist():
        own = chances[at : at + n]
        at += n
        if not n or not field.names:
            yield "und", 0.0, []
            continue
        mean, best = own.mean(0, dtype=np.float64), own.argmax(1)
        ends = np.append(np.flatnonzero(np.diff(best)) + 1, n)
        runs = [{"lang": field.names[best[e - 1]], "n_words": int(k)} for e, k in zip(ends, np.diff(ends, prepend=0), strict=True)]
        yield field.names[int(mean.argmax())], min(1.0, float(mean.max())), runs


def identify_languages(docs: DataFrame, field: LanguageField, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score, runs``: the main language of each text, and the languages of its words in order.

    ``score`` is the mean probability of that language over all words. Null and empty texts and those without a
    letter are ``und`` with score 0, as is everything if the field knows no language. Rows stay as they come,
    repeated ones included. With ``carry`` a column ``row`` holds all columns of the input unchanged, so that a
    filter on the result needs no join; without it they are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, size, start = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                found = text.as_py() or ""
                # Signs such as ½ count as parts of words, but make no text on their own.
                part.append(found if any(map(str.isalpha, found)) else "")
                size += len(part[-1])
                if size >= PART or i == batch.num_rows - 1:
                    found = list(zip(*_label(shared.value, part), strict=True))
                    columns = [pa.array(c, t) for c, t in zip(found, (pa.string(), pa.float64(), _RUNS), strict=True)]
                    own, row = (batch.column(k).slice(start, len(part)) for k in (0, 2))
                    yield pa.RecordBatch.from_arrays([own, *columns, row], ["doc_id", "lang_pred", "score", "runs", "row"])
                    part, size, start = [], 0, i + 1

    row = F.struct(*docs.columns).alias("row") if carry else F.lit(None).cast("boolean").alias("row")
    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col, row)
    schema = T.StructType.fromDDL("doc_id long, lang_pred string, score double, runs array<struct<lang: string, n_words: int>>")
    found = kept.mapInArrow(run, schema.add(kept.schema["row"]))
    return found if carry else found.drop("row")


_RUNS = pa.list_(pa.struct([("lang", pa.string()), ("n_words", pa.int32())]))
