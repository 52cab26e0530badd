"""Personal data by patterns, and by a skip-chain conditional random field that carries labels across a document."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey.llm.chains import marginals, surprise

KINDS = ("email", "ip", "card", "phone")
BUCKETS = 2**14
#: An added span needs this probability in each of its words.
SURE = 0.8
#: Fewest digits of an added span.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 13, "phone": 7}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number's first digit follows no other digit: starting later within it could only fail in the same way.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_SHAPE = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"[0-9]"), "0"))

Span = tuple[int, int, int]  # kind, start, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` is tried once with all that can stand before it, so the time is in proportion to the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at + 1)):
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card and phone numbers by their patterns, each kind from left to right."""
    if not _SIGN.search(text):
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


@dataclass
class Mentions:
    """Words that hold a digit or an ``@``, from many texts. All other words are known to be no personal data."""

    spans: list[tuple[int, int, int]]  # text, start, end
    features: np.ndarray  # a row of buckets for each word
    chains: np.ndarray  # lengths of runs of neighbouring words
    twins: np.ndarray  # words of one text with the same digits or the same address share a number


def _shape(word: str) -> str:
    for pattern, sign in _SHAPE:
        word = pattern.sub(sign, word)
    return word[:40]


def read_mentions(texts: list[str]) -> Mentions:
    spans, features, chains, twins, numbers = [], [], [], [], {}
    for k, text in enumerate(texts):
        end, words, at = 0, [], _SIGN.search(text)
        while at:
            start = at.start()
            while start > end and not text[start - 1].isspace():
                start -= 1
            end = at.end()
            while end < len(text) and not text[end].isspace():
                end += 1
            words.append((start, end))
            at = _SIGN.search(text, end)
        shapes = ["", *(_shape(text[a:b]) for a, b in words), ""]
        for i, (a, b) in enumerate(words):
            joined = i > 0 and a - words[i - 1][1] <= 1
            if joined:
                chains[-1] += 1
            else:
                chains.append(1)
            follows = i + 1 < len(words) and words[i + 1][0] - b <= 1
            before = text[max(0, a - 24) : a].split()[-1:]
            digits, word = _digits(text[a:b]), text[a:b].strip(".,;:()[]<>\"'").lower()
            own = [shapes[i + 1], shapes[i + 1].strip("().,;:"), f"n{len(digits)}", f"@{'@' in word}", f".{word.count('.')}"]
            own += [f"<{shapes[i] if joined else before}", f">{shapes[i + 2] if follows else ''}", "any"]
            features.append([xxhash.xxh32_intdigest(f) % BUCKETS for f in own])
            key = word if "@" in word else digits if len(digits) >= 3 else (a, b)
            twins.append(numbers.setdefault((k, key), len(numbers)))
            spans.append((k, a, b))
    return Mentions(spans, np.array(features, np.int64).reshape(-1, 8), np.array(chains, np.int64), np.array(twins, np.int64))


class PersonalDataField:
    """Labels words as one of the kinds or as nothing, from their shape, their neighbours and their twins.

    Weights and the steps between neighbouring labels are learned; ``tie`` says how much a word trusts its twins.
    """

    def __init__(self, tie: float = 4.0):
        self.weights = np.zeros((len(KINDS) + 1, BUCKETS), np.float32)
        self.steps = np.eye(len(KINDS) + 1, dtype=np.float32)
        self.tie = tie

    def _evidence(self, features: np.ndarray, kept: np.ndarray | int = 1) -> np.ndarray:
        scores = (self.weights[:, features] * kept).sum(2).T
        return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))

    def label(self, mentions: Mentions, fixed: np.ndarray, rounds: int = 5) -> np.ndarray:
        """Probability of each label for each word by loopy message passing.

        ``fixed`` holds the labels that patterns have found, else -1. In each round every chain is solved with what
        the other words with the same digits or address have sent: their mean belief, raised to the power ``tie``.
        """
        if not len(mentions.spans):
            return np.empty((0, len(self.steps)), np.float32)
        own = self._evidence(mentions.features)
        own[fixed >= 0] = np.where(np.arange(own.shape[1]) == fixed[fixed >= 0][:, None], 1, 1e-6)
        evidence, sizes = own, np.bincount(mentions.twins)[mentions.twins][:, None]
        for _ in range(rounds):
            beliefs = marginals(evidence.astype(np.float32), mentions.chains, np.exp(self.steps))
            if (sizes == 1).all():
                break
            # What patterns have found is certain and counts most; a word without it follows.
            trust = np.where(fixed >= 0, 20.0, 1.0)[:, None]
            total = np.stack([np.bincount(mentions.twins, x) for x in (beliefs * trust).T], 1)[mentions.twins] - beliefs * trust
            weight = np.bincount(mentions.twins, trust[:, 0])[mentions.twins][:, None] - trust
            sent = np.where(sizes > 1, total / np.maximum(weight, 1e-9), 1)
            evidence = own * np.maximum(sent, 1e-3) ** self.tie
            evidence = np.maximum(evidence / evidence.max(1, keepdims=True), 1e-12)
        return beliefs

    def learn(self, texts: list[str], rounds: int = 30, seed: int = 1) -> None:
        """Learn from what the patterns find. Each round hides a third of the features, so that all kinds of them count."""
        mentions = read_mentions(texts)
        if not len(mentions.spans):
            return
        own, rng = known_labels(texts, mentions), np.random.default_rng(seed)
        own[own < 0] = len(KINDS)
        sums = [np.full_like(x, 1e-3) for x in (self.weights, self.steps)]
        for _ in range(rounds):
            kept = (rng.random(mentions.features.shape) > 0.33).astype(np.float32)
            off, steps = surprise(self._evidence(mentions.features, kept), mentions.chains, np.exp(self.steps), own)
            flat = mentions.features.ravel()
            weights = np.stack([np.bincount(flat, (kept * off[:, k : k + 1]).ravel(), BUCKETS) for k in range(off.shape[1])])
            for x, g, s in zip((self.weights, self.steps), (weights, steps), sums, strict=True):
                s += (g / len(own)) ** 2
                x += 0.3 * g / len(own) / np.sqrt(s)


def known_labels(texts: list[str], mentions: Mentions, found: list[list[Span]] | None = None) -> np.ndarray:
    """The kind of the pattern span that each word lies in, or -1.

    A word that looks like an address or a card number but fails its check is known to be nothing.
    """
    found = [pattern_spans(t) for t in texts] if found is None else found
    labels, ordered = np.full(len(mentions.spans), -1), [sorted((a, b, k) for k, a, b in s) for s in found]
    text = at = -1
    for i, (k, a, b) in enumerate(mentions.spans):
        if k != text:
            text, at = k, 0
        while at < len(ordered[k]) and ordered[k][at][1] <= a:
            at += 1
        if at < len(ordered[k]) and ordered[k][at][0] < b:
            labels[i] = ordered[k][at][2]
        elif _IP.search(texts[k], a, b) or 13 <= len(_digits(texts[k][a:b])) <= 19:
            labels[i] = len(KINDS)
    return labels


def added_spans(texts: list[str], found: list[list[Span]], field: PersonalDataField) -> list[list[Span]]:
    """What the field finds beside the patterns: runs of neighbouring words that surely have one kind."""
    mentions = read_mentions(texts)
    fixed = known_labels(texts, mentions, found)
    chances = field.label(mentions, fixed)
    kinds = np.where((fixed < 0) & (chances.max(1, initial=0) >= SURE), chances.argmax(1), len(KINDS)) if len(chances) else []
    firsts = set((np.cumsum(mentions.chains) - mentions.chains).tolist())
    added: list[list[Span]] = [[] for _ in texts]
    run: list[int] = []
    for i in range(len(kinds) + 1):
        if run and (i == len(kinds) or i in firsts or kinds[i] != kinds[run[0]]):
            k, start, end = mentions.spans[run[0]][0], mentions.spans[run[0]][1], mentions.spans[run[-1]][2]
            word, kind = texts[k][start:end], int(kinds[run[0]])
            start += len(word) - len(word.lstrip(".,;:[]<>\"'"))
            end -= len(word) - len(word.rstrip(".,;:[]<>\"'"))
            if len(_digits(word)) >= LEAST_DIGITS[KINDS[kind]] and ("@" in word) == (kind == 0) and start < end:
                added[k].append((kind, start, end))
            run = []
        if i < len(kinds) and kinds[i] < len(KINDS):
            run.append(i)
    return added


def learn_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_texts: int = 2000) -> PersonalDataField:
    """A field learned from about ``most_texts`` documents at most, chosen by a hash of their id."""
    signs = docs.where(F.col(text_col).rlike("[0-9@]"))
    share = min(1.0, most_texts / max(1, signs.count()))
    drawn = signs.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(2**31)) < int(share * 2**31)).select(text_col).collect()
    field = PersonalDataField()
    field.learn(sorted(r[0] for r in drawn))
    return field


def find_personal_data(docs: DataFrame, field: PersonalDataField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, found, added``: personal data in each whole text, by patterns and by the field.

    Both are arrays of ``kind, start, end`` in characters, the end excluded, by kind and place. ``added`` spans overlap no
    pattern's. A null text counts as empty and has none. Rows stay as they come; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    list_of = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, added = [], [[] for _ in range(batch.num_rows)]
            waiting: list[tuple[int, str]] = []
            for i, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                found.append(pattern_spans(text))
                if _SIGN.search(text):
                    waiting.append((i, text))
                if waiting and (len(waiting) >= 200 or len(text) > 100_000 or i == batch.num_rows - 1):
                    for (k, _), spans in zip(waiting, added_spans([t for _, t in waiting], [found[k] for k, _ in waiting], shared.value), strict=True):
                        added[k] = spans
                    waiting = []
            columns = [pa.array([list_of(s) for s in spans], _SPANS) for spans in (found, added)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "found", "added"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, f"doc_id long, found {spans}, added {spans}")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
