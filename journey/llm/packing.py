"""Documents packed into training windows of a fixed number of tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a task remembers at once.
REMEMBERED = 2**19
#: Windows a task keeps open at once, each with up to a window's ids.
OPEN = 4096

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"([{_LETTERS}]+)([.,;:!?]?)").fullmatch


class WordIds(dict[str, bytes]):
    """The ids of each word, four bytes each with the lowest first, found when a word is first asked for.

    The tokenizer has to lower-case and to drop white space, so that a word's ids don't depend on its neighbours.
    Plain words go straight to the tokenizer's merges; all others take its full path.
    """

    def __init__(self, file: bytes):
        self.tokenizer = Tokenizer.from_buffer(file)
        self.merge = self.tokenizer.model.tokenize
        as_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.alphabet = {i: as_bytes(chr(i))[0][0] for i in range(256) if _PLAIN(chr(i))}

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN(word)
        if not plain:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self[word] = found = np.array(ids, "<u4").tobytes()
        elif plain[2]:
            self[word] = found = self[plain[1].lower()] + self[plain[2]]
        elif word.islower():
            ids = [token.id for token in self.merge(word.translate(self.alphabet))]
            self[word] = found = np.array(ids, "<u4").tobytes()
        else:
            self[word] = found = self[word.lower()]
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Windows:
    """Windows being filled, known by their fill level.

    A piece goes where it leaves the smallest sum of squared counts of partially filled windows, over
    all levels. That keeps some windows at every level, so most pieces find one that they fill up.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.at: list[list[list]] = [[] for _ in range(size)]

    def level(self, length: int) -> int:
        """The level of the window to put a piece into; 0 for a new one. The fullest window wins ties."""
        before, after = self.counts[: self.size + 1 - length], self.counts[length:]
        change = after - before
        # The sum changes by 2 * change + 2, or by one less if a window is new or filled up: compare 2 * change.
        change *= 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][before[1:] == 0] = 2**62
        return self.size - length - int(change[::-1].argmin())

    def put(self, piece: tuple, length: int) -> list | None:
        """Places a piece; returns the window's pieces if it is full."""
        level = self.level(length)
        window = self.at[level].pop() if level else []
        window.append(piece)
        if level:
            self.counts[level] -= 1
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self.at[level + length].append(window)
        return None

    def close(self) -> Iterator[list]:
        """Ends all windows. Those that would need padding are poured together into full ones.

        A window at a power of two needs none; what is left at last is cut into such windows.
        """
        loose: list[tuple] = []
        for level, windows in enumerate(self.at):
            if level & (level - 1):
                loose += [piece for window in windows for piece in window]
            else:
                yield from windows
        left = sum(len(ids) for _, _, ids, _ in loose) // 4
        self.__init__(self.size)
        window, room = [], min(self.size, 1 << left.bit_length() - 1) if left else 0
        for doc, start, ids, total in loose:
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                window.append((doc, start, part, total))
                start, room, left = start + len(part) // 4, room - len(part) // 4, left - len(part) // 4
                if not room:
                    yield window
                    window, room = [], min(self.size, 1 << left.bit_length() - 1) if left else 0


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, start, ids, doc_tokens, sequence_id, offset``: one row per piece of a document in its window.

    A document is its ids and ``end_id``. ``ids`` holds a piece's ids, four bytes each with the lowest first;
    ``start`` counts the document's ids before it, ``offset`` those before it in its window. Documents longer
    than ``size`` fill windows of their own, and their rest is placed like a short document. Each id is in
    exactly one piece. ``size`` is a power of two; windows that are filled to a power of two need no padding,
    and there are no others.

    Each task packs its own documents in one pass and keeps ``OPEN`` windows at most; nothing is shuffled. So
    the windows depend on how the rows are partitioned. The tokenizer file has to describe byte-level merges with
    word ends, lower case and white space dropped. Its size doesn't depend on the data.

    A null or empty text is its end id alone. Repeated rows and rows without an id are packed like any
    other; other columns are not read.
    """
    with open(tokenizer_path, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = WordIds(tokenizer.value), Windows(size)
        number = TaskContext.get().partitionId() << 40

        def table(full: list[list]) -> pa.RecordBatch:
            nonlocal number
            found = []
            for window in full:
                offset = 0
                for doc, start, ids, total in window:
                    found.append((doc, start, ids, total, number, offset))
                    offset += len(ids) // 4
                number += 1
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, full = batch.slice(at, 256), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = words.encode(text or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        piece = ids[4 * start : 4 * (start + size)]
                        if window := windows.put((doc, start, piece, total), len(piece) // 4):
                            full.append(window)
                    if windows.counts.sum() >= OPEN:
                        full += windows.close()
                if full:
                    yield table(full)
        if full := list(windows.close()):
            yield table(full)

    kept = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return kept.mapInArrow(run, schema)
