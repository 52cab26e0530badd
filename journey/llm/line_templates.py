"""Recurring line templates: boilerplate with variable fields, found by a fixed-depth parsing tree."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey.llm.common import NO_ID, written

_DIGIT = re.compile(rb"[0-9]")
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

#: Fixed letters below which a line is never boilerplate, those that an open word takes away, and the bits by which each
#: letter makes it less likely that two texts hold a line by chance. Running text carries about one bit a letter.
LEAST_LETTERS, OPEN_WORD, BITS = 12, 6, 0.75


def templates(line: bytes, depth: int = 3, fields: int = 4) -> list[int]:
    """Hashes of the templates that a line fits; none for a blank line.

    The tree's first level is the number of words, the next ``depth`` levels are the leading words, with
    words that hold a digit generalised. Below a leaf, the words that follow are cut into ``fields`` parts.
    One template keeps all of them, and one for each part leaves that part open, so lines that
    differ in one field, such as a name, share a template. Lines with fewer than two words for each part
    leave single words open. The last six bits of a hash count the letters that its template fixes, 63 at most;
    an open part takes some away. A character outside ASCII counts as its bytes.
    """
    words = line.split()
    if not words:
        return []
    if _DIGIT.search(line):
        # A word with a digit is a variable field: a number, date, id or link.
        words = [b"\0" if _DIGIT.search(w) else w for w in words]
    digest, rest = xxhash.xxh64_intdigest, words[depth:]
    head = b" ".join(words[:depth])
    path = digest(b"%d %b" % (len(words), head))
    if len(rest) >= 2 * fields:
        cuts = [len(rest) * k // fields for k in range(fields + 1)]
        rest = [b" ".join(rest[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
    parts = [(2 * k + 3) * digest(part, k) for k, part in enumerate(rest)]
    sizes = [len(part.translate(None, _NO_LETTERS)) for part in rest]
    whole, fixed = path + sum(parts), len(head.translate(None, _NO_LETTERS)) + sum(sizes)
    narrow = [((whole - part + 64 * k + 64) % 2**63 & ~63) | max(0, min(fixed - size - OPEN_WORD, 63)) for k, (part, size) in enumerate(zip(parts, sizes, strict=True))]
    return [whole % 2**63 & ~63 | min(fixed, 63), *narrow]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The templates of each text with a hash of the text, which copies share whatever their blank lines."""
    for batch in batches:
        found, prints, ids = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            lines = [x for x in map(bytes.strip, (text.as_py() or b"").split(b"\n")) if x]
            own = {t for line in set(lines) for t in templates(line)}
            found += own
            prints += [xxhash.xxh64_intdigest(b"\n".join(lines)) % 2**63] * len(own)
            ids += [doc] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (found, prints, ids)], ["template", "print", "id"])


def _dropped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last three columns are text, templates to drop and number of dropped lines; the others stay."""
    for batch in batches:
        texts, counts = [], []
        for text, marks in zip(batch.column(batch.num_columns - 3), batch.column(batch.num_columns - 2), strict=True):
            if not marks.is_valid:
                texts.append(text.as_py())
                counts.append(0)
                continue
            gone, lines = set(marks.as_py()), text.as_py().split(b"\n")
            kept = [x for x in lines if gone.isdisjoint(templates(x))]
            texts.append(b"\n".join(kept))
            counts.append(len(lines) - len(kept))
        columns = [*batch.columns[:-3], pa.array(texts, pa.binary()), batch.columns[-2], pa.array(counts, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3, among: DataFrame | None = None
) -> DataFrame:
    """The documents without lines that are boilerplate, and with their number as ``n_dropped_lines``.

    A template recurs if at least ``least`` different texts hold it, however often each of them is copied, and more of
    them than would by chance. People write short lines such as "I do not know." again and again, the more
    often the larger the corpus; so the fewer letters a template fixes, the larger the share of the documents
    that has to hold it. Lines with hardly any letters, such as rows of numbers, always stay.

    The lines of a recurring template stay in the document with the smallest id and are dropped from all others. What only
    copies of one text hold is no boilerplate and stays. Near copies are different texts and would lose the lines
    that they share. To keep them whole, say for a later step that removes them, pass one of each group in
    ``among``: only lines of these documents are counted.

    Counts are summed before the shuffle, so a line in a third of all documents is a few rows. All columns and
    rows stay, repeated ones included. Null, empty and blank texts are unchanged, as are texts without recurring
    lines; a text of boilerplate only becomes empty. A null id counts as later than all others. A column named
    ``n_dropped_lines`` is replaced.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    texts = docs.select(order.alias("id"), F.col(text_col).cast("binary").alias("text"))
    lines = written(texts.mapInArrow(_lines, "template long, print long, id long"), "lines")
    counted = lines if among is None else lines.join(among.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    letters = F.col("template").bitwiseAND(63)
    by_chance = F.lit(docs.count()) * F.pow(F.lit(2.0), -BITS * letters)
    recurring = (
        counted.where(letters >= LEAST_LETTERS)
        .groupBy("template", "print")
        .agg(F.min("id").alias("id"))
        .groupBy("template")
        .agg(F.count("*").alias("texts"), F.min("id").alias("first_id"))
        .where(F.col("texts") >= F.greatest(F.lit(float(least)), by_chance))
        .select("template", "first_id")
    )
    marks = (
        lines.select("template", "id")
        .join(recurring, "template")
        .where("id > first_id")
        .groupBy("id")
        .agg(F.collect_set("template").alias("marks"))
    )
    kept = [c for c in docs.columns if c != "n_dropped_lines"]
    row = docs.select(order.alias("id"), F.struct(*[c for c in kept if c != text_col]).alias("row"), F.col(text_col).cast("binary").alias("text"))
    row = row.join(marks, "id", "left").select("row", "text", "marks", F.lit(0).alias("n"))
    out = row.mapInArrow(_dropped, row.schema)
    return out.select(*[F.col("text").cast("string").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept], F.col("n").alias("n_dropped_lines"))
