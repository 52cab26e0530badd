"""Quality rules: one table of thresholds compiled into a single projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey.llm.common import SPACES, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "as", "with", "was", "on", "are", "be", "this",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est", "pour", "dans", "qui", "par",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "des", "im", "für", "ist", "ein", "auf", "dem",
    "el", "los", "las", "se", "del", "por", "con", "no", "una", "su", "para", "es", "al", "y",
)


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [least, most]; only texts of ``from_words`` words or more are judged."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


#: The rules of the final verdict. Ratios are per word, per character or per line, as the measures say.
RULES = (
    Rule("mean_word_chars", 2, 14),
    Rule("symbols_per_word", most=0.15),
    Rule("marks_per_word", most=0.5),
    Rule("stop_words_per_word", least=0.02, from_words=50),
    Rule("upper_per_char", most=0.5),
    Rule("dup_lines_per_line", most=0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, also where lambdas inside read it again and again."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, size: int) -> Column:
    """Words covered by a window of ``size`` words that occurs twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True))
        starts = _let(placed, lambda s: F.array_sort(F.transform(twice(s), lambda x: x["i"])))
        gap = lambda s: F.transform(s, lambda x, k: F.least(F.lit(size), F.coalesce(F.get(s, k + 1) - x, F.lit(size))))
        return F.aggregate(_let(starts, gap), F.lit(0), lambda a, x: a + x)

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    some = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))
    return _let(words, lambda w: F.when(F.size(w) <= size, 0).otherwise(_let(windows(w), some)))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``failed`` (measures out of bounds) and ``kept``.

    Counts: ``n_words``; ``word_chars`` in words; ``n_symbols`` of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in five-word windows that occur twice or more.
    A text fails at once with fewer than 10 words or over 20 % repeated words; else each rule of the
    table decides. Everything is one projection without shuffle, so it costs the same on any cluster size.

    Null, empty and blank texts have zero counts and are not kept. Rows stay as they come, repeated ones
    included, and other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    stop = [F.lit(w) for w in STOP_WORDS]
    counted = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id",
        _let(
            words_of(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                _repeated_words(w, 5).cast("long").alias("n_repeat_words"),
                F.size(F.filter(w, lambda x: F.lower(x).isin(*stop))).alias("n_stop"),
            ),
        ).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "!?", ""))).alias("n_marks"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_upper"),
    )
    counted = counted.select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_marks", "n_upper")
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    measures = {
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
        "stop_words_per_word": per("n_stop", "n_words"),
        "upper_per_char": per("n_upper", "word_chars"),
        "dup_lines_per_line": per("n_dup_lines", "n_lines"),
    }
    broken = [
        F.when((F.col("n_words") >= r.from_words) & ~measures[r.measure].between(r.least, r.most), F.lit(r.measure)) for r in rules
    ]
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), F.array_compact(F.array(*broken)).alias("failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
