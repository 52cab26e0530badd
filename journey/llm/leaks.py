"""Benchmark questions in a corpus, also with other numbers and names, by template windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey.llm.common import written

#: Words that count as a unit after a number.
UNITS = (
    "%", "°", "$", "€", "£", "mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "lb", "ml", "l", "s", "sec", "min", "h", "hr",
    "inch", "inches", "foot", "feet", "mile", "miles", "meter", "meters", "gram", "grams", "pound", "pounds", "liter", "liters",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degree", "degrees",
)

# Marks before a word that open a typed slot. They are control characters, which tokens never hold.
_NUMBER, _UNIT, _NAME = "\x01", "\x02", "\x03"


def _tokens(text: Column) -> Column:
    """Lower-case words; a number, a unit after it and a name carry the mark of their slot in front.

    A name is a capitalised word after a lower-case one, so the first word of a sentence is none.
    """
    units = "|".join(u.replace("$", r"\$") for u in sorted(UNITS, key=len, reverse=True))
    name = r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll},;][\s*#|&_~<>()\[\]{}\"]{1,8})"
    split = lambda marked, apart: F.split(F.lower(marked), apart)
    plain = split(F.regexp_replace(text, name, _NAME), r"[^\p{L}\p{N}\x03]+")
    numbers = F.regexp_replace(F.regexp_replace(text, r"[\x01-\x03*#|&_~<>()\[\]{}\"]+", " "), name, _NAME)
    numbers = F.regexp_replace(numbers, r"(?<![\p{L}\p{N}.,])[0-9]++(?:[.,][0-9]++)*+", f" {_NUMBER}$0 ")
    numbers = F.regexp_replace(numbers, rf"(?i)(?<=[0-9])\s++({units})(?![\p{{L}}\p{{N}}])", f" {_UNIT}$1 ")
    numbers = split(numbers, r"(?:[^\p{L}\p{N}\x01-\x03.,]|(?<![0-9])[.,]|[.,](?![0-9]))+")
    # A regular expression costs as much as all that follows; texts without numbers need two of them only.
    return F.filter(F.when(text.rlike(r"[0-9\x01-\x03]"), numbers).otherwise(plain), lambda w: w != "")


def _windows(tokens: Column, size: int) -> Column:
    """For each run of ``size`` words, its template's hash, its place and the words in its slots.

    A run with names comes a second time with the names as plain words, as other texts may write them in lower case.
    """
    slot = lambda w: w < F.lit("\x04")
    name = lambda w: slot(w) & (w >= F.lit(_NAME))
    run = lambda words, i: [F.get(words, i + k) for k in range(size)]
    places = lambda words: F.sequence(F.lit(0), F.size(words) - size)
    window = lambda shape, slots, i: F.struct(F.xxhash64(*run(shape, i)).alias("hash"), i.alias("place"), slots.alias("slots"))

    def with_slots(words: Column, at: Column) -> Column:
        """Only few texts have slots, so only they pay for taking them out."""
        shapes = F.transform(words, lambda w: F.when(slot(w), F.substring(w, 1, 1)).otherwise(w))
        values = F.transform(words, lambda w: F.when(slot(w), w))
        both = F.array(F.struct(shapes.alias("shape"), values.alias("slots")))
        return F.transform(both, lambda b: F.transform(at, lambda i: window(b["shape"], F.concat_ws(" ", *run(b["slots"], i)), i)))[0]

    def with_names(words: Column) -> Column:
        named = F.filter(places(words), lambda i: F.exists(F.slice(words, i + 1, size), name))
        lower = F.transform(words, lambda w: F.when(name(w), F.ltrim(w, F.lit(_NAME))).otherwise(w))
        return F.concat(with_slots(words, places(words)), with_slots(lower, named))

    marked = lambda words: F.when(F.exists(words, name), with_names(words)).otherwise(with_slots(words, places(words)))
    plain = lambda words: F.transform(places(words), lambda i: window(words, F.lit(""), i))
    either = lambda words: F.when(F.size(words) < size, None).when(F.exists(words, slot), marked(words)).otherwise(plain(words))
    return F.transform(F.array(tokens), either)[0]


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 5,
    share: float = 0.8,
) -> DataFrame:
    """``doc_id, item_id, share, changed_slots``: documents that hold a benchmark item, one row for each pair.

    Numbers, units and names become typed placeholders, so a question with other values has the same
    template. Names also match as plain words, whatever their case. An item is found if a document holds at least ``share`` of its template windows of
    ``size`` words. Numbers and units may change freely, as new ones often coincide. Names have to agree among the
    windows at one distance from the item's own: one name of the item always stands for one in the document, and the
    reverse. Else only windows with unchanged names count. ``changed_slots`` is the least number
    of values that differ at such a place, so 0 is a verbatim copy.

    The windows of the benchmark are written first. Spark broadcasts that table if its files are small enough
    and shuffles both sides otherwise. Items of fewer than ``size`` words and null or empty texts match
    nothing. Repeated rows and a null ``doc_id`` count as one document for each id; other columns are not read.
    """
    # Within a sentence of a document an item's first word looks like a name, so it is read both ways.
    tokens = _tokens(F.col(item_text_col))
    within = _tokens(F.concat(F.lit("a "), item_text_col))
    both = F.explode(F.array(tokens, F.slice(within, 2, F.size(within))))
    item = benchmark.select(F.col(item_col).alias("item_id"), both.alias("tokens")).select("item_id", F.explode(_windows(F.col("tokens"), size)).alias("w"))
    item = item.select("item_id", F.col("w.hash").alias("hash"), F.col("w.place").alias("at"), F.col("w.slots").alias("given")).distinct()
    item = written(item, "benchmark")
    sizes = item.groupBy("item_id").agg(F.count_distinct("at").alias("n_windows"))
    # Spark tests the array of an inner explode before it unpacks it, which would compute all windows again.
    doc = docs.select(F.col(id_col).alias("doc_id"), F.explode_outer(_windows(_tokens(F.col(text_col)), size)).alias("w"))
    doc = doc.select("doc_id", F.col("w.hash").alias("hash"), F.col("w.place").alias("place"), F.col("w.slots").alias("slots"))
    is_name = lambda p: p["a"].startswith(_NAME)
    renamed = F.exists("pairs", lambda p: is_name(p) & (p["a"] != p["b"]))
    pairs = F.arrays_zip(F.split("given", " ").alias("a"), F.split("slots", " ").alias("b"))
    aligned = (
        doc.join(item, "hash")
        .withColumn("pairs", pairs)
        .groupBy("doc_id", "item_id", (F.col("place") - F.col("at")).alias("shift"))
        .agg(
            F.collect_set("at").alias("places"),
            F.collect_set(F.when(~renamed, F.col("at"))).alias("same_names"),
            F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"),
        )
        .withColumn("names", F.filter("pairs", is_name))
    )
    one_to_one = (F.size(F.array_distinct("names.a")) == F.size("names")) & (F.size(F.array_distinct("names.b")) == F.size("names"))
    return (
        aligned.withColumn("places", F.when(one_to_one, F.col("places")).otherwise(F.col("same_names")))
        .where(F.size("places") > 0)
        .withColumn("changed", F.size(F.filter("pairs", lambda p: p["a"] != p["b"])))
        .groupBy("doc_id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"), F.min("changed").alias("changed_slots"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("share"), "changed_slots")
        .where(F.col("share") >= share)
    )
