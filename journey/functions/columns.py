"""Column expressions shared by the jobs: id parsing, phone keys, keyword flags, safe ratios.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from journey import config as C


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def city_name(c: Column) -> Column:
    """A city's name without one trailing 市."""
    return F.regexp_replace(c, r"市\z", "")


def visitor_id(c: Column) -> Column:
    """Customer id of a page-view visitor: trimmed text read as a whole number, else null.

    Only members (ids 1..1000000001) are kept; anonymous devices and junk ids give null.
    """
    t = strip_ws(c)
    n = F.when(t.rlike(r"^[0-9]{1,18}$"), t.cast("bigint"))
    return F.when(n.between(C.MIN_CUSTOMER_ID, C.MAX_CUSTOMER_ID), n)


def member_id(c: Column) -> Column:
    """The id itself when it lies in the member range, else null."""
    return F.when(c.between(C.MIN_CUSTOMER_ID, C.MAX_CUSTOMER_ID), c)


def key_or_spread(key: Column, *others: str) -> Column:
    """A positive key, or a negative number drawn from other columns where it is null.

    In a join, rows without a key match nothing either way. With keys of their own, they are spread over all tasks.
    """
    return F.coalesce(key, -1 - F.pmod(F.xxhash64(*others), F.lit(2**62)))


def phone_key(c: Column) -> Column:
    """Call-centre number as matched against profile phones: its last 11 characters when longer."""
    return F.when(F.length(c) > 11, F.substring(c, -11, 11)).otherwise(c)


def contains_any(c: Column, words: tuple[str, ...]) -> Column:
    """True when the text contains any of the words (exact substring, null text gives false)."""
    return F.coalesce(reduce(or_, [c.contains(w) for w in words]), F.lit(False))


def flag(cond: Column) -> Column:
    """1 where the condition holds, else 0 (null counts as false)."""
    return F.when(cond, 1).otherwise(0)


def count_if(cond: Column) -> Column:
    return F.sum(flag(cond)).cast("bigint")


def n_distinct(c: Column | str) -> Column:
    """Number of distinct non-null values, for groups that hold few of them.

    Several ``count(distinct)`` in one aggregate would copy every row once for each of them and shuffle all the copies. Sets are built
    where the rows are.
    """
    return F.size(F.collect_set(c)).cast("bigint")


def ratio4(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to 4 decimals; null when den is 0 or null."""
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), 4)


def exact_mean4(total: Column, n: Column) -> Column:
    """Mean of non-negative decimals ``total / n`` rounded half up to 4 decimals, as a double.

    Decimal division keeps only a limited number of digits, so rounding its result to 4 decimals
    can round twice; an integral division ``(20000 * total + n) div (2 * n)`` rounds the exact
    mean once. Null when ``n`` is 0 or null.
    """
    n_safe = F.when(n > 0, n)
    scaled = (total * F.lit(20000) + n_safe).cast("decimal(38,6)")
    return F.call_function("div", scaled, n_safe * 2).cast("double") / F.lit(10000.0)


def code_lookup(c: Column, mapping: dict) -> Column:
    """Exact-match lookup in a small literal map; unmapped values give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[c]
