"""Descriptive statistics that compare converted with unconverted orders, and regional roll-ups.

Every function returns a small aggregate computed by Spark; nothing row-level reaches the driver.
Totals that every row needs (a grand total, a maximum) are taken with a window over the already
aggregated rows, which hold at most a few hundred entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import city_name, count_if, strip_ws




def value_counts(base: DataFrame, prof: DataFrame, column: str = "user_city") -> DataFrame:
    """Converted vacation orders per value of a profile column, nulls left out."""
    return (
        base.where(F.col("executed_flag") == 1)
        .select("cust_id")
        .join(prof.select("cust_id", column), "cust_id")
        .where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def crosstab(base: DataFrame, row: str = "star_level", flags: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Order counts of each non-null level of ``row`` by conversion flag, zero-filled."""
    return (
        base.where(F.col(row).isNotNull())
        .groupBy(row)
        .agg(*[count_if(F.col("executed_flag") == f).alias(f"n_flag{f}") for f in flags])
    )


def level_shares(base: DataFrame, prof: DataFrame, level: str = "cust_type") -> DataFrame:
    """Per level: converted vacation orders, unconverted orders and the converted share."""
    rows = base.where(F.col("executed_flag") != 2).select("cust_id", "executed_flag").join(
        prof.select("cust_id", level), "cust_id"
    )
    agg = rows.where(F.col(level).isNotNull()).groupBy(level).agg(
        count_if(F.col("executed_flag") == 1).alias("executed"),
        count_if(F.col("executed_flag") == 0).alias("not_executed"),
    )
    share = F.coalesce(F.try_divide(F.col("executed").cast("double"), F.col("executed") + F.col("not_executed")), F.lit(0.0))
    return agg.withColumn("share", share)


def share_of_total(base: DataFrame, column: str = "executed_flag") -> DataFrame:
    """Orders per value and their share of all orders."""
    counts = base.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def group_means(metrics: DataFrame, base: DataFrame) -> DataFrame:
    """Average browsing behaviour per conversion flag."""
    rows = metrics.select("order_id", "pv", "browsing_time", "browsing_days", "lowest_price_avg").join(
        base.select("order_id", "executed_flag"), "order_id"
    )
    return rows.groupBy("executed_flag").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("pv").alias("mean_pv"),
        F.avg("browsing_time").alias("mean_browsing_time"),
        F.avg("browsing_days").alias("mean_browsing_days"),
        F.avg("lowest_price_avg").alias("mean_lowest_price"),
    )


def argmax_level(rows: DataFrame, numeric: tuple[str, ...], text: tuple[str, ...]) -> DataFrame:
    """Most and least frequent non-null level of each variable; ties go to the smallest level."""
    entries = [
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"), F.col(v).cast("double").alias("num"))
        for v in numeric
    ] + [
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"), F.lit(None).cast("double").alias("num"))
        for v in text
    ]
    long = rows.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("level").isNotNull())
    counts = long.groupBy("variable", "level", "num").agg(F.count(F.lit(1)).alias("n"))
    most = F.struct((-F.col("n")).alias("k"), F.col("num"), F.col("level"))
    least = F.struct(F.col("n").alias("k"), F.col("num"), F.col("level"))
    return counts.groupBy("variable").agg(
        F.min(most).alias("most"),
        F.min(least).alias("least"),
    ).select(
        "variable",
        F.col("most.level").alias("most_level"),
        (-F.col("most.k")).alias("most_n"),
        F.col("least.level").alias("least_level"),
        F.col("least.k").alias("least_n"),
    )


def _long_values(df: DataFrame, variables: tuple[str, ...], key: str | None = None) -> DataFrame:
    entries = [F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables]
    cols = [F.col(key)] if key else []
    return df.select(*cols, F.explode(F.array(*entries)).alias("e")).select(*cols, "e.variable", "e.value").where(
        F.col("value").isNotNull()
    )


def bin_ranges(df: DataFrame, variables: tuple[str, ...], bins: int = 10) -> DataFrame:
    """Per variable: min, max and bin width over its non-null values (a handful of rows)."""
    ranges = _long_values(df, variables).groupBy("variable").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return ranges.withColumn("w", (F.col("hi") - F.col("lo")) / bins).withColumn(
        "nbins", F.when(F.col("hi") > F.col("lo"), bins).otherwise(1)
    )


def bin_of(value, lo, w, nbins):
    """Equal-width bin 1..nbins with lo + (b-1)w <= v < lo + bw, the maximum in the last bin."""
    guess = F.floor(F.try_divide(value - lo, w)).cast("int") + 1
    guess = F.when(value < lo + (guess - 1) * w, guess - 1).when(value >= lo + guess * w, guess + 1).otherwise(guess)
    return F.when(nbins == 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(nbins, guess)))


def histogram(df: DataFrame, variables: tuple[str, ...], bins: int = 10) -> DataFrame:
    """Equal-width histograms, every bin listed, with edges and counts."""
    # One row per variable: bounded by the call, not by the data.
    ranges = F.broadcast(bin_ranges(df, variables, bins))
    values = _long_values(df, variables).join(ranges, "variable")
    counts = values.groupBy("variable", bin_of(F.col("value"), F.col("lo"), F.col("w"), F.col("nbins")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = ranges.select("variable", "lo", "w", "hi", "nbins", F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"))
    return grid.join(counts, ["variable", "bin"], "left").select(
        "variable",
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("nbins") == 1, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        F.when(F.col("nbins") == 1, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def binned_scatter(df: DataFrame, pairs: tuple[tuple[str, str], ...], bins: int = 10) -> DataFrame:
    """Two-dimensional equal-width bin counts for each pair of variables.

    The per-variable ranges are a handful of numbers, so they are fetched once and the binning of
    every row happens in one projection, followed by one grouped count over all pairs.
    """
    variables = tuple(dict.fromkeys(v for p in pairs for v in p))
    ranges = {r["variable"]: r for r in bin_ranges(df, variables, bins).collect()}

    def binned(v: str):
        r = ranges.get(v)
        if r is None:
            return F.lit(None).cast("int")
        value = F.col(v).cast("double")
        return F.when(value.isNotNull(), bin_of(value, F.lit(r["lo"]), F.lit(r["w"]), F.lit(r["nbins"])))

    cells = F.array(
        *[
            F.struct(F.lit(x).alias("x_var"), F.lit(y).alias("y_var"), binned(x).alias("x_bin"), binned(y).alias("y_bin"))
            for x, y in pairs
        ]
    )
    rows = df.select(F.explode(cells).alias("c")).select("c.*")
    return (
        rows.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("x_var", "y_var", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("x_var", "y_var", F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), "n")
    )


def customer_city(profile_features: DataFrame, ids: DataFrame) -> DataFrame:
    """Per customer: smallest city key and smallest city name (one trailing 市 removed)."""
    rows = profile_features.where(F.col("three_class_name") == C.ATTR_CITY).join(
        ids.select(F.col("cust_id").alias("user_id")), "user_id", "left_semi"
    )
    return rows.groupBy(F.col("user_id").alias("cust_id")).agg(
        F.min("feature_value").alias("city_key"),
        F.min(city_name(F.col("feature_name"))).alias("city"),
    )


def key_province(city_keys: DataFrame) -> DataFrame:
    """City key to trimmed province name (smallest when a key is listed several times)."""
    return city_keys.where(F.col("parent_province_name").isNotNull()).groupBy("city_key").agg(
        F.min(strip_ws(F.col("parent_province_name"))).alias("province")
    )


def region_rollup(base: DataFrame, profile_features: DataFrame, city_keys: DataFrame) -> DataFrame:
    """Converted vacation orders and customers per province; every province listed, zero where none."""
    provinces = city_keys.where(F.col("parent_province_name").isNotNull()).select(
        strip_ws(F.col("parent_province_name")).alias("province")
    ).distinct()
    conv = base.where(F.col("executed_flag") == 1).select("cust_id", "order_id")
    cities = customer_city(profile_features, conv.select("cust_id").distinct())
    mapped = conv.join(cities, "cust_id").join(key_province(city_keys), "city_key")
    counts = mapped.groupBy("province").agg(
        F.countDistinct("cust_id").alias("customers"), F.countDistinct("order_id").alias("orders")
    )
    out = provinces.join(counts, "province", "left").select(
        "province",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )
    return out.withColumn("max_orders", F.max("orders").over(Window.partitionBy()))


def city_rollup(base: DataFrame, profile_features: DataFrame, city_keys: DataFrame) -> DataFrame:
    """Converted vacation orders and customers per (province, city)."""
    conv = base.where(F.col("executed_flag") == 1).select("cust_id", "order_id")
    cities = customer_city(profile_features, conv.select("cust_id").distinct())
    mapped = conv.join(cities, "cust_id").join(key_province(city_keys), "city_key")
    return (
        mapped.where(F.col("city").isNotNull())
        .groupBy("province", "city")
        .agg(F.countDistinct("order_id").alias("orders"), F.countDistinct("cust_id").alias("customers"))
    )


def province_canonical(city_keys: DataFrame) -> DataFrame:
    """Raw province names mapped to their full form (trimmed, 省 or 市 suffix) where one exists."""
    raw = city_keys.where(F.col("parent_province_name").isNotNull()).select(
        F.col("parent_province_name").alias("raw_name")
    ).distinct().withColumn("t", strip_ws(F.col("raw_name")))
    full = raw.select(F.col("t").alias("full")).where(F.col("full").rlike("[省市]$")).distinct()
    as_is = full.select(F.col("full").alias("t"), F.col("full").alias("c0"))
    plus_sheng = full.select(F.regexp_replace("full", "省$", "").alias("t"), F.col("full").alias("c1")).where(
        F.col("c1").endswith("省")
    )
    plus_shi = full.select(F.regexp_replace("full", "市$", "").alias("t"), F.col("full").alias("c2")).where(
        F.col("c2").endswith("市")
    )
    return (
        raw.join(as_is, "t", "left")
        .join(plus_sheng, "t", "left")
        .join(plus_shi, "t", "left")
        .select("raw_name", F.coalesce("c0", "c1", "c2", "t").alias("canonical"))
    )


def route_visitors(views: DataFrame) -> DataFrame:
    """Distinct member visitors and views per (route, day).

    The exact count is a two-level aggregate on (route, day, visitor), so a hot route is spread over
    all partitions by visitor.
    """
    rows = views.where(F.col("product_id").isNotNull())
    return rows.groupBy("product_id", "view_date").agg(F.countDistinct("cust_id").alias("visitors"), F.count(F.lit(1)).alias("views"))


def residence_quantiles(page_views: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per platform: value count and approximate 50th, 90th and 99th percentile of residence time."""
    q = F.percentile_approx("residence_time", [0.5, 0.9, 0.99], accuracy)
    agg = page_views.where(F.col("residence_time").isNotNull()).groupBy("platform").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "platform", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def converted_outbound(outbound_effect: DataFrame, cust_attrs: DataFrame, dt_from: str, dt_to: str, models=(1, 4)) -> DataFrame:
    """Outbound-campaign calls of registered customers that led to a sale within 14 days."""
    rows = outbound_effect.where(
        F.col("dt").between(dt_from, dt_to)
        & F.col("type").isin(*models)
        & (F.col("order_mark_14") == 1)
        & F.col("travel_sign_amount").isNotNull()
    ).join(cust_attrs.select("cust_id"), "cust_id", "left_semi")
    return rows.select("cust_id", "label", "create_time", "vocation_mark", "travel_sign_amount")


def outbound_model_effect(outbound_effect: DataFrame, cust_attrs: DataFrame, dt_from: str, dt_to: str) -> DataFrame:
    """Per campaign model: calls, conversions within 14 days, rate, signed amount, converted customers."""
    rows = outbound_effect.where(F.col("dt").between(dt_from, dt_to)).join(
        cust_attrs.select("cust_id"), "cust_id", "left_semi"
    )
    conv = (F.col("order_mark_14") == 1) & F.col("travel_sign_amount").isNotNull()
    agg = rows.groupBy("type").agg(
        F.count(F.lit(1)).alias("calls"),
        count_if(conv).alias("converted"),
        F.coalesce(F.sum(F.when(conv, F.col("travel_sign_amount"))), F.lit(0.0)).alias("signed_amount"),
        F.countDistinct(F.when(conv, F.col("cust_id"))).alias("customers"),
    )
    return agg.select(
        "type", "calls", "converted", (F.col("converted") / F.col("calls")).alias("conversion_rate"), "signed_amount",
        "customers",
    )


def province_cities(profile_features: DataFrame, city_keys: DataFrame) -> DataFrame:
    """``province, city, position``: names of cities whose key has a province, under its canonical name."""
    provinces = province_canonical(city_keys).withColumnRenamed("raw_name", "parent_province_name")
    keys = city_keys.join(provinces, "parent_province_name").select("city_key", F.col("canonical").alias("province")).distinct()
    named = profile_features.where(F.col("three_class_name") == C.ATTR_CITY).select(
        city_name(F.col("feature_name")).alias("city"), F.col("feature_value").alias("city_key")
    )
    return named.distinct().join(keys, "city_key").select("province", "city", F.lit(0).alias("position")).distinct()


def customers_per_province(customers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Number of customers in each province of a lookup, zero where none."""
    counts = customers.groupBy("province").agg(F.count(F.lit(1)).alias("n"))
    return lookup.select("province").distinct().join(counts, "province", "left").select("province", F.coalesce("n", F.lit(0)).alias("customers"))
