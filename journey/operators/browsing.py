"""Browsing features: distinct page views of members and their 15-day look-back metrics.

Metrics never pair an order with the customer's whole view history. Views are first collapsed to
one row per (customer, day, product) with additive sums; every spine row is expanded into its 15
window days and joined on (customer, day). The join is an equi join on two keys, so AQE can split a
hot customer-day, and the rows it produces are exactly the in-window activity.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import count_if, exact_mean4, n_distinct, ratio4, visitor_id
from journey.operators.orders import route_by_product, window_days

# Prices are averaged as exact decimals so that rounding half away from zero applies to the true mean.
PRICE_DECIMAL = "decimal(22,6)"

VIEW_COLS = ("cust_id", "operate_date", "product_id", "residence_time", "visitor_trace")


def distinct_views(page_views: DataFrame, dt_from: str | None = None, dt_to: str | None = None) -> DataFrame:
    """Distinct member views over both platforms: (cust_id, operate_date, product, residence, trace).

    They are dealt out to a fixed number of tasks. Views are far larger in memory than in a shuffle, whose small parts Spark
    would otherwise merge until one task has to hold very many of them.
    """
    pv = page_views
    tasks = int(pv.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if dt_from is not None:
        pv = pv.where(F.col("dt").between(dt_from, dt_to))
    return (
        pv.select(
            visitor_id(F.col("vt_mapuid")).alias("cust_id"),
            F.to_date("operate_time").alias("operate_date"),
            "product_id",
            "residence_time",
            "visitor_trace",
        )
        .where(F.col("cust_id").isNotNull())
        .repartition(tasks, *VIEW_COLS)
        .distinct()
    )


def coupon_days(coupon_claims: DataFrame, day_from: dt.date | None = None, day_to: dt.date | None = None) -> DataFrame:
    """Per customer and claim day, the number of successful claims (status 1)."""
    rows = coupon_claims.where(F.col("collect_coupons_status") == 1).withColumn(
        "claim_date", F.to_date("operate_time")
    )
    if day_from is not None:
        rows = rows.where(F.col("claim_date").between(F.lit(day_from), F.lit(day_to)))
    return rows.groupBy("cust_id", "claim_date").agg(F.count(F.lit(1)).alias("n_claims"))


def enriched_views(
    views: DataFrame, route_products: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Views with the viewed route's lowest price and class and the same-day coupon flag."""
    products = route_by_product(route_products)
    claimed = coupons.select("cust_id", F.col("claim_date").alias("operate_date"), F.lit(1).alias("coupon"))
    return (
        views.join(products, "product_id", "left")
        .join(claimed, ["cust_id", "operate_date"], "left")
        .withColumn("collect_coupons_status", F.coalesce("coupon", F.lit(0)))
        .drop("coupon")
    )


def browse_detail(
    base: DataFrame,
    cohort: DataFrame,
    src,
    cfg: C.TrainingConfig = C.TrainingConfig(),
) -> DataFrame:
    """Every distinct view of each ordering customer paired with each of their orders, flagged in-window.

    This is the audit table of the look-back; it pairs each order with all views of its customer by
    definition, so its size is orders x views per customer. The metrics are not derived from it.
    """
    views = enriched_cohort_views(src, cohort, cfg)
    spine = base.select("cust_id", "order_id", "executed_date", "executed_flag", "order_date")
    in_window = F.col("operate_date").between(
        F.date_sub("order_date", cfg.lookback_days), F.date_sub("order_date", 1)
    )
    return spine.join(views, "cust_id", "left").select(
        "cust_id",
        "order_id",
        "executed_date",
        "executed_flag",
        "order_date",
        "operate_date",
        F.when(in_window, 1).otherwise(0).alias("browsing_flag"),
        "product_id",
        "residence_time",
        "visitor_trace",
        "lowest_price",
        "producttype_class_name",
        F.coalesce("collect_coupons_status", F.lit(0)).alias("collect_coupons_status"),
    )


def enriched_cohort_views(src, cohort: DataFrame, cfg: C.TrainingConfig) -> DataFrame:
    dt_from, dt_to = cfg.activity_dt_range
    views = distinct_views(src.page_views, dt_from, dt_to).join(cohort.select("cust_id"), "cust_id", "left_semi")
    coupons = coupon_days(src.coupon_claims, cfg.activity_start, cfg.activity_end)
    return enriched_views(views, src.route_products, coupons)


def daily_product_views(views: DataFrame, *by: str) -> DataFrame:
    """Collapse enriched views to (customer, day, product), split further ``by`` columns, with additive sums."""
    return views.groupBy("cust_id", "operate_date", "product_id", *by).agg(
        F.count("visitor_trace").alias("n_pv"),
        F.sum("residence_time").alias("res_sum"),
        F.sum(F.col("lowest_price").cast(PRICE_DECIMAL)).alias("price_sum"),
        F.count("lowest_price").alias("price_n"),
        count_if(F.col("producttype_class_name") == C.VACATION).alias("n_vac"),
        count_if(F.col("producttype_class_name") == C.SINGLE_RESOURCE).alias("n_single"),
        F.max("collect_coupons_status").alias("coupon"),
    )


METRIC_COLS = (
    "browsing_flag",
    "first_operate_date",
    "browsing_days",
    "pv",
    "pv_daily_avg",
    "browsing_time",
    "browsing_time_daily_avg",
    "browsing_products_cnt",
    "browsing_products_cnt_daily_avg",
    "lowest_price_avg",
    "browsing_vac_prd_cnt",
    "browsing_single_prd_cnt",
    "collect_coupons_cnt",
)


def window_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Browsing metrics per key over (key, day, product) rows that already lie inside the window."""
    days = n_distinct("operate_date")
    return rows.groupBy(*keys).agg(
        F.min("operate_date").alias("first_operate_date"),
        days.alias("browsing_days"),
        F.sum("n_pv").alias("pv"),
        ratio4(F.sum("n_pv"), days).alias("pv_daily_avg"),
        F.sum("res_sum").alias("browsing_time"),
        ratio4(F.sum("res_sum"), days).alias("browsing_time_daily_avg"),
        n_distinct("product_id").alias("browsing_products_cnt"),
        ratio4(n_distinct("product_id"), days).alias("browsing_products_cnt_daily_avg"),
        exact_mean4(F.sum("price_sum"), F.sum("price_n")).alias("lowest_price_avg"),
        F.sum("n_vac").alias("browsing_vac_prd_cnt"),
        F.sum("n_single").alias("browsing_single_prd_cnt"),
        n_distinct(F.when(F.col("coupon") == 1, F.col("operate_date"))).alias("collect_coupons_cnt"),
    )


def fill_metrics(spine: DataFrame, metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Attach metrics to every spine row; zero-fill counts, keep first date and price null."""
    zero_long = ("browsing_days", "pv", "browsing_time", "browsing_products_cnt", "browsing_vac_prd_cnt",
                 "browsing_single_prd_cnt", "collect_coupons_cnt")
    zero_double = ("pv_daily_avg", "browsing_time_daily_avg", "browsing_products_cnt_daily_avg")
    joined = spine.join(metrics, keys, "left")
    out = [F.col(c) for c in spine.columns]
    out.append(F.when(F.col("browsing_days") > 0, 1).otherwise(0).alias("browsing_flag"))
    out.append(F.col("first_operate_date"))
    for c in METRIC_COLS[2:]:
        if c in zero_long:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
        elif c in zero_double:
            out.append(F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def browse_metrics(base: DataFrame, cohort: DataFrame, src, cfg: C.TrainingConfig = C.TrainingConfig()) -> DataFrame:
    """Per order, browsing behaviour in the 15 days before its order date."""
    daily = daily_product_views(enriched_cohort_views(src, cohort, cfg))
    spine = base.select("cust_id", "order_id", "order_date")
    # Metrics depend on (customer, order date) only; a customer's orders of one day share them.
    keys = spine.select("cust_id", "order_date").distinct()
    rows = window_days(keys, "order_date", -cfg.lookback_days, -1, out="operate_date").join(
        daily, ["cust_id", "operate_date"]
    )
    metrics = window_metrics(rows, ["cust_id", "order_date"])
    return fill_metrics(spine, metrics, ["cust_id", "order_date"])


def lookback_sensitivity(
    base: DataFrame,
    cohort: DataFrame,
    src,
    cfg: C.TrainingConfig = C.TrainingConfig(),
    lengths: tuple[int, ...] = (7, 15, 30),
) -> DataFrame:
    """Per order and look-back length, browsing behaviour in that many days before the order date.

    Used to choose the window the features look back on. One pass serves every length: each distinct
    (customer, order date) is expanded into the days of the widest window and joined once to the
    (customer, day, product) rows; each joined row is then tagged with every length whose window
    holds it. The work per key is bounded by the window, not by the customer's history or orders.
    """
    widest = max(lengths)
    start = min(cfg.activity_start, cfg.order_start - dt.timedelta(days=widest))
    wide = dataclasses.replace(cfg, activity_start=start)
    daily = daily_product_views(enriched_cohort_views(src, cohort, wide))
    spine = base.select("cust_id", "order_id", "order_date")
    options = F.array(*[F.lit(n) for n in sorted(lengths)])
    keys = spine.select("cust_id", "order_date").distinct()
    rows = (
        window_days(keys, "order_date", -widest, -1, out="operate_date")
        .join(daily, ["cust_id", "operate_date"])
        .withColumn(
            "lookback_days",
            F.explode(F.filter(options, lambda n: F.datediff(F.col("order_date"), F.col("operate_date")) <= n)),
        )
    )
    metrics = window_metrics(rows, ["cust_id", "order_date", "lookback_days"])
    per_length = spine.withColumn("lookback_days", F.explode(options))
    return fill_metrics(per_length, metrics, ["cust_id", "order_date", "lookback_days"])


def scoring_browse(cohort: DataFrame, src, cfg: C.ScoringConfig = C.ScoringConfig()) -> DataFrame:
    """Per active customer, browsing metrics over the fixed scoring window."""
    dt_from, dt_to = cfg.window_dt_range
    views = distinct_views(src.page_views, dt_from, dt_to).join(cohort.select("cust_id"), "cust_id", "left_semi")
    coupons = coupon_days(src.coupon_claims, cfg.window_start, cfg.window_end)
    daily = daily_product_views(enriched_views(views, src.route_products, coupons))
    metrics = window_metrics(daily, ["cust_id"])
    return fill_metrics(cohort.select("cust_id"), metrics, ["cust_id"]).drop("browsing_flag")
