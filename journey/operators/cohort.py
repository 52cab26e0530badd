"""Daily populations: who was active on a day, their recent orders, and the next-day label.

Activity ids come from five feeds (app and web views, call-centre calls resolved by phone, robot
calls, work chat, online service). The union is de-duplicated once per (day, channel, id), a
shuffle keyed by the id, so a busy day is spread over all partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import count_if, member_id, phone_key, visitor_id
from journey.operators.orders import executed, qualifying, route_pair_class, snapshot
from journey.operators.profile import profile_phones

CHANNELS = ("views", "calls", "robot", "wecom", "online_service")


def activity_ids(src, dt_from: str | None = None, dt_to: str | None = None) -> DataFrame:
    """(dt, channel, cust_id) of every member seen in any feed, per day partition as stored."""

    def days(df: DataFrame) -> DataFrame:
        return df if dt_from is None else df.where(F.col("dt").between(dt_from, dt_to))

    views = days(src.page_views).select("dt", F.lit("views").alias("channel"), visitor_id(F.col("vt_mapuid")).alias("cust_id"))
    numbers = days(src.phone_calls).select("dt", phone_key(F.col("cust_tel_no")).alias("tel_num")).where(
        F.col("tel_num").isNotNull()
    ).distinct()
    calls = numbers.join(profile_phones(src.profile_features).distinct(), "tel_num").select(
        "dt", F.lit("calls").alias("channel"), "cust_id"
    )
    robot = days(src.robot_calls).select("dt", F.lit("robot").alias("channel"), "cust_id")
    chats = days(src.chat_messages).where(F.col("channel").isin("wecom", "online_service")).select("dt", "channel", "cust_id")
    ids = views.unionByName(calls).unionByName(robot).unionByName(chats)
    return ids.select("dt", "channel", member_id(F.col("cust_id")).alias("cust_id")).where(
        F.col("cust_id").isNotNull()
    ).distinct()


def active_cohort(src, day: dt.date) -> DataFrame:
    """Distinct members active on ``day`` in any feed."""
    key = C.dt_key(day)
    return activity_ids(src, key, key).select("cust_id").distinct()


def daily_active_customers(src) -> DataFrame:
    """Per day partition: distinct active members per channel, and over all channels ('any')."""
    ids = activity_ids(src)
    per_channel = ids.groupBy("dt", "channel").agg(F.count(F.lit(1)).alias("customers"))
    any_channel = ids.groupBy("dt").agg(F.countDistinct("cust_id").alias("customers")).select(
        "dt", F.lit("any").alias("channel"), "customers"
    )
    return per_channel.unionByName(any_channel)


def pit_history(src, cohort: DataFrame, cfg: C.ScoringConfig = C.ScoringConfig()) -> DataFrame:
    """Per active customer with recent orders: converted orders and complaints in the window."""
    signed, complained = executed(), F.col("complaint_flag")
    if cfg.as_known_then:
        later = lambda day: F.coalesce(F.to_date(day) >= F.lit(cfg.score_date), F.lit(False))
        signed, complained = signed & ~later("sign_date"), F.when(~later("complaint_time"), complained)
    orders = snapshot(
        src.tour_orders.where(qualifying(cfg.window_start, cfg.score_date)), cfg.order_snapshot
    ).join(cohort.select("cust_id"), "cust_id", "left_semi")
    return orders.groupBy("cust_id").agg(
        count_if(signed).alias("executed_orders_count"),
        F.coalesce(F.sum(complained), F.lit(0)).cast("bigint").alias("complaint_orders_count"),
    )


def known_histories(src, cohort: DataFrame, first: dt.date, last: dt.date, order_snapshot: str, lookback: int = 15) -> DataFrame:
    """``pit_history`` for each (``run_date``, ``cust_id``) of the cohort, from what was known before the run date."""
    orders = snapshot(src.tour_orders.where(qualifying(first - dt.timedelta(days=lookback), last)), order_snapshot)
    dates = cohort.groupBy("cust_id").agg(F.collect_set("run_date").alias("dates"))
    age = lambda r: F.datediff(r, F.to_date("create_time"))
    counting = F.explode(F.filter("dates", lambda r: (age(r) > 0) & (age(r) <= lookback)))
    rows = orders.join(dates, "cust_id").withColumn("run_date", counting)
    later = lambda day: F.coalesce(F.to_date(day) >= F.col("run_date"), F.lit(False))
    return rows.groupBy("run_date", "cust_id").agg(
        count_if(executed() & ~later("sign_date")).alias("executed_orders_count"),
        F.coalesce(F.sum(F.when(~later("complaint_time"), F.col("complaint_flag"))), F.lit(0)).cast("bigint").alias("complaint_orders_count"),
    )


def scored_customers(cohort: DataFrame, cust_attrs: DataFrame) -> DataFrame:
    """Active members who are registered and neither staff, distributors nor scalpers."""
    ok = cust_attrs.where(
        (F.col("is_inside_staff") == 0) & (F.col("is_distribution") == 0) & (F.col("is_scalper") == 0)
    ).select("cust_id")
    return cohort.select("cust_id").join(ok, "cust_id", "left_semi")


def label_scores(src, scored: DataFrame, first: dt.date, last: dt.date, order_snapshot: str) -> DataFrame:
    """Rows of ``scored`` (``cust_id``, ``score_date``) with the vacation orders converted among those created that day."""
    orders = snapshot(src.tour_orders.where(qualifying(first, last + dt.timedelta(days=1))), order_snapshot)
    classes = route_pair_class(src.route_products)
    conv = (
        orders.join(classes, ["route_id", "book_city"], "left")
        .where(executed() & (F.col("producttype_class_name") == C.VACATION))
        .groupBy("cust_id", F.to_date("create_time").alias("score_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return scored.join(conv, ["cust_id", "score_date"], "left").select(
        *scored.columns,
        F.when(F.col("n") > 0, 1).otherwise(0).alias("cust_executed_flag"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("executed_count"),
    )


def next_day_label(src, scored: DataFrame, cfg: C.ScoringConfig = C.ScoringConfig()) -> DataFrame:
    """Per scored customer: converted vacation orders created on the score day, and a 0/1 flag."""
    dated = scored.select("cust_id", F.lit(cfg.score_date).alias("score_date"))
    return label_scores(src, dated, cfg.score_date, cfg.score_date, cfg.order_snapshot).drop("score_date")
