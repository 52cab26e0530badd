"""What led to an order: every touch before it, the last contact, the sequence of channels, and views by product.

As in the other look-backs, each distinct (customer, order date) is expanded into its window days and joined on
(customer, day), so an order never meets its customer's whole history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import count_if, phone_key, visitor_id
from journey.operators.cohort import CHANNELS
from journey.operators.orders import executed, latest_orders, main_direct_sale, window_days
from journey.sources.tables import joined_by_key

CONTACT_CHANNELS = CHANNELS[1:]


def touches(src, ids: DataFrame, phones: DataFrame, dt_from: str, dt_to: str, channels: tuple[str, ...] = CHANNELS) -> DataFrame:
    """``cust_id, channel, touch_time``: each moment at which a customer viewed a page or was in contact, once.

    Only connected calls and answered robot calls count. Records without a time are left out.
    """
    fed = lambda df: df.where(F.col("dt").between(dt_from, dt_to))
    calls = fed(src.phone_calls).where(F.col("status") == C.CALL_CONNECTED)
    calls = calls.select(phone_key(F.col("cust_tel_no")).alias("tel_num"), "status_start_time").distinct()
    chats = lambda channel: fed(src.chat_messages).where(F.col("channel") == channel).select("cust_id", "msg_time")
    feeds = {
        "views": lambda: fed(src.page_views).select(visitor_id(F.col("vt_mapuid")), "operate_time"),
        "calls": lambda: calls.join(phones, "tel_num").select("cust_id", "status_start_time"),
        "robot": lambda: fed(src.robot_calls).where(F.col("answer_flag") == 1).select("cust_id", "answer_time"),
        "wecom": lambda: chats("wecom"),
        "online_service": lambda: chats("online_service"),
    }
    named = [feeds[c]().toDF("cust_id", "touch_time").select("cust_id", F.lit(c).alias("channel"), "touch_time") for c in channels]
    found = reduce(DataFrame.unionByName, named).where(F.col("touch_time").isNotNull())
    return found.join(ids.select("cust_id"), "cust_id", "left_semi").distinct()


def before_orders(spine: DataFrame, records: DataFrame, lookback: int = 15) -> DataFrame:
    """The records of the ``lookback`` days before each distinct (customer, order date), by their ``touch_date``."""
    keys = spine.select("cust_id", "order_date").distinct()
    return window_days(keys, "order_date", -lookback, -1, out="touch_date").join(records, ["cust_id", "touch_date"])


def _place(channel):
    """Place of a channel in the fixed order that decides between equal times."""
    return F.array_position(F.array(*[F.lit(c) for c in CHANNELS]), channel)


def last_touch(spine: DataFrame, found: DataFrame, lookback: int = 15) -> DataFrame:
    """Per order, channel and time of the latest touch before its order date; null without any."""
    last = F.max(F.struct("touch_time", (-_place(F.col("channel"))).alias("place"), "channel")).alias("last")
    daily = found.groupBy("cust_id", F.to_date("touch_time").alias("touch_date")).agg(last)
    latest = before_orders(spine, daily, lookback).groupBy("cust_id", "order_date").agg(F.max("last").alias("last"))
    return spine.join(latest, ["cust_id", "order_date"], "left").select(
        "order_id",
        "cust_id",
        "executed_flag",
        "order_date",
        F.col("last.channel").alias("channel"),
        F.col("last.touch_time").alias("last_contact_time"),
        F.datediff("order_date", F.to_date("last.touch_time")).alias("days_before"),
    )


def channel_paths(spine: DataFrame, window_touches: DataFrame) -> DataFrame:
    """Orders and conversions per sequence of channels, each channel where it was first touched."""
    first = window_touches.groupBy("cust_id", "order_date", "channel").agg(F.min("touch_time").alias("first"))
    steps = F.array_sort(F.collect_list(F.struct("first", _place(F.col("channel")).alias("place"), "channel")))
    paths = first.groupBy("cust_id", "order_date").agg(F.array_join(steps["channel"], ">").alias("path"))
    return (
        spine.join(paths, ["cust_id", "order_date"], "left")
        .groupBy(F.coalesce("path", F.lit("none")).alias("path"))
        .agg(F.count(F.lit(1)).alias("orders"), count_if(F.col("executed_flag") == 1).alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("orders"))
    )


def route_view_funnel(views: DataFrame, tour_orders: DataFrame, cust_attrs: DataFrame, lookback: int = 15) -> DataFrame:
    """Per viewed product: customers who viewed it, ordered it up to ``lookback`` days later, and completed the purchase.

    Stages are decided per (product, customer) before they are counted, so a product with very many views is
    spread over its customers.
    """
    days = views.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("route_id"), "cust_id", "operate_date").distinct()
    days = days.join(cust_attrs.select("cust_id"), "cust_id", "left_semi")
    # A customer orders one product on few days: their list stays short, and no order is copied for each day before it.
    order = F.struct(F.to_date("create_time").alias("day"), executed().cast("int").alias("bought"))
    orders = latest_orders(tour_orders).where(main_direct_sale()).groupBy("route_id", "cust_id").agg(F.collect_set(order).alias("orders"))
    viewed = F.col("operate_date")
    followed = F.filter("orders", lambda o: viewed.between(F.date_sub(o["day"], lookback), o["day"]))
    customers = (
        days.join(joined_by_key(orders), ["route_id", "cust_id"], "left")
        .groupBy("route_id", "cust_id")
        .agg(F.max(F.array_max(followed["bought"])).alias("bought"))
    )
    counts = customers.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("bought").alias("orderers"), count_if(F.col("bought") == 1).alias("buyers")
    )
    return counts.withColumns({"order_rate": F.col("orderers") / F.col("viewers"), "buy_rate": F.col("buyers") / F.col("viewers")})
