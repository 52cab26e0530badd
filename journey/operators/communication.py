"""Contact features: daily records of phone calls, robot calls, work chat and online service.

Each channel is first aggregated to one row per (customer, day), which bounds the rows of a customer
by the number of days times four channels. The look-back then joins spine days to those records on
(customer, day), as the browsing features do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import contains_any, count_if, flag, key_or_spread, n_distinct, phone_key, ratio4
from journey.operators.orders import qualifying, route_pair_class, snapshot, window_days

DAILY_COLS = ("comm_duration", "comm_num", "active_comm_num", "vac_mention_num", "single_mention_num")


def keyword_flags(chat_messages: DataFrame) -> DataFrame:
    """Every chat message flagged for vacation-product and single-resource keywords."""
    return chat_messages.select(
        "cust_id",
        "msg_time",
        "channel",
        flag(contains_any(F.col("content"), C.VACATION_KEYWORDS)).alias("vac_mention"),
        flag(contains_any(F.col("content"), C.SINGLE_KEYWORDS)).alias("single_mention"),
    )


def call_order_classes(tour_orders: DataFrame, route_products: DataFrame, snapshot_dt: str, created_from: dt.date) -> DataFrame:
    """order_id -> product class, for orders discussed in calls."""
    orders = snapshot(tour_orders.where(F.col("create_time") >= F.lit(dt.datetime.combine(created_from, dt.time()))), snapshot_dt)
    classes = route_pair_class(route_products)
    return orders.select("order_id", "route_id", "book_city").join(classes, ["route_id", "book_city"]).select(
        "order_id", "producttype_class_name"
    )


def call_daily(
    phone_calls: DataFrame,
    phones: DataFrame,
    order_classes: DataFrame,
    dt_from: str,
    dt_to: str,
    day_col: str = "call_date",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per (customer, day): connected calls matched by phone, talk time, inbound and product calls.

    ``phones`` holds (cust_id, tel_num) of the customers in scope. Calls are summed per (phone, day)
    before they meet the phone-to-customer table, so a number shared by many customers multiplies
    days, not calls; the per-customer totals are sums of those additive partials. ``by`` names columns of the calls
    that split the rows further.
    """
    calls = phone_calls.where(F.col("dt").between(dt_from, dt_to) & (F.col("status") == C.CALL_CONNECTED)).select(
        phone_key(F.col("cust_tel_no")).alias("tel_num"),
        F.to_date("status_start_time").alias(day_col),
        "status_time",
        "calldir",
        key_or_spread(F.col("order_id"), "cust_tel_no", "status_start_time").alias("order_id"),
        *by,
    )
    cls = F.col("producttype_class_name")
    per_phone = (
        calls.where(F.col("tel_num").isNotNull())
        .join(order_classes, "order_id", "left")
        .groupBy("tel_num", day_col, *by)
        .agg(
            F.sum("status_time").alias("comm_duration"),
            F.count(F.lit(1)).alias("comm_num"),
            count_if(F.col("calldir") == C.CALL_INBOUND).alias("active_comm_num"),
            count_if(cls == C.VACATION).alias("vac_mention_num"),
            count_if(cls == C.SINGLE_RESOURCE).alias("single_mention_num"),
        )
    )
    matched = per_phone.join(phones.where(F.col("tel_num").isNotNull()).select("cust_id", "tel_num"), "tel_num")
    return matched.groupBy("cust_id", day_col, *by).agg(
        *[F.sum(c).alias(c) for c in ("comm_duration", "comm_num", "active_comm_num", "vac_mention_num", "single_mention_num")]
    )


def _of(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """The rows of these customers, or of all."""
    return rows if ids is None else rows.join(ids.select("cust_id"), "cust_id", "left_semi")


def robot_daily(
    robot_calls: DataFrame, ids: DataFrame | None, dt_from: str, dt_to: str, day_col: str = "call_date", by: tuple[str, ...] = ()
) -> DataFrame:
    """Per (customer, day): answered robot calls, talk seconds and calls that created an intent."""
    rows = robot_calls.where(F.col("dt").between(dt_from, dt_to) & (F.col("answer_flag") == 1))
    return _of(rows, ids).groupBy("cust_id", F.to_date("answer_time").alias(day_col), *by).agg(
        F.sum("call_time").alias("comm_duration"),
        F.count(F.lit(1)).alias("comm_num"),
        count_if((F.col("generate_task_is") == 1) & (F.col("label") != "D")).alias("active_comm_num"),
        F.lit(0).cast("bigint").alias("vac_mention_num"),
        F.lit(0).cast("bigint").alias("single_mention_num"),
    )


def _chat_daily(rows: DataFrame, active, day_col: str, by: tuple[str, ...]) -> DataFrame:
    text = F.col("content")
    return rows.groupBy("cust_id", F.to_date("msg_time").alias(day_col), *by).agg(
        F.lit(None).cast("bigint").alias("comm_duration"),
        F.count(F.lit(1)).alias("comm_num"),
        count_if(active).alias("active_comm_num"),
        count_if(contains_any(text, C.VACATION_KEYWORDS)).alias("vac_mention_num"),
        count_if(contains_any(text, C.SINGLE_KEYWORDS)).alias("single_mention_num"),
    )


def workchat_daily(
    chat_messages: DataFrame, ids: DataFrame | None, dt_from: str, dt_to: str, day_col: str = "chat_date", by: tuple[str, ...] = ()
) -> DataFrame:
    """Per (customer, day): work-messenger messages, customer-sent ones and product mentions."""
    rows = chat_messages.where((F.col("channel") == "wecom") & F.col("dt").between(dt_from, dt_to))
    return _chat_daily(_of(rows, ids), F.col("type") == 1, day_col, by)


def servicechat_daily(
    chat_messages: DataFrame, ids: DataFrame | None, dt_from: str, dt_to: str, day_col: str = "chat_date", by: tuple[str, ...] = ()
) -> DataFrame:
    """Per (customer, day): online-service messages, customer-sent ones (marker text) and mentions."""
    rows = chat_messages.where((F.col("channel") == "online_service") & F.col("dt").between(dt_from, dt_to))
    return _chat_daily(_of(rows, ids), F.col("content").contains(C.CUSTOMER_SENT_MARKER), day_col, by)


def contact_days(
    src,
    ids: DataFrame | None,
    phones: DataFrame,
    dt_from: str,
    dt_to: str,
    order_snapshot: str,
    order_created_from: dt.date,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """The four channels' daily records in one table: (cust_id, comm_date, channel_id, metrics...), split further ``by`` columns."""
    classes = call_order_classes(src.tour_orders, src.route_products, order_snapshot, order_created_from)
    parts = [
        (C.CHANNEL_PHONE, call_daily(src.phone_calls, phones, classes, dt_from, dt_to, "comm_date", by)),
        (C.CHANNEL_ROBOT, robot_daily(src.robot_calls, ids, dt_from, dt_to, "comm_date", by)),
        (C.CHANNEL_WORKCHAT, workchat_daily(src.chat_messages, ids, dt_from, dt_to, "comm_date", by)),
        (C.CHANNEL_SERVICECHAT, servicechat_daily(src.chat_messages, ids, dt_from, dt_to, "comm_date", by)),
    ]
    out = None
    for cid, df in parts:
        df = df.select("cust_id", "comm_date", F.lit(cid).alias("channel_id"), *DAILY_COLS, *by)
        out = df if out is None else out.unionByName(df)
    return out


def communication_detail(spine: DataFrame, days: DataFrame, lookback: int = 15) -> DataFrame:
    """Per order, each daily contact record of its customer, flagged when in [d-15, d-1].

    Daily records per customer are bounded by days x channels, so pairing each order with its
    customer's records grows linearly with the orders.
    """
    in_window = F.col("comm_date").between(F.date_sub("order_date", lookback), F.date_sub("order_date", 1))
    return spine.join(days, "cust_id", "left").select(
        *spine.columns,
        "comm_date",
        F.when(in_window, 1).otherwise(0).alias("comm_flag"),
        "channel_id",
        *DAILY_COLS,
    )


METRIC_COLS = (
    "comm_flag",
    "first_create_time",
    "comm_days",
    "comm_freq",
    "comm_freq_daily_avg",
    "call_pct",
    "robot_pct",
    "officewx_pct",
    "chat_pct",
    "channels_cnt",
    "comm_time",
    "comm_time_daily_avg",
    "calls_freq",
    "calls_freq_daily_avg",
    "active_calls_freq",
    "active_calls_pct",
    "chats_freq",
    "chats_freq_daily_avg",
    "active_chats_freq",
    "active_chats_pct",
    "vac_mention_num",
    "single_mention_num",
)


def contact_metrics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """21 contact metrics per key over daily records that lie inside the window.

    A record is one channel on one day; frequencies count records, calls and chats sum messages.
    Ratios with a zero denominator are 0.
    """
    ch = F.col("channel_id")
    calls = ch.isin(C.CHANNEL_PHONE, C.CHANNEL_ROBOT)
    chats = ch.isin(C.CHANNEL_WORKCHAT, C.CHANNEL_SERVICECHAT)
    n = F.count(F.lit(1))
    days = n_distinct("comm_date")
    call_num = F.sum(F.when(calls, F.col("comm_num")).otherwise(0))
    chat_num = F.sum(F.when(chats, F.col("comm_num")).otherwise(0))
    call_active = F.sum(F.when(calls, F.col("active_comm_num")).otherwise(0))
    chat_active = F.sum(F.when(chats, F.col("active_comm_num")).otherwise(0))
    return rows.groupBy(*keys).agg(
        F.min("comm_date").alias("first_create_time"),
        days.alias("comm_days"),
        n.alias("comm_freq"),
        ratio4(n, days).alias("comm_freq_daily_avg"),
        ratio4(count_if(ch == C.CHANNEL_PHONE), n).alias("call_pct"),
        ratio4(count_if(ch == C.CHANNEL_ROBOT), n).alias("robot_pct"),
        ratio4(count_if(ch == C.CHANNEL_WORKCHAT), n).alias("officewx_pct"),
        ratio4(count_if(ch == C.CHANNEL_SERVICECHAT), n).alias("chat_pct"),
        n_distinct("channel_id").alias("channels_cnt"),
        F.sum("comm_duration").alias("comm_time"),
        ratio4(F.sum("comm_duration"), days).alias("comm_time_daily_avg"),
        call_num.alias("calls_freq"),
        ratio4(call_num, n_distinct(F.when(calls, F.col("comm_date")))).alias("calls_freq_daily_avg"),
        call_active.alias("active_calls_freq"),
        ratio4(call_active, call_num).alias("active_calls_pct"),
        chat_num.alias("chats_freq"),
        ratio4(chat_num, n_distinct(F.when(chats, F.col("comm_date")))).alias("chats_freq_daily_avg"),
        chat_active.alias("active_chats_freq"),
        ratio4(chat_active, chat_num).alias("active_chats_pct"),
        F.sum("vac_mention_num").alias("vac_mention_num"),
        F.sum("single_mention_num").alias("single_mention_num"),
    )


def fill_contact(spine: DataFrame, metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Attach contact metrics to every spine row; everything but the first contact day is 0-filled."""
    joined = spine.join(metrics, keys, "left")
    out = [F.col(c) for c in spine.columns]
    out.append(F.when(F.col("comm_days") > 0, 1).otherwise(0).alias("comm_flag"))
    out.append(F.col("first_create_time"))
    for c in METRIC_COLS[2:]:
        is_ratio = c.endswith("_avg") or c.endswith("_pct")
        zero = F.lit(0.0) if is_ratio else F.lit(0)
        out.append(F.coalesce(F.col(c), zero).cast("double" if is_ratio else "bigint").alias(c))
    return joined.select(*out)


def communication_metrics(spine: DataFrame, days: DataFrame, lookback: int = 15) -> DataFrame:
    """Per order: the 21 contact metrics over the look-back window before its order date."""
    # Metrics depend on (customer, order date) only; a customer's orders of one day share them.
    keys = spine.select("cust_id", "order_date").distinct()
    rows = window_days(keys, "order_date", -lookback, -1, out="comm_date").join(days, ["cust_id", "comm_date"])
    return fill_contact(spine, contact_metrics(rows, ["cust_id", "order_date"]), ["cust_id", "order_date"])


def first_contact(spine: DataFrame, days: DataFrame, lookback: int = 15) -> DataFrame:
    """Per order, the earliest day in [d-15, d-1] with any contact record."""
    keyed = spine.select("cust_id", "order_id", "order_date")
    keys = keyed.select("cust_id", "order_date").distinct()
    present = days.select("cust_id", "comm_date").distinct()
    rows = window_days(keys, "order_date", -lookback, -1, out="comm_date").join(present, ["cust_id", "comm_date"])
    first = rows.groupBy("cust_id", "order_date").agg(F.min("comm_date").alias("first_contact"))
    return keyed.join(first, ["cust_id", "order_date"]).select("order_id", "first_contact")
