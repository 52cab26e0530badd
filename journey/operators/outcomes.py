"""What follows a contact or an order: extra buyers of outbound campaigns, and how long customers take to sign."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey.functions.columns import count_if, visitor_id
from journey.operators.orders import executed, main_direct_sale, route_pair_class, snapshot, window_days


def customer_days(src, snapshot_dt: str, first: dt.date, last: dt.date, lookback: int = 15, follow: int = 14) -> DataFrame:
    """``cust_id, day, activity, bought, called, types``: registered customers on days when anything is known about them.

    ``activity`` counts the days with page views among the ``lookback`` days before, ``bought`` tells of a purchase in the
    ``follow`` days after, and ``types`` lists the campaign models of that day's calls. Customers without a row on a day were
    inactive, not called and bought nothing, so they need not be listed.
    """
    active = src.page_views.select(visitor_id(F.col("vt_mapuid")).alias("cust_id"), F.to_date("operate_time").alias("seen"))
    active = window_days(active.where("cust_id is not null").distinct(), "seen", 1, lookback)
    orders = snapshot(src.tour_orders.where(main_direct_sale() & executed()), snapshot_dt)
    orders = window_days(orders.select("cust_id", F.to_date("create_time").alias("ordered")).distinct(), "ordered", -follow, -1)
    calls = src.outbound_effect.select("cust_id", F.to_date("create_time").alias("day"), "type").distinct()
    zero, none = F.lit(0), F.lit(None).cast("int")
    parts = [
        active.select("cust_id", "day", F.lit(1).alias("active"), zero.alias("bought"), zero.alias("called"), none.alias("type")),
        orders.select("cust_id", "day", zero, F.lit(1), zero, none),
        calls.select("cust_id", "day", zero, zero, F.lit(1), "type"),
    ]
    known = reduce(DataFrame.union, parts).where(F.col("day").between(F.lit(first), F.lit(last)))
    return (
        known.groupBy("cust_id", "day")
        .agg(
            F.sum("active").alias("activity"), F.max("bought").alias("bought"), F.max("called").alias("called"), F.collect_set("type").alias("types")
        )
        .join(src.cust_attrs.select("cust_id"), "cust_id", "left_semi")
    )


def outbound_uplift(days: DataFrame, n_customers: int) -> DataFrame:
    """Per campaign model, buyers among the called customers beyond those expected from equally active ones without a call.

    ``days`` comes from ``customer_days`` and ``n_customers`` is the number of registered customers. Each call is compared with the
    customers who had no call on that day and were active on as many days before it. Calls without such customers are left out.
    """
    quiet = days.where("called = 0").groupBy("day", "activity").agg(F.count(F.lit(1)).alias("n"), F.sum("bought").alias("buyers"))
    unlisted = days.groupBy("day").agg((F.lit(n_customers) - F.count(F.lit(1))).alias("n"))
    unlisted = unlisted.select("day", F.lit(0).cast("long").alias("activity"), "n", F.lit(0).cast("long").alias("buyers"))
    controls = quiet.unionByName(unlisted).groupBy("day", "activity").agg(F.sum("n").alias("n"), F.sum("buyers").alias("buyers")).where("n > 0")
    called = days.where("called = 1").select("day", "activity", "bought", F.explode("types").alias("type"))
    called = called.groupBy("type", "day", "activity").agg(F.count(F.lit(1)).alias("calls"), F.sum("bought").alias("converted"))
    return (
        called.join(controls, ["day", "activity"])
        .groupBy("type")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("converted").alias("converted"),
            F.sum(F.col("calls") * F.col("buyers") / F.col("n")).alias("expected"),
        )
        .withColumn("uplift", (F.col("converted") - F.col("expected")) / F.col("calls"))
    )


def signing_delay(src, until: dt.date) -> DataFrame:
    """Per product class, the share of orders signed within so many days, with open orders counted only while observed.

    This is the Kaplan-Meier estimate: an order that is still open after five days says nothing about the sixth. A cancelled order
    stays open. Signed orders without a date are left out. ``until`` is the day of the snapshot, the last one observed.
    """
    orders = snapshot(src.tour_orders.where(main_direct_sale()), until.strftime("%Y%m%d"))
    orders = orders.where(F.to_date("create_time") <= F.lit(until)).join(src.cust_attrs.select("cust_id"), "cust_id", "left_semi")
    orders = orders.join(route_pair_class(src.route_products), ["route_id", "book_city"])
    made, signed = F.to_date("create_time"), executed() & (F.col("sign_date") <= F.lit(until))
    days = F.when(signed, F.greatest(F.datediff("sign_date", made), F.lit(0))).otherwise(F.datediff(F.lit(until), made))
    counts = (
        orders.where(~executed() | F.col("sign_date").isNotNull())
        .select("producttype_class_name", days.alias("delay_days"), F.coalesce(signed, F.lit(False)).alias("is_signed"))
        .groupBy("producttype_class_name", "delay_days")
        .agg(F.count(F.lit(1)).alias("n"), count_if(F.col("is_signed")).alias("signed"))
    )
    # From here on there is one row per class and day.
    by_delay = Window.partitionBy("producttype_class_name").orderBy("delay_days")
    later = by_delay.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.product(1 - F.col("signed") / F.col("at_risk")).over(by_delay)
    return (
        counts.withColumn("at_risk", F.sum("n").over(later))
        .where("signed > 0")
        .select("producttype_class_name", "delay_days", "at_risk", "signed", (1 - left).alias("signed_share"))
    )
