"""Visits of customers, what they led to, and products that the same customers look at.

Views are first summed by customer and time slot. A slot is as long as the pause that ends a visit, so all views of one slot
belong to one visit, and even a customer with very many views has only as many slots as the time they span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey.functions.columns import visitor_id
from journey.operators.orders import executed, latest_orders, main_direct_sale


def _slot(time: Column, minutes: int) -> Column:
    """Number of the time slot of ``minutes`` length that holds a time."""
    of_day = F.hour(time) * 60 + F.minute(time)
    return F.floor((F.datediff(F.to_date(time), F.lit(dt.date(1970, 1, 1))).cast("long") * 1440 + of_day) / minutes)


def viewed_slots(page_views: DataFrame, pause: int = 30) -> DataFrame:
    """``cust_id, slot, product_id, views, first_time, last_time``: distinct views of members by time slot and product."""
    views = page_views.select(
        visitor_id(F.col("vt_mapuid")).alias("cust_id"), "operate_time", "product_id", "residence_time", "visitor_trace", "platform"
    )
    return (
        views.where(F.col("cust_id").isNotNull())
        .distinct()
        .groupBy("cust_id", _slot(F.col("operate_time"), pause).alias("slot"), "product_id")
        .agg(F.count(F.lit(1)).alias("views"), F.min("operate_time").alias("first_time"), F.max("operate_time").alias("last_time"))
    )


def visit_conversion(viewed: DataFrame, tour_orders: DataFrame, pause: int = 30) -> DataFrame:
    """One row per visit: its span, views and products, and the orders placed during it or up to ``pause`` minutes later.

    A visit ends when the next view comes more than ``pause`` minutes later. ``viewed`` comes from ``viewed_slots`` with the same
    pause. An order belongs to at most one visit, as it falls before the next one starts.
    """
    wait = F.expr(f"INTERVAL {int(pause)} MINUTES")
    seen = F.when(F.col("product_id").isNotNull(), F.struct("first_time", "product_id"))
    slots = viewed.groupBy("cust_id", "slot").agg(
        F.sum("views").alias("views"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.min(seen).alias("seen")
    )
    in_time = Window.partitionBy("cust_id").orderBy("slot")
    before = F.lag("last_time").over(in_time)
    slots = slots.withColumn("begins", F.when(before.isNull() | (F.col("first_time") > before + wait), F.col("first_time")))
    slots = slots.withColumn("visit_start", F.last("begins", ignorenulls=True).over(in_time))
    visits = slots.groupBy("cust_id", "visit_start").agg(
        F.max("last_time").alias("visit_end"), F.sum("views").alias("views"), F.min("seen")["product_id"].alias("first_product_id")
    )
    products = (
        viewed.where(F.col("product_id").isNotNull())
        .join(slots.select("cust_id", "slot", "visit_start"), ["cust_id", "slot"])
        .groupBy("cust_id", "visit_start")
        .agg(F.count_distinct("product_id").alias("products"))
    )
    orders = latest_orders(tour_orders).where(main_direct_sale()).select("cust_id", "order_id", "create_time", executed().alias("bought"))
    # The last view before an order of the visit lies in the order's own slot or in the one before.
    own = _slot(F.col("create_time"), pause)
    near = (F.col("first_time") <= F.col("create_time")) & (F.col("last_time") + wait >= F.col("create_time"))
    placed = (
        orders.withColumn("slot", F.explode(F.array(own, own - 1)))
        .join(slots.select("cust_id", "slot", "visit_start", "first_time", "last_time"), ["cust_id", "slot"])
        .where(near)
        .groupBy("cust_id", "visit_start")
        .agg(F.count_distinct("order_id").alias("orders"), F.count_distinct(F.when(F.col("bought"), F.col("order_id"))).alias("buys"))
    )
    keys = ["cust_id", "visit_start"]
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return visits.join(products, keys, "left").join(placed, keys, "left").select(
        *keys, "visit_end", "views", count("products"), "first_product_id", count("orders"), count("buys")
    )


def also_viewed(page_views: DataFrame, route_products: DataFrame, most: int = 10) -> DataFrame:
    """Per product, the ``most`` other products with the largest share of common viewers among the viewers of either.

    A customer counts once per product, so the pairs of one customer are bounded by the product list, however many views there are.
    They are summed within each task before the shuffle. Ties go to more common viewers, then to the smaller product id.
    """
    listed = route_products.select(F.col("route_id").alias("product_id")).distinct()
    views = page_views.select(visitor_id(F.col("vt_mapuid")).alias("cust_id"), "product_id").where("cust_id is not null and product_id is not null")
    viewed = views.distinct().join(listed, "product_id", "left_semi")
    baskets = viewed.groupBy("cust_id").agg(F.sort_array(F.collect_list("product_id")).alias("products")).where(F.size("products") > 1)
    # First by the smaller product, then by the larger: no row ever holds all pairs of a customer.
    ahead = baskets.select("products", F.posexplode("products").alias("at", "a"))
    ahead = ahead.select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
    common = ahead.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_viewers"))
    viewers = viewed.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    of = lambda side: viewers.select(F.col("product_id").alias(side), F.col("n").alias(f"n_{side}"))
    either = F.col("n_a") + F.col("n_b") - F.col("common_viewers")
    pairs = common.join(of("a"), "a").join(of("b"), "b").withColumn("similarity", F.col("common_viewers") / either)
    both = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    pairs = pairs.select(both.alias("p"), "common_viewers", "similarity")
    pairs = pairs.select(F.col("p.x").alias("route_id"), F.col("p.y").alias("other_route_id"), "common_viewers", "similarity")
    best = Window.partitionBy("route_id").orderBy(F.desc("similarity"), F.desc("common_viewers"), "other_route_id")
    ranked = pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
    return ranked.select("route_id", "position", "other_route_id", "common_viewers", "similarity")
