"""Removal of everything about customers who are no longer registered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import key_or_spread, member_id, phone_key, visitor_id

#: The column that holds the customer, by table.
CUSTOMER_COLS = {
    "tour_orders": "cust_id",
    "profile_features": "user_id",
    "access_channels": "user_id",
    "page_views": "vt_mapuid",
    "coupon_claims": "cust_id",
    "robot_calls": "cust_id",
    "chat_messages": "cust_id",
    "outbound_effect": "cust_id",
}


def _customer(table: str):
    column = F.col(CUSTOMER_COLS[table])
    return visitor_id(column) if table == "page_views" else member_id(column)


def deregistered(src) -> DataFrame:
    """Distinct member ids in any table that the customer table doesn't list."""
    ids = [src.table(t).select(_customer(t).alias("cust_id")).distinct() for t in CUSTOMER_COLS]
    return reduce(DataFrame.union, ids).where("cust_id is not null").distinct().join(src.cust_attrs, "cust_id", "left_anti")


def purge_deregistered(src, gone: DataFrame, out: str) -> DataFrame:
    """Writes each table without rows of the customers in ``gone`` to ``out``, and returns how many rows went from each.

    Calls go with the number of a customer who is gone, unless a registered one shares it, and with a removed order. ``out`` is a new
    folder that can be read like the source. Rows that stay are unchanged, repeated ones included. The source isn't touched.
    """
    spark = src.spark
    orders = src.tour_orders.join(gone, "cust_id", "left_semi").select("order_id").distinct()
    phones = src.profile_features.where((F.col("three_class_name") == C.ATTR_PHONE) & F.col("feature_value").isNotNull())
    phones = phones.select(F.col("user_id").alias("cust_id"), F.col("feature_value").alias("number"))
    shared = phones.join(src.cust_attrs, "cust_id", "left_semi").select("number")
    numbers = phones.join(gone, "cust_id", "left_semi").select("number").distinct().join(shared, "number", "left_anti")

    def without(rows: DataFrame, key, removed: DataFrame) -> DataFrame:
        removed = removed.toDF("_key")
        return rows.withColumn("_key", key).join(removed, "_key", "left_anti").select(*rows.columns)

    kept = {t: without(src.table(t), key_or_spread(_customer(t), *src.table(t).columns[1:3]), gone) for t in CUSTOMER_COLS}
    calls = without(src.phone_calls, phone_key(F.col("cust_tel_no")), numbers)
    kept["phone_calls"] = without(calls, key_or_spread(F.col("order_id"), "cust_tel_no", "status_start_time"), orders)
    counts = []
    for table, rows in kept.items():
        path = f"{out}/{table}.{src.fmt}"
        rows.write.format(src.fmt).save(path)
        size = lambda df, sign, name=table: df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n"), F.lit(sign).alias("side"))
        counts += [size(src.table(table), 1), size(spark.read.schema(rows.schema).format(src.fmt).load(path), -1)]
    before = F.sum(F.when(F.col("side") == 1, F.col("n")).otherwise(0))
    return reduce(DataFrame.union, counts).groupBy("table_name").agg(before.alias("rows_before"), F.sum(F.col("n") * F.col("side")).alias("rows_removed"))
