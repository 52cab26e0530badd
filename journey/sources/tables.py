"""Warehouse tables as DataFrames.

``Sources`` reads each table lazily from a folder of parquet files named ``<table>.parquet``; the
``dt`` column is the warehouse day partition, so ``where(dt == ...)`` prunes to one day when the
table is stored partitioned and is pushed to the parquet scan otherwise.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tour_orders",
    "cust_attrs",
    "profile_features",
    "access_channels",
    "route_products",
    "city_keys",
    "page_views",
    "coupon_claims",
    "phone_calls",
    "robot_calls",
    "chat_messages",
    "outbound_effect",
)


#: Tables that are only ever joined by customer or phone number.
BY_CUSTOMER = ("cust_attrs", "profile_features", "access_channels", "coupon_claims", "phone_calls", "robot_calls", "chat_messages")


def joined_by_key(rows: DataFrame) -> DataFrame:
    """Rows that grow with the customers, to be joined by sorting both sides by key.

    Files hold ids and dates so densely that Spark takes millions of such rows for a small table. It would then copy them to
    every executor through its driver, whose memory they can exceed. The next join of the rows heeds this; joins after it
    are planned as usual.
    """
    return rows.hint("merge")


class Sources:
    """Lazy handles on the warehouse tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        rows = self.spark.read.format(self.fmt).load(self.path(name))
        return joined_by_key(rows) if name in BY_CUSTOMER else rows

    @cached_property
    def tour_orders(self) -> DataFrame:
        return self.table("tour_orders")

    @cached_property
    def cust_attrs(self) -> DataFrame:
        return self.table("cust_attrs")

    @cached_property
    def profile_features(self) -> DataFrame:
        return self.table("profile_features")

    @cached_property
    def access_channels(self) -> DataFrame:
        return self.table("access_channels")

    @cached_property
    def route_products(self) -> DataFrame:
        return self.table("route_products")

    @cached_property
    def city_keys(self) -> DataFrame:
        return self.table("city_keys")

    @cached_property
    def page_views(self) -> DataFrame:
        return self.table("page_views")

    @cached_property
    def coupon_claims(self) -> DataFrame:
        return self.table("coupon_claims")

    @cached_property
    def phone_calls(self) -> DataFrame:
        return self.table("phone_calls")

    @cached_property
    def robot_calls(self) -> DataFrame:
        return self.table("robot_calls")

    @cached_property
    def chat_messages(self) -> DataFrame:
        return self.table("chat_messages")

    @cached_property
    def outbound_effect(self) -> DataFrame:
        return self.table("outbound_effect")
