"""Orders and the product dimension: the training spine and the per-order history.

The spine is ``order_base``: one row per qualifying order with its conversion date and class. The
15-day history of each order is computed by expanding the order into its window days and joining
per-(customer, day) counts on both keys, so no order is ever paired with a customer's whole history
and a very active customer is spread over many join keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.sources.tables import Sources, joined_by_key


def product_class(one_type, class_name):
    """Class of a product row: a ticket always counts as a single resource."""
    return F.when(one_type == C.TICKET, F.lit(C.SINGLE_RESOURCE)).otherwise(class_name)


def route_dim_dedupe(route_products: DataFrame) -> DataFrame:
    """One row per (route_id, book_city): smallest class, smallest non-null price, source rows."""
    return route_products.groupBy("route_id", "book_city").agg(
        F.min(product_class(F.col("one_producttype_name"), F.col("producttype_class_name"))).alias("class"),
        F.min("lowest_price").alias("lowest_price"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def route_pair_class(route_products: DataFrame) -> DataFrame:
    """(route_id, book_city, producttype_class_name): the class of a booked route and city."""
    return route_dim_dedupe(route_products).select(
        "route_id", "book_city", F.col("class").alias("producttype_class_name")
    )


def route_by_product(route_products: DataFrame) -> DataFrame:
    """One row per route id, as a viewed product: smallest class and smallest price over its cities."""
    return route_products.groupBy(F.col("route_id").alias("product_id")).agg(
        F.min("lowest_price").alias("lowest_price"),
        F.min(product_class(F.col("one_producttype_name"), F.col("producttype_class_name"))).alias(
            "producttype_class_name"
        ),
    )


def executed():
    """Signed and not cancelled; null flags do not count."""
    return F.coalesce(
        (F.col("cancel_flag") == 0) & (F.col("sign_flag") == 1) & (F.col("cancel_sign_flag") == 0), F.lit(False)
    )


def main_direct_sale():
    """Valid main orders, not parts of one, that were sold directly."""
    return (F.col("valid_flag") == 1) & (F.col("is_sub") == 0) & F.col("distribution_flag").isin(*C.DIRECT_SALES)


def qualifying(create_from: dt.date, create_to: dt.date | None = None):
    """Valid direct-sale main orders created in [create_from, create_to)."""
    cond = (F.col("create_time") >= F.lit(dt.datetime.combine(create_from, dt.time()))) & main_direct_sale()
    if create_to is not None:
        cond = cond & (F.col("create_time") < F.lit(dt.datetime.combine(create_to, dt.time())))
    return cond


def snapshot(tour_orders: DataFrame, dt_value: str) -> DataFrame:
    """One day snapshot of the orders, one row per order id (exact copies collapse)."""
    return tour_orders.where(F.col("dt") == dt_value).dropDuplicates(["order_id"])


def latest_orders(tour_orders: DataFrame) -> DataFrame:
    """Each order once, as its newest snapshot holds it."""
    newest = F.max_by(F.struct(*tour_orders.columns), "dt").alias("row")
    return tour_orders.groupBy("order_id").agg(newest).select("row.*")


def order_base(src: Sources, cfg: C.TrainingConfig = C.TrainingConfig()) -> DataFrame:
    """Qualifying July orders of registered customers with conversion date, flag and class."""
    orders = snapshot(src.tour_orders.where(qualifying(cfg.order_start)), cfg.snapshot)
    orders = orders.join(src.cust_attrs.select("cust_id"), "cust_id", "left_semi")
    classes = route_pair_class(src.route_products)
    o = orders.join(classes, ["route_id", "book_city"], "left")
    is_exec = executed()
    cls = F.col("producttype_class_name")
    executed_date = F.when(is_exec, F.col("sign_date"))
    return o.select(
        "cust_id",
        "order_id",
        "create_time",
        executed_date.alias("executed_date"),
        F.when(is_exec & (cls == C.VACATION), 1)
        .when(is_exec & (cls == C.SINGLE_RESOURCE), 2)
        .otherwise(0)
        .alias("executed_flag"),
        F.coalesce(executed_date, F.to_date("create_time")).alias("order_date"),
        "route_id",
        "producttype_class_name",
        "star_level",
        "complaint_flag",
        "complaint_time",
    )


def cohort_ids(base: DataFrame) -> DataFrame:
    """Distinct customers of the spine: the semi-join filter of every later training step."""
    return base.select("cust_id").distinct()


def window_days(spine: DataFrame, date_col: str, first: int, last: int, out: str = "day") -> DataFrame:
    """Expand each spine row into the days ``date_col + first .. date_col + last`` (inclusive)."""
    offsets = F.sequence(F.lit(first), F.lit(last))
    return spine.withColumn(out, F.explode(F.transform(offsets, lambda k: F.date_add(F.col(date_col), k))))


def order_history(base: DataFrame, lookback: int = 15) -> DataFrame:
    """Per order: the customer's converted orders in [d-15, d-1] and complained orders in [d-15, d]."""
    signed = (
        base.where(F.col("executed_date").isNotNull())
        .groupBy("cust_id", F.col("executed_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_exec"))
    )
    complained = (
        base.where(F.col("complaint_time").isNotNull())
        .groupBy("cust_id", F.to_date("complaint_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_compl"))
    )
    # The window depends on (customer, order date) only: count once per such key, however many
    # orders a customer placed that day.
    keys = base.select("cust_id", "order_date").distinct()
    exec_counts = (
        window_days(keys, "order_date", -lookback, -1)
        .join(signed, ["cust_id", "day"])
        .groupBy("cust_id", "order_date")
        .agg(F.sum("n_exec").alias("executed_orders_count"))
    )
    compl_counts = (
        window_days(keys, "order_date", -lookback, 0)
        .join(complained, ["cust_id", "day"])
        .groupBy("cust_id", "order_date")
        .agg(F.sum("n_compl").alias("complaint_orders_count"))
    )
    return (
        base.select("cust_id", "order_id", "executed_date", "executed_flag", "order_date")
        .join(exec_counts, ["cust_id", "order_date"], "left")
        .join(joined_by_key(compl_counts), ["cust_id", "order_date"], "left")
        .select(
            "cust_id",
            "order_id",
            "executed_date",
            "executed_flag",
            "order_date",
            F.coalesce("executed_orders_count", F.lit(0)).cast("bigint").alias("executed_orders_count"),
            F.coalesce("complaint_orders_count", F.lit(0)).cast("bigint").alias("complaint_orders_count"),
        )
    )


def table_profile(tour_orders: DataFrame) -> DataFrame:
    """Rows, distinct customers and distinct orders of each snapshot: the volume check of a run."""
    return tour_orders.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("cust_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Non-null and null counts of every column in one pass, as long rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{i}").alias("non_null")) for i, c in enumerate(df.columns)
    ]
    return wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.non_null").alias("non_null"),
        (F.col("rows") - F.col("e.non_null")).alias("nulls"),
        "rows",
    )


__all__ = [
    "cohort_ids",
    "executed",
    "latest_orders",
    "main_direct_sale",
    "order_base",
    "order_history",
    "profile_nulls",
    "qualifying",
    "route_by_product",
    "route_dim_dedupe",
    "route_pair_class",
    "snapshot",
    "table_profile",
    "window_days",
]
