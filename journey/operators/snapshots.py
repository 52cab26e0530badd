"""Keep a current order-state table by merging day snapshots in, with a log of applied days.

All days that are not applied yet are reduced to the newest row of each order and upserted at once: the new
state is these rows plus the earlier state's rows of orders they don't mention (a left-anti join on the key).
Each applied state is written as its own version folder and the applied days are recorded afterwards, so a run that stops mid-way resumes after the last recorded day, and a day at
or before the last recorded one is never applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey.operators.orders import latest_orders
from journey.session import read_if_there


def applied_days(spark: SparkSession, state_dir: str) -> list[str]:
    log = read_if_there(spark, f"{state_dir}/_applied")
    return sorted(r["dt"] for r in log.select("dt").distinct().collect()) if log is not None else []


def current_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    days = applied_days(spark, state_dir)
    return read_if_there(spark, f"{state_dir}/state_dt={days[-1]}") if days else None


def upsert(state: DataFrame | None, snapshot: DataFrame, key: str = "order_id") -> DataFrame:
    """Snapshot rows replace the state's rows of the same key; other state rows stay."""
    snap = snapshot.dropDuplicates([key])
    if state is None:
        return snap
    kept = state.join(snap.select(key), key, "left_anti")
    return snap.unionByName(kept)


def merge_snapshots(spark: SparkSession, tour_orders: DataFrame, state_dir: str) -> DataFrame:
    """Merge all snapshot days newer than the last applied one: each order's newest row, in one pass."""
    state_dir = state_dir.rstrip("/")
    done = applied_days(spark, state_dir)
    pending = tour_orders.where(F.col("dt") > done[-1]) if done else tour_orders
    days = sorted(r["dt"] for r in pending.select("dt").distinct().collect())
    if days:
        upsert(current_state(spark, state_dir), latest_orders(pending)).write.mode("overwrite").parquet(f"{state_dir}/state_dt={days[-1]}")
        spark.createDataFrame([(day,) for day in days], "dt string").write.mode("append").parquet(f"{state_dir}/_applied")
    state = current_state(spark, state_dir)
    return tour_orders.limit(0) if state is None else state.select(*tour_orders.columns)
