"""Hand-made rows for the edges: id parsing, window boundaries, binning, statistics, split, merges."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from journey.functions.columns import contains_any, phone_key, visitor_id
from journey.operators import explore, orders
from journey.operators.snapshots import merge_snapshots
from journey.plans import model as M
from journey.sources import ingest
from journey.streaming.views import run_daily_views

D = dt.date


def test_visitor_id_keeps_members_only(spark):
    raw = [(" 12 ",), ("guest",), ("",), (None,), ("0",), ("1000000001",), ("1000000002",), ("12a",), ("007",)]
    got = [r[0] for r in spark.createDataFrame(raw, "v string").select(visitor_id(F.col("v"))).collect()]
    assert got == [12, None, None, None, None, 1000000001, None, None, 7]


def test_phone_key_keeps_last_eleven(spark):
    # Made-up numbers for the test.
    raw = [("8613800001111",), ("+8613800001111",), ("13800001111",), ("123",), (None,)]
    got = [r[0] for r in spark.createDataFrame(raw, "p string").select(phone_key(F.col("p"))).collect()]
    assert got == ["13800001111", "13800001111", "13800001111", "123", None]


def test_keywords_exact_substring(spark):
    rows = [("去跟团游",), ("AIRPORT",), (None,), ("机票",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(contains_any(F.col("t"), ("团", "机票"))).collect()]
    assert got == [True, False, False, True]


def _base(spark, rows):
    schema = "cust_id bigint, order_id bigint, executed_date date, executed_flag int, order_date date, complaint_time timestamp"
    return spark.createDataFrame(rows, schema)


def test_history_window_bounds(spark):
    d = D(2023, 7, 20)

    def at(k):
        return d + dt.timedelta(days=k)

    rows = [
        (1, 100, None, 0, d, dt.datetime(2023, 7, 20, 10, 0)),
        (1, 101, at(-16), 1, at(-16), None),
        (1, 102, at(-15), 1, at(-15), None),
        (1, 103, at(-1), 1, at(-1), dt.datetime(2023, 7, 5, 0, 30)),
        (1, 104, at(0), 1, at(0), dt.datetime(2023, 7, 4, 23, 59)),
        (2, 200, None, 0, d, None),
    ]
    hist = {r["order_id"]: r for r in orders.order_history(_base(spark, rows)).collect()}
    assert hist[100]["executed_orders_count"] == 2
    assert hist[100]["complaint_orders_count"] == 2
    assert hist[200]["executed_orders_count"] == 0 and hist[200]["complaint_orders_count"] == 0


def test_histogram_matches_brute_force(spark):
    random.seed(1)
    vals = [float(random.randint(0, 37)) for _ in range(300)] + [None] * 5
    df = spark.createDataFrame([(v, 5.0) for v in vals], "x double, c double")
    hist = {(r["variable"], r["bin"]): r for r in explore.histogram(df, ("x", "c")).collect()}
    xs = [v for v in vals if v is not None]
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / 10
    for b in range(1, 11):
        lower, upper = lo + (b - 1) * w, lo + b * w
        want = sum(1 for v in xs if lower <= v < upper or (b == 10 and v == hi))
        assert hist[("x", b)]["n"] == want
    assert hist[("c", 1)]["n"] == len(vals) and ("c", 2) not in hist


def test_binned_scatter_counts_sum_to_rows(spark):
    rows = [(float(i % 7), float(i % 5), float(i)) for i in range(100)] + [(None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = explore.binned_scatter(df, (("a", "b"), ("b", "c"))).collect()
    assert sum(r["n"] for r in out if r["x_var"] == "a") == 100
    assert sum(r["n"] for r in out if r["x_var"] == "b") == 101


def test_holdout_split_exact_and_stable(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "order_id")
    a = {r["order_id"]: r["in_test"] for r in M.holdout_split(df).collect()}
    b = {r["order_id"]: r["in_test"] for r in M.holdout_split(df.repartition(7)).collect()}
    assert a == b and sum(a.values()) == 200
    small = spark.range(1, 4).withColumnRenamed("id", "order_id")
    flags = [r["in_test"] for r in M.holdout_split(small).collect()]
    assert sum(flags) == 1


def test_auc_score_brute_force(spark):
    random.seed(3)
    rows = [(random.choice([0, 1]), round(random.random(), 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "y int, probability double")
    got = M.auc_score(df).first()["auc"]
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-9


def test_threshold_sweep_recall_never_rises(spark):
    rows = [(i % 2, (i % 10) / 10) for i in range(100)]
    out = M.threshold_sweep(spark.createDataFrame(rows, "y int, probability double")).orderBy("threshold").collect()
    assert len(out) == 19
    recalls = [r["recall"] for r in out]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


SNAP_SCHEMA = (
    "order_id bigint, cust_id bigint, route_id bigint, book_city string, create_time timestamp, sign_date date, "
    "cancel_flag int, sign_flag int, cancel_sign_flag int, valid_flag int, is_sub int, distribution_flag int, "
    "star_level int, complaint_flag int, complaint_time timestamp, dt string"
)


def _snap(spark, rows):
    t = dt.datetime(2023, 7, 1)
    full = [(o, 1, 1, "x", t, None, 0, s, 0, 1, 0, 0, 1, 0, None, d) for o, s, d in rows]
    return spark.createDataFrame(full, SNAP_SCHEMA)


def test_snapshot_merge_is_idempotent(spark, scratch):
    first = _snap(spark, [(1, 0, "20230731"), (2, 0, "20230731"), (2, 0, "20230731")])
    second = _snap(spark, [(2, 1, "20230810"), (3, 1, "20230810")])
    state = {r["order_id"]: (r["sign_flag"], r["dt"]) for r in merge_snapshots(spark, first.unionByName(second), scratch).collect()}
    assert state == {1: (0, "20230731"), 2: (1, "20230810"), 3: (1, "20230810")}
    again = merge_snapshots(spark, first, scratch)
    assert {r["order_id"]: (r["sign_flag"], r["dt"]) for r in again.collect()} == state


def test_ingest_loses_no_row(spark, scratch):
    t = dt.datetime(2023, 7, 1, 9)
    rows = [
        (" 5 ", t, 10, 30, "a", "app", "20230701"),
        (" 5 ", t, 10, 30, "a", "app", "20230701"),
        ("guest", t, 10, 30, "b", "web", "20230701"),
        ("6", None, 10, 30, "c", "web", "20230701"),
        ("7", t, None, 30, "d", "web", "20230702"),
        ("8", t, 11, -1, "e", "app", "20230702"),
        ("9", t, 11, 90000, "f", "app", "20230702"),
        ("10", t, 11, None, "g", "app", "20230702"),
    ]
    raw = f"{scratch}/raw"
    spark.createDataFrame(rows, ingest.PAGE_VIEW_SCHEMA).write.parquet(raw)
    clean = ingest.ingest_page_views(spark, raw, f"{scratch}/clean", f"{scratch}/q")
    assert [(r["cust_id"], r["dt"]) for r in clean.collect()] == [(5, "20230701")]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == ["operate_time", "product_id", "residence_time", "residence_time", "residence_time", "visitor"]
    again = ingest.ingest_page_views(spark, raw, f"{scratch}/clean", f"{scratch}/q", days=["20230702"])
    assert again.count() == 0 and spark.read.parquet(f"{scratch}/clean").count() == 1


def test_stream_restart_does_not_double_count(spark, scratch):
    base = dt.datetime(2023, 7, 1, 8)
    rows = []
    for day in range(6):
        dts = (base + dt.timedelta(days=day)).strftime("%Y%m%d")
        for k in range(4):
            rows.append((str(1 + k % 2), base + dt.timedelta(days=day, minutes=k), 100 + k % 3, 10 * k, f"t{k}", "app", dts))
        # A late row, stored two partitions after its view day, and an exact repeat of the first row.
        rows.append(("1", base + dt.timedelta(days=max(day - 2, 0)), 999, None, "late", "web", dts))
        rows.append(rows[-5])
    feed = f"{scratch}/feed"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    by_dt = sorted({r[-1] for r in rows})
    for d in by_dt[:3]:
        spark.createDataFrame([r for r in rows if r[-1] == d], ingest.PAGE_VIEW_SCHEMA).coalesce(1).write.parquet(f"{feed}/dt={d}")
    run_daily_views(spark, feed, out, ckpt)
    for d in by_dt[3:]:
        spark.createDataFrame([r for r in rows if r[-1] == d], ingest.PAGE_VIEW_SCHEMA).coalesce(1).write.parquet(f"{feed}/dt={d}")
    got = {(r["cust_id"], r["view_date"]): (r["views"], r["view_seconds"], r["products"]) for r in run_daily_views(spark, feed, out, ckpt).collect()}
    want = {}
    for r in set(rows):
        key = (int(r[0]), r[1].date())
        want.setdefault(key, []).append(r)
    expect = {}
    for k, rs in want.items():
        secs = [x[3] for x in rs if x[3] is not None]
        expect[k] = (len(rs), sum(secs) if secs else None, len({x[2] for x in rs}))
    assert got == expect


@pytest.mark.parametrize("parts", [1, 7])
def test_same_result_under_partitioning(spark, data_dir, parts):
    from journey.jobs import training

    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        rows = sorted(tuple(r) for r in training.browse_metrics(spark, f"{data_dir}/sf0.001").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert rows == sorted(tuple(r) for r in training.browse_metrics(spark, f"{data_dir}/sf0.001").collect())


def test_exact_mean_rounds_once(spark):
    from fractions import Fraction

    from pyspark.sql import functions as F

    from journey.functions.columns import exact_mean4

    rows = [("1.000050", 2), ("0.333350", 1), ("114911.329000", 58), ("3.000000", 0), ("7.000001", 3), (None, 2)]
    df = spark.createDataFrame(rows, "t string, n long").select(F.col("t").cast("decimal(32,6)").alias("t"), "n")
    got = [r["m"] for r in df.select(exact_mean4(F.col("t"), F.col("n")).alias("m")).collect()]
    for (t, n), m in zip(rows, got):
        if t is None or n == 0:
            assert m is None
        else:
            exact = Fraction(t) / n
            assert m == float(int(exact * 10000 + Fraction(1, 2)) / Fraction(10000))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contact_window_equals_flagged_detail(spark, data_dir, folder):
    """The day-expanded look-back join gives what filtering the all-pairs detail table gives."""
    from journey.operators import communication as CM
    from journey.plans.training import TrainingRun
    from journey.sources.tables import Sources

    run = TrainingRun(Sources(spark, f"{data_dir}/{folder}"), reuse=False)
    detail = run.communication_detail().where(F.col("comm_flag") == 1).drop("comm_flag")
    naive = CM.fill_contact(run.spine, CM.contact_metrics(detail, ["order_id"]), ["order_id"])
    fast = run.contact
    cols = fast.columns
    a = sorted(tuple(r) for r in fast.select(*cols).collect())
    b = sorted(tuple(r) for r in naive.select(*cols).collect())
    assert len(a) == run.spine.count()
    assert a == b
