"""Rows that grow with the customers are joined by key and never copied whole to every executor."""

import datetime as dt

import pytest

from journey.operators.attribution import route_view_funnel
from journey.operators.browsing import distinct_views
from journey.plans.training import TrainingRun
from journey.sources.tables import Sources

DAY = dt.datetime(2023, 7, 20, 9)
#: Two customers, one of whom viewed a page and claimed a coupon before ordering.
ROWS = {
    "tour_orders": ("order_id long, cust_id long, route_id long, book_city string, create_time timestamp_ntz, sign_date date, cancel_flag int, "
                    "sign_flag int, cancel_sign_flag int, valid_flag int, is_sub int, distribution_flag int, star_level int, complaint_flag int, "
                    "complaint_time timestamp_ntz, dt string",
                    [(i, i, 1, "A", DAY, None, 0, 0, 0, 1, 0, 0, 1, 0, None, "20230731") for i in (1, 2)]),
    "cust_attrs": ("cust_id long", [(1,), (2,)]),
    "route_products": ("route_id long, book_city string, one_producttype_name string, producttype_class_name string, lowest_price double",
                       [(1, "A", "x", "c", 5.0)]),
    "page_views": ("vt_mapuid string, operate_time timestamp_ntz, product_id long, residence_time long, visitor_trace string, platform string, dt string",
                   [("1", dt.datetime(2023, 7, 19), 1, 30, "t", "app", "20230719")]),
    "coupon_claims": ("cust_id long, collect_coupons_status int, operate_time timestamp_ntz", [(1, 1, dt.datetime(2023, 7, 19))]),
}


@pytest.mark.parametrize(("step", "column", "counts"), [("history", "executed_orders_count", [0, 0]), ("browse", "pv", [1, 0])])
def test_orders_meet_records_by_key(spark, scratch, step, column, counts):
    for name, (schema, rows) in ROWS.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    found = getattr(TrainingRun(Sources(spark, scratch)), step)
    assert [r[column] for r in found.orderBy("order_id").collect()] == counts
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # Only products, which don't grow with the customers, may be copied.
    copied = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert "SortMergeJoin" in plan and all("[product_id" in line for line in copied), copied


def test_views_stay_dealt_out_to_all_tasks(spark):
    views = spark.createDataFrame([(str(1 + i % 50), DAY, i % 50, 5, "t", "app", "20230720") for i in range(100)], ROWS["page_views"][0])
    found = distinct_views(views)
    assert found.count() == 50
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_an_order_follows_views_of_the_days_before_it_only(spark):
    day = lambda d: dt.date(2023, 7, d)
    viewed = [(1, 7, day(1)), (2, 7, day(1)), (3, 7, day(20)), (4, 7, day(1)), (4, 7, day(16))]
    views = spark.createDataFrame(viewed, "cust_id long, product_id long, operate_date date")
    placed = lambda i, cust, d, signed: (i, cust, 7, "A", dt.datetime(2023, 7, d, 9), None, 0, signed, 0, 1, 0, 0, 1, 0, None, "20230731")
    orders = [placed(1, 1, 16, 1), placed(2, 2, 17, 1), placed(3, 3, 19, 1), placed(4, 4, 16, 0), placed(5, 4, 30, 0)]
    found = route_view_funnel(views, spark.createDataFrame(orders, ROWS["tour_orders"][0]), spark.createDataFrame([(c,) for c in range(1, 5)], "cust_id long"))
    assert [tuple(r)[:4] for r in found.collect()] == [(7, 4, 2, 1)]
