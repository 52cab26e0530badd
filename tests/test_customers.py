"""Customer jobs on small hand-made rows, and the laws of those without a fixed result."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from journey.jobs import customers
from journey.operators import purge
from journey.operators.outcomes import signing_delay
from journey.operators.segments import MEASURES, customer_segments
from journey.operators.visits import also_viewed, viewed_slots, visit_conversion
from journey.sources.tables import TABLES, Sources

ORDER = "order_id long, cust_id long, route_id long, book_city string, create_time timestamp_ntz, sign_date date, cancel_flag int, \
sign_flag int, cancel_sign_flag int, valid_flag int, is_sub int, distribution_flag int, dt string"


def orders(spark, *rows):
    """Orders from (id, customer, time, signing date or None)."""
    made = [(i, c, 1, "A", t, s, 0, int(s is not None), 0, 1, 0, 0, "20230810") for i, c, t, s in rows]
    return spark.createDataFrame(made, ORDER)


def test_a_visit_ends_after_a_pause_only(spark):
    at = lambda *a: dt.datetime(2023, 7, *a)
    seen = [at(1, 23, 45), at(2, 0, 15), at(2, 0, 45), at(2, 1, 15, 1), at(2, 9, 0)]
    views = [(" 7 ", t, p, 5, "x", "app") for t, p in zip(seen, [None, 4, 3, None, None], strict=True)]
    pages = spark.createDataFrame([*views, views[1], ("guest", seen[0], 1, 5, "x", "web")], "vt_mapuid string, operate_time timestamp_ntz, product_id long, residence_time long, visitor_trace string, platform string")
    placed = orders(spark, (1, 7, at(2, 1, 15), None), (2, 7, at(2, 1, 15, 1), at(5).date()), (3, 7, at(2, 1, 45, 2), None), (4, 7, at(2, 9, 30), None), (5, 8, at(2, 9), None))
    got = sorted(tuple(r)[1:] for r in visit_conversion(viewed_slots(pages), placed).collect())
    assert got == [(seen[0], seen[2], 3, 2, 4, 1, 0), (seen[3], seen[3], 1, 0, None, 1, 1), (seen[4], seen[4], 1, 0, None, 1, 0)]
    assert visit_conversion(viewed_slots(pages.limit(0)), placed).count() == 0


def test_similar_products_rank_by_share_then_viewers_then_id(spark):
    baskets = {1: [1, 2, 3], 2: [1, 2], 3: [4], 4: [1, 5, 99]}
    pages = spark.createDataFrame([(str(c), p) for c, ps in baskets.items() for p in ps * 2], "vt_mapuid string, product_id long")
    routes = spark.createDataFrame([(p,) for p in (1, 1, 2, 3, 4, 5)], "route_id long")
    got = [tuple(r) for r in also_viewed(pages, routes, 2).orderBy("route_id", "position").collect()]
    assert got == [(1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 2 / 3), (2, 2, 3, 1, 1 / 2), (3, 1, 2, 1, 1 / 2), (3, 2, 1, 1, 1 / 3), (5, 1, 1, 1, 1 / 3)]


def test_open_orders_count_only_while_observed(spark):
    class Src:
        tour_orders = orders(spark, *[(i, 1, dt.datetime(2023, 8, d), s and dt.date(2023, 8, s)) for i, (d, s) in enumerate([(1, 3), (1, 5), (9, None), (2, None), (5, 4)])])
        cust_attrs = spark.createDataFrame([(1,)], "cust_id long")
        route_products = spark.createDataFrame([(1, "A", "x", "c", 1.0)], "route_id long, book_city string, one_producttype_name string, producttype_class_name string, lowest_price double")

    got = [tuple(r)[1:] for r in signing_delay(Src, dt.date(2023, 8, 10)).orderBy("delay_days").collect()]
    assert [r[:3] for r in got] == [(0, 5, 1), (2, 3, 1), (4, 2, 1)]
    assert [r[3] for r in got] == pytest.approx([1 / 5, 1 - 4 / 5 * 2 / 3, 1 - 4 / 5 * 2 / 3 / 2])


def check_segments(rows, most):
    groups, by_counts = defaultdict(list), defaultdict(set)
    for r in rows:
        counts = tuple(r[m] for m in MEASURES)
        groups[r.segment].append(counts)
        by_counts[counts].add(r.segment)
    assert all(len(s) == 1 for s in by_counts.values()) and set(groups) == set(range(1, min(most, len(by_counts)) + 1))
    views = [sum(c[0] for c in groups[s]) / len(groups[s]) for s in sorted(groups)]
    assert views == sorted(views)
    columns = [[math.log1p(r[m]) for r in rows] for m in MEASURES]
    means = [sum(c) / len(c) for c in columns]
    devs = [math.sqrt(sum((x - m) ** 2 for x in c) / len(c)) or 1.0 for c, m in zip(columns, means, strict=True)]
    point = lambda counts: [(math.log1p(x) - m) / d for x, m, d in zip(counts, means, devs, strict=True)]
    centres = {s: [sum(v) / len(v) for v in zip(*map(point, g), strict=True)] for s, g in groups.items()}
    far = sum(math.dist(point(c), centres[s]) > min(math.dist(point(c), x) for x in centres.values()) + 1e-9 for s, g in groups.items() for c in g)
    assert far <= len(rows) / 100


def test_segments_are_the_nearest_ones(spark, data_dir):
    check_segments(customers.customer_segments(spark, f"{data_dir}/sf0.01").collect(), 6)


@pytest.mark.parametrize("different", [0, 1, 2, 6, 7])
def test_few_different_customers(spark, different):
    rows = [(c, 1 + c % different, 1, c % different % 2, 0, 0, 0) for c in range(3 * different)]
    counts = spark.createDataFrame(rows, "cust_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    found = customer_segments(counts).collect()
    assert len(found) == len(rows)
    if found:
        check_segments(found, 6)


def test_a_second_purge_removes_nothing(spark, data_dir, scratch):
    src = Sources(spark, f"{data_dir}/odd")
    first = purge.purge_deregistered(src, purge.deregistered(src), f"{scratch}/a").collect()
    assert len(first) == 9 and sum(r.rows_removed for r in first) > 0
    cleaned = Sources(spark, f"{scratch}/a")
    src.cust_attrs.write.parquet(cleaned.path("cust_attrs"))
    for r in first:
        left = cleaned.table(r.table_name)
        assert left.exceptAll(src.table(r.table_name)).count() == 0 and left.count() == r.rows_before - r.rows_removed
    assert {r.table_name for r in first} < set(TABLES) and purge.deregistered(cleaned).count() == 0
    assert all(r.rows_removed == 0 for r in purge.purge_deregistered(cleaned, purge.deregistered(cleaned), f"{scratch}/b").collect())
