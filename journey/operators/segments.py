"""Customer segments: groups of customers who browse and buy alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey.functions.columns import code_lookup, count_if
from journey.operators.browsing import coupon_days, distinct_views
from journey.operators.orders import executed, latest_orders, main_direct_sale
from journey.sources.tables import joined_by_key

MEASURES = ("views", "view_days", "products", "coupon_days", "orders", "buys")


def customer_counts(src) -> DataFrame:
    """Per private customer with page views: views, days, products, coupon days, orders and purchases over all days."""
    private = src.cust_attrs.where("is_inside_staff = 0 and is_distribution = 0 and is_scalper = 0").select("cust_id")
    # One row per product and day first, so that a customer's views are summed before they meet in one place.
    daily = distinct_views(src.page_views).groupBy("cust_id", "operate_date", "product_id").agg(F.count(F.lit(1)).alias("n"))
    views = daily.groupBy("cust_id").agg(
        F.sum("n").alias("views"), F.count_distinct("operate_date").alias("view_days"), F.count_distinct("product_id").alias("products")
    )
    coupons = coupon_days(src.coupon_claims).groupBy("cust_id").agg(F.count(F.lit(1)).alias("coupon_days"))
    orders = latest_orders(src.tour_orders).where(main_direct_sale()).groupBy("cust_id")
    orders = orders.agg(F.count(F.lit(1)).alias("orders"), count_if(executed()).alias("buys"))
    found = private.join(views, "cust_id").join(coupons, "cust_id", "left").join(joined_by_key(orders), "cust_id", "left")
    return found.select("cust_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in MEASURES])


def customer_segments(counts: DataFrame, segments: int = 6, seed: int = 42) -> DataFrame:
    """``counts`` with a column ``segment``, numbered from 1 by rising mean views.

    Counts are compared by their logarithm in standard deviations. The clusters are fitted on the distinct rows of counts, each
    weighted by its customers, so equal customers share a segment and the fit doesn't grow with customers who are alike. If there
    are fewer distinct rows than segments, each row is a segment of its own. ``counts`` is read several times; pass a written table.
    """
    alike = counts.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("customers"))
    logs = {c: F.log1p(F.col(c)) for c in MEASURES}
    shape = counts.agg(*[F.avg(x).alias(f"mean_{c}") for c, x in logs.items()], *[F.stddev_pop(x).alias(f"dev_{c}") for c, x in logs.items()]).first()
    scaled = [(x - F.lit(shape[f"mean_{c}"])) / F.lit(shape[f"dev_{c}"] or 1.0) for c, x in logs.items()]
    points = alike.withColumn("features", array_to_vector(F.array(*scaled))).cache()
    try:
        wanted = min(segments, points.count())
        if wanted < 2:
            return counts.withColumn("segment", F.lit(1))
        # Sampled starts fit best but may coincide on few rows; random ones are distinct rows.
        for mode, start in [("k-means||", seed), *[("random", seed + i) for i in range(20)]]:
            model = KMeans(k=wanted, initMode=mode, seed=start, maxIter=300, tol=1e-6, weightCol="customers").fit(points)
            means = F.sum(F.col("views") * F.col("customers")) / F.sum("customers")
            order = [r.prediction for r in model.transform(points).groupBy("prediction").agg(means.alias("m")).orderBy("m", "prediction").collect()]
            if len(order) == wanted:
                break
        else:
            raise RuntimeError(f"no start gave {wanted} segments")
    finally:
        points.unpersist()
    found = model.transform(counts.withColumn("features", array_to_vector(F.array(*scaled))))
    return found.select(*counts.columns, code_lookup(F.col("prediction"), {p: i + 1 for i, p in enumerate(order)}).alias("segment"))
