"""Attribution jobs: which channels and which page views come before an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey.operators import attribution
from journey.operators.browsing import distinct_views
from journey.plans.training import TrainingRun, materialise
from journey.sources.tables import Sources


def channel_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Per converted order, the last contact channel before the order date."""
    run = TrainingRun(Sources(spark, folder))
    found = attribution.touches(run.src, run.cohort, run.phones, *run.cfg.activity_dt_range, attribution.CONTACT_CHANNELS)
    return attribution.last_touch(run.spine.where(F.col("executed_flag") > 0), found, run.cfg.lookback_days)


def channel_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and conversions per sequence of channels in the days before the order.

    The touches of each customer and order date are written as a table, which shows what every path is made of.
    """
    run = TrainingRun(Sources(spark, folder))
    found = attribution.touches(run.src, run.cohort, run.phones, *run.cfg.activity_dt_range)
    found = attribution.before_orders(run.spine, found.withColumn("touch_date", F.to_date("touch_time")), run.cfg.lookback_days)
    return attribution.channel_paths(run.spine, materialise(found, "order_touches"))


def route_view_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per travel product, how many customers viewed it, ordered it afterwards and completed the purchase."""
    src = Sources(spark, folder)
    return attribution.route_view_funnel(distinct_views(src.page_views), src.tour_orders, src.cust_attrs)
